"""Key extraction for the hashtag, keyword and sentiment leaderboards.

Each extractor takes a batch or streaming DataFrame and returns one ``key`` row per occurrence.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from postpulse.frames import cached
from postpulse.functions.text import normalize_terms, matching_tokens
from postpulse.operators.filters import filter_subscription
from postpulse.operators.labelled import decode_label, encode_labelled, filter_labelled
from postpulse.operators.outside_model import (
    ModelLoader,
    score_with_model,
    drop_failed_predictions,
)
from postpulse.operators.sentiment import Lexicon, label_sentiment, with_sentiment
from postpulse.operators.text import project_text, split_lines
from postpulse.operators.topics import (
    Topics,
    filter_topic_posts,
    explode_topics,
    project_topic_key,
    topic_key,
    union_topics,
)
from postpulse.operators.watch_lists import explode_watched
from postpulse.presets import (
    HASHTAG_BOX,
    HASHTAG_TRACK,
    KEYWORDS,
    LANGUAGES,
    WATCHED_HASHTAGS,
    Box,
)
from postpulse.sources.tables import read_table

HASHTAG_BOARD = "hashtags"
KEYWORD_BOARD = "keywords"
SENTIMENT_BOARD = "sentiment"
BOARDS = (HASHTAG_BOARD, KEYWORD_BOARD, SENTIMENT_BOARD)


def filter_hashtag_subscription(
    posts: DataFrame,
    track: Iterable[str] = HASHTAG_TRACK,
    languages: Iterable[str] = LANGUAGES,
    box: Box | None = HASHTAG_BOX,
) -> DataFrame:
    """Filter posts for the hashtag job: by default, English posts with a # or inside ``box``."""
    return filter_subscription(posts, track, languages, box)


def filter_keyword_subscription(
    posts: DataFrame,
    keywords: Iterable[str] = KEYWORDS,
    languages: Iterable[str] = LANGUAGES,
) -> DataFrame:
    """Filter posts for the keyword job: those in ``languages`` with a keyword as a substring."""
    return filter_subscription(posts, keywords, languages)


def load_scoring_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Topics, Lexicon]:
    """Load the posts, topics and lexicon, in the order the sentiment functions expect."""
    posts = read_table(spark, data_dir, "posts")
    return posts, Topics.stored(spark, data_dir), Lexicon.stored(spark, data_dir)


def score_topic_posts(
    posts: DataFrame,
    topics: Topics,
    lexicon: Lexicon,
    languages: Iterable[str] = LANGUAGES,
) -> DataFrame:
    """Keep posts in ``languages`` that match a topic and add ``sentiment``, scoring each once."""
    return with_sentiment(
        filter_topic_posts(filter_subscription(posts, (), languages), topics), lexicon
    )


@contextmanager
def label_batch(
    posts: DataFrame,
    topics: Topics,
    scorer: Lexicon | ModelLoader,
    languages: Iterable[str],
) -> Iterator[DataFrame]:
    """Score one batch like :func:`score_topic_posts`, using a lexicon or an external model.

    Model predictions are cached within the ``with`` block, so each post is scored only once.
    Posts with failed predictions are logged and dropped.
    """
    if isinstance(scorer, Lexicon):
        yield score_topic_posts(posts, topics, scorer, languages)
    else:
        topic_posts = filter_topic_posts(
            filter_subscription(posts, (), languages), topics
        )
        with cached(score_with_model(topic_posts, scorer).drop("clean_text")) as scored:
            yield label_sentiment(drop_failed_predictions(scored))


def extract_watched_keys(
    df: DataFrame, terms: Iterable[str], column: str = "line"
) -> DataFrame:
    """Return one key per token that equals a watched term."""
    return explode_watched(df, terms, column).select(col("term").alias("key"))


def extract_hashtag_keys(
    posts: DataFrame,
    hashtags: Iterable[str] = WATCHED_HASHTAGS,
    track: Iterable[str] = HASHTAG_TRACK,
    languages: Iterable[str] = LANGUAGES,
    box: Box | None = HASHTAG_BOX,
) -> DataFrame:
    """Return one key per occurrence of a watched hashtag in posts matching the subscription."""
    hashtags, track = normalize_terms(hashtags), normalize_terms(track)
    if all(any(term in hashtag for term in track) for hashtag in hashtags):
        # Every watched hashtag contains a tracked term, so only the language filter is needed.
        track, box = (), None
    posts = filter_hashtag_subscription(posts, track, languages, box)
    return extract_watched_keys(project_text(posts), hashtags, "text")


def extract_keyword_keys(
    posts: DataFrame, keywords: Iterable[str] = KEYWORDS
) -> DataFrame:
    """Return one key per whole-token keyword occurrence in posts matching the subscription."""
    keywords = list(keywords)
    return extract_watched_keys(
        project_text(filter_keyword_subscription(posts, keywords)), keywords, "text"
    )


def extract_labelled_line_keys(lines: DataFrame, topics: Topics) -> DataFrame:
    """Return one key, such as ``positive|Apple``, per labelled line and matching topic."""
    labelled = decode_label(filter_labelled(lines))
    return project_topic_key(union_topics(labelled, topics, "line")).select("key")


def extract_topic_keys(scored: DataFrame) -> DataFrame:
    """Return one key for each of a labelled post's ``topics``."""
    return project_topic_key(explode_topics(scored)).select("key")


def extract_sentiment_keys(
    posts: DataFrame, topics: Topics, lexicon: Lexicon, wire: bool = False
) -> DataFrame:
    """Return one key per English post and matching topic.

    If ``wire`` is set, posts are first round-tripped through the lossy labelled line format.
    """
    scored = score_topic_posts(posts, topics, lexicon)
    if wire:
        lines = split_lines(encode_labelled(scored).select("line"), "line")
        return extract_labelled_line_keys(lines, topics)
    return extract_topic_keys(scored)


def extract_combined_keys(
    posts: DataFrame,
    watch_lists: Mapping[str, Iterable[str]],
    topics: Topics | None = None,
    lexicon: Lexicon | None = None,
    languages: Iterable[str] = LANGUAGES,
) -> DataFrame:
    """Extract ``board`` and ``key`` for several boards in one pass over posts in ``languages``.

    Each named watch list gets its own board. The sentiment board is included if ``topics`` and
    ``lexicon`` are given.
    """
    posts = filter_subscription(posts, (), languages)
    keys = {
        board: matching_tokens("text", terms) for board, terms in watch_lists.items()
    }
    if topics is not None:
        text_with_topic = when(size("topics") > 0, col("text"))
        posts = with_sentiment(topics.add_topics(posts), lexicon, text_with_topic)
        keys[SENTIMENT_BOARD] = transform(
            "topics", lambda topic: topic_key("sentiment", topic)
        )

    def to_struct(board: str, board_keys: Column) -> Column:
        return struct(lit(board).alias("board"), board_keys.alias("keys"))

    per_board = posts.select(
        inline(array(*(to_struct(*entry) for entry in keys.items())))
    )
    return per_board.select("board", explode("keys").alias("key"))
