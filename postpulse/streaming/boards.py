"""The three long-running jobs that build live leaderboards from the raw feed."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postpulse.formats import PADDED_LINE
from postpulse.operators.board_keys import (
    BOARDS,
    HASHTAG_BOARD,
    KEYWORD_BOARD,
    SENTIMENT_BOARD,
    extract_combined_keys,
    extract_hashtag_keys,
    filter_keyword_subscription,
    label_batch,
    extract_topic_keys,
    extract_watched_keys,
)
from postpulse.operators.outside_model import ModelLoader
from postpulse.operators.sentiment import Lexicon
from postpulse.operators.topics import Topics
from postpulse.presets import (
    HASHTAG_BOX,
    HASHTAG_TRACK,
    KEYWORDS,
    LANGUAGES,
    WATCHED_HASHTAGS,
    Box,
)
from postpulse.sinks.boards import (
    Output,
    Sender,
    sink_console,
    sink_dashboard,
    sink_form_file,
    sink_snapshot,
)
from postpulse.sinks.feeds import sink_archive
from postpulse.sources.tables import stream_table
from postpulse.streaming.job import StreamJob, create_replay_job
from postpulse.streaming.totals import (
    make_batch_counter,
    read_current_board,
    add_board_column,
    start_board,
)

# Output paths, relative to the job's folder.
RESULTS_FILE = "results.txt"
DASHBOARD_FILE = "dashboard.json"
ARCHIVE = "archive"
SUBSCRIBED_POSTS = "subscribed"


def build_board_outputs(
    job: StreamJob, board: str, dashboard: Sender | None = None
) -> list[Output]:
    """Build a board's sinks. Without a ``dashboard``, its payload is saved in the job's folder."""
    if board == HASHTAG_BOARD:
        return [sink_console(), sink_snapshot(job.spark, job.path(RESULTS_FILE))]
    if board == KEYWORD_BOARD:
        return [sink_console()]
    if board == SENTIMENT_BOARD:
        file_sink = sink_form_file(job.spark, job.path(DASHBOARD_FILE))
        return [
            sink_console(PADDED_LINE),
            sink_dashboard(dashboard) if dashboard else file_sink,
        ]
    raise ValueError(f"unknown board {board!r}; choose from {', '.join(BOARDS)}")


def start_hashtag_trends(
    job: StreamJob,
    messages: DataFrame,
    hashtags: Iterable[str] = WATCHED_HASHTAGS,
    track_terms: Iterable[str] = HASHTAG_TRACK,
    languages: Sequence[str] = LANGUAGES,
    bounding_box: Box | None = HASHTAG_BOX,
) -> None:
    """Start publishing the board of watched hashtags to the console and a results file."""
    keys = extract_hashtag_keys(
        job.posts_in(messages), hashtags, track_terms, languages, bounding_box
    )
    start_board(job, HASHTAG_BOARD, keys, build_board_outputs(job, HASHTAG_BOARD))


def hashtag_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed through the hashtag job and return its final board."""
    with create_replay_job(spark, "hashtag_trends", output) as job:
        start_hashtag_trends(job, stream_table(spark, data_dir, "raw_posts"))
    return read_current_board(job, HASHTAG_BOARD)


def keyword_posts(
    job: StreamJob,
    messages: DataFrame,
    keywords: Iterable[str],
    languages: Sequence[str],
) -> DataFrame:
    """Return a stream of posts that contain a keyword, parsed once for all downstream queries."""
    posts = filter_keyword_subscription(job.posts_in(messages), keywords, languages)
    return job.share(SUBSCRIBED_POSTS, posts.select("msg_id", "text"))


def start_keyword_monitor(
    job: StreamJob,
    messages: DataFrame,
    keywords: Sequence[str] = KEYWORDS,
    languages: Sequence[str] = LANGUAGES,
) -> None:
    """Start publishing the keyword board to the console and archiving the matching posts."""
    posts = keyword_posts(job, messages, keywords, languages)
    job.start_guarded(ARCHIVE, sink_archive(posts, job.path(ARCHIVE)))
    keys = extract_watched_keys(posts, keywords, "text")
    start_board(job, KEYWORD_BOARD, keys, build_board_outputs(job, KEYWORD_BOARD))


def keyword_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed through the keyword job and return its final board."""
    with create_replay_job(spark, "keyword_monitor", output) as job:
        start_keyword_monitor(job, stream_table(spark, data_dir, "raw_posts"))
    return read_current_board(job, KEYWORD_BOARD)


def build_sentiment_counter(
    job: StreamJob, dashboard: Sender | None
) -> Callable[[DataFrame, int], None]:
    """Build a callback that adds a batch's key counts to the sentiment board and publishes it."""
    outputs = {SENTIMENT_BOARD: build_board_outputs(job, SENTIMENT_BOARD, dashboard)}
    update_counts = make_batch_counter(job, SENTIMENT_BOARD, outputs)
    return lambda keys, batch_id: update_counts(
        add_board_column(SENTIMENT_BOARD, keys), batch_id
    )


def start_topic_sentiment(
    job: StreamJob,
    messages: DataFrame,
    topics: Topics,
    lexicon: Lexicon,
    dashboard: Sender | None = None,
    model: ModelLoader | None = None,
    languages: Sequence[str] = LANGUAGES,
) -> None:
    """Start publishing the top ten (sentiment, topic) pairs to a dashboard and the console.

    If an external ``model`` is provided, it is used instead of the lexicon.
    """
    update_counts = build_sentiment_counter(job, dashboard)

    def process_batch(posts: DataFrame, batch_id: int) -> None:
        with label_batch(posts, topics, model or lexicon, languages) as labelled_df:
            update_counts(extract_topic_keys(labelled_df), batch_id)

    job.for_each_batch(
        SENTIMENT_BOARD, job.posts_in(messages).select("text", "lang"), process_batch
    )


def topic_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed through the sentiment job and return its final board."""
    topics = Topics.stored(spark, data_dir)
    lexicon = Lexicon.stored(spark, data_dir)
    with create_replay_job(spark, "topic_sentiment", output) as job:
        start_topic_sentiment(
            job, stream_table(spark, data_dir, "raw_posts"), topics, lexicon
        )
    return read_current_board(job, SENTIMENT_BOARD)


def start_all_boards(
    job: StreamJob,
    messages: DataFrame,
    topics: Topics,
    lexicon: Lexicon,
    boards: Sequence[str] = BOARDS,
    hashtags: Iterable[str] = WATCHED_HASHTAGS,
    keywords: Iterable[str] = KEYWORDS,
    dashboard: Sender | None = None,
    languages: Sequence[str] = LANGUAGES,
) -> None:
    """Start the selected boards as one query, sharing a single feed read and checkpoint."""
    outputs = {board: build_board_outputs(job, board, dashboard) for board in boards}
    watch_lists = {
        board: list(terms)
        for board, terms in ((HASHTAG_BOARD, hashtags), (KEYWORD_BOARD, keywords))
        if board in boards
    }
    sentiment_args = (topics, lexicon) if SENTIMENT_BOARD in boards else (None, None)
    update_counts = make_batch_counter(job, "all_boards", outputs)

    def process_batch(posts: DataFrame, batch_id: int) -> None:
        update_counts(
            extract_combined_keys(posts, watch_lists, *sentiment_args, languages),
            batch_id,
        )

    job.for_each_batch(
        "all_boards", job.posts_in(messages).select("text", "lang"), process_batch
    )


def all_boards_one_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed once and return the final hashtag, keyword and sentiment boards."""
    topics = Topics.stored(spark, data_dir)
    lexicon = Lexicon.stored(spark, data_dir)
    with create_replay_job(spark, "all_boards", output) as job:
        start_all_boards(
            job, stream_table(spark, data_dir, "raw_posts"), topics, lexicon
        )
    boards = [
        read_current_board(job, name).select(lit(name).alias("board"), "*")
        for name in BOARDS
    ]
    return reduce(DataFrame.union, boards)
