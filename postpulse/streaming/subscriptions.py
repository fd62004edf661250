"""Hashtag and keyword leaderboards for many subscriptions, computed in one pass over the feed."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from postpulse.frames import create_literal_df
from postpulse.functions.text import normalize_terms
from postpulse.operators.board_keys import HASHTAG_BOARD, KEYWORD_BOARD
from postpulse.operators.ranking import order_by_count, sum_by_key, top_per_group
from postpulse.operators.subscriptions import Subscriptions
from postpulse.operators.watch_lists import with_watched_tokens
from postpulse.presets import BOARD_SIZE, KEYWORDS, LANGUAGES, WATCHED_HASHTAGS, Box
from postpulse.sources.tables import SCHEMAS, read_table, stream_table
from postpulse.storage.batches import BatchTable
from postpulse.streaming.job import StreamJob, create_replay_job
from postpulse.streaming.totals import publish


def subscription_boards(job: StreamJob, k: int = BOARD_SIZE) -> DataFrame:
    """Return the boards as of the latest batch. Filters on ``subscription_id`` are pushed down."""
    ranked = top_per_group(
        _totals(job).read(), ["subscription_id", "board"], order_by_count(), k
    )
    return ranked.select("subscription_id", "board", "rank", "key", "n")


def _totals(job: StreamJob) -> BatchTable:
    return BatchTable(
        job.spark,
        job.path("subscription_totals"),
        "subscription_id bigint, board string, key string, n bigint",
        lambda df: sum_by_key(df, ["subscription_id", "board", "key"], ["n"]),
    )


def start_subscription_boards(
    job: StreamJob,
    messages: DataFrame,
    subscriptions: DataFrame | None = None,
    track: Iterable[str] = (),
    languages: Iterable[str] = LANGUAGES,
    box: Box | None = None,
    hashtags: Iterable[str] = WATCHED_HASHTAGS,
    keywords: Iterable[str] = KEYWORDS,
    outputs: Sequence[Callable[[DataFrame], None]] = (),
) -> None:
    """Maintain hashtag and keyword leaderboards over the posts matching each subscription.

    If ``subscriptions`` is omitted, a single subscription with ID 1 is built from ``track``,
    ``languages`` and ``box``. After every batch, each callback in ``outputs`` receives the result
    of :func:`subscription_boards`.
    """
    if subscriptions is None:
        default_row = (1, list(track), list(languages), box and box._asdict())
        subscriptions = create_literal_df(
            job.spark, [default_row], SCHEMAS["subscriptions"]
        )
    matcher = Subscriptions(subscriptions)
    totals_table = _totals(job)
    hashtags, keywords = normalize_terms(hashtags), normalize_terms(keywords)

    def get_matching_boards(key: Column) -> Column:
        board_terms = ((HASHTAG_BOARD, hashtags), (KEYWORD_BOARD, keywords))
        return array_compact(
            array(*(when(key.isin(terms), board) for board, terms in board_terms))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        occurrences = (
            matcher.match(batch_df, "terms")
            .where("language_fits")
            .select("subscription_id", explode("terms").alias("key"), lit(1).alias("n"))
            .withColumn("board", explode(get_matching_boards(col("key"))))
        )
        totals_table.add(batch_id, occurrences)
        publish(subscription_boards(job), outputs)

    posts = job.posts_in(messages).select("text", "lang", "lon", "lat")
    job.for_each_batch(
        "subscriptions", with_watched_tokens(posts, hashtags + keywords), process_batch
    )


def live_subscription_boards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed once and return the hashtag and keyword boards of every subscription."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    with create_replay_job(spark, "subscription_boards", output) as job:
        start_subscription_boards(
            job, stream_table(spark, data_dir, "raw_posts"), subscriptions
        )
    return subscription_boards(job)
