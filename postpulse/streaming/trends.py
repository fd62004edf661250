"""Trending hashtags: sliding windows, sessionization, time decay and heavy hitters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    log2,
    sequence,
)

from postpulse.frames import cached
from postpulse.functions.columns import explode_with_total
from postpulse.functions.text import distinct_hashtags, hashtags
from postpulse.functions.times import (
    HOUR,
    MINUTE,
    day_of,
    duration,
    floor_time,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from postpulse.operators.filters import filter_dated
from postpulse.operators.ranking import (
    order_by_count,
    count_by_key,
    sum_by_key,
    top_k,
    top_per_group,
)
from postpulse.operators.sketches import FREQUENT_ITEMS_SCHEMA, merge_frequent_items
from postpulse.presets import BOARD_SIZE
from postpulse.sinks.boards import Board, sink_console
from postpulse.sources.tables import stream_table
from postpulse.storage.batches import BatchTable
from postpulse.storage.tables import SnapshotTable
from postpulse.streaming.job import LARGE_STATE_SETTINGS, StreamJob, create_replay_job
from postpulse.streaming.totals import drain, start_batch_merge, publish

EPISODE_GAP_SECONDS = 30 * MINUTE

# Weights within an era grow to at most 2**256, so their sum fits safely in a double.
_HALF_LIVES_PER_ERA = 256


def window_counts(job: StreamJob) -> BatchTable:
    """Return the table of hashtag counts per sliding window."""
    return BatchTable(
        job.spark,
        job.path("window_counts"),
        "day date, window_start timestamp_ntz, hashtag string, n bigint",
        lambda df: sum_by_key(df, ["day", "window_start", "hashtag"], ["n"]),
        divided_by="day",
    )


def start_sliding_trends(
    job: StreamJob,
    posts: DataFrame,
    slide_seconds: int = 15 * MINUTE,
    slides_per_window: int = 4,
) -> None:
    """Start counting hashtags per sliding window (default: one hour, sliding every 15 minutes)."""

    def count_per_window(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate per slide so that only the counts are exploded into overlapping windows.
        occurrences = filter_dated(batch_df).select(
            time_bucket_index("ts", slide_seconds).alias("slide"),
            explode(hashtags("text")).alias("hashtag"),
        )
        first_slide = explode(sequence(col("slide") - slides_per_window + 1, "slide"))
        return (
            count_by_key(occurrences, "slide", "hashtag")
            .withColumn("first_slide", first_slide)
            .withColumn("window_start", time_bucket_start("first_slide", slide_seconds))
            .withColumn("day", day_of("window_start"))
        )

    texts = posts.select("ts", "text")
    start_batch_merge(job, "window_counts", texts, count_per_window, window_counts(job))


def top_hashtags_per_window(counts: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Return the top ``k`` hashtags by count for each window in :func:`window_counts`."""
    top_hashtags = top_per_group(counts, ["window_start"], order_by_count("hashtag"), k)
    return top_hashtags.select("window_start", "hashtag", "rank", "n")


def stream_sliding_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the posts and return the top ten hashtags per one-hour window (15-minute slide)."""
    with create_replay_job(spark, "sliding_trends", output) as job:
        start_sliding_trends(job, stream_table(spark, data_dir, "posts"))
    return top_hashtags_per_window(window_counts(job).read())


def merge_episodes(
    intervals: DataFrame, partition_cols: list[str], gap_seconds: int
) -> DataFrame:
    """Merge ``[first_ts, last_ts]`` intervals that overlap or are at most ``gap_seconds`` apart."""
    window_spec = Window.partitionBy(*partition_cols).orderBy("first_ts", "last_ts")
    prev_max_ts = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap", col("first_ts") - prev_max_ts > duration(gap_seconds)
        )
        .withColumn("episode", count_if("after_gap").over(window_spec))
        .groupBy(*partition_cols, "episode")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").alias("n"),
        )
        .drop("episode")
    )


def daily_episodes_table(job: StreamJob, gap_seconds: int) -> BatchTable:
    """Return the hashtag episodes table, split at midnight so a late post affects only its day."""
    return BatchTable(
        job.spark,
        job.path("episodes"),
        "day date, hashtag string, first_ts timestamp_ntz, last_ts timestamp_ntz, n bigint",
        lambda intervals: merge_episodes(intervals, ["day", "hashtag"], gap_seconds),
        divided_by="day",
    )


def start_hashtag_episodes(
    job: StreamJob, posts: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> None:
    """Start sessionizing hashtags into episodes that end after ``gap_seconds`` of inactivity."""

    def aggregate_intervals(batch_df: DataFrame) -> DataFrame:
        # A gap-sized time bucket cannot span two episodes, so pre-aggregating per bucket is safe
        # and reduces a hot key to a few rows.
        return (
            filter_dated(batch_df)
            .select("ts", explode(distinct_hashtags("text")).alias("hashtag"))
            .groupBy(day_of("ts"), "hashtag", time_bucket_index("ts", gap_seconds))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("n"),
            )
        )

    texts = posts.select("ts", "text")
    start_batch_merge(
        job,
        "episodes",
        texts,
        aggregate_intervals,
        daily_episodes_table(job, gap_seconds),
    )


def read_current_episodes(
    job: StreamJob, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Return all episodes so far, including open ones, merged across day boundaries."""
    return merge_episodes(
        daily_episodes_table(job, gap_seconds).read(), ["hashtag"], gap_seconds
    )


def stream_hashtag_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the posts and return the episodes (activity sessions) of every hashtag."""
    with create_replay_job(spark, "hashtag_episodes", output) as job:
        start_hashtag_episodes(job, stream_table(spark, data_dir, "posts"))
    return read_current_episodes(job)


def decayed_board(job: StreamJob) -> DataFrame:
    """Return the top hashtags by time-decayed ``score``, with their raw count ``n``."""
    return _decayed_board_table(job).read().select("rank", "hashtag", "score", "n")


def _decayed_board_table(job: StreamJob) -> SnapshotTable:
    """Return the leaderboard table, where ``level`` is log2 of the score as of ``now``."""
    schema = "rank int, hashtag string, score double, n bigint, level double, now timestamp_ntz"
    return SnapshotTable(job.spark, job.path("decayed_board"), schema)


def start_decayed_trends(
    job: StreamJob,
    posts: DataFrame,
    half_life_seconds: int = 6 * HOUR,
    k: int = BOARD_SIZE,
) -> None:
    """Start maintaining a hashtag leaderboard with exponential decay (default half-life: 6 hours).

    Newer posts get larger weights instead of older ones being decayed (Cormode et al., "Forward
    Decay", 2009), so the state is a plain sum that late posts can be added to. To avoid overflow,
    weights reset at the start of each era (a fixed number of half-lives). Each occurrence also
    counts in the next era, so the sum for a hashtag's latest era omits only contributions far
    below double precision.

    Decay preserves the relative order of hashtags absent from a batch. The next leaderboard can
    therefore be computed from the previous one and the updated sums, without a full state scan.
    """
    era_seconds = _HALF_LIVES_PER_ERA * half_life_seconds
    era_start = floor_time("ts", era_seconds)

    def half_lives_between(start_col: str, end_col: str) -> Column:
        return seconds_between(start_col, end_col) / half_life_seconds

    # Nulls mark rollup rows: a null hashtag covers all posts, so any post advances event time,
    # and a null era holds the all-time total.
    weight_sums = (
        filter_dated(posts)
        .select("ts", explode_with_total(hashtags("text")).alias("hashtag"))
        .withColumn(
            "era",
            explode_with_total(array(era_start, era_start + duration(era_seconds))),
        )
        .groupBy("hashtag", "era")
        .agg(
            log2(F.sum(F.pow(2.0, half_lives_between("era", "ts")))).alias("level"),
            count("*").alias("n"),
            F.max("ts").alias("now"),
        )
    )
    board_table = _decayed_board_table(job)
    sinks = [sink_console("{key}: {n:.2f}")]

    def publish_board(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            drain(updates)
            candidates = updates.union(
                board_table.read().select("hashtag", "now", "level", "n", "now")
            )
            scores = (
                candidates.withColumn("now", candidates.agg(F.max("now")).scalar())
                .where(col("hashtag").isNotNull())
                .withColumn("level", col("level") + half_lives_between("now", "era"))
                .groupBy("hashtag")
                .agg(*(F.max(name).alias(name) for name in ("level", "n", "now")))
                .withColumn("score", F.pow(2.0, "level"))
            )
            board_table.write(batch_id, top_k(scores, k, "level", "hashtag"))
        top_rows = sorted(decayed_board(job).take(k))
        publish(Board([(row.hashtag, row.score) for row in top_rows]), sinks)

    writer = weight_sums.writeStream.outputMode("update").foreachBatch(publish_board)
    job.start("decayed_scores", writer, LARGE_STATE_SETTINGS)


def stream_decayed_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the posts and return the currently trending hashtags, ranked by time-decayed score."""
    with create_replay_job(spark, "decayed_trends", output) as job:
        start_decayed_trends(job, stream_table(spark, data_dir, "posts"))
    return decayed_board(job)


def hashtag_summary_table(job: StreamJob) -> SnapshotTable:
    """Return the frequent-hashtags sketch table; ``total`` is the exact count over all hashtags."""
    return SnapshotTable(
        job.spark, job.path("summary"), f"{FREQUENT_ITEMS_SCHEMA}, total bigint"
    )


def start_trending_hashtags(
    job: StreamJob, posts: DataFrame, capacity: int = 4000
) -> None:
    """Start tracking a stream's most frequent hashtags, with state bounded to ``capacity`` rows."""
    table = hashtag_summary_table(job)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary = table.read()
        with cached(count_by_key(batch_df, "item")) as counts:
            previous_total = summary.agg(F.max("total"))
            [total] = counts.select("n").union(previous_total).agg(F.sum("n")).first()
            merged = merge_frequent_items(summary, counts, capacity)
            table.write(batch_id, merged.withColumn("total", lit(total).cast("bigint")))

    job.for_each_batch(
        "summary", posts.select(explode(hashtags("text")).alias("item")), merge_batch
    )


def trending_hashtags(summary: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` hashtags in :func:`hashtag_summary_table` by estimated count."""
    estimates = summary.select(col("item").alias("hashtag"), "estimate", "total")
    return top_k(estimates, k, "estimate", "hashtag")


def approx_trending_hashtags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the posts and estimate the 50 most frequent hashtags using a fixed-size sketch."""
    with create_replay_job(spark, "trending_hashtags", output) as job:
        start_trending_hashtags(job, stream_table(spark, data_dir, "posts"))
    return trending_hashtags(hashtag_summary_table(job).read())
