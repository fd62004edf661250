"""Streaming watched-term jobs: late-data cutoffs, deduplication, alerts and dynamic watch lists."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lag, last, lit, size, when

from postpulse.frames import cached, with_columns_evaluated_once
from postpulse.functions.columns import explode_with_total
from postpulse.functions.constants import string_array
from postpulse.functions.text import digest, normalize_terms, matching_tokens
from postpulse.functions.times import HOUR, MINUTE, day_of, duration, hour_start
from postpulse.operators.filters import filter_dated, filter_language
from postpulse.operators.ranking import sum_by_key
from postpulse.operators.watch_lists import (
    find_watched_occurrences,
    with_watched_tokens,
)
from postpulse.presets import KEYWORDS, WATCHED_TERMS
from postpulse.sinks.boards import sink_console
from postpulse.sources.tables import read_table, stream_table
from postpulse.storage.batches import BatchTable
from postpulse.storage.tables import SnapshotTable
from postpulse.streaming.job import LARGE_STATE_SETTINGS, StreamJob, create_replay_job
from postpulse.streaming.totals import (
    read_current_totals,
    deduplicate_stream,
    start_board,
)

DEDUPLICATED_BOARD = "deduplicated"


def hourly_term_counts_table(job: StreamJob) -> BatchTable:
    """Return the table of hourly term counts: ``n`` for on-time posts, ``late_n`` for late ones."""
    return BatchTable(
        job.spark,
        job.path("hourly_terms"),
        "day date, hour_start timestamp_ntz, term string, n bigint, late_n bigint",
        lambda df: sum_by_key(df, ["day", "hour_start", "term"], ["n", "late_n"]),
        divided_by="day",
    )


def late_posts(job: StreamJob) -> BatchTable:
    """Return the table of posts that missed their hour's cutoff, partitioned by arrival ``day``."""
    schema = (
        "msg_id bigint, received_at timestamp_ntz, post_id bigint, ts timestamp_ntz, text string, "
        "day date"
    )
    return BatchTable(job.spark, job.path("late_posts"), schema, divided_by="day")


def start_late_post_cutoff(
    job: StreamJob,
    messages: DataFrame,
    terms: Iterable[str] = WATCHED_TERMS,
    grace_seconds: int = 10 * MINUTE,
) -> None:
    """Count on-time and late term occurrences per hour, and write late posts to a side table.

    A post is late if it arrives more than ``grace_seconds`` after its hour ends. This uses the
    post's own arrival time rather than a watermark, so batch boundaries cannot affect the result.
    """
    is_late = col("received_at") > hour_start("ts") + duration(HOUR + grace_seconds)
    posts = filter_dated(filter_language(job.posts_in(messages)))
    posts = posts.select(
        "msg_id", "received_at", "post_id", "ts", "text", is_late.alias("is_late")
    )
    posts = with_columns_evaluated_once(posts, terms=matching_tokens("text", terms))
    counts_table = hourly_term_counts_table(job)
    late_posts_table = late_posts(job)

    def aggregate_hourly(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.withColumn("term", explode("terms"))
            .groupBy(day_of("ts"), hour_start("ts"), "term")
            .agg(
                count_if(~col("is_late")).alias("n"),
                count_if("is_late").alias("late_n"),
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            late_posts_table.add(
                batch_id, batch_df.where("is_late").select("*", day_of("received_at"))
            )
            counts_table.add(batch_id, aggregate_hourly(batch_df))

    job.for_each_batch(
        "hourly_terms", posts.where(col("is_late") | (size("terms") > 0)), process_batch
    )


def stream_late_post_cutoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed and return the hourly on-time and late counts of watched terms."""
    with create_replay_job(spark, "late_post_cutoff", output) as job:
        start_late_post_cutoff(job, stream_table(spark, data_dir, "raw_posts"))
    return hourly_term_counts_table(job).read().drop("day")


def start_deduplicated_totals(
    job: StreamJob, messages: DataFrame, terms: Iterable[str] = WATCHED_TERMS
) -> None:
    """Maintain running term totals, deduplicating redelivered posts.

    Messages with the same post ID and text are duplicates; those without a post ID are never
    deduplicated. State is keyed by ID and text digest, and only holds posts that contain a term.
    """
    posts = with_watched_tokens(filter_language(job.posts_in(messages)), terms)
    posts = posts.select("msg_id", "post_id", digest("text").alias("digest"), "terms")
    posts = job.share("term_uses", posts)
    has_id = col("post_id").isNotNull()
    deduplicated = deduplicate_stream(
        posts.where(has_id), ["post_id", "digest"], "msg_id"
    )
    keys = deduplicated.union(posts.where(~has_id)).select(
        explode("terms").alias("key")
    )
    outputs = [sink_console()]
    start_board(
        job,
        DEDUPLICATED_BOARD,
        keys,
        outputs,
        keep_totals=True,
        state=LARGE_STATE_SETTINGS,
    )


def stream_deduplicated_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed and return watched-term totals, excluding duplicate deliveries."""
    with create_replay_job(spark, "deduplicated_totals", output) as job:
        start_deduplicated_totals(job, stream_table(spark, data_dir, "raw_posts"))
    return read_current_totals(job, DEDUPLICATED_BOARD)


def find_alerts(
    hourly_counts: DataFrame,
    keywords: Iterable[str],
    spike_factor: int = 2,
    min_count: int = 2,
) -> DataFrame:
    """Derive spike alerts from counts per ``hour_start`` and ``keyword``.

    Rows with a null keyword hold the hour's total post count.

    An alert opens when an hour has at least ``min_count`` occurrences and its per-post rate reaches
    ``spike_factor`` times the baseline, which is the rate over all earlier hours. It closes when
    the rate falls to or below the baseline. No hour can signal both, so an alert is open if and
    only if the most recent signal was to open.
    """
    keyword_hours = hourly_counts.where(col("keyword").isNull()).select(
        "hour_start",
        col("n").alias("posts"),
        explode(string_array(normalize_terms(keywords))).alias("keyword"),
    )
    series = keyword_hours.join(
        hourly_counts, ["hour_start", "keyword"], "left"
    ).fillna(0, ["n"])
    window = Window.partitionBy("keyword").orderBy("hour_start")

    def sum_prior_hours(col_name: str) -> Column:
        return (F.sum(col_name).over(window) - col(col_name)).cast("decimal(19,0)")

    # Cross-multiply the rates so rounding cannot misclassify a rate exactly at a threshold.
    rate = col("n") * sum_prior_hours("posts")
    baseline = sum_prior_hours("n") * col("posts")
    is_spike = (col("n") >= min_count) & (rate >= spike_factor * baseline)
    signal = when(rate <= baseline, False).when(is_spike, True)
    is_alert_start = col("is_open") & ~lag("is_open", 1, False).over(window)
    return (
        series.withColumn("signal", signal)
        .withColumn(
            "is_open", last("signal", ignorenulls=True).over(window).eqNullSafe(True)
        )
        .withColumn("opens_at", when(is_alert_start, col("hour_start")))
        .withColumn("opened_at", F.max("opens_at").over(window))
        .where(col("opened_at").isNotNull())
        .groupBy("keyword", "opened_at")
        .agg(
            F.min(when(~col("is_open"), col("hour_start"))).alias("closed_at"),
            F.sum(when(col("is_open"), col("n"))).alias("n"),
        )
    )


def keyword_alerts(job: StreamJob) -> SnapshotTable:
    """Return the alerts table, one row per alert; ``closed_at`` is null for open alerts."""
    schema = (
        "keyword string, opened_at timestamp_ntz, closed_at timestamp_ntz, n bigint"
    )
    return SnapshotTable(job.spark, job.path("alerts"), schema)


def start_keyword_alerts(
    job: StreamJob, posts: DataFrame, keywords: Iterable[str] = KEYWORDS
) -> None:
    """Maintain a table of alert periods for keywords that spike to twice their baseline rate.

    A late post changes the baseline for every later hour, so each batch recomputes the alerts
    from the stored counts, which have one row per hour and keyword.
    """
    keywords = normalize_terms(keywords)
    schema = "hour_start timestamp_ntz, keyword string, n bigint"
    counts_table = SnapshotTable(job.spark, job.path("hourly_keywords"), schema)
    alerts_table = keyword_alerts(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = sum_by_key(
            batch_df.union(counts_table.read()), ["hour_start", "keyword"], ["n"]
        )
        counts_table.write(batch_id, counts)
        alerts_table.write(batch_id, find_alerts(counts_table.read(), keywords))

    occurrences = filter_dated(filter_language(posts)).select(
        hour_start("ts"),
        explode_with_total(matching_tokens("text", keywords)).alias("keyword"),
        lit(1).alias("n"),
    )
    job.for_each_batch("alerts", occurrences, process_batch)


def stream_keyword_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the posts and return alerts for keywords that reached twice their baseline rate."""
    with create_replay_job(spark, "keyword_alerts", output) as job:
        start_keyword_alerts(job, stream_table(spark, data_dir, "posts"))
    return keyword_alerts(job).read()


def watch_list_totals(job: StreamJob) -> SnapshotTable:
    """Return the table of totals and latest counted timestamps per watch list and term."""
    schema = "list_name string, term string, n bigint, last_ts timestamp_ntz"
    return SnapshotTable(job.spark, job.path("watch_list_totals"), schema)


def start_changing_watch_lists(
    job: StreamJob, posts: DataFrame, read_watch_terms: Callable[[], DataFrame]
) -> None:
    """Maintain totals for watch lists that can be edited while the job runs.

    The lists are reloaded for every batch. A removed term retains its accumulated count.
    """
    totals_table = watch_list_totals(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        occurrences = find_watched_occurrences(batch_df, read_watch_terms()).select(
            "list_name", "term", lit(1), "ts"
        )
        merged = (
            totals_table.read()
            .union(occurrences)
            .groupBy("list_name", "term")
            .agg(F.sum("n").alias("n"), F.max("last_ts").alias("last_ts"))
        )
        totals_table.write(batch_id, merged)

    filtered_posts = filter_dated(filter_language(posts)).select("ts", "text")
    job.for_each_batch("watch_list_totals", filtered_posts, process_batch)


def stream_changing_watch_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the posts and count each watch list's terms within their validity periods."""
    with create_replay_job(spark, "changing_watch_lists", output) as job:
        posts = stream_table(spark, data_dir, "posts")
        start_changing_watch_lists(
            job, posts, lambda: read_table(spark, data_dir, "watch_terms")
        )
    return watch_list_totals(job).read()
