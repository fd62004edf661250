"""Raw feed health reports: rejected messages, duplicate deliveries, outages and latency."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    explode,
    percentile_approx,
    when,
)

from postpulse.functions.text import digest
from postpulse.functions.times import (
    MINUTE,
    day_of,
    duration,
    hour_start,
    seconds_between,
    time_bucket_index,
)
from postpulse.operators.filters import filter_dated
from postpulse.operators.ranking import count_by_key, rank_all
from postpulse.sources.messages import parse_messages, source_posts_json, source_rejects
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import materialize, new_scratch_path
from postpulse.storage.tables import store_partitioned

log = logging.getLogger(__name__)


def quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Write rejected messages partitioned by arrival day, and log the count per reason."""
    rejects = source_rejects(messages).withColumn("day", day_of("received_at"))
    quarantined = store_partitioned(rejects, path, "day")
    for reason, n in sorted(count_by_key(quarantined, "reason").collect()):
        log.warning("quarantined %d messages: %s", n, reason)
    return quarantined


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages that are not valid posts, with the reason, instead of failing on them."""
    messages = read_table(spark, data_dir, "raw_posts")
    quarantined = quarantine(messages, output or new_scratch_path(spark, "quarantine"))
    return quarantined.select("msg_id", "value", "reason")


def compute_hourly_health(messages: DataFrame) -> DataFrame:
    """Count posts, notices and malformed messages per arrival hour.

    ``repeats`` counts the posts whose payload is an exact duplicate of an earlier message.
    Messages are pre-aggregated by digest and hour, so the window that finds the first delivery
    sees only one row per hour, even for a heavily duplicated message.
    """
    post_digest = when(col("reason").isNull(), digest("value")).alias("digest")
    deliveries = count_by_key(
        parse_messages(messages), post_digest, hour_start("received_at"), "is_notice"
    )
    is_first_hour = col("hour_start") == F.min("hour_start").over(
        Window.partitionBy("digest")
    )
    is_post = col("digest").isNotNull()

    def sum_if(condition, count_col="n"):
        return F.sum(when(condition, col(count_col)).otherwise(0))

    return (
        deliveries.withColumn("again", col("n") - is_first_hour.cast("int"))
        .groupBy("hour_start")
        .agg(
            F.sum("n").alias("messages"),
            sum_if(is_post).alias("posts"),
            sum_if(col("is_notice")).alias("notices"),
            sum_if(~is_post & ~col("is_notice")).alias("broken"),
            sum_if(is_post, "again").alias("repeats"),
        )
    )


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of posts, notices, malformed messages and duplicate deliveries."""
    return compute_hourly_health(read_table(spark, data_dir, "raw_posts"))


def find_outages(
    messages: DataFrame,
    max_gap_seconds: int = 10 * MINUTE,
    recovery_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Find gaps of more than ``max_gap_seconds`` between consecutive arrivals.

    ``rush`` counts the messages received within ``recovery_seconds`` of the feed resuming.
    An outage cannot fit inside a time bucket of ``max_gap_seconds``, so only the first and last
    arrival of each bucket need to be sorted.
    """
    buckets = messages.groupBy(
        time_bucket_index("received_at", max_gap_seconds).alias("slot")
    ).agg(
        F.min("received_at").alias("resumed_at"),
        F.max("received_at").alias("silent_from"),
    )
    buckets = rank_all(buckets, [asc("slot")])
    next_buckets = buckets.select((col("rank") - 1).alias("rank"), "resumed_at")
    gaps = (
        buckets.select("rank", "silent_from")
        .join(next_buckets, "rank")
        .withColumn("gap_seconds", seconds_between("silent_from", "resumed_at"))
    )
    outages = materialize(gaps.where(col("gap_seconds") > max_gap_seconds), "outages")

    first_bucket = time_bucket_index("resumed_at", recovery_seconds)
    since_resumed = col("received_at") - col("resumed_at")
    return (
        messages.select(
            "received_at",
            time_bucket_index("received_at", recovery_seconds).alias("slot"),
        )
        .join(
            outages.withColumn("slot", explode(array(first_bucket, first_bucket + 1))),
            "slot",
        )
        .where(
            (since_resumed >= duration(0))
            & (since_resumed < duration(recovery_seconds))
        )
        .groupBy("silent_from", "resumed_at", "gap_seconds")
        .agg(count("*").alias("rush"))
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages of over ten minutes, and count the messages received just after each."""
    return find_outages(read_table(spark, data_dir, "raw_posts"))


def estimate_delay_quantiles(messages: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate delay quantiles (seconds) per arrival day; rank error is at most 1/``accuracy``."""
    delay = seconds_between("ts", "received_at")
    quantiles = percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        filter_dated(source_posts_json(messages))
        .groupBy(day_of("received_at"))
        .agg(
            count("*").alias("n"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p95"),
            quantiles[2].alias("p99"),
        )
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery latency, to help decide how long to wait for late-arriving posts."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "raw_posts"))
