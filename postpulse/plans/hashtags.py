"""Reports on all hashtags, regardless of watchlists: daily rankings, bursts and lifecycles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lag,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    to_date,
    when,
)

from postpulse.functions.text import distinct_hashtags, hashtags
from postpulse.functions.times import HOUR, day_of, duration, hour_start
from postpulse.operators.filters import filter_dated
from postpulse.operators.ranking import (
    order_by_count,
    count_by_key,
    previous_hours_window,
    top_per_group,
    with_running_total,
)
from postpulse.presets import BOARD_SIZE
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import materialize

# Salt the previous-rank join to limit skew: one (day, lang) key may hold most hashtags.
_RANK_SALT_BUCKETS = 64


def rank_daily_hashtags(posts: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Return the top ``k`` hashtags per day and language, with their previous day's rank.

    The previous rank may be far beyond ``k``. It is computed by counting the higher-ranked
    hashtags, which avoids a full sort of each day's hashtags.
    """
    occurrences = filter_dated(posts).select(
        day_of("ts"),
        coalesce("lang", lit("und")).alias("lang"),
        explode(hashtags("text")).alias("hashtag"),
    )
    counts = materialize(
        count_by_key(occurrences, "day", "lang", "hashtag"), "daily_counts"
    )
    previous_counts = counts.select(
        date_add("day", 1).alias("day"), "lang", "hashtag", col("n").alias("n_before")
    )
    top_tags = materialize(
        top_per_group(counts, ["day", "lang"], order_by_count("hashtag"), k), "leaders"
    )

    ranks_at_or_above = (col("rival_n") > col("n_before")) | (
        (col("rival_n") == col("n_before")) & (col("rival") <= col("hashtag"))
    )
    candidates = previous_counts.toDF("day", "lang", "rival", "rival_n")
    candidates = candidates.withColumn(
        "lane", pmod(F.hash("rival"), _RANK_SALT_BUCKETS)
    )
    previous_ranks = (
        top_tags.join(previous_counts, ["day", "lang", "hashtag"])
        .withColumn("lane", explode(sequence(lit(0), lit(_RANK_SALT_BUCKETS - 1))))
        .join(candidates, ["day", "lang", "lane"])
        .where(ranks_at_or_above)
        .groupBy("day", "lang", "hashtag")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_tags.join(previous_ranks, ["day", "lang", "hashtag"], "left").select(
        "day", "lang", "hashtag", "rank", "n", "previous_rank"
    )


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten hashtags per day and language, with their previous day's rank."""
    return rank_daily_hashtags(read_table(spark, data_dir, "posts"))


def find_bursts(
    posts: DataFrame, min_ratio: float = 5, lookback_hours: int = 24
) -> DataFrame:
    """Find the hours in which a hashtag's post count reaches ``min_ratio * (rolling mean + 1)``.

    ``prior`` is its post count over the preceding ``lookback_hours``. The table's first
    ``lookback_hours`` are excluded because their lookback window is incomplete.
    """
    hourly_counts = count_by_key(_explode_hashtags(posts), "hashtag", hour_start("ts"))
    prior = coalesce(
        F.sum("n").over(previous_hours_window("hashtag", lookback_hours)), lit(0)
    )
    warmup_end = posts.agg(F.min("ts") + duration(lookback_hours * HOUR)).scalar()
    return (
        hourly_counts.withColumn("prior", prior)
        .withColumn(
            "ratio", lookback_hours * col("n") / (col("prior") + lookback_hours)
        )
        .where((col("ratio") >= min_ratio) & (col("hour_start") >= warmup_end))
    )


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a hashtag's volume spikes above its trailing 24-hour baseline."""
    return find_bursts(read_table(spark, data_dir, "posts"))


def summarize_lifecycles(posts: DataFrame) -> DataFrame:
    """Return each hashtag's first, median and last timestamp, peak hour and active day count.

    The median is exact, but no single task sorts all of a hashtag's posts: hourly counts locate
    the median hour, and a running total covers only that hour, in parallel one-second blocks.
    """
    ts_counts = materialize(
        count_by_key(_explode_hashtags(posts), "hashtag", "ts"), "moments"
    )
    ts_counts = ts_counts.withColumn("hour_start", hour_start("ts"))
    summaries = materialize(_summarize_hourly_usage(ts_counts), "lives")

    median_hours = summaries.select("hashtag", "hour_start", "place")
    candidates = materialize(
        ts_counts.join(median_hours, ["hashtag", "hour_start"]), "middle_hours"
    )
    medians = (
        with_running_total(candidates, "hashtag", "ts", block_seconds=1)
        .where(col("place").between(col("total") - col("n") + 1, col("total")))
        .select("hashtag", col("ts").alias("half_ts"))
    )
    return summaries.join(medians, "hashtag").select(
        "hashtag",
        "n",
        "first_ts",
        "half_ts",
        "last_ts",
        "peak_hour",
        "peak_n",
        "active_days",
    )


def _summarize_hourly_usage(ts_counts: DataFrame) -> DataFrame:
    """Aggregate usage to one row per hashtag.

    ``hour_start`` is the hour of the median post, and ``place`` its 1-based position in that hour.
    """
    aggregations = [
        F.sum("n").alias("n"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    time_ranges = ts_counts.withColumns({"first_ts": col("ts"), "last_ts": col("ts")})
    running_window = Window.partitionBy("hashtag").orderBy("hour_start")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_position = shiftright(F.sum("n").over(full_window) + 1, 1)
    day = to_date("hour_start")
    hourly_usage = (
        time_ranges.groupBy("hashtag", "hour_start")
        .agg(*aggregations)
        .withColumn(
            "place", median_position - F.sum("n").over(running_window) + col("n")
        )
        .withColumn("opens_day", ~day.eqNullSafe(lag(day).over(running_window)))
    )
    contains_median = col("place").between(1, col("n"))
    return hourly_usage.groupBy("hashtag").agg(
        *aggregations,
        min_by("hour_start", struct(-col("n"), "hour_start")).alias("peak_hour"),
        F.max("n").alias("peak_n"),
        count_if("opens_day").cast("int").alias("active_days"),
        F.max(when(contains_median, col("hour_start"))).alias("hour_start"),
        F.max(when(contains_median, col("place"))).alias("place"),
    )


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hashtag's lifecycle: first use, peak hour, median timestamp and last use."""
    return summarize_lifecycles(read_table(spark, data_dir, "posts"))


def _explode_hashtags(posts: DataFrame) -> DataFrame:
    return filter_dated(posts).select(
        "ts", explode(distinct_hashtags("text")).alias("hashtag")
    )
