"""Day-ahead forecasting of hourly English post volume per topic."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    get,
    hour,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    weekday,
    when,
)

from postpulse.functions.times import HOUR, day_of, duration
from postpulse.operators.filters import filter_dated, filter_language
from postpulse.operators.ranking import count_by_key, sum_by_key
from postpulse.operators.topics import Topics
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import materialize_with_metrics


def _zero_filled_median(days: int) -> Column:
    """Return a group's median ``n``, with missing days as zero. Expects at most one row per day."""
    counts_desc = sort_array(collect_list("n"), asc=False)
    low, high = (
        coalesce(get(counts_desc, i), lit(0)) for i in (days // 2, (days - 1) // 2)
    )
    return (low + high) / 2


def forecast_day(history: DataFrame, first_day: date, target_day: date) -> DataFrame:
    """Forecast each hour of ``target_day`` from counts per topic, day and hour since ``first_day``.

    ``baseline`` is the topic's median for that hour of the day. The expected count is the topic's
    median daily volume times the hourly share and a weekday factor. Both seasonal terms are pooled
    across all topics, which makes them far less noisy than per-topic estimates. ``forecast`` is
    the median of a Poisson distribution with that mean, since the metric is absolute error.
    """
    days = (target_day - first_day).days
    baselines = history.groupBy("topic", "hour").agg(
        _zero_filled_median(days).alias("baseline")
    )

    # News-driven spikes are not seasonal, so cap hourly counts at the standard three-sigma limit.
    # The square root of a Poisson count has a standard deviation of 1/2 regardless of its mean
    # (Anscombe, 1948), so the cap has no fitted parameters.
    upper_bound = (sqrt(col("baseline") + 3 / 8) + 3 / 2) ** 2 - 3 / 8
    capped = history.join(baselines, ["topic", "hour"]).withColumn(
        "n", least("n", upper_bound)
    )
    same_weekday_count = when(weekday("day") == target_day.weekday(), col("n"))
    capped, metrics = materialize_with_metrics(
        capped, "calmed_hours", total=F.sum("n"), same_weekday=F.sum(same_weekday_count)
    )

    levels = (
        sum_by_key(capped, ["topic", "day"], ["n"])
        .groupBy("topic")
        .agg(_zero_filled_median(days).alias("level"))
    )
    hour_totals = capped.groupBy("hour").agg(F.sum("n").alias("hour_total"))
    # The history may span only a few weeks, so smooth the weekday factor with one average day.
    total = metrics["total"] or 1
    weekday_factor = ((metrics["same_weekday"] or 0) * days / total + 1) / (
        days // 7 + 1
    )

    mean = col("level") * weekday_factor * col("hour_total") / total
    return (
        levels.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(baselines, ["topic", "hour"], "left")
        .join(hour_totals, "hour", "left")
        .fillna(0, ["baseline", "hour_total"])
        .select(
            "topic",
            "hour",
            "baseline",
            floor(mean + 1 / 3).cast("double").alias("forecast"),
        )
    )


def backtest_last_day(posts: DataFrame, topics: Topics) -> DataFrame:
    """Forecast the data's last calendar day from earlier days and join the ``actual`` counts."""
    # Keep posts with no topic under a null topic, since they also determine the date range.
    post_topics = topics.add_topics(filter_dated(filter_language(posts))).select(
        explode_outer("topics").alias("topic"), day_of("ts"), hour("ts").alias("hour")
    )
    counts, date_range = materialize_with_metrics(
        count_by_key(post_topics, "topic", "day", "hour"),
        "hours",
        first=F.min("day"),
        last=F.max("day"),
    )
    first_day = date_range["first"] or date.today()
    last_day = date_range["last"] or date.today()

    history = counts.where(col("topic").isNotNull() & (col("day") < last_day))
    actual = counts.where(col("day") == last_day)
    hour_start = lit(last_day).cast("timestamp_ntz") + duration(col("hour") * HOUR)
    return (
        forecast_day(history, first_day, last_day)
        .join(actual, ["topic", "hour"], "left")
        .select(
            "topic",
            hour_start.alias("hour_start"),
            coalesce("n", lit(0)).alias("actual"),
            "baseline",
            "forecast",
        )
    )


def forecast_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly post volume per topic one day ahead and backtest on the last day."""
    return backtest_last_day(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )
