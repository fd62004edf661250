"""Batch routing of stored posts to the subscriptions defined in a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from postpulse.operators.subscriptions import match_subscriptions
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import new_scratch_path
from postpulse.storage.tables import store_partitioned


def deliveries(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription and delivered post, with flags for the match type."""
    matches = match_subscriptions(posts, subscriptions, once_per_post=True)
    return matches.where("language_fits").drop("language_fits")


def route_subscriptions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route stored posts to all subscriptions and write them partitioned by subscription."""
    posts = read_table(spark, data_dir, "posts")
    routed = deliveries(posts, read_table(spark, data_dir, "subscriptions"))
    return store_partitioned(
        routed, output or new_scratch_path(spark, "deliveries"), "subscription_id"
    )


def count_matches_by_type(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count each subscription's matches by type, and those rejected by its language filter."""
    by_term = col("by_term")
    by_place = col("by_place")
    language_ok = col("language_fits")
    return (
        match_subscriptions(posts, subscriptions)
        .unionByName(subscriptions.select("subscription_id"), allowMissingColumns=True)
        .groupBy("subscription_id")
        .agg(
            count_if(language_ok & by_term & ~by_place).alias("term_only"),
            count_if(language_ok & by_place & ~by_term).alias("place_only"),
            count_if(language_ok & by_term & by_place).alias("term_and_place"),
            count_if(~language_ok).alias("other_language"),
        )
    )


def subscription_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the term, bounding box and language filters affect each subscription's matches."""
    posts = read_table(spark, data_dir, "posts")
    return count_matches_by_type(posts, read_table(spark, data_dir, "subscriptions"))
