"""Usage of the mental-health keywords in English posts, by time, location and context words."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    hour,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
)

from postpulse.functions.constants import string_array
from postpulse.functions.text import normalize_terms, tokens, matching_tokens
from postpulse.operators.board_keys import filter_keyword_subscription
from postpulse.operators.filters import filter_box, filter_dated, filter_language
from postpulse.operators.ranking import order_by_count, count_by_key, top_per_group
from postpulse.presets import KEYWORDS, Box
from postpulse.sources.tables import read_table

WORLD = Box(west=-180, south=-90, east=180, north=90)


def compute_weekly_profile(
    posts: DataFrame, keywords: Iterable[str] = KEYWORDS
) -> DataFrame:
    """Compute keyword occurrences per thousand posts, by weekday (1 is Monday) and hour of day."""
    keywords = normalize_terms(keywords)
    occurrences = filter_dated(filter_language(posts)).select(
        (weekday("ts") + 1).alias("weekday"),
        hour("ts").alias("hour_of_day"),
        posexplode_outer(matching_tokens("text", keywords)).alias(
            "position", "keyword"
        ),
    )
    is_first_row_of_post = coalesce("position", lit(0)) == 0
    count_entry = when(col("keyword").isNotNull(), struct("keyword", "n"))
    hourly_counts = (
        occurrences.groupBy("weekday", "hour_of_day", "keyword")
        .agg(count("*").alias("n"), count_if(is_first_row_of_post).alias("posts"))
        .groupBy("weekday", "hour_of_day")
        .agg(
            map_from_entries(collect_list(count_entry)).alias("counts"),
            F.sum("posts").alias("posts"),
        )
    )
    return (
        hourly_counts.withColumn("keyword", explode(string_array(keywords)))
        .withColumn("n", coalesce(try_element_at("counts", "keyword"), lit(0)))
        .select("keyword", "weekday", "hour_of_day", "n", "posts")
        .withColumn("per_thousand", 1000 * col("n") / col("posts"))
    )


def keyword_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's frequency by hour of the week, normalized by post volume."""
    return compute_weekly_profile(read_table(spark, data_dir, "posts"))


def rank_neighbouring_tokens(
    posts: DataFrame,
    keywords: Iterable[str] = KEYWORDS,
    max_distance: int = 3,
    k: int = 50,
) -> DataFrame:
    """Return the ``k`` most frequent tokens within ``max_distance`` tokens of each keyword."""
    keywords = normalize_terms(keywords)

    def extract_context(token: Column, position: Column) -> Column:
        n_before = least(position, lit(max_distance))
        preceding = F.slice("tokens", position - n_before + 1, n_before)
        context = concat(
            preceding, F.slice("tokens", position + 2, max_distance)
        ).alias("around")
        return when(token.isin(keywords), struct(token.alias("keyword"), context))

    context_tokens = (
        filter_keyword_subscription(posts, keywords)
        .select(array_remove(tokens("text"), "").alias("tokens"))
        .select(inline(array_compact(transform("tokens", extract_context))))
        .select("keyword", explode("around").alias("token"))
    )
    counts = count_by_key(context_tokens, "keyword", "token")
    top_tokens = top_per_group(counts, ["keyword"], order_by_count("token"), k)
    return top_tokens.select("keyword", "token", "rank", "n")


def keyword_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fifty most frequent context words for each keyword."""
    return rank_neighbouring_tokens(read_table(spark, data_dir, "posts"))


def compute_keyword_share_by_cell(
    posts: DataFrame, keywords: Iterable[str] = KEYWORDS, cell_degrees: int = 5
) -> DataFrame:
    """Compute the share of posts with a keyword per grid cell, keyed by its south-west corner."""

    def snap_to_grid(coordinate: str) -> Column:
        return (floor(col(coordinate) / cell_degrees) * cell_degrees).cast("int")

    has_keyword = size(matching_tokens("text", keywords)) > 0
    return (
        filter_box(filter_language(posts), WORLD)
        .groupBy(snap_to_grid("lon").alias("west"), snap_to_grid("lat").alias("south"))
        .agg(count("*").alias("posts"), count_if(has_keyword).alias("keyword_posts"))
        .withColumn("share", col("keyword_posts") / col("posts"))
    )


def keyword_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of posts containing a keyword, on a grid of five-degree cells."""
    return compute_keyword_share_by_cell(read_table(spark, data_dir, "posts"))
