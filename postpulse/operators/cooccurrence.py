"""Hashtag co-occurrence counts within posts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
)

from postpulse.frames import join_skewed_lookup, with_columns_evaluated_once
from postpulse.functions.text import distinct_hashtags
from postpulse.operators.ranking import count_by_key, sum_by_key
from postpulse.storage.scratch import materialize_with_metrics

TILE_SIZE = 64


class HashtagSets(NamedTuple):
    """A materialized ``table`` (``set_id``, sorted ``tags``, count ``n``) and total ``posts``."""

    table: DataFrame
    posts: int


def hashtag_sets(posts: DataFrame, min_size: int = 1) -> HashtagSets:
    """Count posts per distinct set of at least ``min_size`` hashtags.

    Duplicate rows of a post count once. Reposts and spam with the same hashtags are aggregated
    into one row here, before any per-hashtag processing.
    """
    tagged = with_columns_evaluated_once(
        posts, tags=sort_array(distinct_hashtags("text"))
    )
    deduplicated = (
        tagged.where(size("tags") >= min_size).select("post_id", "tags").distinct()
    )
    sets = count_by_key(deduplicated, "tags").withColumn(
        "set_id", monotonically_increasing_id()
    )
    sets, metrics = materialize_with_metrics(sets, "hashtag_sets", posts=F.sum("n"))
    return HashtagSets(sets, metrics["posts"] or 0)


def find_frequent_pairs(
    sets: HashtagSets, min_posts: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``tag_a`` < ``tag_b`` that co-occur in at least ``min_posts`` posts.

    ``n`` is the co-occurrence count; ``n_a`` and ``n_b`` are each hashtag's total post count. There
    is no self-join on posts: pairs are generated within each set and partially aggregated before
    the shuffle, so a hot hashtag's cost is linear in its posts. Sets with more than ``tile_size``
    hashtags are pruned and split into tiles across partitions.
    """
    tag_counts = sum_by_key(
        sets.table.select(explode("tags").alias("tag"), "n"), ["tag"], ["n"]
    )
    tag_counts = tag_counts.where(col("n") >= min_posts)

    small_sets = sets.table.where(size("tags").between(2, tile_size))
    tiles = small_sets.select(
        col("tags").alias("left"), col("tags").alias("right"), "n"
    ).union(
        _build_tiles(sets.table.where(size("tags") > tile_size), tag_counts, tile_size)
    )
    pairs = (
        tiles.select(explode("left").alias("tag_a"), "right", "n")
        .select("tag_a", explode("right").alias("tag_b"), "n")
        .where(col("tag_a") < col("tag_b"))
    )
    pairs = sum_by_key(pairs, ["tag_a", "tag_b"], ["n"]).where(col("n") >= min_posts)
    pairs = join_skewed_lookup(pairs, tag_counts.toDF("tag_a", "n_a"), "tag_a")
    pairs = join_skewed_lookup(pairs, tag_counts.toDF("tag_b", "n_b"), "tag_b")
    return pairs.select("tag_a", "tag_b", "n", "n_a", "n_b")


def set_members(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per ``tag``, with the set's ``set_id``, ``size`` and ``n``."""
    sets_with_size = sets.withColumn("size", size("tags"))
    return sets_with_size.select("set_id", "size", "n", explode("tags").alias("tag"))


def _build_tiles(
    large_sets: DataFrame, frequent_tags: DataFrame, tile_size: int
) -> DataFrame:
    """Prune hashtags too rare for a frequent pair and split each set's pairs into square tiles."""
    pruned = (
        set_members(large_sets)
        .join(frequent_tags, "tag", "left_semi")
        .groupBy("set_id", "n")
        .agg(sort_array(collect_list("tag")).alias("tags"))
    )

    def explode_tile_starts(start):
        return explode(sequence(start, size("tags"), lit(tile_size)))

    return (
        pruned.withColumn("i", explode_tile_starts(lit(1)))
        .withColumn("j", explode_tile_starts(col("i")))
        .select(
            F.slice("tags", "i", tile_size).alias("left"),
            F.slice("tags", "j", tile_size).alias("right"),
            "n",
        )
        .repartition(
            large_sets.sparkSession.sparkContext.defaultParallelism, "left", "right"
        )
    )
