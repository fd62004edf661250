"""Distributed counts, rankings and running totals that avoid single-partition processing."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    get,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.types import ArrayType, LongType

from postpulse.functions.constants import nested_literal
from postpulse.functions.times import HOUR, time_bucket_index
from postpulse.presets import BOARD_SIZE
from postpulse.storage.scratch import materialize

# Number of low bits monotonically_increasing_id() uses for a row's position in its partition.
_POSITION_BITS = 33


def order_by_count(key: str = "key") -> list[Column]:
    """Return the leaderboard sort order: ``n`` descending, with ties broken by ``key``."""
    return [desc("n"), asc(key)]


def count_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as ``n``. Partial aggregation reduces a hot key to one row per task."""
    return df.groupBy(*(keys or ["key"])).agg(count("*").alias("n"))


def sum_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Sum the ``values`` columns per key, preserving their names."""
    return df.groupBy(*keys).agg(*(F.sum(value).alias(value) for value in values))


def aggregate_top_k(df: DataFrame, k: int, value: str, key: str) -> DataFrame:
    """Aggregate the top ``k`` rows by ``value`` into a single row with a ``best`` array.

    Ties are broken by ``key``. Each task emits only its local top ``k``.
    """
    top_rows = df.orderBy(desc(value), key).limit(k)
    sort_struct = struct(-col(value), key, struct(*df.columns).alias("row"))
    return top_rows.agg(sort_array(collect_list(sort_struct))["row"].alias("best"))


def top_k(
    counts: DataFrame, k: int = BOARD_SIZE, value: str = "n", key: str = "key"
) -> DataFrame:
    """Return the top ``k`` rows by ``value`` with their ``rank``, breaking ties by ``key``."""
    ranked = aggregate_top_k(counts, k, value, key).select(
        posexplode("best").alias("place", "row")
    )
    return ranked.select((col("place") + 1).alias("rank"), "row.*")


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column],
    k: int = BOARD_SIZE,
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark applies the limit within each task before the shuffle, so a large group is never fully
    sorted in a single task.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def rank_all(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Assign a global 1-based ``rank`` to every row, in parallel.

    Rows are range-partitioned, sorted and materialized, which fixes the sampled partition bounds.
    A row's rank is its position in its partition plus the sizes of all preceding partitions. Only
    those sizes, one per shuffle partition, are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "ranked"
    )
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")

    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    sizes = [
        row_counts.get(partition, 0) for partition in range(max(row_counts, default=0))
    ]
    rank_offsets = nested_literal(
        list(accumulate(sizes, initial=1)), ArrayType(LongType())
    )
    rank = get(rank_offsets, partition_id) + col("_id") % (1 << _POSITION_BITS)
    return indexed.select(rank.alias("rank"), *df.columns)


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Add a global ``rank`` by ``n`` descending, breaking ties by ``key``."""
    return rank_all(counts, order_by_count())


def with_running_total(
    counts: DataFrame, key: str, time: str, block_seconds: int
) -> DataFrame:
    """Add ``total``: the cumulative sum of ``n`` per key, up to and including each ``time``.

    Time blocks are summed in parallel, then offset by the total of the key's preceding blocks.
    """
    blocks = counts.withColumn("_block", time_bucket_index(time, block_seconds))
    across_blocks = Window.partitionBy(key).orderBy("_block")
    offsets = sum_by_key(blocks, [key, "_block"], ["n"]).select(
        key, "_block", (F.sum("n").over(across_blocks) - col("n")).alias("_carried")
    )
    within_block = Window.partitionBy(key, "_block").orderBy(time)
    total = col("_carried") + F.sum("n").over(within_block)
    return blocks.join(offsets, [key, "_block"]).select(
        *counts.columns, total.alias("total")
    )


def previous_hours_window(key: str, hours: int) -> WindowSpec:
    """Return a per-key window over hourly rows for the ``hours`` before ``hour_start``."""
    by_hour = Window.partitionBy(key).orderBy(time_bucket_index("hour_start", HOUR))
    return by_hour.rangeBetween(-hours, -1)


def trailing_days_window(key: str, days: int) -> WindowSpec:
    """Return a per-key window over daily rows for the ``days`` calendar days ending on ``day``."""
    return Window.partitionBy(key).orderBy(unix_date("day")).rangeBetween(1 - days, 0)
