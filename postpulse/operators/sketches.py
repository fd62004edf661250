"""Fixed-size frequency sketches, represented as small tables that can be stored and merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    pmod,
    xxhash64,
)

from postpulse.operators.ranking import aggregate_top_k, count_by_key, sum_by_key

# Fewer than 0.05% of lookups overestimate the true count by more than 0.01% of the total.
COUNT_MIN_DEPTH = 3
COUNT_MIN_WIDTH = 1 << 17

FREQUENT_ITEMS_SCHEMA = "item string, credit bigint, estimate bigint"


def build_count_min_sketch(df: DataFrame, item_column: str) -> DataFrame:
    """Build a Count-Min sketch (``cell``, ``n``) of a column (Cormode, Muthukrishnan 2005).

    Each task shuffles at most one row per cell. Merge sketches by summing ``n`` per cell.
    """
    return count_by_key(df.select(_explode_cells(item_column)), "cell")


def query_count_min_sketch(
    sketch: DataFrame, items: DataFrame, item_column: str
) -> DataFrame:
    """Return each item's ``estimate`` (an upper bound on its count) and the exact ``total``."""
    total = sketch.where(col("cell") < COUNT_MIN_WIDTH).agg(F.sum("n")).scalar()
    return (
        items.select(item_column, _explode_cells(item_column))
        .join(sketch, "cell", "left")
        .groupBy(item_column)
        .agg(F.min(coalesce("n", lit(0))).alias("estimate"))
        .withColumn("total", coalesce(total, lit(0)))
    )


def _explode_cells(item_column: str) -> Column:
    cells = [
        row * COUNT_MIN_WIDTH + pmod(xxhash64(lit(row), item_column), COUNT_MIN_WIDTH)
        for row in range(COUNT_MIN_DEPTH)
    ]
    return explode(array(*cells)).alias("cell")


def merge_frequent_items(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge exact counts (``item``, ``n``) into a summary of at most ``capacity`` items.

    Implements the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012):
    the top items by ``credit`` are retained, and each credit is reduced by the highest evicted
    credit. ``estimate`` is the count accumulated while an item was retained. It undercounts by
    at most ``total / (capacity + 1)``, which also bounds the count of any absent item.
    """
    updates = counts.select(
        "item", col("n").alias("credit"), col("n").alias("estimate")
    )
    merged = sum_by_key(
        summary.select(*updates.columns).union(updates), ["item"], updates.columns[1:]
    )
    decrement = coalesce(get("best", capacity)["credit"], lit(0)).alias("price")
    return (
        aggregate_top_k(merged, capacity + 1, "credit", "item")
        .select(decrement, F.slice("best", 1, capacity).alias("staying"))
        .select("price", inline("staying"))
        .select("item", (col("credit") - col("price")).alias("credit"), "estimate")
    )
