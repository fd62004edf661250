"""Equal-sized shards that co-locate similar metadata, built as the leaves of a k-d tree.

See Bentley, "Multidimensional Binary Search Trees" (1975). The tree is built one level at a time
on a table without the text column, using only DataFrame functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from postpulse.llm.corpus import (
    TEXT_KEY,
    nest_rows,
    step_settings,
    store,
    store_with_metrics,
    materialize_step,
    to_utf8_bytes,
    text_key,
    unnest_rows,
)

TARGET_BYTES = 256 << 20

# Break ties in a dimension so identical texts stay adjacent. `copy` only orders duplicate rows.
_TIE_BREAK_COLUMNS = ["text_crc32", *TEXT_KEY, "copy"]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` in it, by ``doc_id`` order.

    A node spanning several shards is split along its widest dimension at the exact size-weighted
    median, or as close to it as an odd shard count allows. The leaf count is ``shards`` if given,
    and is otherwise derived from ``target_bytes``. Shard sizes differ by about one document.

    A dimension's width is its range (numeric and temporal types) or its cardinality (other types),
    normalized by the same measure over the whole corpus. Nulls sort first, and tied values can be
    split across shards, so neither a hot source nor a large group of duplicates causes skew.

    The result has one row per input row, including duplicates: ``doc_id``, ``size`` (the text's
    UTF-8 length plus a separator; null counts as empty), ``text_crc32``, ``shard``, ``slot``, and
    the join key that :func:`write_shards` uses to look up the original row.
    """
    if not dimensions or target_bytes < 1 or shards is not None and shards < 1:
        raise ValueError(
            "sharding needs a dimension and a positive size or number of shards"
        )
    return materialize_step(
        "shard_places", _places, docs, dimensions, target_bytes, shards
    )


def _places(
    docs: DataFrame, dimensions: Sequence[str], target_bytes: int, shards: int | None
) -> DataFrame:
    axes = [_Axis.of(docs, name, index) for index, name in enumerate(dimensions)]
    points, metrics = store_with_metrics(
        docs.select(
            "doc_id",
            *text_key(_row_discriminator()),
            monotonically_increasing_id().alias("copy"),
            (length(to_utf8_bytes()).cast("bigint") + 1).alias("size"),
            crc32(to_utf8_bytes()).alias("text_crc32"),
            lit(0).alias("shard"),
            *(axis.source.alias(axis.name) for axis in axes),
        ),
        "points",
        size=F.sum("size"),
    )
    n_leaves = shards or max(1, math.ceil((metrics["size"] or 0) / target_bytes))
    extents = points.agg(*(axis.extent() for axis in axes)).first()

    # Each node spans `leaves` consecutive shards, starting at `shard`.
    points = points.withColumn("leaves", lit(n_leaves))
    for _ in range((n_leaves - 1).bit_length()):
        points = store(_split_nodes(points, axes, extents), "points")
    slots = _with_cumulative_weight(points, [*TEXT_KEY, "copy"], lit(1))
    return slots.select(
        "doc_id", "size", "text_crc32", "shard", col("before").alias("slot"), *TEXT_KEY
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> None:
    """Write each shard to a new Parquet partition ``shard=N``, sorted by a ``slot`` column."""
    assignments = assign_shards(docs, dimensions, target_bytes, shards)
    # Duplicate rows share a join key, so deduplicate first to get one row per assignment.
    joined = (
        nest_rows(docs, _row_discriminator())
        .dropDuplicates(TEXT_KEY)
        .join(assignments, TEXT_KEY)
    )
    with step_settings(docs.sparkSession):
        sharded = unnest_rows(joined, shard=col("shard"), slot=col("slot")).repartition(
            "shard"
        )
        sharded.sortWithinPartitions("shard", "slot").write.parquet(
            path, partitionBy="shard"
        )


def _row_discriminator() -> Column:
    """Serialize all columns except ``text``, to distinguish rows with the same text."""
    return struct("*").dropFields("text").cast("string")


@dataclass(frozen=True)
class _Axis:
    name: str
    source: Column
    is_number: bool

    @classmethod
    def of(cls, docs: DataFrame, column: str, index: int) -> "_Axis":
        data_type = docs.select(column).schema[0].dataType
        name = f"axis_{index}"
        if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
            return cls(name, col(column).cast("timestamp").cast("double"), True)
        is_number = isinstance(data_type, NumericType)
        return cls(
            name, col(column).cast("double" if is_number else "string"), is_number
        )

    def extent(self) -> Column:
        if not self.is_number:
            return greatest(approx_count_distinct(self.name) - 1.0, lit(0.0))
        finite = when(F.abs(self.name) < math.inf, col(self.name) / 2)
        return coalesce(F.max(finite) - F.min(finite), lit(0.0))


def _split_nodes(
    points: DataFrame, axes: Sequence[_Axis], extents: Sequence[float]
) -> DataFrame:
    """Split every non-leaf node in two along its widest axis."""
    widths = array(
        *(a.extent() / (scale or 1) for a, scale in zip(axes, extents, strict=True))
    )
    widest_axis = array_position(widths, array_max(widths))
    split_axes = points.groupBy("shard").agg(widest_axis.alias("axis"))
    coordinates = {
        f"on_{axis.name}": when(col("axis") == position, col(axis.name))
        for position, axis in enumerate(axes, 1)
    }
    projected = points.join(store(split_axes, "axes"), "shard").withColumns(coordinates)
    weighted = _with_cumulative_weight(
        projected, [*coordinates, *_TIE_BREAK_COLUMNS], col("size")
    )

    n_leaves = col("leaves")
    n_left = shiftright("leaves", 1)
    is_right = (col("before") + col("size") / 2) / col("total") > n_left / n_leaves
    child_columns = {
        "shard": when(is_right, col("shard") + n_left).otherwise(col("shard")),
        "leaves": when(is_right, n_leaves - n_left).otherwise(n_left),
    }
    return weighted.withColumns(child_columns).select(points.columns)


def _with_cumulative_weight(
    points: DataFrame, order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each node's exclusive running sum of ``weight`` (``before``) and its ``total``.

    Rows are range-partitioned, then materialized to keep the partition boundaries stable. Each
    window covers only one range and is offset by the sum of the preceding ranges.
    """
    partitioned = points.repartitionByRange("shard", *order_by).withColumn(
        "range", spark_partition_id()
    )
    partition_key = shiftleft(col("shard").cast("bigint"), 32) + col("range")
    partitioned = store(partitioned, "ranges").withColumn("part", partition_key)

    node_window = Window.partitionBy("shard")
    weight_sum = F.sum("weight")
    subtotals = partitioned.groupBy("shard", "part").agg(F.sum(weight).alias("weight"))
    offsets = subtotals.select(
        "part",
        (weight_sum.over(node_window.orderBy("part")) - col("weight")).alias("before"),
        weight_sum.over(node_window).alias("total"),
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_weight = col("before") + F.sum(weight).over(running_window) - weight
    return partitioned.join(offsets, "part").withColumn("before", preceding_weight)
