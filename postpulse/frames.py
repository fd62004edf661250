"""General DataFrame utilities."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter pushed past the projection.
    Catalyst cannot push these filters past a generator, so a single-row generator is the barrier.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join skewed rows to an aggregate on ``join_key``. One key may cover a third of the rows.

    AQE splits a skewed partition only if both sides read directly from a shuffle, which is not
    true of an aggregate already partitioned by the join key. Hiding that partitioning from the
    planner adds one shuffle of the small side but allows the large side to be split.
    """
    return rows.join(
        with_columns_evaluated_once(lookup, **{join_key: col(join_key)}), join_key, how
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_if_small(rows: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows if there are at most ``max_rows``; otherwise return None."""
    collected = rows.take(max_rows + 1)
    return collected if len(collected) <= max_rows else None


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if there are at most ``max_rows`` rows, otherwise a sort-merge join.

    Intended for exploded DataFrames, whose row count Spark underestimates.
    """
    is_small = rows.limit(max_rows + 1).count() <= max_rows
    return rows.hint("broadcast" if is_small else "merge")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
