"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from postpulse.session import using_settings
from postpulse.sources.tables import table_path
from postpulse.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

TEXT_KEY = ["text_id", "text_hash"]

_STEP_SETTINGS = {
    # Split skewed join keys even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Once a step's table is written, nothing reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def step_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply the Spark settings for intermediate tables to any session."""
    return using_settings(spark, _STEP_SETTINGS)


def store(rows: DataFrame, name: str, *divided_by: str) -> DataFrame:
    """Write ``rows`` to shared storage, so they survive executor loss, and read them back."""
    with step_settings(rows.sparkSession):
        return materialize(rows, name, *divided_by)


def store_with_metrics(
    rows: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`store`, but also compute aggregate ``metrics`` in the same pass."""
    with step_settings(rows.sparkSession):
        return materialize_with_metrics(rows, name, **metrics)


def materialize_step(
    name: str, step: Callable[..., DataFrame], rows: DataFrame, *args
) -> DataFrame:
    """Materialize ``step(rows, *args)`` like :func:`store` and delete its intermediate tables."""
    with step_settings(rows.sparkSession):
        return materialize_result(rows.sparkSession, name, lambda: step(rows, *args))


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text_col, lit("")).cast("binary")


def sanitize_utf8(text_col: str = "text") -> Column:
    """Return valid UTF-8, replacing null with an empty string and malformed bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text_col, lit("")))


def text_key(*extra_cols: Column) -> list[Column]:
    """Build the ``TEXT_KEY`` columns, which identify a document even with a null or duplicate id.

    Rows share a key if their id, text and ``extra_cols`` are equal. Null ids sort last.
    """
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit((1 << 63) - 1)).alias("text_id"),
        xxhash64(doc_id.isNull(), "text", *extra_cols).alias("text_hash"),
    ]


def nest_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's key and nest its columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*text_key(*extra_cols), struct("*").alias("row"))


def unnest_rows(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_cols``, replacing columns of the same name."""
    row = col("row")
    for name, value in new_cols.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    extract_features: Callable[[Column], Column],
) -> DataFrame:
    """Materialize a deterministic sample of at most ``max_examples`` distinct labelled texts.

    ``labels`` has ``doc_id`` and ``label``. Null labels are ignored, and the maximum is used if an
    id or text has several. The result has a pseudorandom ``draw`` that depends only on the text,
    the ``label``, and the ``features`` that ``extract_features`` computes from the full text. Only
    the sampled labels are broadcast, and no text is shuffled.
    """
    sampled_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64(sanitize_utf8()).alias("draw"),
            "label",
            extract_features(sanitize_utf8()).alias("features"),
        )
    )
    deduplicated = examples.groupBy("draw").agg(
        F.max("label").alias("label"), first("features").alias("features")
    )
    return store(deduplicated, "examples")
