"""Streaming sources for text lines and raw JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, xxhash64

from postpulse.functions.times import to_utc_ntz
from postpulse.sources.tables import SCHEMAS, stream_parquet


def source_lines(spark: SparkSession, format: str = "text", **options) -> DataFrame:
    """Return a streaming DataFrame with a single ``line`` column.

    ``text`` and ``parquet`` monitor the directory ``path``, read in parallel, and are replayable
    after a restart. ``socket`` reads from ``host`` and ``port`` and is not replayable. Any other
    Spark source with a ``value`` column, such as ``kafka``, is also supported.
    """
    if format == "parquet":
        return stream_parquet(spark, schema="line string", **options).select("line")
    return _load_stream(spark, format, options).select(
        col("value").cast("string").alias("line")
    )


def source_messages(spark: SparkSession, format: str = "text", **options) -> DataFrame:
    """Return a streaming DataFrame of raw messages: ``msg_id``, ``received_at`` and ``value``.

    A ``parquet`` capture already has all three columns. For the other :func:`source_lines`
    formats, each line is one message. ``received_at`` is the arrival time at the source (the
    file's modification time or the record's ``timestamp``), so a backlog is not treated as late
    data. ``msg_id`` is a hash of the message's origin and is stable across replays. Identical
    lines in the same file share an ID.
    """
    if format == "parquet":
        return stream_parquet(spark, schema=SCHEMAS["raw_posts"], **options)
    records = _load_stream(spark, format, options)
    if format == "text":
        id_columns = ["_metadata.file_path", "value"]
        arrival_time = "_metadata.file_modification_time"
    else:
        id_columns = records.columns
        arrival_time = (
            "timestamp" if "timestamp" in records.columns else current_timestamp()
        )
    return records.select(
        xxhash64(*id_columns).alias("msg_id"),
        to_utc_ntz(arrival_time).alias("received_at"),
        col("value").cast("string"),
    )


def _load_stream(spark: SparkSession, format: str, options: dict) -> DataFrame:
    defaults = {
        "text": {"recursiveFileLookup": True},
        "socket": {"includeTimestamp": True},
    }
    return (
        spark.readStream.format(format)
        .options(**defaults.get(format, {}) | options)
        .load()
    )
