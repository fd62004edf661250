"""Append-only text sinks: line feeds and the post archive.

Each sink returns a configured writer. Call ``save()`` on a batch writer; pass a streaming
writer to ``StreamJob.start``, and Spark's file sink then appends each micro-batch exactly once.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import concat, lit
from pyspark.sql.streaming import DataStreamWriter

from postpulse.formats import ARCHIVE_RULE

Writer = DataFrameWriter | DataStreamWriter


def build_append_writer(df: DataFrame, path: str, format: str = "parquet") -> Writer:
    """Build a batch or streaming writer that appends ``df`` to the directory ``path``."""
    writer = df.writeStream if df.isStreaming else df.write.mode("append")
    return writer.format(format).option("path", path)


def sink_lines(df: DataFrame, path: str, column: Column | str = "line") -> Writer:
    """Write a text column as LF-terminated UTF-8 lines, for ``source_lines`` to read.

    Nulls are dropped because they would be read back as empty lines.
    """
    return build_append_writer(df.select(column).dropna(), path, "text")


def format_archive_record(text: Column | str = "text", end: str = "\n") -> Column:
    """Format a post as an archive record: its unescaped text followed by a delimiter line."""
    return concat(text, lit(f"\n{ARCHIVE_RULE}{end}")).alias("record")


def sink_archive(posts: DataFrame, path: str, format: str = "text") -> Writer:
    """Append posts to an archive: delimited records for ``text``, all columns for other formats."""
    if format == "text":
        return sink_lines(posts, path, format_archive_record(end=""))
    return build_append_writer(posts, path, format)
