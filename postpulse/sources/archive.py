"""Reader that parses the dash-delimited text archive back into posts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    get,
    lit,
    nvl,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postpulse.formats import ARCHIVE_RULE
from postpulse.functions.text import lines

_FRAGMENT_SCHEMA = (
    "file bigint, file_size bigint, block bigint, piece bigint, bytes bigint, "
    "lines array<string>, closed boolean, is_whole boolean"
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per archived record, with ``text`` (its lines joined by LF) and ``n_lines``.

    A line that exactly matches the delimiter ends a record; lines after a file's last delimiter
    form an incomplete record and are dropped. Files of any size are read in parallel blocks.
    Records contained in one batch of lines are assembled as it is read. Only the fragments at
    batch boundaries are shuffled, to be merged with those from the file's other batches.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block"),
        (octet_length("value") + 1).alias("bytes"),
        posexplode(lines("value")).alias("place", "line"),
    )
    fragments = _split_into_fragments(
        lines_df.withColumn("bytes", col("bytes") * (col("place") == 0).cast("int"))
    )
    boundary_fragments = _restore_leading_bom(fragments.where(~col("is_whole")))
    records = (
        fragments.where("is_whole")
        .select("lines")
        .union(_merge_boundary_fragments(boundary_fragments))
    )
    return records.select(
        array_join("lines", "\n").alias("text"), size("lines").alias("n_lines")
    )


def _split_into_fragments(lines_df: DataFrame) -> DataFrame:
    """Split each Arrow batch on delimiters. A window function would shuffle every line."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_fragments = 0
        for batch in filter(len, batches):
            file, block, sizes = (
                batch[name].to_numpy() for name in ("file", "block", "bytes")
            )
            is_delimiter = pc.equal(batch["line"], ARCHIVE_RULE).to_numpy(
                zero_copy_only=False
            )
            is_block_start = np.append(
                True, (file[1:] != file[:-1]) | (block[1:] != block[:-1])
            )
            starts = np.flatnonzero(is_block_start | np.roll(is_delimiter, 1))
            bounds = np.append(starts, len(batch))
            offsets = pa.array(
                np.append(0, np.cumsum(~is_delimiter))[bounds], pa.int32()
            )
            is_terminated = is_delimiter[bounds[1:] - 1]
            is_first = is_block_start[starts]
            # Defer the second fragment too: the first may only match the delimiter because Spark
            # stripped a leading BOM.
            is_complete = is_terminated & ~is_first & ~np.roll(is_first, 1)
            bytes_read = np.zeros(len(starts), np.int64)
            bytes_read[is_first] = np.add.reduceat(
                sizes, starts[is_first], dtype=np.int64
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(starts)
                        for name in ("file", "file_size", "block")
                    },
                    "piece": n_fragments + np.arange(len(starts)),
                    "bytes": bytes_read,
                    "lines": pa.ListArray.from_arrays(
                        offsets, batch["line"].filter(~is_delimiter)
                    ),
                    "closed": is_terminated,
                    "is_whole": is_complete,
                }
            )
            n_fragments += len(starts)

    return lines_df.mapInArrow(split_batches, _FRAGMENT_SCHEMA)


def _restore_leading_bom(fragments: DataFrame) -> DataFrame:
    """Restore the U+FEFF that Spark strips from the start of a file as a byte order mark (BOM).

    A stripped BOM is detected when the file size exceeds the total bytes of the lines read.
    """
    has_missing_bytes = col("file_size") > F.sum("bytes").over(
        Window.partitionBy("file")
    )
    file_window = Window.partitionBy("file").orderBy("block", "piece")
    first_line = concat(lit("\ufeff"), nvl(get("lines", 0), lit(ARCHIVE_RULE)))
    restored_lines = array_prepend(F.slice("lines", 2, size("lines")), first_line)
    bom_stripped = col("lost")
    is_delimiter_only = size("lines") == 0
    return fragments.withColumn(
        "lost", has_missing_bytes & (row_number().over(file_window) == 1)
    ).withColumns(
        {
            "lines": when(bom_stripped, restored_lines).otherwise(col("lines")),
            "closed": col("closed") & ~(bom_stripped & is_delimiter_only),
        }
    )


def _merge_boundary_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each file's consecutive boundary fragments into delimiter-terminated records."""
    file_window = Window.partitionBy("file").orderBy("block", "piece")
    sorted_fragments = sort_array(collect_list(struct("block", "piece", "lines")))
    return (
        fragments.withColumn(
            "record", count_if("closed").over(file_window) - col("closed").cast("int")
        )
        .groupBy("file", "record")
        .agg(
            flatten(sorted_fragments["lines"]).alias("lines"),
            F.max("closed").alias("closed"),
        )
        .where("closed")
        .select("lines")
    )
