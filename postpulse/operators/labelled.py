"""Encode and decode the labelled line format: raw post text, five pipes and a sentiment label.

The format has no escaping, so only the last line of a multiline post has the label, and pipes in
the text corrupt it. It is kept for compatibility with existing producers and consumers.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split_part,
    struct,
    when,
)

from postpulse.formats import DELIMITER
from postpulse.operators.sentiment import SENTIMENTS


def encode_labelled(posts: DataFrame) -> DataFrame:
    """Add ``line`` by concatenating ``text``, the delimiter and ``sentiment``."""
    return posts.withColumn("line", concat("text", lit(DELIMITER), "sentiment"))


def filter_labelled(lines: DataFrame) -> DataFrame:
    """Drop the lines that have no delimiter."""
    return lines.where(col("line").contains(DELIMITER))


def decode_label(lines: DataFrame) -> DataFrame:
    """Add ``sentiment`` from the line's second field, without validation; null if missing."""
    return lines.withColumn("sentiment", _label())


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``, ``label`` and ``status`` (``ok``, ``garbled`` or ``unlabelled``)."""
    label = col("label")
    has_two_fields = concat("text", lit(DELIMITER), label) == col("line")
    status = (
        when(label.isNull(), "unlabelled")
        .when(label.isin(*SENTIMENTS) & has_two_fields, "ok")
        .otherwise("garbled")
    )
    return lines.withColumns({"text": _get_field(1), "label": _label()}).withColumn(
        "status", status
    )


def _get_field(position: int) -> Column:
    return split_part("line", lit(DELIMITER), lit(position))


def _label() -> Column:
    return when(col("line").contains(DELIMITER), _get_field(2))


def recover_posts(lines: DataFrame, block_ids: int = 1 << 16) -> DataFrame:
    """Reassemble lines into posts.

    Returns ``line_id``, ``received_at``, ``n_lines``, ``text`` and ``label``. Lines with the same
    arrival time are ordered by id, and a post ends at the next line with a label suffix. Trailing
    lines form an unlabelled post. Any number of lines can share an arrival time, so the last line
    of a post is searched for within blocks of ``block_ids`` ids first, then across blocks.
    """
    suffix_pattern = f"{re.escape(DELIMITER)}({'|'.join(SENTIMENTS)})\\z"
    parsed_lines = lines.select(
        "received_at",
        "line_id",
        call_function("div", "line_id", lit(block_ids)).alias("block"),
        regexp_replace("line", suffix_pattern, "").alias("line"),
        nullif(regexp_extract("line", suffix_pattern, 1), lit("")).alias("label"),
    )
    min_end_id = F.min(when(col("label").isNotNull(), col("line_id")))
    desc_window = Window.partitionBy("received_at").orderBy(desc("block"))
    later_end_id = F.min("closer").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_block_end_ids = (
        parsed_lines.groupBy("received_at", "block")
        .agg(min_end_id.alias("closer"))
        .select("received_at", "block", later_end_id.alias("carried"))
        .where(col("carried").isNotNull())
    )
    local_end_id = min_end_id.over(
        Window.partitionBy("received_at", "block").orderBy(desc("line_id"))
    )
    sorted_lines = sort_array(collect_list(struct("line_id", "line")))
    return (
        parsed_lines.join(cross_block_end_ids, ["received_at", "block"], "left")
        .withColumn("closer", coalesce(local_end_id, "carried"))
        .groupBy("received_at", "closer")
        .agg(
            F.min("line_id").alias("line_id"),
            count("*").cast("int").alias("n_lines"),
            array_join(sorted_lines["line"], "\n").alias("text"),
            F.max("label").alias("label"),
        )
        .select("line_id", "received_at", "n_lines", "text", "label")
    )
