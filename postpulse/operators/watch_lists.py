"""Match post tokens against watch list terms.

The terms are a Python list, or a table of ``list_name``, ``term``, ``added_at`` and ``removed_at``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, greatest, lower, size

from postpulse.frames import with_columns_evaluated_once
from postpulse.functions.text import normalize_terms, tokens, matching_tokens


def explode_watched(
    df: DataFrame, terms: Iterable[str], column: str = "text"
) -> DataFrame:
    """Add ``term``, with one row per token that equals one of ``terms``."""
    tokenized = df.withColumn("term", explode(tokens(column)))
    return tokenized.where(col("term").isin(normalize_terms(terms)))


def with_watched_tokens(posts: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Keep posts with a token in ``terms``, and add the matching tokens as a ``terms`` column."""
    return with_columns_evaluated_once(
        posts, terms=matching_tokens("text", terms)
    ).where(size("terms") > 0)


def normalize_entries(watch_terms: DataFrame) -> DataFrame:
    """Drop empty terms and lowercase the rest for matching. Whitespace is not trimmed."""
    return watch_terms.where(col("term") != "").withColumn("term", lower("term"))


def watched_terms(watch_terms: DataFrame) -> DataFrame:
    """Return the distinct ``term`` values across all lists, including removed terms."""
    return normalize_entries(watch_terms).select("term").distinct()


def build_watch_intervals(watch_terms: DataFrame) -> DataFrame:
    """Build half-open validity intervals [``since``, ``until``) for each list and term.

    Each start is clamped to the latest end of the preceding entries for that list and term, so
    the intervals are disjoint even when entries are duplicated or overlap.
    """
    intervals = normalize_entries(watch_terms).select(
        "list_name",
        "term",
        coalesce("added_at", expr("TIMESTAMP_NTZ '-99999-01-01'")).alias("since"),
        coalesce("removed_at", expr("TIMESTAMP_NTZ '+99999-01-01'")).alias("until"),
    )
    preceding = (
        Window.partitionBy("list_name", "term")
        .orderBy("since", "until")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    clamped = intervals.withColumn(
        "since", greatest("since", F.max("until").over(preceding))
    )
    return clamped.where(col("since") < col("until"))


def find_watched_occurrences(posts: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Return ``list_name``, ``term`` and ``ts`` per token and list watching it at post time."""
    occurrences = posts.select("ts", explode(tokens("text")).alias("term"))
    return (
        occurrences.join(build_watch_intervals(watch_terms), "term")
        .where((col("since") <= col("ts")) & (col("ts") < col("until")))
        .select("list_name", "term", "ts")
    )
