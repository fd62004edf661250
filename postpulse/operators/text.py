"""Transformations that derive cleaned text, lines, tokens and grouping keys from posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lower, split

from postpulse.functions.text import lines, normalize_whitespace, remove_mentions


def project_text(posts: DataFrame) -> DataFrame:
    """Select only ``text``, so that no other field is read or extracted."""
    return posts.select("text")


def split_lines(df: DataFrame, column: str = "text") -> DataFrame:
    """Explode the text into one row per ``line``, splitting on CRLF, CR or LF."""
    return df.withColumn("line", explode(lines(column)))


def tokenize(df: DataFrame, column: str = "line") -> DataFrame:
    """Split on single spaces into one row per ``token``, keeping empty tokens."""
    return df.withColumn("token", explode(split(column, " ")))


def project_token_key(tokens: DataFrame) -> DataFrame:
    """Add ``key``: the lowercased token, used for case-insensitive counting."""
    return tokens.withColumn("key", lower("token"))


def strip_mentions(posts: DataFrame) -> DataFrame:
    """Add ``clean_text``: the text with mentions and attached links replaced by spaces."""
    return posts.withColumn("clean_text", remove_mentions("text"))


def collapse_whitespace(df: DataFrame, column: str = "clean_text") -> DataFrame:
    """Collapse consecutive whitespace in ``column`` to a single space and trim the result."""
    return df.withColumn(column, normalize_whitespace(column))


def clean_text(posts: DataFrame) -> DataFrame:
    """Add ``clean_text``: the preprocessed text used as input to a sentiment model."""
    return collapse_whitespace(strip_mentions(posts))
