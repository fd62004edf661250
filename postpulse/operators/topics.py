"""Assign posts to topics using a hashtag dictionary."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    size,
    struct,
)

from postpulse.formats import KEY_SEPARATOR
from postpulse.frames import create_literal_df
from postpulse.operators.matching import TermIndex
from postpulse.presets import COMPANY_TAGS
from postpulse.sources.tables import SCHEMAS, read_table

_PAIR_BLOCKS = 64


class Topics:
    """A topic dictionary backed by a table of ``topic`` and ``tag``.

    A text matches a topic, at most once, if it contains any of the topic's tags as a
    case-insensitive substring. ``limits`` are forwarded to :class:`TermIndex`.
    """

    def __init__(self, table: DataFrame, **limits: int):
        self.table = table.select("topic", lower("tag").alias("tag"))
        self._limits = limits

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> Topics:
        return cls(read_table(spark, data_dir, "topic_tags"))

    @classmethod
    def preset(cls, spark: SparkSession) -> Topics:
        rows = [(topic, tag) for topic, tags in COMPANY_TAGS.items() for tag in tags]
        return cls(create_literal_df(spark, rows, SCHEMAS["topic_tags"]))

    @property
    def row_local(self) -> bool:
        """Whether :meth:`add_topics` runs without a shuffle and therefore supports streaming."""
        return self._topic_index.row_local

    def names(self) -> DataFrame:
        """Return the distinct ``topic`` values."""
        return self.table.select("topic").distinct()

    def only(self, topic: str) -> Topics:
        """Return the dictionary filtered to a single topic."""
        return Topics(self.table.where(col("topic") == topic), **self._limits)

    def pairs(self) -> DataFrame:
        """Return all topic pairs where ``topic_a`` < ``topic_b``."""
        all_pairs = self.each_with(self.names().toDF("topic_a")).toDF(
            "topic_a", "topic_b"
        )
        return all_pairs.where(col("topic_a") < col("topic_b"))

    def each_with(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with every ``topic``, for reports that must list all topics."""
        replicated = df.withColumn(
            "_block", explode(sequence(lit(0), lit(_PAIR_BLOCKS - 1)))
        )
        names = self.names().withColumn("_block", pmod(F.hash("topic"), _PAIR_BLOCKS))
        return replicated.join(names, "_block").drop("_block")

    def add_topics(
        self, df: DataFrame, text: Column | str = "text", output_column: str = "topics"
    ) -> DataFrame:
        """Add the matching topics as a sorted array, which is empty for null text."""
        return self._topic_index.add_matches(df, text, output_column)

    def add_tag_hits(self, df: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add ``tag_hits``: a sorted array with one struct per matching topic and tag.

        Each struct has ``topic``, ``tag`` and ``entries``, the pair's row count in the dictionary.
        """
        return self._tag_index.add_matches(df, text, "tag_hits")

    @cached_property
    def _topic_index(self) -> TermIndex:
        entries = self.table.select(
            col("tag").alias("term"), col("topic").alias("value")
        )
        return TermIndex(entries, **self._limits)

    @cached_property
    def _tag_index(self) -> TermIndex:
        counts = self.table.groupBy("topic", "tag").agg(
            count("*").cast("int").alias("entries")
        )
        hit = struct("topic", "tag", "entries")
        entries = counts.select(col("tag").alias("term"), hit.alias("value"))
        return TermIndex(entries, **self._limits)


def filter_topic_posts(posts: DataFrame, topics: Topics) -> DataFrame:
    """Keep posts that match at least one topic, and add their ``topics``."""
    return topics.add_topics(posts).where(size("topics") > 0)


def explode_topics(df: DataFrame) -> DataFrame:
    """Explode ``topics`` into one row per ``topic`` and drop the array."""
    return df.withColumn("topic", explode("topics")).drop("topics")


def union_topics(df: DataFrame, topics: Topics, column: str = "text") -> DataFrame:
    """Return one row per input row and matching ``topic``, using a single scan."""
    return explode_topics(topics.add_topics(df, column))


def filter_topic(df: DataFrame, topics: Topics, column: str = "line") -> DataFrame:
    """Keep rows that contain any dictionary tag as a substring, so #applepie matches #apple."""
    return (
        topics.add_topics(df, column, "_topics")
        .where(size("_topics") > 0)
        .drop("_topics")
    )


def topic_hit_count(df: DataFrame, topics: Topics, column: str = "line") -> DataFrame:
    """Add ``hits``: the number of matching dictionary entries, including duplicate entries."""
    hits = aggregate("tag_hits", lit(0), lambda acc, hit: acc + hit.entries)
    return topics.add_tag_hits(df, column).withColumn("hits", hits).drop("tag_hits")


def topic_key(sentiment: Column | str, topic: Column | str) -> Column:
    return concat(sentiment, lit(KEY_SEPARATOR), topic)


def project_topic_key(df: DataFrame) -> DataFrame:
    """Add ``key``, such as ``positive|Apple``, from ``sentiment`` and ``topic``."""
    return df.withColumn("key", topic_key("sentiment", "topic"))
