"""Lexicon-based sentiment scoring.

A word's score is weighted by 2, or by -1 after a negator, so "not good" has half the magnitude
of "good" and the opposite sign. Scores are integers so that "neutral", a sum of exactly zero,
does not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegerType

from postpulse.frames import (
    collect_if_small,
    join_skewed_lookup,
    create_literal_df,
    with_columns_evaluated_once,
)
from postpulse.functions.columns import as_column, bind_once
from postpulse.functions.constants import make_lookup
from postpulse.functions.text import digest, remove_mentions, words
from postpulse.presets import STARTER_LEXICON
from postpulse.sources.tables import SCHEMAS, read_table

SENTIMENTS = ("positive", "neutral", "negative")
NEGATORS = ("not", "no", "never")
MAX_SCORE = 1000
DEFAULT_WEIGHT = 2
NEGATED_WEIGHT = -1

MAX_INLINE_WORDS = 50_000


class Lexicon:
    """A sentiment lexicon backed by a table of ``word`` and ``score``.

    A table of up to ``max_inline_words`` rows is inlined in the query plan: scoring is then
    ``row_local``, needs no shuffle and supports streaming. A larger table is joined instead.
    """

    def __init__(self, table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self.table = table.select("word", "score")
        rows = collect_if_small(self.table, max_inline_words)
        self.row_local = rows is not None
        self._score_of = (
            make_lookup(dict(rows), IntegerType()) if self.row_local else None
        )

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> Lexicon:
        return cls(read_table(spark, data_dir, "lexicon"))

    @classmethod
    def preset(cls, spark: SparkSession) -> Lexicon:
        return cls(
            create_literal_df(spark, STARTER_LEXICON.items(), SCHEMAS["lexicon"])
        )

    def add_points(self, df: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add ``hits`` (match count) and ``points`` (weighted score sum); null for null text."""
        if not self.row_local:
            return self._add_points_by_join(df, as_column(text))
        points = _transform_words(
            text, lambda word, weight: self._score_of(word) * weight
        )
        total = aggregate("_points", lit(0).cast("bigint"), lambda acc, x: acc + x)
        return (
            with_columns_evaluated_once(df, _points=array_compact(points))
            .withColumns({"hits": array_size("_points"), "points": total})
            .drop("_points")
        )

    def _add_points_by_join(self, df: DataFrame, text: Column) -> DataFrame:
        """Score each distinct text once and join the scores back to the input rows."""
        texts = (
            df.select(text.alias("text"))
            .distinct()
            .withColumn("_digest", digest("text"))
        )
        scores = (
            explode_weighted_words(texts, "_digest")
            .join(self.table, "word")
            .groupBy("_digest")
            .agg(
                count("*").cast("int").alias("_hits"),
                F.sum(col("score") * col("weight")).alias("_points"),
            )
        )
        zero = when(text.isNotNull(), 0)
        return (
            join_skewed_lookup(
                df.withColumn("_digest", digest(text)), scores, "_digest", "left"
            )
            .withColumns(
                {"hits": coalesce("_hits", zero), "points": coalesce("_points", zero)}
            )
            .drop("_digest", "_hits", "_points")
        )


def explode_weighted_words(posts: DataFrame, *columns: str) -> DataFrame:
    """Explode the cleaned text into ``word`` and score ``weight`` rows, retaining ``columns``."""
    return posts.select(
        *columns, inline(_transform_words("text", struct)).alias("word", "weight")
    )


def score_polarity(
    posts: DataFrame, lexicon: Lexicon, text: Column | str = "text"
) -> DataFrame:
    """Add ``hits`` and ``polarity``: the mean score in [-1, 1], or 0 if no lexicon word matches."""
    scale = greatest("hits", lit(1)) * float(DEFAULT_WEIGHT * MAX_SCORE)
    scored = lexicon.add_points(posts, text)
    return scored.withColumn("polarity", col("points") / scale).drop("points")


def label_sentiment(scored: DataFrame) -> DataFrame:
    """Add ``sentiment`` from the sign of ``polarity``, preserving nulls."""
    polarity = col("polarity")
    sentiment = (
        when(polarity > 0, "positive")
        .when(polarity == 0, "neutral")
        .when(polarity < 0, "negative")
    )
    return scored.withColumn("sentiment", sentiment)


def with_sentiment(
    posts: DataFrame, lexicon: Lexicon, text: Column | str = "text"
) -> DataFrame:
    """Score polarity and label sentiment in one step."""
    return label_sentiment(score_polarity(posts, lexicon, text))


def sentiment_counts() -> list[Column]:
    """Return one count expression per ``sentiment`` label, aliased to that label."""
    return [count_if(col("sentiment") == label).alias(label) for label in SENTIMENTS]


def follows_negator(terms: Column, position: Column) -> Column:
    """Check whether the word before ``position`` in the ``terms`` array is a negator."""
    return get(terms, position - 1).isin(*NEGATORS)


def _transform_words(
    text: Column | str, func: Callable[[Column, Column], Column]
) -> Column:
    """Map ``func(word, weight)`` over the words of the cleaned text, returning an array."""

    def transform_array(word_array: Column) -> Column:
        def transform_word(word: Column, position: Column) -> Column:
            is_negated = follows_negator(word_array, position)
            return func(
                word, when(is_negated, NEGATED_WEIGHT).otherwise(DEFAULT_WEIGHT)
            )

        return transform(word_array, transform_word)

    return bind_once(words(remove_mentions(text)), transform_array)
