"""Term, language and location filters for batch and streaming DataFrames."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower

from postpulse.functions.text import contains_any, normalize_terms
from postpulse.presets import LANGUAGES, Box


def is_inside_box(box: Box | Column) -> Column:
    """Check if ``lon`` and ``lat`` are in the bounding box (inclusive); any null gives false."""
    in_bounds = col("lon").between(box.west, box.east) & col("lat").between(
        box.south, box.north
    )
    return coalesce(in_bounds, lit(False))


def filter_track(posts: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Keep posts whose ``text`` contains a tracked term as a substring, ignoring case."""
    return posts.where(contains_any("text", terms))


def filter_language(
    posts: DataFrame, languages: Iterable[str] = LANGUAGES
) -> DataFrame:
    """Keep posts whose ``lang`` exactly matches one of ``languages``."""
    return posts.where(col("lang").isin(list(languages)))


def filter_dated(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null timestamp."""
    return posts.where(col("ts").isNotNull())


def filter_box(posts: DataFrame, box: Box) -> DataFrame:
    """Keep posts inside the bounding box. All four bounds are pushed down to Parquet scans."""
    return posts.where(col("lon").between(box.west, box.east)).where(
        col("lat").between(box.south, box.north)
    )


def filter_subscription(
    posts: DataFrame,
    terms: Iterable[str] = (),
    languages: Iterable[str] = (),
    box: Box | None = None,
) -> DataFrame:
    """Keep posts in one of the languages that contain a term or fall inside the bounding box.

    Omitted criteria are ignored.
    """
    terms = normalize_terms(terms)
    languages = list(languages)
    predicates = [contains_any("text", terms)] if terms else []
    if box is not None:
        predicates.append(is_inside_box(box))
    if languages:
        posts = filter_language(posts, languages)
    return posts.where(reduce(operator.or_, predicates)) if predicates else posts


def filter_watchlist(tokens: DataFrame, terms: Iterable[str] | DataFrame) -> DataFrame:
    """Keep rows whose whole ``token`` equals a watched term, ignoring case.

    ``terms`` is a list, or a DataFrame with a ``term`` column.
    """
    if isinstance(terms, DataFrame):
        watchlist = terms.where(col("term") != "").select(
            lower("term").alias("_watched")
        )
        return tokens.join(watchlist, lower("token") == col("_watched"), "left_semi")
    return tokens.where(lower("token").isin(normalize_terms(terms)))
