"""Aggregation of human sentiment ratings of posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from postpulse.operators.membership import filter_possible_matches
from postpulse.operators.sentiment import SENTIMENTS, sentiment_counts


def compute_majority_verdicts(ratings: DataFrame) -> DataFrame:
    """Return ``post_id`` and ``verdict`` for posts where one sentiment has a strict majority.

    Skipped ratings and duplicate rows are ignored.
    """
    votes = (
        ratings.where(col("sentiment").isin(*SENTIMENTS))
        .select("post_id", "rater_id", "sentiment")
        .distinct()
        .groupBy("post_id")
        .agg(count("*").alias("votes"), *sentiment_counts())
    )
    threshold = col("votes") / 2
    verdict = coalesce(*(when(col(label) > threshold, label) for label in SENTIMENTS))
    return votes.where(verdict.isNotNull()).select("post_id", verdict.alias("verdict"))


def get_rated_texts(posts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return distinct ``post_id``, ``text`` and ``verdict`` for posts with text and a verdict.

    Few posts are rated, so unrated posts are filtered out during the scan, before the shuffle.
    """
    texts = posts.where(col("text").isNotNull()).select("post_id", "text")
    return (
        filter_possible_matches(texts, verdicts, "post_id")
        .distinct()
        .join(verdicts, "post_id")
    )
