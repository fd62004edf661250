"""Text cleaning and sentiment scoring of stored posts, and evaluation against human ratings."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from postpulse.frames import create_literal_df
from postpulse.operators.labelled import decode_lines, recover_posts
from postpulse.operators.outside_model import (
    ModelLoader,
    score_with_model,
    starter_model,
)
from postpulse.operators.ranking import sum_by_key
from postpulse.operators.ratings import compute_majority_verdicts, get_rated_texts
from postpulse.operators.sentiment import (
    SENTIMENTS,
    Lexicon,
    label_sentiment,
    with_sentiment,
)
from postpulse.operators.text import clean_text
from postpulse.operators.topics import Topics
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import materialize


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stored posts for scoring: strip mentions and attached links, normalize whitespace."""
    return clean_text(read_table(spark, data_dir, "posts")).select(
        "post_id", "clean_text"
    )


def score_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a signed polarity score and sentiment label for each stored post from the lexicon."""
    scored = with_sentiment(
        read_table(spark, data_dir, "posts"), Lexicon.stored(spark, data_dir)
    )
    return scored.select("post_id", "hits", "polarity", "sentiment")


def score_with_outside_model(
    spark: SparkSession, data_dir: str, model_loader: ModelLoader | None = None
) -> DataFrame:
    """Label all cleaned posts with a pluggable, pretrained sentiment model."""
    scored = score_with_model(
        read_table(spark, data_dir, "posts"), model_loader or starter_model()
    )
    return label_sentiment(scored).select(
        "post_id", "clean_text", "polarity", "sentiment", "fault"
    )


def decode_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the labelled line feed, and flag the lines whose label is missing or malformed."""
    decoded = decode_lines(read_table(spark, data_dir, "labelled_lines"))
    return decoded.select("line_id", "text", "label", "status")


def recover_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble posts from the labelled line feed, with their labels and all matching topics."""
    posts = recover_posts(read_table(spark, data_dir, "labelled_lines"))
    return Topics.stored(spark, data_dir).add_topics(posts)


def compute_confusion_matrix(
    posts: DataFrame, ratings: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Count rated posts by majority rating (``verdict``) and predicted label (``scored``).

    All nine combinations have a row. Only the posts that have a verdict are scored.
    """
    rated = get_rated_texts(
        posts, materialize(compute_majority_verdicts(ratings), "verdicts")
    )

    zero_counts = create_literal_df(
        posts.sparkSession,
        product(SENTIMENTS, SENTIMENTS, [0]),
        "verdict string, scored string, n bigint",
    )
    cells = zero_counts.union(
        with_sentiment(rated, lexicon).select("verdict", "sentiment", lit(1))
    )
    share = try_divide("n", F.sum("n").over(Window.partitionBy("verdict")))
    return sum_by_key(cells, ["verdict", "scored"], ["n"]).withColumn("share", share)


def scorer_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of lexicon-based labels against human ratings."""
    return compute_confusion_matrix(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "post_ratings"),
        Lexicon.stored(spark, data_dir),
    )
