"""Text classifiers for sentiment (trained on human ratings) and topic (trained on tagged posts)."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    pmod,
    regexp_replace,
    size,
    transform,
    when,
)

from postpulse.functions.columns import bind_once
from postpulse.functions.constants import string_array
from postpulse.functions.text import HASHTAG
from postpulse.learning.features import content_terms, mark_negated
from postpulse.learning.held_out import is_held_out, report_accuracy
from postpulse.operators.filters import filter_language
from postpulse.operators.ratings import compute_majority_verdicts, get_rated_texts
from postpulse.operators.topics import Topics
from postpulse.sources.tables import read_table
from postpulse.storage.files import Files
from postpulse.storage.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

log = logging.getLogger(__name__)

TERM_BUCKETS = 1 << 20

# Appended to every text's terms so that the vocabulary is never empty.
_SENTINEL_TERM = "<text>"


class TextClassifier:
    """Naive Bayes classifier over the distinct terms in the ``text`` column.

    Feature hashing into ``TERM_BUCKETS`` buckets bounds the model size without dropping any term.
    Training takes a small, fixed number of passes. Prediction needs no shuffle, so it also works
    on streaming DataFrames.
    """

    def __init__(self, model: PipelineModel):
        self._model = model

    @classmethod
    def train(cls, examples: DataFrame, label_col: str) -> TextClassifier | None:
        """Train on deduplicated examples to predict ``label_col``. Return None for empty input."""
        examples = _with_terms(examples).select(
            "post_id", "_terms", col(label_col).alias("_label")
        )
        examples, metrics = materialize_with_metrics(
            examples.distinct(), "examples", n=count("*")
        )
        if metrics["n"] == 0:
            return None
        stages = [
            StringIndexer(
                inputCol="_label", outputCol="_class", stringOrderType="alphabetAsc"
            ),
            # The vocabulary can fit every bucket but omits unused ones, which must not be smoothed.
            CountVectorizer(
                inputCol="_terms",
                outputCol="_features",
                binary=True,
                vocabSize=TERM_BUCKETS,
            ),
            NaiveBayes(labelCol="_class", featuresCol="_features"),
        ]
        # Limit the partition count, since each partition emits a vocabulary-sized sum per class.
        num_partitions = examples.sparkSession.sparkContext.defaultParallelism
        return cls(Pipeline(stages=stages).fit(examples.coalesce(num_partitions)))

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self._model.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely label as ``predicted`` and its probability as ``confidence``."""
        indexer, vectorizer, classifier = self._model.stages
        return classifier.transform(vectorizer.transform(_with_terms(df))).select(
            *df.columns,
            get(string_array(indexer.labels), col("prediction").cast("int")).alias(
                "predicted"
            ),
            array_max(vector_to_array("probability")).alias("confidence"),
        )


def _with_terms(df: DataFrame) -> DataFrame:
    terms = bind_once(content_terms(coalesce("text", lit(""))), mark_negated)
    hashes = transform(
        terms, lambda term: pmod(F.hash(term), TERM_BUCKETS - 1).cast("string")
    )
    return df.withColumn("_terms", array_append(hashes, _SENTINEL_TERM))


def _train_and_predict(
    texts: DataFrame,
    labelled: DataFrame,
    label_col: str,
    model_path: str,
    fallback: str | None,
) -> DataFrame:
    """Train on ``labelled`` posts outside the holdout set and predict labels for all ``texts``."""
    classifier = TextClassifier.train(
        labelled.where(~is_held_out("post_id")), label_col
    )
    if classifier is None:
        log.warning("no post to learn %s from; no model was saved", label_col)
        fallback_cols = {
            "predicted": lit(fallback).cast("string"),
            "confidence": lit(0.0),
        }
        return texts.drop("text").distinct().withColumns(fallback_cols)
    classifier.save(model_path)
    return classifier.predict(texts).drop("text").distinct()


def _store_and_evaluate(
    predictions: DataFrame, label_col: str, model_path: str
) -> DataFrame:
    """Materialize the predictions and report holdout accuracy, computed in the same pass."""
    predictions = predictions.select(
        "post_id",
        label_col,
        is_held_out("post_id").alias("held_out"),
        "predicted",
        "confidence",
    )
    is_test = col("held_out") & col(label_col).isNotNull()
    predictions, metrics = materialize_with_metrics(
        predictions,
        "predictions",
        tested=count_if(is_test),
        right=count_if(is_test & (col("predicted") == col(label_col))),
    )
    report_accuracy(predictions.sparkSession, model_path, **metrics)
    return predictions


def _english_texts(posts: DataFrame) -> DataFrame:
    return (
        filter_language(posts).where(col("text").isNotNull()).select("post_id", "text")
    )


def train_sentiment_classifier(
    posts: DataFrame, ratings: DataFrame, model_path: str
) -> DataFrame:
    """Train on the raters' majority ``verdict``, save the model and classify all English posts."""
    Files(posts.sparkSession).require_new(model_path)
    texts = _english_texts(posts)
    verdicts = materialize(compute_majority_verdicts(ratings), "verdicts")
    rated = get_rated_texts(texts, verdicts)
    predictions = _train_and_predict(
        texts, rated, "verdict", model_path, fallback="neutral"
    )
    return _store_and_evaluate(
        predictions.join(verdicts, "post_id", "left"), "verdict", model_path
    )


def train_sentiment_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a three-class sentiment model on human ratings and classify all English posts."""
    return train_sentiment_classifier(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "post_ratings"),
        output or new_scratch_path(spark, "sentiment_model"),
    )


def train_topic_classifier(
    posts: DataFrame, topics: Topics, model_path: str
) -> DataFrame:
    """Train on posts with exactly one topic, save the model and classify all English posts.

    Hashtags are stripped to prevent label leakage: the model would just relearn the dictionary.
    """
    Files(posts.sparkSession).require_new(model_path)
    texts = topics.add_topics(_english_texts(posts)).select(
        "post_id",
        when(size("topics") == 1, get("topics", 0)).alias("tagged_topic"),
        regexp_replace("text", HASHTAG, "").alias("text"),
    )
    tagged = texts.where(col("tagged_topic").isNotNull())
    predictions = _train_and_predict(
        texts, tagged, "tagged_topic", model_path, fallback=None
    )
    return _store_and_evaluate(predictions, "tagged_topic", model_path)


def infer_untagged_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a topic classifier and predict the most likely topic for untagged posts."""
    return train_topic_classifier(
        read_table(spark, data_dir, "posts"),
        Topics.stored(spark, data_dir),
        output or new_scratch_path(spark, "topic_model"),
    )
