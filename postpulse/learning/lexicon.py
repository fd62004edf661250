"""Train a sentiment lexicon on labels produced by another model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    rint,
    when,
)

from postpulse.functions.text import words
from postpulse.learning.held_out import is_held_out, report_accuracy
from postpulse.operators.labelled import decode_lines
from postpulse.operators.sentiment import MAX_SCORE
from postpulse.sources.tables import read_table
from postpulse.storage.files import Files
from postpulse.storage.scratch import materialize_with_metrics, new_scratch_path


def parse_polar_examples(lines: DataFrame) -> DataFrame:
    """Parse valid, non-neutral labelled lines into ``line_id``, ``is_positive`` and ``text``."""
    return (
        decode_lines(lines)
        .where((col("status") == "ok") & (col("label") != "neutral"))
        .select("line_id", (col("label") == "positive").alias("is_positive"), "text")
    )


def _explode_distinct_words(examples: DataFrame) -> DataFrame:
    """Return one row per line and distinct word. A line with no words gets a null word."""
    word = explode_outer(array_distinct(words("text"))).alias("word")
    return examples.select("line_id", "is_positive", word)


def fit_word_scores(
    examples: DataFrame, min_lines: int = 3, smoothing: float = 4
) -> DataFrame:
    """Compute a polarity score for each word that appears in at least ``min_lines`` lines.

    The two classes are first reweighted to equal size, so a word used evenly in both scores zero.
    ``smoothing`` is a neutral pseudocount added to each word, shrinking rare words toward zero.
    """
    is_positive = col("is_positive")
    counts = (
        _explode_distinct_words(examples)
        .where(col("word").isNotNull())
        .groupBy("word")
        .agg(
            count_if(is_positive).alias("positive"),
            count_if(~is_positive).alias("negative"),
        )
        .where(col("positive") + col("negative") >= min_lines)
    )
    counts, totals = materialize_with_metrics(
        counts, "word_labels", positive=F.sum("positive"), negative=F.sum("negative")
    )
    mean_total = sum(total or 0 for total in totals.values()) / 2
    positive, negative = (
        col(label) * (mean_total / (totals[label] or 1))
        for label in ("positive", "negative")
    )
    polarity = (positive - negative) / (positive + negative + smoothing)
    return counts.withColumn("score", rint(MAX_SCORE * polarity).cast("int"))


def count_correct_predictions(
    examples: DataFrame, lexicon: DataFrame
) -> tuple[int, int]:
    """Return the total line count and the number whose summed score matches the label's sign."""
    line_scores = (
        _explode_distinct_words(examples)
        .join(lexicon.select("word", "score"), "word", "left")
        .groupBy("line_id", "is_positive")
        .agg(coalesce(F.sum("score"), lit(0)).alias("points"))
    )
    is_correct = when(col("is_positive"), col("points") > 0).otherwise(
        col("points") < 0
    )
    return tuple(line_scores.agg(count("*"), count_if(is_correct)).first())


def learn_lexicon(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a lexicon on the labelled feed so that scoring no longer needs the labelling model."""
    path = Files(spark).require_new(output or new_scratch_path(spark, "lexicon"))
    examples = parse_polar_examples(read_table(spark, data_dir, "labelled_lines"))
    scores = fit_word_scores(examples.where(~is_held_out("line_id")))
    scores.select("word", "score").write.parquet(path)
    report_accuracy(
        spark,
        path,
        *count_correct_predictions(examples.where(is_held_out("line_id")), scores)
    )
    return scores
