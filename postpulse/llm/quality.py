"""Score document quality with boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from postpulse.llm.arrays import TextBlock, list_array
from postpulse.llm.boosting import Forest, fit_forest
from postpulse.llm.corpus import labelled_sample, sanitize_utf8
from postpulse.llm.statistics import text_statistics

MAX_EXAMPLES = 40_000

FEATURE_NAMES = tuple(text_statistics(TextBlock.of(pa.array([""]))))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> Forest:
    """Train a classifier on ``labels``, which has ``doc_id`` and ``label_col`` (1 = high quality).

    The model is fitted on a deterministic sample of at most ``max_examples`` distinct texts, using
    only the text features in ``FEATURE_NAMES``. Rows with a null id or label are ignored. With no
    training examples, every score is 0.5.
    """
    labels_df = labels.select("doc_id", (col(label_col).cast("int") > 0).alias("label"))
    sample_df = labelled_sample(
        docs, labels_df, max_examples, arrow_udf(_extract_features, "array<double>")
    )
    examples = sample_df.toArrow().sort_by("draw")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_forest(features, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add or replace ``score``, the probability (0 to 1) that the whole text is high quality.

    Rows are scored independently, without a shuffle. Null text is scored as an empty string.
    """

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_feature_matrix(texts)))

    return docs.withColumn("score", predict_quality(sanitize_utf8()))


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    blocks = [
        list(text_statistics(block).values()) for block in TextBlock.of(texts).blocks()
    ]
    return np.concatenate(
        [np.empty((0, len(FEATURE_NAMES))), *map(np.column_stack, blocks)]
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    return list_array(
        _feature_matrix(texts).ravel(), len(FEATURE_NAMES) * np.arange(len(texts) + 1)
    )
