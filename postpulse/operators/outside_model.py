"""Score posts with an external Python sentiment model.

A model is supplied as a loader: a picklable, zero-argument callable that returns a function
mapping a batch of cleaned texts to their polarities. The loader runs once per task on the executor,
so the model itself is never serialized with the job and does not need to be picklable.
"""

import logging
import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from postpulse.frames import with_columns_evaluated_once
from postpulse.operators.sentiment import (
    MAX_SCORE,
    NEGATED_WEIGHT,
    NEGATORS,
    DEFAULT_WEIGHT,
)
from postpulse.operators.text import clean_text
from postpulse.presets import STARTER_LEXICON

log = logging.getLogger(__name__)

Model = Callable[[Sequence[str]], Sequence[float]]
ModelLoader = Callable[[], Model]

STARTER_EMOJI = {
    **dict.fromkeys("😀😂😊😍👍🎉🔥❤", 600),
    **dict.fromkeys("😞😡😢😭👎💔🤮", -600),
}


def score_with_model(posts: DataFrame, load_model: ModelLoader) -> DataFrame:
    """Add ``clean_text`` and its predicted ``polarity``; both are null for null text.

    Texts are scored in Arrow batches and deduplicated within each batch. A failing batch is split
    in half recursively to isolate the failing texts, which get a null polarity and the error type
    in ``fault``. The job fails if the model cannot be loaded.
    """

    def score_batch(
        model: Model, texts: list[str]
    ) -> dict[str, tuple[float, str | None]]:
        try:
            scored = zip(texts, map(float, model(texts)), strict=True) if texts else ()
            return {
                text: (p, "NotANumber" if math.isnan(p) else None) for text, p in scored
            }
        except Exception as error:
            if len(texts) == 1:
                return {texts[0]: (math.nan, type(error).__name__)}
        return score_batch(model, texts[::2]) | score_batch(model, texts[1::2])

    @pandas_udf("polarity double, fault string")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for texts in batches:
            predictions = score_batch(model, texts.dropna().unique().tolist())
            rows = [predictions.get(text, (math.nan, None)) for text in texts]
            yield pd.DataFrame(rows, columns=["polarity", "fault"])

    scored = with_columns_evaluated_once(
        clean_text(posts), _outcome=predict("clean_text")
    )
    output_cols = {name: col("_outcome")[name] for name in ("polarity", "fault")}
    return scored.withColumns(output_cols).drop("_outcome")


def drop_failed_predictions(scored: DataFrame) -> DataFrame:
    """Log failure counts and drop the failed rows. ``scored`` should be cached or materialized."""
    has_error = col("fault").isNotNull()
    for error_type, count in sorted(
        scored.where(has_error).groupBy("fault").count().collect()
    ):
        log.warning("skipped %d posts that the model failed on: %s", count, error_type)
    return scored.where(~has_error)


def word_share_model(
    positive: Sequence[str] = ("good", "great", "love", "😀", "👍"),
    negative: Sequence[str] = ("bad", "awful", "hate", "😞", "👎"),
) -> ModelLoader:
    """Return a loader for a baseline model: (positive words - negative words) / total words.

    The model raises ``ValueError`` for empty text, where the ratio is undefined.
    """

    def compute_polarity(text: str) -> float:
        if not text:
            raise ValueError("there is no text to score")
        words = text.lower().split(" ")
        return sum((word in positive) - (word in negative) for word in words) / len(
            words
        )

    return lambda: lambda texts: [compute_polarity(text) for text in texts]


def textblob_model() -> ModelLoader:
    """Return a loader for TextBlob's polarity model. Requires ``textblob`` on the executors."""

    def load() -> Model:
        try:
            from textblob import TextBlob
        except ImportError as error:
            raise ImportError(
                "install textblob on the executors to use this model"
            ) from error
        return lambda texts: [TextBlob(text).polarity for text in texts]

    return load


def starter_model(scores: Mapping[str, int] | None = None) -> ModelLoader:
    """Return a loader for a small word and emoji lexicon model with no extra dependencies."""
    scores = dict(scores or STARTER_LEXICON | STARTER_EMOJI)
    pattern = re.compile(rf"(\b(?:{'|'.join(NEGATORS)}|\w+n['’]t) )?(\w+|[^\w\s])")

    def compute_polarity(text: str) -> float:
        weighted_scores = [
            scores[word] * (NEGATED_WEIGHT if negator else DEFAULT_WEIGHT)
            for negator, word in pattern.findall(text.lower())
            if word in scores
        ]
        return sum(weighted_scores) / (
            DEFAULT_WEIGHT * MAX_SCORE * max(len(weighted_scores), 1)
        )

    return lambda: lambda texts: [compute_polarity(text) for text in texts]
