"""Per-category toxicity scoring with a classifier chain (Read et al., "Classifier Chains", 2009).

Each category has a linear model whose features are hashed words, word stems and the probabilities
of the preceding categories. Training uses out-of-fold predictions for those probabilities, so each
model learns how reliable the preceding models are on unseen texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    nvl,
    size,
    struct,
    when,
)

from postpulse.functions.text import whole_word_matches
from postpulse.llm.arrays import (
    TextBlock,
    count_terms,
    list_array,
    mix64,
    lengths_to_offsets,
)
from postpulse.llm.corpus import labelled_sample, sanitize_utf8
from postpulse.llm.linear import LinearModel, SparseRows, fit_logistic

MAX_EXAMPLES = 10_000
MAX_ENTRIES = 8_000_000
# Below 0.5 to favour recall: keeping a toxic text costs more than dropping a clean one.
THRESHOLD = 0.25

# Common abusive English words by category. Only used to categorize texts already labelled toxic.
CATEGORY_CUES = {
    "insult": ("idiot", "moron", "stupid", "dumb", "fool", "loser", "clown"),
    "contempt": (
        "scum",
        "trash",
        "garbage",
        "vermin",
        "worthless",
        "disgusting",
        "pathetic",
    ),
}

_FEATURE_BITS = 20
_STEM_BYTES = 6
_L2_PENALTY = 0.03


@dataclass(frozen=True)
class ToxicityChain:
    """One model per category, in prediction order. The last model predicts overall toxicity."""

    models: Mapping[str, LinearModel]

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return probabilities with one row per text and one column per category."""
        probabilities = np.empty((features.shape[0], 0))
        for model in self.models.values():
            probabilities = np.column_stack(
                (probabilities, model.predict(features, probabilities))
            )
        return probabilities


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] = CATEGORY_CUES,
    folds: int = 3,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityChain:
    """Train a classifier chain on ``labels``, which has ``doc_id`` and a 0/1 column per category.

    The last of ``categories`` is overall toxicity, which is often the only label available. Each
    ``cues`` entry not in ``categories`` therefore prepends a derived category, whose positive
    examples are the toxic texts that contain one of its cue words.

    A null label excludes the row from that category only. A category with no positive examples
    has probability 0. Training uses a deterministic sample of distinct, untruncated texts, capped
    at ``max_examples`` texts and ``max_entries`` feature entries in total.
    """
    label_cols = [col(name).cast("int") for name in categories]
    label_array = when(
        coalesce(*label_cols).isNotNull(), array(*(nvl(c, lit(-1)) for c in label_cols))
    )
    derived_cues = {
        name: words for name, words in cues.items() if name not in categories
    }
    features_udf = arrow_udf(
        _extract_features, "struct<columns: array<int>, values: array<float>>"
    )

    def featurize(text: Column) -> Column:
        has_cue = [
            size(whole_word_matches(text, words)) > 0 for words in derived_cues.values()
        ]
        return features_udf(text).withField(
            "has_cue", array(*has_cue).cast("array<int>")
        )

    examples = labels.select("doc_id", label_array.alias("label"))
    sample = labelled_sample(docs, examples, max_examples, featurize)
    targets_col = concat("features.has_cue", "label").alias("known")
    features, target_rows = _collect_training_sample(
        sample.select("draw", "features.*", targets_col), max_entries
    )
    targets = np.array(target_rows).reshape(-1, len(derived_cues) + len(categories)).T
    targets[: len(derived_cues)] = np.where(
        targets[-1] > 0, targets[: len(derived_cues)], targets[-1]
    )
    return fit_chain(
        features, dict(zip([*derived_cues, *categories], targets, strict=True)), folds
    )


def fit_chain(
    features: SparseRows, targets: Mapping[str, np.ndarray], folds: int
) -> ToxicityChain:
    """Fit one model per category, in order. Targets are 1, 0, or -1 for a missing label."""
    if folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    fold_ids = np.arange(features.shape[0]) % folds
    models = {}
    chain_features = np.empty((len(fold_ids), 0))
    for name, target in targets.items():
        models[name] = fit_logistic(
            features, chain_features, target > 0, target >= 0, _L2_PENALTY
        )
        if len(models) == len(targets):
            break
        oof_predictions = np.empty(len(fold_ids))
        for is_held_out in (fold_ids == fold for fold in range(folds)):
            is_train = (target >= 0) & ~is_held_out
            model = fit_logistic(
                features, chain_features, target > 0, is_train, _L2_PENALTY
            )
            oof_predictions[is_held_out] = model.predict(features, chain_features)[
                is_held_out
            ]
        chain_features = np.column_stack((chain_features, oof_predictions))
    return ToxicityChain(models)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``toxicity``, a struct of probabilities by category, and ``is_toxic``.

    A text is toxic if the last category's probability exceeds ``threshold``. Rows are scored
    independently on their full text, without a shuffle. Null text is treated as empty.
    """
    categories = list(chain.models)

    @arrow_udf(f"struct<{', '.join(f'`{name}`: double' for name in categories)}>")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = [
            chain.predict(word_features(block))
            for block in TextBlock.of(texts).blocks()
        ]
        probabilities = np.concatenate([np.empty((0, len(categories))), *chunks])
        return pa.StructArray.from_arrays(list(probabilities.T), categories)

    scored = docs.withColumn("toxicity", predict(sanitize_utf8()))
    return scored.withColumn("is_toxic", col("toxicity")[categories[-1]] > threshold)


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that :func:`score_toxicity` flags as toxic and return the rest unchanged."""
    scored = score_toxicity(
        docs.select("text", struct("*").alias("row")), chain, threshold
    )
    return scored.where(~col("is_toxic")).select("row.*")


def word_features(texts: TextBlock) -> SparseRows:
    """Build hashed word and stem features, weighted by the square root of relative frequency."""
    texts = texts.lower()
    starts, ends = texts.words()
    text_indices = texts.owners(starts)
    long_words = np.flatnonzero(ends - starts > _STEM_BYTES)
    stem_hashes = mix64(
        texts.hashes(starts[long_words], starts[long_words] + _STEM_BYTES)
    )
    rows, columns, counts = count_terms(
        np.concatenate((text_indices, text_indices[long_words])),
        np.concatenate((texts.hashes(starts, ends), stem_hashes)),
        _FEATURE_BITS,
    )
    # Smooth by adding 100 to each text's word count, so one word cannot dominate a short text.
    frequencies = counts / (np.bincount(text_indices, minlength=len(texts)) + 100)[rows]
    return SparseRows(
        rows, columns, np.sqrt(frequencies), (len(texts), 1 << _FEATURE_BITS)
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    chunks = []
    for features in map(word_features, TextBlock.of(texts).blocks()):
        offsets = np.searchsorted(features.rows, np.arange(features.shape[0] + 1))
        columns = list_array(features.columns.astype(np.int32), offsets)
        values = list_array(features.values.astype(np.float32), offsets)
        chunks.append(
            pa.StructArray.from_arrays([columns, values], ["columns", "values"])
        )
    return pa.concat_arrays(chunks)


def _collect_training_sample(
    sample: DataFrame, max_entries: int
) -> tuple[SparseRows, list[list[int]]]:
    """Collect features and targets in ``draw`` order, up to ``max_entries`` feature entries.

    Examples are streamed into preallocated arrays, so the driver holds only one copy of the sample.
    """
    sizes = sample.select("draw", size("columns").alias("n")).toArrow().sort_by("draw")
    draws = sizes["draw"].to_numpy()
    lengths = sizes["n"].to_numpy()
    offsets = lengths_to_offsets(lengths)
    n_rows = np.count_nonzero(offsets[1:] <= max_entries)
    if n_rows < len(draws):
        sample = sample.where(col("draw") < int(draws[n_rows]))

    columns = np.empty(offsets[n_rows], np.int32)
    values = np.empty(offsets[n_rows], np.float32)
    targets = [None] * n_rows
    for example in sample.toLocalIterator():
        row = np.searchsorted(draws, example.draw)
        entries = slice(offsets[row], offsets[row + 1])
        columns[entries], values[entries] = example.columns, example.values
        targets[row] = example.known
    rows = np.repeat(np.arange(n_rows, dtype=np.int32), lengths[:n_rows])
    return SparseRows(rows, columns, values, (n_rows, 1 << _FEATURE_BITS)), targets
