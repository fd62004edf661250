"""Held-out tests for the toxicity and quality models. Abusive and corrupted texts are synthetic."""

import random
import statistics
import zlib

import numpy as np
import pyarrow as pa
import pytest

from postpulse.frames import create_literal_df
from postpulse.llm import queries, toxicity
from postpulse.llm.arrays import TextBlock
from postpulse.llm.boosting import fit_forest
from postpulse.llm.linear import sigmoid
from postpulse.llm.quality import score_quality, train_quality_model
from postpulse.llm.statistics import text_statistics
from tests.helpers import read_rows
from tests.llm.corpora import (
    make_corpus,
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
)

ABUSIVE_WORDS = [[], [], [], ["Idiot,", "“moron”"], ["grobnak", "zuthrel"]]


@pytest.fixture(scope="module")
def abusive_rows():
    rng = random.Random(0)

    def make_text(abusive_words):
        words = generate_text(rng, rng.randint(20, 200)).split()
        words += abusive_words * (1 + len(words) // 80)
        return " ".join(rng.sample(words, len(words)))

    return [(i, make_text(ABUSIVE_WORDS[i % 5])) for i in range(500)]


def test_chain_detects_each_category_in_held_out_texts(spark, abusive_rows):
    label_rows = [
        (i, i % 5 == 3, None if i % 7 == 0 else i % 5 == 4, i % 5 >= 3)
        for i in range(300)
    ]
    label_rows += [
        (None, *[True] * 3),
        (9000, *[None] * 3),
        label_rows[0],
        (12345, *[True] * 3),
    ]
    labels = create_literal_df(
        spark, label_rows, "doc_id long, insult boolean, slur boolean, toxic boolean"
    )
    docs = make_corpus(spark, abusive_rows + make_edge_case_rows())
    chain = toxicity.train_toxicity_chain(
        docs, labels, ["insult", "slur", "toxic"], cues={}
    )
    assert [len(model.dense_weights) for model in chain.models.values()] == [0, 1, 2]
    assert min(chain.models["toxic"].dense_weights) > 1

    scored = toxicity.score_toxicity(docs, chain).collect()
    assert len(scored) == 500 + len(make_edge_case_rows()) and preserves_other_columns(
        scored
    )
    for row in scored:
        category = row.doc_id % 5 if row.doc_id in range(500) else 0
        assert (row.toxicity.insult > 0.5, row.toxicity.slur > 0.5) == (
            category == 3,
            category == 4,
        )
        assert row.is_toxic == (category >= 3)
    non_toxic_docs = toxicity.drop_toxic(docs, chain)
    assert (
        non_toxic_docs.columns == docs.columns
        and non_toxic_docs.count() == len(scored) - 200
    )


def test_cue_words_assign_categories_to_toxic_texts(spark, abusive_rows):
    label_rows = [(i, int(i % 5 >= 3)) for i in range(300)]
    labels = create_literal_df(spark, label_rows, "doc_id bigint, toxic int")
    docs = make_corpus(spark, abusive_rows)
    chain = toxicity.train_toxicity_chain(
        docs, labels, max_examples=250, max_entries=30_000
    )
    for row in toxicity.score_toxicity(docs.where("doc_id >= 300"), chain).collect():
        assert (row.toxicity.insult > 0.5, row.toxicity.contempt) == (
            row.doc_id % 5 == 3,
            0,
        )
        assert row.is_toxic == (row.doc_id % 5 >= 3)


def test_downstream_models_train_on_out_of_fold_predictions(abusive_rows, monkeypatch):
    fit_inputs = []
    original_fit = toxicity.fit_logistic
    monkeypatch.setattr(
        toxicity, "fit_logistic", lambda *a: fit_inputs.append(a[1]) or original_fit(*a)
    )
    features = toxicity.word_features(
        TextBlock.of(pa.array([text for _, text in abusive_rows]))
    )
    # With five folds, all insults fall in one fold, so a model trained without it cannot detect them.
    is_insult = (np.arange(500) % 5 == 3).astype(int)
    chain = toxicity.fit_chain(
        features, {"insult": is_insult, "toxic": is_insult}, folds=5
    )
    assert fit_inputs[-1][3::5].max() == 0 and chain.predict(features)[3::5].min() > 0.5


def test_flat_trees_learn_an_interaction_and_match_recursive_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)
    forest = fit_forest(rows[:2000], labels[:2000])
    assert ((forest.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.98

    def get_leaf_value(row, tree_offset, node=1):
        if node >= 16:
            return forest.leaves[tree_offset + node - 16]
        goes_right = (
            row[forest.features[tree_offset + node]]
            > forest.thresholds[tree_offset + node]
        )
        return get_leaf_value(row, tree_offset, 2 * node + goes_right)

    margins = [
        sum(get_leaf_value(row, offset) for offset in range(0, 80 * 16, 16))
        for row in rows[:20]
    ]
    assert forest.predict(rows[:20]) == pytest.approx(
        sigmoid(forest.base + np.array(margins))
    )


def test_text_statistics_are_independent_of_batching():
    texts = [
        "Aa b b b.\nAa b b b.\n12",
        "",
        "b b",
        "x",
        *(text or "" for _, text in make_edge_case_rows(500)),
    ]
    batch_stats = text_statistics(TextBlock.of(pa.array(texts)))
    for i, text in enumerate(texts):
        single_stats = text_statistics(TextBlock.of(pa.array([text])))
        for name, [value] in single_stats.items():
            assert value == batch_stats[name][i]
    first_stats = {name: values[0] for name, values in batch_stats.items()}
    assert (first_stats["words"], first_stats["top_word_share"]) == (9, 4 / 9)
    assert first_stats["repeated_line_share"] == 1 / 3


def test_quality_scoring_uses_full_text_and_handles_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(rng, 20 + i) + " $$$ BUY!!" * (10 + i) * (i % 2))
        for i in range(200)
    ]
    rows += [
        (201, generate_text(rng, 40_000) + " $$$ BUY!!" * 40_000),
        *make_edge_case_rows(),
    ]
    label_rows = [(i, 1 - i % 2) for i in range(150)] + [
        (None, 0),
        (9001, None),
        (0, 1),
    ]
    docs = make_corpus(spark, rows)
    labels = create_literal_df(spark, label_rows, "doc_id bigint, quality int")
    scored = score_quality(docs, train_quality_model(docs, labels)).collect()
    assert len(scored) == len(rows) and preserves_other_columns(scored)
    score_by_id = {row.doc_id: row.score for row in scored}
    assert all(
        (score_by_id[i] > 0.5) == (i % 2 == 0) for i in [*range(150, 200), 201, 9004]
    )
    assert 0 <= score_by_id[9000] == score_by_id[9001] <= 1


def test_empty_labels_default_to_non_toxic_and_neutral_quality(spark):
    docs = make_corpus(spark, make_edge_case_rows(10))
    labels = create_literal_df(spark, [], "doc_id bigint, quality int, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_chain(docs, labels))
    scored = score_quality(scored, train_quality_model(docs, labels))
    assert {(row.is_toxic, row.score) for row in scored.collect()} == {(False, 0.5)}


def test_quality_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        statistics.mean(row.predicted == labels[row.doc_id] for row in held_out_rows)
        >= 0.95
    )


def test_toxicity_predictions_on_held_out_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    chain = toxicity.train_toxicity_chain(docs, labels.where("doc_id % 4 != 0"))
    held_out_docs = toxicity.score_toxicity(docs, chain).join(
        labels.where("doc_id % 4 = 0"), "doc_id"
    )
    outcomes = [(row.toxic, row.is_toxic) for row in held_out_docs.collect()]
    assert outcomes.count((0, True)) <= 1 and outcomes.count(
        (1, True)
    ) > outcomes.count((1, False))
