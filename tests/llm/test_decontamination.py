"""Tests for benchmark decontamination. The questions and the people in them are fictional."""

import random

import pytest

from postpulse.frames import create_literal_df
from postpulse.llm import queries
from postpulse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    mark_contaminated,
)
from postpulse.session import using_settings
from tests.helpers import read_rows
from tests.llm.corpora import (
    make_corpus,
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
)

format_question = "{0} walks {2} {4} while {1} runs {3} {5}. How far behind {6} is {7} in the end?".format
ORIGINAL_QUESTION = format_question("Ann", "Bo", 3, 12, "miles", "miles", "Bo", "Ann")
SHORT_QUESTION = "which planet has the longest rings"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (8, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "1 2 3 4 5 6 7 8 9"),
    (4, None),
    (None, ""),
]

CONTAMINATED_DOCS = {
    0: (ORIGINAL_QUESTION, 1, 0),
    1: (ORIGINAL_QUESTION.lower().replace(" ", "\n "), 1, 0),
    2: (ORIGINAL_QUESTION.upper().replace(".", ""), 1, 0),
    3: (
        format_question("Émile", "Zed", "seven", "1,200.5", "km", "km", "Zed", "Émile"),
        1,
        5,
    ),
    4: (f"{SHORT_QUESTION.capitalize()}?", 2, 0),
}
CLEAN_DOCS = {
    10: format_question("Cy", "Di", 4, 5, "km", "km", "Ed", "Flo"),
    11: format_question("Cy", "Cy", 4, 5, "km", "km", "Cy", "Cy"),
    12: format_question("Cy", "Di", 4, 5, "km", "hours", "Di", "Cy"),
    13: "Ann walks 3 miles while Bo runs 12 miles.",
    14: "9 8 7 6 5 4 3 2 1",
}


@pytest.fixture(scope="module")
def inputs(spark):
    rng = random.Random(0)
    injected_texts = {
        doc_id: leak[0] for doc_id, leak in CONTAMINATED_DOCS.items()
    } | CLEAN_DOCS
    rows = [
        (i, f"{generate_text(rng, 30)} {text} {generate_text(rng, 9)}")
        for i, text in injected_texts.items()
    ]
    rows += [
        (None, f"{generate_text(rng, 30_000)} {ORIGINAL_QUESTION}"),
        rows[0],
        *make_edge_case_rows(100),
    ]
    return make_corpus(spark, rows), create_literal_df(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    )


def test_flags_only_template_matches_with_consistent_slots(inputs):
    leaks = find_contamination(*inputs).select(
        "doc_id", "item_id", "changed_slots", "coverage"
    )
    actual = map(tuple, leaks.collect())
    expected = [
        (doc_id, *leak[1:], 1.0) for doc_id, leak in CONTAMINATED_DOCS.items()
    ] + [(None, 1, 0, 1.0)]
    assert sorted(actual, key=repr) == expected


def test_preserves_clean_rows(inputs):
    clean_rows = drop_contaminated(*inputs).collect()
    expected = [*CLEAN_DOCS, *(doc_id for doc_id, _ in make_edge_case_rows(1))]
    assert sorted((row.doc_id for row in clean_rows), key=repr) == sorted(
        expected, key=repr
    )
    assert preserves_other_columns(clean_rows)


def get_shuffle_bytes(plan):
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize(
    ("step", "n_rows"), [(mark_contaminated, 51), (drop_contaminated, 50)]
)
def test_clean_texts_are_not_shuffled_when_leaks_cannot_be_broadcast(
    spark, inputs, step, n_rows
):
    rng = random.Random(0)
    rows = [(i, generate_text(rng, 500)) for i in range(50)] + [(50, ORIGINAL_QUESTION)]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(spark, settings):
        result = step(make_corpus(spark, rows), inputs[1])
        assert len(result.collect()) == n_rows
    plan = result._jdf.queryExecution().executedPlan()
    assert 0 < get_shuffle_bytes(plan) < len(rows[0][1])


def leaks_of(spark, item, texts):
    """Return ``changed_slots`` for each text that matches the benchmark item, keyed by index."""
    docs = make_corpus(
        spark, [(i, f"so it begins: {text} so it ends") for i, text in enumerate(texts)]
    )
    leaks = find_contamination(
        docs, create_literal_df(spark, [(1, item)], "item_id bigint, text string")
    )
    return {row.doc_id: row.changed_slots for row in leaks.collect()}


def test_slot_only_item_requires_literal_match(spark):
    item = "Continue: 3, 8, 15, 24, 35, 48, 63, 80, 99, 120"
    texts = [
        item,
        item.lower().replace(",", ";"),
        "Continue: 1, 2, 3, 4, 5, 6, 7, 8, 9, 10",
    ]
    assert leaks_of(spark, item, texts) == {0: 0, 1: 0}


@pytest.mark.parametrize(
    ("item", "other"),
    [
        ("Who painted Mona Lisa?", "Who painted Blue Harbour?"),
        ("Convert 72 miles to kilometers", "Convert 15 miles to kilometers"),
    ],
)
def test_short_item_with_few_non_slot_words_requires_literal_match(spark, item, other):
    assert leaks_of(spark, item, [item, item.lower(), other]) == {0: 0, 1: 0}


def test_trailing_number_list_causes_no_false_negative_or_positive(spark):
    format_median_question = "what is the median: {}".format
    item = format_median_question("1 2 3 4 5 6 7 8 9 10 11 12")
    texts = [format_median_question("5 1 4 4 9 2 6 5 3 5 8 9"), "1 2 3 4 5 6 7 8 9 10"]
    assert leaks_of(spark, item, texts).keys() == {0}


def test_matches_multi_word_slots(spark):
    name_a, name_b = "Mary Ann Lee", "Jean-Luc"
    texts = [
        format_question(
            name_a,
            name_b,
            "Twenty-five",
            "one hundred and six",
            "km",
            "km",
            name_b,
            name_a,
        ),
        format_question(
            "Cy", "Di\n Fox", "1.5 million", "two dozen", "km", "km", "Di Fox", "Cy"
        ),
        format_question(name_a, name_b, 4, 5, "km", "km", name_b, "Mary Ann Roe"),
    ]
    assert leaks_of(spark, ORIGINAL_QUESTION, texts) == {0: 5, 1: 5}
    assert leaks_of(spark, texts[0], [ORIGINAL_QUESTION, texts[0].upper()]) == {
        0: 5,
        1: 0,
    }


def test_empty_benchmark_has_no_leaks(inputs):
    docs, benchmark = inputs
    assert find_contamination(docs, benchmark.limit(0)).count() == 0


def test_detects_leaks_in_sample_documents(spark, sample_dir):
    items = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = queries.benchmark_leaks(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    exact_match_ids = {
        i for i, text in texts.items() if any(item in text for item in items)
    }
    assert (
        len(rows) == len(texts) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    shingles = [
        item[start : start + 40].lower()
        for item in items
        for start in range(len(item) - 40)
    ]
    assert all(
        any(shingle in texts[i].lower() for shingle in shingles) for i in flagged_ids
    )
