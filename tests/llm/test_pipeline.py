"""Test the pipeline end to end and every query on empty tables. The toxic text is synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from postpulse.llm import queries
from postpulse.llm.corpus import store
from tests.helpers import read_rows
from tests.llm.corpora import (
    make_corpus,
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
)


def test_each_stage_removes_expected_content(spark, sample_dir):
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 3000)
    passage = generate_text(rng, 60)
    benchmark_text = read_rows(sample_dir, "benchmark")[0]["text"]
    rows = [
        (1, f"{generate_text(rng, 50)} you stupid worthless idiot, pathetic loser"),
        (2, duplicate_text),
        (3, f"{duplicate_text} More."),
        (4, f"{generate_text(rng, 200)}<{passage}>"),
        (5, f"{generate_text(rng, 200)}[{passage}]"),
        (6, f"{generate_text(rng, 50)} {benchmark_text}"),
        *make_edge_case_rows(),
    ]
    input_df = docs_df = make_corpus(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    remaining_ids = {doc_id for doc_id, _ in rows}
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, sample_dir), name)
        output_rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes and preserves_other_columns(
            output_rows
        )
        dropped_ids.append(remaining_ids - {row.doc_id for row in output_rows})
        remaining_ids -= dropped_ids[-1]

    assert dropped_ids == [{1}, {3, 9001, 9002}, set(), {6}]
    assert all(row.text is None or row.n_chars == len(row.text) for row in output_rows)
    assert {
        row.doc_id: row.text[-2:] for row in output_rows if row[:2] not in rows
    } == {4: "<>", 5: "[]"}
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert packed_df.where("start = 0").count() == len(output_rows)


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "conversations", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.shard_assignment,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.quality_scores,
        queries.repeated_lines,
        queries.benchmark_leaks,
        queries.near_copies,
        queries.formatted_chats,
        queries.nearest_vectors,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
