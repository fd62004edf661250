import random
import zlib
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from postpulse.frames import create_literal_df
from postpulse.llm import queries
from postpulse.llm.sharding import assign_shards, write_shards
from postpulse.session import using_settings
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows


def shard_sizes(assignments):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shards_match_recursive_kd_tree_leaves(spark):
    rng = random.Random(0)
    texts = ["x" * rng.randrange(99) for _ in range(500)]
    rows = [(i, text, rng.random() ** 3, rng.random()) for i, text in enumerate(texts)]

    def extent(node_rows, axis):
        return max(row[axis] for row in node_rows) - min(row[axis] for row in node_rows)

    def assign_leaves(node_rows, first_shard, n):
        if n == 1:
            return [(row[0], first_shard) for row in node_rows]
        axis = max(
            (2, 3), key=lambda axis: extent(node_rows, axis) / extent(rows, axis)
        )
        total_size = sum(len(row[1]) + 1 for row in node_rows)
        running_size = 0
        halves = ([], [])
        for row in sorted(node_rows, key=lambda row: row[axis]):
            halves[
                (running_size + (len(row[1]) + 1) / 2) / total_size > n // 2 / n
            ].append(row)
            running_size += len(row[1]) + 1
        return assign_leaves(halves[0], first_shard, n // 2) + assign_leaves(
            halves[1], first_shard + n // 2, n - n // 2
        )

    docs_df = create_literal_df(
        spark, rows, "doc_id bigint, text string, x double, y double"
    )
    target_size = sum(len(row[1]) + 1 for row in rows) // 5 + 1
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = assign_shards(docs_df, ["x", "y"], target_size).collect()
    assert sorted((row.doc_id, row.shard) for row in assignments) == sorted(
        assign_leaves(rows, 0, 5)
    )
    assert list(shard_sizes(assignments).values()) == pytest.approx(
        [target_size] * 5, abs=100
    )


def test_duplicate_and_edge_case_rows_are_each_written_once(spark, tmp_path):
    non_finite = when(col("doc_id") == 9001, float("nan")).when(
        col("doc_id") > 9003, 1e999
    )
    docs_df = make_corpus(
        spark, [(7, "the same")] * 600 + make_edge_case_rows(30)
    ).withColumns(
        {"number": non_finite, "day": when(col("doc_id") > 9002, date(2025, 1, 1))}
    )
    write_shards(docs_df, str(tmp_path / "shards"), ["size", "number", "day"], shards=4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.drop("shard", "slot").fillna(0.5), docs_df.fillna(0.5).collect()
    )
    size = coalesce(octet_length("text"), lit(0)) + 1
    sizes = shard_sizes(written_df.withColumn("size", size).collect())
    assert list(sizes.values()) == pytest.approx([sizes.total() / 4] * 4, abs=600)


def test_shard_assignment_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    assignments = queries.shard_assignment(spark, sample_dir).collect()
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes") for i, text in texts.items()
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    sizes = shard_sizes(assignments)
    assert [sizes[n] for n in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, rel=0.05
    )
