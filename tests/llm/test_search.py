import math
import random

import pytest
from pyspark.sql.functions import col, lit

from postpulse.frames import create_literal_df
from postpulse.llm import queries
from postpulse.llm.search import exact_top_k
from tests.helpers import assert_matches_sql, assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"
EDGE_CASE_VECTORS = [
    *enumerate(
        [None, [], [0.0] * 3, [0.5], [1.0, None], [math.nan], [math.inf, 1.0]], 1000
    ),
    *[(1010, [0.1, 0.9, 0.2, 0.7])] * 2,
    (None, [9.0, 9.0, 9.0]),
]


def reference_nearest_neighbors(rows, query_ids, k):
    quantized = [
        (i, tuple(math.floor(256 * x) for x in vector))
        for i, vector in rows
        if None not in (i, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in {row for row in quantized if row[0] in query_ids}:
        dot_products = [
            (sum(a * b for a, b in zip(query, v)), i)
            for i, v in quantized
            if i != query_id
        ]
        top_k = sorted(
            (-max(1 - 2**63, min(score, 2**63 - 1)), i) for score, i in dot_products
        )[:k]
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(
    ("n", "huge"),
    [(300, []), (2, []), (40, [(1011, [1e30, -1e30, 0.3]), (1012, [3e6 + 0.1] * 3)])],
    ids=["ties", "fewer than k", "beyond doubles"],
)
def test_top_k_matches_full_sort(spark, n, huge):
    rng = random.Random(0)
    rows = [
        (i, [rng.uniform(-1, 1) if i % 3 else 0.9 for _ in range(3)]) for i in range(n)
    ]
    rows = rng.sample(rows, n) + EDGE_CASE_VECTORS + huge
    query_ids = [*range(0, n, 7), *range(1000, 1013)]
    vectors_df = create_literal_df(spark, rows, SCHEMA).withColumns(
        {"score": lit(1), "block": lit(1)}
    )
    result_df = exact_top_k(
        vectors_df, vectors_df.where(col("vec_id").isin(query_ids)), 8, block_queries=30
    )
    assert_same_rows(result_df, reference_nearest_neighbors(rows, query_ids, 8))


def test_nearest_vectors_match_sql_on_sample_data(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.equivalent_sql("nearest_vectors"))
