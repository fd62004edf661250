"""Tests that sketch estimates stay within their error bounds, compared with exact counts."""

import math
import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from postpulse.frames import create_literal_df
from postpulse.operators.sketches import FREQUENT_ITEMS_SCHEMA, merge_frequent_items
from postpulse.operators.topics import Topics
from postpulse.plans import authors
from postpulse.plans.feed import approx_delivery_delay
from postpulse.plans.watch_lists import approx_term_lookup
from tests.helpers import fetch_sql_rows


@pytest.fixture(params=["mixed_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count, scale=None):
    return pytest.approx(count, abs=max(2, 0.05 * (scale or count)))


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT received_at::DATE, list_sort(list(date_diff('microsecond', ts, received_at) / 1e6))
        FROM feed_posts WHERE ts IS NOT NULL GROUP BY ALL"""
    delays_by_day = dict(fetch_sql_rows(data_dir, sql))
    rows = approx_delivery_delay(spark, data_dir).collect()
    assert {row.day: row.n for row in rows} == {
        day: len(d) for day, d in delays_by_day.items()
    }
    for day, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n) + 1, n)
            assert (
                delays_by_day[day][low - 1] <= estimate <= delays_by_day[day][high - 1]
            )


def test_term_estimates_never_undercount_and_rarely_exceed_error_bound(spark, data_dir):
    sql = "SELECT term, count(*) FROM post_tokens WHERE term <> '' GROUP BY term"
    counts = Counter(dict(fetch_sql_rows(data_dir, sql)))
    terms = fetch_sql_rows(
        data_dir, "SELECT DISTINCT lower(term) FROM watch_terms WHERE term <> ''"
    )
    rows = approx_term_lookup(spark, data_dir).collect()

    assert sorted((row.term,) for row in rows) == sorted(terms)
    assert {row.total for row in rows} == {counts.total()}
    errors = sorted(row.estimate - counts[row.term] for row in rows)
    assert errors[0] >= 0 and errors[int(0.99 * len(errors))] <= counts.total() / 10_000


def test_audience_estimates_by_day_week_and_date_range(spark, data_dir, tmp_path):
    sql = "SELECT topic, ts::DATE, user_id FROM topic_posts WHERE ts NOTNULL AND user_id NOTNULL"
    posts = fetch_sql_rows(data_dir, sql)

    def count_authors(topic, last_day, days):
        window_posts = [post for post in posts if 0 <= (last_day - post[1]).days < days]
        return len(
            {user_id for post_topic, _, user_id in window_posts if post_topic == topic}
        )

    rows = authors.approx_topic_audience(spark, data_dir, str(tmp_path)).collect()
    assert {(row.topic, row.day): row.n for row in rows} == Counter(
        post[:2] for post in posts
    )
    for row in rows:
        assert row.authors == approx_count(count_authors(row.topic, row.day, 1))
        assert row.authors_7d == approx_count(count_authors(row.topic, row.day, 7))

    sketches = spark.read.parquet(str(tmp_path))
    range_df = authors.estimate_audience_between(
        sketches, date(2025, 1, 29), date(2025, 2, 7)
    )
    assert dict(range_df.collect())["Apple"] == approx_count(
        count_authors("Apple", date(2025, 2, 7), 10)
    )


def test_audience_overlap_estimates_are_within_tolerance(spark, data_dir):
    sql = "SELECT topic, list(user_id) FROM topic_posts WHERE user_id NOTNULL GROUP BY topic"
    audiences = {topic: set(users) for topic, users in fetch_sql_rows(data_dir, sql)}
    rows = authors.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, intersection_estimate in rows:
        union_size = len(audiences[a] | audiences[b])
        assert union_estimate == approx_count(union_size)
        assert intersection_estimate == approx_count(
            len(audiences[a] & audiences[b]), union_size
        )


def test_audience_overlap_when_cardinality_far_exceeds_sketch_size(spark):
    user_id = col("id")
    text = concat_ws(
        " ", when(user_id < 120_000, "#apple"), when(user_id >= 90_000, "#ibm")
    )
    posts = (
        spark.range(200_000)
        .select(user_id, text, lit("en"))
        .toDF("user_id", "text", "lang")
    )
    [row] = authors.estimate_audience_overlaps(posts, Topics.preset(spark)).collect()
    assert tuple(row) == (
        "Apple",
        "Ibm",
        approx_count(200_000),
        approx_count(30_000, 200_000),
    )


@pytest.mark.parametrize("order", ["sorted", "shuffled", "all different"])
def test_frequent_items_summary_respects_capacity_and_error_bound(spark, order):
    rng, capacity = random.Random(0), 20
    items = [str(int(rng.paretovariate(0.4))) for _ in range(3000)]
    distinct_items = [str(number) for number in range(3000)]
    items = {
        "sorted": sorted(items),
        "shuffled": items,
        "all different": distinct_items,
    }[order]

    summary_rows = []
    for offset in range(0, len(items), 500):
        summary = create_literal_df(spark, summary_rows, FREQUENT_ITEMS_SCHEMA)
        batch = Counter(items[offset : offset + 500])
        counts = create_literal_df(spark, batch.items(), "item string, n bigint")
        summary_rows = merge_frequent_items(summary, counts, capacity).collect()
        assert len(summary_rows) <= capacity

    assert len(summary_rows) == capacity
    estimates = {row.item: row.estimate for row in summary_rows}
    for item, n in Counter(items).items():
        assert 0 <= n - estimates.get(item, 0) <= len(items) / (capacity + 1)
