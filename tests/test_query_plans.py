"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from postpulse import catalog
from postpulse.frames import join_skewed_lookup, create_literal_df
from postpulse.operators.board_keys import extract_sentiment_keys
from postpulse.operators.ranking import count_by_key, sort_by_count
from postpulse.operators.sentiment import Lexicon
from postpulse.operators.topics import Topics
from postpulse.plans.loads import is_outside_days
from postpulse.session import using_settings
from postpulse.sources.messages import source_posts_json
from postpulse.sources.tables import read_table
from tests.helpers import assert_same_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def report_plan(spark, mixed_dir):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_executed_plan(catalog.reports()[name](spark, mixed_dir))


def test_sentiment_board_runs_expensive_steps_once_and_shuffles_only_counts(
    spark, mixed_dir
):
    posts = source_posts_json(read_table(spark, mixed_dir, "raw_posts"))
    keys = extract_sentiment_keys(
        posts, Topics.stored(spark, mixed_dir), Lexicon.stored(spark, mixed_dir)
    )
    plan = get_executed_plan(count_by_key(keys))

    assert (
        plan.count("FileScan") == plan.count("parseJson") == plan.count("Exchange") == 1
    )
    assert plan.count("regexp_extract_all") == 2
    assert "partial_count" in plan and "Python" not in plan and "Join" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(report_plan):
    plan = report_plan("keyword_geo_grid")
    assert "EqualTo(lang,en)" in plan and "LessThanOrEqual(lat,90.0)" in plan
    assert "ReadSchema: struct<text:string,lang:string,lon:double,lat:double>" in plan


@pytest.mark.parametrize(
    "name", ["keyword_context_words", "topic_extreme_posts", "topic_top_authors"]
)
def test_top_n_limit_is_applied_before_shuffle(report_plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", report_plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "subscription_yield",
        "hashtag_pairs",
        "topic_overlap",
        "feed_outages",
        "board_history",
    ],
)
def test_avoids_cross_joins_and_single_partition_exchanges(report_plan, name):
    assert not re.search("Cartesian|NestedLoop|SinglePartition", report_plan(name))


def test_tokens_are_aggregated_before_non_broadcast_watch_list_join(spark, report_plan):
    broadcast_plan = report_plan("watch_list_boards")
    assert broadcast_plan.index("partial_count") < broadcast_plan.index("LeftSemi")
    with using_settings(spark, NO_BROADCAST):
        shuffle_plan = report_plan("watch_list_boards")
    assert shuffle_plan.index("partial_count") > shuffle_plan.index("LeftSemi")


def test_daily_load_pushes_down_date_filter(spark, mixed_dir, report_plan):
    loaded_days = {date(2025, 1, 27), date(2025, 1, 28)}
    plan = get_executed_plan(
        read_table(spark, mixed_dir, "raw_posts").where(is_outside_days(loaded_days))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(received_at,2025-01-29", plan
    )


def test_unrated_texts_are_dropped_before_any_shuffle(report_plan):
    plan = report_plan("scorer_confusion")
    assert "SortAggregate" not in plan
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi((?!Exchange).|\n)*FileScan[^\n]*text", plan
    )


def test_unchanged_post_store_rows_are_read_without_shuffle(spark, report_plan):
    with using_settings(spark, NO_BROADCAST):
        first_branch = report_plan("merge_post_store").partition("FileScan")[0]
    assert "LeftAnti" in first_branch and not re.search("Exchange|Sort", first_branch)


def test_lookup_join_splits_skewed_partition(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(key, xxhash64("id"))
    skew_settings = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with using_settings(spark, NO_BROADCAST | skew_settings):
        joined_df = join_skewed_lookup(skewed_df, count_by_key(skewed_df), "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_ranks_are_consecutive_across_range_partitions(spark):
    rng = random.Random(0)
    counts = [(f"k{i}", rng.choice([1, 1, 1, 2, i])) for i in range(2000)]
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = sort_by_count(
            create_literal_df(spark, counts, "key string, n bigint")
        )
    assert len(ranked_df.inputFiles()) == 8
    sorted_counts = sorted(counts, key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        ranked_df, [(rank, *row) for rank, row in enumerate(sorted_counts, start=1)]
    )
