"""Tests for repeated, interrupted and out-of-order writes, using synthetic messages."""

import json
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postpulse import catalog
from postpulse.frames import create_literal_df
from postpulse.operators.ranking import sum_by_key
from postpulse.plans import loads
from postpulse.storage.files import Files
from postpulse.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_result,
    get_shared_folder,
)
from postpulse.storage.tables import DailyTable, SnapshotTable
from tests.helpers import assert_same_rows, english_posts, table, write_table

SCHEMA = "day date, key string, n bigint"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def daily(spark, tmp_path):
    path = str(tmp_path / "daily")
    return DailyTable(
        spark, path, SCHEMA, lambda df: sum_by_key(df, ["day", "key"], ["n"])
    )


def feed(spark, *messages):
    rows = [
        {
            "msg_id": i,
            "received_at": datetime(2025, 1, day),
            "value": json.dumps(payload),
        }
        for i, (day, payload) in enumerate(messages)
    ]
    return table(spark, "raw_posts", rows)


def test_merge_upserts_without_rewriting_other_partitions(spark, daily):
    daily.merge(
        "first", create_literal_df(spark, [(MONDAY, "a", 1), (TUESDAY, "a", 1)], SCHEMA)
    )
    monday_files = daily.read([MONDAY]).inputFiles()

    for _ in range(2):
        daily.merge(
            "second",
            create_literal_df(spark, [(TUESDAY, "a", 2), (TUESDAY, "b", 5)], SCHEMA),
        )
    daily.merge("empty", create_literal_df(spark, [], SCHEMA))

    assert_same_rows(
        daily.read(), [(MONDAY, "a", 1), (TUESDAY, "a", 3), (TUESDAY, "b", 5)]
    )
    assert daily.read([MONDAY]).inputFiles() == monday_files


@pytest.mark.parametrize("next_loads", [["cut", "other"], ["other", "cut"]])
def test_interrupted_load_is_applied_exactly_once(
    spark, daily, monkeypatch, next_loads
):
    batch_df = create_literal_df(spark, [(MONDAY, "a", 1), (TUESDAY, "a", 1)], SCHEMA)
    daily.merge("first", batch_df)

    def failing_rename(files, source, target):
        raise OSError("lost the file system")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Files, "rename", failing_rename)
        daily.merge("cut", batch_df)
    assert not daily.has_load("cut")

    for load_id in next_loads:
        daily.merge(load_id, batch_df)
    assert_same_rows(daily.read(), [(MONDAY, "a", 3), (TUESDAY, "a", 3)])


def test_snapshots_skip_duplicate_batch_and_retain_output_of_other_runs(
    spark, tmp_path
):
    previous_run = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert previous_run.read().count() == 0
    previous_run.write(0, spark.range(1))

    snapshots = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert not snapshots.write(0, spark.range(50))
    for batch_id in (8, 9, 10):
        assert snapshots.write(batch_id, spark.range(batch_id))
    assert snapshots.read().count() == 10
    assert sorted(int(path.name[-2:]) for path in tmp_path.iterdir()) == [0, 9, 10]


def test_checkpointer_retains_only_latest_state(spark):
    checkpointer = IterationCheckpointer(spark, "test")
    state_df = spark.range(3)
    for _ in range(3):
        doubled_df = state_df.withColumn("id", col("id") * 2)
        state_df, metrics = checkpointer.save(doubled_df, total=F.sum("id"))
    assert metrics == {"total": 24}
    assert_same_rows(state_df, [(0,), (8,), (16,)])
    checkpoint_dir = state_df.inputFiles()[0].rsplit("/", 2)[0]
    assert len(Files(spark).names_in(checkpoint_dir)) == 1


def test_materialize_result_deletes_only_intermediate_files(spark):
    input_df = materialize(spark.range(3), "given")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(input_df.where("id > 0"), "step"))
        return intermediate_dfs[0]

    assert_same_rows(materialize_result(spark, "result", compute), [(1,), (2,)])
    assert input_df.count() == 3 and not Files(spark).exists(
        intermediate_dfs[0].inputFiles()[0]
    )


def test_cluster_requires_shared_checkpoint_dir():
    def mock_yarn_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(mock_yarn_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_yarn_session({}))


@pytest.mark.parametrize(
    "name",
    [
        "backfill_daily_totals",
        "topic_sentiment_daily",
        "quarantine_messages",
        "route_subscriptions",
        "approx_topic_audience",
    ],
)
def test_rerun_on_input_subset_matches_fresh_run(
    spark, mixed_dir, mixed_tables, tmp_path, name
):
    def is_in_subset(row):
        timestamp = row.get("ts") or row.get("received_at")
        return (
            timestamp.day % 2 == 0 if timestamp else row.get("subscription_id", 0) < 9
        )

    for table_name, rows in mixed_tables.items():
        write_table(
            tmp_path / f"{table_name}.parquet",
            table_name,
            list(filter(is_in_subset, rows)),
        )
    run_report = catalog.reports()[name]
    output_dir = str(tmp_path / "output")
    initial_df = run_report(spark, mixed_dir, output_dir)
    fresh_rows = run_report(spark, str(tmp_path)).collect()
    assert_same_rows(run_report(spark, str(tmp_path), output_dir), fresh_rows)
    assert initial_df.count() > len(fresh_rows) > 0


@pytest.mark.parametrize(
    "name",
    [
        "approx_term_lookup",
        "learn_lexicon",
        "train_sentiment_model",
        "infer_untagged_topics",
    ],
)
def test_fails_fast_when_output_dir_exists(spark, mixed_dir, tmp_path, name):
    with pytest.raises(FileExistsError):
        catalog.reports()[name](spark, mixed_dir, str(tmp_path))


def test_latest_day_is_not_finalized_until_later_day_arrives(spark, tmp_path):
    post_a, post_b = (
        {"text": text, "ts": "2025-01-06T12:00:00"} for text in ("#a", "#b")
    )
    counts = loads.daily_hashtag_table(spark, str(tmp_path / "counts"))
    messages = []
    for n, batch in enumerate(
        [[(6, post_a)], [(6, post_a), (6, post_b)], [(7, post_a)], [(7, post_a)]], 1
    ):
        messages += batch
        loads.load_daily_hashtags(feed(spark, *messages), counts)
        assert_same_rows(
            counts.read().select("hashtag", "n"), [("#a", n), ("#b", 1)][:n]
        )
    assert counts.has_load(str(MONDAY)) and not counts.has_load(str(TUESDAY))


def test_daily_loads_resume_with_out_of_order_days(spark, tmp_path):
    post = {"text": "#a #A", "ts": "2025-01-06T12:00:00"}
    counts = loads.daily_hashtag_table(spark, str(tmp_path / "counts"))
    assert loads.load_daily_hashtags(feed(spark, (7, post)), counts) == [TUESDAY]
    assert loads.load_daily_hashtags(feed(spark, (6, post), (7, post)), counts) == [
        MONDAY
    ]
    assert loads.load_daily_hashtags(feed(spark, (6, post), (7, post)), counts) == []
    assert_same_rows(counts.read(), [(MONDAY, "#a", 4, datetime(2025, 1, 7))])


def test_post_store_retains_tombstones_across_loads_and_compaction(spark, tmp_path):
    store = loads.PostStore(spark, str(tmp_path / "store"))
    assert store.seed(english_posts(spark, ["kept", "replaced", "deleted"]))
    assert not store.seed(english_posts(spark, ["ignored"]))

    changes_df = feed(
        spark,
        (6, {"delete": {"post_id": 2}}),
        (6, {"delete": {"post_id": 3}}),
        (9, {"post_id": 1, "text": "newest"}),
    )
    assert len(loads.load_post_changes(changes_df, store)) == 2
    assert loads.load_post_changes(changes_df, store) == []
    expected = [(0, "kept", "en", "store"), (1, "newest", None, "feed")]
    assert_same_rows(store.read(), expected)

    assert (
        loads.load_post_changes(changes_df, store, max_open_loads=1)
        == store.open_loads()
        == []
    )
    assert_same_rows(store.read(), expected)
    stale_df = feed(spark, *((7, {"post_id": i, "text": "stale"}) for i in (1, 2, 3)))
    loads.load_post_changes(stale_df, store)
    assert_same_rows(store.read(), expected)


def test_post_store_merges_multiple_batches_for_same_day(spark, tmp_path):
    store = loads.PostStore(spark, str(tmp_path))
    for post_id in (1, 2):
        loads.load_post_changes(
            feed(spark, (6, {"post_id": post_id, "text": "new"})), store
        )
    assert_same_rows(store.read().select("post_id"), [(1,), (2,)])
