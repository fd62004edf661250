"""Test that writes scale with micro-batch size and that compaction preserves table contents."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from postpulse import catalog
from postpulse.frames import create_literal_df
from postpulse.operators.ranking import sum_by_key
from postpulse.sources.tables import stream_table
from postpulse.storage import batches
from postpulse.storage.batches import BatchTable
from postpulse.streaming import trends
from postpulse.streaming.job import StreamJob
from tests.helpers import assert_same_rows, write_table

START = datetime(2025, 1, 6)


def write_input_batch(tables_dir, batch_name, ids):
    rows = [
        {
            "post_id": i,
            "line_id": i,
            "lang": "en",
            "ts": START + timedelta(0, i),
            "reply_to": 0,
        }
        | dict.fromkeys(("text", "line"), f"#apple #tag{i}")
        for i in ids
    ]
    for table in ("posts", "text_lines"):
        write_table(
            tables_dir / f"{table}.parquet" / f"{batch_name}.parquet", table, rows
        )


@pytest.mark.parametrize(
    "name",
    [
        "stream_sliding_trends",
        "stream_hashtag_episodes",
        "stream_running_count",
        "stream_reply_reactions",
    ],
)
def test_single_post_writes_few_rows_despite_large_state(
    spark, mixed_tables, tmp_path, name
):
    for lookup_table in ("topic_tags", "lexicon"):
        write_table(
            tmp_path / f"{lookup_table}.parquet",
            lookup_table,
            mixed_tables[lookup_table],
        )
    job_dir = tmp_path / "job"
    rows_written = []
    seen_files = set()
    for ids in (range(3000), [3000]):
        write_input_batch(tmp_path, len(ids), ids)
        catalog.reports()[name](spark, str(tmp_path), str(job_dir))
        new_files = set(job_dir.rglob("part-*.parquet")) - seen_files
        rows_written.append(sum(pq.read_metadata(file).num_rows for file in new_files))
        seen_files |= new_files
    assert rows_written[0] >= 3000 and 0 < rows_written[1] <= 8


def test_decayed_leaderboard_reads_only_updated_aggregates(
    spark, tmp_path, monkeypatch
):
    emitted_counts = []
    monkeypatch.setattr(
        trends, "drain", lambda updates_df: emitted_counts.append(updates_df.count())
    )
    for ids in (range(3000), [5]):
        write_input_batch(tmp_path, len(ids), ids)
        leaderboard_df = trends.stream_decayed_trends(
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert emitted_counts[0] > 3000 and emitted_counts[1] == 9
    assert [row.hashtag for row in sorted(leaderboard_df.collect())[:3]] == [
        "#apple",
        "#tag5",
        "#tag2999",
    ]


def test_decayed_scores_sum_across_eras_with_out_of_order_events(spark, tmp_path):
    # With a half-life of one second, an era is 256 seconds.
    for batch in range(3):
        write_input_batch(tmp_path, batch, range(batch, 1030 - 2 * batch, 3))
        with StreamJob(spark, str(tmp_path / "job"), replay=True) as job:
            trends.start_decayed_trends(
                job, stream_table(spark, str(tmp_path), "posts"), 1, k=2
            )
    ages = [1029 - i for batch in range(3) for i in range(batch, 1030 - 2 * batch, 3)]
    expected = [
        (1, "#apple", sum(0.5**age for age in ages), len(ages)),
        (2, "#tag1029", 1.0, 1),
    ]
    assert_same_rows(trends.decayed_board(job), expected)


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGED_BATCHES", (2, 4))

    def open_table():
        return BatchTable(
            spark,
            str(tmp_path),
            "slot int, n bigint",
            lambda df: sum_by_key(df, ["slot"], ["n"]),
            divided_by="slot",
        )

    def make_batch(batch_id):
        return create_literal_df(
            spark, [(batch_id % 3, 10**batch_id)], "slot int, n bigint"
        )

    assert open_table().add(0, make_batch(0))
    table = open_table()
    added = [
        table.add(batch_id, make_batch(batch_id))
        for batch_id in (0, 1, 2, 3, 4, 4, 5, 6)
    ]
    assert added == [False, True, True, True, True, False, True, True]
    assert_same_rows(table.read(), [(0, 1001001), (1, 10010), (2, 100100)])
    assert_same_rows(table.read(before=6, divisions=[0, 7]), [(0, 1001)])
    assert all("division=1" in file for file in table.read(6, [1]).inputFiles())
    # The first directory belongs to another run. The latest compaction's inputs are retained
    # for readers that may still be using them.
    batch_ranges = sorted(
        tuple(map(int, path.name.split("-")[1:])) for path in tmp_path.iterdir()
    )
    assert batch_ranges == [(0, 0), (0, 3), (4, 4), (4, 5), (5, 5), (6, 6)]
