"""Check that jobs restarted after a crash, with out-of-order input, match an uninterrupted run."""

import random
from pathlib import Path

import pytest

from postpulse import catalog
from postpulse.streaming.job import StreamJob
from postpulse.streaming.terms import late_posts
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    write_table,
)

STREAMED_TABLES = ("raw_posts", "posts", "text_lines", "labelled_lines")


def delete_last_commits(job_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch output and commit."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_with_crash(spark, mixed_tables, tmp_path):
    """Run a job on a random half of its input, simulate a crash, then add the rest and restart."""
    data_dir = tmp_path / "tables"
    job_dir = tmp_path / "job"

    def write_input_split(split_index: int, streamed: tuple[str, ...]) -> None:
        for name, rows in mixed_tables.items():
            path = data_dir / f"{name}.parquet"
            if name in streamed:
                shuffled = random.Random(0).sample(rows, len(rows))
                write_table(
                    path / f"{split_index}.parquet", name, shuffled[split_index::2]
                )
            elif split_index == 0:
                write_table(path, name, rows)

    def run(name: str, before_restart=lambda: None, streamed=STREAMED_TABLES):
        replay = catalog.reports()[name]
        write_input_split(0, streamed)
        replay(spark, str(data_dir), str(job_dir))
        delete_last_commits(job_dir)
        write_input_split(1, streamed)
        before_restart()
        return replay(spark, str(data_dir), str(job_dir))

    return run


def test_store_totals_recover_after_restart(run_with_crash, mixed_dir):
    totals = run_with_crash("live_totals_from_store", streamed=("raw_posts",))
    assert_matches_sql(
        totals, mixed_dir, catalog.equivalent_sql()["live_totals_from_store"]
    )


def test_keyword_publisher_writes_to_both_sinks_exactly_once(
    spark, run_with_crash, mixed_dir, tmp_path
):
    run_with_crash("archive_keyword_posts")
    for sink_dir, text_expr in (
        ("lines", "text"),
        ("archive", "text || chr(10) || repeat('-', 42)"),
    ):
        sql = rf"""SELECT unnest(regexp_split_to_array({text_expr} || chr(10), '\r\n|\r|\n')[:-2])
            FROM english_feed SEMI JOIN keywords ON contains(lower(text), term)"""
        assert_same_rows(
            spark.read.text(str(tmp_path / "job" / sink_dir)),
            fetch_sql_rows(mixed_dir, sql),
        )


def test_late_posts_are_written_to_side_output_exactly_once(
    spark, run_with_crash, mixed_dir, tmp_path
):
    counts = run_with_crash("stream_late_post_cutoff")
    assert_matches_sql(
        counts, mixed_dir, catalog.equivalent_sql()["stream_late_post_cutoff"]
    )

    late_posts_sql = """SELECT msg_id FROM english_feed
        WHERE received_at > date_trunc('hour', ts) + INTERVAL 70 MINUTES"""
    late_posts_df = late_posts(StreamJob(spark, str(tmp_path / "job"))).read()
    assert_same_rows(
        late_posts_df.select("msg_id"), fetch_sql_rows(mixed_dir, late_posts_sql)
    )


def test_hashtag_summary_recovers_after_restart(run_with_crash, mixed_dir):
    # All test hashtags fit within the summary's capacity, so its estimates are exact.
    exact_counts_sql = """
        SELECT row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank,
            hashtag, count(*), sum(count(*)) OVER ()
        FROM posts JOIN text_hashtag_uses USING (text) GROUP BY hashtag QUALIFY rank <= 50"""
    assert_same_rows(
        run_with_crash("approx_trending_hashtags"),
        fetch_sql_rows(mixed_dir, exact_counts_sql),
    )
