"""Tests for streaming job outputs and logs. All posts and malformed messages are synthetic."""

import json
import os
import re
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from postpulse import catalog
from postpulse.operators.board_keys import extract_watched_keys
from postpulse.operators.sentiment import Lexicon
from postpulse.operators.topics import Topics
from postpulse.presets import Box
from postpulse.sinks.boards import read_boards
from postpulse.sources.feeds import source_lines, source_messages
from postpulse.sources.tables import read_table, stream_table
from postpulse.streaming import boards, line_feeds, terms
from postpulse.streaming.job import StreamJob
from postpulse.streaming.store_totals import start_totals_from_store, store_totals
from postpulse.streaming.subscriptions import start_subscription_boards
from postpulse.streaming.totals import (
    read_current_board,
    read_current_totals,
    start_board,
)
from tests.helpers import assert_matches_sql, assert_same_rows, english_posts, table


class FileFeed:
    """A streaming source directory to which tests add one text file at a time."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder, self.path = folder, str(folder)

    def add(self, *lines: str) -> None:
        temp_file = self.folder / ".draft"
        temp_file.write_text("".join(f"{line}\n" for line in lines))
        temp_file.rename(self.folder / f"{time.time_ns()}.txt")


@pytest.fixture
def feed(tmp_path):
    return FileFeed(tmp_path / "feed")


@pytest.fixture
def replay(spark, tmp_path):
    return lambda folder="job": StreamJob(spark, str(tmp_path / folder), replay=True)


def make_message(text, **fields):
    return json.dumps({"text": text, "lang": "en", **fields})


def stop_when(job, condition, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    job.every_interval(
        lambda: (condition() or time.monotonic() > deadline) and job.stop()
    )


def test_totals_resume_from_checkpoint_and_reset_with_new_checkpoint(
    spark, feed, replay
):
    def run_job(folder):
        published = []
        with replay(folder) as job:
            lines = source_lines(spark, path=feed.path, maxFilesPerTrigger=1)
            start_board(
                job,
                "b",
                extract_watched_keys(lines, ["#apple", "#google"]),
                [published.append],
            )
        return [board.entries for board in published]

    feed.add("#Apple #apple #google")
    assert run_job("job") == [[("#apple", 2), ("#google", 1)]]
    feed.add("#apple, nothing")
    assert run_job("job") == [[("#apple", 2), ("#google", 1)]]
    feed.add("#GOOGLE #google")
    assert run_job("job") == [[("#google", 3), ("#apple", 2)]]
    assert run_job("job") == []

    reprocessed = run_job("other")
    assert len(reprocessed) == 3 and reprocessed[-1] == [("#google", 3), ("#apple", 2)]


def test_failing_output_does_not_stop_stream_or_other_outputs(
    spark, feed, replay, caplog
):
    def broken(board):
        raise OSError("disk full")

    feed.add("a")
    feed.add("a a")
    published = []
    with replay() as job:
        keys = extract_watched_keys(
            source_lines(spark, path=feed.path, maxFilesPerTrigger=1), ["a"]
        )
        start_board(job, "b", keys, [broken, published.append])

    assert len(published) == 2 and published[-1].entries == [("a", 3)]
    assert caplog.text.count("output broken failed: OSError('disk full')") == 2


def test_failing_query_stops_the_whole_job(spark, feed, tmp_path):
    feed.add("a")
    with pytest.raises(StreamingQueryException), StreamJob(
        spark, str(tmp_path / "job")
    ) as job:
        job.for_each_batch(
            "healthy", source_lines(spark, path=feed.path), lambda batch, _: None
        )
        job.for_each_batch(
            "failing", source_lines(spark, path=feed.path), lambda batch, _: 1 / 0
        )
    assert not any(query.isActive for query in job.queries)


def test_archive_failure_is_isolated_from_board_and_recovers_on_restart(
    spark, feed, replay, caplog
):
    def run_and_check_board():
        with replay() as job:
            boards.start_keyword_monitor(job, source_messages(spark, path=feed.path))
        assert_same_rows(read_current_board(job, "keywords"), [(1, "stress", 1)])

    feed.add(make_message("stress"))
    archive = Path(replay().path(boards.ARCHIVE))
    archive.parent.mkdir()
    archive.write_text("a file in the way of the folder")
    run_and_check_board()
    assert "output archive failed" in caplog.text

    archive.unlink()
    run_and_check_board()
    assert_same_rows(spark.read.text(str(archive)), [("stress",), ("-" * 42,)])


def test_live_job_retries_guarded_output(spark, feed, tmp_path, caplog):
    attempts = []

    def flaky(batch, batch_id):
        attempts.append((batch_id, batch.count()))
        assert len(attempts) > 1

    feed.add("a")
    with StreamJob(spark, str(tmp_path / "job"), batch_seconds=0.2) as job:
        lines = source_lines(spark, path=feed.path)
        job.start_guarded(
            "flaky", lines.writeStream.foreachBatch(flaky), retry_seconds=0
        )
        job.for_each_batch("steady", lines, lambda batch, _: None)
        stop_when(job, lambda: len(attempts) == 2)
    assert attempts == [(0, 1), (0, 1)] and "output flaky failed" in caplog.text


def test_hashtag_job_outputs_results_and_logs_rejects(
    spark, feed, replay, tmp_path, capsys, caplog
):
    results_path = tmp_path / "job" / "results.txt"

    feed.add(make_message("nothing to count"), "{cut", "", '{"limit":1}', '{"text":5}')
    with replay() as job:
        boards.start_hashtag_trends(job, source_messages(spark, path=feed.path))
    assert results_path.read_text() == ""
    assert [record.getMessage() for record in caplog.records] == [
        "batch 0 skipped 2 messages: invalid_json",
        "batch 0 skipped 1 messages: missing_text",
        "batch 0 skipped 1 messages: non_string_text",
    ]

    feed.add(make_message("#Google\n#apple #google"), make_message("#apple", lang="fr"))
    with replay() as job:
        boards.start_hashtag_trends(job, source_messages(spark, path=feed.path))
    assert results_path.read_text() == "#google: 2\n#apple: 1\n"
    banner = r"-{11} \d{4}-\d\d-\d\d \d\d:\d\d:\d\d -{11}\n"
    assert re.fullmatch(
        f"{banner}{banner}#google: 2\n#apple: 1\n", capsys.readouterr().out
    )


def test_non_hashtag_terms_are_counted_only_in_subscribed_posts(spark, feed, replay):
    feed.add(
        make_message("asia #trip"),
        make_message("asia", lon=0, lat=0),
        make_message("asia", lon=140, lat=35),
    )
    with replay() as job:
        boards.start_hashtag_trends(
            job, source_messages(spark, path=feed.path), ["asia"]
        )
    assert_same_rows(read_current_board(job, "hashtags"), [(1, "asia", 2)])


def test_selected_boards_are_routed_to_their_own_outputs(
    spark, feed, replay, tmp_path, capsys
):
    feed.add(make_message("great #iPad #ibm stress"), make_message("awful #apple"))
    payloads = []
    with replay() as job:
        boards.start_all_boards(
            job,
            source_messages(spark, path=feed.path),
            Topics.preset(spark),
            Lexicon.preset(spark),
            boards=["keywords", "sentiment"],
            dashboard=payloads.append,
        )
    assert payloads == [
        {
            "label": "['negative|Apple', 'positive|Apple', 'positive|Ibm']",
            "data": "[1, 1, 1]",
        }
    ]
    assert {"stress: 1", f"{'positive|Ibm':<40} 1"} <= set(
        capsys.readouterr().out.splitlines()
    )
    assert not (tmp_path / "job" / "results.txt").exists()


def test_backlog_lateness_is_based_on_arrival_time(spark, feed, replay):
    for minutes, text in ((69, "stress"), (71, "stress stress")):
        feed.add(make_message(text, ts="2025-01-06T00:30:00"))
        arrival = (
            datetime(2025, 1, 6, tzinfo=UTC) + timedelta(minutes=minutes)
        ).timestamp()
        os.utime(max(feed.folder.iterdir()), (arrival, arrival))
    with replay() as job:
        terms.start_late_post_cutoff(job, source_messages(spark, path=feed.path))
    assert_same_rows(
        terms.hourly_term_counts_table(job).read().select("n", "late_n"), [(1, 2)]
    )


def test_inference_error_skips_only_the_failing_post(spark, feed, replay, caplog):
    def load_model():
        return lambda texts: [float(text.split()[0]) for text in texts]

    texts = ["1 #ibm", "oops #ibm", "@a -1  #aws", "nan #ibm"]
    feed.add(*map(make_message, texts), make_message("1 #ibm", lang="fr"))
    with replay() as job:
        messages = source_messages(spark, path=feed.path)
        line_feeds.start_model_sentiment(
            job, messages, Topics.preset(spark), load_model
        )
    expected = [("1 #ibm|||||positive",), ("@a -1  #aws|||||negative",)]
    assert_same_rows(line_feeds.read_published_lines(job), expected)
    totals = read_current_totals(job, "sentiment")
    assert_same_rows(totals, [("positive|Ibm", 1), ("negative|Amazon", 1)])
    assert (
        "failed on: ValueError" in caplog.text
        and "failed on: NotANumber" in caplog.text
    )


def test_single_subscription_can_be_passed_as_arguments(spark, feed, replay, caplog):
    feed.add(
        make_message("stress métro", lang="fr"),
        make_message("#apple", lang="fr", lon=2, lat=48),
        make_message("stress", lang="fr"),
        make_message("stress métro"),
    )
    published = []
    with replay() as job:
        start_subscription_boards(
            job,
            source_messages(spark, path=feed.path),
            track=["MÉTRO"],
            languages=["fr"],
            box=Box(0, 40, 10, 50),
            outputs=[lambda _: 1 / 0, published.append],
        )
    expected = [(1, "hashtags", 1, "#apple", 1), (1, "keywords", 1, "stress", 1)]
    assert_same_rows(published[0], expected)
    assert "ZeroDivisionError" in caplog.text


def test_store_totals_apply_edits_and_deletes_and_retain_tombstones(
    spark, feed, replay
):
    def run_job(history, *messages):
        feed.add(*messages)
        with replay() as job:
            posts = english_posts(spark, history)
            start_totals_from_store(
                job, source_messages(spark, path=feed.path), posts, ["a", "b"]
            )
        return sorted(map(tuple, store_totals(job).collect()))

    assert run_job(["a a", "b"], '{"delete": {"post_id": 7}}') == [
        ("a", 2, 2),
        ("b", 1, 1),
    ]
    after_edit = run_job(
        ["b"], make_message("b", post_id=0), make_message("a", post_id=7)
    )
    assert after_edit == [("a", 2, 0), ("b", 1, 2)]
    after_delete = run_job(
        [], '{"delete": {"post_id": 0}}', make_message("a", post_id=8)
    )
    assert after_delete == [("a", 2, 1), ("b", 1, 1)]


def test_messages_without_post_id_are_not_deduplicated(spark, feed, replay):
    feed.add(*[make_message("stress")] * 3, *[make_message("lonely", post_id=1)] * 200)
    with replay() as job:
        terms.start_deduplicated_totals(job, source_messages(spark, path=feed.path))
    assert_same_rows(
        read_current_totals(job, terms.DEDUPLICATED_BOARD),
        [("stress", 3), ("lonely", 1)],
    )
    states = job.queries[-1].lastProgress.stateOperators
    assert [
        state.numRowsTotal for state in states if state.operatorName == "dedupe"
    ] == [1, 1]


def test_live_job_reports_every_interval_even_without_input(spark, feed, tmp_path):
    history_dir = tmp_path / "job" / "history"

    def list_nonempty_reports():
        return [
            path for path in history_dir.glob("*/[0-9]*.json") if path.stat().st_size
        ]

    def run_until(min_reports):
        with StreamJob(spark, str(tmp_path / "job"), batch_seconds=0.3) as job:
            line_feeds.start_interval_reports(job, source_lines(spark, path=feed.path))
            stop_when(job, lambda: len(list_nonempty_reports()) >= min_reports)

    feed.add("#apple")
    run_until(3)
    # There is no new input after the restart, so no micro-batch is triggered.
    run_until(6)

    reports = read_boards(spark, str(history_dir)).collect()
    assert len({report.reported_at for report in reports}) >= 6
    assert {(report.rank, report.key, report.n) for report in reports} == {
        (1, "#apple", 1)
    }


def test_watch_list_changes_apply_without_restart(spark, feed, tmp_path):
    entries = [{"list_name": "fruit", "term": "plum"}]
    with StreamJob(spark, str(tmp_path / "job"), batch_seconds=0.1) as job:
        posts = job.posts_in(source_messages(spark, path=feed.path))
        terms.start_changing_watch_lists(
            job, posts, lambda: table(spark, "watch_terms", entries)
        )
        feed.add(make_message("plum pear", ts="2025-01-01T00:00:00"))
        job.queries[0].processAllAvailable()
        entries[:] = [{"list_name": "fruit", "term": "pear"}]
        feed.add(make_message("plum pear pear", ts="2025-01-02T00:00:00"))
        job.queries[0].processAllAvailable()
        job.stop()
    totals = terms.watch_list_totals(job).read()
    assert_same_rows(totals.select("term", "n"), [("plum", 1), ("pear", 2)])


@pytest.mark.parametrize(
    ("topic_limits", "lexicon_limits", "row_local"),
    [
        ({"max_pattern_entries": 1}, {}, True),
        ({"max_broadcast_entries": 1}, {"max_inline_words": 1}, False),
    ],
    ids=["broadcast", "joined"],
)
def test_dictionaries_too_large_to_inline_produce_same_board(
    spark, mixed_dir, replay, topic_limits, lexicon_limits, row_local
):
    topics = Topics(read_table(spark, mixed_dir, "topic_tags"), **topic_limits)
    lexicon = Lexicon(read_table(spark, mixed_dir, "lexicon"), **lexicon_limits)
    assert topics.row_local == lexicon.row_local == row_local
    with replay() as job:
        messages = stream_table(spark, mixed_dir, "raw_posts")
        boards.start_topic_sentiment(job, messages, topics, lexicon)
    expected_sql = catalog.equivalent_sql()["topic_sentiment"]
    assert_matches_sql(read_current_board(job, "sentiment"), mixed_dir, expected_sql)


def test_socket_source_has_same_schema_as_file_source(spark):
    lines = source_lines(spark, "socket", host="feed.example", port=9009)
    assert lines.isStreaming and lines.dtypes == [("line", "string")]
