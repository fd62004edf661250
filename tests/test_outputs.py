"""Tests for the board, dashboard and archive sinks. The keys, texts and URL are synthetic."""

import io
import random
import re
import threading
import urllib.parse
import urllib.request
from datetime import datetime

import pytest

from postpulse.formats import ARCHIVE_RULE, PADDED_LINE
from postpulse.session import using_settings
from postpulse.sinks import boards
from postpulse.sinks.boards import Board
from postpulse.sinks.feeds import sink_archive, sink_lines
from postpulse.sources.archive import read_archive
from tests.helpers import assert_same_rows, english_posts

BOARD = Board([("positive|Apple", 3), ("k" * 45, 1)], datetime(2025, 1, 27, 22, 18, 20))


def test_console_pads_keys_without_truncating():
    reports = []
    boards.sink_console(PADDED_LINE, reports.append)(BOARD)
    assert reports[0].split("\n") == [
        "----------- 2025-01-27 22:18:20 -----------",
        "positive|Apple" + " " * 26 + " 3",
        "k" * 45 + " 1",
    ]


def test_chart_series_are_serialized_as_python_lists():
    assert boards.chart_series(Board([])) == {"label": "[]", "data": "[]"}
    payload = boards.chart_series(Board([("it's|Ibm", 3), ("a\\\t|Apple", 1)]))
    assert payload == {"label": """["it's|Ibm", 'a\\\\\\t|Apple']""", "data": "[3, 1]"}


def test_snapshot_overwrites_results_file(spark, tmp_path):
    path = tmp_path / "results.txt"
    sink = boards.sink_snapshot(spark, str(path))
    sink(BOARD)
    sink(Board([("#café", 2)]))
    assert path.read_bytes() == "#café: 2\n".encode()
    sink(Board([]))
    assert path.read_bytes() == b""
    assert boards.read_snapshot(spark, str(path)).count() == 0
    assert {file.name for file in tmp_path.iterdir()} <= {
        "results.txt",
        ".results.txt.crc",
    }


def test_http_sender_posts_form_with_timeout(monkeypatch):
    calls = []
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda *args: calls.append(args) or io.BytesIO()
    )
    sink = boards.sink_dashboard(
        boards.http_sender("http://board.example/updateData", 1.5)
    )
    sink(Board([("a", 1)]))

    [(url, body, timeout)] = calls
    assert (url, timeout) == ("http://board.example/updateData", 1.5)
    assert dict(urllib.parse.parse_qsl(body.decode())) == {
        "label": "['a']",
        "data": "[1]",
    }


def test_unresponsive_dashboard_times_out_with_one_request_in_flight():
    release, calls = threading.Event(), []
    sink = boards.sink_dashboard(
        lambda payload: calls.append(payload) or release.wait(30), timeout=0.2
    )
    for _ in range(3):
        with pytest.raises(TimeoutError):
            sink(BOARD)
    release.set()
    assert len(calls) == 1


def test_line_sink_appends_and_skips_null_texts(spark, tmp_path):
    for _ in range(2):
        sink_lines(
            english_posts(spark, ["a\r\nb", "", None]), str(tmp_path), "text"
        ).save()
    assert_same_rows(spark.read.text(str(tmp_path)), [("a",), ("b",), ("",)] * 2)


def test_archive_round_trip_preserves_texts(spark, tmp_path):
    texts = [
        "one",
        "",
        "two\n\nlines\n",
        f"{ARCHIVE_RULE}-\nx{ARCHIVE_RULE}",
        " 😀\t",
        "one",
    ]
    sink_archive(english_posts(spark, [*texts, None]), str(tmp_path)).save()
    expected = [(text, text.count("\n") + 1) for text in texts]
    assert_same_rows(read_archive(spark, str(tmp_path)), expected)


def test_archive_preserves_leading_byte_order_mark(spark, tmp_path):
    texts = [
        "\ufeffone",
        "\ufeff",
        f"\ufeff{ARCHIVE_RULE}\nmore",
        "\ufeff\ufeff",
        "plain",
    ]
    for text in texts:
        sink_archive(english_posts(spark, [text] * 4).coalesce(1), str(tmp_path)).save()
    assert_same_rows(read_archive(spark, str(tmp_path)).select("text"), zip(texts * 4))


def test_archive_records_are_reassembled_across_file_splits(spark, tmp_path):
    rng, expected = random.Random(0), []
    for name in ("a.txt", "b.txt"):
        lines = rng.choices(
            [ARCHIVE_RULE, "", "short", "long " * 300], [6, 2, 6, 1], k=80
        )
        content = "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)
        content += "an unfinished record"
        (tmp_path / name).write_bytes(content.encode())
        record = []
        for line in re.split("\r\n|\r|\n", content):
            if line == ARCHIVE_RULE:
                expected.append(("\n".join(record), len(record)))
                record = []
            else:
                record.append(line)

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "600",
        "spark.sql.files.openCostInBytes": "0",
    }
    with using_settings(spark, small_split_conf):
        assert_same_rows(read_archive(spark, str(tmp_path)), expected)
