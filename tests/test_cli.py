"""Test the command-line interface. The posts are synthetic."""

import json
import signal

import pytest

from postpulse import catalog
from postpulse.cli import main
from tests.helpers import assert_matches_sql, assert_same_rows


@pytest.fixture
def feed(tmp_path):
    texts = ["great #ibm", "awful stress\n#aws"]
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "1.json").write_text(
        "\n".join(json.dumps({"text": t, "lang": "en"}) for t in texts)
    )
    return feed_dir


def replay(name, source, job_dir, *options):
    main(
        [
            "stream",
            name,
            "--source",
            str(source),
            "--folder",
            str(job_dir),
            "--replay",
            *options,
        ]
    )


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    described_jobs = {line.split()[0] for line in lines if line.endswith(".")}
    assert described_jobs == catalog.reports().keys() | catalog.stream_jobs().keys()


def test_report_is_saved(spark, mixed_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    main(["report", "topic_overlap", "--tables", mixed_dir, "--save", output_path])
    expected_sql = catalog.equivalent_sql()["topic_overlap"]
    assert_matches_sql(spark.read.parquet(output_path), mixed_dir, expected_sql)


def test_two_stages_run_separately_with_presets(spark, feed, tmp_path):
    replay("labelled_publisher", feed, tmp_path / "first")
    replay("sentiment_board", tmp_path / "first" / "lines", tmp_path / "second")
    payload = json.loads((tmp_path / "second" / "dashboard.json").read_text())
    assert payload == {"label": "['negative|Amazon', 'positive|Ibm']", "data": "[1, 1]"}


def test_keywords_can_be_overridden_and_archive_restored(spark, feed, tmp_path, capsys):
    replay("keyword_monitor", feed, tmp_path / "job", "--keywords", "AWFUL")
    assert capsys.readouterr().out.endswith("\nawful: 1\n")

    main(["restore", str(tmp_path / "job" / "archive"), str(tmp_path / "restored")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "restored")), [("awful stress\n#aws", 2)]
    )


def test_streaming_job_uses_external_model_across_restart(spark, feed, tmp_path):
    options = "--model postpulse.operators.outside_model:word_share_model --languages en fr".split()
    replay("topic_sentiment", feed, tmp_path / "job", *options)
    (feed / "2.json").write_text(json.dumps({"text": "👍 #ibm", "lang": "fr"}))
    replay("topic_sentiment", feed, tmp_path / "job", *options)
    payload = json.loads((tmp_path / "job" / "dashboard.json").read_text())
    assert payload == {"label": "['positive|Ibm', 'negative|Amazon']", "data": "[2, 1]"}


def test_hashtag_job_accepts_custom_subscription_filters(spark, feed, tmp_path):
    posts = [{"text": "#ibm", "lang": "de", "lon": lon, "lat": 1} for lon in (-1, 9)]
    (feed / "2.json").write_text("\n".join(map(json.dumps, posts)))
    options = "--hashtags #ibm #aws --track stress --box -2 0 2 2 --languages"
    replay("hashtag_trends", feed, tmp_path / "job", *options.split())
    assert (tmp_path / "job" / "results.txt").read_text() == "#aws: 1\n#ibm: 1\n"


def test_sigint_stops_streaming_job_gracefully(spark, feed, tmp_path, monkeypatch):
    def start_and_interrupt(job, lines):
        job.for_each_batch("idle", lines, lambda batch, _: None).processAllAvailable()
        job.every_interval(lambda: signal.raise_signal(signal.SIGINT))

    monkeypatch.setattr(catalog, "stream_jobs", lambda: {"idle": start_and_interrupt})
    original_handler = signal.getsignal(signal.SIGINT)
    main(["stream", "idle", "--source", str(feed), "--folder", str(tmp_path / "job")])
    assert (
        spark.streams.active == []
        and signal.getsignal(signal.SIGINT) is original_handler
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("stream ingest --folder f", "needs --source"),
        ("stream ingest --folder f --format socket --source host", "HOST:PORT"),
        (
            "stream ingest --folder f --source s --keywords a",
            "does not take --keywords",
        ),
        ("report topic_overlap --tables t --output o", "does not take --output"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
