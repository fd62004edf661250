"""Individual streaming steps, each run standalone by replaying the stored line feed."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.board_keys import extract_watched_keys
from postpulse.operators.text import project_token_key, tokenize
from postpulse.presets import WATCHED_TERMS
from postpulse.sinks.boards import sink_console
from postpulse.sinks.feeds import sink_lines
from postpulse.sources import feeds
from postpulse.sources.tables import stream_table, table_path
from postpulse.streaming.job import LARGE_STATE_SETTINGS, create_replay_job
from postpulse.streaming.line_feeds import LINE_FEED, read_published_lines
from postpulse.streaming.totals import (
    read_current_board,
    read_current_totals,
    start_board,
)


def source_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read a captured line feed as a stream and republish it to a directory of text files."""
    with create_replay_job(spark, "relay", output) as job:
        lines = feeds.source_lines(
            spark, "parquet", path=table_path(data_dir, "text_lines")
        )
        job.start(LINE_FEED, sink_lines(lines, job.path(LINE_FEED)))
    return read_published_lines(job)


def stream_watched_term_board(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the line feed and return one leaderboard of all watched hashtags and keywords."""
    with create_replay_job(spark, "watched_terms", output) as job:
        keys = extract_watched_keys(
            stream_table(spark, data_dir, "text_lines"), WATCHED_TERMS
        )
        start_board(job, "terms", keys, [sink_console()])
    return read_current_board(job, "terms")


def stream_running_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the line feed and return the running count of every token, watched or not."""
    with create_replay_job(spark, "token_totals", output) as job:
        keys = project_token_key(tokenize(stream_table(spark, data_dir, "text_lines")))
        start_board(job, "tokens", keys, keep_totals=True, state=LARGE_STATE_SETTINGS)
    return read_current_totals(job, "tokens")
