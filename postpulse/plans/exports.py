"""One-off batch exports that produce the streaming jobs' outputs from the stored tables.

Each export returns the data it wrote.
"""

from pyspark.sql import DataFrame, SparkSession

from postpulse.frames import create_literal_df
from postpulse.operators.board_keys import (
    extract_hashtag_keys,
    filter_hashtag_subscription,
    extract_keyword_keys,
    filter_keyword_subscription,
    extract_sentiment_keys,
    load_scoring_inputs,
)
from postpulse.operators.ranking import count_by_key
from postpulse.sinks import boards, feeds
from postpulse.sinks.boards import Board
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import new_scratch_path


def sink_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the keyword leaderboard for the stored posts."""
    board = Board.of(
        count_by_key(extract_keyword_keys(read_table(spark, data_dir, "posts")))
    )
    boards.sink_console()(board)
    return create_literal_df(
        spark, enumerate(board.lines(), start=1), "rank int, line string"
    )


def sink_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the hashtag leaderboard for the stored posts to a results file."""
    path = output or f"{new_scratch_path(spark, 'snapshot')}/results.txt"
    boards.sink_snapshot(spark, path)(_build_hashtag_board(spark, data_dir))
    return boards.read_snapshot(spark, path)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the hashtag leaderboard for the stored posts as a chart's label and data series."""
    payload = boards.chart_series(_build_hashtag_board(spark, data_dir))
    return create_literal_df(
        spark, [(payload["label"], payload["data"])], "label string, data string"
    )


def sink_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sentiment leaderboard for the stored posts as a dashboard form payload."""
    path = output or f"{new_scratch_path(spark, 'dashboard')}/dashboard.json"
    board = Board.of(
        count_by_key(extract_sentiment_keys(*load_scoring_inputs(spark, data_dir)))
    )
    boards.sink_form_file(spark, path)(board)
    return boards.read_form(spark, path)


def sink_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append stored posts matching the keyword job's subscription to a text archive."""
    path = output or new_scratch_path(spark, "archive")
    feeds.sink_archive(
        filter_keyword_subscription(read_table(spark, data_dir, "posts")), path
    ).save()
    return spark.read.text(path).toDF("line")


def sink_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append stored posts matching the hashtag job's subscription to a line-delimited feed."""
    path = output or new_scratch_path(spark, "lines")
    posts = filter_hashtag_subscription(read_table(spark, data_dir, "posts"))
    feeds.sink_lines(posts, path, "text").save()
    return spark.read.text(path).toDF("line")


def _build_hashtag_board(spark: SparkSession, data_dir: str) -> Board:
    return Board.of(
        count_by_key(extract_hashtag_keys(read_table(spark, data_dir, "posts")))
    )
