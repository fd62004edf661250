"""Long-running streaming jobs split into two independent stages linked by a text file directory.

A publisher subscribes to the raw feed and appends lines to the directory. A leaderboard query
reads lines, from that directory or any other source, and aggregates them into counts.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postpulse.formats import PADDED_LINE
from postpulse.frames import create_literal_df
from postpulse.operators.board_keys import (
    HASHTAG_BOARD,
    KEYWORD_BOARD,
    SENTIMENT_BOARD,
    filter_hashtag_subscription,
    label_batch,
    extract_labelled_line_keys,
    extract_topic_keys,
    extract_watched_keys,
)
from postpulse.operators.labelled import encode_labelled
from postpulse.operators.outside_model import ModelLoader, word_share_model
from postpulse.operators.ranking import sort_by_count
from postpulse.operators.sentiment import Lexicon
from postpulse.operators.topics import Topics
from postpulse.presets import (
    HASHTAG_BOX,
    HASHTAG_TRACK,
    KEYWORDS,
    LANGUAGES,
    WATCHED_HASHTAGS,
    Box,
)
from postpulse.sinks.boards import Board, Sender, read_form, read_snapshot, sink_history
from postpulse.sinks.feeds import format_archive_record, sink_archive, sink_lines
from postpulse.sources.feeds import source_lines
from postpulse.sources.tables import stream_table
from postpulse.storage.files import Files
from postpulse.storage.tables import write_once
from postpulse.streaming.boards import (
    ARCHIVE,
    DASHBOARD_FILE,
    RESULTS_FILE,
    SUBSCRIBED_POSTS,
    build_board_outputs,
    keyword_posts,
    build_sentiment_counter,
)
from postpulse.streaming.job import StreamJob, create_replay_job
from postpulse.streaming.totals import (
    read_current_board,
    read_current_totals,
    start_board,
)

LINE_FEED = "lines"
HISTORY = "history"


def read_published_lines(job: StreamJob) -> DataFrame:
    """Read a publisher's output as a DataFrame with one ``line`` per row."""
    return job.spark.read.text(job.path(LINE_FEED), recursiveFileLookup=True).toDF(
        "line"
    )


def build_labelled_line_writer(job: StreamJob) -> Callable[[DataFrame, int], None]:
    """Return a function that writes each labelled batch to its own feed directory exactly once."""
    Files(job.spark).make_folder(job.path(LINE_FEED))

    def write_batch(labelled: DataFrame, batch_id: int) -> None:
        lines = encode_labelled(labelled).select("line")
        write_once(lines, job.path(LINE_FEED), f"batch={batch_id}", format="text")

    return write_batch


def start_hashtag_publisher(
    job: StreamJob,
    messages: DataFrame,
    track: Iterable[str] = HASHTAG_TRACK,
    languages: Sequence[str] = LANGUAGES,
    box: Box | None = HASHTAG_BOX,
) -> None:
    """Publish the text of posts that contain a tracked term or fall within the bounding box."""
    posts = filter_hashtag_subscription(job.posts_in(messages), track, languages, box)
    job.start(LINE_FEED, sink_lines(posts, job.path(LINE_FEED), "text"))


def publish_hashtag_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed through the hashtag publisher and return the published lines."""
    with create_replay_job(spark, "hashtag_lines", output) as job:
        start_hashtag_publisher(job, stream_table(spark, data_dir, "raw_posts"))
    return read_published_lines(job)


def start_keyword_publisher(
    job: StreamJob,
    messages: DataFrame,
    keywords: Iterable[str] = KEYWORDS,
    languages: Sequence[str] = LANGUAGES,
) -> None:
    """Archive posts that contain a keyword and publish their text."""
    posts = keyword_posts(job, messages, keywords, languages)
    job.start(ARCHIVE, sink_archive(posts, job.path(ARCHIVE)))
    job.start(LINE_FEED, sink_lines(posts, job.path(LINE_FEED), "text"))


def archive_keyword_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed through the keyword publisher and return the archived records."""
    with create_replay_job(spark, "keyword_lines", output) as job:
        start_keyword_publisher(job, stream_table(spark, data_dir, "raw_posts"))
    archived = spark.read.schema("msg_id bigint, text string").parquet(
        job.path(SUBSCRIBED_POSTS)
    )
    return archived.select("msg_id", format_archive_record())


def start_labelled_publisher(
    job: StreamJob,
    messages: DataFrame,
    topics: Topics,
    lexicon: Lexicon,
    model: ModelLoader | None = None,
    languages: Sequence[str] = LANGUAGES,
) -> None:
    """Publish the raw text and sentiment of each post that matches a topic.

    If an external ``model`` is provided, it is used instead of the lexicon.
    """
    write_batch = build_labelled_line_writer(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with label_batch(batch_df, topics, model or lexicon, languages) as labelled:
            write_batch(labelled, batch_id)

    job.for_each_batch(
        LINE_FEED, job.posts_in(messages).select("text", "lang"), process_batch
    )


def publish_labelled_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed through the sentiment publisher and return the published lines."""
    topics = Topics.stored(spark, data_dir)
    lexicon = Lexicon.stored(spark, data_dir)
    with create_replay_job(spark, "labelled_lines", output) as job:
        start_labelled_publisher(
            job, stream_table(spark, data_dir, "raw_posts"), topics, lexicon
        )
    return read_published_lines(job)


def start_model_sentiment(
    job: StreamJob,
    messages: DataFrame,
    topics: Topics,
    model: ModelLoader | None = None,
    languages: Sequence[str] = LANGUAGES,
    dashboard: Sender | None = None,
) -> None:
    """Label topic posts with an external model, publish them, and update the sentiment board."""
    write_batch = build_labelled_line_writer(job)
    count_batch = build_sentiment_counter(job, dashboard)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with label_batch(
            batch_df, topics, model or word_share_model(), languages
        ) as labelled:
            write_batch(labelled, batch_id)
            count_batch(extract_topic_keys(labelled), batch_id)

    job.for_each_batch(
        SENTIMENT_BOARD, job.posts_in(messages).select("text", "lang"), process_batch
    )


def live_model_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: ModelLoader | None = None,
) -> DataFrame:
    """Replay the raw feed through an external sentiment model and return all totals, ranked."""
    topics = Topics.stored(spark, data_dir)
    with create_replay_job(spark, "model_sentiment", output) as job:
        start_model_sentiment(
            job, stream_table(spark, data_dir, "raw_posts"), topics, model
        )
    return _rank_totals(job)


def start_hashtag_board(
    job: StreamJob, lines: DataFrame, hashtags: Iterable[str] = WATCHED_HASHTAGS
) -> None:
    """Count watched hashtags in a line feed, writing to the console and a results file."""
    keys = extract_watched_keys(lines, hashtags)
    start_board(job, HASHTAG_BOARD, keys, build_board_outputs(job, HASHTAG_BOARD))


def hashtag_snapshot_from_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the line feed through the hashtag board and return the lines of its results file."""
    with create_replay_job(spark, "hashtag_board", output) as job:
        start_hashtag_board(job, stream_table(spark, data_dir, "text_lines"))
    return read_snapshot(spark, job.path(RESULTS_FILE))


def start_interval_reports(
    job: StreamJob, lines: DataFrame, hashtags: Iterable[str] = WATCHED_HASHTAGS
) -> None:
    """Run the hashtag board and store every report with a timestamp, even for idle intervals."""
    outputs = [
        *build_board_outputs(job, HASHTAG_BOARD),
        sink_history(job.spark, job.path(HISTORY)),
    ]
    start_board(job, HASHTAG_BOARD, extract_watched_keys(lines, hashtags), outputs)


def start_keyword_board(
    job: StreamJob, lines: DataFrame, keywords: Iterable[str] = KEYWORDS
) -> None:
    """Count keywords in a line feed and print the running leaderboard."""
    keys = extract_watched_keys(lines, keywords)
    start_board(job, KEYWORD_BOARD, keys, build_board_outputs(job, KEYWORD_BOARD))


def keyword_report_from_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the line feed through the keyword board and return its latest report."""
    with create_replay_job(spark, "keyword_board", output) as job:
        start_keyword_board(job, stream_table(spark, data_dir, "text_lines"))
    board = read_current_board(job, KEYWORD_BOARD)
    ranked_lines = enumerate(Board.of(board).lines(), start=1)
    return board.join(
        create_literal_df(spark, ranked_lines, "rank int, line string"), "rank"
    )


def start_sentiment_board(
    job: StreamJob, lines: DataFrame, topics: Topics, dashboard: Sender | None = None
) -> None:
    """Count labelled lines by label and topic, publishing to a dashboard and the console.

    Malformed labels produce their own keys, so key cardinality can far exceed the board size.
    """
    count_batch = build_sentiment_counter(job, dashboard)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_batch(extract_labelled_line_keys(batch_df, topics), batch_id)

    job.for_each_batch(SENTIMENT_BOARD, lines.select("line"), process_batch)


def sentiment_dashboard_from_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the labelled lines and return the latest dashboard form data and console report."""
    with create_replay_job(spark, "sentiment_board", output) as job:
        lines = stream_table(spark, data_dir, "labelled_lines")
        start_sentiment_board(job, lines, Topics.stored(spark, data_dir))
    report = "\n".join(
        Board.of(read_current_board(job, SENTIMENT_BOARD)).lines(PADDED_LINE)
    )
    return read_form(spark, job.path(DASHBOARD_FILE)).withColumn("report", lit(report))


def topic_sentiment_wire(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed through both sentiment stages and rank all keys, even malformed ones."""
    topics = Topics.stored(spark, data_dir)
    lexicon = Lexicon.stored(spark, data_dir)
    with create_replay_job(spark, "sentiment_stages", output) as job:
        start_labelled_publisher(
            job, stream_table(spark, data_dir, "raw_posts"), topics, lexicon
        )
        job.catch_up()
        lines = source_lines(spark, path=job.path(LINE_FEED))
        start_sentiment_board(job, lines, topics)
    return _rank_totals(job)


def _rank_totals(job: StreamJob) -> DataFrame:
    ranked = sort_by_count(read_current_totals(job, SENTIMENT_BOARD))
    return ranked.withColumn("rank", col("rank").cast("int"))
