"""Streaming ingestion of the raw feed into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from postpulse.functions.times import day_of
from postpulse.sinks.feeds import build_append_writer
from postpulse.sources.messages import POST_FIELDS
from postpulse.sources.tables import SCHEMAS, stream_table
from postpulse.streaming.job import StreamJob, create_replay_job

INGESTED = "ingested"
POSTS, QUARANTINE = "posts", "quarantine"

_SCHEMA = f"{SCHEMAS['raw_posts']}, {SCHEMAS['posts']}, reason string, section string, day date"


def start_ingest(job: StreamJob, messages: DataFrame) -> None:
    """Start writing typed posts and quarantining all other messages with a rejection reason.

    Both go to one table, partitioned by section and arrival day, so each message is parsed once
    and a single commit writes it to exactly one section.
    """
    is_post = col("reason").isNull()
    output_df = job.parsed(messages).select(
        "msg_id",
        "received_at",
        *(when(is_post, col(name)).alias(name) for name in POST_FIELDS),
        when(~is_post, col("value")).alias("value"),
        "reason",
        when(is_post, POSTS).otherwise(QUARANTINE).alias("section"),
        day_of("received_at"),
    )
    job.start(
        INGESTED,
        build_append_writer(output_df, job.path(INGESTED)).partitionBy(
            "section", "day"
        ),
    )


def read_ingested_posts(job: StreamJob) -> DataFrame:
    """Read the ingested posts, including the arrival ``day`` partition column."""
    return _read_section(job, POSTS).select(
        "msg_id", "received_at", *POST_FIELDS, "day"
    )


def read_quarantined_messages(job: StreamJob) -> DataFrame:
    """Read the rejected messages with their original payloads."""
    return _read_section(job, QUARANTINE).select(
        "msg_id", "received_at", "value", "reason", "day"
    )


def _read_section(job: StreamJob, section: str) -> DataFrame:
    ingested_df = job.spark.read.schema(_SCHEMA).parquet(job.path(INGESTED))
    return ingested_df.where(col("section") == section)


def ingest_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw feed through the ingest job and return the stored posts."""
    with create_replay_job(spark, "ingest", output) as job:
        start_ingest(job, stream_table(spark, data_dir, "raw_posts"))
    return read_ingested_posts(job).drop("day")
