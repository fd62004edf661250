"""Watched-term totals bootstrapped from stored posts and updated on edits and deletions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    isnull,
    lit,
    size,
    struct,
    when,
)

from postpulse.frames import cached, create_literal_df, with_columns_evaluated_once
from postpulse.functions.text import normalize_terms, matching_tokens
from postpulse.operators.ranking import sum_by_key
from postpulse.presets import LANGUAGES, WATCHED_TERMS
from postpulse.sinks.boards import Board, sink_console
from postpulse.sources.messages import PRECEDENCE, extract_post_changes
from postpulse.sources.tables import read_table, stream_table
from postpulse.storage.batches import BatchTable
from postpulse.storage.tables import SnapshotTable, write_once
from postpulse.streaming.job import LARGE_STATE_SETTINGS, StreamJob, create_replay_job
from postpulse.streaming.totals import drain, publish

_TOTALS_SCHEMA = "key string, start_n bigint, n bigint"


def store_totals(job: StreamJob) -> DataFrame:
    """Return each term (``key``) with its bootstrap (``start_n``) and current (``n``) counts."""
    revisions = _revisions_table(job).read()
    corrections = [
        revisions.select(explode(terms_col), lit(0), lit(sign))
        for terms_col, sign in (("first_terms", -1), ("terms", 1))
    ]
    counts = (
        _initial_totals_table(job).read().union(corrections[0]).union(corrections[1])
    )
    return sum_by_key(counts, ["key"], ["start_n", "n"])


def _initial_totals_table(job: StreamJob) -> SnapshotTable:
    """Return the table of totals computed from the first-seen version of each post."""
    return SnapshotTable(job.spark, job.path("first_totals"), _TOTALS_SCHEMA)


def _revisions_table(job: StreamJob) -> BatchTable:
    """Return the small table of posts whose terms changed, keeping each one's latest ``batch``."""
    latest = F.max(struct("batch", "first_terms", "terms")).alias("latest")
    return BatchTable(
        job.spark,
        job.path("revisions"),
        "post_id bigint, batch bigint, first_terms array<string>, terms array<string>",
        lambda df: df.groupBy("post_id").agg(latest).select("post_id", "latest.*"),
    )


def start_totals_from_store(
    job: StreamJob,
    messages: DataFrame,
    history: DataFrame,
    terms: Iterable[str] = WATCHED_TERMS,
    languages: Iterable[str] = LANGUAGES,
) -> None:
    """Bootstrap term counts from stored posts, then apply changes from the feed incrementally.

    ``history`` is read only on the first run. The state store holds each post's highest-precedence
    version or its tombstone, so a batch only touches the posts it contains.
    """
    terms, languages = normalize_terms(terms), list(languages)
    is_counted = ~col("deleted") & (
        col("lang").isin(languages) if languages else lit(True)
    )
    matched_terms = coalesce(when(is_counted, matching_tokens("text", terms)), array())

    stored_posts = with_columns_evaluated_once(
        history.withColumn("deleted", lit(False)), terms=matched_terms
    )
    stored_posts = stored_posts.where(size("terms") > 0).select(
        "post_id", "deleted", "terms"
    )
    write_once(stored_posts, job.folder, "history")
    versions = (
        extract_post_changes(job.parsed(messages))
        .select("post_id", *PRECEDENCE, matched_terms.alias("terms"))
        .unionByName(
            job.spark.readStream.schema(stored_posts.schema).parquet(
                job.path("history")
            ),
            True,
        )
        .withColumn("batch_time", current_timestamp())
    )
    # Stored versions have a null received_at, so they sort before the first batch's messages.
    post_state = versions.groupBy("post_id").agg(
        F.min(struct("batch_time", "received_at", "terms")).alias("first"),
        F.max(struct(*PRECEDENCE, "terms"))["terms"].alias("terms"),
        F.max("batch_time").alias("batch_time"),
        (F.min("terms") != F.max("terms")).alias("is_revised"),
    )
    initial_totals = _initial_totals_table(job)
    revisions = _revisions_table(job)
    zero_counts = create_literal_df(
        job.spark, [(term, 0, 0) for term in terms], _TOTALS_SCHEMA
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates.where(col("is_revised") | (size("terms") > 0))) as updates:
            drain(updates)
            new_occurrences = updates.where(
                col("first.batch_time") == col("batch_time")
            ).select(
                explode("first.terms"), isnull("first.received_at").cast("int"), lit(1)
            )
            counts = initial_totals.read().union(zero_counts).union(new_occurrences)
            initial_totals.write(
                batch_id, sum_by_key(counts, ["key"], ["start_n", "n"])
            )
            revision_cols = {
                "batch": lit(batch_id).cast("bigint"),
                "first_terms": col("first.terms"),
            }
            revisions.add(
                batch_id, updates.where("is_revised").withColumns(revision_cols)
            )
        publish(Board.of(store_totals(job), len(terms)), [sink_console()])

    writer = post_state.writeStream.outputMode("update").foreachBatch(process_batch)
    job.start("store_totals", writer, LARGE_STATE_SETTINGS)


def live_totals_from_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap from stored posts, replay the raw feed, and return each watched term's totals."""
    history = read_table(spark, data_dir, "posts")
    with create_replay_job(spark, "store_totals", output) as job:
        start_totals_from_store(
            job, stream_table(spark, data_dir, "raw_posts"), history
        )
    return store_totals(job)
