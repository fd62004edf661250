"""A streaming job: a group of queries that share an output folder, a trigger and a lifecycle."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Mapping
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postpulse.presets import BATCH_SECONDS
from postpulse.session import get_missing_settings, using_settings
from postpulse.sinks.feeds import build_append_writer
from postpulse.sources.messages import (
    REJECT_REASONS,
    select_valid_posts,
    parse_messages,
)
from postpulse.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Every batch commits every state partition, so use few partitions for low-cardinality keys.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
# State that grows with the data is stored off-heap in RocksDB, with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RETRY_SECONDS = 30
STOP_GRACE_SECONDS = 10

_SKIPPED_MESSAGES_METRIC = "skipped_messages"


class StreamJob:
    """Manages streaming queries whose checkpoints and outputs are stored under ``folder``.

    A live job triggers a micro-batch every ``batch_seconds`` until stopped. With ``replay``, it
    processes all available input and terminates. Restarting in the same folder resumes from the
    checkpoints; a new folder starts from scratch. Exiting a ``with`` block awaits termination.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        replay: bool = False,
        batch_seconds: float = BATCH_SECONDS,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.replay = replay
        self.batch_seconds = batch_seconds
        self.queries: list[StreamingQuery] = []
        self._stop_requested = False
        self._timers: list[Callable[[], None]] = []
        self._reported_batch: dict[str, int] = {}
        self._on_failure: dict[StreamingQuery, Callable[[Exception], None]] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query with its own checkpoint. ``settings`` apply only to this query."""
        writer = writer.queryName(self.path(name))
        writer = writer.option("checkpointLocation", self.checkpoint(name))
        if self.replay:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.batch_seconds} seconds")
        with using_settings(
            self.spark, get_missing_settings(self.spark) | dict(settings or {})
        ):
            self.queries.append(writer.start())
        return self.queries[-1]

    def start_guarded(
        self, name: str, writer: DataStreamWriter, retry_seconds: float = RETRY_SECONDS
    ) -> None:
        """Start a query whose failures are logged without failing the job.

        A live job restarts it from its checkpoint after ``retry_seconds``, so no data is lost.
        """
        retry_at = 0.0

        def handle_failure(error: Exception) -> None:
            nonlocal retry_at
            retry_at = time.monotonic() + retry_seconds
            log.error("output %s failed: %s", name, str(error).partition("\n")[0])

        def start_if_due() -> None:
            nonlocal retry_at
            if time.monotonic() >= retry_at:
                retry_at = math.inf
                try:
                    self._on_failure[self.start(name, writer)] = handle_failure
                except (PySparkException, Py4JError) as error:
                    handle_failure(error)

        start_if_due()
        self.every_interval(start_if_due)

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its ID.

        Delivery is at-least-once: the last batch may be reprocessed after a crash.
        """
        return self.start(name, stream.writeStream.foreachBatch(process_batch))

    def every_interval(self, callback: Callable[[], None]) -> None:
        """Register a ``callback`` that :meth:`wait` runs once per batch interval in a live job."""
        if not self.replay:
            self._timers.append(callback)

    def parsed(self, messages: DataFrame) -> DataFrame:
        """Parse raw messages and record per-batch reject counts by reason, which the job logs."""
        reject_counts = [
            count_if(col("reason") == reason).alias(reason) for reason in REJECT_REASONS
        ]
        return parse_messages(messages).observe(
            _SKIPPED_MESSAGES_METRIC, *reject_counts
        )

    def posts_in(self, messages: DataFrame) -> DataFrame:
        """Return the valid posts from raw messages. Rejected messages are counted and skipped."""
        return select_valid_posts(self.parsed(messages))

    def share(self, name: str, stream: DataFrame) -> DataFrame:
        """Stage a stream in a table so multiple queries can read it without recomputing it."""
        self.start(name, build_append_writer(stream, self.path(name)))
        self.catch_up()
        return self.spark.readStream.schema(stream.schema).parquet(self.path(name))

    def catch_up(self) -> None:
        """In replay mode, wait for running queries so downstream queries see their full output."""
        if self.replay:
            self.wait()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while active_queries := [query for query in self.queries if query.isActive]:
                with suppress(StreamingQueryException):
                    active_queries[0].awaitTermination(self.batch_seconds)
                self._check_queries()
                if self._stop_requested:
                    self._stop_between_batches()
                elif active_queries[0].isActive:
                    for callback in self._timers:
                        callback()
            self._check_queries()
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def request_stop(self) -> None:
        """Tell :meth:`wait` to stop the job. Safe in a signal handler, unlike :meth:`stop`."""
        self._stop_requested = True

    def _stop_between_batches(self) -> None:
        deadline = time.monotonic() + STOP_GRACE_SECONDS
        for query in self.queries:
            while query.status["isTriggerActive"] and time.monotonic() < deadline:
                time.sleep(0.01)
            query.stop()

    def _check_queries(self) -> None:
        for query in list(self.queries):
            self._report_faults(query)
            if error := query.exception():
                if query not in self._on_failure:
                    raise error
                self.queries.remove(query)
                self._on_failure.pop(query)(error)

    def _report_faults(self, query: StreamingQuery) -> None:
        last_reported_id = self._reported_batch.get(query.name, -1)
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= last_reported_id:
            return
        for progress in (
            [last_progress]
            if last_progress.batchId == last_reported_id + 1
            else query.recentProgress
        ):
            if progress.batchId <= last_reported_id or progress.numInputRows == 0:
                continue
            self._reported_batch[query.name] = progress.batchId
            reject_counts = progress.observedMetrics.get(_SKIPPED_MESSAGES_METRIC)
            for reason in REJECT_REASONS:
                if reject_counts and (count := reject_counts[reason]):
                    log.warning(
                        "batch %d skipped %d messages: %s",
                        progress.batchId,
                        count,
                        reason,
                    )

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.wait()
        else:
            self.stop()


def create_replay_job(
    spark: SparkSession, name: str, folder: str | None = None
) -> StreamJob:
    """Create a replay job in ``folder``, defaulting to a new scratch path in the shared folder."""
    return StreamJob(spark, folder or new_scratch_path(spark, name), replay=True)
