"""Running totals over a stream, with helpers to publish or persist each micro-batch."""

import logging
import threading
import time
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.ranking import order_by_count, count_by_key, top_per_group
from postpulse.presets import BOARD_SIZE
from postpulse.sinks.boards import Board, Output, read_boards, sink_json
from postpulse.storage.batches import BatchTable
from postpulse.storage.files import Files
from postpulse.streaming.job import SMALL_STATE_SETTINGS, StreamJob

log = logging.getLogger(__name__)

_DEDUP_SALT_BUCKETS = 64

Report = TypeVar("Report")


def stream_running_count(stream: DataFrame, *keys: str) -> DataFrame:
    """Return the running count ``n`` per key, backed by Spark's checkpointed state store."""
    if not stream.isStreaming:
        raise ValueError("a running count needs a stream; use count_by_key for a table")
    return count_by_key(stream, *keys)


def publish(board: Report, outputs: Sequence[Callable[[Report], None]]) -> None:
    """Send a board to each output. Failures are logged and do not stop the remaining outputs."""
    for output in outputs:
        try:
            output(board)
        except Exception as error:
            log.error(
                "output %s failed: %r", getattr(output, "__name__", output), error
            )


def drain(batch_df: DataFrame) -> None:
    """Fully consume a stateful query's batch. Spark requires this to commit it, even on a retry."""
    batch_df.write.format("noop").mode("append").save()


class BoardPublisher:
    """Maintains leaderboards from each batch's updated totals (``board``, ``key``, ``n``).

    Totals never decrease, so the new top k comes from the previous top k and the updated keys. Each
    board is persisted to its own file outside the outputs' exception handling, so a batch is never
    committed if that write fails. If ``totals_table`` is provided, all updates are stored there too.
    """

    def __init__(
        self,
        job: StreamJob,
        outputs: Mapping[str, Sequence[Output]],
        k: int = BOARD_SIZE,
        totals_table: BatchTable | None = None,
    ):
        self._job = job
        self._outputs = outputs
        self._k = k
        self._totals = totals_table
        self._standing = {board: self._kept_leaders(board) for board in outputs}
        self._published_at = time.monotonic()
        self._busy = threading.Lock()
        job.every_interval(self._repeat_if_idle)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        if self._totals is not None:
            if not self._totals.add(batch_id, updates):
                drain(updates)
            updates = self._totals.read_batch(batch_id)
        top_updates = top_per_group(
            updates, ["board"], order_by_count(), self._k
        ).collect()
        with self._busy:
            for board, previous_entries in self._standing.items():
                totals = dict(previous_entries if batch_id else [])
                totals |= {row.key: row.n for row in top_updates if row.board == board}
                top_entries = sorted(
                    totals.items(), key=lambda item: (-item[1], item[0])
                )[: self._k]
                sink_json(self._job.spark, _board_path(self._job, board))(
                    Board(top_entries)
                )
                self._standing[board] = top_entries
            self._publish()

    def _kept_leaders(self, board: str) -> Sequence[tuple[str, int]]:
        if not Files(self._job.spark).exists(_board_path(self._job, board)):
            return []
        return Board.of(read_current_board(self._job, board), self._k).entries

    def _repeat_if_idle(self) -> None:
        """Republish the current boards if nothing has been published for a batch interval.

        Spark does not trigger a batch without input, so this acts as a heartbeat for consumers.
        """
        with self._busy:
            if time.monotonic() - self._published_at >= self._job.batch_seconds:
                self._publish()

    def _publish(self) -> None:
        self._published_at = time.monotonic()
        for board, outputs in self._outputs.items():
            publish(Board(self._standing[board]), outputs)


def start_boards(
    job: StreamJob,
    name: str,
    keys: DataFrame,
    outputs: Mapping[str, Sequence[Output]],
    k: int = BOARD_SIZE,
    keep_totals: bool = False,
    state: Mapping[str, str] = SMALL_STATE_SETTINGS,
) -> StreamingQuery:
    """Count a stream by ``board`` and ``key``, and publish each board's top ``k`` every batch.

    Each board is sent to its ``outputs`` and written to a file for :func:`read_current_board`. With
    ``keep_totals``, every key's total is persisted for :func:`read_current_totals`. The default
    ``state`` settings suit a small, fixed key set; pass ``LARGE_STATE_SETTINGS`` when key
    cardinality depends on the data.
    """
    publisher = BoardPublisher(
        job, outputs, k, _totals_table(job, name) if keep_totals else None
    )
    totals = stream_running_count(keys, "board", "key")
    return job.start(
        name, totals.writeStream.outputMode("update").foreachBatch(publisher), state
    )


def make_batch_counter(
    job: StreamJob,
    name: str,
    outputs: Mapping[str, Sequence[Output]],
    k: int = BOARD_SIZE,
) -> Callable[[DataFrame, int], None]:
    """Return a per-batch version of :func:`start_boards` for a handler to call with its keys.

    Unlike a streaming query, a ``foreachBatch`` handler can join a lookup table of any size and
    re-aggregate the rows. Totals are stored in a table, so neither the checkpoint nor the state
    depends on how the keys are derived.
    """
    totals_table = _totals_table(job, name)
    publisher = BoardPublisher(job, outputs, k, totals_table)

    def count_batch(keys: DataFrame, batch_id: int) -> None:
        previous_totals = totals_table.read(before=batch_id).withColumnRenamed(
            "n", "earlier"
        )
        updates = count_by_key(keys, "board", "key").join(
            previous_totals, ["board", "key"], "left"
        )
        publisher(
            updates.withColumn("n", col("n") + coalesce("earlier", lit(0))), batch_id
        )

    return count_batch


def add_board_column(board: str, keys: DataFrame) -> DataFrame:
    return keys.select(lit(board).alias("board"), "key")


def start_board(
    job: StreamJob,
    board: str,
    keys: DataFrame,
    outputs: Sequence[Output] = (),
    **options,
) -> StreamingQuery:
    """Run :func:`start_boards` for a single board, given a stream with a ``key`` column."""
    return start_boards(
        job, board, add_board_column(board, keys), {board: outputs}, **options
    )


def read_current_board(job: StreamJob, board: str) -> DataFrame:
    """Read the job's most recently published board as ``rank``, ``key`` and ``n``."""
    return read_boards(job.spark, _board_path(job, board)).drop("reported_at")


def read_current_totals(job: StreamJob, name: str) -> DataFrame:
    """Read the total ``n`` per ``key`` stored by ``keep_totals`` or :func:`make_batch_counter`."""
    return _totals_table(job, name).read().drop("board")


def _board_path(job: StreamJob, board: str) -> str:
    return job.path(f"boards/{board}.json")


def _totals_table(job: StreamJob, name: str) -> BatchTable:
    return BatchTable(
        job.spark,
        job.path(f"totals/{name}"),
        "board string, key string, n bigint",
        lambda df: df.groupBy("board", "key").agg(F.max("n").alias("n")),
    )


def start_batch_merge(
    job: StreamJob,
    name: str,
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: BatchTable,
) -> StreamingQuery:
    """Aggregate each batch and append the result to a table exactly once.

    The table is the only state, so arbitrarily late rows are still counted. A watermark would drop
    them, and a state store without a watermark would grow without bound.
    """
    return job.for_each_batch(
        name,
        stream,
        lambda batch_df, batch_id: table.add(batch_id, aggregate(batch_df)),
    )


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], delivery_id_col: str
) -> DataFrame:
    """Deduplicate on ``key_cols`` across batches and restarts, keeping the first row per key.

    State never expires. Spark shuffles all duplicates of a key to one task, so a salted first pass
    reduces each key to a few rows to limit skew.
    """
    salted = stream.withColumn(
        "_salt", pmod(F.hash(delivery_id_col), _DEDUP_SALT_BUCKETS)
    )
    return (
        salted.dropDuplicates([*key_cols, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key_cols))
    )
