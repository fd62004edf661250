"""Leaderboard sinks. A sink (``Output``) is any callable that takes a :class:`Board`."""

from __future__ import annotations

import json
import threading
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, split

from postpulse.formats import BANNER, COLON_LINE
from postpulse.operators.ranking import order_by_count
from postpulse.presets import BATCH_SECONDS, BOARD_SIZE
from postpulse.storage.files import Files
from postpulse.storage.tables import read_or_empty


@dataclass(frozen=True)
class Board:
    """A leaderboard snapshot: the top keys and their totals, in rank order."""

    entries: Sequence[tuple[str, int | float]]
    time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @classmethod
    def of(cls, counts: DataFrame, k: int = BOARD_SIZE) -> Board:
        """Build a leaderboard from the top ``k`` totals in a DataFrame of ``key`` and ``n``."""
        return cls(
            [(row.key, row.n) for row in counts.orderBy(*order_by_count()).take(k)]
        )

    def lines(self, layout: str = COLON_LINE) -> list[str]:
        return [layout.format(key=key, n=n) for key, n in self.entries]


Output = Callable[[Board], None]
Sender = Callable[[Mapping[str, str]], None]


def chart_series(board: Board) -> dict[str, str]:
    """Build the dashboard's form fields: the keys and totals, each as a Python list literal."""
    return {
        "label": repr([key for key, _ in board.entries]),
        "data": repr([n for _, n in board.entries]),
    }


def sink_console(
    layout: str = COLON_LINE, write: Callable[[str], None] | None = None
) -> Output:
    """Print the leaderboard under a timestamped banner, or pass the same text to ``write``."""

    def console(board: Board) -> None:
        report = "\n".join([BANNER.format(time=board.time), *board.lines(layout)])
        if write is None:
            print(report, flush=True)
        else:
            write(report)

    return console


def sink_snapshot(spark: SparkSession, path: str) -> Output:
    """Overwrite a text file with ``key: n`` lines; an empty leaderboard truncates the file."""
    files = Files(spark)

    def results_file(board: Board) -> None:
        files.write_text(path, "".join(f"{line}\n" for line in board.lines()))

    return results_file


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the file written by :func:`sink_snapshot` into ``rank`` and ``line`` columns."""
    content = read_or_empty(spark, path, "value string", "text", wholetext=True)
    lines = content.select(posexplode(split("value", "\n")).alias("position", "line"))
    return lines.where(col("line") != "").select(
        (col("position") + 1).alias("rank"), "line"
    )


def sink_json(spark: SparkSession, path: str) -> Output:
    """Overwrite a file with the leaderboard as JSON Lines, for downstream consumers."""
    files = Files(spark)

    def json_file(board: Board) -> None:
        files.write_text(path, _to_json_lines(board))

    return json_file


def sink_history(spark: SparkSession, output_dir: str) -> Output:
    """Write each published leaderboard to its own JSON file, with one directory per day."""
    files = Files(spark)

    def history(board: Board) -> None:
        files.write_text(
            f"{output_dir}/{board.time:%Y-%m-%d/%H%M%S.%f}.json", _to_json_lines(board)
        )

    return history


def read_boards(spark: SparkSession, path: str) -> DataFrame:
    """Read the leaderboards written by :func:`sink_json` or :func:`sink_history`."""
    schema = "reported_at timestamp_ntz, rank int, key string, n bigint"
    return read_or_empty(spark, path, schema, "json", recursiveFileLookup=True)


def sink_dashboard(send: Sender, timeout: float = BATCH_SECONDS) -> Output:
    """Call ``send`` with the leaderboard's form fields, waiting at most ``timeout`` seconds.

    While a timed-out call is still in flight, new leaderboards are rejected, so calls neither
    queue up nor complete out of order.
    """
    send_lock = threading.Lock()

    def send_form(form: Mapping[str, str], future: Future) -> None:
        try:
            with send_lock:
                send(form)
        except Exception as error:
            future.set_exception(error)
        else:
            future.set_result(None)

    def dashboard(board: Board) -> None:
        if send_lock.locked():
            raise TimeoutError("the dashboard has not answered the previous board yet")
        future: Future = Future()
        threading.Thread(
            target=send_form, args=(chart_series(board), future), daemon=True
        ).start()
        future.result(timeout)

    return dashboard


def http_sender(url: str, timeout: float = BATCH_SECONDS) -> Sender:
    """POST the form to a dashboard, for example to ``http://dashboard:5001/updateData``."""

    def post_form(form: Mapping[str, str]) -> None:
        urllib.request.urlopen(
            url, urllib.parse.urlencode(form).encode(), timeout
        ).close()

    return post_form


def sink_form_file(spark: SparkSession, path: str, timeout: float = 60) -> Output:
    """Write the form fields to a JSON file for a dashboard to poll."""
    files = Files(spark)
    return sink_dashboard(
        lambda form: files.write_text(path, json.dumps(form) + "\n"), timeout
    )


def read_form(spark: SparkSession, path: str) -> DataFrame:
    """Read the file written by :func:`sink_form_file` into ``label`` and ``data`` columns."""
    return read_or_empty(spark, path, "label string, data string", "json")


def _to_json_lines(board: Board) -> str:
    reported_at = board.time.replace(tzinfo=None).isoformat()
    return "".join(
        json.dumps({"reported_at": reported_at, "rank": rank, "key": key, "n": n})
        + "\n"
        for rank, (key, n) in enumerate(board.entries, start=1)
    )
