"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts the lineage of an iterative job, and has a
true size, which Spark checks before it broadcasts the table in a later join.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postpulse.session import is_local, get_missing_settings, using_settings
from postpulse.storage.files import Files, ManagedFolder

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{_get_scratch_folder(spark)}/{name}-{uuid.uuid4().hex}"


def _get_scratch_folder(spark: SparkSession) -> str:
    return _work_folder.get() or f"{get_shared_folder(spark).rstrip('/')}/postpulse"


def materialize(rows: DataFrame, name: str, *partition_cols: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back, so it is evaluated only once."""
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, name), {}, *partition_cols
    )[0]


def materialize_with_metrics(
    rows: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate ``metrics`` in the same pass."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, name), metrics)


def materialize_result(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``compute``, then delete its intermediate tables."""
    temp_folder = ManagedFolder(
        Files(spark), _get_scratch_folder(spark), f"{name}-work-"
    )
    token = _work_folder.set(temp_folder.path)
    try:
        df = compute()
    finally:
        _work_folder.reset(token)
    result = materialize(df, name)
    temp_folder.discard()
    return result


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession, name: str):
        self._files = Files(spark)
        self._folder = new_scratch_path(spark, name)
        self._latest: ManagedFolder | None = None

    def save(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``rows`` and return the materialized DataFrame and the ``metrics`` values."""
        previous, self._latest = self._latest, ManagedFolder(
            self._files, self._folder, "state-"
        )
        result = _write_and_read(rows, self._latest.path, metrics)
        if previous is not None:
            previous.discard()
        return result


def _write_and_read(
    rows: DataFrame, path: str, metrics: dict[str, Column], *partition_cols: str
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    with using_settings(rows.sparkSession, get_missing_settings(rows.sparkSession)):
        rows.write.parquet(path, partitionBy=list(partition_cols) or None)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df, observation.get if metrics else {}
