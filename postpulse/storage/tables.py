"""Idempotent Parquet writes that can be retried after a crash or rerun without double counting.

Each table assumes a single writer at a time.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse.session import using_settings
from postpulse.storage.files import Files, ManagedFolder

_MIN_TASK_BYTES = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    format: str = "parquet",
    **options,
) -> DataFrame:
    """Read ``path`` in ``schema`` column order, or return an empty DataFrame if it is missing."""
    return read_paths(
        spark, [path] if Files(spark).exists(path) else [], schema, format, **options
    )


def read_paths(
    spark: SparkSession,
    paths: list[str],
    schema: str | StructType,
    format: str = "parquet",
    **options,
) -> DataFrame:
    """Read zero or more files or folders in ``schema`` column order."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not paths:
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.read.load(paths, format, struct_type, **options).select(
        *struct_type.names
    )


def store_partitioned(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write a full new version of a table, partitioned by ``partition_cols``, and return it.

    A version becomes visible only once complete. Older versions are retained for active readers.
    Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    Opening a file has a fixed overhead, so tiny partitions are not coalesced into one task.
    """
    latest_version = _get_latest_version(df.sparkSession, path)
    with using_settings(df.sparkSession, {_MIN_TASK_BYTES: "1"}):
        write_once(
            df.hint("rebalance", *partition_cols),
            path,
            _version_folder_name(latest_version + 1),
            *partition_cols,
        )
    return read_latest_version(df.sparkSession, path, df.schema)


def read_latest_version(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the latest version written by :func:`store_partitioned`; empty if there is none."""
    return read_or_empty(
        spark,
        f"{path}/{_version_folder_name(_get_latest_version(spark, path))}",
        schema,
    )


def _get_latest_version(spark: SparkSession, path: str) -> int:
    names = [
        name for name in Files(spark).names_in(path) if name.startswith("version-")
    ]
    return max((int(name.removeprefix("version-")) for name in names), default=0)


def _version_folder_name(version: int) -> str:
    return f"version-{version:06d}"


def write_once(
    df: DataFrame, folder: str, name: str, *partition_cols: str, format: str = "parquet"
) -> ManagedFolder | None:
    """Write ``df`` to ``folder/name``, or skip the write and return None if that path exists.

    Data is written to a hidden staging folder, which readers ignore, and renamed once complete.
    """
    files = Files(df.sparkSession)
    if files.exists(f"{folder}/{name}"):
        return None
    output_folder = ManagedFolder(files, folder, ".draft-")
    df.write.save(output_folder.path, format, partitionBy=list(partition_cols) or None)
    output_folder.publish_as(f"{folder}/{name}")
    return output_folder


class DailyTable:
    """A table partitioned by ``day`` that merges each incremental load exactly once, by load ID.

    ``combine`` reduces existing and new rows to one row per key. Each load rewrites the affected
    partitions into its own numbered folder, which becomes visible once complete. Each partition is
    read from the latest load that contains it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._spark = spark
        self._combine = combine
        self._files = Files(spark)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``."""
        latest_path_by_day = {
            name.removeprefix("on="): f"{self.path}/{folder}/{name}"
            for folder in self._folders()
            for name in self._files.names_in(f"{self.path}/{folder}")
            if name.startswith("on=")
        }
        selected_days = (
            latest_path_by_day.keys()
            if days is None
            else latest_path_by_day.keys() & map(str, days)
        )
        paths = [latest_path_by_day[day] for day in selected_days]
        return read_paths(self._spark, paths, self.schema, recursiveFileLookup=True)

    def loads(self) -> list[str]:
        """Return the IDs of the completed loads."""
        return [folder.partition("-")[2] for folder in self._folders()]

    def has_load(self, load_id: str) -> bool:
        return load_id in self.loads()

    def merge(
        self, load_id: str, changes_df: DataFrame, days: Iterable[date] | None = None
    ) -> None:
        """Merge ``changes_df`` unless ``load_id`` has already completed.

        Pass the affected ``days``, if known, to avoid computing them from the data.
        """
        if load_id in (completed_loads := self.loads()):
            return
        if days is None:
            days = [row.day for row in changes_df.select("day").distinct().collect()]
        merged_df = self._combine(
            changes_df.select(*self.schema.names).union(self.read(days))
        )
        write_once(
            merged_df.withColumn("on", merged_df.day),
            self.path,
            f"{len(completed_loads):08d}-{load_id}",
            "on",
        )

    def _folders(self) -> list[str]:
        return [name for name in self._files.names_in(self.path) if name[0].isdigit()]


class SnapshotTable:
    """A table that is fully replaced by each micro-batch.

    Each snapshot is written to a new folder, so readers never see a partial write and
    reprocessing a batch is a no-op. Of the snapshots written by the current run, only the latest
    two are retained.
    """

    _PREFIX = "snapshot-"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._files = Files(spark)
        self._written: list[ManagedFolder] = []

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        names = [
            name
            for name in self._files.names_in(self.path)
            if name.startswith(self._PREFIX)
        ]
        latest_snapshot = max(names, default=self._name(0))
        return read_or_empty(
            self._spark, f"{self.path}/{latest_snapshot}", self._schema
        )

    def write(self, batch_id: int, df: DataFrame) -> bool:
        """Write the batch's snapshot unless it exists. Return whether ``df`` was evaluated."""
        snapshot = write_once(
            df.select(*self._schema.names), self.path, self._name(batch_id)
        )
        if snapshot is None:
            return False
        self._written.append(snapshot)
        if len(self._written) > 2:
            self._written.pop(0).discard()
        return True

    def _name(self, batch_id: int) -> str:
        return f"{self._PREFIX}{batch_id:012d}"
