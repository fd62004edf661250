"""An append-only streaming table whose write cost scales with batch size, not table size."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from postpulse.storage.files import Files, ManagedFolder
from postpulse.storage.tables import read_paths, write_once

# Batches per folder at each compaction level. In a live job, the largest spans a day and a half.
MERGED_BATCHES = (16, 256, 4096, 65536)


class BatchTable:
    """A table where each batch writes its own rows exactly once to ``batches-FIRST-LAST``.

    ``combine`` reduces rows from multiple batches to one row per key, on read and during
    compaction. Compaction keeps the folder count low and rewrites a row at most once per level in
    ``MERGED_BATCHES``. Compacted folders are partitioned by ``divided_by``, a date or numeric
    column, to allow partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        divided_by: str | None = None,
    ):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._divided_by = divided_by
        self._written: dict[range, ManagedFolder] = {}

    def add(self, batch_id: int, rows: DataFrame) -> bool:
        """Write a batch unless it already exists. Return whether ``rows`` was evaluated."""
        compaction_sizes = [
            size for size in MERGED_BATCHES if batch_id and batch_id % size == 0
        ]
        if compaction_sizes:
            self._merge(range(batch_id - max(compaction_sizes), batch_id))
        combined_df = self._combine(rows.select(*self._schema.names))
        return self._write(range(batch_id, batch_id + 1), combined_df)

    def read(
        self, before: int | None = None, divisions: Collection | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by batch and partition.

        ``before`` is an exclusive upper bound on the batch ID, and ``divisions`` lists the
        partition values to read.
        """
        batch_ranges = [r for r in self._runs() if before is None or r.stop <= before]
        df = self._read(batch_ranges, divisions)
        return self._combine(df) if len(batch_ranges) > 1 else df

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows added by ``batch_id``, which should be the latest batch."""
        return self._read([range(batch_id, batch_id + 1)])

    def _runs(self) -> list[range]:
        """Return the stored batch ranges that have not been superseded by compaction."""
        names = Files(self._spark).names_in(self.path)
        bounds = [name.split("-")[1:] for name in names if name.startswith("batches-")]
        batch_ranges: list[range] = []
        for first, last in sorted(
            bounds, key=lambda pair: (int(pair[0]), -int(pair[1]))
        ):
            if not batch_ranges or int(first) >= batch_ranges[-1].stop:
                batch_ranges.append(range(int(first), int(last) + 1))
        return batch_ranges

    def _read(
        self, batch_ranges: list[range], divisions: Collection | None = None
    ) -> DataFrame:
        paths = []
        for batch_range in batch_ranges:
            folder = f"{self.path}/{_name(batch_range)}"
            if divisions is None or len(batch_range) == 1:
                paths.append(folder)
            else:
                requested_partitions = {f"division={value}" for value in divisions}
                existing_partitions = requested_partitions.intersection(
                    Files(self._spark).names_in(folder)
                )
                paths += [f"{folder}/{name}" for name in existing_partitions]
        df = read_paths(self._spark, paths, self._schema, recursiveFileLookup=True)
        return (
            df
            if divisions is None
            else df.where(col(self._divided_by).isin(*divisions))
        )

    def _merge(self, target_range: range) -> None:
        # Delete the folders superseded by the previous compaction. Deletion is deferred until now
        # to give in-flight reads time to finish.
        batch_ranges = self._runs()
        for superseded_range in self._written.keys() - batch_ranges:
            self._written.pop(superseded_range).discard()
        df = self._combine(
            self._read([r for r in batch_ranges if r.start in target_range])
        )
        if self._divided_by is None:
            self._write(target_range, df.hint("rebalance"))
        else:
            partitioned_df = df.withColumn("division", col(self._divided_by))
            self._write(
                target_range, partitioned_df.hint("rebalance", "division"), "division"
            )

    def _write(self, batch_range: range, rows: DataFrame, *divided_by: str) -> bool:
        output_folder = write_once(rows, self.path, _name(batch_range), *divided_by)
        if output_folder is not None:
            self._written[batch_range] = output_folder
        return output_folder is not None


def _name(batch_range: range) -> str:
    return f"batches-{batch_range[0]:012d}-{batch_range[-1]:012d}"
