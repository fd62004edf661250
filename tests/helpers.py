"""Helpers for building small test tables and comparing results against reference SQL."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.catalog import prepend_shared_sql
from postpulse.sources.tables import SCHEMAS

# Limit the number of examples, since each one is a whole table and runs a Spark job.
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns default to null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def english_posts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    rows = [{"post_id": i, "text": text, "lang": "en"} for i, text in enumerate(texts)]
    return table(spark, "posts", rows)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def read_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return repr(
            [f"{value + 0:.6g}" if isinstance(value, float) else value for value in row]
        )

    return sorted((tuple(row) for row in rows), key=sort_key)


def assert_same_rows(result: DataFrame, expected) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert _sort_rows(result.collect()) == [
        tuple(map(approx_if_float, row)) for row in _sort_rows(expected)
    ]


def _run_query(data_dir: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                path.stem
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir: Path | str, sql: str) -> list[tuple]:
    """Run a query that may use the shared SQL definitions and return its rows."""
    return _run_query(data_dir, prepend_shared_sql(sql))[1]


def assert_matches_sql(result: DataFrame, data_dir: Path | str, sql: str) -> None:
    columns, rows = _run_query(data_dir, sql)
    assert result.columns == columns
    assert rows, "an empty result would prove nothing"
    assert_same_rows(result, rows)
