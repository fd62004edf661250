"""Helpers for creating a Spark session and temporarily overriding its settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_missing_settings(spark: SparkSession) -> dict[str, str]:
    """Return the jobs' tuned default settings that are not already set on the session."""
    defaults = {
        # Split skewed join partitions even if the next aggregate then needs an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    if is_local(spark):
        # A stream commits every partition in every batch, which is slow with the default of 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def build_session(
    app_name: str = "postpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_missing_settings(spark).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
