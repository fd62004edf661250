"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone and shift timestamps
that fall in a DST gap, so these helpers use offsets from a fixed origin instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, unix_micros

from postpulse.functions.columns import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _origin() -> Column:
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def duration(seconds: Column | int) -> Column:
    """Convert seconds to an interval to add to a timestamp or compare with a time difference."""
    return expr("INTERVAL 1 SECOND") * seconds


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(ts)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def time_bucket_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the time bucket of width ``seconds`` that contains ``ts``."""
    return call_function(
        "div", (as_column(ts) - _origin()).cast("bigint"), lit(seconds)
    )


def time_bucket_start(bucket_index: Column | str, seconds: int) -> Column:
    """Return the start timestamp of a bucket indexed by :func:`time_bucket_index`."""
    return _origin() + duration(as_column(bucket_index) * seconds)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round ``ts`` down to the start of its time bucket of width ``seconds``."""
    return time_bucket_start(time_bucket_index(ts, seconds), seconds)


def hour_start(ts: Column | str) -> Column:
    return floor_time(ts, HOUR).alias("hour_start")


def day_of(ts: Column | str) -> Column:
    return as_column(ts).cast("date").alias("day")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
