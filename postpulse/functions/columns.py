"""General helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, transform


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even inside a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]


def explode_with_total(values: Column | str) -> Column:
    """Explode with an extra null element, so a count by element also gives the input row count."""
    return explode(concat(coalesce(values, array()), array(lit(None))))
