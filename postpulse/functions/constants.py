"""Helpers for embedding small Python collections in a query plan as literals."""

import json
import zlib
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at
from pyspark.sql.types import ArrayType, DataType, MapType, StringType


def nested_literal(value: Any, data_type: DataType) -> Column:
    """Build a nested literal from a single JSON string, which Catalyst constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def string_array(values: Iterable[str]) -> Column:
    return nested_literal(list(values), ArrayType(StringType()))


def make_lookup(
    mapping: Mapping[str, Any], value_type: DataType
) -> Callable[[Column], Column]:
    """Return a function that looks up a string column in ``mapping``. Missing keys give null.

    Spark scans map literals linearly. An array of small maps, bucketed by the key's CRC32, gives
    constant-time lookups and, unlike a join, can be used inside higher-order functions.
    """
    mask = (1 << (len(mapping) // 2).bit_length()) - 1
    buckets: list[dict] = [{} for _ in range(mask + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) & mask][key] = value
    hash_table = nested_literal(buckets, ArrayType(MapType(StringType(), value_type)))

    def lookup(key: Column) -> Column:
        bucket_index = crc32(key.cast("binary")).bitwiseAND(mask).cast("int")
        return try_element_at(get(hash_table, bucket_index), key)

    return lookup
