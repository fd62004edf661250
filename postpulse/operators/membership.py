"""Prefilter a large table before a join using a fixed-size Bloom filter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

_BITMAP_BLOCKS = 1 << 17
_WORDS_PER_BLOCK = 16


def filter_possible_matches(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``members``, without shuffling ``df``.

    Member keys are hashed into a bitmap of 2**27 bits, so the broadcast stays under 40 MB for any
    number of members. There are no false negatives; follow with an exact join or filter to remove
    false positives.
    """
    return df.join(_build_bitmap(members, key), _is_bit_set(key), "left_semi")


def filter_definite_misses(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that :func:`filter_possible_matches` drops."""
    return df.join(_build_bitmap(members, key), _is_bit_set(key), "left_anti")


def _bit_position(key: str) -> tuple[Column, Column, Column]:
    """Hash ``key`` to a bitmap block, a word within that block and a bit within that word."""
    key_hash = xxhash64(key)
    word = pmod(shiftright(key_hash, 32), lit(_WORDS_PER_BLOCK)).cast("int")
    return (
        pmod(key_hash, lit(_BITMAP_BLOCKS)),
        word,
        shiftrightunsigned(key_hash, 58).cast("int"),
    )


def _build_bitmap(members: DataFrame, key: str) -> DataFrame:
    block, word, bit = _bit_position(key)
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    positions = members.select(
        block.alias("_line"), word.alias("word"), mask.alias("mask")
    )
    words = [
        bit_or(when(col("word") == word_index, col("mask")).otherwise(0))
        for word_index in range(_WORDS_PER_BLOCK)
    ]
    return broadcast(positions.groupBy("_line").agg(array(*words).alias("_bits")))


def _is_bit_set(key: str) -> Column:
    block, word, bit = _bit_position(key)
    return (block == col("_line")) & (getbit(get("_bits", word), bit) == 1)
