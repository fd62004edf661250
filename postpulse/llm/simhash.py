"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques", 2002)."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from postpulse.frames import join_skewed_lookup
from postpulse.llm.corpus import (
    TEXT_KEY,
    nest_rows,
    store,
    materialize_step,
    to_utf8_bytes,
    text_key,
    unnest_rows,
)
from postpulse.llm.covering import link_fingerprints
from postpulse.operators.graphs import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_CHUNK_BYTES = 1 << 18
_SPACE_OR_END = re.compile(rb"\s|\Z")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each
    connected component is identified by its minimum ``doc_id``. Null, empty and blank texts have
    fingerprint 0 and are linked as usual. Rows with a null id are linked too; a component
    containing only such rows has a null id.
    """
    return materialize_step(
        "near_copies", _build_group_membership, docs, shingle_words, max_distance
    )


def _build_group_membership(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = _compute_fingerprints(docs, shingle_words)
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least")
    )
    grouped = _with_component(distinct_fingerprints, max_distance)
    component_ids = grouped.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    membership = store(
        join_skewed_lookup(grouped, component_ids, "component"), "component_ids"
    )
    return fingerprints.join(membership, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id row, unchanged, of each group from :func:`find_near_duplicate_groups`.

    Null ids sort last, and rows with the same id and text are deduplicated.
    """
    representatives = materialize_step(
        "keepers", _select_representatives, docs, shingle_words, max_distance
    )
    matched = nest_rows(docs).join(representatives, TEXT_KEY)
    is_unique = col("count") == 1
    return unnest_rows(
        matched.where(is_unique).union(
            matched.where(~is_unique).dropDuplicates(TEXT_KEY)
        )
    )


def _select_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the minimum key of each group and the ``count`` of rows with that key."""
    key_counts = (
        _compute_fingerprints(docs, shingle_words)
        .groupBy("fingerprint", *TEXT_KEY)
        .count()
    )
    distinct_fingerprints = key_counts.groupBy("fingerprint").agg(
        F.min(struct(*TEXT_KEY, "count")).alias("least")
    )
    grouped = _with_component(distinct_fingerprints, max_distance)
    return (
        grouped.groupBy("component")
        .agg(F.min("least").alias("least"))
        .select("least.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles, one chunk of text at a time to limit memory use on long texts."""
    start, words, n_words = 0, [], 0
    while start < len(text):
        end = _SPACE_OR_END.search(text, start + _CHUNK_BYTES).end()
        chunk_words = text[start:end].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        yield map(
            b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)
        )
        start, n_words = end, n_words + len(chunk_words)
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = docs.select(
        "doc_id", *text_key(), fingerprint_udf(to_utf8_bytes()).alias("fingerprint")
    )
    return store(fingerprints, "fingerprints")


def _with_component(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component``, the minimum connected fingerprint. Expects one row per ``fingerprint``."""
    distinct_fingerprints = store(distinct_fingerprints, "distinct_fingerprints")
    edges = store(link_fingerprints(distinct_fingerprints, max_distance), "links")
    components = connected_components(edges).toDF("fingerprint", "component")
    grouped = distinct_fingerprints.join(components, "fingerprint", "left")
    return store(
        grouped.withColumn("component", coalesce("component", "fingerprint")), "groups"
    )
