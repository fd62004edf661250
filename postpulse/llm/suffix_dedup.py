"""Exact substring deduplication, using suffix arrays over shards of the corpus.

A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is the minimum hash of
the shorter n-grams it contains, so identical windows have the same anchor at any position
(Schleimer et al., "Winnowing", 2003). Consecutive windows with the same anchor form a *segment*.
Segments are partitioned by anchor, and each shard's suffix array identifies the duplicate windows.
An anchor that occurs only once in the corpus cannot belong to a duplicate window, so its segment's
bytes are never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_set,
    count,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postpulse.functions.columns import bind_once
from postpulse.llm.arrays import (
    TextBlock,
    sliding_uint64,
    list_array,
    mix64,
    lengths_to_offsets,
    chunk_ranges,
    ranges,
    run_bounds,
    rebatch_by_key,
)
from postpulse.llm.corpus import (
    TEXT_KEY,
    nest_rows,
    store,
    store_with_metrics,
    materialize_step,
    to_utf8_bytes,
    text_key,
    unnest_rows,
)
from postpulse.llm.spans import (
    SPANS_DDL,
    SPANS_TYPE,
    as_tuples,
    merge_spans_column,
    split_around_spans,
)
from postpulse.llm.suffix_array import common_prefix_lengths, suffix_array

MIN_LENGTH = 200
MAX_ANCHOR_BYTES = 1 << 18

_SCAN_BYTES = 1 << 15
_SORT_BYTES = 1 << 16
_MAX_SEGMENT_WINDOWS = 256

_KEY_DDL = "text_id bigint, text_hash bigint"


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never span documents. Every input row is returned, with these columns added or replaced:

    - ``removed``: the merged removed spans, as ``start`` and ``end`` byte offsets in the input text;
    - ``kept_bytes``: the exact remaining bytes;
    - ``text``: the remaining bytes decoded, dropping any partially removed character.

    A null text stays null and has no bytes. Ids may be null or duplicated; a duplicate row counts
    as another occurrence of its text. An anchor with over ``max_anchor_bytes`` of distinct segments
    is split using longer n-grams, which bounds task memory without changing the result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    grams = sorted({max(8, min_length // 3), min_length - min_length // 12, min_length})
    texts = docs.select(
        *text_key(), to_utf8_bytes().alias("bytes"), lit(1).alias("copies")
    )
    repeated_spans = materialize_step(
        "repeats", _find_repeated_spans, texts, min_length, grams, max_anchor_bytes
    )

    has_repeats = col("spans").isNotNull()
    remove_udf = arrow_udf(
        _remove_spans, f"struct<text: string, kept: binary, removed: {SPANS_DDL}>"
    )
    joined = nest_rows(docs).join(repeated_spans, TEXT_KEY, "left")
    return unnest_rows(
        joined.withColumn(
            "cut", remove_udf(when(has_repeats, to_utf8_bytes("row.text")), "spans")
        ),
        text=when(has_repeats, col("cut.text")).otherwise(col("row.text")),
        kept_bytes=when(has_repeats, col("cut.kept")).otherwise(
            to_utf8_bytes("row.text")
        ),
        removed=col("cut.removed"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, grams: Sequence[int], max_anchor_bytes: int
) -> DataFrame:
    """Return the merged ``spans`` covered by repeated windows, for each text that has any."""
    segments = _find_candidate_segments(texts, length, grams[0])
    # Cap the count at two, which is enough to detect a duplicate. Copies are counted pre-shuffle.
    copies = least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    distinct_segments = store(
        segments.groupBy("anchor", "bytes").agg(copies), "distinct_segments"
    )
    skewed_anchors, metrics = store_with_metrics(
        distinct_segments.groupBy("anchor")
        .agg(F.sum(F.length("bytes")).alias("size"))
        .where(col("size") > max_anchor_bytes),
        "crowded_anchors",
        anchors=count("*"),
    )
    keyed_segments = distinct_segments.select(
        *_content_key(*TEXT_KEY), "anchor", "bytes", "copies"
    )
    # At the largest n-gram size, an anchor identifies one window, which has few distinct segments.
    if metrics["anchors"] and grams[1:]:
        skewed_segments = store(
            keyed_segments.join(skewed_anchors, "anchor", "left_semi"),
            "crowded_segments",
        )
        matches = (
            _find_repeated_spans(skewed_segments, length, grams[1:], max_anchor_bytes)
            .select(*TEXT_KEY, inline("spans"))
            .union(
                _search_shards(
                    keyed_segments.join(skewed_anchors, "anchor", "left_anti"), length
                )
            )
        )
    else:
        matches = _search_shards(keyed_segments, length)

    matches = store(matches.toDF("segment_id", "segment_hash", "start", "end"), "found")
    span_bounds = [
        (col("offset") + col(bound)).alias(bound) for bound in ("start", "end")
    ]
    per_text = segments.join(matches, ["segment_id", "segment_hash"]).groupBy(*TEXT_KEY)
    return per_text.agg(
        bind_once(collect_set(struct(*span_bounds)), merge_spans_column).alias("spans")
    )


def _content_key(*names: str) -> list[Column]:
    return [xxhash64(lit(seed), "bytes").alias(name) for seed, name in enumerate(names)]


def _find_candidate_segments(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return the ``offset``, ``anchor`` and ``bytes`` of each segment with a repeated anchor."""
    texts = texts.select(*TEXT_KEY, "copies", "bytes")
    anchors = store(
        texts.mapInArrow(
            partial(_find_anchors, length=length, gram=gram),
            f"{_KEY_DDL}, offset int, size int, anchor bigint, uses int",
        ),
        "anchors",
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") > 1)
    )
    candidates = (
        anchors.join(
            store(shared_anchors.select("anchor"), "shared_anchors"),
            "anchor",
            "left_semi",
        )
        .groupBy(*TEXT_KEY)
        .agg(
            sort_array(collect_set(struct("offset", "size", "anchor"))).alias("places")
        )
    )
    extract_udf = arrow_udf(_extract_segments, "array<binary>")
    segments = (
        texts.join(store(candidates, "wanted_segments"), TEXT_KEY)
        .select(
            *TEXT_KEY, "copies", "places", extract_udf("bytes", "places").alias("bytes")
        )
        .select(*TEXT_KEY, "copies", inline(arrays_zip("places", "bytes")))
        .select(*TEXT_KEY, "copies", "places.offset", "places.anchor", "bytes")
    )
    return store(
        segments.select("*", *_content_key("segment_id", "segment_hash")), "segments"
    )


def _search_shards(segments: DataFrame, length: int) -> DataFrame:
    shards = segments.repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(
        partial(_find_repeated_runs, length=length), f"{_KEY_DDL}, start int, end int"
    )


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = TextBlock.of(batch["bytes"])
        chunk_starts = range(0, len(texts.data) - length + 1, _SCAN_BYTES)
        segments = [
            _find_chunk_segments(texts, start, length, gram) for start in chunk_starts
        ]
        if segments:
            text_idx, offset, size, anchor, counts = map(
                np.concatenate, zip(*segments, strict=True)
            )
            *keys, copies = batch.select([*TEXT_KEY, "copies"]).take(text_idx).columns
            columns = [*keys, offset, size, anchor, counts * copies.to_numpy()]
            yield pa.record_batch(
                columns, [*TEXT_KEY, "offset", "size", "anchor", "uses"]
            )


def _find_chunk_segments(
    texts: TextBlock, chunk_start: int, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, offset, size, anchor and anchor count of each segment in a chunk."""
    hashes = _ngram_hashes(
        texts.data[chunk_start : chunk_start + _SCAN_BYTES + length - 1], gram
    )
    anchors = _sliding_minimum(hashes, length - gram + 1)

    low, high = np.searchsorted(
        texts.offsets, [chunk_start, chunk_start + len(anchors)]
    )
    bounds = np.union1d(run_bounds(anchors), texts.offsets[low:high] - chunk_start)
    n_segments = -(-np.diff(bounds) // _MAX_SEGMENT_WINDOWS)
    starts = np.repeat(bounds[:-1], n_segments) + _MAX_SEGMENT_WINDOWS * ranges(
        0 * n_segments, n_segments
    )

    # In periodic text the minimum n-gram keeps re-entering the window, so a segment may self-match.
    anchor_recurs = hashes[length - gram :] == anchors
    anchor_recurs[starts] = False
    counts = 1 + np.logical_or.reduceat(anchor_recurs, starts).astype(np.int32)

    text_idx = np.searchsorted(texts.offsets, chunk_start + starts, "right") - 1
    ends = np.append(starts[1:], len(anchors)) + length - 1
    sizes = (
        np.minimum(ends, texts.offsets[text_idx + 1] - chunk_start) - starts
    ).astype(np.int32)
    offsets = (chunk_start + starts - texts.offsets[text_idx]).astype(np.int32)
    columns = text_idx, offsets, sizes, anchors[starts].view(np.int64), counts
    return tuple(column[sizes >= length] for column in columns)


def _ngram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash every ``gram``-byte substring, combining shorter hashes by prefix doubling."""
    hashes = mix64(sliding_uint64(data)[:-7])
    covered = 8
    while covered < gram:
        step = min(covered, gram - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_segments(texts: pa.Array, places: pa.Array) -> pa.Array:
    segments = []
    for scalar, locations in zip(texts, as_tuples(places), strict=True):
        text = scalar.as_py()
        segments += [text[offset : offset + size] for offset, size, _ in locations]
    return list_array(
        pa.array(segments, pa.binary()), lengths_to_offsets(places.value_lengths())
    )


def _find_repeated_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Build suffix arrays over complete anchor groups and yield the spans of repeated windows."""
    for batch in rebatch_by_key(batches, "anchor"):
        segments = TextBlock.of(batch["bytes"])
        group_bounds = run_bounds(batch["anchor"].to_numpy())
        for start_group, end_group in chunk_ranges(
            segments.offsets[group_bounds], _SORT_BYTES
        ):
            block = segments.part(group_bounds[start_group], group_bounds[end_group])
            copies = batch["copies"].to_numpy()[
                group_bounds[start_group] : group_bounds[end_group]
            ]
            starts, ends = block.runs(_mark_repeated_windows(block, copies, length))
            segment_idx = block.owners(starts)
            spans = (
                np.stack((starts, ends + length - 1)) - block.offsets[segment_idx]
            ).astype(np.int32)
            keys = (
                batch.select(TEXT_KEY)
                .take(group_bounds[start_group] + segment_idx)
                .columns
            )
            yield pa.record_batch([*keys, *spans], [*TEXT_KEY, "start", "end"])


def _mark_repeated_windows(
    block: TextBlock, copies: np.ndarray, length: int
) -> np.ndarray:
    """Mark the positions whose window lies within one segment and is repeated in the corpus.

    Identical windows form a suffix array interval in which all common prefixes reach ``length``.
    Each suffix in the interval is weighted by its segment's ``copies``.
    """
    n_windows = np.diff(block.offsets) - length + 1
    occurrences = np.zeros(len(block.data), np.int64)
    occurrences[ranges(block.offsets[:-1], n_windows)] = np.repeat(copies, n_windows)
    suffixes = suffix_array(block.data, length)
    windows = suffixes[occurrences[suffixes] > 0]
    interval_ids = lengths_to_offsets(
        common_prefix_lengths(block.data, windows, length) < length
    )
    occurrences[windows] = np.bincount(interval_ids, occurrences[windows])[interval_ids]
    return occurrences > 1


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed_spans = list(as_tuples(spans))
    remaining_parts = [
        split_around_spans(text.as_py() or b"", text_spans)
        for text, text_spans in zip(texts, removed_spans, strict=True)
    ]
    decoded = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in remaining_parts
    ]
    columns = {
        "text": pa.array(decoded, pa.string()),
        "kept": pa.array([b"".join(parts) for parts in remaining_parts], pa.binary()),
        "removed": pa.array(removed_spans, SPANS_TYPE),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
