"""Link 64-bit fingerprints within a Hamming distance using anchor points.

See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014).
The anchors are a covering code: the 32-bit words whose set bits have positions that XOR to zero.
This is the Hamming code with one free bit, and every word is within one bit flip of an anchor, its
*home anchor*. A word is replicated to every anchor within that covering radius plus the threshold,
which includes the home anchor of every word within the threshold.

A code over all 64 bits would need a replica for each of some 100,000 anchors, or else have so few
anchors that most pairs are compared. The code is therefore applied to each half of a fingerprint,
with thresholds such that two linked fingerprints must be close in one of the halves: for a
distance of 4 these are 2 and 1, and there are 188 replicas on average among 2**28 anchors.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from postpulse.functions.constants import nested_literal
from postpulse.llm.arrays import (
    lengths_to_offsets,
    chunk_ranges,
    ranges,
    run_bounds,
    rebatch_by_key,
)
from postpulse.llm.corpus import store
from postpulse.operators.membership import filter_possible_matches

COVERING_RADIUS = 1
TILE_SIDE = 1024

_HALF_BITS = 32
_COMPARISONS_PER_BATCH = 1 << 19


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Link distinct ``fingerprint`` values into the connected components of all close pairs.

    A skewed anchor is split into tiles of about ``tile_side`` home replicas by ``tile_side``
    replicas. Each tile compares all its pairs, but emits only the edges of a spanning forest.
    """
    replicas = replicate_to_anchors(fingerprints, max_distance)
    home_replicas = replicate_to_anchors(fingerprints, max_distance, reach=0).where(
        "is_home"
    )
    # Anchors without a home replica produce no comparisons, so prune them before the shuffle.
    replicas = store(
        filter_possible_matches(replicas, home_replicas, "anchor"), "replicas"
    )
    tiles = (
        _assign_tiles(replicas, tile_side)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(_find_tile_edges, max_distance=max_distance), "high bigint, low bigint"
    )


def replicate_to_anchors(
    fingerprints: DataFrame, max_distance: int, reach: int | None = None
) -> DataFrame:
    """Return one row per ``fingerprint`` and target ``anchor``, with an ``is_home`` flag.

    If given, ``reach`` overrides the distance threshold of each half.
    """
    thresholds = [t for t in (max_distance // 2, (max_distance - 1) // 2) if t >= 0]
    replicas_by_half = [
        _replicate_half(fingerprints, half, threshold if reach is None else reach)
        for half, threshold in enumerate(thresholds)
    ]
    return reduce(lambda a, b: a.union(b), replicas_by_half)


def _replicate_half(fingerprints: DataFrame, half: int, threshold: int) -> DataFrame:
    word = shiftrightunsigned("fingerprint", half * _HALF_BITS).bitwiseAND(
        (1 << _HALF_BITS) - 1
    )
    mask_table = nested_literal(
        _flip_masks_by_syndrome(COVERING_RADIUS + threshold),
        ArrayType(ArrayType(LongType())),
    )
    flip_masks = posexplode(get(mask_table, _syndrome(word))).alias("nearness", "flip")
    return fingerprints.select("fingerprint", flip_masks).select(
        "fingerprint",
        (word.bitwiseXOR(col("flip")) + (half << _HALF_BITS)).alias("anchor"),
        (col("nearness") == 0).alias("is_home"),
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the positions of the set bits."""
    place_values = [1 << i for i in range(_HALF_BITS.bit_length() - 1)]
    parity_masks = [
        sum(1 << bit for bit in range(_HALF_BITS) if bit & value)
        for value in place_values
    ]
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * value
        for value, mask in zip(place_values, parity_masks, strict=True)
    )


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """List, per syndrome, the masks of up to ``radius`` bits that give an anchor, nearest first."""
    mask_table: list[list[int]] = [[] for _ in range(_HALF_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(_HALF_BITS), weight):
            mask_table[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return mask_table


def _assign_tiles(replicas: DataFrame, tile_side: int) -> DataFrame:
    """Assign every replica a column of its anchor's tile grid, and each home replica a row too."""
    grid_sizes = replicas.groupBy("anchor").agg(
        ceil(count_if("is_home") / tile_side).alias("height"),
        ceil(count("*") / tile_side).alias("width"),
    )
    skewed_anchors = store(
        grid_sizes.where((col("height") > 0) & (col("width") > 1)), "crowded_anchors"
    )
    grid_row, grid_column = (
        pmod(xxhash64("fingerprint"), dim) for dim in ("height", "width")
    )

    def build_assignment(row: Column, column: Column, is_home: bool) -> Column:
        tile = xxhash64("anchor", row, column).alias("tile")
        return struct(tile, lit(is_home).alias("is_resident"))

    def index_range(size: Column) -> Column:
        return sequence(lit(0).cast("bigint"), size - 1)

    probe_tiles = transform(
        index_range(col("height")),
        lambda row: build_assignment(row, grid_column, False),
    )
    home_tiles = transform(
        index_range(col("width")),
        lambda column: build_assignment(grid_row, column, True),
    )
    assignments = when(col("is_home"), concat(probe_tiles, home_tiles)).otherwise(
        probe_tiles
    )
    with_grid_size = replicas.join(skewed_anchors, "anchor", "left").fillna(
        1, ["height", "width"]
    )
    return with_grid_size.select("fingerprint", inline(assignments))


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        nodes, node_ids = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        is_home = batch["is_resident"].to_numpy(zero_copy_only=False)
        tile_bounds = run_bounds(batch["tile"].to_numpy())
        tile_ids = np.repeat(np.arange(len(tile_bounds) - 1), np.diff(tile_bounds))[
            is_home
        ]
        probe_bounds = lengths_to_offsets(~is_home)[tile_bounds]
        probe_starts = probe_bounds[tile_ids]
        n_probes = np.diff(probe_bounds)[tile_ids]
        home_nodes = node_ids[is_home]
        probe_nodes = node_ids[~is_home]

        root = np.arange(len(nodes))
        for start, end in chunk_ranges(
            lengths_to_offsets(n_probes), _COMPARISONS_PER_BATCH
        ):
            a = np.repeat(home_nodes[start:end], n_probes[start:end])
            b = probe_nodes[ranges(probe_starts[start:end], n_probes[start:end])]
            is_close = (
                np.bitwise_count((nodes[a] ^ nodes[b]).view(np.uint64)) <= max_distance
            )
            root = _union_sets(root, a[is_close], b[is_close])
        is_child = root != np.arange(len(nodes))
        yield pa.record_batch({"high": nodes[is_child], "low": nodes[root[is_child]]})


def _union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each pair's sets by union-find; ``root`` maps each node to the minimum of its set."""
    while (needs_merge := root[a] != root[b]).any():
        a, b = root[a[needs_merge]], root[b[needs_merge]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root
