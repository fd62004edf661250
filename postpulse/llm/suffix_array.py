"""Suffix array construction for a block of bytes, using two-stage sorting.

See Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999), and
Ko and Aluru, "Space Efficient Linear Time Construction of Suffix Arrays" (2003).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from postpulse.llm.arrays import sliding_uint64, lengths_to_offsets, ranges, run_bounds


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions of ``data``, sorted by their zero-padded ``depth``-byte prefixes.

    Only S-type suffixes (those smaller than their successors) are compared. The order of the
    remaining L-type suffixes is induced from their successors in one scan of the first-byte buckets.
    """
    bounds = run_bounds(data)
    run_lengths = np.diff(bounds)
    run_bytes = data[bounds[:-1]]
    is_s_run = np.zeros(len(run_lengths), bool)
    is_s_run[:-1] = run_bytes[:-1] < run_bytes[1:]
    s_suffixes = _sort_by_prefix(
        data, np.flatnonzero(np.repeat(is_s_run, run_lengths)), depth
    )

    # For each position, the length of the L-type run that ends just before it, or 0 if none does.
    l_run_lengths = np.zeros(len(data) + 1, np.int64)
    l_run_lengths[bounds[1:]] = np.where(is_s_run, 0, run_lengths)
    return _induced_sort(data, s_suffixes, l_run_lengths)


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent ``suffixes``, up to ``depth``."""
    prefixes = _prefixes(data, suffixes, depth)
    mismatches = prefixes[1:] != prefixes[:-1]
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)


def _prefixes(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(
        np.concatenate((data, np.zeros(depth, np.uint8))), depth
    )[positions]


def _sort_by_prefix(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort by prefix, presorting on the first 8 bytes as integers to speed up the string sort."""
    positions = positions[np.argsort(sliding_uint64(data)[positions].byteswap())]
    buffers = [None, pa.py_buffer(_prefixes(data, positions, depth).ravel())]
    prefixes = pa.Array.from_buffers(pa.binary(depth), len(positions), buffers)
    return positions[pc.sort_indices(prefixes).to_numpy()]


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, l_run_lengths: np.ndarray
) -> np.ndarray:
    """Place sorted ``s_suffixes`` at the bucket tails, then induce L-type suffixes at the heads."""
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    order = np.empty(len(data), np.int64)
    order[ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes
    bucket_heads = bucket_offsets[:-1].copy()

    def induce_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[l_run_lengths[suffixes] > 0] - 1
        first_bytes = data[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        order[ranges(bucket_heads, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        # The bucket head holds the last position of each L-type run. Earlier positions in those
        # runs belong to the same bucket, ordered by their distance from the end of the run.
        run_ends = order[bucket_offsets[byte] : bucket_heads[byte]]
        n_remaining = l_run_lengths[run_ends + 1] - 1
        distances = ranges(np.ones_like(n_remaining), n_remaining)
        run_suffixes = (np.repeat(run_ends, n_remaining) - distances)[
            np.argsort(distances, kind="stable")
        ]
        order[bucket_heads[byte] : bucket_heads[byte] + len(run_suffixes)] = (
            run_suffixes
        )
        induce_predecessors(order[bucket_offsets[byte] : bucket_offsets[byte + 1]])
    return order
