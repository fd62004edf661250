"""Executor-side array helpers for text buffers, tokenization, hashing and sorted groups."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays derived from a block fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values * _GOLDEN_RATIO
    values ^= values >> np.uint64(32)
    values *= _GOLDEN_RATIO
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Group whole segments into chunks of about ``chunk_size`` and return their index ranges."""
    return pairwise(run_bounds(offsets[:-1] // chunk_size).tolist())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at the byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_bounds(batch[key].to_numpy())[-2])
        if last_group_start or pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


@dataclass(frozen=True)
class TextBlock:
    """Texts stored contiguously in ``data``; text ``i`` starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Create a view over a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def part(self, start: int, end: int) -> "TextBlock":
        offsets = self.offsets[start : end + 1]
        return TextBlock(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def blocks(self) -> Iterator["TextBlock"]:
        """Yield the texts in order, in blocks of about ``BLOCK_BYTES``, without splitting any."""
        return (
            self.part(start, end)
            for start, end in chunk_ranges(self.offsets, BLOCK_BYTES)
        )

    def lower(self) -> "TextBlock":
        return TextBlock.of(
            pc.utf8_lower(binary_array(self.data, self.offsets).view(pa.string()))
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the ascending byte ``positions``."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of true runs in ``mask``, split at text boundaries."""
        in_run = np.zeros(len(mask) + 1, bool)
        in_run[1:-1] = mask[1:] & mask[:-1]
        in_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~in_run[:-1]),
            np.flatnonzero(mask & ~in_run[1:]) + 1,
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word. The data must be valid UTF-8.

        Delimiters are whitespace and punctuation in the ASCII, Latin-1, U+2000 and U+3000 blocks.
        """
        is_word_byte = _IS_WORD_BYTE.take(self.data)
        lead_offsets = np.flatnonzero(
            (self.data == 0xC2) | (self.data >> 1 == 0xE2 >> 1)
        )
        is_latin = self.data[lead_offsets] == 0xC2
        is_punctuation = is_latin | (self.data[lead_offsets + 1] == 0x80)
        is_word_byte[
            ranges(lead_offsets[is_punctuation], 3 - is_latin[is_punctuation])
        ] = False
        return self.runs(is_word_byte)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
        words = sliding_uint64(self.data)
        lengths = ends - starts
        hashes = words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_words = (lengths[long_spans] - 1) >> 3
        offsets = 8 * ranges(np.ones_like(n_tail_words), n_tail_words)
        spans = np.repeat(long_spans, n_tail_words)
        tail_words = (
            words[starts[spans] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
        )
        np.add.at(hashes, spans, mix64(mix64(tail_words) + offsets.astype(np.uint64)))
        return mix64(hashes)


def count_terms(
    text_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, term) pairs and their counts.

    A term is identified by the top ``bits`` bits of its hash.
    """
    terms = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    pairs = np.sort(text_indices << bits | terms)
    bounds = run_bounds(pairs)
    pairs = pairs[bounds[:-1]]
    return pairs >> bits, pairs & ((1 << bits) - 1), np.diff(bounds)
