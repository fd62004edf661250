"""Utilities for merging half-open spans and removing them from text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import AnyStr

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from postpulse.functions.columns import bind_once
from postpulse.llm.arrays import lengths_to_offsets

Span = tuple[int, int]

SPANS_DDL = "array<struct<start: int, end: int>>"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def total_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def merge_spans_column(spans: Column) -> Column:
    """Merge the spans in a non-empty array column, like :func:`merge_spans`.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return coalesce(
                get(bounds, index).start > get(bounds, index - 1).end, lit(True)
            )

        starts = F.filter(bounds, lambda _, index: has_gap_before(index)).start
        ends = F.filter(bounds, lambda _, index: has_gap_before(index + 1)).end
        return zip_with(starts, ends, _span)

    return bind_once(
        zip_with(sort_array(spans.start), sort_array(spans.end), _span), merge_sorted
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def as_tuples(lists: pa.Array) -> Iterator[list[tuple]]:
    """Yield each row of a list-of-structs array as a list of tuples; null yields an empty list."""
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    fields = [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
    for start, end in pairwise(offsets.tolist()):
        yield list(zip(*(field[start:end].tolist() for field in fields), strict=True))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: AnyStr, spans: list[Span]) -> list[AnyStr]:
    """Return the parts of ``text`` before, between and after sorted, disjoint ``spans``."""
    padded_spans = [(0, 0), *spans, (len(text), len(text))]
    return [text[left[1] : right[0]] for left, right in pairwise(padded_spans)]
