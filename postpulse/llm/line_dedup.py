"""Deduplicate lines or paragraphs across documents by hash.

See Wenzek et al., "CCNet" (2019). A passage pasted into the middle of a line does not produce a
duplicate line, so the sentences of each line are hashed as units as well.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    struct,
    when,
)

from postpulse.llm.arrays import list_array
from postpulse.llm.corpus import (
    TEXT_KEY,
    nest_rows,
    store,
    materialize_step,
    text_key,
    unnest_rows,
    sanitize_utf8,
)
from postpulse.llm.spans import (
    SPANS_DDL,
    SPANS_TYPE,
    Span,
    as_tuples,
    merge_spans,
    split_around_spans,
)

MIN_SENTENCE_CHARS = 30
MIN_PASSAGE_CHARS = 100

_SEPARATORS = {"line": re.compile(r"\r\n?|\n"), "paragraph": re.compile(r"\n\s*\n")}
_SENTENCE_END = re.compile(r"[.!?]\s+|[。！？]\s*")
_MAYBE_CAPITAL = re.compile(r" [^ a-z]")
_DIGEST = ["digest_high", "digest_low"]
_UNIT_FIELDS = [*_DIGEST, "start", "end", "is_whole"]
_UNITS_DDL = "array<struct<digest_high: long, digest_low: long, start: int, end: int, is_whole: boolean>>"


def deduplicate_text_units(
    docs: DataFrame,
    unit: str = "line",
    rank_by: str | None = None,
    min_sentence_chars: int = MIN_SENTENCE_CHARS,
    min_passage_chars: int | None = MIN_PASSAGE_CHARS,
) -> DataFrame:
    """Keep the first occurrence of each ``line`` or ``paragraph`` and remove its duplicates.

    Units are compared after NFKC normalisation, case folding and collapsing whitespace. Occurrences
    are ordered by the ``rank_by`` column, if given, then by ``doc_id`` and position, nulls last.
    Duplicates of any length are removed with their line ending; blank units are kept. Duplicate
    sentences are removed if they form a run of at least ``min_passage_chars``, or if one of at
    least ``min_sentence_chars`` recurs as a whole unit. If ``min_passage_chars`` is None, only
    whole units are compared.

    All input rows are preserved, with ``text`` cleaned and ``removed`` added or replaced: the
    removed spans, as ``start`` and ``end`` character offsets into the input text. Null and empty
    texts are unchanged. Rows with equal id, text and rank count as one document and get the same
    result.
    """
    if unit not in _SEPARATORS:
        raise ValueError(f"unit must be one of {sorted(_SEPARATORS)}")
    rules = _DedupRules(_SEPARATORS[unit], min_sentence_chars, min_passage_chars)

    @arrow_udf(_UNITS_DDL)
    def hash_units(texts: pa.Array) -> pa.Array:
        return rules.hashed_units(texts)

    @arrow_udf(f"struct<text: string, removed: {SPANS_DDL}>")
    def remove_duplicates(texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        return rules.cut(texts, duplicates)

    rank_exprs = [col(rank_by).isNull(), col(rank_by)] if rank_by else []
    rank_cols = [expr.alias(f"rank_{n}") for n, expr in enumerate(rank_exprs)]
    units = docs.select(
        *rank_cols, *text_key(*rank_exprs), inline(hash_units(sanitize_utf8()))
    )
    duplicates_by_doc = materialize_step(
        "repeats", _find_duplicate_occurrences, units, min_sentence_chars
    )

    rows = nest_rows(docs, *rank_exprs).join(duplicates_by_doc, TEXT_KEY, "left")
    text_to_clean = when(col("repeats").isNotNull(), sanitize_utf8("row.text"))
    return unnest_rows(
        rows.withColumn("cut", remove_duplicates(text_to_clean, "repeats")),
        text=coalesce("cut.text", "row.text"),
        removed=col("cut.removed"),
    )


def normalise(unit: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _find_duplicate_occurrences(units: DataFrame, min_sentence_chars: int) -> DataFrame:
    """Collect each document's duplicate spans as ``repeats``.

    With partial aggregation, a task shuffles one row of first-occurrence candidates per digest.
    """
    units = store(units, "units")
    sort_key = struct(
        *(name for name in units.columns if name not in _UNIT_FIELDS), "start"
    )
    first_occurrences = units.groupBy(*_DIGEST).agg(
        F.min(sort_key).alias("first"),
        F.min(when(col("is_whole"), sort_key)).alias("first_whole"),
        count("*").alias("n"),
    )
    duplicate_digests = store(
        first_occurrences.where(col("n") > 1).drop("n"), "first_units"
    )
    duplicates_by_doc = (
        units.join(duplicate_digests, _DIGEST)
        .where(sort_key != col("first"))
        .groupBy(*TEXT_KEY)
    )
    meets_min_length = col("end") - col("start") >= min_sentence_chars
    is_whole = (
        col("is_whole") & ((sort_key != col("first_whole")) | meets_min_length)
    ).alias("is_whole")
    return duplicates_by_doc.agg(
        collect_set(struct("start", "end", is_whole)).alias("repeats")
    )


def _split_span(text: str, separator: re.Pattern, start: int, end: int) -> list[Span]:
    """Split a span after each separator."""
    boundaries = [match.end() for match in separator.finditer(text, start, end)]
    return [
        (a, b)
        for a, b in zip([start, *boundaries], [*boundaries, end], strict=True)
        if a < b
    ]


@dataclass(frozen=True)
class _DedupRules:
    separator: re.Pattern
    min_sentence_chars: int
    min_passage_chars: int | None

    def units(self, text: str) -> Iterator[tuple[str, int, int, bool]]:
        """Yield the normalised text, span and whole-unit flag of each unit and sentence."""
        for start, end in _split_span(text, self.separator, 0, len(text)):
            if not (normalised := normalise(text[start:end])):
                continue
            yield normalised, start, end, True
            if self.min_passage_chars is not None:
                sentence_spans = (
                    span
                    for span in self.sentences(text, start, end)
                    if span != (start, end)
                )
                yield from (
                    (normalise(text[a:b]), a, b, False) for a, b in sentence_spans
                )

    def sentences(self, text: str, start: int, end: int) -> Iterator[Span]:
        """Yield each sentence's span and its suffix from the first mid-sentence capitalised word.

        Such a word may be the start of a pasted passage.
        """
        for sent_start, sent_end in _split_span(text, _SENTENCE_END, start, end):
            yield sent_start, sent_end
            for match in _MAYBE_CAPITAL.finditer(
                text, sent_start + 1, sent_end - self.min_sentence_chars
            ):
                if (
                    match[0].isupper()
                    and not text[sent_start : match.start()].isspace()
                ):
                    yield match.start() + 1, sent_end
                    break

    def hashed_units(self, texts: pa.Array) -> pa.Array:
        digests, spans, offsets = bytearray(), [], [0]
        for text in texts:
            for normalised, *span in self.units(text.as_py()):
                digests += xxhash.xxh3_128_digest(normalised.encode())
                spans += span
            offsets.append(len(spans) // 3)
        starts, ends, is_whole = np.array(spans, np.int32).reshape(-1, 3).T
        columns = [
            *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
            starts,
            ends,
            is_whole > 0,
        ]
        return list_array(
            pa.StructArray.from_arrays(columns, _UNIT_FIELDS), np.array(offsets)
        )

    def removed(self, duplicates: list[tuple[int, int, bool]]) -> list[Span]:
        spans = [(start, end) for start, end, is_whole in duplicates if is_whole]
        if self.min_passage_chars is not None:
            passages = merge_spans((start, end) for start, end, _ in duplicates)
            spans += [
                (start, end)
                for start, end in passages
                if end - start >= self.min_passage_chars
            ]
        return merge_spans(spans)

    def cut(self, texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        """Return each cleaned text (null if nothing was removed) and its removed spans."""
        removed_spans = [
            self.removed(doc_duplicates) for doc_duplicates in as_tuples(duplicates)
        ]
        cleaned_texts = [
            "".join(split_around_spans(text.as_py(), spans)) if spans else None
            for text, spans in zip(texts, removed_spans, strict=True)
        ]
        columns = [
            pa.array(cleaned_texts, pa.string()),
            pa.array(removed_spans, SPANS_TYPE),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "removed"])
