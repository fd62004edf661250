"""Pack documents into training sequences, grouping documents on the same topic.

See Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization"
(2023). The BM25 index is split into size-bounded shards weighted by corpus-wide statistics, and
every seed document queries all shards. The search is exact, so its cost is quadratic in the corpus
size. The driver tracks the packing order, using only a few numbers per document.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from postpulse.frames import create_literal_df
from postpulse.llm.arrays import (
    TextBlock,
    binary_array,
    list_array,
    mix64,
    lengths_to_offsets,
    release_memory,
    run_bounds,
)
from postpulse.llm.bm25 import (
    FREQUENCY_BUCKETS,
    CorpusStatistics,
    ShardIndex,
    term_counts,
)
from postpulse.llm.corpus import step_settings, store, sanitize_utf8
from postpulse.llm.filling import SequencePacker, chains_per_shard
from postpulse.llm.retrieval import CorpusIndex, CompactingIndex, group_by_shard
from postpulse.llm.tokens import BulkEncoder
from postpulse.session import using_settings

SEQUENCE_LENGTH = 2048
END_ID = 1
SHARD_BYTES = 16 << 20
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-row overhead added to the text size. Bounds the row count of a shard of empty texts.
_ROW_BYTES = 64
_PAGE_SIZE = 1 << 12
_ENCODED_DDL = (
    "doc_id bigint, position int, size int, weight int, n_terms int, ids binary, "
    "index binary, shard int"
)
_METADATA_COLUMNS = ("size", "weight", "n_terms")
# Token ids rarely repeat in runs, so they only compress with a codec that uses entropy coding.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
_PIECES_DDL = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``sequence_length``.

    Each sequence starts with a seed document and is filled with the seed's unused BM25 neighbours
    from the whole corpus, in rank order. A neighbour that overflows is split, and its remainder
    seeds the next sequence, forming a chain. Each output shard holds one or more chains whose
    partial tails are concatenated, so only its last sequence can be short. Every token belongs to
    exactly one piece. The result has one row per piece, with these columns:

    - ``doc_id`` and ``doc_tokens``, the document's token count including the trailing ``end_id``;
    - ``start`` within the document, ``length``, and ``ids`` as little-endian uint32 values;
    - ``sequence_id``, with the shard in its upper 32 bits, and ``offset`` within that sequence.

    Null or empty text is encoded as just ``end_id``. Every row is packed, even with a null or
    duplicate id, and other columns are ignored. ``tokenizer_path`` points to a ``tokenizers`` file
    on the driver; the default tokenizer is loaded from ``$TOKENIZER_DIR``.
    """
    if sequence_length < 1 or shard_bytes < 1:
        raise ValueError("sequence_length and shard_bytes must be positive")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    encoder = BulkEncoder(path.read_text(encoding="utf-8"))
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8().alias("text")
    )
    statistics, n_bytes = _compute_corpus_statistics(texts_df)
    if not n_bytes:
        return create_literal_df(docs.sparkSession, [], _PIECES_DDL)
    n_shards = math.ceil(n_bytes / shard_bytes)
    token_dtype = np.dtype("<u2" if max(encoder.max_id, end_id) < 1 << 16 else "<u4")
    encoded_df = _encode_and_index(
        texts_df, n_shards, encoder, end_id, token_dtype, statistics
    )
    placements_df = _assign_placements(encoded_df, n_shards, sequence_length)

    def pack_shard(shard: pa.Table) -> pa.Table:
        pieces = _build_shard_pieces(shard, token_dtype, sequence_length)
        release_memory()
        return pieces

    return group_by_shard(placements_df, n_shards).applyInArrow(pack_shard, _PIECES_DDL)


def build_padded_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, ``doc_ids`` and piece ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _compute_corpus_statistics(texts_df: DataFrame) -> tuple[CorpusStatistics, int]:
    """Compute BM25 statistics and total bytes from fixed-size counters, aggregated by page."""
    schema = "page int, counters array<bigint>"
    partial_sums = texts_df.select("text").mapInArrow(
        _count_partition_statistics, schema
    )
    with step_settings(texts_df.sparkSession):
        pages = (
            partial_sums.repartition("page")
            .mapInArrow(_sum_counter_pages, schema)
            .toArrow()
        )
    counters, doc_frequencies, totals = _new_counters()
    for page, values in _iter_counter_pages(pages.to_batches()):
        counters[page] = values
    return CorpusStatistics.of(doc_frequencies, *totals[:2]), int(totals[2])


def _new_counters() -> tuple[np.ndarray, ...]:
    """Return zeroed counter pages, plus views of their document frequencies and totals."""
    counters = np.zeros(FREQUENCY_BUCKETS + _PAGE_SIZE, np.int64)
    return counters.reshape(-1, _PAGE_SIZE), *np.split(counters, [FREQUENCY_BUCKETS])


def _counters_to_batch(counters: np.ndarray) -> pa.RecordBatch:
    used_pages = np.flatnonzero(counters.any(axis=1)).astype(np.int32)
    values = list_array(
        counters[used_pages].ravel(), _PAGE_SIZE * np.arange(len(used_pages) + 1)
    )
    return pa.record_batch({"page": used_pages, "counters": values})


def _iter_counter_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        values = batch["counters"].flatten().to_numpy().reshape(-1, _PAGE_SIZE)
        yield from zip(batch["page"].to_pylist(), values, strict=True)


def _count_partition_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counters, doc_frequencies, totals = _new_counters()
    for block in chain.from_iterable(
        TextBlock.of(batch["text"]).blocks() for batch in batches
    ):
        _, terms, counts = term_counts(block)
        np.add.at(doc_frequencies, terms % FREQUENCY_BUCKETS, 1)
        totals[:3] += (
            len(block),
            counts.sum(),
            len(block.data) + _ROW_BYTES * len(block),
        )
    yield _counters_to_batch(counters)


def _sum_counter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = _new_counters()[0]
    for page, values in _iter_counter_pages(batches):
        counters[page] += values
    yield _counters_to_batch(counters)


def _random_row_keys(
    row_hashes: list[int], hash_counters: defaultdict[int, count]
) -> np.ndarray:
    """Return a non-negative pseudorandom key per row, distinct even for duplicate rows.

    Each task numbers duplicates in arrival order. Duplicates are interchangeable, so a retried
    task sends the same rows to each shard regardless of input order.
    """
    occurrences = np.array(
        [next(hash_counters[row_hash]) for row_hash in row_hashes], np.uint64
    )
    task_salt = np.uint64(2 * TaskContext.get().partitionId() + 1)
    mixed = mix64(
        np.array(row_hashes, np.int64).view(np.uint64) + mix64(occurrences) * task_salt
    )
    return (mixed >> np.uint64(1)).astype(np.int64)


def _encode_and_index(
    texts_df: DataFrame,
    n_shards: int,
    encoder: BulkEncoder,
    end_id: int,
    token_dtype: np.dtype,
    statistics: CorpusStatistics,
) -> DataFrame:
    """Shard, tokenize and store the documents, with each shard's ``index`` in its first row."""

    @arrow_udf("int")
    def assign_shard(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hash_counters = defaultdict(count)
        for hashes in batches:
            yield pa.array(
                _random_row_keys(hashes.to_pylist(), hash_counters) % n_shards,
                pa.int32(),
            )

    def encode_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        block = TextBlock.of(shard["text"].combine_chunks())
        ids, offsets = encoder.encode(block)
        release_memory()
        ids = np.insert(ids.astype(token_dtype), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        index = ShardIndex(block, statistics)
        release_memory()
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "position": np.arange(len(block), dtype=np.int32),
                "size": np.diff(offsets).astype(np.int32),
                "weight": (np.diff(block.offsets) + _ROW_BYTES).astype(np.int32),
                "n_terms": index.n_terms.astype(np.int32),
                "ids": binary_array(ids, token_dtype.itemsize * offsets),
                "index": pa.array([index.to_bytes(), *[None] * (len(block) - 1)]),
                "shard": shard["shard"],
            }
        )

    sharded_df = texts_df.withColumn("shard", assign_shard(xxhash64("doc_id", "text")))
    with using_settings(texts_df.sparkSession, _COMPRESSION_SETTINGS):
        return store(
            group_by_shard(sharded_df, n_shards).applyInArrow(
                encode_shard, _ENCODED_DDL
            ),
            "encoded",
            "shard",
        )


def _assign_placements(
    encoded_df: DataFrame, n_shards: int, sequence_length: int
) -> DataFrame:
    """Assign each document a position in a sequence chain (``place``) and the chain's ``shard``."""
    shards = encoded_df.where(F.col("position") == 0).select("shard", "index")
    shard_starts, sizes, weights, n_terms = _collect_metadata(encoded_df, n_shards)
    n_shard_chains = chains_per_shard(sizes, n_terms, sequence_length, n_shards)
    packer = SequencePacker(sizes, weights, n_terms, sequence_length)
    index = CompactingIndex(CorpusIndex(shards, shard_starts), n_terms)

    def search(
        depths: dict[int, int], is_unused: np.ndarray
    ) -> dict[int, tuple[np.ndarray, bool]]:
        index.keep(packer.is_needed())
        return index.search(depths, is_unused, packer.upcoming)

    with using_settings(encoded_df.sparkSession, _COMPRESSION_SETTINGS):
        placements = packer.places(n_shards * n_shard_chains, search)
    placements_bc = encoded_df.sparkSession.sparkContext.broadcast(placements)

    @arrow_udf("bigint")
    def get_placement(shard: pa.Array, position: pa.Array) -> pa.Array:
        return pa.array(
            placements_bc.value[shard_starts[shard.to_numpy()] + position.to_numpy()]
        )

    df = encoded_df.select(
        "doc_id", "ids", get_placement("shard", "position").alias("place")
    )
    return df.withColumn(
        "shard", floor(shiftright("place", 32) / n_shard_chains).cast("int")
    )


def _collect_metadata(encoded_df: DataFrame, n_shards: int) -> tuple[np.ndarray, ...]:
    """Collect shard start offsets and the ``_METADATA_COLUMNS``, ordered by shard and position."""
    rows = sort_array(collect_list(struct("position", *_METADATA_COLUMNS)))
    per_shard_df = encoded_df.groupBy("shard").agg(
        *(rows[name].alias(name) for name in _METADATA_COLUMNS)
    )
    with step_settings(encoded_df.sparkSession):
        metadata = per_shard_df.toArrow().sort_by("shard")
    columns = [metadata[name].combine_chunks() for name in _METADATA_COLUMNS]
    counts = np.zeros(n_shards, np.int64)
    counts[metadata["shard"].to_numpy()] = columns[0].value_lengths()
    return lengths_to_offsets(counts), *(
        col.flatten().to_numpy(zero_copy_only=False) for col in columns
    )


def _build_shard_pieces(
    shard: pa.Table, token_dtype: np.dtype, sequence_length: int
) -> pa.Table:
    """Build a shard's pieces: each chain's full sequences, then the concatenated partial tails."""
    shard = shard.sort_by("place")
    block = TextBlock.of(shard["ids"].combine_chunks())
    ids = block.data.view(token_dtype)
    doc_starts = block.offsets // token_dtype.itemsize
    chain_starts = doc_starts[run_bounds(shard["place"].to_numpy() >> 32)]
    tail_starts = chain_starts[1:] - np.diff(chain_starts) % sequence_length
    bounds = np.union1d(doc_starts, tail_starts)
    is_tail = (
        bounds[:-1]
        >= tail_starts[np.searchsorted(chain_starts, bounds[:-1], "right") - 1]
    )
    order = np.argsort(is_tail, kind="stable")

    token_stream = np.concatenate(
        [ids[bounds[segment] : bounds[segment + 1]] for segment in order]
    )
    segment_starts = lengths_to_offsets(np.diff(bounds)[order])
    piece_bounds = np.union1d(
        segment_starts, np.arange(0, len(token_stream), sequence_length)
    )
    segment = np.searchsorted(segment_starts, piece_bounds[:-1], "right") - 1
    source_offsets = (
        bounds[order[segment]] + piece_bounds[:-1] - segment_starts[segment]
    )
    doc_idx = np.searchsorted(doc_starts, source_offsets, "right") - 1
    sequence_idx, offset = np.divmod(piece_bounds[:-1], sequence_length)
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_idx),
            "start": source_offsets - doc_starts[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_starts)[doc_idx],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_idx,
            "offset": offset,
            "ids": binary_array(token_stream.astype("<u4"), 4 * piece_bounds),
        }
    )
