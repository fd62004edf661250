"""BM25 search across all shards of a stored index, one batch of seed documents at a time."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from postpulse.llm.arrays import list_array, lengths_to_offsets, release_memory
from postpulse.llm.bm25 import Queries, ShardIndex, decode_text_indices
from postpulse.llm.corpus import step_settings
from postpulse.session import using_settings
from postpulse.storage.scratch import IterationCheckpointer

# These only control how seeds are batched; they never affect search results.
_SEEDS_PER_ROW = 128
_SIGNATURE_TERMS = 96
_SIMILARITY_THRESHOLD = 0.4
_MIN_GROUP_SIZE = 64
_MAX_GROUPS = 8

# Compaction costs about as much as one search, so defer it until it eliminates enough shards.
_COMPACTION_THRESHOLD = 0.75
_MIN_SHARDS = 8
# Per-document overhead, in postings. Bounds the document count of a compacted shard.
_TEXT_POSTINGS = 8
# Read one file per partition, since bin-packing files would skew the load across cores.
_FILE_PER_TASK_SETTINGS = {"spark.sql.files.openCostInBytes": str(1 << 30)}


@dataclass(frozen=True)
class CorpusIndex:
    """A sharded BM25 index.

    ``shards`` holds one serialized ``index`` per ``shard``, and ``starts`` holds the global
    position of each shard's first document.
    """

    shards: DataFrame
    starts: np.ndarray
    _read_ahead: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False
    )

    def search(
        self,
        depths: dict[int, int],
        is_unused: np.ndarray,
        prefetch_seeds: Iterable[int] = (),
    ) -> dict[int, tuple[np.ndarray, bool]]:
        """Return each seed's ranked unused neighbours and whether that list is exhaustive.

        Each shard returns only its share of the ``depths[seed]`` hits, plus a margin. The merged
        list is truncated where a shard may have omitted a better hit, so it can be shorter than
        requested but has no gaps. Terms for ``prefetch_seeds`` are read in the same pass, saving
        a scan when those seeds are searched.
        """
        spark = self.shards.sparkSession
        starts = self.starts
        seeds, queries = self._queries(depths)
        prefetch_seeds = np.array(sorted(prefetch_seeds), np.int64)
        seed_depths = np.array([depths[seed] for seed in seeds])
        shard_limits = queries.depths
        bounds = np.append(np.arange(0, len(seeds), _SEEDS_PER_ROW), len(seeds))
        request_bc = spark.sparkContext.broadcast((queries, np.packbits(is_unused)))
        del queries
        release_memory()

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Yield lists indexed from ``first``: hits per seed, then prefetched terms."""
            shard_queries, unused_bitmap = request_bc.value
            unused = np.unpackbits(unused_bitmap).view(bool)
            for offset, index in _iter_shard_indexes(batches, starts):
                hits = index.search(
                    shard_queries, unused[offset : offset + len(index)], offset
                )
                yield pa.record_batch(
                    {"first": bounds[:-1], "lists": list_array(hits, bounds)}
                )
                start, end = np.searchsorted(
                    prefetch_seeds, [offset, offset + len(index)]
                )
                if start < end:
                    terms = index.terms_of(prefetch_seeds[start:end] - offset)
                    row = list_array(terms, np.array([0, len(terms)]))
                    yield pa.record_batch({"first": [len(seeds) + start], "lists": row})
                del index, hits

        def merge(rows: pa.Table) -> pa.Table:
            offset = rows["first"][0].as_py()
            lists = rows["lists"].combine_chunks()
            if offset < len(seeds):
                chunk = slice(offset, offset + _SEEDS_PER_ROW)
                results, is_exhaustive = _merge_shard_hits(
                    lists, seed_depths[chunk], shard_limits[chunk]
                )
            else:
                results = [
                    terms.values.to_numpy().tobytes() for terms in lists.flatten()
                ]
                is_exhaustive = [True] * len(results)
            return pa.table(
                {
                    "n": offset + np.arange(len(results)),
                    "list": results,
                    "are_all": is_exhaustive,
                }
            )

        schema = "first long, lists array<array<long>>"
        per_shard = _scan(
            _coalesce_to_cores(self.shards), search_shards, schema
        ).groupBy("first")
        merged = _collect_as_arrow(
            per_shard.applyInArrow(merge, "n long, list binary, are_all boolean")
        )
        request_bc.destroy()
        all_seeds = [*seeds.tolist(), *prefetch_seeds.tolist()]
        neighbours = {}
        for i, data, is_exhaustive in zip(*merged.to_pydict().values(), strict=True):
            if i < len(seeds):
                neighbours[all_seeds[i]] = np.frombuffer(data, np.uint32), is_exhaustive
            else:
                self._read_ahead[all_seeds[i]] = np.frombuffer(data, np.int64)
        return neighbours

    def _queries(self, depths: dict[int, int]) -> tuple[np.ndarray, Queries]:
        """Return the seeds grouped by similar vocabulary, and the queries to run on each shard."""
        seeds, seed_depths = np.array(sorted(depths.items())).T
        mean_hits = seed_depths / (len(self.starts) - 1)
        limits = np.minimum(seed_depths, mean_hits + 2 * np.sqrt(mean_hits) + 3).astype(
            np.int64
        )
        terms = self._terms_of(seeds)
        groups = list(_group_similar_queries(terms))
        order = np.concatenate(groups)
        terms = pa.array([terms[i] for i in order])
        return seeds[order], Queries.of(terms, limits[order], list(map(len, groups)))

    def _terms_of(self, seeds: np.ndarray) -> list[np.ndarray]:
        starts = self.starts
        cached_terms = [self._read_ahead.get(seed) for seed in seeds.tolist()]
        self._read_ahead.clear()
        if all(terms is not None for terms in cached_terms):
            return cached_terms

        def fetch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for offset, index in _iter_shard_indexes(batches, starts):
                shard_seeds = seeds[(seeds >= offset) & (seeds < offset + len(index))]
                yield pa.record_batch(
                    {"seed": shard_seeds, "terms": index.terms_of(shard_seeds - offset)}
                )

        shard_ids = np.unique(np.searchsorted(starts, seeds, "right") - 1).tolist()
        shards = _coalesce_to_cores(self.shards.where(col("shard").isin(shard_ids)))
        seed_terms = _collect_as_arrow(
            _scan(shards, fetch_terms, "seed long, terms array<long>")
        )
        term_lists = [terms.values.to_numpy() for terms in seed_terms["terms"]]
        return [term_lists[row] for row in np.argsort(seed_terms["seed"].to_numpy())]


class CompactingIndex:
    """An index that drops documents no longer needed and compacts the rest into fewer shards.

    A search reads every shard and looks up every query term, however few documents remain in it.
    """

    def __init__(self, index: CorpusIndex, n_terms: np.ndarray):
        self._index, self._n_terms = index, n_terms
        self._numbers = np.arange(len(n_terms), dtype=np.uint32)
        self._shard_weight = (n_terms + _TEXT_POSTINGS).sum() / (len(index.starts) - 1)
        self._versions = IterationCheckpointer(index.shards.sparkSession, "index")

    def search(
        self,
        depths: dict[int, int],
        is_unused: np.ndarray,
        prefetch_seeds: Iterable[int] = (),
    ) -> dict[int, tuple[np.ndarray, bool]]:
        """Run :meth:`CorpusIndex.search` using the original, pre-compaction document indices."""
        seeds = np.searchsorted(self._numbers, np.fromiter(depths, np.uint32)).tolist()
        remapped_depths = dict(zip(seeds, depths.values(), strict=True))
        prefetch_seeds = np.searchsorted(
            self._numbers, np.fromiter(prefetch_seeds, np.uint32)
        )
        results = self._index.search(
            remapped_depths, is_unused[self._numbers], prefetch_seeds
        )
        return {
            int(self._numbers[seed]): (self._numbers[docs], is_exhaustive)
            for seed, (docs, is_exhaustive) in results.items()
        }

    def keep(self, is_needed: np.ndarray) -> None:
        """Compact to the documents that can still be seeds or hits, if it saves enough shards."""
        is_live = is_needed[self._numbers]
        live_indices = self._numbers[is_live]
        cum_weights = lengths_to_offsets(self._n_terms[live_indices] + _TEXT_POSTINGS)
        n_shards = max(math.ceil(cum_weights[-1] / self._shard_weight), _MIN_SHARDS)
        if n_shards > _COMPACTION_THRESHOLD * (len(self._index.starts) - 1):
            return
        starts = np.unique(
            np.searchsorted(cum_weights, np.linspace(0, cum_weights[-1], n_shards + 1))
        )
        spark = self._index.shards.sparkSession
        live_bitmap_bc = spark.sparkContext.broadcast(np.packbits(is_live))
        with step_settings(spark):
            shards, _ = self._versions.save(
                _compact_shards(self._index, live_bitmap_bc, starts)
            )
        live_bitmap_bc.destroy()
        self._index, self._numbers = CorpusIndex(shards, starts), live_indices


def _compact_shards(
    index: CorpusIndex, live_bitmap_bc: Broadcast, starts: np.ndarray
) -> DataFrame:
    """Rebuild the shards with only live documents, renumbered and partitioned at ``starts``."""
    old_starts = index.starts

    def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_live = np.unpackbits(live_bitmap_bc.value).view(bool)
        for offset, old_index in _iter_shard_indexes(batches, old_starts):
            live_mask = is_live[offset : offset + len(old_index)]
            new_indices = np.count_nonzero(is_live[:offset]) + np.cumsum(live_mask) - 1
            target_shards = np.searchsorted(starts, new_indices, "right") - 1
            for shard in np.unique(target_shards[live_mask]).astype(np.int32):
                part = old_index.only(live_mask & (target_shards == shard)).to_bytes()
                yield pa.record_batch(
                    {"shard": [shard], "first": [offset], "part": [part]}
                )

    def merge(rows: pa.Table) -> pa.Table:
        sorted_parts = (
            rows["part"][row] for row in np.argsort(rows["first"].to_numpy())
        )
        merged = ShardIndex.joined(
            [ShardIndex.from_bytes(part.as_buffer()) for part in sorted_parts]
        )
        release_memory()
        return pa.table({"shard": rows["shard"][:1], "index": [merged.to_bytes()]})

    parts_df = _scan(index.shards, split_shards, "shard int, first long, part binary")
    return group_by_shard(parts_df, len(starts) - 1).applyInArrow(
        merge, "shard int, index binary"
    )


def group_by_shard(rows: DataFrame, n_shards: int) -> GroupedData:
    """Group by ``shard`` with one task per shard, avoiding hash partitioning collisions."""
    return rows.repartitionById(n_shards, "shard").groupBy("shard")


def _scan(
    shards: DataFrame, step: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    def step_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return shards.mapInArrow(step_and_release, schema)


def _collect_as_arrow(rows: DataFrame) -> pa.Table:
    with step_settings(rows.sparkSession), using_settings(
        rows.sparkSession, _FILE_PER_TASK_SETTINGS
    ):
        return rows.toArrow()


def _coalesce_to_cores(shards: DataFrame) -> DataFrame:
    """Coalesce to the default parallelism, since one shard is too small to justify a task."""
    return shards.coalesce(shards.sparkSession.sparkContext.defaultParallelism)


def _iter_shard_indexes(
    batches: Iterator[pa.RecordBatch], starts: np.ndarray
) -> Iterator[tuple[int, ShardIndex]]:
    for batch in batches:
        for shard, data in zip(batch["shard"], batch["index"], strict=True):
            yield starts[shard.as_py()], ShardIndex.from_bytes(data.as_buffer())


def _group_similar_queries(term_lists: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Cluster queries whose leading terms largely overlap, such as texts in the same language."""
    signatures = [terms[:_SIGNATURE_TERMS] for terms in term_lists]
    query_idx = np.repeat(np.arange(len(signatures)), list(map(len, signatures)))
    _, term_codes = np.unique(np.concatenate(signatures), return_inverse=True)
    is_unassigned = np.ones(len(signatures), bool)

    def score_similarity(is_reference: np.ndarray) -> np.ndarray:
        term_counts = np.bincount(term_codes, is_reference[query_idx])
        return (
            np.bincount(query_idx, term_counts[term_codes], len(signatures))
            * is_unassigned
        )

    for _ in range(_MAX_GROUPS - 1):
        in_group = (
            np.arange(len(signatures)) == score_similarity(is_unassigned).argmax()
        )
        for _ in range(3):
            scores = score_similarity(in_group)
            in_group = is_unassigned & (scores >= _SIMILARITY_THRESHOLD * scores.max())
        if min(in_group.sum(), is_unassigned.sum() - in_group.sum()) < _MIN_GROUP_SIZE:
            break
        yield np.flatnonzero(in_group)
        is_unassigned &= ~in_group
    yield np.flatnonzero(is_unassigned)


def _merge_shard_hits(
    shard_hits: pa.Array, depths: np.ndarray, shard_limits: np.ndarray
) -> tuple[list[bytes], list[bool]]:
    """Return each seed's guaranteed top documents and whether they are all of its hits."""
    by_seed = np.arange(len(shard_hits) * len(depths)).reshape(len(shard_hits), -1).T
    lists = shard_hits.flatten().take(by_seed.ravel())
    hits = lists.flatten().to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    docs, is_exhaustive = [], []
    for seed, (depth, limit) in enumerate(zip(depths, shard_limits, strict=True)):
        bounds = offsets[seed * len(shard_hits) :][: len(shard_hits) + 1]
        seed_hits = hits[bounds[0] : bounds[-1]]
        cutoffs = hits[bounds[1:][np.diff(bounds) == limit] - 1]
        confirmed_hits = np.sort(
            seed_hits[seed_hits >> 32 <= cutoffs.min(initial=0) >> 32]
        )
        docs.append(
            decode_text_indices(confirmed_hits[:depth]).astype(np.uint32).tobytes()
        )
        is_exhaustive.append(bool(len(cutoffs) == 0 and len(confirmed_hits) <= depth))
    return docs, is_exhaustive
