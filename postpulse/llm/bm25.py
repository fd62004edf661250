"""One shard of a BM25 inverted index (Robertson and Zaragoza, "BM25 and Beyond", 2009)."""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from postpulse.llm.arrays import (
    TextBlock,
    binary_array,
    count_terms,
    list_array,
    lengths_to_offsets,
    chunk_ranges,
    ranges,
    run_bounds,
)

K1, B = 1.2, 0.75
FREQUENCY_BUCKETS = 1 << 20

_TERM_BITS = 40
_QUERY_BITS = 63 - _TERM_BITS
_POSTING = np.dtype([("term", np.int32), ("weight", np.float32)])
_VIEW = np.dtype("V16")
# Performance tuning: these affect how a score is summed, never which terms contribute to it.
_MATCH_COST_IN_PRODUCTS = 220
_SETUP_ROWS = 100
_TIER_TERMS = (150, 1500)
_COMMON_TERM_MIN_DEMAND = 0.012
_INFORMATIVE_TERM_DEMAND = 0.7
_COMMON_CELLS = 1 << 26
_MATRIX_CELLS = 1 << 22
_CELLS_AT_ONCE = 1 << 21
_POSTINGS_PER_BATCH = 1 << 15
_MATCHES_PER_BATCH = 1 << 16


def term_counts(texts: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct lowercased word, ordered by text."""
    texts = texts.lower()
    starts, ends = texts.words()
    return count_terms(texts.owners(starts), texts.hashes(starts, ends), _TERM_BITS)


@dataclass(frozen=True)
class CorpusStatistics:
    """Fixed-size statistics shared by all shards so that their scores are comparable."""

    idf: np.ndarray
    mean_words: float

    @classmethod
    def of(cls, doc_freqs: np.ndarray, n_docs: int, n_words: int) -> "CorpusStatistics":
        """Build the statistics from ``doc_freqs``, the document frequency per term hash bucket."""
        doc_freqs = np.minimum(doc_freqs, n_docs)
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(n_words, 1) / max(n_docs, 1))


@dataclass(frozen=True)
class Queries:
    """A batch of queries, indexed by term.

    Query ``i`` requests its top ``depths[i]`` hits. ``askers[bounds[t] : bounds[t + 1]]`` lists
    the queries containing ``terms[t]``. Queries with similar vocabulary form contiguous groups,
    delimited by ``group_bounds``. ``ranks`` numbers the common terms; all other terms share the
    next rank as a sentinel. For each common term, ``asked`` holds a bitmap of the queries that
    contain it, and ``demand`` holds the fraction of each group's queries that do.
    """

    terms: np.ndarray
    bounds: np.ndarray
    askers: np.ndarray
    ranks: np.ndarray
    asked: np.ndarray
    demand: np.ndarray
    group_bounds: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(
        cls, term_lists: pa.Array, depths: np.ndarray, group_sizes: list[int]
    ) -> "Queries":
        n_queries = len(depths)
        n_groups = len(group_sizes)
        terms, bounds, query_ids = _build_inverted_index(term_lists)
        query_freqs = np.diff(bounds)
        threshold = max(1, _COMMON_TERM_MIN_DEMAND * n_queries)
        common_terms = _top_k_indices(
            query_freqs, threshold, _COMMON_CELLS // n_queries
        )
        ranks = np.full(
            len(terms), len(common_terms), np.min_scalar_type(len(common_terms))
        )
        ranks[common_terms] = np.arange(len(common_terms))
        group_ids = np.repeat(np.arange(n_groups), group_sizes)
        bitmaps = np.zeros((len(common_terms), -(-n_queries // 8)), np.uint8)
        group_freqs = np.zeros((len(common_terms), n_groups), np.float32)
        for start, end in chunk_ranges(
            lengths_to_offsets(query_freqs[common_terms]), _POSTINGS_PER_BATCH
        ):
            batch_terms = common_terms[start:end]
            rows = np.repeat(np.arange(start, end), query_freqs[batch_terms])
            columns = query_ids.take(
                ranges(bounds[batch_terms], query_freqs[batch_terms])
            )
            bits = (128 >> (columns & 7)).astype(np.uint8)
            np.add.at(
                bitmaps.reshape(-1), rows * bitmaps.shape[1] + (columns >> 3), bits
            )
            np.add.at(
                group_freqs.reshape(-1),
                rows * n_groups + group_ids[columns],
                np.float32(1),
            )
        group_freqs /= group_sizes
        return cls(
            terms,
            bounds,
            query_ids,
            ranks,
            bitmaps,
            group_freqs,
            lengths_to_offsets(group_sizes),
            depths,
        )


def _build_inverted_index(term_lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct terms, their posting list offsets and the postings (query ids)."""
    query_ids = np.arange(len(term_lists), dtype=np.min_scalar_type(len(term_lists)))
    pairs = term_lists.flatten().to_numpy() << _QUERY_BITS
    pairs |= np.repeat(query_ids, term_lists.value_lengths().to_numpy())
    pairs.sort()
    postings = (pairs & ((1 << _QUERY_BITS) - 1)).astype(query_ids.dtype)
    pairs >>= _QUERY_BITS
    bounds = run_bounds(pairs).astype(np.int32)
    return pairs[bounds[:-1]], bounds, postings


def decode_text_indices(hits: np.ndarray) -> np.ndarray:
    """Extract the text index from the low 32 bits of each hit.

    The high bits hold the negated score, so hits from all shards can be sorted together.
    """
    return hits & 0xFFFFFFFF


class ShardIndex:
    """Inverted index of all terms in a shard. Postings store term counts, which need few bits."""

    _ARRAYS = ("_terms", "_idf", "_bounds", "_docs", "_counts", "_damping", "n_terms")

    def __init__(self, texts: TextBlock, stats: CorpusStatistics):
        docs, terms, counts = map(
            np.concatenate, zip(*_iter_postings(texts), strict=True)
        )
        term_order = np.argsort(terms)
        self._bounds = run_bounds(terms[term_order]).astype(np.int32)
        self._terms = terms[term_order[self._bounds[:-1]]]
        self._idf = stats.idf[self._terms % FREQUENCY_BUCKETS]
        self._docs = docs[term_order].astype(np.min_scalar_type(len(texts)))
        self._counts = counts[term_order].astype(
            np.min_scalar_type(counts.max(initial=0))
        )
        self._damping = K1 * (
            1 - B + B * np.bincount(docs, counts, len(texts)) / stats.mean_words
        )
        self.n_terms = np.bincount(docs, minlength=len(texts))

    def __len__(self) -> int:
        return len(self.n_terms)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        for name in self._ARRAYS:
            np.save(buffer, getattr(self, name))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> "ShardIndex":
        reader = pa.BufferReader(data)
        return cls._of(*(np.load(reader) for _ in cls._ARRAYS))

    @classmethod
    def _of(cls, *arrays: np.ndarray) -> "ShardIndex":
        index = cls.__new__(cls)
        vars(index).update(zip(cls._ARRAYS, arrays, strict=True))
        return index

    def only(self, doc_mask: np.ndarray) -> "ShardIndex":
        """Return an index of the documents in ``doc_mask``, preserving their order and scores."""
        bounds, docs, counts = self._postings_in(doc_mask)
        terms = np.flatnonzero(np.diff(bounds))
        return self._of(
            self._terms[terms],
            self._idf[terms],
            np.append(bounds[terms], bounds[-1]),
            docs,
            counts,
            self._damping[doc_mask],
            self.n_terms[doc_mask],
        )

    @classmethod
    def joined(cls, shards: list["ShardIndex"]) -> "ShardIndex":
        """Merge ``shards`` into one index, concatenating their documents in order."""
        terms, idf, counts, length_norms, n_terms = (
            np.concatenate([getattr(shard, name) for shard in shards])
            for name in ("_terms", "_idf", "_counts", "_damping", "n_terms")
        )
        doc_offsets = lengths_to_offsets(list(map(len, shards))).astype(
            np.min_scalar_type(len(n_terms))
        )
        docs = np.concatenate(
            [shard._docs + doc_offsets[i] for i, shard in enumerate(shards)]
        )
        sizes = np.concatenate([np.diff(shard._bounds) for shard in shards])
        order = np.argsort(terms, kind="stable")
        runs = run_bounds(terms[order])
        posting_idx = ranges(lengths_to_offsets(sizes)[order], sizes[order])
        term_idx = order[runs[:-1]]
        bounds = lengths_to_offsets(sizes[order])[runs].astype(np.int32)
        return cls._of(
            terms[term_idx],
            idf[term_idx],
            bounds,
            docs[posting_idx],
            counts[posting_idx],
            length_norms,
            n_terms,
        )

    def terms_of(self, docs: np.ndarray) -> pa.Array:
        """Return the distinct terms of each of the ascending ``docs``, most common first."""
        posting_idx = np.flatnonzero(
            np.isin(np.arange(len(self)), docs).take(self._docs)
        )
        terms = np.searchsorted(self._bounds, posting_idx, "right") - 1
        order = np.lexsort((-np.diff(self._bounds)[terms], self._docs[posting_idx]))
        return list_array(
            self._terms[terms[order]], lengths_to_offsets(self.n_terms[docs])
        )

    def neighbours(self, seed: int, is_unused: np.ndarray) -> Iterator[int]:
        """Return all matching unused documents, with this shard's document ``seed`` as query."""
        query = Queries.of(self.terms_of(np.array([seed])), np.array([len(self)]), [1])
        return iter(
            decode_text_indices(self.search(query, is_unused).flatten().to_numpy())
        )

    def search(
        self, queries: Queries, is_unused: np.ndarray, first_number: int = 0
    ) -> pa.Array:
        """Return each query's top hits among the unused documents that share a term with it.

        Hits are sorted by descending score, then document order. Every query term is scored, and
        each posting is read once for all queries. Documents are numbered from ``first_number``.
        """
        top_hits = _TopKHits(queries.depths)
        for docs, scores in self._candidates(queries, is_unused).scores(queries):
            top_hits.add(first_number + docs, scores)
        return top_hits.lists()

    def _candidates(self, queries: Queries, is_unused: np.ndarray) -> "_Candidates":
        """Collect weighted postings of query terms in unused documents, long documents first."""
        query_term_idx = _find_term_indices(queries.terms, self._terms)
        sizes = np.diff(self._bounds)
        tiers = self._tiers(queries, query_term_idx)
        docs = np.flatnonzero(is_unused)
        docs = docs[np.argsort(-tiers[docs], kind="stable")]
        doc_to_row = np.full(len(self), -1, np.int64)
        doc_to_row[docs] = np.arange(len(docs))
        row_order = np.empty(len(self._docs), np.int64)
        postings = np.empty(len(self._docs), _POSTING)
        end = 0
        for first, last in chunk_ranges(self._bounds, _POSTINGS_PER_BATCH):
            batch = slice(self._bounds[first], self._bounds[last])
            batch_docs = self._docs[batch].astype(np.intp)
            rows = doc_to_row[batch_docs]
            terms = np.repeat(query_term_idx[first:last], sizes[first:last])
            matched = np.flatnonzero((rows >= 0) & (terms >= 0))
            idf = np.repeat(self._idf[first:last], sizes[first:last])[matched]
            tf = self._counts[batch][matched].astype(float)
            length_norms = self._damping[batch_docs[matched]]
            start, end = end, end + len(matched)
            row_order[start:end] = rows[matched] << 32 | np.arange(start, end)
            postings["term"][start:end] = terms[matched]
            postings["weight"][start:end] = idf * tf * (K1 + 1) / (tf + length_norms)
        row_order = row_order[:end]
        row_order.sort()
        offsets = np.searchsorted(row_order, np.arange(len(docs) + 1) << 32)
        row_order &= 0xFFFFFFFF
        postings = postings.take(row_order)
        tier_bounds = run_bounds(tiers[docs])
        return _Candidates(
            docs, tier_bounds, offsets, postings["term"], postings["weight"]
        )

    def _tiers(self, queries: Queries, query_term_idx: np.ndarray) -> np.ndarray:
        """Assign each document a tier based on its length bucket and most similar query group."""
        n_groups = queries.demand.shape[1]
        ranks = np.append(queries.ranks, len(queries.demand)).take(query_term_idx)
        common_terms = np.flatnonzero(ranks < len(queries.demand))
        similarity = np.empty((n_groups, len(self)))
        for group, group_freqs in enumerate(queries.demand[ranks[common_terms]].T):
            informative_terms = common_terms[group_freqs > _INFORMATIVE_TERM_DEMAND]
            starts = self._bounds[informative_terms]
            docs = self._docs.take(
                ranges(starts, self._bounds[informative_terms + 1] - starts)
            )
            similarity[group] = np.bincount(docs, minlength=len(self)) / np.sqrt(
                1 + len(informative_terms)
            )
        return n_groups * np.searchsorted(
            _TIER_TERMS, self.n_terms
        ) + similarity.argmax(axis=0)

    def _postings_in(self, doc_mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Filter postings by ``doc_mask``; return term offsets, renumbered documents and counts."""
        posting_mask = doc_mask[self._docs]
        selected = np.flatnonzero(posting_mask)
        prefix_sum = np.zeros(len(posting_mask) + 1, np.int32)
        np.cumsum(posting_mask, dtype=np.int32, out=prefix_sum[1:])
        new_ids = (np.cumsum(doc_mask) - 1).astype(self._docs.dtype)
        return (
            prefix_sum.take(self._bounds),
            new_ids[self._docs.take(selected)],
            self._counts.take(selected),
        )


@dataclass(frozen=True)
class _Candidates:
    """Query term indices and weights in CSR layout; ``docs[i]`` starts at ``offsets[i]``."""

    docs: np.ndarray
    tier_bounds: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def scores(self, queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of documents, each with its document-by-query score matrix.

        Terms shared by many document-query pairs of a tier and a group are scored by a dense
        matrix product. Each remaining posting is scatter-added to the queries containing its term.
        """
        n_queries = len(queries.depths)
        query_postings = _QueryPostings(queries.askers, queries.bounds)
        max_freqs = queries.demand.max(axis=1)
        buffer = np.empty(
            (min(-(-_CELLS_AT_ONCE // n_queries), len(self.docs)), n_queries),
            np.float32,
        )
        for start, end in pairwise(self.tier_bounds):
            tier = slice(self.offsets[start], self.offsets[end])
            ranks = queries.ranks.take(self.terms[tier])
            counts = np.bincount(ranks, minlength=len(max_freqs) + 1)[:-1]
            plan = _MatrixProductPlan(
                queries, counts / (end - start + _SETUP_ROWS), max_freqs
            )
            n_blocks = -(
                -(end - start) // max(1, _CELLS_AT_ONCE // max(n_queries, plan.n_terms))
            )
            for block in np.array_split(np.arange(start, end), n_blocks):
                offsets = self.offsets[block[0] : block[-1] + 2]
                scores = buffer[: len(block)]
                block_slice = slice(offsets[0] - tier.start, offsets[-1] - tier.start)
                terms = self.terms[tier][block_slice]
                weights = self.weights[tier][block_slice]
                rows = np.repeat(np.arange(len(block)), np.diff(offsets))
                sparse = plan.write(scores, rows, ranks[block_slice], weights)
                query_postings.add(
                    scores, rows[sparse], terms[sparse].astype(np.intp), weights[sparse]
                )
                yield self.docs[block], scores
            del plan


class _QueryPostings:
    """Query ids per term. Each list is one binary value, so fetching it takes a single copy."""

    def __init__(self, query_ids: np.ndarray, bounds: np.ndarray):
        self._type = query_ids.dtype.type
        self._sizes = np.diff(bounds)
        self._lists = binary_array(query_ids, query_ids.itemsize * bounds).cast(
            pa.binary_view()
        )

    def add(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Scatter-add posting weights into ``scores``, in batches that fit in the CPU cache."""
        sizes = self._sizes[terms].astype(np.intp)
        row_starts = rows * scores.shape[1]
        # ``add.at`` is fast with NumPy's own float32 dtype, but not with a task's unpickled copy.
        match_offsets = lengths_to_offsets(sizes)
        weights = weights.view(np.float32)
        for start, end in chunk_ranges(match_offsets, _MATCHES_PER_BATCH):
            batch = slice(start, end)
            flat_idx = np.repeat(row_starts[batch], sizes[batch])
            flat_idx += self._fetch(terms[batch], len(flat_idx))
            np.add.at(
                scores.reshape(-1), flat_idx, np.repeat(weights[batch], sizes[batch])
            )

    def _fetch(self, terms: np.ndarray, n_matches: int) -> np.ndarray:
        """Concatenate the posting lists of ``terms``.

        Binary views avoid the copies that ``take`` makes as its output buffer grows.
        """
        _, views, *data = self._lists.buffers()
        views = pa.py_buffer(np.frombuffer(views, _VIEW, len(self._lists)).take(terms))
        buffers = [None, views, *filter(None, data)]
        postings = pa.Array.from_buffers(self._lists.type, len(terms), buffers).cast(
            pa.binary()
        )
        return np.frombuffer(postings.buffers()[2] or b"", self._type, n_matches)


class _MatrixProductPlan:
    """Matrix products that beat sparse scoring, given each common term's document ``density``."""

    def __init__(
        self, queries: Queries, density: np.ndarray, max_group_freqs: np.ndarray
    ):
        n_queries = len(queries.depths)
        threshold = 1 / _MATCH_COST_IN_PRODUCTS
        dense_terms = _top_k_indices(
            density * max_group_freqs, threshold, _MATRIX_CELLS // n_queries
        )
        self.n_terms = len(dense_terms)
        self._columns = np.full(len(density) + 1, -1)
        self._columns[dense_terms] = np.arange(len(dense_terms))
        query_matrix = np.unpackbits(
            queries.asked[dense_terms], axis=1, count=n_queries
        )
        self._factors = []
        for group, (start, end) in enumerate(pairwise(queries.group_bounds)):
            term_idx = np.flatnonzero(
                density[dense_terms] * queries.demand[dense_terms, group] > threshold
            )
            self._factors.append(
                (
                    term_idx,
                    slice(start, end),
                    np.float32(query_matrix[term_idx, start:end]),
                )
            )
            query_matrix[term_idx, start:end] = 0
        remaining = np.flatnonzero(query_matrix.view(bool))
        bounds = np.searchsorted(remaining, n_queries * np.arange(len(dense_terms) + 1))
        self._others = _QueryPostings(
            (remaining % n_queries).astype(queries.askers.dtype), bounds
        )
        self._has_others = np.diff(bounds) > 0

    def write(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        ranks: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Overwrite ``scores`` with the dense terms' scores; return the other postings' indices."""
        columns = self._columns.take(ranks)
        dense = np.flatnonzero(columns >= 0)
        sparse = np.flatnonzero(columns < 0)
        rows = rows[dense]
        columns = columns[dense]
        weights = weights[dense]
        doc_matrix = np.zeros((self.n_terms, len(scores)), np.float32)
        doc_matrix.reshape(-1)[columns * len(scores) + rows] = weights
        for term_idx, group, query_matrix in self._factors:
            if len(term_idx):
                np.matmul(doc_matrix[term_idx].T, query_matrix, out=scores[:, group])
            else:
                scores[:, group] = 0
        remaining = np.flatnonzero(self._has_others[columns])
        self._others.add(
            scores, rows[remaining], columns[remaining], weights[remaining]
        )
        return sparse


class _TopKHits:
    """Accumulator for the top ``depths[i]`` hits of each query ``i``."""

    def __init__(self, depths: np.ndarray):
        self._depths = depths
        self._n_wanted = depths.sum()
        self._queries = np.arange(len(depths), dtype=np.min_scalar_type(len(depths)))
        self._hits, self._askers, self._n_new = (
            [np.empty(0, np.int64)],
            [self._queries[:0]],
            0,
        )
        self._to_beat = np.zeros(len(depths), np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Update the top hits with ``docs``, given one row of ``scores`` per document."""
        # Non-negative floats keep their sort order when reinterpreted as integers.
        score_bits = scores.view(np.int32)
        thresholds = (((docs.min() - self._to_beat) >> 32) + 1).astype(np.int32)
        is_hit = score_bits >= thresholds
        if np.count_nonzero(is_hit) > self._n_wanted:
            over_limit = np.flatnonzero(
                is_hit.sum(axis=0, dtype=np.int32) > 2 * self._depths
            )
            ranked = np.sort(score_bits.T[over_limit])
            thresholds[over_limit] = ranked[
                np.arange(len(over_limit)), -self._depths[over_limit]
            ]
            is_hit = score_bits >= thresholds
        flat_idx = np.flatnonzero(is_hit)
        rows = flat_idx // len(thresholds)
        self._hits.append(
            docs.take(rows) - (score_bits.take(flat_idx).astype(np.int64) << 32)
        )
        self._askers.append(self._queries.take(flat_idx - rows * len(thresholds)))
        self._n_new += len(flat_idx)
        if self._n_new > self._n_wanted:
            self._trim()

    def lists(self) -> pa.Array:
        offsets = self._trim()
        return list_array(self._hits[0], offsets)

    def _trim(self) -> np.ndarray:
        """Sort each query's hits, keep the top k and return the per-query offsets."""
        hits = np.concatenate(self._hits)
        query_ids = np.concatenate(self._askers)
        hit_counts = np.bincount(query_ids, minlength=len(self._depths))
        top_counts = np.minimum(hit_counts, self._depths)
        order = np.argsort(hits)
        top_idx = np.argsort(query_ids.take(order), kind="stable")[
            ranges(lengths_to_offsets(hit_counts)[:-1], top_counts)
        ]
        hits = hits.take(order.take(top_idx))
        offsets = lengths_to_offsets(top_counts)
        is_full = top_counts == self._depths
        self._to_beat[is_full] = hits[offsets[1:][is_full] - 1]
        self._hits, self._askers, self._n_new = (
            [hits],
            [np.repeat(self._queries, top_counts)],
            0,
        )
        return offsets


def _find_term_indices(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the index of each term in the sorted ``vocabulary``, or -1 if it is missing."""
    indices = np.searchsorted(vocabulary, terms).astype(np.int32)
    return np.where(np.append(vocabulary, -1).take(indices) == terms, indices, -1)


def _top_k_indices(values: np.ndarray, threshold: float, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values above ``threshold``."""
    indices = np.flatnonzero(values > threshold)
    return indices[np.argsort(-values[indices], kind="stable")][:k]


def _iter_postings(texts: TextBlock) -> Iterator[tuple[np.ndarray, ...]]:
    doc_offset = 0
    for block in texts.blocks():
        docs, terms, counts = term_counts(block)
        yield (doc_offset + docs).astype(np.int32), terms, counts.astype(np.int32)
        doc_offset += len(block)
