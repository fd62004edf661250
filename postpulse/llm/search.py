"""Exact top-k search by integer inner product, using histogram-based selection.

Each query tracks a score range known to contain its kth highest score. Each pass scores all
vectors, aggregates a histogram of that range across tasks, and narrows the range to one bin. A
final pass keeps scores at or above the kth value. Scores are recomputed on every pass rather than
stored, and the vectors are never shuffled: only bin counts and top-k candidates are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    pmod,
    transform,
    xxhash64,
)

from postpulse.llm.arrays import ranges, run_bounds
from postpulse.llm.corpus import store, store_with_metrics
from postpulse.operators.ranking import top_per_group
from postpulse.storage.scratch import new_scratch_path

QUANTISATION_SCALE = 256
QUERIES_PER_BLOCK = 4096

_BINS = 1024
_SCORES_PER_BATCH = 1 << 20
_INT64_MAX = (1 << 63) - 1
_MAX_EXACT_DOUBLE = 2.0**52
_RESULT_DDL = "query_id bigint, rank int, vec_id bigint, score bigint"


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = QUANTISATION_SCALE,
    exclude_self: bool = True,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantised to
    floor(scale * x), and the score is the exact inner product, clamped to the int64 range. Ties
    go to the smaller id. ``exclude_self`` skips candidates with the same id as the query.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate candidates are kept, but queries are deduplicated. Queries
    are sent to the tasks in blocks of about ``block_queries``, one block at a time.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    candidates = _filter_valid_vectors(vectors)
    unique_queries, metrics = store_with_metrics(
        _filter_valid_vectors(queries).distinct(), "queries", n=count("*")
    )
    n_blocks = max(1, math.ceil(metrics["n"] / block_queries))
    block = pmod(xxhash64("vec_id", "embedding"), lit(n_blocks))
    blocks = store(
        unique_queries.withColumn("block", block).repartition("block"),
        "query_blocks",
        "block",
    )
    max_abs_df = candidates.agg(
        F.max(array_max(transform("embedding", lambda x: F.abs(x))))
    )
    max_component = abs(scale) * (max_abs_df.first()[0] or 0) + 1

    path = new_scratch_path(spark, "neighbours")
    for block_id in range(n_blocks):
        query_block = blocks.where(col("block") == block_id).toArrow()
        search = _Search.of(query_block, k, scale, exclude_self, max_component)
        while search.is_open.any():
            bins = candidates.mapInArrow(
                search.histograms, "query bigint, bin bigint, n bigint"
            )
            search = search.narrowed(_top_bins(bins, k).toArrow())
        local_top_k = candidates.mapInArrow(
            search.winners, "query bigint, query_id bigint, vec_id bigint, score bigint"
        )
        ranked = top_per_group(
            local_top_k, ["query"], [desc("score"), asc("vec_id")], k
        )
        ranked.drop("query").write.parquet(f"{path}/{block_id}")
    return spark.read.schema(_RESULT_DDL).parquet(path, recursiveFileLookup=True)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return df.where(col("vec_id").isNotNull() & is_finite)


def _top_bins(bins: DataFrame, k: int) -> DataFrame:
    """Return each query's k highest global histogram bins, one of which holds the kth score."""
    totals = bins.groupBy("query", "bin").agg(F.sum("n").alias("n"))
    return top_per_group(totals, ["query"], [desc("bin")], k)


def _quantise(embeddings: pa.Array, scale: float) -> np.ndarray:
    """Quantise embeddings into a zero-padded matrix of integers stored as doubles."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.nan_to_num(np.floor(matrix * scale))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, falling back to Python ints where doubles could round."""
    n_dims = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :n_dims], vectors[:, :n_dims]
    l1_norms = np.abs(queries).sum(axis=1)
    max_norms = np.abs(vectors).max(axis=1, initial=0)
    products = queries @ vectors.T
    if l1_norms.max(initial=0) * max_norms.max(initial=0) < _MAX_EXACT_DOUBLE:
        return products.astype(np.int64)
    may_round = np.outer(l1_norms, max_norms) >= _MAX_EXACT_DOUBLE
    scores = np.where(may_round, 0, products).astype(np.int64)
    for row, column in np.argwhere(may_round):
        exact = sum(
            int(a) * int(b) for a, b in zip(queries[row], vectors[column], strict=True)
        )
        scores[row, column] = max(-_INT64_MAX, min(exact, _INT64_MAX))
    return scores


@dataclass(frozen=True)
class _Search:
    """Search state for a block of queries.

    Each query's kth score is in [``low``, ``high``], and ``above`` counts its scores over ``high``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    k: int
    scale: float
    exclude_own: bool
    low: np.ndarray
    high: np.ndarray
    above: np.ndarray

    @classmethod
    def of(
        cls,
        rows: pa.Table,
        k: int,
        scale: float,
        exclude_self: bool,
        max_component: float,
    ) -> "_Search":
        vectors = _quantise(rows["embedding"].combine_chunks(), scale)
        bounds = np.nan_to_num(1.01 * max_component * np.abs(vectors).sum(axis=1))
        high = np.array(
            [min(math.ceil(bound), _INT64_MAX) for bound in bounds], np.int64
        )
        return cls(
            rows["vec_id"].to_numpy(),
            vectors,
            k,
            scale,
            exclude_self,
            -high,
            high,
            0 * high,
        )

    @property
    def is_open(self) -> np.ndarray:
        return self.low < self.high

    @property
    def bin_width(self) -> np.ndarray:
        """Bin width per query, unsigned because a range's width may overflow int64."""
        return (self.high - self.low).view(np.uint64) // _BINS + 1

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a task's bin counts down to its local kth score; the global kth cannot be lower."""
        counts = np.zeros((len(self.ids), _BINS), np.int64)
        width = self.bin_width
        for query, _, scores in self._scores_from_low(batches):
            in_range = scores <= self.high[query]
            query, scores = query[in_range], scores[in_range]
            bins = (scores - self.low[query]).view(np.uint64) // width[query]
            np.add.at(counts.ravel(), query * _BINS + bins.view(np.int64), 1)
        n_higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (n_higher < self.k))
        yield pa.record_batch({"query": query, "bin": bins, "n": counts[query, bins]})

    def narrowed(self, top_bins: pa.Table) -> "_Search":
        """Narrow each range to the bin of the kth score, or of the lowest if fewer than k exist."""
        counts = np.zeros((len(self.ids), _BINS), np.int64)
        counts[top_bins["query"].to_numpy(), top_bins["bin"].to_numpy()] = top_bins[
            "n"
        ].to_numpy()
        n_higher = (
            self.above[:, None] + counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        )
        kth_bin = ((counts > 0) & (n_higher < self.k)).argmax(axis=1)
        low = self.low + (kth_bin.astype(np.uint64) * self.bin_width).view(np.int64)
        span = np.minimum(self.bin_width - 1, (self.high - low).view(np.uint64)).view(
            np.int64
        )
        above = n_higher[np.arange(len(kth_bin)), kth_bin]
        return replace(self, low=low, high=low + span * counts.any(axis=1), above=above)

    def winners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a task's matches at or above the kth score, at most k per query even with ties."""
        top_k = np.empty((3, 0), np.int64)
        for matches in self._scores_from_low(batches):
            query, vec_id, score = top_k = np.concatenate((top_k, matches), axis=1)
            order = np.lexsort((vec_id, -score, query))
            bounds = run_bounds(query[order])
            top_k = top_k[
                :, order[ranges(bounds[:-1], np.minimum(np.diff(bounds), self.k))]
            ]
        query, vec_id, score = top_k
        columns = {
            "query": query,
            "query_id": self.ids[query],
            "vec_id": vec_id,
            "score": score,
        }
        yield pa.record_batch(columns)

    def _scores_from_low(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the query indices, vector ids and scores of pairs scoring at least ``low``."""
        step = max(1, _SCORES_PER_BATCH // max(1, len(self.ids)))
        for batch in batches:
            for chunk in (
                batch[start : start + step] for start in range(0, len(batch), step)
            ):
                vec_ids = chunk["vec_id"].to_numpy()
                scores = _inner_products(
                    self.vectors, _quantise(chunk["embedding"], self.scale)
                )
                is_match = scores >= self.low[:, None]
                if self.exclude_own:
                    is_match &= self.ids[:, None] != vec_ids
                query, column = np.nonzero(is_match)
                yield query, vec_ids[column], scores[is_match]
