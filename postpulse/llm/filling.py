"""The order in which documents enter training sequences.

The document that overflows a sequence seeds the next, so sequences form *chains*. Many chains grow
side by side, which lets one search serve a block of seeds. A chain whose hits have all been taken
waits for a deeper search, so a neighbour is always the best that is unused in the whole corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

SearchFn = Callable[[dict[int, int], np.ndarray], dict[int, tuple[np.ndarray, bool]]]

# The size of one search. What does not fit is left to the next.
_SEEDS_AT_ONCE = 1 << 13
_TERMS_AT_ONCE = 1 << 21
_HITS_PER_BATCH = 1 << 22
# A search costs a job however little it asks for, so it asks for more hits than it surely needs.
_LEAST_DEPTH = 64
_LEAST_HITS = 3 << 20
_SEQUENCES_PER_CHAIN = 8


def chains_per_shard(
    sizes: np.ndarray, n_terms: np.ndarray, sequence_length: int, n_shards: int
) -> int:
    """One if a single search can serve all documents, or else as many as fill a search."""
    if len(sizes) <= _SEEDS_AT_ONCE and n_terms.sum() <= _TERMS_AT_ONCE:
        return 1
    n_chains = int(sizes.sum()) // (sequence_length * _SEQUENCES_PER_CHAIN)
    return max(1, min(n_chains, _SEEDS_AT_ONCE) // n_shards)


@dataclass
class _SequenceChain:
    number: int
    room: int
    seed: int | None = None
    filled: int = 0
    hits_read: int = 0


class SequencePacker:
    """Deals documents of ``sizes`` tokens to chains, which get equal shares of the ``weights``.

    During a search, ``upcoming`` has the seeds of the next one if enough chains wait to fill it.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        weights: np.ndarray,
        n_terms: np.ndarray,
        sequence_length: int,
    ):
        self._sizes = sizes
        self._weights = weights
        self._n_terms = n_terms
        self._sequence_length = sequence_length
        self._is_unused = np.ones(len(sizes), bool)
        self._unused = (doc for doc in range(len(sizes)) if self._is_unused[doc])
        self._places = np.empty(len(sizes), np.int64)
        self._n_taken = self._n_fresh = 0
        self._waiting_seeds: list[int] = []
        self._hits: dict[int, tuple[Iterator[tuple[int, int]], bool]] = {}
        self.upcoming: set[int] = set()

    def places(self, n_chains: int, search: SearchFn) -> np.ndarray:
        """A number for each document: its chain in the upper half, and its turn in the lower."""
        share = -(-int(self._weights.sum()) // n_chains)
        waiting = [_SequenceChain(number, share) for number in range(n_chains)]
        while waiting := [chain for chain in waiting if not self._grow(chain)]:
            n_unused = len(self._sizes) - self._n_taken
            if not n_unused:
                break
            self._hits, self._waiting_seeds = {}, [chain.seed for chain in waiting]
            # Chains that lag go first, so that all end together and no search is nearly empty.
            waiting.sort(
                key=lambda chain: (chain.seed not in self.upcoming, -chain.room)
            )
            depths = self._next_search(waiting)
            self._announce(
                [chain.seed for chain in waiting if chain.seed not in depths]
            )
            self._hits = {
                seed: (self._unused_among(docs), are_all or len(docs) == n_unused)
                for seed, (docs, are_all) in search(depths, self._is_unused).items()
            }
            self._n_fresh = 0
        return self._places

    def is_needed(self) -> np.ndarray:
        """Which documents a search can still find or start from."""
        is_needed = self._is_unused & (self._n_terms > 0)
        is_needed[self._waiting_seeds] = True
        return is_needed

    def _unused_among(self, docs: np.ndarray) -> Iterator[tuple[int, int]]:
        """The ranks and numbers of the hits still unused when reading begins, and of the last."""
        is_wanted = self._is_unused[docs]
        is_wanted[-1:] = True
        ranks = np.flatnonzero(is_wanted).astype(np.min_scalar_type(len(docs)))
        del is_wanted
        for rank in map(int, ranks):
            yield rank + 1, docs[rank]

    def _grow(self, chain: _SequenceChain) -> bool:
        """Add documents as far as the hits reach, and tell whether the chain is complete.

        A seed that has run out of neighbours gives way to the first unused document.
        """
        while chain.room > 0 and self._n_taken < len(self._sizes):
            neighbour = None
            if chain.seed is not None and self._n_terms[chain.seed]:
                hits, are_all = self._hits.get(chain.seed, ((), False))
                for rank, doc in hits:
                    chain.hits_read = rank
                    if self._is_unused[doc]:
                        neighbour = int(doc)
                        break
                if neighbour is None and not are_all:
                    return False
            doc = next(self._unused) if neighbour is None else neighbour
            self._n_fresh += neighbour is None and chain.seed is not None
            self._places[doc] = chain.number << 32 | self._n_taken
            self._is_unused[doc] = False
            self._n_taken += 1
            chain.room -= int(self._weights[doc])
            filled = chain.filled + int(self._sizes[doc])
            if neighbour is None or chain.filled == 0 or filled > self._sequence_length:
                chain.seed = doc
            chain.filled = filled % self._sequence_length
        return True

    def _n_fitting(self, seeds: np.ndarray | list[int]) -> int:
        n_terms = self._n_terms[seeds[:_SEEDS_AT_ONCE]]
        return max(1, np.count_nonzero(np.cumsum(n_terms) <= _TERMS_AT_ONCE))

    def _announce(self, seeds: list[int]) -> None:
        n_fitting = self._n_fitting(seeds)
        self.upcoming = set(seeds[:n_fitting]) if n_fitting < len(seeds) else set()

    def _next_search(self, waiting: list[_SequenceChain]) -> dict[int, int]:
        """The hits wanted for each waiting seed, and for documents that may soon be seeds."""
        unused = np.flatnonzero(self._is_unused & (self._n_terms > 0))
        ahead = unused if len(unused) <= _SEEDS_AT_ONCE else unused[: 4 * self._n_fresh]
        wanted = [(chain.seed, 2 * chain.hits_read) for chain in waiting]
        wanted += [(doc, 0) for doc in ahead[:_SEEDS_AT_ONCE].tolist()]
        seeds, depths = np.array(wanted[:_SEEDS_AT_ONCE]).T
        n_fitting = len(self.upcoming) or self._n_fitting(seeds)
        seeds = seeds[:n_fitting]
        depths = depths[:n_fitting]
        least = max(_LEAST_DEPTH, _LEAST_HITS // len(seeds))
        if n_fitting < len(waiting):
            # More searches follow anyway, so a few repeats cost less than hits that nobody reads.
            usual = np.quantile([chain.hits_read for chain in waiting], 0.95)
            least = min(least, max(_LEAST_DEPTH, int(4 * usual)))
        depths = np.minimum(
            np.maximum(depths, least), min(len(unused) + 1, _HITS_PER_BATCH)
        )
        fits = np.cumsum(depths) <= _HITS_PER_BATCH
        return dict(zip(seeds[fits].tolist(), depths[fits].tolist(), strict=True))
