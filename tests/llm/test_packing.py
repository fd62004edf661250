import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postpulse.frames import create_literal_df
from postpulse.llm import bm25, filling, packing, queries, retrieval
from postpulse.llm.arrays import TextBlock
from postpulse.llm.bm25 import (
    FREQUENCY_BUCKETS,
    CorpusStatistics,
    ShardIndex,
    term_counts,
)
from postpulse.llm.packing import (
    DEFAULT_TOKENIZER,
    pack_documents,
    build_padded_sequences,
)
from postpulse.llm.retrieval import CorpusIndex
from postpulse.llm.tokens import BulkEncoder
from tests.helpers import read_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_text


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous(pieces, group_col, offset_col):
    """Assert that each group's pieces are contiguous from 0 and return its total length."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[group_col]].append(piece)
    for members in groups.values():
        starts = accumulate((piece.length for piece in members[:-1]), initial=0)
        assert [piece[offset_col] for piece in members] == list(starts)
    return {
        key: sum(piece.length for piece in members) for key, members in groups.items()
    }


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_bulk_encoding_matches_tokenizer(name):
    rng = random.Random(0)
    parts = [*"   \n\t 　\x85\x1c\x00a1é😀'<.", "'s", "ll", "the", "<|endoftext|>", "—"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)]
    ids, offsets = BulkEncoder(read_tokenizer_definition(name)).encode(
        TextBlock.of(pa.array(texts))
    )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


def test_bulk_encoding_matches_tokenizer_across_unicode_scripts():
    # A character is grouped with a following apostrophe unless it is a letter, number or space.
    characters = [chr(n) for n in range(0x34000) if not 0xD800 <= n < 0xE000]
    texts = [
        "'s\n\n".join(characters[n : n + 500]) for n in range(0, len(characters), 500)
    ]
    texts += ["ab" * 50_000, " " * 20_000]
    ids, offsets = BulkEncoder(read_tokenizer_definition()).encode(
        TextBlock.of(pa.array(texts))
    )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)


@pytest.mark.parametrize(("n_terms", "lengths"), [(90, (3, 25)), (700, (300, 600))])
def test_neighbours_are_ranked_by_bm25_score(n_terms, lengths):
    rng = random.Random(0)
    docs = [
        [f"w{rng.randrange(n_terms)}" for _ in range(rng.randint(*lengths))]
        for _ in range(60)
    ]
    texts = TextBlock.of(pa.array([" ".join(words) for words in docs]))
    n_words = sum(map(len, docs))
    doc_freq = Counter(word for doc in docs for word in set(doc))
    buckets = term_counts(texts)[1] % FREQUENCY_BUCKETS
    frequencies = np.bincount(buckets, minlength=FREQUENCY_BUCKETS)
    index = ShardIndex(texts, CorpusStatistics.of(frequencies, 60, n_words))

    def score(doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) * 60 / n_words)
        idf = {
            w: math.log1p((60.5 - doc_freq[w]) / (doc_freq[w] + 0.5)) for w in docs[0]
        }
        return sum(
            idf[w] * doc.count(w) * 2.2 / (doc.count(w) + length_norm) for w in idf
        )

    is_unused = np.arange(60) % 2 == 1
    expected = sorted(filter(None, map(score, docs[1::2])), reverse=True)
    assert [score(docs[i]) for i in index.neighbours(0, is_unused)] == pytest.approx(
        expected
    )


def test_edge_case_tokens_are_packed_exactly_once(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(rng, rng.randrange(200))) for i in range(60)
    ] + make_edge_case_rows()
    packed_df = pack_documents(
        make_corpus(spark, rows), sequence_length=128, shard_bytes=50_000
    ).cache()
    pieces = packed_df.collect()
    tokenized = [
        (row[0], [*ids, 1])
        for row, ids in zip(rows, reference_token_ids(t for _, t in rows))
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    ) == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized
        for entry in enumerate(ids)
    )

    seq_lengths = assert_contiguous(pieces, "sequence_id", "offset")
    partial_seq_shards = [seq_id >> 32 for seq_id, n in seq_lengths.items() if n != 128]
    assert (
        max(seq_lengths.values()) == 128
        and len(partial_seq_shards) == len(set(partial_seq_shards)) > 1
    )
    for sequence in build_padded_sequences(packed_df, 128, pad_id=7).collect():
        ids, n = np.frombuffer(sequence.ids, "<u4"), seq_lengths[sequence.sequence_id]
        assert sum(sequence.lengths) == n and ids[n:].tolist() == [7] * (128 - n)


def test_sequences_rarely_mix_topics(spark):
    rng = random.Random(0)
    topic_words = [[f"s{topic}w{n}" for n in range(20)] for topic in range(5)]
    rows = [
        (i, " ".join(["the", *rng.sample(topic_words[i % 5], 8)])) for i in range(300)
    ]
    topics_by_seq = defaultdict(set)
    for piece in pack_documents(
        make_corpus(spark, rows), sequence_length=128
    ).collect():
        topics_by_seq[piece.sequence_id].add(piece.doc_id % 5)
    assert (
        len(topics_by_seq) > 60
        and sum(len(topics) > 1 for topics in topics_by_seq.values()) <= 6
    )


@pytest.mark.parametrize("shallow", [False, True])
def test_packing_selects_best_unused_neighbour_across_shards(
    spark, monkeypatch, shallow
):
    if shallow:
        overrides = {"_SEEDS_AT_ONCE": 24, "_LEAST_DEPTH": 4, "_LEAST_HITS": 96}
        for name, value in (overrides | {"_SEQUENCES_PER_CHAIN": 1}).items():
            monkeypatch.setattr(filling, name, value)
    rng = random.Random(0)
    docs = [[f"w{rng.randrange(300)}" for _ in range(20 + i)] for i in range(80)]
    rows = [(i, " ".join(words).ljust(600 + i, ".")) for i, words in enumerate(docs)]
    plans = []
    original_places = filling.SequencePacker.places

    def spy_places(packer, *args):
        placements = original_places(packer, *args)
        plans.append(placements[np.argsort(packer._weights)])
        return placements

    monkeypatch.setattr(filling.SequencePacker, "places", spy_places)
    pieces = pack_documents(
        make_corpus(spark, rows), sequence_length=512, shard_bytes=7500
    ).collect()
    ids = [[*ids, 1] for ids in reference_token_ids(text for _, text in rows)]
    assert assert_contiguous(pieces, "doc_id", "start") == dict(
        enumerate(map(len, ids))
    )
    assert all(
        p.ids == np.uint32(ids[p.doc_id][p.start :][: p.length]).tobytes()
        for p in pieces
    )
    seq_lengths = assert_contiguous(pieces, "sequence_id", "offset")
    assert all(
        n == 512 or seq_id + 1 not in seq_lengths for seq_id, n in seq_lengths.items()
    )

    counts = np.array([[doc.count(f"w{n}") for n in range(300)] for doc in docs])
    doc_freq = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log1p((80.5 - doc_freq) / (doc_freq + 0.5))
    weights = (
        idf * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    scores = (counts > 0) @ weights.T
    chains, steps = np.divmod(plans[0], 1 << 32)
    offsets = {piece.doc_id: piece.offset for piece in pieces if piece.start == 0}
    full_seq_tokens = np.bincount(chains, list(map(len, ids))) // 512 * 512
    seeds, packed_tokens = {}, Counter()
    for doc in np.argsort(steps):
        chain = chains[doc]
        offset = packed_tokens[chains[doc]] % 512
        if chain in seeds:
            assert scores[seeds[chain], doc] == pytest.approx(
                scores[seeds[chain]].max()
            )
        assert offsets[doc] == offset or packed_tokens[chain] >= full_seq_tokens[chain]
        if offset == 0 or offset + len(ids[doc]) > 512:
            seeds[chain] = doc
        packed_tokens[chain] += len(ids[doc])
        scores[:, doc] = 0


def test_seed_retrieves_unused_duplicate_from_any_shard(spark):
    rows = [(i, f"a{i // 2} b{i // 2} c{i // 2}") for i in range(400)]
    rows = [(i, f"{text} {' '.join(f'w{n}' for n in range(40))}") for i, text in rows]
    packed_df = pack_documents(
        make_corpus(spark, rows), sequence_length=1 << 14, shard_bytes=10_000
    )
    text_ids_by_seq = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        text_ids_by_seq[piece.sequence_id].append(piece.doc_id // 2)
    use_counts = Counter(text_ids[0] for text_ids in text_ids_by_seq.values())
    pairs = []
    for _, (seed, *neighbours) in sorted(text_ids_by_seq.items()):
        if use_counts[seed] == 1:
            pairs.append((seed, neighbours[0]))
        use_counts.update(neighbours)
    assert (
        len(text_ids_by_seq) >= 8
        and pairs
        and all(seed == top_hit for seed, top_hit in pairs)
    )


@pytest.mark.parametrize("language_of", [lambda i: i % 3, lambda i: i // 200])
def test_merged_shard_hits_are_prefix_of_global_ranking(spark, language_of):
    rng = np.random.default_rng(0)
    docs = [
        [0, *(300 * language_of(i) + rng.zipf(1.3, 20 + i % 150) % 300)]
        for i in range(600)
    ]
    texts = TextBlock.of(pa.array([" ".join(f"w{n}" for n in doc) for doc in docs]))
    frequencies = np.bincount(
        term_counts(texts)[1] % FREQUENCY_BUCKETS, None, FREQUENCY_BUCKETS
    )
    statistics = CorpusStatistics.of(frequencies, 600, sum(map(len, docs)))
    indexes = [
        ShardIndex(texts.part(n, n + 100), statistics) for n in range(0, 600, 100)
    ]
    rows = [(shard, index.to_bytes()) for shard, index in enumerate(indexes)]
    shards_df = create_literal_df(spark, rows, "shard bigint, index binary")
    is_unused = np.arange(600) % 2 == 1
    depths = {seed: 301 if seed % 100 == 0 else 60 for seed in range(0, 600, 2)}
    results = CorpusIndex(shards_df, np.arange(0, 601, 100)).search(depths, is_unused)

    counts = np.array([np.bincount(doc, minlength=900) for doc in docs])
    doc_freq = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log1p((600.5 - doc_freq) / (doc_freq + 0.5))
    weights = (
        idf * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    scores = (counts > 0) @ weights.T
    assert results.keys() == depths.keys()
    for seed, (hits, is_exhaustive) in results.items():
        ranked_scores = np.sort(scores[seed, is_unused])[::-1]
        assert scores[seed, hits] == pytest.approx(ranked_scores[: len(hits)])
        assert (
            is_unused[hits].all() and 10 < len(set(hits)) == len(hits) <= depths[seed]
        )
        assert is_exhaustive == (len(hits) == 300) == (depths[seed] == 301)


def test_short_query_of_common_terms_does_not_merge_language_groups():
    rng = np.random.default_rng(0)
    seeds = [np.append(0, 1 + 100 * (i % 3) + rng.permutation(40)) for i in range(300)]
    groups = list(retrieval._group_similar_queries([*seeds, np.array([0])]))
    assert sorted(np.concatenate(groups)) == list(range(301))
    assert sorted(group[group < 300].tolist() for group in groups) == [
        list(range(language, 300, 3)) for language in range(3)
    ]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["", "a"], []),
        (["a", "b"], []),
        (["a b", "a c", "b"], [2, 1]),
        (["a"] * 3, [1, 2]),
    ],
)
def test_neighbours_for_terms_with_few_or_no_postings(texts, expected):
    statistics = CorpusStatistics.of(np.ones(FREQUENCY_BUCKETS), 3, 5)
    index = ShardIndex(TextBlock.of(pa.array(texts)), statistics)
    assert list(index.neighbours(0, np.arange(len(texts)) > 0)) == expected


def test_later_searches_read_fewer_shards_and_stay_exact(spark, monkeypatch):
    for name, value in {
        "_SEEDS_AT_ONCE": 60,
        "_LEAST_DEPTH": 30,
        "_LEAST_HITS": 1800,
    }.items():
        monkeypatch.setattr(filling, name, value)
    rng = np.random.default_rng(0)
    docs = [rng.zipf(1.2, i % 50 * 8) % 500 for i in range(300)]
    rows = [
        (i, " ".join(f"w{n}" for n in doc).ljust(2000 + i, "."))
        for i, doc in enumerate(docs)
    ]
    counts = np.array([np.bincount(doc, minlength=500) for doc in docs])
    doc_freq = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log1p((300.5 - doc_freq) / (doc_freq + 0.5))
    weights = (
        idf * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    scores = (counts > 0) @ weights.T
    index_sizes = []
    original_places = filling.SequencePacker.places
    original_search = CorpusIndex.search

    def spy_search(index, *args):
        shards = [ShardIndex.from_bytes(row["index"]) for row in index.shards.collect()]
        index_sizes.append((len(shards), sum(shard.n_terms.sum() for shard in shards)))
        return original_search(index, *args)

    def checked_places(packer, n_chains, search):
        doc_ids = packer._weights - packer._weights.min()

        def checked_search(depths, is_unused):
            results = search(depths, is_unused)
            assert results.keys() == depths.keys()
            for seed, (hits, is_exhaustive) in results.items():
                seed_scores = scores[doc_ids[seed], doc_ids] * is_unused
                assert seed_scores[hits] == pytest.approx(
                    np.sort(seed_scores)[::-1][: len(hits)]
                )
                assert seed_scores[hits].all() and len(set(hits)) == len(hits)
                assert not is_exhaustive or len(hits) == np.count_nonzero(seed_scores)
            return results

        return original_places(packer, n_chains, checked_search)

    monkeypatch.setattr(CorpusIndex, "search", spy_search)
    monkeypatch.setattr(filling.SequencePacker, "places", checked_places)
    pieces = pack_documents(
        make_corpus(spark, rows), sequence_length=256, shard_bytes=42_000
    ).collect()
    sizes = [len(ids) + 1 for ids in reference_token_ids(text for _, text in rows)]
    assert assert_contiguous(pieces, "doc_id", "start") == dict(enumerate(sizes))
    n_shards, n_postings = zip(*index_sizes, strict=True)
    assert (
        n_shards[0] == 16 and n_shards[-1] < 12 and n_postings[-1] < 0.6 * n_postings[0]
    )


def reference_bm25_scores(docs, n_terms):
    """Return BM25 scores by seed (row) and document (column), given documents as term IDs."""
    counts = np.array([np.bincount(doc, minlength=n_terms) for doc in docs])
    doc_freq = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log1p((len(docs) + 0.5 - doc_freq) / (doc_freq + 0.5))
    weights = (
        idf * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    return (counts > 0) @ weights.T


def test_most_full_searches_scan_index_once_and_stay_exact(spark, monkeypatch):
    for name, value in {"_SEEDS_AT_ONCE": 60, "_TERMS_AT_ONCE": 500}.items():
        monkeypatch.setattr(filling, name, value)
    rng = np.random.default_rng(0)
    docs = [rng.zipf(1.2, 80) % 500 for _ in range(120)]
    rows = [
        (i, " ".join(f"w{n}" for n in doc).ljust(500 + i, "."))
        for i, doc in enumerate(docs)
    ]
    scores = reference_bm25_scores(docs, 500)
    scan_counts = []
    original_places = filling.SequencePacker.places
    original_scan = retrieval._scan

    def spy_scan(*args):
        scan_counts[-1] += 1
        return original_scan(*args)

    def checked_places(packer, n_chains, search):
        doc_ids = packer._weights - packer._weights.min()

        def checked_search(depths, is_unused):
            scan_counts.append(0)
            results = search(depths, is_unused)
            assert results.keys() == depths.keys()
            for seed, (hits, _) in results.items():
                seed_scores = scores[doc_ids[seed], doc_ids] * is_unused
                assert len(hits) and seed_scores[hits] == pytest.approx(
                    np.sort(seed_scores)[::-1][: len(hits)]
                )
            return results

        return original_places(packer, n_chains, checked_search)

    monkeypatch.setattr(retrieval, "_scan", spy_scan)
    monkeypatch.setattr(filling.SequencePacker, "places", checked_places)
    pieces = pack_documents(
        make_corpus(spark, rows), sequence_length=32, shard_bytes=30_000
    ).collect()
    sizes = [len(ids) + 1 for ids in reference_token_ids(text for _, text in rows)]
    assert assert_contiguous(pieces, "doc_id", "start") == dict(enumerate(sizes))
    assert scan_counts.count(1) > len(scan_counts) / 2


def test_search_stops_once_all_documents_are_placed():
    sizes = np.full(4, 3000)
    weights = np.array([1, 1, 1, 100])
    n_unused = []

    def fake_search(depths, is_unused):
        n_unused.append(is_unused.sum())
        return {seed: (np.flatnonzero(is_unused), False) for seed in depths}

    placements = filling.SequencePacker(
        sizes, weights, np.full(4, 1 << 20), 2048
    ).places(2, fake_search)
    assert sorted(placements & 0xFFFFFFFF) == list(range(4)) and n_unused == [2]


@pytest.mark.parametrize("cells", [5000, 1 << 21])
def test_single_shard_scan_handles_all_query_groups_and_depths(monkeypatch, cells):
    monkeypatch.setattr(bm25, "_CELLS_AT_ONCE", cells)
    rng = np.random.default_rng(0)
    # These terms have no frequency bucket collisions, so each has its own IDF.
    docs = [
        [0, *(300 * (i // 150) + rng.zipf(1.2, 5 + i % 150 * 4) % 600)]
        for i in range(450)
    ]
    docs += [[1, 301, 601]] * 60
    texts = TextBlock.of(pa.array([" ".join(f"w{n}" for n in doc) for doc in docs]))
    frequencies = np.bincount(
        term_counts(texts)[1] % FREQUENCY_BUCKETS, None, FREQUENCY_BUCKETS
    )
    index = ShardIndex(
        texts, CorpusStatistics.of(frequencies, 510, sum(map(len, docs)))
    )
    depths = rng.choice([1, 5, 30, 600], 450, p=[0.4, 0.4, 0.19, 0.01])
    is_unused = np.arange(510) % 3 > 0
    query_batch = bm25.Queries.of(index.terms_of(np.arange(450)), depths, [150] * 3)
    results = index.search(query_batch, is_unused, first_number=1000)
    scores = reference_bm25_scores(docs, 1200)[:450] * is_unused
    for hits, depth, seed_scores in zip(results, depths, scores, strict=True):
        hits = bm25.decode_text_indices(hits.values.to_numpy()) - 1000
        assert seed_scores[hits] == pytest.approx(
            np.sort(seed_scores[seed_scores > 0])[::-1][:depth]
        )
        duplicates = hits[hits >= 450].tolist()
        assert duplicates == [n for n in range(450, 510) if n % 3][: len(duplicates)]


def test_merged_filtered_indexes_match_full_index_ranking():
    rng = random.Random(0)
    texts = TextBlock.of(
        pa.array([generate_text(rng, i % 90) + " ka" * i for i in range(500)])
    )
    _, terms, counts = term_counts(texts)
    frequencies = np.bincount(terms % FREQUENCY_BUCKETS, None, FREQUENCY_BUCKETS)
    statistics = CorpusStatistics.of(frequencies, 500, counts.sum())
    full_index = ShardIndex(texts, statistics)
    keep_mask = np.arange(500) % 3 > 0
    retained_ids = np.flatnonzero(keep_mask)
    # Text indices fit in one byte in both halves; only the second needs two bytes for term counts.
    halves = [ShardIndex(texts.part(n, n + 250), statistics) for n in (0, 250)]
    filtered = [
        half.only(mask)
        for half, mask in zip(halves, np.split(keep_mask, 2), strict=True)
    ]
    merged_index = ShardIndex.from_bytes(ShardIndex.joined(filtered).to_bytes())
    assert merged_index.n_terms.tolist() == full_index.n_terms[retained_ids].tolist()
    for seed in range(0, len(retained_ids), 37):
        hits = retained_ids[
            list(merged_index.neighbours(seed, np.ones(len(retained_ids), bool)))
        ]
        assert hits.tolist() == list(
            full_index.neighbours(retained_ids[seed], keep_mask)
        )


@pytest.mark.parametrize(("end_id", "stored_bytes"), [(1, 2), (1 << 16, 4)])
def test_token_ids_are_stored_in_narrowest_dtype(
    spark, monkeypatch, end_id, stored_bytes
):
    tables, original_store = [], packing.store
    monkeypatch.setattr(
        packing,
        "store",
        lambda *args: tables.append(original_store(*args)) or tables[-1],
    )
    text = generate_text(random.Random(0), 100)
    ids = [*reference_token_ids([text])[0], end_id]
    (piece,) = pack_documents(make_corpus(spark, [(0, text)]), end_id=end_id).collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == ids
    assert len(tables[0].first().ids) == stored_bytes * len(ids)


def test_long_seeds_are_batched_within_term_limit():
    sizes = np.full(4000, 20_000)
    n_terms = np.full(4000, 5000)
    n_terms[7] = 3_000_000
    seed_batches = []

    def fake_search(depths, is_unused):
        seed_batches.append(list(depths))
        return {
            seed: (np.flatnonzero(is_unused)[:depth], False)
            for seed, depth in depths.items()
        }

    placements = filling.SequencePacker(sizes, sizes, n_terms, 2048).places(
        1000, fake_search
    )
    assert sorted(placements & 0xFFFFFFFF) == list(range(4000))
    assert all(
        n_terms[batch].sum() <= 1 << 21 or batch == [7] for batch in seed_batches
    )
    assert [7] in seed_batches and len(seed_batches) <= 12
    assert filling.chains_per_shard(sizes, n_terms, 2048, n_shards=1) > 1


def test_full_search_depth_stays_low_when_few_hits_are_consumed():
    sizes, requests = np.full(6000, 3000), []

    def fake_search(depths, is_unused):
        requests.append(depths)
        unused = np.flatnonzero(is_unused)
        return {
            seed: (np.random.default_rng(seed).permutation(unused)[:depth], False)
            for seed, depth in depths.items()
        }

    placements = filling.SequencePacker(sizes, sizes, sizes, 2048).places(
        1000, fake_search
    )
    assert sorted(placements & 0xFFFFFFFF) == list(range(6000))
    assert len(requests) <= 10 and all(
        set(depths.values()) == {64} for depths in requests[:5]
    )


def test_duplicate_rows_do_not_skew_shards(spark):
    pieces = pack_documents(
        make_corpus(spark, [(None, None)] * 900), shard_bytes=64 * 150
    ).collect()
    sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert sizes.total() == 900 and max(sizes.values()) < 200


def test_packed_piece_checksums_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    ids = {
        i: np.array([*ids, 1], "<u4")
        for i, ids in zip(texts, reference_token_ids(texts.values()))
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert assert_contiguous(pieces, "doc_id", "start") == {i: len(ids[i]) for i in ids}
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
    seq_lengths = assert_contiguous(pieces, "sequence_id", "offset")
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.99 * 2048 * len(seq_lengths)
