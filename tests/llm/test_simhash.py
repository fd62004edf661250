import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from postpulse.frames import create_literal_df
from postpulse.llm import queries
from postpulse.llm.covering import link_fingerprints, replicate_to_anchors
from postpulse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import (
    make_corpus,
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def components(nodes, edges):
    component = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            component |= dict.fromkeys(merged := component[a] | component[b], merged)
    return component


def reference_components(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return components(fingerprints, edges)


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component = reference_components([value for _, value in fingerprints])
    ids = defaultdict(set)
    for doc_id, value in fingerprints:
        ids[component[value]] |= {doc_id} - {None}
    return [
        (doc_id, value, min(ids[component[value]], default=None))
        for doc_id, value in fingerprints
    ]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_replicates_to_every_anchor_within_covering_radius_plus_threshold(spark):
    fingerprint = 0x9E3779B9
    rows = replicate_to_anchors(
        create_literal_df(spark, [(fingerprint,)], "fingerprint bigint"), 4
    ).collect()

    def is_anchor(value):
        return all(
            sum(value >> i & i >> n & 1 for i in range(32)) % 2 == 0 for n in range(5)
        )

    flips = [bits for n in range(4) for bits in combinations(range(32), n)]
    hamming_ball = [fingerprint ^ sum(1 << i for i in bits) for bits in flips]
    assert sorted(r.anchor for r in rows if r.anchor < 2**32) == sorted(
        filter(is_anchor, hamming_ball)
    )
    assert sum(row.is_home for row in rows) == 2


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(4, 1024), (4, 8), (3, 1024), (5, 1024)]
)
def test_connected_components_match_brute_force(spark, distance, tile_side):
    rng = random.Random(distance)

    def flip_bits(value, n, width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(width), n))

    centres = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = {
        *centres,
        *(flip_bits(c, distance + rng.randint(-1, 1)) for c in centres),
    }
    fingerprints |= {flip_bits(centres[0], rng.randint(1, 7), 32) for _ in range(200)}
    fingerprints = sorted(map(to_signed_int64, fingerprints))
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = link_fingerprints(fingerprints_df, distance, tile_side).collect()
    assert components(fingerprints, edges) == reference_components(
        fingerprints, distance
    )


@pytest.fixture(scope="module")
def edited_rows():
    """Return successive single-word edits of one text, plus edge-case rows."""
    rng = random.Random(0)
    words, rows = generate_text(rng, 600).split(), []
    for doc_id in range(40, 0, -1):
        words[rng.randrange(600)] = "EDITED"
        rows.append((doc_id, " ".join(words)))
    return [
        *rows,
        (50, "Two Words"),
        (51, "two\nwords "),
        (52, "É"),
        (53, "é"),
        *make_edge_case_rows(),
    ]


def test_near_duplicates_are_grouped_transitively(spark, edited_rows):
    expected = [
        (a, to_signed_int64(value), b) for a, value, b in expected_groups(edited_rows)
    ]
    assert_same_rows(
        find_near_duplicate_groups(make_corpus(spark, edited_rows)), expected
    )


def test_deduplication_keeps_one_row_per_group(spark, edited_rows):
    deduped_rows = drop_near_duplicates(make_corpus(spark, edited_rows)).collect()
    fingerprints = [reference_fingerprint(text) for _, text in edited_rows]
    assert len(deduped_rows) == len(
        set(reference_components(fingerprints).values())
    ) and preserves_other_columns(deduped_rows)
    assert {row.doc_id for row in deduped_rows} == {
        min_id for _, _, min_id in expected_groups(edited_rows)
    }


def test_near_duplicate_groups_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [(a, f"{value:016x}", b) for a, value, b in expected_groups(rows)]
    assert_same_rows(queries.near_copies(spark, sample_dir), expected)
