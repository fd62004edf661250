import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import queries
from postpulse.llm.suffix_array import common_prefix_lengths, suffix_array
from postpulse.llm.suffix_dedup import remove_repeated_passages
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import (
    make_corpus,
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
)


def reference_suffix_dedup(rows, length):
    """Yield each row's document ID, removed byte spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, masked in zip(text, mask, strict=True) if not masked
        )
        yield doc_id, [match.span() for match in re.finditer(b"x+", mask)], kept_bytes


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 255]), min_size=1),
    st.sampled_from([8, 9, 500]),
)
def test_two_stage_sort_orders_all_suffixes(values, depth):
    text = bytes(values)
    data = np.array(values, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[i : i + depth].ljust(depth, b"\0") for i in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    for a, b, lcp in zip(
        prefixes, prefixes[1:], common_prefix_lengths(data, order, depth)
    ):
        assert a[:lcp] == b[:lcp] and (lcp == depth or a[lcp] != b[lcp])


@pytest.mark.parametrize("max_anchor_bytes", [1 << 18, 300], ids=["plain", "crowded"])
def test_removes_exactly_the_repeated_windows(spark, max_anchor_bytes):
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    half_window = "x" + "abcdefghi" * 11
    intra_doc_repeat = generate_text(rng, 40)
    digits = "".join(rng.choices("0123456789", k=399))
    texts = [
        *(
            generate_text(rng, n) + passage + generate_text(rng, 30 - n)
            for n in range(30)
        ),
        *[
            f"<{digits[:200]}>",
            f"[{digits[:200]}]",
            f"<{digits[200:]}>",
            f"[{digits[200:]}]",
        ],
        *[half_window] * 6,
        intra_doc_repeat + generate_text(rng, 5) + intra_doc_repeat,
        *["a" * 200, "b" * 201, "xy" * 101, "z" * 70_000],
        *[f"é{'7 ' * 60}{'8' * 99}é", f"©{'7 ' * 60}{'8' * 99}è"],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = remove_repeated_passages(
        make_corpus(spark, rows), max_anchor_bytes=max_anchor_bytes
    )
    results = result_df.collect()

    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in results
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_suffix_dedup(rows, 200), key=repr
    )
    assert preserves_other_columns(results)
    cleaned = {row.doc_id: row.text for row in results}
    assert (cleaned[30], cleaned[len(texts) - 1], cleaned[9000]) == ("<>", "", None)


def test_short_windows_over_binary_alphabet(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(400)))) for i in range(200)]
    results = remove_repeated_passages(
        make_corpus(spark, rows), 20, max_anchor_bytes=2000
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in results
    ]
    assert sorted(actual) == list(reference_suffix_dedup(rows, 20))


def test_deduplicated_text_digests_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            len(kept_bytes) + n,
            n,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_suffix_dedup(rows, 200)
        for n in [sum(end - start for start, end in spans)]
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
