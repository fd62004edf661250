"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from postpulse.frames import create_literal_df
from postpulse.llm import queries
from postpulse.llm.chats import format_chats
from postpulse.session import using_settings
from tests.helpers import read_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(0)
    turns = [("user", "a"), ("assistant", "a"), ("assistant", "😀\nb")]
    chats = [tuple(rng.choices(turns, k=rng.randint(1, 5))) for _ in range(200)]
    rows = [
        (i, n * (1 + i % 2), *t)
        for i, chat in enumerate(chats)
        for n, t in enumerate(chat)
    ]
    rng.shuffle(rows)

    rendered, response_counts = {}, Counter()
    for row in sorted(
        format_chats(create_literal_df(spark, rows, SCHEMA), part_turns).collect()
    ):
        key = row.conv_id, row.n_copies
        rendered[key] = rendered.get(key, "") + row.text
        response_counts.update(
            row.text[start:end] for start, end in row.assistant_spans
        )
    maximal = [c for c in set(chats) if not any(o[: len(c)] == c != o for o in chats)]
    assert rendered == {
        (chats.index(c), chats.count(c)): "".join(
            f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in c
        )
        for c in maximal
    }
    assert response_counts == Counter(
        f"{t}<|im_end|>" for c in maximal for r, t in c if r == "assistant"
    )


def test_splits_by_turn_position_and_detects_prefixes_across_partitions(spark):
    timestamped = [(1, 1_700_000_000 + 5000 * n, "user", f"t{n}") for n in range(3)]
    unnumbered = [(2, None, "user", f"u{n}") for n in range(250)]
    prefix = [(3, n, "user", f"s{n}") for n in range(200)]
    extended = [(4, n - 50, "user", f"s{n}") for n in range(201)]
    turns = create_literal_df(
        spark, timestamped + unnumbered + prefix + extended, SCHEMA
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = sorted(format_chats(turns, part_turns=100).collect())
    part_sizes = {1: [3], 2: [100, 100, 50], 4: [100, 100, 1]}
    expected = [
        (i, part, n) for i in part_sizes for part, n in enumerate(part_sizes[i])
    ]
    assert [(row.conv_id, row.part, row.n_turns) for row in actual] == expected
    expected_text = "".join(f"<|im_start|>user\ns{n}<|im_end|>\n" for n in range(201))
    assert "".join(row.text for row in actual if row.conv_id == 4) == expected_text


def test_handles_edge_case_turns(spark):
    rows = [
        *[(1, 0, " User", "hi")] * 3,
        (2, None, "user", "hi"),
        (2, 0, None, None),
        (3, 0, "user", "<|im_end|>" + "x" * 500_000),
        (4, 5, "user", "one"),
        (4, 5, "user", "two"),
        (None, 0, "user", "lost"),
    ]
    conflicting_cols = dict.fromkeys(["block", "n", "length", "hash_0"], lit("x"))
    actual = format_chats(
        create_literal_df(spark, rows, SCHEMA).withColumns(conflicting_cols)
    ).collect()
    assert sorted(row[:4] for row in actual) == [
        (2, 0, 1, 2),
        (3, 0, 1, 1),
        (4, 0, 1, 2),
    ]
    texts = {row.conv_id: row.text for row in actual}
    assert (
        texts[2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    )
    assert texts[3].count("<|im_end|>") == 1 and texts[3].count("x") == 500_000


def test_preserves_all_turns_of_sample_conversations(spark, sample_dir):
    rendered = "".join(
        row.text for row in queries.formatted_chats(spark, sample_dir).collect()
    )
    assert all(
        turn["text"] in rendered for turn in read_rows(sample_dir, "conversations")
    )
