"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postpulse.frames import create_literal_df

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "text_id",
    "text_hash",
    "bytes",
    "count",
    "spans",
    "cut",
    "size",
    "at",
    "a.b",
]

_SYLLABLES = "ka lo mi ren tu sa vé dor pi nu ße cho fa gri öl ben".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, n_words, 9)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows(
    long_text_words: int = 45_000,
) -> list[tuple[int | None, str | None]]:
    """Generate rows with nulls, blank and very long texts, duplicate IDs and exact duplicates."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 60)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r"),
        (9003, "😀 one\x00two "),
        (9004, generate_text(rng, long_text_words)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9005, generate_text(rng, 50)),
        (None, generate_text(rng, 40)),
        (None, None),
        (-(2**63), generate_text(rng, 5)),
    ]


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    docs = create_literal_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_other_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
