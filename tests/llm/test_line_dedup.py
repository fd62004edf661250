import random
import re

from pyspark.sql.functions import col, when

from postpulse.llm.line_dedup import normalise, deduplicate_text_units
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import (
    make_corpus,
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
)

BOILERPLATE_LINE = "Subscribe to the fine newsletter of this site"


def test_line_dedup_matches_sequential_reference_on_sample_documents(spark, sample_dir):
    seen, expected = set(), []
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        retained_lines = []
        for line in re.findall(r"[^\r\n]*(?:\r\n?|\n|\Z)", row["text"]):
            if normalise(line) not in seen or not normalise(line):
                retained_lines.append(line)
            seen.add(normalise(line))
        expected.append((row["doc_id"], "".join(retained_lines)))
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    deduplicated = deduplicate_text_units(docs, min_passage_chars=None)
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_removes_line_variants_and_duplicate_passages_and_reports_offsets(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    prefix = generate_text(rng, 9)[:-1]
    suffix = generate_text(rng, 9)
    rows = [
        (
            2,
            f"😀 own\r\n  {BOILERPLATE_LINE.upper().replace('FI', 'ﬁ')}\t\r\nYes.\nend",
        ),
        (1, f"Yes.\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (None, BOILERPLATE_LINE),
        (3, f"{generate_text(rng, 9)} {passage} Yes. {generate_text(rng, 9)}"),
        (4, f"{prefix} {passage} {suffix} Yes."),
        *make_edge_case_rows(),
    ]
    actual = deduplicate_text_units(make_corpus(spark, rows)).collect()
    changed = {
        row.doc_id: (row.text, [*map(tuple, row.removed)])
        for row in actual
        if row.removed
    }
    line_len = len(BOILERPLATE_LINE)
    start = len(prefix) + 1
    assert changed == {
        1: (f"Yes.\n{BOILERPLATE_LINE}\n", [(line_len + 6, 2 * line_len + 6)]),
        2: ("😀 own\r\nend", [(7, line_len + 16)]),
        None: ("", [(0, line_len)]),
        4: (f"{prefix} {suffix} Yes.", [(start, start + len(passage) + 1)]),
    }
    assert sorted((row[:2] for row in actual if not row.removed), key=repr) == sorted(
        [rows[3], *make_edge_case_rows()], key=repr
    )
    assert preserves_other_columns(actual)


def test_keeps_only_first_standalone_occurrence_of_short_line(spark):
    rows = [(0, "Ours. All rights reserved. Ask us.")]
    rows += [(i, f"own {i}\n\nAll rights reserved.\n-\n") for i in (1, 2, 3)]
    deduplicated = deduplicate_text_units(make_corpus(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated, [*rows[:2], (2, "own 2\n\n"), (3, "own 3\n\n")])


def test_keeps_best_ranked_copy_of_duplicate_paragraph(spark):
    rows = [
        (i, f"own {i}\n\n{BOILERPLATE_LINE}\nand more\n \nrest") for i in range(3)
    ] + [(3, BOILERPLATE_LINE)]
    docs = make_corpus(spark, rows).withColumn(
        "start", when(col("doc_id") > 0, -col("doc_id"))
    )
    deduplicated = deduplicate_text_units(docs, "paragraph", rank_by="start").select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated, [(0, "own 0\n\n"), (1, "own 1\n\n"), *rows[2:]])
