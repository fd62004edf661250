"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns. Null text is
treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, struct, when

from postpulse.llm.corpus import read_corpus_table, store, unnest_rows
from postpulse.llm.decontamination import drop_contaminated
from postpulse.llm.packing import pack_documents
from postpulse.llm.simhash import drop_near_duplicates
from postpulse.llm.suffix_dedup import remove_repeated_passages
from postpulse.llm.toxicity import drop_toxic, train_toxicity_chain


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_chain(examples, labels))


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte passages and recompute ``n_chars`` for the modified rows.

    All rows are retained, even if their text becomes empty.
    """
    other_columns = struct("*").withField("text", lit("")).alias("row")
    cleaned = remove_repeated_passages(docs.select("doc_id", "text", other_columns))
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        n_chars = when(size("removed") > 0, length("text"))
        column_updates["n_chars"] = n_chars.otherwise(col("row.n_chars"))
    return unnest_rows(cleaned, **column_updates)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different slot values."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_training_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the packed sequence segments with their token ids and a CRC32 checksum of the ids."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate_documents),
    ("packing", pack_training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
