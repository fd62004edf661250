"""Run each corpus operator with its production settings on the tables in a data directory."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2, size

from postpulse.llm.chats import format_chats
from postpulse.llm.corpus import read_corpus_table
from postpulse.llm.decontamination import mark_contaminated
from postpulse.llm.line_dedup import deduplicate_text_units
from postpulse.llm.packing import pack_documents
from postpulse.llm.quality import score_quality, train_quality_model
from postpulse.llm.search import exact_top_k
from postpulse.llm.sharding import assign_shards
from postpulse.llm.simhash import find_near_duplicate_groups
from postpulse.llm.spans import total_length
from postpulse.llm.suffix_dedup import remove_repeated_passages
from postpulse.llm.toxicity import score_toxicity, train_toxicity_chain

NUM_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
QUALITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_MODULUS = 50


def equivalent_sql(name: str) -> str:
    """Return the DuckDB query equivalent to the function ``name``, over the same tables."""
    return (resources.files("postpulse.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    docs = _read_documents(spark, data_dir)
    chain = train_toxicity_chain(docs, read_corpus_table(spark, data_dir, "labels"))
    score_cols = [
        col("toxicity")[name].alias(f"{name}_score") for name in reversed(chain.models)
    ]
    return score_toxicity(docs, chain).select("doc_id", "is_toxic", *score_cols)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, by language, source and length.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would
    rebuild the partition tree.
    """
    return assign_shards(
        _read_documents(spark, data_dir), SHARD_DIMENSIONS, shards=NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    return pack_documents(_read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passage statistics and a hash of the remaining bytes."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        (length("kept_bytes") + total_length("removed")).alias("n_bytes"),
        total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding a 25% ``held_out`` split from training."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the removed spans."""
    return deduplicate_text_units(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        "removed",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best match overlap."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return mark_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that are a prefix of another."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every fiftieth vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors,
        vectors.where(col("vec_id") % QUERY_SAMPLE_MODULUS == 0),
        NUM_NEIGHBOURS,
    )
