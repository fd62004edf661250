"""Attribution of reposts to their source posts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    when,
    xxhash64,
)

from postpulse.frames import join_skewed_lookup
from postpulse.functions.text import digest
from postpulse.functions.times import HOUR, MINUTE, duration, time_bucket_index
from postpulse.operators.filters import filter_dated
from postpulse.operators.membership import filter_possible_matches
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import materialize, materialize_result

# The repost prefix, which captures the source author's handle, and the truncation suffix.
_REPOST_PREFIX_PATTERN = r"\ART @([A-Za-z0-9_]+): "
_ELLIPSIS = "…"

# Candidate sources for a truncated repost are the author's posts with the same text prefix.
_TEXT_PREFIX_LENGTH = 16


def find_repost_sources(posts: DataFrame) -> DataFrame:
    """Return each distinct repost's ``user_id`` and ``ts``, with its ``source`` (ts, post_id).

    The source is the referenced author's latest post, at or before the repost, whose text equals
    the reposted text or, if that was truncated, starts with it. Only text digests are shuffled.
    """
    dated = filter_dated(posts)
    is_repost = col("text").rlike(_REPOST_PREFIX_PATTERN)
    reposts = materialize(
        _build_repost_keys(dated.where(is_repost)).distinct(), "reposts"
    )
    originals = dated.where(~is_repost & col("handle").isNotNull())
    events = (
        filter_possible_matches(
            _build_source_keys(originals, reposts), reposts, "quote"
        )
        .union(reposts.select("quote", "ts", lit(None)))
        .groupBy("quote", "ts")
        .agg(F.max("post_id").alias("post_id"))
    )
    sources = _find_latest_sources(materialize(events, "moments"))
    return reposts.join(sources, ["quote", "ts"]).select("user_id", "ts", "source")


def _quote_join_key(handle: Column, text: Column, is_truncated: Column) -> Column:
    return digest(concat(F.hex(handle), is_truncated.cast("string"), text)).alias(
        "quote"
    )


def _build_repost_keys(reposts: DataFrame) -> DataFrame:
    """Build each repost's ``quote`` join key, ``opening`` prefix hash and truncated ``length``."""
    handle = lower(regexp_extract("text", _REPOST_PREFIX_PATTERN, 1))
    is_truncated = col("text").endswith(_ELLIPSIS)
    body = regexp_replace("text", rf"{_REPOST_PREFIX_PATTERN}|{_ELLIPSIS}\z", "")
    prefix = when(
        length(body) >= _TEXT_PREFIX_LENGTH, substring(body, 1, _TEXT_PREFIX_LENGTH)
    )
    return reposts.select(
        "post_id",
        "user_id",
        "ts",
        _quote_join_key(handle, body, is_truncated),
        xxhash64(handle, prefix).alias("opening"),
        when(is_truncated, length(body)).alias("length"),
    )


def _build_source_keys(originals: DataFrame, reposts: DataFrame) -> DataFrame:
    """Build ``quote`` join keys for each post's full text and each candidate truncation length."""
    handle, text = lower("handle"), col("text")
    truncated_reposts = reposts.where(col("length").isNotNull())
    lengths = truncated_reposts.groupBy("opening").agg(
        collect_set("length").alias("lengths")
    )
    prefix_hashes = array(
        xxhash64(handle), xxhash64(handle, substring(text, 1, _TEXT_PREFIX_LENGTH))
    )
    candidates = originals.withColumn("opening", explode(prefix_hashes))
    candidates = filter_possible_matches(candidates, truncated_reposts, "opening")
    truncated_keys = (
        join_skewed_lookup(candidates, lengths, "opening")
        .withColumn("length", explode("lengths"))
        .select(
            _quote_join_key(handle, left(text, "length"), lit(True)), "ts", "post_id"
        )
    )
    return originals.select(
        _quote_join_key(handle, text, lit(False)), "ts", "post_id"
    ).union(truncated_keys)


def _find_latest_sources(events: DataFrame) -> DataFrame:
    """Forward-fill the latest ``source`` per ``quote``, bucketing by minute to split hot keys."""
    row_source = when(col("post_id").isNotNull(), struct("ts", "post_id"))
    events = events.withColumns(
        {"minute": time_bucket_index("ts", MINUTE), "own": row_source}
    )
    by_minute = Window.partitionBy("quote").orderBy("minute")
    preceding_minutes = by_minute.rowsBetween(Window.unboundedPreceding, -1)
    previous_sources = (
        events.groupBy("quote", "minute")
        .agg(F.max("own").alias("own"))
        .select(
            "quote", "minute", F.max("own").over(preceding_minutes).alias("carried")
        )
    )
    latest_in_minute = F.max("own").over(
        Window.partitionBy("quote", "minute").orderBy("ts")
    )
    return (
        events.join(previous_sources, ["quote", "minute"])
        .select("quote", "ts", coalesce(latest_in_minute, "carried").alias("source"))
        .where(col("source").isNotNull())
    )


def cascades(posts: DataFrame) -> DataFrame:
    """Return repost, reposter and first-hour counts and the last repost time per source post."""
    in_first_hour = col("ts") - col("source.ts") <= duration(HOUR)
    return (
        find_repost_sources(posts)
        .groupBy(col("source.post_id").alias("post_id"))
        .agg(
            count("*").alias("reposts"),
            count_distinct("user_id").alias("reposters"),
            count_if(in_first_hour).alias("first_hour"),
            F.max("ts").alias("last_ts"),
        )
    )


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reposts, including truncated ones, to their sources and summarize each cascade."""
    posts = read_table(spark, data_dir, "posts")
    return materialize_result(spark, "cascades", lambda: cascades(posts))
