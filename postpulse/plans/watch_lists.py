"""Reports on watched terms: leaderboards, history, and missed or inflated counts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    row_number,
    size,
    struct,
    try_element_at,
)

from postpulse.frames import create_literal_df, with_columns_evaluated_once
from postpulse.functions.constants import string_array
from postpulse.functions.text import (
    normalize_terms,
    whole_word_matches,
    tokens,
    matching_tokens,
)
from postpulse.functions.times import DAY, day_of, floor_time
from postpulse.operators.filters import filter_dated, filter_language
from postpulse.operators.ranking import (
    order_by_count,
    count_by_key,
    sort_by_count,
    top_per_group,
    with_running_total,
)
from postpulse.operators.sentiment import Lexicon, sentiment_counts, with_sentiment
from postpulse.operators.sketches import query_count_min_sketch, build_count_min_sketch
from postpulse.operators.text import project_token_key, tokenize
from postpulse.operators.watch_lists import (
    explode_watched,
    normalize_entries,
    watched_terms,
    with_watched_tokens,
)
from postpulse.presets import BATCH_SECONDS, BOARD_SIZE, WATCHED_HASHTAGS, WATCHED_TERMS
from postpulse.sources.tables import read_table
from postpulse.storage.files import Files
from postpulse.storage.scratch import materialize, new_scratch_path
from postpulse.storage.tables import store_partitioned

REPOST_PREFIX = "RT @"


def rank_terms_per_list(
    posts: DataFrame, watch_terms: DataFrame, k: int = BOARD_SIZE
) -> DataFrame:
    """Return each watch list's ``k`` most frequent terms in English posts.

    Tokens are counted once, however many lists contain them. Catalyst pushes the semi-join below
    the aggregate when the terms are small enough to broadcast, and otherwise joins only the counts.
    """
    entries = normalize_entries(watch_terms).select("list_name", "term")
    occurrences = filter_language(posts).select(explode(tokens("text")).alias("term"))
    counts = count_by_key(occurrences, "term").join(entries, "term", "left_semi")
    top_terms = top_per_group(
        counts.join(entries.distinct(), "term"),
        ["list_name"],
        order_by_count("term"),
        k,
    )
    return top_terms.select("list_name", "rank", "term", "n")


def watch_list_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a top-ten leaderboard for each watch list in the ``watch_terms`` table."""
    posts = read_table(spark, data_dir, "posts")
    return rank_terms_per_list(posts, read_table(spark, data_dir, "watch_terms"))


def rank_vocabulary(lines: DataFrame) -> DataFrame:
    """Count and rank every lowercased token in the lines, including the empty token."""
    return sort_by_count(count_by_key(project_token_key(tokenize(lines))))


def token_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole vocabulary of the line feed by count, to find terms worth watching."""
    return rank_vocabulary(read_table(spark, data_dir, "text_lines"))


def daily_totals(posts: DataFrame, terms: Iterable[str] = WATCHED_TERMS) -> DataFrame:
    """Count each term's daily occurrences in English posts and add a running ``total``."""
    occurrences = explode_watched(filter_dated(filter_language(posts)), terms)
    running_window = Window.partitionBy("term").orderBy("day")
    return count_by_key(occurrences, day_of("ts"), "term").withColumn(
        "total", F.sum("n").over(running_window)
    )


def backfill_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill daily totals for the hashtag and keyword leaderboards; a rerun overwrites them."""
    totals = daily_totals(read_table(spark, data_dir, "posts"))
    return store_partitioned(
        totals, output or new_scratch_path(spark, "daily_totals"), "day"
    )


def replay_board(
    lines: DataFrame,
    terms: Iterable[str] = WATCHED_HASHTAGS,
    seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Compute the count, running ``total`` and ``rank`` of the terms in each arrival interval.

    Terms absent from an interval still affect its ranks through their carried-forward totals.
    """
    terms = normalize_terms(terms)
    interval = floor_time("received_at", seconds).alias("interval_start")
    counts = count_by_key(explode_watched(lines, terms, "line"), interval, "term")
    intervals = counts.groupBy("interval_start").agg(
        map_from_entries(collect_list(struct("term", "n"))).alias("counts")
    )
    dense_counts = (
        materialize(intervals, "intervals")
        .withColumn("key", explode(string_array(terms)))
        .withColumn("n", coalesce(try_element_at("counts", "key"), lit(0)))
        .drop("counts")
    )
    rank = row_number().over(
        Window.partitionBy("interval_start").orderBy(desc("total"), "key")
    )
    totals = with_running_total(dense_counts, "key", "interval_start", DAY)
    return totals.withColumn("rank", rank).where(col("n") > 0)


def board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the hashtag leaderboard in two-second intervals, for charts and audits."""
    return replay_board(read_table(spark, data_dir, "text_lines"))


def aggregate_term_sentiment(
    posts: DataFrame, lexicon: Lexicon, terms: Iterable[str] = WATCHED_TERMS
) -> DataFrame:
    """Count the English posts containing each term, by sentiment."""
    scored = with_sentiment(with_watched_tokens(filter_language(posts), terms), lexicon)
    term_posts = scored.select(
        explode(array_distinct("terms")).alias("term"), "sentiment"
    )
    return term_posts.groupBy("term").agg(*sentiment_counts())


def watch_term_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post sentiment for each watched hashtag and keyword."""
    return aggregate_term_sentiment(
        read_table(spark, data_dir, "posts"), Lexicon.stored(spark, data_dir)
    )


def count_missed_occurrences(
    posts: DataFrame, terms: Iterable[str] = WATCHED_TERMS
) -> DataFrame:
    """Compare each term's exact token matches (``counted``) and whole-word matches (``found``)."""
    terms = normalize_terms(terms)
    matches = with_columns_evaluated_once(
        filter_language(posts), found=whole_word_matches("text", terms)
    )
    # Every token match is also a whole-word match, so posts without one need no tokenizing.
    matches = matches.where(size("found") > 0).withColumn(
        "counted", matching_tokens("text", terms)
    )
    matches = matches.unpivot([], ["counted", "found"], "way", "terms").select(
        explode("terms").alias("term"), "way"
    )
    all_terms = create_literal_df(
        posts.sparkSession, [(term,) for term in terms], "term string"
    )
    return (
        matches.unionByName(all_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            *(
                count_if(col("way") == method).alias(method)
                for method in ("counted", "found")
            )
        )
        .withColumn("missed", col("found") - col("counted"))
    )


def watch_term_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the term occurrences that the leaderboards miss because of adjacent punctuation."""
    return count_missed_occurrences(read_table(spark, data_dir, "posts"))


def count_terms_by_origin(
    posts: DataFrame, terms: Iterable[str] = WATCHED_TERMS
) -> DataFrame:
    """Split each term's count into first deliveries (original or reposted) and redeliveries."""
    is_repost = col("text").startswith(REPOST_PREFIX).alias("is_repost")
    matched_posts = with_watched_tokens(filter_language(posts), terms)
    return (
        count_by_key(matched_posts, "post_id", is_repost, "terms")
        .withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(
            F.sum("n").alias("n"),
            count_if(~col("is_repost")).alias("original"),
            count_if("is_repost").alias("reposted"),
            F.sum(col("n") - 1).alias("redelivered"),
        )
    )


def repost_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each watched term's total into original posts, reposts and duplicate deliveries."""
    return count_terms_by_origin(read_table(spark, data_dir, "posts"))


def store_token_sketch(posts: DataFrame, path: str) -> None:
    """Write a fixed-size count-min sketch of the tokens in English posts to a new directory."""
    Files(posts.sparkSession).require_new(path)
    occurrences = filter_language(posts).select(explode(tokens("text")).alias("term"))
    build_count_min_sketch(occurrences.where(col("term") != ""), "term").write.parquet(
        path
    )


def estimate_past_counts(watch_terms: DataFrame, sketch_path: str) -> DataFrame:
    """Estimate each watched term's count using only the stored count-min sketch."""
    sketch = watch_terms.sparkSession.read.schema("cell bigint, n bigint").parquet(
        sketch_path
    )
    return query_count_min_sketch(sketch, watched_terms(watch_terms), "term")


def approx_term_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate historical counts for newly watched terms from a count-min sketch of the posts."""
    path = output or new_scratch_path(spark, "token_sketch")
    store_token_sketch(read_table(spark, data_dir, "posts"), path)
    return estimate_past_counts(read_table(spark, data_dir, "watch_terms"), path)
