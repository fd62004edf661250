"""Author activity and distinct author counts per topic, for English posts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    signum,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from postpulse.functions.text import digest
from postpulse.functions.times import day_of
from postpulse.operators.board_keys import score_topic_posts, load_scoring_inputs
from postpulse.operators.filters import filter_dated, filter_language
from postpulse.operators.ranking import order_by_count, count_by_key, top_per_group
from postpulse.operators.sentiment import Lexicon
from postpulse.operators.topics import Topics, explode_topics, union_topics
from postpulse.presets import BOARD_SIZE
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import materialize, new_scratch_path
from postpulse.storage.tables import store_partitioned

# Sketches of 2**14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14


def _filter_known_authors(posts: DataFrame) -> DataFrame:
    return posts.where(col("user_id").isNotNull())


def rank_top_authors(
    posts: DataFrame, topics: Topics, k: int = BOARD_SIZE
) -> DataFrame:
    """Return each topic's ``k`` most active authors, with post share and distinct text count.

    Pre-aggregating by text spreads a high-volume author across tasks to avoid skew.
    """
    topic_posts = union_topics(filter_language(posts), topics)
    authors = (
        count_by_key(topic_posts, "topic", "user_id", digest("text"))
        .groupBy("topic", "user_id")
        .agg(F.sum("n").alias("n"), count("*").alias("distinct_texts"))
    )
    authors = materialize(authors, "topic_authors")
    totals = authors.groupBy("topic").agg(F.sum("n").alias("total"))
    return (
        top_per_group(
            _filter_known_authors(authors), ["topic"], order_by_count("user_id"), k
        )
        .join(totals, "topic")
        .withColumn("share", col("n") / col("total"))
        .select("topic", "user_id", "rank", "n", "share", "distinct_texts")
    )


def topic_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's most active authors and their share of its posts."""
    return rank_top_authors(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )


def aggregate_author_sentiment(
    posts: DataFrame, topics: Topics, lexicon: Lexicon
) -> DataFrame:
    """Compute each topic's post-level net sentiment and count authors by their net sentiment."""
    topic_posts = explode_topics(
        score_topic_posts(_filter_known_authors(posts), topics, lexicon)
    )
    net_sentiment = col("balance")
    return (
        topic_posts.groupBy("topic", "user_id")
        .agg(
            count("*").alias("n"),
            F.sum(signum("polarity").cast("int")).alias("balance"),
        )
        .groupBy("topic")
        .agg(
            F.sum("n").alias("n"),
            (F.sum(net_sentiment) / F.sum("n")).alias("post_net"),
            count_if(net_sentiment > 0).alias("positive_authors"),
            count_if(net_sentiment == 0).alias("neutral_authors"),
            count_if(net_sentiment < 0).alias("negative_authors"),
        )
    )


def author_balanced_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sentiment with authors weighted equally, so automated accounts cannot bias it."""
    return aggregate_author_sentiment(*load_scoring_inputs(spark, data_dir))


def audience_sketches(posts: DataFrame, topics: Topics) -> DataFrame:
    """Compute the post count ``n`` and a HyperLogLog ``sketch`` of authors per topic and day."""
    topic_posts = union_topics(
        _filter_known_authors(filter_dated(filter_language(posts))), topics
    )
    return topic_posts.groupBy("topic", day_of("ts")).agg(
        count("*").alias("n"), hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    )


def estimate_audience_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct ``authors`` per topic over an inclusive date range from the sketches."""
    return (
        sketches.where(col("day").between(first_day, last_day))
        .groupBy("topic")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"))
    )


def estimate_daily_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per topic for each day and its trailing 7-day window."""
    is_current_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("topic", date_add("day", "days_later").alias("day"))
        .agg(
            F.max(when(is_current_day, col("n"))).alias("n"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias("authors"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("authors_7d"),
        )
        .where(col("n").isNotNull())
    )


def approx_topic_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and weekly distinct authors per topic, and store the sketches."""
    posts = read_table(spark, data_dir, "posts")
    sketches = audience_sketches(posts, Topics.stored(spark, data_dir))
    path = output or new_scratch_path(spark, "audience_sketches")
    return estimate_daily_audiences(store_partitioned(sketches, path, "day"))


def estimate_audience_overlaps(posts: DataFrame, topics: Topics) -> DataFrame:
    """Estimate the author union (``in_either``) and intersection (``in_both``) per topic pair.

    Uses one theta sketch per topic. These support intersection, so no author rows are shuffled.
    """
    topic_posts = union_topics(_filter_known_authors(filter_language(posts)), topics)
    sketch = theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    sketches = materialize(topic_posts.groupBy("topic").agg(sketch), "audiences")
    in_either = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    in_both = least(theta_sketch_estimate(theta_intersection("a", "b")), in_either)
    return (
        topics.pairs()
        .join(sketches.toDF("topic_a", "a"), "topic_a")
        .join(sketches.toDF("topic_b", "b"), "topic_b")
        .select(
            "topic_a", "topic_b", in_either.alias("in_either"), in_both.alias("in_both")
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of topics, across all their posts."""
    return estimate_audience_overlaps(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )
