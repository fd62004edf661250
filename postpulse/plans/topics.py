"""Topic reports: tag matches, share of voice, co-occurrence and distinctive words."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    asc,
    col,
    desc,
    explode,
    lit,
    log,
    row_number,
    size,
    try_divide,
    unix_date,
    when,
)

from postpulse.functions.columns import explode_with_total
from postpulse.functions.text import tokens
from postpulse.functions.times import day_of
from postpulse.operators.filters import filter_dated, filter_language
from postpulse.operators.ranking import (
    order_by_count,
    count_by_key,
    sum_by_key,
    top_per_group,
)
from postpulse.operators.topics import Topics, filter_topic_posts, union_topics
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import materialize


def count_hits_per_topic(posts: DataFrame, topics: Topics) -> DataFrame:
    """Count the matching dictionary entries and list their tags for each post and topic."""
    tagged_posts = topics.add_tag_hits(posts).where(size("tag_hits") > 0)
    topic_hits = F.filter("tag_hits", lambda hit: hit.topic == col("topic"))
    return (
        tagged_posts.withColumn("topic", explode(array_distinct("tag_hits.topic")))
        .select(
            "post_id",
            "topic",
            aggregate(topic_hits, lit(0), lambda acc, hit: acc + hit.entries).alias(
                "hits"
            ),
            topic_hits["tag"].alias("tags"),
        )
        .distinct()
    )


def topic_tag_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stored posts to topics and report how many dictionary entries each one matches."""
    return count_hits_per_topic(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )


def compute_daily_shares(posts: DataFrame, topics: Topics) -> DataFrame:
    """Compute daily topic shares and ranks over English topic posts, zero-filling absent topics."""
    topic_posts = union_topics(filter_dated(filter_language(posts)), topics)
    counts = materialize(
        count_by_key(topic_posts, day_of("ts"), "topic"), "daily_topics"
    )
    zero_counts = topics.each_with(counts.select("day").distinct()).withColumn(
        "n", lit(0)
    )
    dense_counts = sum_by_key(counts.union(zero_counts), ["day", "topic"], ["n"])
    day_window = Window.partitionBy("day")
    previous_day_window = (
        Window.partitionBy("topic").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    return (
        dense_counts.withColumn("share", col("n") / F.sum("n").over(day_window))
        .withColumn(
            "rank", row_number().over(day_window.orderBy(*order_by_count("topic")))
        )
        .withColumn("previous_share", F.max("share").over(previous_day_window))
        .select("day", "topic", "n", "share", "previous_share", "rank")
    )


def topic_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's daily share of voice alongside the previous day's share."""
    return compute_daily_shares(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )


def compute_topic_overlap(posts: DataFrame, topics: Topics) -> DataFrame:
    """Compute each topic pair's individual and shared English post counts and Jaccard index.

    Posts are pre-aggregated by topic combination, so only the combinations are exploded into pairs.
    """
    combination_counts = count_by_key(
        filter_topic_posts(filter_language(posts), topics), "topics"
    )
    pair_counts = (
        combination_counts.withColumn("topic_a", explode("topics"))
        .select("topic_a", explode("topics").alias("topic_b"), "n")
        .where(col("topic_a") <= col("topic_b"))
    )
    pair_counts = pair_counts.union(topics.pairs().withColumn("n", lit(0)))

    # A topic's self-pair holds its total post count.
    topic_total = F.sum(when(col("topic_a") == col("topic_b"), col("n")).otherwise(0))
    union_size = col("n_a") + col("n_b") - col("n_both")
    return (
        sum_by_key(pair_counts, ["topic_a", "topic_b"], ["n"])
        .select(
            "topic_a",
            "topic_b",
            topic_total.over(Window.partitionBy("topic_a")).alias("n_a"),
            topic_total.over(Window.partitionBy("topic_b")).alias("n_b"),
            col("n").alias("n_both"),
        )
        .where(col("topic_a") != col("topic_b"))
        .withColumn("jaccard", try_divide("n_both", union_size))
    )


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which topics co-occur in the same posts."""
    return compute_topic_overlap(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )


def find_distinctive_words(posts: DataFrame, topics: Topics, k: int = 20) -> DataFrame:
    """Return the ``k`` most over-represented words in each topic's English posts.

    ``lift`` is the word's share of the topic's posts divided by its share of all posts. ``score``
    is ``n * log(lift)``, so a rare word cannot rank first on lift alone. All counts are computed
    in one pass: a null topic marks a total over all posts, and a null word marks a post count.
    """
    is_word = col("word").rlike(r"\A[a-z]+\z")
    topic_words = (
        topics.add_topics(filter_language(posts))
        .select(
            "topics", explode_with_total(array_distinct(tokens("text"))).alias("word")
        )
        .where(col("word").isNull() | is_word)
        .select(explode_with_total("topics").alias("topic"), "word")
    )
    counts = materialize(count_by_key(topic_words, "topic", "word"), "word_counts")

    has_topic = col("topic").isNotNull()
    has_word = col("word").isNotNull()
    total_posts = counts.where(~has_topic & ~has_word).select("n").scalar()
    topic_totals = counts.where(has_topic & ~has_word).select(
        "topic", col("n").alias("size")
    )
    word_totals = counts.where(~has_topic & has_word).select(
        "word", col("n").alias("anywhere")
    )
    scored = (
        counts.join(word_totals, "word")
        .join(topic_totals, "topic")
        .withColumn("lift", (col("n") / col("size")) / (col("anywhere") / total_posts))
        .where(col("lift") > 1)
        .withColumn("score", col("n") * log("lift"))
    )
    top_words = top_per_group(scored, ["topic"], [desc("score"), asc("word")], k)
    return top_words.select("topic", "word", "rank", "n", "lift", "score")


def topic_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the twenty most distinctive words for each topic in the stored posts."""
    return find_distinctive_words(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )
