"""Reports that traverse reply threads of arbitrary depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, size

from postpulse.frames import join_skewed_lookup
from postpulse.operators.graphs import find_roots
from postpulse.operators.sentiment import Lexicon, sentiment_counts, with_sentiment
from postpulse.operators.topics import Topics
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import materialize


def aggregate_thread_sentiment(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate the reply count, depth and reply sentiment for each thread root.

    A root is a post with no parent, or whose parent is not stored. Replies in a cycle have no root.
    """
    scored = with_sentiment(posts.where(col("reply_to").isNotNull()), lexicon)
    replies = scored.select("post_id", "reply_to", "sentiment").toDF(
        "node", "parent", "sentiment"
    )
    post_ids = posts.select(col("post_id").alias("parent")).distinct()
    replies = materialize(
        join_skewed_lookup(replies.distinct(), post_ids, "parent", "left_semi"),
        "replies",
    )
    return (
        replies.join(find_roots(replies), "node")
        .groupBy(col("top").alias("root_id"))
        .agg(
            count("*").alias("replies"),
            F.max("steps").cast("int").alias("depth"),
            *sentiment_counts(),
        )
    )


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored replies by thread root and aggregate their sentiment."""
    return aggregate_thread_sentiment(
        read_table(spark, data_dir, "posts"), Lexicon.stored(spark, data_dir)
    )


def inherit_ancestor_topics(posts: DataFrame, topics: Topics) -> DataFrame:
    """Assign each untagged post the topics of its nearest tagged ancestor."""
    has_topic = size("topics") > 0
    nodes = (
        topics.add_topics(posts)
        .where(has_topic | col("reply_to").isNotNull())
        .select(col("post_id").alias("node"), col("reply_to").alias("parent"), "topics")
    )
    nodes = materialize(nodes.distinct(), "thread_nodes")
    tagged_nodes = nodes.where(has_topic).select(col("node").alias("top"), "topics")
    return (
        find_roots(nodes.where(~has_topic))
        .join(tagged_nodes, "top")
        .select(
            col("node").alias("post_id"),
            explode("topics").alias("topic"),
            col("top").alias("source_id"),
            col("steps").cast("int"),
        )
    )


def inherit_reply_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate topics to stored untagged replies from their nearest tagged ancestor."""
    return inherit_ancestor_topics(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )
