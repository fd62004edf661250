"""Topic matching audits: tag suggestions, false positives and data loss in the line format."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    count,
    count_if,
    exists,
    explode,
    size,
    when,
)

from postpulse.formats import DELIMITER
from postpulse.functions.columns import explode_with_total
from postpulse.functions.text import distinct_hashtags, last_line
from postpulse.operators.filters import filter_language
from postpulse.operators.ranking import count_by_key
from postpulse.operators.topics import Topics, filter_topic_posts
from postpulse.sources.tables import read_table


def suggest_tags(
    posts: DataFrame, topics: Topics, min_posts: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Find unmatched hashtags that co-occur with a topic in over ``min_share`` of their posts."""
    occurrences = (
        topics.add_topics(filter_language(posts).where(col("text").contains("#")))
        .select("topics", explode(distinct_hashtags("text")).alias("hashtag"))
        .select(explode_with_total("topics").alias("topic"), "hashtag")
    )
    candidates = (
        count_by_key(occurrences, "topic", "hashtag")
        .withColumn("total", F.max("n").over(Window.partitionBy("hashtag")))
        .withColumn("share", col("n") / col("total"))
        .where(col("topic").isNotNull())
        .where((col("n") >= min_posts) & (col("share") > min_share))
    )
    candidates_with_topics = topics.add_topics(candidates, "hashtag")
    return candidates_with_topics.where(size("topics") == 0).drop("topics")


def topic_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new tags for each topic from hashtags that mostly appear in its posts."""
    return suggest_tags(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )


def find_partial_tag_matches(posts: DataFrame, topics: Topics) -> DataFrame:
    """Count English posts per topic and hashtag that matches its tags only as a substring.

    ``n_only`` counts the posts assigned to the topic through partial matches alone.
    """
    topic_tags = F.filter("tag_hits", lambda hit: hit.topic == col("topic"))["tag"]

    def is_partial_match(hashtag: Column) -> Column:
        contains_tag = exists("tags", lambda tag: hashtag.contains(tag))
        return contains_tag & ~array_contains("tags", hashtag)

    return (
        topics.add_tag_hits(filter_language(posts))
        .where(size("tag_hits") > 0)
        .select("tag_hits", distinct_hashtags("text").alias("hashtags"))
        .withColumn("topic", explode(array_distinct("tag_hits.topic")))
        .withColumn("tags", topic_tags)
        .withColumn("has_exact_tag", arrays_overlap("hashtags", "tags"))
        .withColumn("hashtag", explode(F.filter("hashtags", is_partial_match)))
        .groupBy("topic", "hashtag")
        .agg(count("*").alias("n"), count_if(~col("has_exact_tag")).alias("n_only"))
    )


def topic_false_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the longer hashtags, such as #applepie, that substring matching assigns to a topic."""
    return find_partial_tag_matches(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )


def count_line_format_losses(posts: DataFrame, topics: Topics) -> DataFrame:
    """Count each topic's English posts by their outcome when serialized as labelled lines.

    A post is ``lost`` if its last line does not match the topic. Otherwise, it is ``garbled`` if
    pipes in that line would corrupt its label.
    """
    topic_posts = filter_topic_posts(filter_language(posts), topics).withColumn(
        "line", last_line("text")
    )
    is_single_line = col("line") == col("text")
    topic_posts = topics.add_topics(
        topic_posts, when(~is_single_line, col("line")), "line_topics"
    )

    has_delimiter_collision = col("line").contains(DELIMITER) | col("line").endswith(
        DELIMITER[0]
    )
    outcome = (
        when(~is_single_line & ~array_contains("line_topics", col("topic")), "lost")
        .when(has_delimiter_collision, "garbled")
        .otherwise("intact")
    )
    outcomes = topic_posts.withColumn("topic", explode("topics")).select(
        "topic", outcome.alias("fate")
    )
    return outcomes.groupBy("topic").agg(
        count("*").alias("n"),
        *(
            count_if(col("fate") == name).alias(name)
            for name in ("intact", "garbled", "lost")
        ),
    )


def wire_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts per topic that the labelled line format would lose or corrupt."""
    return count_line_format_losses(
        read_table(spark, data_dir, "posts"), Topics.stored(spark, data_dir)
    )
