"""Individual steps of the long-running jobs, each run in isolation over the stored tables.

Use these to inspect a step's output, for example to debug why a post is missing from a leaderboard.
"""

from pyspark.sql import DataFrame, SparkSession

from postpulse import presets
from postpulse.operators import filters, labelled, ranking, sentiment, text, topics
from postpulse.operators.board_keys import (
    filter_hashtag_subscription,
    score_topic_posts,
    extract_sentiment_keys,
    load_scoring_inputs,
    extract_watched_keys,
)
from postpulse.operators.sentiment import Lexicon
from postpulse.operators.topics import Topics
from postpulse.sources import messages
from postpulse.sources.tables import read_table


def source_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed into typed posts, without storing them."""
    return messages.source_posts_json(read_table(spark, data_dir, "raw_posts"))


def source_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages rejected during parsing, with the reason, without storing them."""
    return messages.source_rejects(read_table(spark, data_dir, "raw_posts"))


def project_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the top-level text of each post in the raw feed."""
    return text.project_text(source_posts_json(spark, data_dir))


def filter_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts that contain a keyword anywhere."""
    posts = read_table(spark, data_dir, "posts")
    return filters.filter_track(posts, presets.KEYWORDS).select("post_id", "text")


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts in the subscribed languages."""
    return filters.filter_language(read_table(spark, data_dir, "posts")).select(
        "post_id", "lang"
    )


def filter_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts inside the hashtag job's bounding box."""
    posts = read_table(spark, data_dir, "posts")
    return filters.filter_box(posts, presets.HASHTAG_BOX).select(
        "post_id", "lon", "lat"
    )


def filter_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts that match the hashtag job's subscription filter."""
    return filter_hashtag_subscription(read_table(spark, data_dir, "posts")).select(
        "post_id", "text"
    )


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post into lines, as they would appear in the line feed."""
    return text.split_lines(read_table(spark, data_dir, "posts")).select(
        "post_id", "line"
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line of the line feed into tokens."""
    return text.tokenize(read_table(spark, data_dir, "text_lines")).select(
        "line_id", "token"
    )


def filter_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tokens of the line feed that match any watchlist, in their original form."""
    watch_terms = read_table(spark, data_dir, "watch_terms")
    return filters.filter_watchlist(tokenize(spark, data_dir), watch_terms)


def project_token_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the grouping key for each token of the line feed."""
    return text.project_token_key(tokenize(spark, data_dir))


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each post's mentions and attached links with spaces."""
    return text.strip_mentions(read_table(spark, data_dir, "posts")).select(
        "post_id", "clean_text"
    )


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse runs of whitespace in each post to single spaces."""
    posts = read_table(spark, data_dir, "posts")
    return text.collapse_whitespace(posts, "text").select("post_id", "text")


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post positive, neutral or negative."""
    return _label_stored_posts(spark, data_dir).select("post_id", "sentiment")


def encode_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each post and its label in the labelled line format."""
    return labelled.encode_labelled(_label_stored_posts(spark, data_dir)).select(
        "post_id", "line"
    )


def filter_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines of the labelled feed that contain a delimiter."""
    lines = read_table(spark, data_dir, "labelled_lines")
    return labelled.filter_labelled(lines).select("line_id", "line")


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the label from each line that contains a delimiter."""
    return labelled.decode_label(filter_labelled(spark, data_dir)).select(
        "line_id", "sentiment"
    )


def filter_topic(spark: SparkSession, data_dir: str, topic: str = "Apple") -> DataFrame:
    """List the lines of the labelled feed that match ``topic``."""
    lines = read_table(spark, data_dir, "labelled_lines")
    tags = Topics.stored(spark, data_dir).only(topic)
    return topics.filter_topic(lines, tags).select("line_id", "line")


def topic_hit_count(
    spark: SparkSession, data_dir: str, topic: str = "Apple"
) -> DataFrame:
    """Count how many entries in the topic's tag list match each line of the labelled feed."""
    lines = read_table(spark, data_dir, "labelled_lines")
    tags = Topics.stored(spark, data_dir).only(topic)
    return topics.topic_hit_count(lines, tags).select("line_id", "hits")


def union_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and matching topic."""
    posts = read_table(spark, data_dir, "posts")
    return topics.union_topics(posts, Topics.stored(spark, data_dir)).select(
        "post_id", "topic"
    )


def project_topic_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the sentiment leaderboard's grouping keys for each English post."""
    scored = score_topic_posts(*load_scoring_inputs(spark, data_dir))
    return topics.project_topic_key(topics.explode_topics(scored)).select(
        "post_id", "key"
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the watched hashtags and keywords in the line feed."""
    lines = read_table(spark, data_dir, "text_lines")
    return ranking.count_by_key(extract_watched_keys(lines, presets.WATCHED_TERMS))


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (label, topic) pairs by count, treating the stored posts as labelled lines."""
    keys = extract_sentiment_keys(*load_scoring_inputs(spark, data_dir), wire=True)
    return ranking.sort_by_count(ranking.count_by_key(keys))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment leaderboard, the top ten (label, topic) pairs, from stored posts."""
    keys = extract_sentiment_keys(*load_scoring_inputs(spark, data_dir))
    return ranking.top_k(ranking.count_by_key(keys))


def _label_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    return sentiment.with_sentiment(posts, Lexicon.stored(spark, data_dir))
