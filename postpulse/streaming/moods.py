"""Streaming sentiment aggregations by topic and hour, and across post-reply pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, posexplode, sequence, size

from postpulse.frames import cached
from postpulse.functions.times import (
    HOUR,
    day_of,
    duration,
    hour_start,
    time_bucket_index,
)
from postpulse.operators.board_keys import score_topic_posts
from postpulse.operators.filters import filter_dated, filter_language
from postpulse.operators.ranking import sum_by_key
from postpulse.operators.sentiment import (
    SENTIMENTS,
    Lexicon,
    sentiment_counts,
    with_sentiment,
)
from postpulse.operators.topics import Topics, explode_topics
from postpulse.sources.tables import stream_table
from postpulse.storage.batches import BatchTable
from postpulse.storage.tables import SnapshotTable
from postpulse.streaming.job import StreamJob, create_replay_job
from postpulse.streaming.totals import start_batch_merge

_SEEN_SCHEMA = (
    "post_id bigint, ts timestamp_ntz, reply_to bigint, topics array<string>, sentiment string, "
    "hour bigint"
)
_REACTION_KEYS = ["topic", "post_sentiment", "reply_sentiment"]


def hourly_sentiment_table(job: StreamJob) -> BatchTable:
    """Return the table of English post counts by topic, hour and sentiment."""
    return BatchTable(
        job.spark,
        job.path("hourly_sentiment"),
        "day date, topic string, hour_start timestamp_ntz, "
        "positive bigint, neutral bigint, negative bigint",
        lambda df: sum_by_key(df, ["day", "topic", "hour_start"], SENTIMENTS),
        divided_by="day",
    )


def start_hourly_sentiment(
    job: StreamJob, posts: DataFrame, topics: Topics, lexicon: Lexicon
) -> None:
    """Maintain hourly sentiment counts per topic; late posts update their event-time hour."""

    def aggregate_hourly(batch_df: DataFrame) -> DataFrame:
        topic_posts = explode_topics(score_topic_posts(batch_df, topics, lexicon))
        return topic_posts.groupBy(day_of("ts"), "topic", hour_start("ts")).agg(
            *sentiment_counts()
        )

    filtered_posts = filter_dated(filter_language(posts)).select("ts", "text", "lang")
    start_batch_merge(
        job,
        "hourly_sentiment",
        filtered_posts,
        aggregate_hourly,
        hourly_sentiment_table(job),
    )


def stream_hourly_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the posts and return the stored table of hourly sentiment per topic."""
    topics = Topics.stored(spark, data_dir)
    lexicon = Lexicon.stored(spark, data_dir)
    with create_replay_job(spark, "hourly_sentiment", output) as job:
        start_hourly_sentiment(
            job, stream_table(spark, data_dir, "posts"), topics, lexicon
        )
    return hourly_sentiment_table(job).read().drop("day")


def join_posts_to_replies(
    posts: DataFrame, replies: DataFrame, within_seconds: int
) -> DataFrame:
    """Join posts to replies made within ``within_seconds``, with one row per pair and topic."""
    parent_posts = posts.where(size("topics") > 0).select(
        col("post_id").alias("reply_to"),
        col("ts").alias("posted_at"),
        col("sentiment").alias("post_sentiment"),
        "topics",
    )
    return (
        replies.where(col("reply_to") != col("post_id"))
        .select("reply_to", "ts", col("sentiment").alias("reply_sentiment"))
        .join(parent_posts, "reply_to")
        .where(
            (col("ts") - col("posted_at")).between(
                duration(0), duration(within_seconds)
            )
        )
        .select(explode("topics").alias("topic"), "post_sentiment", "reply_sentiment")
    )


def reaction_totals_table(job: StreamJob) -> SnapshotTable:
    """Return the table of running post-reply pair counts by topic and both sentiments."""
    schema = "topic string, post_sentiment string, reply_sentiment string, n bigint"
    return SnapshotTable(job.spark, job.path("reactions"), schema)


def start_reply_reactions(
    job: StreamJob,
    posts: DataFrame,
    topics: Topics,
    lexicon: Lexicon,
    within_seconds: int = HOUR,
) -> None:
    """Count replies made within ``within_seconds`` by topic, post sentiment and reply sentiment.

    A post and its reply can arrive in either order, with unbounded delay. Posts are buffered in a
    table partitioned by hour, because a stream-stream join could neither evict its state nor split
    the skewed key of a post with many replies. Each batch scans the partitions around its own posts
    once for duplicates, parents and replies, then counts the pairs it completes.
    """
    seen_table = BatchTable(
        job.spark, job.path("seen_posts"), _SEEN_SCHEMA, divided_by="hour"
    )
    totals_table = reaction_totals_table(job)
    reply_window = duration(within_seconds)
    nearby_hours = sequence(
        *(
            time_bucket_index(col("ts") + offset, HOUR)
            for offset in (-reply_window, reply_window)
        )
    )

    def score_candidates(batch_df: DataFrame) -> DataFrame:
        is_candidate = (size("topics") > 0) | col("reply_to").isNotNull()
        scored = with_sentiment(
            topics.add_topics(batch_df).where(is_candidate), lexicon
        )
        return scored.select(
            "post_id", "ts", "reply_to", "topics", "sentiment"
        ).distinct()

    def find_related_posts(incoming: DataFrame, batch_id: int) -> DataFrame:
        hours = [
            hour
            for (hour,) in incoming.select(explode(nearby_hours)).distinct().collect()
        ]
        ids = array("post_id", "reply_to")
        nearby_posts = seen_table.read(batch_id, hours).select(
            "*", posexplode(ids).alias("side", "id")
        )
        duplicate_and_parent_keys = incoming.select(
            lit(0).alias("side"), explode(ids).alias("id")
        )
        join_keys = duplicate_and_parent_keys.union(
            incoming.select(lit(1), "post_id")
        ).distinct()
        return (
            nearby_posts.join(join_keys, ["side", "id"], "left_semi")
            .drop("side", "id")
            .distinct()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(score_candidates(batch_df)) as incoming, cached(
            find_related_posts(incoming, batch_id)
        ) as seen_posts:
            new_posts = incoming.join(seen_posts, "post_id", "left_anti")
            seen_table.add(
                batch_id, new_posts.withColumn("hour", time_bucket_index("ts", HOUR))
            )
            update_pair_counts(seen_table.read_batch(batch_id), seen_posts, batch_id)

    def update_pair_counts(
        new_posts: DataFrame, seen_posts: DataFrame, batch_id: int
    ) -> None:
        new_reply_pairs = join_posts_to_replies(
            new_posts.union(seen_posts), new_posts, within_seconds
        )
        buffered_reply_pairs = join_posts_to_replies(
            new_posts, seen_posts, within_seconds
        )
        pairs = new_reply_pairs.union(buffered_reply_pairs).withColumn("n", lit(1))
        totals_table.write(
            batch_id,
            sum_by_key(pairs.union(totals_table.read()), _REACTION_KEYS, ["n"]),
        )

    filtered_posts = filter_dated(filter_language(posts)).where(col("text").isNotNull())
    job.for_each_batch(
        "reactions",
        filtered_posts.select("post_id", "ts", "reply_to", "text"),
        process_batch,
    )


def stream_reply_reactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the posts and count first-hour replies by topic, post and reply sentiment."""
    topics = Topics.stored(spark, data_dir)
    lexicon = Lexicon.stored(spark, data_dir)
    with create_replay_job(spark, "reply_reactions", output) as job:
        start_reply_reactions(
            job, stream_table(spark, data_dir, "posts"), topics, lexicon
        )
    return reaction_totals_table(job).read()
