"""Graph analysis of hashtag co-occurrence and account mentions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    lower,
    map_from_arrays,
)

from postpulse.frames import join_skewed_lookup
from postpulse.functions.text import extract_mentions
from postpulse.operators.cooccurrence import (
    find_frequent_pairs,
    hashtag_sets,
    set_members,
)
from postpulse.operators.graphs import connected_components, page_rank
from postpulse.operators.ranking import rank_all
from postpulse.operators.topics import Topics
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_result,
)

_TOPICS_PER_PASS = 32


def compute_pair_lift(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return hashtag pairs with ``lift``, the ratio of observed to expected co-occurrence."""
    tag_sets = hashtag_sets(posts)
    lift = col("n") * float(tag_sets.posts) / (col("n_a").cast("double") * col("n_b"))
    return find_frequent_pairs(tag_sets, min_posts).withColumn("lift", lift)


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtag pairs, and how much more often they co-occur than by chance."""
    return compute_pair_lift(read_table(spark, data_dir, "posts"))


def cluster_hashtags(
    posts: DataFrame, min_posts: int = 2, jaccard_divisor: int = 20
) -> DataFrame:
    """Cluster hashtags into connected components, each labelled with its first hashtag.

    Two hashtags share an edge if they co-occur in at least ``min_posts`` posts and the Jaccard
    similarity of their posts is at least ``1 / jaccard_divisor``.
    """
    tag_sets = hashtag_sets(posts)
    union_size = col("n_a") + col("n_b") - col("n")
    similar_pairs = find_frequent_pairs(tag_sets, min_posts).where(
        col("n") * jaccard_divisor >= union_size
    )
    edges = materialize(similar_pairs.select("tag_a", "tag_b"), "hashtag_links")

    components = connected_components(edges).toDF("hashtag", "cluster")
    cluster_sizes = components.groupBy("cluster").agg(count("*").alias("size"))
    endpoints = edges.select(explode(array("tag_a", "tag_b")).alias("hashtag"))
    degrees = endpoints.groupBy("hashtag").agg(count("*").alias("links"))
    vertices = join_skewed_lookup(
        components.join(degrees, "hashtag"), cluster_sizes, "cluster"
    )
    return vertices.select("hashtag", "cluster", "size", "links")


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics without a dictionary by clustering hashtags that often co-occur."""
    posts = read_table(spark, data_dir, "posts")
    return materialize_result(spark, "clusters", lambda: cluster_hashtags(posts))


def propagate_topics(
    posts: DataFrame, topics: Topics, iterations: int = 10
) -> DataFrame:
    """Propagate each topic from its seed tags to other hashtags, as an ``affinity`` of up to 1.

    Each iteration sets a non-seed hashtag's score to the mean of its neighbours' scores, weighted
    by shared posts. Neighbour pairs are never generated: within a post, the neighbours' sum is the
    post's sum minus the hashtag's own score, so the cost is linear in the post's hashtag count.
    """
    topic_index = rank_all(topics.names(), [asc("topic")])
    topic_ids = range(1, topic_index.count() + 1)
    by_tag = topics.table.join(topic_index, "topic").groupBy("tag")
    seed_tags = by_tag.agg(collect_set("rank").alias("listed_for"))
    members = set_members(hashtag_sets(posts, min_size=2).table)
    members = materialize(
        join_skewed_lookup(members, seed_tags, "tag", "left"), "set_members"
    )
    batch_results = [
        _propagate_topic_batch(
            members, topic_ids[offset : offset + _TOPICS_PER_PASS], iterations
        )
        for offset in range(0, max(len(topic_ids), 1), _TOPICS_PER_PASS)
    ]
    affinities = reduce(DataFrame.union, batch_results).where(col("affinity") > 0)
    return affinities.join(topic_index, "rank").select("hashtag", "topic", "affinity")


def _propagate_topic_batch(
    members: DataFrame, topic_ids: range, iterations: int
) -> DataFrame:
    """Run label propagation for a batch of topics, with one score column per topic."""
    columns = [f"value_{topic_id}" for topic_id in topic_ids]
    is_non_seed = col("listed_for").isNull()
    current_scores = {
        column: coalesce(
            array_contains("listed_for", topic_id).cast("double"), column, lit(0.0)
        )
        for column, topic_id in zip(columns, topic_ids, strict=True)
    }
    set_window = Window.partitionBy("set_id")
    neighbour_sums = {
        column: F.sum(column).over(set_window) - col(column) for column in columns
    }
    total_weight = F.sum(col("n") * (col("size") - 1))
    means = [
        (F.sum(col("n") * col(column)) / total_weight).alias(column)
        for column in columns
    ]

    checkpointer = IterationCheckpointer(members.sparkSession, "affinity")
    scores = members.select(
        "tag", *(lit(0.0).alias(column) for column in columns)
    ).limit(0)
    for _ in range(iterations if topic_ids else 0):
        neighbours = (
            members.join(scores, "tag", "left")
            .withColumns(current_scores)
            .withColumns(neighbour_sums)
        )
        scores, _ = checkpointer.save(
            neighbours.where(is_non_seed).groupBy("tag").agg(*means)
        )

    topic_id_array = lit(list(topic_ids)).cast("array<bigint>")
    scores_by_topic = map_from_arrays(
        topic_id_array, array(*columns).cast("array<double>")
    )
    return scores.select(
        col("tag").alias("hashtag"), explode(scores_by_topic).alias("rank", "affinity")
    ).withColumn("affinity", least("affinity", lit(1.0)))


def hashtag_topic_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate topics to hashtags that co-occur with their seed tags, directly or transitively."""
    posts = read_table(spark, data_dir, "posts")
    topics = Topics.stored(spark, data_dir)
    return materialize_result(
        spark, "affinities", lambda: propagate_topics(posts, topics)
    )


def build_mention_edges(posts: DataFrame) -> DataFrame:
    """Build mention edges between lower-cased handles.

    ``weight`` is the number of distinct posts in which ``source`` mentions ``target``.
    """
    mentions = posts.where(
        col("text").contains("@") & col("handle").isNotNull()
    ).select(
        "post_id",
        lower("handle").alias("source"),
        explode(extract_mentions("text")).alias("target"),
    )
    return (
        mentions.where(col("source") != col("target"))
        .distinct()
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def rank_accounts(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank and in-degree in the mention graph."""
    scores = page_rank(build_mention_edges(posts), iterations, damping)
    return scores.toDF("handle", "score", "mentioned_by")


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by their influence in the mention graph."""
    posts = read_table(spark, data_dir, "posts")
    return materialize_result(spark, "influence", lambda: rank_accounts(posts))
