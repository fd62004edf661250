"""Topic sentiment reports for English posts: over time, by tag, by word and by post."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_if,
    dense_rank,
    inline,
    lit,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from postpulse.functions.times import day_of, hour_start
from postpulse.operators.board_keys import score_topic_posts, load_scoring_inputs
from postpulse.operators.filters import filter_dated, filter_language
from postpulse.operators.ranking import (
    previous_hours_window,
    top_per_group,
    trailing_days_window,
)
from postpulse.operators.sentiment import (
    Lexicon,
    sentiment_counts,
    explode_weighted_words,
    with_sentiment,
)
from postpulse.operators.topics import Topics, filter_topic_posts, explode_topics
from postpulse.presets import BOARD_SIZE
from postpulse.storage.scratch import new_scratch_path
from postpulse.storage.tables import store_partitioned

ROLLUP_ALL = "*"


def aggregate_daily_sentiment(
    posts: DataFrame, topics: Topics, lexicon: Lexicon
) -> DataFrame:
    """Count posts by topic, day and sentiment; ``net`` is the positive minus the negative share."""
    topic_posts = explode_topics(
        score_topic_posts(filter_dated(posts), topics, lexicon)
    )
    net_count = col("positive") - col("negative")
    total_count = col("positive") + col("neutral") + col("negative")
    window_7d = trailing_days_window("topic", 7)
    return (
        topic_posts.groupBy("topic", day_of("ts"))
        .agg(*sentiment_counts())
        .withColumn("net", net_count / total_count)
        .withColumn(
            "net_7d",
            F.sum(net_count).over(window_7d) / F.sum(total_count).over(window_7d),
        )
    )


def topic_sentiment_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each topic's daily and rolling seven-day sentiment; a rerun overwrites the output."""
    daily_sentiment = aggregate_daily_sentiment(*load_scoring_inputs(spark, data_dir))
    return store_partitioned(
        daily_sentiment, output or new_scratch_path(spark, "daily_sentiment"), "day"
    )


def aggregate_sentiment_by_level(
    posts: DataFrame, topics: Topics, lexicon: Lexicon
) -> DataFrame:
    """Count posts by sentiment at the tag, topic and overall levels.

    A rollup would double-count a post with two tags of the same topic, so each post is exploded
    into its distinct grouping keys instead.
    """

    def build_key(level: str, topic: Column, tag: Column) -> Column:
        return struct(lit(level).alias("level"), topic.alias("topic"), tag.alias("tag"))

    wildcard = lit(ROLLUP_ALL)
    grouping_keys = concat(
        transform("tag_hits", lambda hit: build_key("tag", hit.topic, hit.tag)),
        transform(
            array_distinct("tag_hits.topic"),
            lambda topic: build_key("topic", topic, wildcard),
        ),
        array(build_key("all", wildcard, wildcard)),
    )
    tagged_posts = topics.add_tag_hits(filter_language(posts)).where(
        size("tag_hits") > 0
    )
    return (
        with_sentiment(tagged_posts, lexicon)
        .select(inline(grouping_keys), "sentiment")
        .groupBy("level", "topic", "tag")
        .agg(*sentiment_counts())
    )


def topic_sentiment_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentiment overall, per topic and per tag, without double-counting posts."""
    return aggregate_sentiment_by_level(*load_scoring_inputs(spark, data_dir))


def score_sentiment_shifts(
    posts: DataFrame, topics: Topics, lexicon: Lexicon, hours: int = 24
) -> DataFrame:
    """Compute a two-proportion z-score of each hour's negative share vs. the prior ``hours``."""
    topic_posts = explode_topics(
        score_topic_posts(filter_dated(posts), topics, lexicon)
    )
    hourly_counts = topic_posts.groupBy("topic", hour_start("ts")).agg(
        count("*").alias("n"),
        count_if(col("sentiment") == "negative").alias("negative"),
    )
    prior_window = previous_hours_window("topic", hours)
    prior_counts = {
        f"prior_{name}": coalesce(F.sum(name).over(prior_window), lit(0))
        for name in ("n", "negative")
    }

    n, negative = col("n"), col("negative")
    prior_n = col("prior_n")
    prior_negative = col("prior_negative")
    pooled = (negative + prior_negative) / (n + prior_n)
    standard_error = sqrt(pooled * (1 - pooled) * (1 / n + try_divide(lit(1), prior_n)))
    z_score = try_divide(
        negative / n - try_divide(prior_negative, prior_n), standard_error
    )
    return hourly_counts.withColumns(prior_counts).withColumn("z", z_score)


def topic_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour's negative share against the previous 24 hours to detect spikes."""
    return score_sentiment_shifts(*load_scoring_inputs(spark, data_dir))


def rank_words_by_contribution(
    posts: DataFrame, topics: Topics, lexicon: Lexicon, k: int = BOARD_SIZE
) -> DataFrame:
    """Return each topic's top ``k`` positive and top ``k`` negative lexicon words by ``points``.

    Words are aggregated before the lexicon join so that frequent words do not skew it.
    """
    topic_words = explode_topics(
        explode_weighted_words(
            filter_topic_posts(filter_language(posts), topics), "topics"
        )
    )
    scored = (
        topic_words.groupBy("topic", "word")
        .agg(count("*").alias("n"), F.sum("weight").alias("weight"))
        .join(lexicon.table, "word")
        .withColumn("points", col("weight") * col("score"))
        .where(col("points") != 0)
        .withColumn("direction", when(col("points") > 0, "up").otherwise("down"))
    )
    order = [F.abs("points").desc(), asc("word")]
    return top_per_group(scored, ["topic", "direction"], order, k).select(
        "topic", "word", "direction", "rank", "n", "points"
    )


def sentiment_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words that contribute most to each topic's sentiment, in either direction."""
    return rank_words_by_contribution(*load_scoring_inputs(spark, data_dir))


def rank_posts_by_polarity(
    posts: DataFrame, topics: Topics, lexicon: Lexicon, k: int = BOARD_SIZE
) -> DataFrame:
    """Return the ``k`` most positive and ``k`` most negative distinct posts for each topic.

    Each input partition first selects its local top ``k``, with duplicates sharing a rank. Only
    these candidates are deduplicated and ranked globally, so the other texts are never shuffled.
    """
    non_neutral_posts = (
        explode_topics(score_topic_posts(posts, topics, lexicon))
        .where(col("sentiment") != "neutral")
        .select("topic", "post_id", "sentiment", "polarity", "text")
    )
    order = [F.abs("polarity").desc(), asc("post_id")]
    local_rank = dense_rank().over(
        Window.partitionBy("topic", "sentiment", "part").orderBy(*order)
    )
    candidates = (
        non_neutral_posts.withColumn("part", spark_partition_id())
        .withColumn("place", local_rank)
        .where(col("place") <= k)
        .select(*non_neutral_posts.columns)
    )
    return top_per_group(
        candidates.distinct(), ["topic", "sentiment"], order, k
    ).select("topic", "post_id", "sentiment", "rank", "polarity", "text")


def topic_extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each topic's most positive and most negative posts for manual review."""
    return rank_posts_by_polarity(*load_scoring_inputs(spark, data_dir))
