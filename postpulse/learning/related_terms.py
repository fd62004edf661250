"""Find words and hashtags that are distributionally similar to the watched terms.

Each term is represented per language by a vector of its context terms, weighted by positive
pointwise mutual information (PPMI; Levy, Goldberg and Dagan, "Improving Distributional Similarity
with Lessons Learned from Word Embeddings", 2015). Candidate pairs come from an equi-join on the
candidate's strong contexts only (Riedl and Biemann, "Scaling to Large Data: Distributional
Thesauri", 2013).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    sqrt,
    struct,
    transform,
)

from postpulse.learning.features import content_terms
from postpulse.operators.ranking import count_by_key, sum_by_key, top_per_group
from postpulse.operators.watch_lists import watched_terms
from postpulse.sources.tables import read_table
from postpulse.storage.scratch import materialize, materialize_result

MIN_CONTEXTS = 20
TOP_CONTEXTS = 32

_CONTEXT_SMOOTHING = 0.75


def context_counts(posts: DataFrame, reach: int = 3) -> DataFrame:
    """Count co-occurrences of ``term`` and ``context`` within ``reach`` terms, per ``lang``.

    A text is much smaller than its exploded pairs, so duplicate texts (reposts and spam) are
    aggregated first and exploded only once.
    """

    def with_next_terms(term: Column, position: Column) -> Column:
        return struct(
            term.alias("a"), F.slice("terms", position + 2, reach).alias("followers")
        )

    ordered_pairs = (
        count_by_key(posts.fillna("und", ["lang"]), "lang", "text")
        .select("lang", "n", content_terms("text").alias("terms"))
        .select("lang", "n", inline(transform("terms", with_next_terms)))
        .select("lang", "n", "a", explode("followers").alias("b"))
        .where(col("a") != col("b"))
    )
    keys = least("a", "b").alias("term"), greatest("a", "b").alias("context")
    pairs = materialize(
        ordered_pairs.groupBy("lang", *keys).agg(F.sum("n").alias("n")), "context_pairs"
    )
    return pairs.union(pairs.select("lang", "context", "term", "n"))


def term_profiles(
    counts: DataFrame, totals: DataFrame, terms: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` contexts of each of the ``terms``, with an L2-normalized ``weight``.

    ``is_strong`` flags contexts with at least half the term's maximum weight. The rest are mostly
    function words, and joining on them would pair every term with every other.
    """
    smoothed = F.pow("n", _CONTEXT_SMOOTHING)
    lang_totals = totals.groupBy("lang").agg(F.sum(smoothed).alias("overall"))
    context_probs = totals.join(lang_totals, "lang").select(
        "lang",
        col("term").alias("context"),
        (smoothed / col("overall")).alias("chance"),
    )
    # Discount rare pairs, since a single co-occurrence is weak evidence.
    discount = col("n") / (col("n") + 2)
    weighted = (
        counts.join(terms.withColumnRenamed("n", "total"), ["lang", "term"])
        .join(context_probs, ["lang", "context"])
        .withColumn("weight", discount * log(col("n") / col("total") / col("chance")))
        .where(col("weight") > 0)
    )
    order = [desc("weight"), asc("context")]
    top_contexts = top_per_group(weighted, ["lang", "term"], order, top_k)
    weight = col("weight")
    term_window = Window.partitionBy("lang", "term")
    return top_contexts.select(
        *(name for name in terms.columns if name != "n"),
        "context",
        (weight >= F.max(weight).over(term_window) / 2).alias("is_strong"),
        (weight / sqrt(F.sum(weight**2).over(term_window))).alias("weight"),
    )


def nearest_terms(
    queries: DataFrame, candidates: DataFrame, k: int, through: Column | None = None
) -> DataFrame:
    """Return the ``k`` nearest other terms for each profile in ``queries``, by cosine similarity.

    ``through`` filters the candidate contexts used to generate pairs; by default, all are used.
    Each generated pair is scored on both full profiles.
    """
    candidate_profiles = candidates.withColumnsRenamed(
        {"term": "candidate", "weight": "other_weight"}
    )
    query_profiles = queries.select("lang", "term", "context", "weight")
    pairs = (
        (candidate_profiles if through is None else candidate_profiles.where(through))
        .join(query_profiles, ["lang", "context"])
        .where(col("term") != col("candidate"))
        .select("lang", "term", "candidate")
        .distinct()
    )
    similarity = F.round(F.sum(col("weight") * col("other_weight")), 6)
    scored = (
        pairs.join(query_profiles, ["lang", "term"])
        .join(candidate_profiles, ["lang", "candidate", "context"])
        .groupBy("lang", "term", "candidate")
        .agg(similarity.alias("similarity"))
    )
    return top_per_group(
        scored, ["lang", "term"], [desc("similarity"), asc("candidate")], k
    )


def suggest_terms(
    posts: DataFrame,
    watch_terms: DataFrame,
    k: int = 10,
    min_contexts: int = MIN_CONTEXTS,
    top_contexts: int = TOP_CONTEXTS,
) -> DataFrame:
    """Return the ``k`` terms most similar to each watched term, in its most frequent ``lang``.

    Every watched term with at least one co-occurrence is queried, however rare. A candidate needs
    at least ``min_contexts`` co-occurrences, since rarely used terms are not worth watching.
    ``is_watched`` flags candidates that are already on a watch list.
    """
    counts = context_counts(posts)
    watched = watched_terms(watch_terms)
    totals = materialize(sum_by_key(counts, ["lang", "term"], ["n"]), "term_totals")
    watched_totals = totals.join(watched, "term", "left_semi")
    query_terms = top_per_group(
        watched_totals, ["term"], [desc("n"), asc("lang")], 1
    ).drop("n")
    terms = totals.join(query_terms, ["lang", "term"], "left").select(
        "lang",
        "term",
        "n",
        col("rank").isNotNull().alias("is_asked"),
        (col("n") >= min_contexts).alias("is_candidate"),
    )
    terms = terms.where(col("is_asked") | col("is_candidate"))
    profiles = materialize(
        term_profiles(counts, totals, terms, top_contexts), "term_profiles"
    )
    watched_flags = watched.select(
        col("term").alias("candidate"), lit(True).alias("is_watched")
    )
    queries = profiles.where("is_asked")
    candidates = profiles.where("is_candidate")
    return (
        nearest_terms(queries, candidates, k, through=col("is_strong"))
        .join(watched_flags, "candidate", "left")
        .fillna(False, ["is_watched"])
        .select("term", "lang", "rank", "candidate", "similarity", "is_watched")
    )


def related_watch_terms(
    spark: SparkSession, data_dir: str, min_contexts: int = MIN_CONTEXTS
) -> DataFrame:
    """Suggest words and hashtags similar to each watched term as watch list candidates."""
    posts, watch_terms = (
        read_table(spark, data_dir, name) for name in ("posts", "watch_terms")
    )
    return materialize_result(
        spark,
        "related_terms",
        lambda: suggest_terms(posts, watch_terms, min_contexts=min_contexts),
    )
