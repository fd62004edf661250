"""Tests that compare the graph jobs with pure Python reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest

from postpulse.frames import create_literal_df
from postpulse.operators.cooccurrence import find_frequent_pairs, hashtag_sets
from postpulse.operators.graphs import find_roots, connected_components, page_rank
from postpulse.operators.topics import Topics
from postpulse.plans.networks import (
    hashtag_topic_affinity,
    mention_influence,
    propagate_topics,
)
from tests.helpers import assert_same_rows, english_posts, table


def reference_page_rank(weights, iterations):
    nodes = {node for edge in weights for node in edge}
    out_weight = Counter()
    for (source, _), weight in weights.items():
        out_weight[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weight
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weight[source]
        scores = next_scores
    in_degree = Counter(target for _, target in weights)
    return [(node, score, in_degree[node]) for node, score in scores.items()]


def reference_affinity(texts, topic_tags, iterations):
    neighbours = defaultdict(Counter)
    for text in texts:
        for tag, other in permutations(
            set(re.findall(r"#\w+", (text or "").lower())), 2
        ):
            neighbours[tag][other] += 1
    unlabelled_tags = neighbours.keys() - {entry["tag"].lower() for entry in topic_tags}

    def weighted_neighbour_mean(tag, scores):
        weights = neighbours[tag]
        return (
            sum(n * scores.get(other, 0) for other, n in weights.items())
            / weights.total()
        )

    for topic in {entry["topic"] for entry in topic_tags}:
        scores = {
            entry["tag"].lower(): 1 for entry in topic_tags if entry["topic"] == topic
        }
        for _ in range(iterations):
            scores = scores | {
                tag: weighted_neighbour_mean(tag, scores) for tag in unlabelled_tags
            }
        yield from (
            (tag, topic, scores[tag]) for tag in unlabelled_tags if scores[tag] > 0
        )


def deduplicate_posts(tables):
    return {post["post_id"]: post for post in tables["posts"]}.values()


def test_mention_influence(spark, mixed_tables, mixed_dir):
    weights = Counter()
    for post in deduplicate_posts(mixed_tables):
        if post["text"] is not None and post.get("handle") is not None:
            source = post["handle"].lower()
            mentions = {
                name.lower() for name in re.findall(r"(?a)(?<!\w)@(\w+)", post["text"])
            }
            weights.update((source, name) for name in mentions - {source})
    assert_same_rows(
        mention_influence(spark, mixed_dir), reference_page_rank(weights, 20)
    )


def test_page_rank_matches_reference_when_hub_is_sharded(spark):
    weights = {(0, i): i for i in range(1, 40)} | {(i, i % 3): 1 for i in range(3, 25)}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = create_literal_df(spark, rows, "source int, target int, weight int")
    assert_same_rows(
        page_rank(edges, 3, 0.85, edges_per_shard=4), reference_page_rank(weights, 3)
    )


def test_hashtag_topic_affinity(spark, mixed_tables, mixed_dir):
    texts = [post["text"] for post in deduplicate_posts(mixed_tables)]
    expected = reference_affinity(texts, mixed_tables["topic_tags"], 10)
    assert_same_rows(hashtag_topic_affinity(spark, mixed_dir), expected)


def test_affinity_matches_reference_when_topics_need_multiple_passes(spark):
    entries = [{"topic": f"topic {i}", "tag": f"#listed{i}"} for i in range(40)]
    texts = [f"#listed{i} #free{i % 7} #free{i % 3}" for i in range(40)]
    topics = Topics(table(spark, "topic_tags", entries))
    result = propagate_topics(english_posts(spark, texts), topics, iterations=2)
    assert_same_rows(result, reference_affinity(texts, entries, 2))


def test_tiling_preserves_frequent_pairs_for_posts_with_many_tags(spark):
    rng = random.Random(0)
    tags = [f"#t{i}" for i in range(60)]
    posts = [rng.sample(tags, rng.randrange(12)) + [f"#once{i}"] for i in range(60)]
    posts.append(posts[0])
    totals = Counter(tag for post in posts for tag in post)
    pair_counts = Counter(
        pair for post in posts for pair in combinations(sorted(post), 2)
    )

    tag_sets = hashtag_sets(english_posts(spark, [" ".join(post) for post in posts]))
    expected = [
        (a, b, n, totals[a], totals[b]) for (a, b), n in pair_counts.items() if n >= 2
    ]
    assert_same_rows(find_frequent_pairs(tag_sets, min_posts=2, tile_size=3), expected)


def test_connected_components_on_long_chain_star_and_ring(spark):
    chain = random.Random(0).sample(range(500), 500)
    star = [(1099, leaf) for leaf in range(1000, 1099)]
    ring = [(2000 + i, 2000 + (i + 1) % 9) for i in range(9)]
    edges = create_literal_df(
        spark, [*pairwise(chain), *star, *ring, *ring], "a int, b int"
    )
    nodes = [*range(500), *range(1000, 1100), *range(2000, 2009)]
    assert_same_rows(
        connected_components(edges), [(node, node // 1000 * 1000) for node in nodes]
    )


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1500])
def test_find_roots_resolves_deep_chains_and_excludes_cycles(
    spark, monkeypatch, max_broadcast_nodes
):
    monkeypatch.setattr(
        "postpulse.operators.graphs.MAX_BROADCAST_NODES", max_broadcast_nodes
    )
    rng = random.Random(0)
    parents = {node: node - 1 for node in range(1, 700)}
    parents |= {node: rng.randrange(690, 1300) for node in range(700, 1280)}
    parents |= {2000: 2000, 2001: 2002, 2002: 2001, 2003: 2001}
    parents |= dict.fromkeys(range(3000, 5000), 0)

    def walk_to_root(node):
        path = [node]
        while path[-1] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        return node, path[-1], len(path) - 1

    edges = create_literal_df(spark, parents.items(), "node bigint, parent bigint")
    assert_same_rows(
        find_roots(edges),
        [row for row in map(walk_to_root, parents) if row[1] not in parents],
    )
