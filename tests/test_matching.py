import random

import pytest

from postpulse import catalog
from postpulse.frames import create_literal_df
from postpulse.operators.matching import TermIndex
from postpulse.operators.subscriptions import match_subscriptions
from postpulse.operators.topics import Topics
from postpulse.plans.topics import count_hits_per_topic
from postpulse.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_rows, english_posts

METHODS = {
    "pattern": {},
    "automaton": {"max_pattern_entries": -1},
    "join": {"max_broadcast_entries": -1},
}


def find_matches(spark, entries, texts, method):
    index = TermIndex(
        create_literal_df(spark, entries, "term string, value int"), **METHODS[method]
    )
    return index.add_matches(english_posts(spark, texts), "text", "found").select(
        "text", "found"
    )


@pytest.mark.parametrize("method", METHODS)
def test_matches_all_nested_and_overlapping_terms(spark, method):
    rng = random.Random(0)

    def random_string(length):
        return "".join(rng.choices("aaaBb#.\n😀", k=length))

    texts = [random_string(rng.randrange(30)) for _ in range(300)] * 2
    entries = [(random_string(rng.randrange(1, 5)), i % 50) for i in range(80)]
    entries += [(text[3:14], 100 + i) for i, text in enumerate(texts[:20])] + [("", -1)]

    expected = [
        (
            text,
            sorted({value for term, value in entries if term.lower() in text.lower()}),
        )
        for text in texts
    ]
    assert_same_rows(
        find_matches(spark, entries, [None, *texts], method), [(None, []), *expected]
    )


@pytest.mark.parametrize("method", METHODS)
def test_empty_dictionary_matches_nothing(spark, method):
    assert_same_rows(find_matches(spark, [], ["a", ""], method), [("a", []), ("", [])])


@pytest.mark.parametrize("method", ["automaton", "join"])
def test_large_dictionary_methods_produce_same_topic_hits(spark, mixed_dir, method):
    topics = Topics(read_table(spark, mixed_dir, "topic_tags"), **METHODS[method])
    hits = count_hits_per_topic(read_table(spark, mixed_dir, "posts"), topics)
    assert_matches_sql(hits, mixed_dir, catalog.equivalent_sql()["topic_tag_hits"])
    names = ["Amazon", "Apple", "Google", "Ibm", "Microsoft", "Unused"]
    assert_same_rows(topics.names(), zip(names))


def test_subscriptions_above_broadcast_limit_match_same_posts(
    spark, mixed_dir, monkeypatch
):
    monkeypatch.setattr("postpulse.operators.subscriptions.MAX_BROADCAST_ROUTES", 1)
    matched = match_subscriptions(
        read_table(spark, mixed_dir, "posts"),
        read_table(spark, mixed_dir, "subscriptions"),
        once_per_post=True,
        **METHODS["join"],
    )
    delivered = matched.where("language_fits").drop("language_fits")
    assert_matches_sql(
        delivered, mixed_dir, catalog.equivalent_sql()["route_subscriptions"]
    )
