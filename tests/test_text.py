"""Tests for cleaning, tokenizing and scoring synthetic text, much of it deliberately malformed."""

import io
import random
import re
import sys
import time
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import signum, size

from postpulse.functions import text
from postpulse.operators.board_keys import extract_sentiment_keys, extract_watched_keys
from postpulse.operators.filters import filter_subscription, filter_watchlist
from postpulse.operators.outside_model import (
    score_with_model,
    starter_model,
    textblob_model,
)
from postpulse.operators.sentiment import Lexicon, with_sentiment
from postpulse.operators.text import (
    clean_text,
    project_token_key,
    split_lines,
    tokenize,
)
from postpulse.operators.topics import Topics, filter_topic, topic_hit_count
from postpulse.presets import Box
from tests.helpers import assert_same_rows, english_posts, few_examples, table

SCORES = {"great": 800, "good": 700, "bad": -700, "awful": -1000, "okay": 0, "no": -100}
TEXT_FRAGMENTS = [
    *SCORES,
    "not",
    "never",
    "GOOD",
    "http",
    "https",
    "://",
    "@",
    "_",
    "'",
    "(",
    "é",
    "日本",
]
TEXT_FRAGMENTS += [
    "#apple",
    "#IBM",
    " ",
    " ",
    " ",
    "\t",
    "\n",
    "\r",
    "\u00a0",
    "\u0301",
    "😀",
    "1",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)
    ]


def collect_by_text(posts, column):
    return dict(posts.select("text", column).collect())


def reference_clean_text(value):
    return re.sub(r"@[A-Za-z0-9]+|[^0-9A-Za-z \t]\w+://\S+", " ", value)


def test_clean_text_returns_expected_output(spark):
    expected = {
        "@bob hi": "hi",
        "@a_b hi": "_b hi",
        "me@host.example": "me .example",
        "see http://t.example/x": "see http://t.example/x",
        "see (http://t.example/x) ok": "see ok",
        "a\nhttp://t.example/x": "a",
        "wow!!\u3000 #apple\u00a0": "wow!! #apple",
        " \t": "",
        None: None,
    }
    assert (
        collect_by_text(clean_text(english_posts(spark, list(expected))), "clean_text")
        == expected
    )


def test_clean_text_matches_reference_implementation(spark, texts):
    expected = {
        value: re.sub(r"\s+", " ", reference_clean_text(value)).strip()
        for value in texts
    }
    assert (
        collect_by_text(clean_text(english_posts(spark, texts)), "clean_text")
        == expected
    )


def test_clean_text_runs_in_linear_time_on_long_token(spark):
    word = "日本a" * 40_000
    start_time = time.monotonic()
    [row] = clean_text(
        english_posts(spark, [f"{word} (http://t.example/x) end"])
    ).collect()
    assert row.clean_text == f"{word} end" and time.monotonic() - start_time < 20


def test_line_splitting_matches_universal_newlines(spark, texts):
    expected = {
        value: [line[:-1] for line in io.StringIO(value + "\n", newline=None)]
        for value in texts
    }
    assert collect_by_text(english_posts(spark, texts), text.lines("text")) == expected


def test_chained_operators_match_extract_watched_keys(spark, texts):
    posts, terms = english_posts(spark, texts), ["#Apple", "good", ""]
    chained_df = project_token_key(
        filter_watchlist(tokenize(split_lines(posts)), terms)
    )
    tokens = [token for value in texts for token in re.split("[ \r\n]", value.lower())]
    expected = [(token,) for token in tokens if token in ("#apple", "good")]
    assert_same_rows(chained_df.select("key"), expected)
    assert_same_rows(extract_watched_keys(posts, terms, "text"), expected)


@given(
    st.lists(st.text("ab.#\\ ", max_size=4), max_size=8), st.text("ab.#\\ ", max_size=6)
)
def test_term_pattern_matches_the_longest_term(terms, value):
    match = re.match(text.any_term_pattern(terms), value)
    prefixes = [term for term in terms if value.startswith(term)]
    assert (match and match.group()) == max(prefixes, key=len, default=None)


@pytest.mark.parametrize("max_inline_words", [100, 0], ids=["inline", "joined"])
def test_sentiment_scores_match_reference_implementation(
    spark, texts, max_inline_words
):
    def compute_reference_score(value):
        words = re.findall("[a-z']+", reference_clean_text(value).lower())
        scores = [
            SCORES[word] * (-1 if previous in ("not", "no", "never") else 2)
            for previous, word in zip(["", *words], words)
            if word in SCORES
        ]
        label = (
            "positive"
            if sum(scores) > 0
            else "negative" if sum(scores) < 0 else "neutral"
        )
        return value, len(scores), sum(scores) / (2000 * max(len(scores), 1)), label

    entries = [{"word": word, "score": score} for word, score in SCORES.items()]
    lexicon = Lexicon(table(spark, "lexicon", entries), max_inline_words)
    scored_df = with_sentiment(english_posts(spark, [None, *texts]), lexicon)
    expected = [(None, None, None, None), *map(compute_reference_score, texts)]
    assert_same_rows(
        scored_df.select("text", "hits", "polarity", "sentiment"), expected
    )


@pytest.mark.parametrize(
    ("post", "direct", "through_lines"),
    [
        ("#iPhone #ipad", ["positive|Apple"], ["positive|Apple"]),
        ("#excellent #microsoft", ["positive|Microsoft"], ["positive|Microsoft"]),
        ("#apple\n#ibm", ["positive|Apple", "positive|Ibm"], ["positive|Ibm"]),
        ("#apple\n", ["positive|Apple"], []),
        ("#apple|", ["positive|Apple"], ["|positive|Apple"]),
        ("#apple|||||x", ["positive|Apple"], ["x|Apple"]),
    ],
)
def test_wire_format_drops_or_corrupts_keys_when_text_has_delimiters(
    spark, post, direct, through_lines
):
    inputs = (
        english_posts(spark, [f"great {post}"]),
        Topics.preset(spark),
        Lexicon.preset(spark),
    )
    assert [row.key for row in extract_sentiment_keys(*inputs).collect()] == direct
    assert [
        row.key for row in extract_sentiment_keys(*inputs, wire=True).collect()
    ] == through_lines


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from([p for p in TEXT_FRAGMENTS if p not in "\r\n"])),
        min_size=20,
    )
)
def test_wire_format_preserves_keys_when_text_has_no_newlines_or_pipes(spark, posts):
    posts = english_posts(spark, ["".join(fragments) for fragments in posts])
    inputs = posts, Topics.preset(spark), Lexicon.preset(spark)
    assert_same_rows(
        extract_sentiment_keys(*inputs, wire=True),
        extract_sentiment_keys(*inputs).collect(),
    )


def test_topic_supports_large_number_of_tags(spark):
    tags = [{"topic": "many", "tag": f"#T{i}x"} for i in range(1500)]
    topics = Topics(table(spark, "topic_tags", tags))
    posts = english_posts(spark, ["#t7x #t1499x", ""])
    hits = topic_hit_count(
        filter_topic(posts, topics.only("many"), "text"), topics, "text"
    )
    assert collect_by_text(hits, "hits") == {"#t7x #t1499x": 2}


def test_non_bmp_alphanumerics_are_not_word_boundaries(spark):
    expected = {"𠀀stress": 0, "𝐀#apple": 0, "stress𝟘": 0, "😀stress😀": 1}
    match_count = size(text.whole_word_matches("text", ["stress", "#apple"]))
    assert (
        collect_by_text(
            english_posts(spark, list(expected)).withColumn("n", match_count), "n"
        )
        == expected
    )


def test_hit_count_counts_matching_tag_entries_not_occurrences(spark):
    posts = english_posts(spark, ["#iPhoneXR #iphonexr", "none", None])
    hits = topic_hit_count(posts, Topics.preset(spark).only("Apple"), "text")
    assert collect_by_text(hits, "hits") == {
        "#iPhoneXR #iphonexr": 3,
        "none": 0,
        None: 0,
    }


@pytest.mark.parametrize(
    ("parts", "kept"),
    [
        ({}, [0, 1, 2, 3]),
        ({"languages": ["en"]}, [0, 1, 3]),
        ({"terms": ["NEWS", ""]}, [0, 2]),
        ({"box": Box(0, 0, 1, 1)}, [1]),
        ({"terms": ["news"], "languages": ["en"], "box": Box(0, 0, 1, 1)}, [0, 1]),
    ],
)
def test_subscription_applies_only_specified_filters(spark, parts, kept):
    rows = [
        {"post_id": 0, "text": "Newsflash", "lang": "en"},
        {"post_id": 1, "text": None, "lang": "en", "lon": 1, "lat": 0},
        {"post_id": 2, "text": "news", "lang": "EN"},
        {"post_id": 3, "text": "other", "lang": "en", "lon": 0.5},
    ]
    posts = filter_subscription(table(spark, "posts", rows), **parts)
    assert sorted(row.post_id for row in posts.collect()) == kept


def test_external_model_receives_cleaned_deduplicated_batches(spark):
    def load_model():
        def predict(batch):
            assert None not in batch and len(set(batch)) == len(batch)
            return [len(value) for value in batch]

        return predict

    posts = english_posts(spark, ["@bob  hi", "hi", "", None]).coalesce(1)
    scored_df = score_with_model(posts, load_model)
    assert collect_by_text(scored_df, "polarity") == {
        "@bob  hi": 2,
        "hi": 2,
        "": 0,
        None: None,
    }


def test_starter_model_handles_negation_and_emoji(spark):
    expected = {
        "GREAT day": 1,
        "isn’t great": -1,
        "not bad": 1,
        "😭": -1,
        "@good news": 0,
    }
    scored_df = score_with_model(english_posts(spark, list(expected)), starter_model())
    assert collect_by_text(scored_df, signum("polarity")) == expected


def test_textblob_is_imported_lazily_on_model_load(monkeypatch):
    monkeypatch.setitem(sys.modules, "textblob", None)
    load_model = textblob_model()
    with pytest.raises(ImportError, match="install textblob"):
        load_model()

    textblob_stub = SimpleNamespace(
        TextBlob=lambda value: SimpleNamespace(polarity=len(value) / 10)
    )
    monkeypatch.setitem(sys.modules, "textblob", textblob_stub)
    assert load_model()(["ab", ""]) == [0.2, 0.0]
