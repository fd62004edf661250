"""Tests for ML models with held-out rows, synthetic patterns and insufficient training data."""

import json
import logging
import math
import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, upper

from postpulse.frames import create_literal_df
from postpulse.learning import classifiers, forecast, lexicon, related_terms
from postpulse.learning.held_out import ACCURACY_FILE
from postpulse.operators.sentiment import SENTIMENTS, Lexicon, with_sentiment
from postpulse.operators.topics import Topics
from postpulse.sinks.feeds import build_append_writer, sink_lines
from postpulse.sources.feeds import source_lines
from postpulse.streaming.job import StreamJob
from tests.helpers import assert_same_rows, english_posts, fetch_sql_rows, table


@pytest.fixture(autouse=True)
def log_reports(caplog):
    caplog.set_level(logging.INFO, "postpulse")


def held_out_accuracy(rows, label_col):
    test_rows = [row for row in rows if row.held_out and row[label_col]]
    return statistics.mean(row.predicted == row[label_col] for row in test_rows)


def test_sentiment_training_reports_accuracy_and_saves_model(
    spark, sample_dir, tmp_path, caplog
):
    path = str(tmp_path / "model")
    rows = classifiers.train_sentiment_model(spark, sample_dir, path).collect()
    accuracy = held_out_accuracy(rows, "verdict")
    assert accuracy >= 0.8 and f"{accuracy:.3f}" in caplog.text
    assert (
        json.loads((tmp_path / "model" / ACCURACY_FILE).read_text())["accuracy"]
        == accuracy
    )

    posts = english_posts(spark, ["really excellent", "really awful"])
    predictions = classifiers.TextClassifier.load(path).predict(posts)
    assert_same_rows(
        predictions.select("post_id", "predicted"), [(0, "positive"), (1, "negative")]
    )


def test_classifier_labels_a_stream(spark, tmp_path):
    train_df = english_posts(spark, ["sunny", "rainy"]).withColumn(
        "weather", upper("text")
    )
    classifier = classifiers.TextClassifier.train(train_df, "weather")
    sink_lines(train_df, str(tmp_path / "feed"), "text").save()

    with StreamJob(spark, str(tmp_path), replay=True) as job:
        texts = source_lines(spark, path=job.path("feed")).toDF("text")
        job.start(
            "labels", build_append_writer(classifier.predict(texts), job.path("labels"))
        )
    labels = spark.read.parquet(job.path("labels")).drop("confidence")
    assert_same_rows(labels, [("sunny", "SUNNY"), ("rainy", "RAINY")])


def test_sentiment_model_labels_every_english_text_once(spark, mixed_dir):
    texts = dict(
        fetch_sql_rows(
            mixed_dir, "SELECT post_id, text FROM english_posts WHERE text NOTNULL"
        )
    )
    rows = classifiers.train_sentiment_model(spark, mixed_dir).collect()
    assert sorted(row.post_id for row in rows) == sorted(texts)
    assert all(row.predicted in SENTIMENTS and 0 <= row.confidence <= 1 for row in rows)
    distinct_predictions = {
        (texts[row.post_id], row.predicted, row.confidence) for row in rows
    }
    assert len(distinct_predictions) == len(set(texts.values()))


def test_held_out_ratings_do_not_leak_into_training(spark, tmp_path):
    def train_and_predict(rows):
        posts = english_posts(spark, ["sunny"] * 50)
        ratings = table(spark, "post_ratings", rows)
        result = classifiers.train_sentiment_classifier(
            posts, ratings, str(tmp_path / f"model{len(rows)}")
        )
        return {row.predicted for row in result.collect()}

    held_out = [
        {"post_id": i, "rater_id": 1, "sentiment": "negative"} for i in range(0, 50, 5)
    ]
    training = [{"post_id": 1, "rater_id": 1, "sentiment": "positive"}]
    assert train_and_predict(held_out) == {"neutral"}
    assert train_and_predict(held_out + training) == {"positive"}


def test_topic_model_is_accurate_on_held_out_posts(spark, sample_dir):
    result = classifiers.infer_untagged_topics(spark, sample_dir)
    assert held_out_accuracy(result.collect(), "tagged_topic") >= 0.65

    sql = """SELECT post_id, if(count(DISTINCT topic) = 1, min(topic), NULL), post_id % 5 = 0
        FROM english_posts LEFT JOIN text_topics USING (text) WHERE text NOTNULL GROUP BY post_id"""
    assert_same_rows(
        result.drop("predicted", "confidence"), fetch_sql_rows(sample_dir, sql)
    )


def test_topic_model_excludes_hashtags_from_features(spark, tmp_path):
    posts = english_posts(spark, ["#apple", "#IBM", "#other"] * 6)
    rows = classifiers.train_topic_classifier(
        posts, Topics.preset(spark), str(tmp_path / "model")
    ).collect()
    assert len({(row.predicted, row.confidence) for row in rows}) == 1


def test_topic_prediction_is_null_without_training_examples(spark, tmp_path):
    posts = english_posts(spark, ["#apple held out", "no tag", "#apple #ibm"])
    rows = classifiers.train_topic_classifier(
        posts, Topics.preset(spark), str(tmp_path / "model")
    ).collect()
    assert [row.predicted for row in rows] == [None] * 3


def test_learned_lexicon_agrees_with_held_out_labels(
    spark, sample_dir, tmp_path, caplog
):
    path = str(tmp_path / "lexicon.parquet")
    rows = lexicon.learn_lexicon(spark, sample_dir, path).collect()
    lines = fetch_sql_rows(
        sample_dir,
        """SELECT line_id % 5 = 0, fields[2],
            list_distinct(regexp_extract_all(lower(fields[1]), '[a-z'']+'))
        FROM (SELECT line_id, string_split(line, '|||||') AS fields FROM labelled_lines)
        WHERE len(fields) = 2 AND fields[2] IN ('positive', 'negative')""",
    )
    doc_freq = Counter(
        (word, label)
        for held_out, label, words in lines
        if not held_out
        for word in words
    )
    counts = {
        word: (doc_freq[word, "positive"], doc_freq[word, "negative"])
        for word, _ in doc_freq
    }
    assert {row.word: row[1:3] for row in rows} == {
        w: n for w, n in counts.items() if sum(n) >= 3
    }

    scores = Counter({row.word: row.score for row in rows})
    agreement = statistics.mean(
        sum(scores[word] for word in words) * (1 if label == "positive" else -1) > 0
        for held_out, label, words in lines
        if held_out
    )
    assert agreement >= 0.7 and f"{agreement:.3f}" in caplog.text

    posts = english_posts(spark, ["excellent", "awful"])
    scored = with_sentiment(posts, Lexicon.stored(spark, str(tmp_path)))
    assert_same_rows(
        scored.select("post_id", "sentiment"), [(0, "positive"), (1, "negative")]
    )


@pytest.mark.parametrize("tables", ["mixed_dir", "sample_dir"])
def test_forecast_mae_is_within_tolerance_of_exact_median_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT topic, date_trunc('hour', ts) FROM topic_posts WHERE ts NOTNULL"
    counts = Counter(fetch_sql_rows(data_dir, sql))
    [(days,)] = fetch_sql_rows(
        data_dir, "SELECT max(ts)::DATE - min(ts)::DATE FROM english_posts"
    )

    rows = forecast.forecast_topic_volume(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 5 * 24
    for topic, hour, actual, baseline, _ in rows:
        past_counts = [
            counts[topic, hour - timedelta(lag)] for lag in range(1, days + 1)
        ]
        assert (actual, baseline) == (
            counts[topic, hour],
            statistics.median(past_counts),
        )

    def mean_absolute_error(column):
        return statistics.mean(abs(row[column] - row.actual) for row in rows)

    assert (
        mean_absolute_error("forecast") <= 1.1 * mean_absolute_error("baseline") + 0.1
    )


def test_held_out_day_does_not_leak_into_forecast(spark):
    def run_backtest(posts_on_last_day):
        timestamps = [
            datetime(2025, 1, day, 9) for day in [1, 2, 3] * 4 + [4] * posts_on_last_day
        ]
        rows = [
            {"post_id": ts.day, "ts": ts, "text": "#ibm", "lang": "en"}
            for ts in timestamps
        ]
        result = forecast.backtest_last_day(
            table(spark, "posts", rows), Topics.preset(spark)
        )
        return {
            row.hour_start.hour: row.forecast
            for row in result.collect()
            if row.forecast
        }

    assert run_backtest(1) == run_backtest(90) == {9: 4}


def test_forecast_is_robust_to_historical_spike(spark):
    first_day = date(2025, 1, 1)
    counts = [
        (
            "topic",
            first_day + timedelta(day),
            hour,
            5000 if (day, hour) == (6, 9) else 20,
        )
        for day in range(13)
        for hour in range(24)
    ]
    history = create_literal_df(
        spark, counts, "topic string, day date, hour int, n bigint"
    )
    rows = forecast.forecast_day(
        history, first_day, first_day + timedelta(13)
    ).collect()
    assert [row.forecast for row in rows] == pytest.approx([20] * 24, abs=2)


TOPIC_WORDS = [
    ["exam", "thesis", "grade", "tutor", "lecture", "essay"],
    ["rent", "loan", "wage", "debt", "bill", "budget"],
]


@pytest.fixture(scope="module")
def two_subjects(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.sample(TOPIC_WORDS[i % 3 == 0], 4)) for i in range(300)]
    return english_posts(
        spark, [f"the stress of {text}" for text in texts] + ["stress", None, ""]
    )


def test_context_counts_include_duplicate_texts(spark):
    posts = english_posts(spark, ["a b c"] * 3 + ["B a", "c", None])
    pairs = [("a", "b", 4), ("b", "a", 4), ("b", "c", 3), ("c", "b", 3)]
    assert_same_rows(related_terms.context_counts(posts, reach=1).drop("lang"), pairs)


def test_related_terms_belong_to_same_topic(spark, two_subjects):
    entries = [
        {"list_name": "l", "term": term}
        for term in ("Exam", "rent", "loan", "unused", "")
    ]
    watch_terms = table(spark, "watch_terms", entries)
    rows = related_terms.suggest_terms(two_subjects, watch_terms, k=4).collect()
    assert Counter(row.term for row in rows) == {"exam": 4, "rent": 4, "loan": 4}
    for row in rows:
        assert (
            row.candidate != row.term
            and row.candidate in TOPIC_WORDS[row.term != "exam"]
        )
        assert row.is_watched == (row.candidate in ("rent", "loan"))


def test_cosine_similarity_is_one_for_identical_frequent_and_rare_contexts(spark):
    contexts = ["tomorrow"] * 30 + ["grade"]
    texts = [f"{term} {context}" for term in ("exam", "quiz") for context in contexts]
    rows = [("en", text) for text in texts + ["rent loan"] * 200]
    posts = create_literal_df(spark, rows, "lang string, text string")
    watch_terms = table(spark, "watch_terms", [{"list_name": "l", "term": "exam"}])
    suggestions = related_terms.suggest_terms(posts, watch_terms).select(
        "candidate", "similarity"
    )
    assert_same_rows(suggestions, [("quiz", 1.0)])


def test_suggestions_use_one_language_and_cover_rare_terms(spark, sample_dir):
    rows = related_terms.related_watch_terms(spark, sample_dir).collect()
    stress_candidates = {row.candidate for row in rows if row.term == "stress"}
    assert (
        not stress_candidates & {"le", "la", "les", "mon", "de", "et"}
        and "anxiety" in stress_candidates
    )

    rare_terms = fetch_sql_rows(
        sample_dir,
        """SELECT term FROM post_tokens SEMI JOIN watch_terms USING (term)
        WHERE regexp_full_match(term, '#?[a-z]+') GROUP BY term HAVING count(*) = 1""",
    )
    assert (
        len({(row.term,) for row in rows}.intersection(rare_terms))
        > 0.9 * len(rare_terms)
        > 0
    )


def test_nearest_terms_match_brute_force_search(spark):
    rng = random.Random(0)
    vectors = {f"t{i}": [rng.randrange(1, 1000) for _ in range(6)] for i in range(60)}
    query_terms = list(vectors)[:7]

    def cosine(a, b):
        def dot(x, y):
            return sum(p * q for p, q in zip(vectors[x], vectors[y], strict=True))

        return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5

    rows = [
        ("en", term, str(context), value / math.hypot(*values))
        for term, values in vectors.items()
        for context, value in enumerate(values)
    ]
    profiles = create_literal_df(
        spark, rows, "lang string, term string, context string, weight double"
    )
    result = related_terms.nearest_terms(
        profiles.where(col("term").isin(query_terms)), profiles, k=3
    )
    expected = [
        (term, other, rank)
        for term in query_terms
        for rank, other in enumerate(
            sorted(vectors, key=lambda other: -cosine(term, other))
        )
        if 1 <= rank <= 3
    ]
    assert_same_rows(result.select("term", "candidate", "rank"), expected)
