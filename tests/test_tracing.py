"""Tests for repost attribution and rebuilding posts from lines, using synthetic data."""

from datetime import datetime, timedelta

from postpulse.operators.labelled import recover_posts
from postpulse.plans.reposts import cascades
from tests.helpers import assert_same_rows, table


def at(minutes):
    return datetime(2025, 1, 6) + timedelta(minutes=minutes)


def test_repost_is_attributed_to_latest_matching_source_post(spark):
    source_text = "a story that is longer\nthan its opening"
    posts = [
        (1, 0, "Ann", source_text),
        (2, 100, "ann", f"{source_text} and more"),
        (3, 100, "ann", f"{source_text} and yet more"),
        (4, 300, "ann", "short"),
        (5, 0, "bo", source_text),
        (10, 60, None, f"RT @ANN: {source_text}"),
        (10, 60, None, f"RT @ANN: {source_text}"),
        (11, 200, None, f"RT @ann: {source_text}"),
        (12, 100, None, f"RT @ann: {source_text[:30]}…"),
        (13, 99, None, "RT @ann: a s…"),
        (14, 301, None, "RT @ann: …"),
        (15, 299, None, "RT @ann: short"),
        (16, 400, None, f"RT @ann: {source_text[:30]}"),
    ]
    rows = [
        {
            "post_id": i,
            "ts": at(minute),
            "handle": handle,
            "text": text,
            "user_id": i % 2 or None,
        }
        for i, minute, handle, text in posts
    ]
    expected = [(1, 3, 1, 1, at(200)), (3, 1, 0, 1, at(100)), (4, 1, 0, 1, at(301))]
    assert_same_rows(cascades(table(spark, "posts", rows)), expected)


def test_posts_are_recovered_across_line_id_blocks(spark):
    lines = [
        "one",
        "",
        "a||||||positive",
        "b|||||neutral",
        "x|||||negative ",
        "left over",
    ]
    rows = [
        {"line_id": 3 * i - 5, "received_at": at(0), "line": x}
        for i, x in enumerate(lines)
    ]
    expected = [
        (-5, 3, "one\n\na|", "positive"),
        (4, 1, "b", "neutral"),
        (7, 2, "x|||||negative \nleft over", None),
    ]
    recovered_df = recover_posts(table(spark, "labelled_lines", rows), block_ids=2)
    assert_same_rows(recovered_df.drop("received_at"), expected)
