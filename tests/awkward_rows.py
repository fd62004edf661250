"""Edge-case rows that exercise the jobs' boundary conditions.

All posts, accounts and messages are synthetic test data. Malformed records are intentional.
"""

import json
import random
from datetime import datetime, timedelta

SEPARATOR_LINE = "-" * 42

# Daylight saving time starts on this day in the test session's time zone, skipping 02:00-03:00.
START = datetime(2025, 3, 9, 1, 0)

TEXTS = [
    None,
    "",
    " \t\u00a0",
    "#Apple #apple #apple, #applepie #apple#google x#amazon",
    "#apple\t#google\n#microsoft\r#facebook\r\n#amazon\r",
    "STRESS #stress stress. distress stress_ful lonely  stress\nanxious",
    "#apple\nnice #ibm",
    "#apple great\n",
    "#apple|",
    "#aws|||||it's \\ odd",
    "||||||#kindle",
    "#iPhoneXR not good, never bad; no\nlove",
    "good bad #excellent",
    "@good @a_b me@host.example @Hot @hot @@twice #pixel3",
    "awful (http://t.example/great) http://t.example/love →https://t.example/hate #watson",
    "not @someone great #café #CAFÉ #日本 #_ #1 #",
    "RT @hot: stress #google #shared-tag #rare",
    "rt @hot: stress two words #rare #shared",
    f"before\n{SEPARATOR_LINE}\nafter stress",
    SEPARATOR_LINE,
    f"{SEPARATOR_LINE}\n{SEPARATOR_LINE}-\n-{SEPARATOR_LINE}\r\n{SEPARATOR_LINE}",
    "stress " * 1500 + "#ibm terrible",
    " ".join(f"#wide{i}" for i in range(140)) + " #azure",
    " ".join(f"#wide{i}" for i in range(60, 210, 2)),
]

COORDINATES = [
    (None, None),
    (-130.0, -20.0),
    (100.0, 50.0),
    (100.0001, 0.0),
    (180.0, 90.0),
    (-180.0, -90.0),
    (0.0, 0.0),
    (-0.5, None),
    (float("nan"), 1.0),
    (200.0, 139.5),
    (float("inf"), 0.0),
]

MALFORMED_MESSAGES = [
    "",
    "  ",
    '{"text":"#apple cut off',
    '{"text":"#apple","lang":"en"} trailing',
    '{"text":"#apple","lang":"en"},{"text":"#apple"}',
    '{"delete":{"post_id":3}}]',
    '[{"text":"#apple","lang":"en"}]',
    '"text"',
    "null",
    ' {"Text":"#apple","lang":"en"}',
    '{"text":null}',
    '{"text":true,"lang":"en"}',
    '{"text":{"text":"#apple"},"lang":"en","post_id":4}',
    '{"delete":{"post_id":5}}',
    '{"delete":{"post_id":"6"}}',
    '{"delete":[7]}',
    '{"delete":{"post_id":8},"text":"both","post_id":9}',
    '{"text":"\\u0023apple \\ud83d\\ude00 str\\u0065ss","lang":"\\u0065n","post_id":1.0,"lon":"1"}',
    '{"text":"#apple","lang":"en","post_id":9223372036854775808,"ts":"2025-02-30T00:00:00"}',
    '{"text":"near","lang":"en","lon":1,"lat":2e1,"ts":"2025-03-09 01:00:00","handle":5}',
    '{"text":"near","lang":"en","lon":true,"lat":1,"ts":"2025-03-09T01:00:00Z","user_id":"1"}',
]


def _make_posts(rng: random.Random) -> list[dict]:
    """Generate posts on a five-minute grid, so timestamps tie and gaps hit thresholds exactly."""
    posts = []
    for post_id in range(1, 301):
        lon, lat = rng.choice(COORDINATES)
        minutes = 5 * rng.randrange(40) + rng.choice([0, 0, 22 * 60, 3 * 24 * 60])
        posts.append(
            {
                "post_id": post_id,
                "ts": None if post_id % 23 == 0 else START + timedelta(minutes=minutes),
                "text": (
                    TEXTS[post_id] if post_id < len(TEXTS) else rng.choice(TEXTS[:-3])
                ),
                "lang": (
                    "en"
                    if post_id < 50
                    else rng.choice(["en"] * 6 + ["EN", "und", None])
                ),
                "lon": lon,
                "lat": lat,
                "user_id": rng.choice([None, -1, 1, 2, 3]),
                "handle": rng.choice([None, "Hot", "good", "a_b", "quiet"]),
                "reply_to": rng.choice([None, 7, 999, post_id, rng.randrange(1, 301)]),
            }
        )
    chain = [
        {"post_id": i, "text": "good", "reply_to": i - 1} for i in range(1001, 1070)
    ]
    cycle = [
        {"post_id": 2000 + i, "text": "bad", "reply_to": 2000 + (i + 1) % 3}
        for i in range(5)
    ]
    posts += [{"post_id": 1000, "text": "#ibm #aws"}, *chain, *cycle]
    return posts + rng.sample(posts, 40) + [posts[10]] * 30


def _make_messages(posts: list[dict], rng: random.Random) -> list[dict]:
    messages = [(START, value) for value in MALFORMED_MESSAGES * 2]
    for post in posts[:300] + posts[:60]:
        fields = {name: post[name] for name in ("text", "lang", "user_id", "handle")}
        fields["post_id"] = rng.choice([post["post_id"]] * 3 + [None, 12])
        fields["ts"] = post["ts"] and post["ts"].isoformat()
        delay = timedelta(minutes=rng.choice([-5, 0, 5, 10, 70, 3000]))
        delay += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        messages.append(((post["ts"] or START) + delay, json.dumps(fields)))
    return [
        {"msg_id": i, "received_at": received_at, "value": value}
        for i, (received_at, value) in enumerate(messages)
    ]


def _make_lines(texts: list[str], rng: random.Random) -> list[dict]:
    lines = [line for text in texts for line in text.replace("\r", "\n").split("\n")]
    return [
        {
            "line_id": i,
            "received_at": START + timedelta(seconds=rng.randrange(9)),
            "line": line,
        }
        for i, line in enumerate(lines)
    ]


def _make_watch_terms() -> list[dict]:
    def to_timestamp(offset_hours):
        return None if offset_hours is None else START + timedelta(hours=offset_hours)

    entries = [
        ("STRESS", 0, 2),
        ("stress", 1, 3),
        ("stress", 1, 1.5),
        ("stress", 23, None),
        ("#apple", None, 1),
        ("#apple", 3, 0),
        ("#apple", 2, 2.5),
        ("#apple", 2, 2.5),
        ("", None, None),
        ("two words", None, None),
        (" lonely", None, None),
        ("#Café", None, None),
    ]
    return [
        {
            "list_name": "edges",
            "term": term,
            "added_at": to_timestamp(added),
            "removed_at": to_timestamp(removed),
        }
        for term, added, removed in entries
    ]


def _make_subscriptions() -> list[dict]:
    def make_bbox(*bounds):
        return dict(zip(("west", "south", "east", "north"), bounds, strict=True))

    entries = [
        (None, None, None),
        (["", None], ["en", "en", None], None),
        ([], [None], None),
        ([], [], make_bbox(None, None, None, None)),
        (
            ["Two Words", "wo wor", "|", "\\", "(http"],
            [],
            make_bbox(-130, -20, 100, 50),
        ),
        (None, ["und"], make_bbox(170, 80, 400, 400)),
        (["#Apple", "#apple", "#app"], ["EN"], make_bbox(10, 0, -10, 0)),
        (None, None, make_bbox(float("-inf"), -90, float("inf"), 90)),
        (["never used"], ["xx"], make_bbox(0, 0, 0, 0)),
    ]
    return [
        {"subscription_id": -i, "terms": terms, "languages": languages, "box": bbox}
        for i, (terms, languages, bbox) in enumerate(entries)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, with IDs far below those in the sample tables."""
    rng = random.Random(seed)
    posts = _make_posts(rng)
    labels = ["positive", "neutral", "negative", "Positive", None]
    texts = [text for text in TEXTS if text is not None]
    labelled = [f"{text}|||||{rng.choice(labels) or ''}" for text in texts]
    ratings = [
        {
            "post_id": rng.randrange(1, 120),
            "rater_id": rng.randrange(3),
            "sentiment": rng.choice(labels),
        }
        for _ in range(300)
    ]
    tags = [
        ("Google", "#AWS"),
        ("Unused", "#unused"),
        ("Ibm", "#shared-tag"),
        ("Ibm", "café"),
    ]
    return {
        "posts": posts,
        "raw_posts": _make_messages(posts, rng),
        "text_lines": _make_lines(texts * 2, rng),
        "labelled_lines": _make_lines(labelled, rng),
        "post_ratings": ratings,
        "topic_tags": [{"topic": topic, "tag": tag} for topic, tag in tags],
        "lexicon": [{"word": "never", "score": -1}, {"word": "it's", "score": 0}],
        "watch_terms": _make_watch_terms(),
        "subscriptions": _make_subscriptions(),
    }
