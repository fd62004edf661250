"""Tests for strict JSON parsing. All messages are synthetic; most are deliberately malformed."""

import json
import random
from datetime import datetime

from postpulse.sources.messages import parse_messages, source_posts_json, source_rejects
from tests.helpers import assert_same_rows, table


def messages(spark, values):
    rows = [{"msg_id": i, "value": value} for i, value in enumerate(values)]
    return table(spark, "raw_posts", rows)


def parsed(spark, values, column):
    return dict(
        parse_messages(messages(spark, values)).select("value", column).collect()
    )


def reference_rejection_reason(value):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(value, parse_constant=reject_constant)
    except ValueError:
        return "invalid_json"
    if not isinstance(payload, dict) or "text" not in payload:
        return "missing_text"
    return None if isinstance(payload["text"], str) else "non_string_text"


def test_rejection_reasons(spark):
    expected = {
        '{"text":"hi","extra":1}': None,
        ' \n{"text":""}\t': None,
        '{"text":5,"text":"last"}': None,
        '{"text":"a","other":{"x":1,"x":2}}': None,
        '{"t\\u0065xt":"escaped name"}': None,
        '{"text":"first","text":5}': "non_string_text",
        '{"text":null}': "non_string_text",
        '{"TEXT":"a"}': "missing_text",
        '[{"text":"a"}]': "missing_text",
        "12": "missing_text",
        "": "invalid_json",
        "1,2": "invalid_json",
        '{"text":"a"} x': "invalid_json",
        '{"text":"a"}]': "invalid_json",
        '{"text":"a"},0]': "invalid_json",
        '{"text":"a"}{"text":"b"}': "invalid_json",
        '{"text":"a",}': "invalid_json",
        "{'text':'a'}": "invalid_json",
        '{"text":"a","lon":NaN}': "invalid_json",
        '{"text":"a","post_id":01}': "invalid_json",
        '{"text":"raw\ttab"}': "invalid_json",
    }
    assert parsed(spark, expected, "reason") == expected


def test_rejection_reasons_match_strict_parser_on_fuzzed_messages(spark):
    rng = random.Random(0)
    valid_json = (
        '{"post_id": -12, "text": "a\\n\\u00e9", "x": [1.5e3, true, {"text": null}]}'
    )

    def mutate_json():
        pos = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", *'",:[]{}\\0e. '])
        return valid_json[:pos] + inserted + valid_json[pos + rng.randrange(3) :]

    values = [mutate_json() for _ in range(3000)] + [
        valid_json[:end] for end in range(len(valid_json))
    ]
    assert parsed(spark, values, "reason") == {
        value: reference_rejection_reason(value) for value in values
    }


def test_duplicate_json_keys_resolve_to_last_value(spark):
    rng = random.Random(0)
    types = {"text": str, "lang": str, "post_id": int, "reply_to": int}
    names = [*types] * 8 + [f"é{number}" for number in range(60)]
    json_literals = [
        '"a"',
        '"' + "long " * 30 + '"',
        "7",
        "-70000",
        "null",
        '{"text":1,"text":"x"}',
    ]

    def random_object(size):
        pairs = [
            f'"{name}":{rng.choice(json_literals)}'
            for name in rng.choices(names, k=size)
        ]
        return "{" + ",".join(pairs) + "}"

    def parse_expected_fields(value):
        payload = json.loads(value)
        return [
            payload[name] if type(payload.get(name)) is types[name] else None
            for name in types
        ]

    values = [random_object(size) for size in range(100) for _ in range(5)]
    fields = parse_messages(messages(spark, values)).select("value", *types)
    assert_same_rows(
        fields, [(value, *parse_expected_fields(value)) for value in values]
    )


def parse_field_values(spark, field, json_literals):
    values = {f'{{"text":"a","{field}":{value}}}': value for value in json_literals}
    return {
        values[message]: value
        for message, value in parsed(spark, values, field).items()
    }


def test_ids_accept_only_64_bit_integers(spark):
    expected = {
        "-9223372036854775808": -(2**63),
        "9223372036854775807": 2**63 - 1,
        "0": 0,
    }
    expected |= dict.fromkeys(
        ["9223372036854775808", "1.0", "1e2", '"1"', "true", "[1]", "null"]
    )
    assert parse_field_values(spark, "post_id", expected) == expected


def test_coordinates_accept_any_number(spark):
    expected = {"1": 1.0, "-89.932": -89.932, "2e1": 20.0, "1" + "0" * 40: 1e40}
    expected |= {"100.00": 100.0, "-0.0": 0.0, "0." + "0" * 37 + "1": 1e-38}
    expected |= dict.fromkeys(['"1.5"', "true", "{}", "null"])
    assert parse_field_values(spark, "lon", expected) == expected


def test_timestamps_require_exact_format_and_valid_dates(spark):
    expected = {
        '"2024-02-29T23:59:59"': datetime(2024, 2, 29, 23, 59, 59),
        '"2025-03-09T02:30:00.123456789"': datetime(2025, 3, 9, 2, 30, 0, 123456),
    }
    invalid = [
        "2025-02-29T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
        "2025-01-01",
    ]
    invalid += [
        "2025-01-01 00:00:00",
        "2025-01-01T00:00:00Z",
        "2025-01-01T00:00:00\\n",
        "now",
    ]
    invalid += ["0000-01-01T00:00:00", "2025-01-01T00:00:00."]
    expected |= dict.fromkeys([*(f'"{ts}"' for ts in invalid), "1700000000"])
    assert parse_field_values(spark, "ts", expected) == expected


def test_messages_are_split_into_posts_and_rejects(spark):
    raw = messages(
        spark, ['{"text":"\\ud83d\\ude00","quoted":{"text":"inner"}}', "{", "{}"]
    )
    assert [(row.msg_id, row.text) for row in source_posts_json(raw).collect()] == [
        (0, "😀")
    ]
    assert sorted(row.msg_id for row in source_rejects(raw).collect()) == [1, 2]
