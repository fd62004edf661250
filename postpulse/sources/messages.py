"""Strict parsing of the feed's JSON messages into typed posts and rejected records.

Each message is parsed once into a variant, which preserves the JSON type of every field.
``from_json`` would coerce the number in ``{"text": 5}`` to a string and cannot distinguish a null
field from a missing one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from postpulse.frames import with_columns_evaluated_once

INVALID_JSON = "invalid_json"
MISSING_TEXT = "missing_text"
NON_STRING_TEXT = "non_string_text"
REJECT_REASONS = (INVALID_JSON, MISSING_TEXT, NON_STRING_TEXT)

POST_FIELDS = (
    "post_id",
    "ts",
    "text",
    "lang",
    "lon",
    "lat",
    "user_id",
    "handle",
    "reply_to",
)

# Deletes override upserts, later messages override earlier ones, and any message overrides a
# stored post.
PRECEDENCE = ("deleted", "received_at", "msg_id")

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the ``value`` column as JSON without dropping any rows.

    Adds the post fields, each null unless it is present with the expected JSON type, and:

    * ``reason``: the rejection reason; null for a valid post.
    * ``is_notice``: whether the message is a valid JSON object without ``text``.
    * ``deleted_id``: the ID of the post to delete, if any.

    For duplicate JSON keys, the last value is used. Spark supports this only through a
    session-level setting, which this function enables.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # Spark's parser ignores anything after the first JSON value, so parse "[message,checksum]"
    # instead: the checksum is the second element only if the message is exactly one value.
    checksum = xxhash64("value")
    wrapped_json = concat(
        lit("["), "value", lit(","), checksum.cast("string"), lit("]")
    )
    is_valid = try_variant_get("_json", "$[1]", "bigint").eqNullSafe(checksum)

    paths = {name: name for name in POST_FIELDS} | {"deleted_id": "delete.post_id"}
    variant_columns = {
        name: try_variant_get("_json", f"$[0].{path}", "variant")
        for name, path in paths.items()
    }
    is_text_missing = col("text").isNull()
    is_object = col("value").rlike(r"\A\s*\{")
    typed_columns = {
        "post_id": _variant_to_bigint("post_id"),
        "ts": _variant_to_timestamp("ts"),
        "text": _variant_to_string("text"),
        "lang": _variant_to_string("lang"),
        "lon": _variant_to_double("lon"),
        "lat": _variant_to_double("lat"),
        "user_id": _variant_to_bigint("user_id"),
        "handle": _variant_to_string("handle"),
        "reply_to": _variant_to_bigint("reply_to"),
        "deleted_id": when(
            col("deleted_id").isNotNull() & is_valid, _variant_to_bigint("deleted_id")
        ),
        "reason": when(~is_valid, INVALID_JSON)
        .when(is_text_missing, MISSING_TEXT)
        .when(schema_of_variant("text") != "STRING", NON_STRING_TEXT),
        "is_notice": is_text_missing & is_valid & is_object,
    }
    parsed_df = with_columns_evaluated_once(
        messages, _json=try_parse_json(wrapped_json)
    )
    return (
        parsed_df.withColumns(variant_columns).withColumns(typed_columns).drop("_json")
    )


def select_valid_posts(parsed_df: DataFrame) -> DataFrame:
    """Return the valid posts from :func:`parse_messages` output, without the raw message."""
    return parsed_df.where(col("reason").isNull()).drop(
        "value", "reason", "is_notice", "deleted_id"
    )


def source_posts_json(messages: DataFrame) -> DataFrame:
    """Return typed posts for messages that are JSON objects with a top-level string ``text``."""
    return select_valid_posts(parse_messages(messages))


def source_rejects(messages: DataFrame) -> DataFrame:
    """Return the messages that are not valid posts, unchanged, with a rejection ``reason``."""
    rejected_df = parse_messages(messages).where(col("reason").isNotNull())
    return rejected_df.select(*messages.columns, "reason")


def extract_post_changes(parsed_df: DataFrame) -> DataFrame:
    """Extract upserts and deletes from parsed messages. A single message may produce both."""
    upsert = struct(
        when(col("reason").isNull(), col("post_id")).alias("post_id"),
        lit(False).alias("deleted"),
    )
    deletion = struct(col("deleted_id").alias("post_id"), lit(True).alias("deleted"))
    exploded_changes = inline(array(upsert, deletion))
    changes_df = parsed_df.select(
        exploded_changes, "received_at", "msg_id", "text", "lang"
    )
    return changes_df.where(col("post_id").isNotNull())


def _variant_to_string(col_name: str) -> Column:
    return when(
        schema_of_variant(col_name) == "STRING", col(col_name).try_cast("string")
    )


def _variant_to_bigint(col_name: str) -> Column:
    return when(
        schema_of_variant(col_name) == "BIGINT", col(col_name).try_cast("bigint")
    )


def _variant_to_double(col_name: str) -> Column:
    is_string_or_boolean = schema_of_variant(col_name).isin("STRING", "BOOLEAN")
    return when(~is_string_or_boolean, col(col_name).try_cast("double"))


def _variant_to_timestamp(col_name: str) -> Column:
    timestamp_str = regexp_extract(
        col(col_name).try_cast("string"), _TIMESTAMP_PATTERN, 0
    )
    return timestamp_str.try_cast("timestamp_ntz")
