"""Schemas and batch and streaming readers for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.storage.files import Files

SCHEMAS = {
    "raw_posts": "msg_id bigint, received_at timestamp_ntz, value string",
    "posts": "post_id bigint, ts timestamp_ntz, text string, lang string, lon double, lat double, "
    "user_id bigint, handle string, reply_to bigint",
    "text_lines": "line_id bigint, received_at timestamp_ntz, line string",
    "labelled_lines": "line_id bigint, received_at timestamp_ntz, line string",
    "post_ratings": "post_id bigint, rater_id bigint, sentiment string",
    "topic_tags": "topic string, tag string",
    "lexicon": "word string, score int",
    "watch_terms": "list_name string, term string, added_at timestamp_ntz, "
    "removed_at timestamp_ntz",
    "subscriptions": "subscription_id bigint, terms array<string>, languages array<string>, "
    "box struct<west: double, south: double, east: double, north: double>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, ``NAME.parquet``, which is either a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Read a table as a stream, picking up new files as they are added to its folder."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], **options)


def stream_parquet(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """Read a Parquet file or folder as a stream, passing ``options`` to Spark's file source."""
    if Files(spark).is_file(path):
        # The file source accepts only folders and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**options).parquet(path)
