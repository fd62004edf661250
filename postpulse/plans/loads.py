"""Incremental loads that keep stored tables up to date with the feed, one period at a time."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    date_trunc,
    explode,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from postpulse.functions.text import hashtags
from postpulse.functions.times import day_of
from postpulse.operators.filters import filter_dated
from postpulse.operators.membership import (
    filter_definite_misses,
    filter_possible_matches,
)
from postpulse.sources.messages import (
    PRECEDENCE,
    parse_messages,
    extract_post_changes,
    source_posts_json,
)
from postpulse.sources.tables import read_table
from postpulse.storage.files import Files
from postpulse.storage.scratch import materialize, new_scratch_path
from postpulse.storage.tables import DailyTable, read_or_empty, read_paths, write_once

MAX_OPEN_LOADS = 4


def daily_hashtag_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of hashtag counts by event date (the day each post was written)."""
    schema = "day date, hashtag string, n bigint, last_received timestamp_ntz"
    return DailyTable(spark, path, schema, _sum_hashtag_counts)


def _sum_hashtag_counts(rows: DataFrame) -> DataFrame:
    last_received = F.max("last_received").alias("last_received")
    return rows.groupBy("day", "hashtag").agg(F.sum("n").alias("n"), last_received)


def is_outside_days(days: Collection[date]) -> Column:
    """Test that ``received_at`` is outside ``days``, using ranges to allow predicate pushdown."""
    one_day = timedelta(1)
    received_at = col("received_at")
    is_outside = lit(True)
    starts = sorted(day for day in days if day - one_day not in days)
    ends = sorted(day + one_day for day in days if day + one_day not in days)
    for bounds in zip(starts, ends, strict=True):
        start, end = (lit(day).cast("timestamp_ntz") for day in bounds)
        is_outside &= (received_at < start) | (received_at >= end)
    return is_outside


def load_daily_hashtags(messages: DataFrame, table: DailyTable) -> list[date]:
    """Merge hashtag counts into ``table``, one load per arrival day; return the days loaded.

    Once a later day has been seen, a day is complete and future runs skip it. The latest day stays
    open: each run loads its delta as a numbered part. The feed is parsed once, and each load reads
    only its own counts and the daily partitions that they update.
    """
    spark = messages.sparkSession
    parts_dir = f"{table.path}/_parts"
    schema = table.schema
    parts = [
        name for name in Files(spark).names_in(parts_dir) if not name.startswith(".")
    ]

    def read_parts(*names: str) -> DataFrame:
        return read_paths(spark, [f"{parts_dir}/{name}" for name in names], schema)

    for uncommitted_part in sorted(set(parts) - set(table.loads())):
        table.merge(uncommitted_part, read_parts(uncommitted_part))
    closed_days = {
        date.fromisoformat(load_id) for load_id in table.loads() if load_id not in parts
    }
    counts = (
        filter_dated(source_posts_json(messages.where(is_outside_days(closed_days))))
        .withColumn("hashtag", explode(hashtags("text")))
        .groupBy(to_date("received_at").alias("arrival"), day_of("ts"), "hashtag")
        .agg(count("*").alias("n"), F.max("received_at").alias("last_received"))
    )
    counts = materialize(counts, "arrivals", "arrival")
    pending = dict(counts.groupBy("arrival").agg(collect_set("day")).collect())
    seen_days = [
        *pending,
        *(date.fromisoformat(load_id.partition(".")[0]) for load_id in table.loads()),
    ]

    loaded_days = []
    for arrival_day, event_days in sorted(pending.items()):
        delta = counts.where(col("arrival") == arrival_day).select(schema.names)
        if existing_parts := [
            part for part in parts if part.startswith(str(arrival_day))
        ]:
            negated_counts = read_parts(*existing_parts).withColumn("n", -col("n"))
            delta = _sum_hashtag_counts(delta.union(negated_counts)).where(col("n") > 0)
        if has_new_rows := not (existing_parts and delta.isEmpty()):
            loaded_days.append(arrival_day)
        if arrival_day < max(seen_days):
            table.merge(str(arrival_day), delta, event_days)
        elif has_new_rows:
            write_once(delta, parts_dir, part := f"{arrival_day}.{len(existing_parts)}")
            table.merge(part, read_parts(part), event_days)
    return loaded_days


def upsert_daily_hashtags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each day's arrivals into daily hashtag counts, so late posts update earlier days."""
    table = daily_hashtag_table(
        spark, output or new_scratch_path(spark, "daily_hashtags")
    )
    load_daily_hashtags(read_table(spark, data_dir, "raw_posts"), table)
    return table.read()


class PostStore:
    """Merge-on-read store of each post's current version, with permanent tombstones for deletes.

    A load from the feed touches ids across the whole store, so copy-on-write would mean a full
    rewrite every time. Instead, each load writes its resolved versions and tombstones as a delta
    next to the base snapshot. Reads resolve only the posts that appear in a delta and pass the rest
    of the base through. :meth:`compact` merges the deltas into the base of a new generation.
    """

    _SCHEMA = (
        "post_id bigint, deleted boolean, received_at timestamp_ntz, msg_id bigint, "
        "text string, lang string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._files = Files(spark)

    def seed(self, posts: DataFrame) -> bool:
        """Write the initial base snapshot from ``posts``, unless the store already has a base."""
        base = posts.select(
            "post_id", "text", "lang", lit(False).alias("deleted")
        ).distinct()
        return (
            self._newest() == 0
            and write_once(base, self._generation(0), "base") is not None
        )

    def merge(self, load_id: str, changes: DataFrame) -> None:
        """Idempotently merge rows from ``extract_post_changes`` and record the load."""
        write_once(
            _resolve_current_versions(changes),
            f"{self._generation(self._newest())}/loads",
            load_id,
        )
        self._files.touch(f"{self.path}/_loads/{load_id}")

    def loads(self) -> list[str]:
        """Return the ids of the completed loads."""
        return self._files.names_in(f"{self.path}/_loads")

    def open_loads(self) -> list[str]:
        """Return the paths of the loads that have not been compacted into the base."""
        loads_dir = f"{self._generation(self._newest())}/loads"
        return [
            f"{loads_dir}/{name}"
            for name in self._files.names_in(loads_dir)
            if name[0] != "."
        ]

    def read(self) -> DataFrame:
        """Return non-deleted posts; ``origin`` shows whether each was last written by the feed."""
        origin = when(col("received_at").isNull(), "store").otherwise("feed")
        active_posts = self._current().where(~col("deleted"))
        return active_posts.select("post_id", "text", "lang", origin.alias("origin"))

    def compact(self) -> None:
        """Write a new base with one row per post, including tombstones. The old base is kept."""
        write_once(self._current(), self._generation(self._newest() + 1), "base")

    def _generation(self, number: int) -> str:
        return f"{self.path}/generation-{number:06d}"

    def _newest(self) -> int:
        names = [
            name
            for name in self._files.names_in(self.path)
            if name.startswith("generation-")
        ]
        committed = (
            name
            for name in reversed(names)
            if self._files.exists(f"{self.path}/{name}/base")
        )
        return int(next(committed, "0").removeprefix("generation-"))

    def _current(self) -> DataFrame:
        base_path = f"{self._generation(self._newest())}/base"
        base = read_or_empty(self._spark, base_path, self._SCHEMA)
        if not (load_paths := self.open_loads()):
            return base
        changes = read_paths(self._spark, load_paths, self._SCHEMA)
        changed_ids = changes.select("post_id")
        candidates = filter_possible_matches(base, changed_ids, "post_id")
        return (
            filter_definite_misses(base, changed_ids, "post_id")
            .union(candidates.join(changed_ids, "post_id", "left_anti"))
            .union(
                _resolve_current_versions(
                    changes.union(candidates.join(changed_ids, "post_id", "left_semi"))
                )
            )
        )


def _resolve_current_versions(versions: DataFrame) -> DataFrame:
    current_version = F.max(struct(*PRECEDENCE, "text", "lang")).alias("winner")
    return (
        versions.groupBy("post_id").agg(current_version).select("post_id", "winner.*")
    )


def load_post_changes(
    messages: DataFrame,
    store: PostStore,
    period: str = "day",
    max_open_loads: int = MAX_OPEN_LOADS,
) -> list[date]:
    """Merge the messages into ``store``, one load per arrival ``period`` (day, week, ...).

    A load id includes its period and a checksum of its raw messages, so only new or changed
    periods are parsed; their start dates are returned. The store is compacted when it has more
    than ``max_open_loads`` uncompacted loads.
    """
    period_start = to_date(date_trunc(period, to_date("received_at"))).alias("start")
    checksum = F.hex(bit_xor(xxhash64("msg_id", "received_at", "value")))
    periods = messages.groupBy(period_start).agg(count("*"), checksum).collect()
    completed = store.loads()
    load_ids = {day: f"{day}-{n}-{digest}" for day, n, digest in periods}
    pending = {
        day: load_id for day, load_id in load_ids.items() if load_id not in completed
    }
    if pending:
        changes = extract_post_changes(
            parse_messages(messages.where(period_start.isin(*pending)))
        )
        changes = materialize(changes.select("*", period_start), "changes", "start")
        for day, load_id in sorted(pending.items()):
            store.merge(load_id, changes.where(col("start") == day))
    if len(store.open_loads()) > max_open_loads:
        store.compact()
    return sorted(pending)


def merge_post_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the stored posts in weekly loads, applying its delete notices."""
    store = PostStore(spark, output or new_scratch_path(spark, "post_store"))
    store.seed(read_table(spark, data_dir, "posts"))
    load_post_changes(read_table(spark, data_dir, "raw_posts"), store, "week")
    return store.read()
