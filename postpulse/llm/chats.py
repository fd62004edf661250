"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the whole history with every request stores each conversation many times, one
turn longer each time. A rolling hash over the turns finds these prefixes without pairwise
comparison. Only built-in DataFrame functions are used, and long conversations are partitioned
across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    lower,
    nvl,
    replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from postpulse.llm.corpus import store, materialize_step

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

# ChatML special tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Two independent 64-bit hashes of each turn, and two of the conversation prefix ending at it.
_HASH_COLUMNS = ["hash_0", "hash_1"]
_PREFIX = ["prefix_0", "prefix_1"]
_TURN_KEY = ["conv_id", "turn", *_HASH_COLUMNS]


def format_chats(turns: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Render the conversations retained by :func:`deduplicate_conversations` as ChatML.

    The input has ``conv_id``, ``turn``, ``role`` and ``text`` columns. The result has ``conv_id``,
    ``n_copies``, ``n_turns``, the ChatML ``text``, and the ``assistant_spans`` to train on: the
    ``start`` and ``end`` character offsets of each response, including its end token. ChatML
    tokens inside a turn are escaped with a space. Each row holds at most ``part_turns`` turns,
    regardless of turn numbering: a typical conversation fits in ``part`` 0, and a longer one is
    split across rows without truncation.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    deduplicated = _normalize_turns(turns).join(
        materialize_step("kept_turns", _deduplicated_turn_keys, turns), _TURN_KEY
    )
    header = concat(
        lit(TURN_START),
        _escape_chatml_tokens(translate("role", "\r\n", "  ")),
        lit("\n"),
    )
    turn = struct(
        "n",
        concat(header, _escape_chatml_tokens(col("text")), lit(f"{TURN_END}\n")).alias(
            "rendered"
        ),
        when(col("role") == "assistant", length(header)).alias("answer_at"),
    )
    part = call_function("div", col("n") - 1, lit(part_turns)).alias("part")
    parts = deduplicated.groupBy("conv_id", part, "n_copies").agg(
        sort_array(collect_set(turn)).alias("turns")
    )
    return parts.select(
        "conv_id",
        "part",
        "n_copies",
        size("turns").alias("n_turns"),
        array_join("turns.rendered", "").alias("text"),
        _answer_spans(col("turns")).alias("assistant_spans"),
    )


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Conversations are compared by their ordered roles and texts, regardless of turn numbering.
    Among exact duplicates, the lowest id is kept. Roles are trimmed and lowercased; null roles
    default to ``unknown``, null texts to an empty string, and null turn numbers to -1. Duplicate
    rows count once, distinct turns with the same number are ordered by hash, and rows with a null
    ``conv_id`` are dropped. Other columns are ignored.
    """
    return _drop_prefix_duplicates(_compute_prefix_hashes(turns))


def _deduplicated_turn_keys(turns: DataFrame) -> DataFrame:
    """Return the key and position ``n`` of each turn in the deduplicated conversations."""
    prefixes = _compute_prefix_hashes(turns)
    return prefixes.select(*_TURN_KEY, "n").join(
        store(_drop_prefix_duplicates(prefixes), "maximal"), "conv_id"
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's 1-based position ``n``, rolling hashes and chat ``length``.

    ``block`` is the partition id after range partitioning the turns into evenly sized ranges.
    The turns are materialized so that this assignment stays stable.
    """
    partitioned = (
        _normalize_turns(turns)
        .select(_TURN_KEY)
        .distinct()
        .repartitionByRange(*_TURN_KEY)
    )
    hashed = store(partitioned.withColumn("block", spark_partition_id()), "turns")
    numbered = _with_running_aggregates(
        hashed.withColumn("n", lit(1)), ["n"], F.sum, lambda a, b: a + b
    )
    # Include the position in each turn's hash to make the running XOR order-sensitive.
    turn_hashes = numbered.withColumns(
        {name: xxhash64(lit(name), "n", *_HASH_COLUMNS) for name in _PREFIX}
    )
    prefixes = _with_running_aggregates(
        turn_hashes, _PREFIX, bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    lengths = hashed.groupBy("conv_id").agg(count("*").alias("length"))
    return store(prefixes.join(store(lengths, "lengths"), "conv_id"), "prefixes")


def _drop_prefix_duplicates(prefixes: DataFrame) -> DataFrame:
    is_last_turn = col("n") == col("length")
    grouped = prefixes.where(is_last_turn).groupBy(*_PREFIX)
    distinct = grouped.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.where(~is_last_turn).select(*_PREFIX).distinct()
    return distinct.join(proper_prefixes, _PREFIX, "left_anti").drop(*_PREFIX)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    turn_number = col("turn").cast("bigint")
    normalized = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(turn_number, lit(-1)).alias("turn"),
        coalesce(lower(trim("role")), lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return normalized.withColumns(
        {name: xxhash64(lit(name), "role", "text") for name in _HASH_COLUMNS}
    )


def _with_running_aggregates(
    turns: DataFrame,
    columns: list[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``columns`` with running aggregates per conversation, computed block by block."""
    block_totals = turns.groupBy("conv_id", "block").agg(
        *(aggregate(c).alias(c) for c in columns)
    )
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    preceding_blocks = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_totals = struct(
        *(nvl(aggregate(c).over(preceding_blocks), lit(0)).alias(c) for c in columns)
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", *_HASH_COLUMNS
    )
    return (
        block_totals.select("conv_id", "block", preceding_totals.alias("carried"))
        .join(turns, ["conv_id", "block"])
        .withColumns(
            {
                c: combine(col("carried")[c], aggregate(c).over(block_window))
                for c in columns
            }
        )
        .drop("carried")
    )


def _escape_chatml_tokens(text: Column) -> Column:
    return replace(text, lit("<|im_"), lit("< |im_"))


def _answer_spans(turns: Column) -> Column:
    empty_spans = array().cast("array<struct<start: int, end: int>>")

    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc["end"] + length(turn["rendered"])
        span = struct(
            (acc["end"] + turn["answer_at"]).alias("start"), (end - 1).alias("end")
        )
        spans = when(turn["answer_at"].isNull(), acc["spans"])
        spans = spans.otherwise(array_append(acc["spans"], span))
        return struct(end.alias("end"), spans.alias("spans"))

    return F.aggregate(
        turns, struct(lit(0).alias("end"), empty_spans.alias("spans")), add_turn
    )["spans"]
