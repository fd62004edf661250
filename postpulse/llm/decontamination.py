"""Detect benchmark items in a corpus, even if their numbers, names or units were changed.

Documents and items are converted to templates, and sliding windows of template tokens are joined
by hash. Windows with the same offset between a document and an item form an *alignment*, which is
accepted if it substitutes the item's slot values consistently. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    forall,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from postpulse.frames import with_columns_evaluated_once
from postpulse.llm.corpus import (
    TEXT_KEY,
    nest_rows,
    store,
    store_with_metrics,
    text_key,
    unnest_rows,
    sanitize_utf8,
)
from postpulse.llm.templates import NAME, PLACEHOLDERS, canonicalize_word, extract_words
from postpulse.operators.membership import (
    filter_definite_misses,
    filter_possible_matches,
)

WINDOW_TOKENS = 8
MIN_TOKENS = 13
MIN_PLAIN_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_TOKENS,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    A match requires as many windows as ``min_tokens`` consecutive tokens would give, or all windows
    of a shorter item. An item shorter than ``window_size`` is matched whole. An alignment is
    consistent if a repeated item value always maps to the same value and distinct names stay
    distinct. In an inconsistent alignment, only windows with unchanged values count.

    The result has ``doc_id``, ``item_id``, ``coverage`` (the fraction of the item's windows found),
    ``changed_slots`` (0 for a literal copy) and the document's key. A window with fewer than
    ``MIN_PLAIN_WORDS`` non-placeholder words is too generic as a template, so it matches only
    literally, however short its item is. Texts without words match nothing. Items with identical
    text are reported under their smallest id, and duplicate rows are reported once.
    """
    min_windows = max(1, min_tokens - window_size + 1)
    item_windows, metrics = store_with_metrics(
        _benchmark_windows(benchmark, window_size, min_windows),
        "item_windows",
        widths=collect_set("width"),
    )
    texts = _with_template(
        docs.select("doc_id", *text_key(), sanitize_utf8().alias("text"))
    )
    widths = explode(lit(sorted(metrics["widths"] or [window_size]))).alias("width")
    doc_windows = filter_possible_matches(
        _explode_windows(texts.select("*", widths)), item_windows, "digest"
    )
    doc_windows = _with_window_content(doc_windows, "doc_id", *TEXT_KEY)
    item_lookup = item_windows.withColumnsRenamed(
        {"at": "item_at", "values": "item_values"}
    )
    matches = filter_possible_matches(doc_windows, item_windows, "key").join(
        item_lookup, ["key", "tokens"]
    )

    group_cols = ["doc_id", *TEXT_KEY, "item_id", "variant", "n_windows", "templates"]
    all_templates_match = (size("templates") > 0) & (
        size(array_except("templates", "hits")) == 0
    )
    matched_variants = (
        _aggregate_alignments(matches, group_cols)
        .select(*group_cols, "changed_slots", explode("accepted").alias("item_at"))
        .groupBy(*group_cols)
        .agg(
            collect_set("item_at").alias("hits"),
            F.max("changed_slots").alias("changed"),
        )
        .withColumn("n", size("hits"))
        .where((col("n") >= least("n_windows", lit(min_windows))) | all_templates_match)
    )
    best_match = F.max(
        struct((col("n") / col("n_windows")).alias("coverage"), "changed")
    )
    return matched_variants.groupBy("doc_id", "item_id", *TEXT_KEY).agg(
        best_match["coverage"].alias("coverage"),
        best_match["changed"].alias("changed_slots"),
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add or replace ``contaminated``, the match count ``n_items`` and the maximum ``coverage``.

    All input rows are preserved. ``options`` are passed to :func:`find_contamination`.
    """
    grouped = find_contamination(docs, benchmark, **options).groupBy(*TEXT_KEY)
    doc_stats = grouped.agg(
        count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    return unnest_rows(
        _join_contamination(nest_rows(docs), store(doc_stats, "leaks"), "left"),
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        coverage=coalesce("coverage", lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    contaminated_keys = store(
        find_contamination(docs, benchmark, **options).select(*TEXT_KEY).distinct(),
        "leaks",
    )
    return unnest_rows(
        _join_contamination(nest_rows(docs), contaminated_keys, "left_anti")
    )


def _join_contamination(
    rows: DataFrame, contamination: DataFrame, how: str
) -> DataFrame:
    """Left or anti join with ``contamination``, bypassing the join for rows known to be clean.

    A plain join would shuffle and sort every text once ``contamination`` is too large to broadcast.
    """
    joined_candidates = filter_possible_matches(rows, contamination, "text_hash").join(
        contamination, TEXT_KEY, how
    )
    clean_rows = filter_definite_misses(rows, contamination, "text_hash")
    return joined_candidates.unionByName(clean_rows, allowMissingColumns=True)


def _with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``template`` tokens and the ``lowered`` words used as slot values."""
    tokenized = with_columns_evaluated_once(
        texts, words=extract_words(col("text"))
    ).drop("text")
    tokenized = with_columns_evaluated_once(
        tokenized, lowered=transform("words", lambda word: lower(word))
    )
    return with_columns_evaluated_once(
        tokenized, template=zip_with("words", "lowered", canonicalize_word)
    ).drop("words")


def _explode_windows(texts: DataFrame) -> DataFrame:
    """Emit one row per window of ``width`` template tokens, with its position ``at`` and hash."""
    last_start = size("template") - col("width") + 1
    windows = texts.withColumn(
        "at", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )
    return windows.withColumn("digest", xxhash64(F.slice("template", "at", "width")))


def _with_window_content(windows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select each window's ``tokens`` and ``values``; hash whichever must match as join ``key``."""
    values = F.slice("lowered", "at", "width")
    content = windows.select(
        *passthrough_cols,
        "at",
        F.slice("template", "at", "width").alias("tokens"),
        transform(values, lambda word: regexp_replace(word, r"[\s-]+", " ")).alias(
            "values"
        ),
    )
    key_source = when(_is_template(), col("tokens")).otherwise(col("values"))
    return with_columns_evaluated_once(content, key=xxhash64(key_source))


def _is_template() -> Column:
    return (
        size(F.filter("tokens", lambda token: ~token.isin(*PLACEHOLDERS)))
        >= MIN_PLAIN_WORDS
    )


def _benchmark_windows(
    benchmark: DataFrame, window_size: int, min_windows: int
) -> DataFrame:
    """Build windows for each item as written and lowercased, where case no longer marks names.

    ``templates`` lists the positions of the item's first windows that allow substituted values.
    Matching all of them counts as contamination, even if there are fewer than ``min_windows``.
    """
    distinct_items = benchmark.groupBy(sanitize_utf8().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    text_variants = explode(array_distinct(array("text", lower("text")))).alias("text")
    variants = distinct_items.select("item_id", text_variants).withColumn(
        "variant", xxhash64("text")
    )
    texts = _with_template(variants).withColumn(
        "width", least(size("template"), lit(window_size))
    )
    windows = _with_window_content(
        _explode_windows(texts), "item_id", "variant", "width", "digest"
    )
    by_variant = Window.partitionBy("item_id", "variant")
    template_positions = sort_array(
        collect_set(when(_is_template(), col("at"))).over(by_variant)
    )
    return windows.where(col("width") > 0).withColumns(
        {
            "n_windows": count("*").over(by_variant),
            "templates": F.slice(template_positions, 1, min_windows),
        }
    )


def _aggregate_alignments(matches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Collect each alignment's ``accepted`` item windows. Group size is bounded by item length."""
    zipped = arrays_zip("tokens", "item_values", "values")
    slots = F.filter(zipped, lambda slot: slot["tokens"].isin(*PLACEHOLDERS))
    is_literal = forall(slots, lambda slot: slot["item_values"] == slot["values"])
    alignments = matches.groupBy(*group_cols, col("at") - col("item_at")).agg(
        array_distinct(flatten(collect_set(slots))).alias("slots"),
        collect_set("item_at").alias("matched"),
        collect_set(when(is_literal, col("item_at"))).alias("literal"),
    )

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_slots = F.filter("slots", lambda slot: slot["tokens"] == NAME)
    is_consistent = all_distinct(col("slots.item_values")) & all_distinct(
        name_slots["values"]
    )
    n_changed = size(
        F.filter("slots", lambda slot: slot["item_values"] != slot["values"])
    )
    return alignments.select(
        *group_cols,
        when(is_consistent, col("matched")).otherwise(col("literal")).alias("accepted"),
        when(is_consistent, n_changed).otherwise(0).alias("changed_slots"),
    )
