"""Multi-pattern substring matching that avoids testing each term separately."""

from collections import defaultdict
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    substring,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from postpulse.frames import (
    collect_if_small,
    join_skewed_lookup,
    with_columns_evaluated_once,
)
from postpulse.functions.constants import make_lookup
from postpulse.functions.text import any_term_pattern, digest

MAX_PATTERN_ENTRIES = 200
MAX_BROADCAST_ENTRIES = 200_000

# The join strategy finds candidates by term prefix (the anchor), then compares the full term.
_ANCHOR_LENGTH = 6


class TermIndex:
    """An index of ``term`` and ``value`` rows that maps a text to the values of matching terms.

    Terms match as case-insensitive substrings. The strategy depends on the number of entries:

    * up to ``max_pattern_entries``, a single regular expression in the JVM;
    * up to ``max_broadcast_entries``, a broadcast Aho-Corasick automaton over Arrow batches;
    * beyond that, a distributed equi-join that never collects the table.

    All strategies give the same result. The first two are ``row_local``: they need no shuffle and
    support streaming DataFrames.
    """

    def __init__(
        self,
        entries: DataFrame,
        max_pattern_entries: int = MAX_PATTERN_ENTRIES,
        max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    ):
        self._entries = entries.select(lower("term").alias("term"), "value")
        self._result_type = ArrayType(entries.schema.toNullable()["value"].dataType)
        self._rows = collect_if_small(self._entries, max_broadcast_entries)
        self.row_local = self._rows is not None
        self._fits_pattern = self.row_local and len(self._rows) <= max_pattern_entries

    def add_matches(
        self, df: DataFrame, text: Column | str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, a sorted array of distinct matching values; empty for null text."""
        lower_text = lower(text)
        if self._fits_pattern:
            matches = self._match_by_pattern(lower_text)
        elif self.row_local:
            matches = self._match_by_automaton(lower_text)
        else:
            df = self._join_matches(df, lower_text)
            matches = col("_found")
        matches = sort_array(array_distinct(coalesce(matches, array())))
        return with_columns_evaluated_once(df, **{output_col: matches}).drop("_found")

    @cached_property
    def _values_by_term(self) -> dict[str, list]:
        grouped = defaultdict(list)
        for term, value in sorted(set(self._rows)):
            grouped[term].append(value.asDict() if isinstance(value, Row) else value)
        return dict(grouped)

    def _match_by_pattern(self, lower_text: Column) -> Column:
        # The regex captures only the longest term at each position, so include its prefixes too.
        terms = self._values_by_term
        prefix_values = {
            longest: [
                value
                for term in terms
                if longest.startswith(term)
                for value in terms[term]
            ]
            for longest in terms
        }
        longest_terms = regexp_extract_all(
            lower_text, lit(f"(?=({any_term_pattern(terms)}))"), 1
        )
        return flatten(
            transform(
                array_distinct(longest_terms),
                make_lookup(prefix_values, self._result_type),
            )
        )

    def _match_by_automaton(self, lower_text: Column) -> Column:
        broadcast_automaton = self._shared_automaton
        empty_term_values = self._values_by_term.get("", [])
        arrow_type = to_arrow_type(self._result_type)

        @arrow_udf(self._result_type)
        def match_terms(texts: pa.Array) -> pa.Array:
            automaton = broadcast_automaton.value

            def match_text(text: str) -> list:
                matches = (
                    dict(entry for _, entry in automaton.iter(text))
                    if automaton
                    else {}
                )
                return empty_term_values + [
                    value for values in matches.values() for value in values
                ]

            matches = [
                None if text is None else match_text(text) for text in texts.to_pylist()
            ]
            return pa.array(matches, arrow_type)

        return match_terms(lower_text)

    @cached_property
    def _shared_automaton(self) -> Broadcast:
        automaton = ahocorasick.Automaton()
        for term, values in self._values_by_term.items():
            automaton.add_word(term, (term, values))
        automaton.make_automaton()
        return self._entries.sparkSession.sparkContext.broadcast(automaton)

    def _join_matches(self, df: DataFrame, lower_text: Column) -> DataFrame:
        """Add ``_found`` by joining substrings of each distinct text with the terms.

        Each anchor maps to the lengths of the terms with that prefix. Candidate substrings are
        truncated to those lengths and joined on the full term. This avoids a many-to-many join
        between the terms that share a common anchor and the texts that contain it.
        """
        terms = self._entries.distinct()
        term_lengths = terms.groupBy(
            substring("term", 1, _ANCHOR_LENGTH).alias("anchor")
        ).agg(collect_set(length("term")).alias("lengths"))
        anchor_sizes, max_term_length = term_lengths.agg(
            collect_set(length("anchor")), coalesce(F.max(array_max("lengths")), lit(0))
        ).first()

        texts = (
            df.select(lower_text.alias("text"))
            .distinct()
            .withColumn("_digest", digest("text"))
        )
        substrings = (
            texts.withColumn("start", explode(sequence(lit(1), length("text") + 1)))
            .select(
                "_digest",
                substring("text", col("start"), max_term_length).alias("piece"),
            )
            .withColumn("size", explode(lit(anchor_sizes).cast("array<int>")))
            .withColumn("anchor", left("piece", "size"))
        )
        candidates = (
            join_skewed_lookup(substrings, term_lengths, "anchor")
            .withColumn("length", explode("lengths"))
            .select("_digest", left("piece", "length").alias("term"))
        )
        matches = (
            candidates.join(terms, "term")
            .groupBy("_digest")
            .agg(collect_set("value").alias("_found"))
        )
        keyed_df = df.withColumn("_digest", digest(lower_text))
        return join_skewed_lookup(keyed_df, matches, "_digest", "left").drop("_digest")
