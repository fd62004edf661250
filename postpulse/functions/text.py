"""Column expressions for cleaning post text and extracting lines, tokens, words and hashtags."""

import os
import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    substring_index,
    transform,
    trim,
    unhex,
    when,
)

from postpulse.functions.columns import as_column

# A Unicode letter, number or underscore.
WORD_CHARACTER = r"[\p{L}\p{N}_]"
HASHTAG = f"#{WORD_CHARACTER}+"

# Noise removed during cleaning: @mentions and URLs attached to a preceding symbol.
MENTION = "@[A-Za-z0-9]+"
ATTACHED_URL = rf"[^0-9A-Za-z \t]{WORD_CHARACTER}+://\S+"
_NOISE = f"{MENTION}|{ATTACHED_URL}"

# Matches through the next noise and captures the text before it. A naive search would restart at
# every letter of a long unspaced word, taking seconds per post; this scans each word only once.
_UP_TO_NOISE = (
    rf"(?sU)\G((?:[0-9A-Za-z \t]+|(?!{_NOISE}).{WORD_CHARACTER}*)*+)(?:{_NOISE})"
)


def _replace(text: Column | str, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def remove_mentions(text: Column | str) -> Column:
    """Replace each mention and attached URL with a space. URLs preceded by a space are kept."""
    text = as_column(text)
    # The full regex is several times more expensive than these checks, and few texts need it.
    may_have_attached_url = text.contains("://") & text.rlike(
        "://(?<! https://)(?<! http://)"
    )
    return (
        when(may_have_attached_url, regexp_replace(text, _UP_TO_NOISE, "$1 "))
        .when(text.contains("@"), regexp_replace(text, MENTION, " "))
        .otherwise(text)
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace into a single space and trim both ends."""
    text = as_column(text)
    may_need_collapse = text.contains("  ") | text.rlike("[^ -~]")
    return trim(
        when(may_need_collapse, regexp_replace(text, r"(?U)\s+", " ")).otherwise(text)
    )


def lines(text: Column | str) -> Column:
    """Split text into lines as if it were written with a trailing LF and read back."""
    text = as_column(text)
    # A trailing CR combines with that LF into a single CRLF line ending.
    text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return split(_replace(_replace(text, "\r\n", "\n"), "\r", "\n"), "\n")


def last_line(text: Column | str) -> Column:
    """Return the text after the last CR or LF, or the whole text if it contains neither."""
    return substring_index(substring_index(text, "\n", -1), "\r", -1)


def tokens(text: Column | str) -> Column:
    """Lowercase the text and split on each space, CR and LF, preserving tabs and punctuation."""
    # Splitting on a single literal character bypasses the regex engine.
    return split(_replace(_replace(lower(text), "\r", " "), "\n", " "), " ")


def matching_tokens(text: Column | str, terms: Iterable[str]) -> Column:
    """Return the tokens that equal one of ``terms``, including duplicates."""
    normalized_terms = normalize_terms(terms)
    return F.filter(tokens(text), lambda token: token.isin(normalized_terms))


def words(text: Column | str) -> Column:
    """Extract runs of ASCII letters and apostrophes from the lowercased text."""
    return regexp_extract_all(lower(text), lit("[a-z']+"), 0)


def hashtags(text: Column | str) -> Column:
    """Extract lowercased hashtags, including duplicates. Null text gives an empty array."""
    matches = regexp_extract_all(lower(text), lit(HASHTAG), 0)
    return when(as_column(text).contains("#"), matches).otherwise(array())


def distinct_hashtags(text: Column | str) -> Column:
    return array_distinct(hashtags(text))


def extract_mentions(text: Column | str) -> Column:
    """Extract distinct lowercased usernames, ignoring any @ preceded by a word character."""
    usernames = regexp_extract_all(text, lit(r"@(?<!\w@)(\w+)"), 1)
    return array_distinct(transform(usernames, lambda name: lower(name)))


def digest(text: Column | str) -> Column:
    """Return the SHA-256 digest, to shuffle in place of the text when only equality matters."""
    return unhex(sha2(text, 256))


def normalize_terms(terms: Iterable[str | None]) -> list[str]:
    """Lowercase, deduplicate and sort terms for matching, dropping null and empty entries."""
    return sorted({term.lower() for term in terms if term})


def any_term_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches the longest of ``terms`` at a given position.

    Common prefixes are factored out, as in a trie, so non-matching positions fail fast.
    """
    sorted_terms = sorted(set(terms))
    if not sorted_terms:
        return "(?!)"
    prefix = os.path.commonprefix(sorted_terms)
    suffixes = [term[len(prefix) :] for term in sorted_terms if term != prefix]
    if not suffixes:
        return re.escape(prefix)
    branches = "|".join(
        any_term_pattern(group) for _, group in groupby(suffixes, lambda t: t[0])
    )
    return (
        f"{re.escape(prefix)}(?:{branches}){'?' if sorted_terms[0] == prefix else ''}"
    )


def contains_any(text: Column | str, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of ``terms`` as a substring, ignoring case."""
    return lower(text).rlike(any_term_pattern(normalize_terms(terms)))


def whole_word_matches(text: Column | str, terms: Iterable[str]) -> Column:
    """Extract lowercased matches of ``terms`` with no adjacent letter, number or underscore."""
    term_pattern = any_term_pattern(normalize_terms(terms))
    # Java lookbehind uses whole code points only if the pattern contains one above U+FFFF, so
    # U+10000 is listed explicitly even though the character class already includes it.
    pattern = (
        f"(?=({term_pattern})(?!{WORD_CHARACTER}))(?<![{WORD_CHARACTER}\U00010000])"
    )
    return regexp_extract_all(lower(text), lit(pattern), 1)
