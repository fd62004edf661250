"""Language-agnostic document statistics for separating prose from low-quality text.

Most follow the filters of Rae et al., "Scaling Language Models" (2021), appendix A.
"""

import string

import numpy as np

from postpulse.llm.arrays import TextBlock, count_terms, mix64

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "period": ".",
    "exclamation": "!?",
    "pause": ",;:",
    "symbol": "\"#$%&'()*+-/<=>@[\\]^_`{|}~",
    "beyond_ascii": "".join(map(chr, range(128, 256))),
}
_REPEATED_NGRAM_SIZES = (2, 3, 6)


def _byte_class_mask(*classes: str) -> np.ndarray:
    return np.isin(
        np.arange(256), [ord(c) for name in classes for c in _BYTE_CLASSES[name]]
    )


_BYTE_CLASS_MASKS = {name: _byte_class_mask(name) for name in _BYTE_CLASSES}
_ENDS_SENTENCE = _byte_class_mask("period", "exclamation")


def text_statistics(texts: TextBlock) -> dict[str, np.ndarray]:
    """Compute one finite value per text for each statistic; all are 0 for an empty text."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def _share(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _max_per_text(text_idx: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    max_values = np.zeros(n_texts, np.int64)
    np.maximum.at(max_values, text_idx, values)
    return max_values


def _byte_statistics(texts: TextBlock) -> dict[str, np.ndarray]:
    sizes = np.diff(texts.offsets)
    bin_idx = np.repeat(256 * np.arange(len(texts)), sizes) + texts.data
    counts = np.bincount(bin_idx, minlength=256 * len(texts)).reshape(-1, 256)
    frequencies = _share(counts, sizes[:, None])
    class_counts = {
        name: counts[:, mask].sum(axis=1) for name, mask in _BYTE_CLASS_MASKS.items()
    }
    return {
        "bytes": sizes,
        "byte_entropy": -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(
            axis=1
        ),
        **{f"{name}_share": _share(n, sizes) for name, n in class_counts.items()},
    }


def _word_statistics(texts: TextBlock) -> dict[str, np.ndarray]:
    starts, ends = texts.runs(~_BYTE_CLASS_MASKS["space"].take(texts.data))
    text_idx = texts.owners(starts)
    lengths = ends - starts
    hashes = texts.hashes(starts, ends)
    n_words = np.bincount(text_idx, minlength=len(texts))

    def mean_per_word(
        values: np.ndarray | None, group_idx: np.ndarray = text_idx
    ) -> np.ndarray:
        return _share(np.bincount(group_idx, values, len(texts)), n_words)

    ends_sentence = _ENDS_SENTENCE[texts.data[ends - 1]]
    first_bytes = texts.data[starts]
    is_same_text = text_idx[1:] == text_idx[:-1]
    is_lowercase_start = (
        is_same_text & ends_sentence[:-1] & _BYTE_CLASS_MASKS["lower"][first_bytes[1:]]
    )
    is_mid_sentence_capital = (
        is_same_text & ~ends_sentence[:-1] & _BYTE_CLASS_MASKS["upper"][first_bytes[1:]]
    )
    term_text_idx, _, term_counts = count_terms(text_idx, hashes, 40)
    stats = {
        "words": n_words,
        "mean_word_bytes": mean_per_word(lengths),
        "longest_word_bytes": _max_per_text(text_idx, lengths, len(texts)),
        "short_word_share": mean_per_word(lengths <= 3),
        "sentence_end_share": mean_per_word(ends_sentence),
        "lower_case_opening_share": mean_per_word(is_lowercase_start, text_idx[1:]),
        "stray_capital_share": mean_per_word(is_mid_sentence_capital, text_idx[1:]),
        "stutter_share": mean_per_word(
            is_same_text & (hashes[1:] == hashes[:-1]), text_idx[1:]
        ),
        "distinct_word_share": mean_per_word(None, term_text_idx),
        "top_word_share": _share(
            _max_per_text(term_text_idx, term_counts, len(texts)), n_words
        ),
    }
    ngram_hashes = hashes
    for n in range(2, max(_REPEATED_NGRAM_SIZES) + 1):
        ngram_hashes = mix64(ngram_hashes[:-1]) + hashes[n - 1 :]
        if n in _REPEATED_NGRAM_SIZES:
            is_within_text = text_idx[: len(ngram_hashes)] == text_idx[n - 1 :]
            ngram_text_idx, _, term_counts = count_terms(
                text_idx[n - 1 :][is_within_text], ngram_hashes[is_within_text], 40
            )
            stats[f"repeated_{n}_gram_share"] = mean_per_word(
                term_counts - 1, ngram_text_idx
            )
    return stats


def _line_statistics(texts: TextBlock) -> dict[str, np.ndarray]:
    starts, ends = texts.runs((texts.data != ord("\n")) & (texts.data != ord("\r")))
    text_idx = texts.owners(starts)
    n_lines = np.bincount(text_idx, minlength=len(texts))
    line_text_idx, _, line_counts = count_terms(
        text_idx, texts.hashes(starts, ends), 40
    )

    def mean_per_line(
        values: np.ndarray, group_idx: np.ndarray = text_idx
    ) -> np.ndarray:
        return _share(np.bincount(group_idx, values, len(texts)), n_lines)

    return {
        "mean_line_bytes": mean_per_line(ends - starts),
        "finished_line_share": mean_per_line(_ENDS_SENTENCE[texts.data[ends - 1]]),
        "repeated_line_share": mean_per_line(line_counts - 1, line_text_idx),
    }
