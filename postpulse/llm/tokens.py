"""Batch encoding of texts to token ids."""

import json
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from postpulse.llm.arrays import TextBlock, binary_array, lengths_to_offsets, ranges

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A byte-level vocabulary maps these bytes to themselves, and the rest to characters from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_WORDS_PER_CALL = 128
_WORDS_PER_BATCH = 1 << 15
# The tiktoken fast path can take quadratic time on very long words.
_MAX_FAST_PATH_CHARS = 1 << 13


class BulkEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, about 8x faster.

    Byte-level BPE never merges across the space before a word. Texts are split there, and each
    distinct word is encoded once by ``tiktoken`` with the tokenizer's own vocabulary. Other
    tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        """``definition`` is the content of a tokenizer's JSON file."""
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.max_id = max(tokenizer.get_vocab().values())
        self._definition = tokenizer.to_str()
        config = json.loads(self._definition)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = _merge_ranks(config) if _is_plain_byte_bpe(config) else None

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets at which each text's ids start."""
        if self._ranks is None:
            return self._encode_whole(texts)
        is_boundary = self._word_starts(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(texts.data, boundaries).dictionary_encode()
        ids, offsets = self._encode_words(TextBlock.of(words.dictionary))

        word_idx = words.indices.to_numpy()
        starts = offsets.astype(np.int32)
        lengths = np.diff(starts).take(word_idx)
        batches = (
            slice(n, n + _WORDS_PER_BATCH)
            for n in range(0, len(word_idx) + 1, _WORDS_PER_BATCH)
        )
        id_batches = [
            ids.take(ranges(starts.take(word_idx[batch]), lengths[batch]))
            for batch in batches
        ]
        return (
            np.concatenate(id_batches),
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, texts.offsets)],
        )

    def _word_starts(self, texts: TextBlock) -> np.ndarray:
        """Mark spaces whose next byte in the same text can't start whitespace or an added token."""
        can_start_word = np.arange(256) > ord(" ")
        can_start_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in self._added]
        ] = False
        spaces = np.flatnonzero(texts.data[:-1] == ord(" "))
        is_start = np.zeros(len(texts.data) + 1, bool)
        is_start[spaces] = can_start_word.take(texts.data[1:].take(spaces))
        is_start[texts.offsets - 1] = False
        return is_start

    def _encode_words(self, words: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per call, then recover per-word offsets from token byte lengths."""
        is_chunk_start = ~self._word_starts(words)[words.offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            TextBlock(words.data, words.offsets[is_chunk_start])
        )
        vocabulary = self._ranks | {
            token.encode(): token_id for token, token_id in self._added.items()
        }
        token_sizes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)
        return ids, np.searchsorted(
            lengths_to_offsets(token_sizes.take(ids)), words.offsets
        )

    def _encode_whole(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        strings = binary_array(texts.data, texts.offsets).view(pa.string()).to_pylist()
        ids = [self._encode_one(text) for text in strings]
        return np.concatenate([np.empty(0, "<u4"), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_one(self, text: str) -> np.ndarray:
        if self._ranks is not None and len(text) <= _MAX_FAST_PATH_CHARS:
            return self._merger.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bulk",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check if a tokenizer splits only by ``_PRETOKENIZE_PATTERN`` and has ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merge_ids = [
        model["vocab"].get(left + right, -1) for left, right in model["merges"]
    ]
    return (
        pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not (model["dropout"] or model["end_of_word_suffix"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(prev_id < next_id for prev_id, next_id in pairwise(merge_ids))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _merge_ranks(config: dict) -> dict[bytes, int]:
    vocabulary = config["model"]["vocab"]
    merges = config["model"]["merges"]
    tokens = [token for token in vocabulary if len(token) == 1] + [
        "".join(pair) for pair in merges
    ]
    return {
        token.translate(_UNPRINTABLE).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
