"""Batch encoding of texts to token IDs with a ``tokenizers`` vocabulary."""

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from matchmill.llm import ragged
from matchmill.llm.words import Words

_MAX_CACHED_WORDS = 3_000_000
_ENCODE_BATCH_SIZE = 256
_PROBE_TEXT = " Tokens  of\tone text,\r\nsplit at\x0bwhite\x0cspace: 12 3 , . it 's é\n"


class TextEncoder:
    """Encodes texts without special tokens. If the tokenizer ignores whitespace, token IDs are cached per word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._encode([_PROBE_TEXT])[0], self._encode(_PROBE_TEXT.split())[0]
        )
        self._forget()

    def encode(
        self,
        texts: pa.Array,
        words: Words,
        codes: np.ndarray,
        unique_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets. ``codes`` and ``unique_indices`` come from ``factorize(words.hashes)``."""
        if not self._by_word:
            return self._encode(texts.fill_null("").to_pylist())
        starts, lengths = (
            column[codes] for column in self._look_up(words, unique_indices)
        )
        return (
            self._ids[ragged.concat_ranges(starts, lengths)],
            ragged.lengths_to_offsets(lengths)[words.offsets],
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), array("q", [0])
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.asarray(ids), np.asarray(offsets)

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._starts, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _look_up(
        self, words: Words, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and token count of each word at ``word_indices``, encoding any cache misses."""
        if (
            len(self._hashes) > _MAX_CACHED_WORDS
            or len(self._ids) > 8 * _MAX_CACHED_WORDS
        ):
            self._forget()
        order = np.argsort(words.hashes[word_indices])
        word_indices = word_indices[order]
        hashes = words.hashes[word_indices]
        slots = np.searchsorted(self._hashes, hashes)
        is_miss = (
            self._hashes.take(slots, mode="clip") != hashes
            if len(self._hashes)
            else np.ones(len(slots), bool)
        )

        ids, offsets = self._encode(
            words.quote(word_indices[is_miss], word_indices[is_miss]).to_pylist()
        )
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[is_miss])
        self._starts = np.insert(
            self._starts, slots[is_miss], len(self._ids) + offsets[:-1]
        )
        self._lengths = np.insert(self._lengths, slots[is_miss], np.diff(offsets))
        self._ids = np.concatenate([self._ids, ids])

        cache_indices = np.empty_like(slots)
        cache_indices[order] = slots + np.cumsum(is_miss) - is_miss
        return self._starts[cache_indices], self._lengths[cache_indices]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON, cached per process so that tasks reuse its word cache."""
    # Each task has one core, so extra threads would only add time and memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(Tokenizer.from_str(definition))
