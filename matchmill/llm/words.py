"""Vectorized word splitting that represents words as arrays of byte offsets and hashes instead of Python strings."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from matchmill.llm import ragged

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def load_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read ``lengths`` bytes (at most eight) from each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    unaligned_view = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    return unaligned_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lengths = ends - starts
    hashes = mix64(
        load_bytes(data, starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) // 8
    offsets = 8 * ragged.concat_ranges(
        np.ones(len(long_spans), np.int64), num_tail_chunks
    )
    chunks = load_bytes(
        data,
        np.repeat(starts[long_spans], num_tail_chunks) + offsets,
        np.repeat(lengths[long_spans], num_tail_chunks) - offsets,
    )
    tail_hashes = ragged.segment_sums(
        mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        ragged.lengths_to_offsets(num_tail_chunks),
    )
    hashes[long_spans] = mix64(hashes[long_spans] * GOLDEN_GAMMA + tail_hashes)
    return hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes by recursively combining its two halves."""
    num_windows = max(len(hashes) - length + 1, 0)
    if length == 1 or num_windows == 0:
        return hashes[:num_windows]
    half_hashes = hash_windows(hashes, (length + 1) // 2)
    return mix64(half_hashes[:num_windows] * GOLDEN_GAMMA + half_hashes[-num_windows:])


class Words:
    """Byte spans of the words in an array of texts, split on ASCII whitespace. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``offsets[t]`` up to ``offsets[t + 1]``.
    To override the delimiters, pass ``word_bytes``, a 256-entry boolean mask of the byte values allowed in a word.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray | None = None):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, text_offsets, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(text_offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        self.byte_offsets = text_offsets - text_offsets[0]

        if word_bytes is None:
            is_word_byte = (self.data != 0x20) & (
                self.data - np.uint8(0x09) > 0x0D - 0x09
            )
        else:
            is_word_byte = word_bytes[self.data]
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def quote(self, first: np.ndarray, last: np.ndarray) -> pa.StringArray:
        """Extract the substring from each ``first`` word to the corresponding ``last`` word, inclusive."""
        lengths = self.ends[last] - self.starts[first]
        span_bytes = self.data[ragged.concat_ranges(self.starts[first], lengths)]
        return ragged.to_binary(
            span_bytes, ragged.lengths_to_offsets(lengths), pa.string()
        )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``. Return their zero-based codes and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices
