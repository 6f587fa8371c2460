"""Split batches of texts into words and compute 64-bit hashes of words and word n-grams.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from framematch.llm.arrays import flat_bytes, lengths_to_offsets, concat_ranges

# The constants of the SplitMix64 generator.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit integers."""
    return mix64(left * _GOLDEN + right)


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable = hash_pairs
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine`` (a hash by default) in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_punctuation: bool = False) -> Words:
        """Split texts into words. With ``split_punctuation``, each run of ASCII punctuation is a separate word."""
        data, text_offsets = flat_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        if split_punctuation:
            continues_word[1:-1] &= ~np.diff(_IS_PUNCTUATION[data])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTES[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            hash_pairs(offsets.view(np.uint64), tail_blocks),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return hashes + lengths.view(np.uint64) * _GOLDEN


def ngram_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index of every n-gram contained in a single text, and the per-text n-gram offsets."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)
