"""N-gram shingling, MinHash LSH banding and exact Jaccard similarity for batches of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from framematch.llm.arrays import lengths_to_offsets, run_bounds
from framematch.llm.words import Words, hash_pairs, mix64, ngram_starts, sliding_reduce

# A set of bands is stored as a bitmask in a signed 64-bit integer.
_MOST_BANDS = 63
_MATRIX_CELLS = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts match if their sets of lowercased word n-grams have a Jaccard similarity of at least ``threshold``.
    A text with fewer than ``ngram`` words is treated as a single n-gram, so all texts without words match.
    A pair at the threshold shares a band with probability ``recall``; more similar pairs are more likely to.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.99999
    most_hashes: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram >= 1):
            raise ValueError("need 0 < threshold <= 1, 0 < recall < 1 and ngram >= 1")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that meet the target recall to limit false positives."""
        for rows_per_band in range(self.most_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows_per_band
            if (
                miss_prob ** min(self.most_hashes // rows_per_band, _MOST_BANDS)
                <= 1 - self.recall
            ):
                return (
                    math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), rows_per_band
        raise ValueError(
            f"{self.most_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of n-gram hashes and each text's offsets into it."""
        words = Words.of(pc.utf8_lower(texts))
        pad_lengths = np.maximum(self.ngram - words.counts(), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
        starts, offsets = ngram_starts(
            lengths_to_offsets(words.counts() + pad_lengths), self.ngram
        )
        return sliding_reduce(padded, self.ngram)[starts], offsets

    def band_hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a matrix with one row per text and one hash per band. Each band uses a different seed."""
        num_bands, rows_per_band = self.banding()
        factors = (
            mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)) | 1
        ).astype(np.uint32)
        values = (ngrams >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), offsets[:-1])
            for factor in factors
        ]
        hashes = np.arange(1, num_bands + 1, dtype=np.uint64)[:, None]
        for row in np.reshape(minhashes, (rows_per_band, num_bands, -1)):
            hashes = hash_pairs(hashes, row)
        return np.ascontiguousarray(hashes.T).view(np.int64)


def jaccard_matrix(
    ngrams: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity between the texts in ``left`` and ``right``.

    Text ``t`` has ``counts[t]`` n-grams.
    """
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_indices = np.repeat(np.arange(len(counts)), counts)[order]
    distinct_indices = run_bounds(ngrams, text_indices)[:-1]
    text_indices = text_indices[distinct_indices]
    doc_freqs = np.diff(run_bounds(ngrams[distinct_indices]))
    set_sizes = np.bincount(text_indices)

    is_shared = doc_freqs > 1
    text_indices = text_indices[np.repeat(is_shared, doc_freqs)]
    columns = np.repeat(np.arange(is_shared.sum()), doc_freqs[is_shared])
    intersections = np.zeros((len(left), len(right)))
    for start, stop in pairwise(run_bounds(columns * len(counts) // _MATRIX_CELLS)):
        incidence = np.zeros(
            (len(counts), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[text_indices[start:stop], columns[start:stop] - columns[start]] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
