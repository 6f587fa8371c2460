"""Test the array helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from framematch.llm import arrays
from framematch.llm.memo import BoundedCache
from framematch.llm.words import Words, sliding_reduce
from tests.llm.support import split_words


@settings(deadline=None)
@given(st.lists(st.text("aaab \n\x0bé\x00\x1c", max_size=40), min_size=1, max_size=8))
def test_word_hashes_match_only_for_equal_words(texts):
    words = Words.of(pa.array(["before", *texts])[1:])
    assert words.counts().tolist() == [len(split_words(text)) for text in texts]
    expected = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


def test_splits_punctuation_when_enabled():
    words = Words.of(pa.array(["Hey!! a-b"]), split_punctuation=True)
    assert [
        bytes(words.data[start:end]) for start, end in zip(words.starts, words.ends)
    ] == b"Hey !! a - b".split()


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 13))
def test_sliding_reduce_uses_exact_window_width(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    array = np.array(values, np.uint64)
    assert sliding_reduce(array, width, np.minimum).tolist() == list(map(min, windows))
    hashes = sliding_reduce(array, width).tolist()
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(0, 2**22)
        | st.sampled_from([2**62, 2**63 - 1, -1, -(2**63)])
    )
)
def test_ranking_matches_numpy_unique(values):
    array = np.array(values, np.int64)
    for actual, expected in zip(
        arrays.ranked(array), np.unique(array, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = [None, "", *("x" * size for size in (5, 500, 30, 30, 30, 30, 1))]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in arrays.chunks([pa.record_batch({"text": texts})], size=64)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) <= 64 for chunk in chunks)


def test_cache_reuses_values_and_evicts_when_full():
    def compute_lengths(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array(map(len, keys.to_pylist()))

    computed_keys = []
    cache = BoundedCache(compute_lengths, pa.int64(), most_bytes=100)
    assert cache(pa.array([b"aa", b"b", b"aa"])).to_pylist() == [2, 1, 2]
    assert cache(pa.array([b"", b"b", b"x" * 99])).to_pylist() == [0, 1, 99]
    assert cache(pa.array([b"aa", b"b"])).to_pylist() == [2, 1]
    assert computed_keys == [b"aa", b"b", b"", b"x" * 99, b"aa"]
