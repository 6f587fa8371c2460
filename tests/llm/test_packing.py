from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framematch.llm.packing import (
    find_best_fill,
    minimum_slack_patterns,
    pack_sequences,
)
from framematch.llm.tokens import ID_TYPE
from tests.llm.support import EDGE_CASE_ROWS, documents, in_order, make_random_text

LENGTHS = st.lists(st.integers(1, 20), max_size=10)


@settings(deadline=None)
@given(LENGTHS, st.integers(0, 60))
def test_best_fill_matches_brute_force_subset_sum(lengths, capacity):
    selected = find_best_fill(np.bincount(lengths, minlength=1), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths)
    assert sum(selected) == max(total for total in subset_sums if total <= capacity)


@settings(deadline=None)
@given(LENGTHS, st.integers(1, 1000))
def test_patterns_use_each_chunk_exactly_once(lengths, num_copies):
    used_counts = Counter()
    for pattern, repeats in minimum_slack_patterns(
        num_copies * np.bincount(lengths, minlength=1), 20
    ):
        assert sum(pattern) <= 20
        used_counts.update(pattern * repeats)
    assert used_counts == Counter(lengths * num_copies)


def test_minimum_slack_packs_two_sequences_where_first_fit_decreasing_needs_three():
    assert list(minimum_slack_patterns(np.bincount([5, 4, 4, 3, 2, 2]), 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


@pytest.mark.parametrize("pool_bytes", [32 << 20, 60_000])
def test_each_token_is_packed_into_exactly_one_chunk(
    spark, tokenizer, plain_ids, pool_bytes
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, make_random_text(n, n % 90)) for n in range(10, 400)),
        *[(9, "\x01" * 99)] * 1500,
    ]
    sequences = pack_sequences(
        documents(spark, rows), tokenizer, 200, pad_id=7, pool_bytes=pool_bytes
    ).collect()
    actual = []
    for sequence in sequences:
        ids, num_tokens = np.frombuffer(sequence.ids, ID_TYPE).tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == num_tokens
            num_tokens += chunk.length
            actual.append(
                (
                    chunk.doc_id,
                    chunk.start,
                    chunk.doc_tokens,
                    ids[chunk.offset : num_tokens],
                )
            )
        assert sequence.n_tokens == num_tokens <= 200
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (200 - num_tokens)
        )

    encoded = [(doc_id, [*plain_ids(text), 2]) for doc_id, text in rows]
    expected = (
        (doc_id, start, len(ids), ids[start : start + 200])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 200)
    )
    assert in_order(actual) == in_order(expected)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.99 * 200 * len(
        sequences
    )


@pytest.mark.parametrize(("texts", "stored"), [(0, []), (3, [16]), (4, [4])])
def test_power_of_two_length_is_not_padded(spark, tokenizer, texts, stored):
    sequences = pack_sequences(
        documents(spark, [(n, "") for n in range(texts)]), tokenizer, 16
    ).collect()
    assert [len(sequence.ids) // ID_TYPE.itemsize for sequence in sequences] == stored
