from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framematch.llm.elias_fano import EliasFano
from framematch.llm.language_model import fit_language_model, score_texts
from framematch.llm.parcels import FAN_OUT, sum_by_key
from framematch.llm.trie import STEPS_PER_DECADE
from tests.llm.support import EDGE_CASE_ROWS, documents, in_order, make_random_text

TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, make_random_text(n, 60, vocabulary=12).replace("w1 ", "THE the "))
        for n in range(10, 90)
    ),
]
UNSEEN_ROWS = [
    (100, "never seen words"),
    *((n, make_random_text(n, 60, vocabulary=14)) for n in range(101, 120)),
]


def extract_ngrams(text, order):
    tokens = [None] * (order - 1) + (text or "").encode().lower().split() + [None]
    return [
        (tuple(tokens[start : start + order - 1]), word)
        for start, word in enumerate(tokens[order - 1 :])
    ]


def score_brute_force(training_rows, rows, order, discount=0.9):
    """Score rows with a dictionary-based reference implementation of the n-gram model."""
    counts_by_context = defaultdict(Counter)
    for _, text in training_rows:
        for context, word in extract_ngrams(text, order):
            for start in range(order):
                counts_by_context[context[start:]][word] += 1
    unigram_counts = counts_by_context[()]
    totals = {
        context: word_counts.total()
        for context, word_counts in counts_by_context.items()
    }

    def quantize(probability):
        return (
            10 ** (round(STEPS_PER_DECADE * math.log10(probability)) / STEPS_PER_DECADE)
            if probability > 0
            else 0
        )

    metrics = defaultdict(lambda: np.zeros(4))
    for doc_id, text in rows:
        for context, word in extract_ngrams(text, order):
            unigram_probability = probability = (unigram_counts[word] + 0.5) / (
                totals[()] + 0.5 * (len(unigram_counts) + 1)
            )
            for start in reversed(range(order - 1)):
                if total := totals.get(context[start:]):
                    word_counts = counts_by_context[context[start:]]
                    backoff = quantize(discount * len(word_counts) / total)
                    probability = (
                        quantize((word_counts[word] - discount) / total)
                        + backoff * probability
                    )
            metrics[doc_id] += (
                1,
                word in unigram_counts,
                math.log10(unigram_probability),
                math.log10(probability),
            )
    return {
        doc_id: (*sums[:2], totals[()], *sums[2:]) for doc_id, sums in metrics.items()
    }


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_brute_force(spark, tmp_path, order):
    fit_language_model(
        documents(spark, TRAINING_ROWS), str(tmp_path), order, shard_tokens=20_000
    )
    actual = score_texts(
        documents(spark, TRAINING_ROWS + UNSEEN_ROWS), str(tmp_path)
    ).collect()
    expected = score_brute_force(TRAINING_ROWS, TRAINING_ROWS + UNSEEN_ROWS, order)
    assert len(actual) == len(expected)
    for doc_id, *metrics in actual:
        assert metrics == pytest.approx(expected[doc_id], rel=1e-8)


def test_sharding_and_multi_hop_shuffle_preserve_scores_and_avoid_skew(spark, tmp_path):
    rows = [
        (n, make_random_text(n, 30, vocabulary=500).replace(" ", " the "))
        for n in range(100)
    ]
    low_fan_out_spark = spark.newSession()
    low_fan_out_spark.conf.set(FAN_OUT.setting, 4)
    results = []
    for session, shard_tokens in ((spark, 1 << 20), (low_fan_out_spark, 200)):
        path = f"{tmp_path}/{shard_tokens}"
        fit_language_model(
            documents(session, rows[:80]),
            path,
            head_words=50,
            shard_tokens=shard_tokens,
        )
        results.append(in_order(score_texts(documents(session, rows), path).collect()))
    assert results[0] == results[1]
    shard_sizes = [file.stat().st_size for file in tmp_path.glob("200/*.trie")]
    assert len(shard_sizes) > 50 and max(shard_sizes) < 3 * np.median(shard_sizes)


@pytest.mark.parametrize("head_words", [0, 3, 100])
def test_text_probabilities_sum_to_one(spark, tmp_path, head_words):
    training_texts = ["a", "a b", "a a", "c", "b", "a", *[""] * 30]
    fit_language_model(
        documents(spark, list(enumerate(training_texts))),
        str(tmp_path),
        head_words=head_words,
    )
    texts = longest_texts = [""]
    for _ in range(6):
        longest_texts = [
            f"{text} {word}"
            for text in longest_texts
            for word in ("a", "b", "c", "unknown")
        ]
        texts = texts + longest_texts
    scores = score_texts(
        documents(spark, list(enumerate(texts))), str(tmp_path)
    ).collect()
    assert sum(10**row.score for row in scores) == pytest.approx(1, abs=0.02)


def test_handles_empty_input_and_rejects_model_overwrite(spark, tmp_path):
    fit_language_model(documents(spark, []), str(tmp_path))
    assert score_texts(documents(spark, []), str(tmp_path)).collect() == []
    assert score_texts(documents(spark, [(1, "a b")]), str(tmp_path)).collect() == [
        (1, 3, 0, 0, 0, 0)
    ]
    with pytest.raises(FileExistsError):
        fit_language_model(documents(spark, []), str(tmp_path))


NUMBERS = st.integers(0, 300) | st.integers(0, 2**63 - 1)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=200)
    | st.lists(NUMBERS, min_size=1),
    st.lists(NUMBERS),
)
def test_elias_fano_matches_sorted_array(numbers, extra_targets):
    values = np.sort(numbers)
    targets = np.array(numbers + extra_targets)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    indices, is_match = sequence.successors(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_size_is_within_space_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 1 << 26, 1 << 16))
    skip_pointer_bits = (64 + 8) / 128
    assert 8 * EliasFano.encode(values).nbytes / len(values) < 12.1 + skip_pointer_bits


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            *[st.sampled_from([0, 1, 2**31 - 1])] * 3,
            st.sampled_from([-5, 2**62]),
            st.integers(0, 9),
        )
    )
)
def test_sum_by_key_supports_any_key_width(records):
    *keys, values = np.array(records, np.int64).reshape(-1, 5).T
    expected = defaultdict(int)
    for *key, value in records:
        expected[tuple(key)] += value
    assert list(zip(*sum_by_key(keys, [values]))) == [
        (*key, total) for key, total in sorted(expected.items())
    ]
