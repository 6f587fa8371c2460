from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from framematch.llm import jaccard_join as joining
from framematch.llm import minhash
from framematch.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_clusters,
    jaccard_join,
)
from framematch.llm.minhash import SimilarityConfig, jaccard_matrix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    label_connected_components,
    documents,
    replace_words,
    collect_ids_and_texts,
    in_order,
    jaccard,
    make_random_text,
)

BASE_TEXT = make_random_text(1, 150)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + n, replace_words(BASE_TEXT, *random.Random(n).sample(range(150), n % 5)))
        for n in range(40)
    ),
    *(
        (200 + n, replace_words(make_random_text(2, 100), *range(10, 10 + 10 * n, 10)))
        for n in range(8)
    ),
    (300, make_random_text(3, 14)),
    (301, " ".join(make_random_text(3, 14).split()[:12])),
    (302, make_random_text(3, 14).upper().replace(" ", "\n")),
]


@pytest.fixture(scope="module")
def brute_force():
    def passes_length_filter(left, right):
        shorter, longer = sorted(len(ROWS[i][1] or "") for i in (left, right))
        return longer < 10 * shorter + 10

    candidate_pairs = (
        pair
        for pair in combinations(range(len(ROWS)), 2)
        if passes_length_filter(*pair)
    )
    edges = [
        (left, right)
        for left, right in candidate_pairs
        if jaccard(ROWS[left][1], ROWS[right][1]) >= 0.8
    ]
    labels = label_connected_components(len(ROWS), edges)
    expected = []
    for i, (doc_id, _) in enumerate(ROWS):
        members = [row[0] for row, label in zip(ROWS, labels) if label == labels[i]]
        cluster_id = min(
            (member for member in members if member is not None), default=None
        )
        expected.append(
            (doc_id, cluster_id, sum(i in edge for edge in edges), len(members))
        )
    return in_order(expected)


@pytest.mark.parametrize(
    ("session", "block_texts"), [("spark", 512), ("tight_spark", 4)]
)
def test_edge_counts_and_clusters_match_brute_force(
    request, session, block_texts, brute_force
):
    actual = jaccard_join(
        documents(request.getfixturevalue(session), ROWS), block_texts=block_texts
    ).collect()
    assert in_order(row[:4] for row in actual) == brute_force
    representatives = in_order((row.doc_id, row.class_id) for row in actual if row.kept)
    assert set(representatives) == {(row[1], row[1]) for row in brute_force}
    assert len(representatives) == round(sum(1 / row[3] for row in brute_force))


def test_jaccard_clusters_match_brute_force(spark, brute_force):
    actual = jaccard_clusters(documents(spark, ROWS), block_texts=3).collect()
    assert in_order(row[:3] for row in actual) == in_order(
        (*row[:2], row[3]) for row in brute_force
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    verify, tile_counts = joining._verified, []
    monkeypatch.setattr(
        joining,
        "_verified",
        lambda tiles, similarity: tile_counts.append(tiles.count())
        or verify(tiles, similarity),
    )
    actual = jaccard_join(
        documents(spark, [(n, f"{BASE_TEXT} stamp{n}") for n in range(3000)])
    ).collect()
    assert {row[1:4] for row in actual} == {(0, 2999, 3000)} and tile_counts == [0]


def test_keeps_one_row_per_cluster(spark, brute_force):
    deduplicated = collect_ids_and_texts(drop_near_duplicates(documents(spark, ROWS)))
    assert set(deduplicated) <= set(ROWS) and len(deduplicated) == len(
        set(deduplicated)
    )
    assert {row[0] for row in deduplicated} == {row[1] for row in brute_force}
    assert len(deduplicated) == round(sum(1 / row[3] for row in brute_force))


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(0.5, recall=0.99),
        SimilarityConfig(0.9, most_hashes=64),
    ],
)
def test_banding_uses_fewest_bands_for_target_recall(similarity):
    num_bands, rows_per_band = similarity.banding()
    miss_probability = 1 - similarity.threshold**rows_per_band
    assert num_bands * rows_per_band <= similarity.most_hashes
    assert (
        1 - miss_probability ** (num_bands - 1)
        < similarity.recall
        <= 1 - miss_probability**num_bands
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(0.1, most_hashes=8)


def test_collision_rate_at_threshold_matches_target_recall():
    similarity = SimilarityConfig(recall=0.9, most_hashes=64)
    texts = [
        text
        for seed in range(3000)
        for text in (
            make_random_text(seed, 54),
            " ".join(make_random_text(seed, 54).split()[:44]),
        )
    ]
    bands = similarity.band_hashes(*similarity.ngrams(pa.array(texts)))
    assert 0.89 < (bands[::2] == bands[1::2]).any(axis=1).mean() < 0.94


def test_jaccard_matrix_is_exact_when_chunked(monkeypatch):
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 50)
    texts = [make_random_text(seed, 300, vocabulary=3) for seed in range(6)]
    ngrams, offsets = SimilarityConfig().ngrams(pa.array(texts))
    actual = jaccard_matrix(ngrams, np.diff(offsets), np.arange(2), np.arange(6))
    assert actual.tolist() == [
        [jaccard(left, right) for right in texts] for left in texts[:2]
    ]
