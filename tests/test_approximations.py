"""Validate the approximate and machine learning jobs against brute-force results or held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from framematch.functions.batches import to_matrix, normalize_rows
from framematch.functions.pixels import colour_counts, perceptual_hash
from framematch.operators.matrices import Projection
from framematch.plans import (
    embeddings,
    evaluation,
    learned_search,
    learning,
    reports,
    robustness,
)
from framematch.plans.terms_sql import (
    FRAMES,
    QUERY_KEY_COLUMNS,
    REQUESTS,
    SEARCH,
    normalize_hash,
    build_query,
    usable,
)
from framematch.sources.store import load_table
from tests.archive import append_rows, at, make_histogram, picture, encode_raw_video
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


class KeyedVectors:
    """Keys and unit vectors loaded from a SQL query. The vector must be the last column."""

    def __init__(self, sql, data_dir):
        *key_columns, vectors = run_sql(sql, data_dir).columns
        self.keys = list(zip(*(column.to_pylist() for column in key_columns)))
        self.place = {key: index for index, key in enumerate(self.keys)}
        self.unit = normalize_rows(to_matrix(vectors))
        self.group = np.unique([key[0] for key in self.keys], return_inverse=True)[1]

    def in_order(self, result_df):
        """Collect rows in the order of ``self.keys``, requiring exactly one row per key."""
        rows = result_df.collect()
        rows_by_key = {row[: len(self.keys[0])]: row for row in rows}
        assert len(rows) == len(self.keys)
        return [rows_by_key[key] for key in self.keys]


def load_frame_vectors(data_dir):
    select_sql = (
        "SELECT videoname, framenumber, histogramvector FROM searchable ORDER BY 1, 2"
    )
    return KeyedVectors(build_query(FRAMES, select_sql), data_dir)


def load_query_vectors(data_dir):
    return KeyedVectors(
        build_query(
            REQUESTS, "SELECT imagename, targetimagehash, query_vector FROM queries"
        ),
        data_dir,
    )


def load_embeddings(data_dir, table, key_column, pattern="%"):
    predicate = f"{usable('embedding', 128)} AND {key_column} LIKE '{pattern}'"
    return KeyedVectors(
        f"SELECT {key_column}, embedding FROM {table} WHERE {predicate}", data_dir
    )


def recall(result_df, queries, candidates, distances, k):
    """Assert that each query has ``k`` ranked results with correct distances, and return recall@k."""
    key_length = len(queries[0])
    results_by_query = {query: [] for query in queries}
    for row in collect_sorted_tuples(result_df):
        results_by_query[row[:key_length]].append((row[-1], row[key_length + 1 : -1]))
        assert row[key_length] == len(results_by_query[row[:key_length]])
    index_by_key = {key: n for n, key in enumerate(candidates)}
    hits = 0
    for query, exact_distances in zip(queries, distances):
        assert (
            results_by_query[query] == sorted(set(results_by_query[query]))
            and len(results_by_query[query]) == k
        )
        for distance, candidate in results_by_query[query]:
            assert distance == pytest.approx(
                exact_distances[index_by_key[candidate]], abs=5.1e-7
            )
            hits += (
                exact_distances[index_by_key[candidate]]
                <= np.partition(exact_distances, k - 1)[k - 1] + 1e-6
            )
    return hits / (k * len(queries))


@pytest.fixture(params=["sample", "odd-tight"])
def case(request):
    """Return a (Spark session, data directory) pair."""
    fixture_names = (
        ("spark", "medium_dir")
        if request.param == "sample"
        else ("tight_spark", "odd_dir")
    )
    return tuple(map(request.getfixturevalue, fixture_names))


def test_embedding_search_meets_recall_threshold(case):
    stills = load_embeddings(case[1], "still_embeddings", "still_path", "%.jpg")
    queries = load_embeddings(case[1], "query_embeddings", "imagename")
    result_df = embeddings.approx_embedding_search(*case)
    assert (
        recall(
            result_df, queries.keys, stills.keys, 1 - queries.unit @ stills.unit.T, 5
        )
        >= 0.9
    )


def converged_kmeans_cost(points, seed):
    rng = np.random.default_rng(seed)
    centroids = points[rng.integers(len(points), size=1)]

    def compute_squared_distances():
        return np.maximum(
            1 - 2 * points @ centroids.T + np.square(centroids).sum(axis=1), 0
        )

    while len(centroids) < 32:
        min_squared_distances = compute_squared_distances().min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(
                    points, p=min_squared_distances / min_squared_distances.sum()
                ),
            ]
        )
    for _ in range(50):
        assignments = compute_squared_distances().argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return compute_squared_distances().min(axis=1).sum()


@pytest.mark.parametrize("batch_rows", [50, 2000])
def test_approx_quantiles_are_within_rank_tolerance(spark, medium_dir, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    frames = load_frame_vectors(medium_dir)
    queries = load_query_vectors(medium_dir)
    distances = np.round(1 - queries.unit @ frames.unit.T, 6)
    num_frames = len(frames.keys)
    rows = collect_sorted_tuples(
        evaluation.approx_distance_quantiles(session, medium_dir)
    )
    assert [row[:3] for row in rows] == [
        (*key, pct) for key in sorted(queries.keys) for pct in (1, 10, 50, 90)
    ]
    for *key, pct, frame_count, value in rows:
        query_distances = distances[queries.place[tuple(key)]]
        tolerance = 0.002 * num_frames + 2
        assert frame_count == num_frames and value in query_distances
        assert (
            np.sum(query_distances < value) + 1 - tolerance
            <= num_frames * pct / 100
            <= np.sum(query_distances <= value) + tolerance
        )


def test_approx_distinct_hash_counts_are_within_tolerance(case):
    sql_by_store = {
        name: f"SELECT hashvalue FROM {name}"
        for name in ("frame_features", "legacy_frames", "frame_writes")
    }
    sql_by_store["all"] = " UNION ALL ".join(sql_by_store.values())
    estimates = reports.approx_distinct_hashes(*case).collect()
    assert sorted(row.store_name for row in estimates) == sorted(sql_by_store)
    for name, hash_rows, estimate in estimates:
        hashes = run_sql(
            f"SELECT {normalize_hash('hashvalue')} FROM ({sql_by_store[name]})", case[1]
        )[0].drop_null()
        assert hash_rows == len(hashes)
        assert estimate == pytest.approx(len(hashes.unique()), rel=0.03)


def test_pair_model_generalizes_to_held_out_labels(spark, medium_dir, tmp_path):
    scored_df = learning.learn_pair_similarity(spark, medium_dir, str(tmp_path))
    labels = run_sql("FROM pair_labels", medium_dir).to_pandas()
    frames = load_frame_vectors(medium_dir)
    for side in "ab":
        labels[side] = [
            frames.place.get(key)
            for key in zip(labels[f"video_{side}"], labels[f"frame_{side}"])
        ]
    pairs = labels.dropna(subset=["a", "b"]).merge(
        scored_df.toPandas(), how="outer", validate="1:1"
    )
    similarity = np.einsum(
        "ij,ij->i", *(frames.unit[pairs[side].astype(int)] for side in "ab")
    )
    np.testing.assert_allclose(pairs.cosine_distance, 1 - similarity, atol=5.1e-7)
    assert pairs.held_out.equals(pairs.label_id % 5 == 0)

    labelled_pairs = pairs.dropna(subset="looks_alike").astype({"looks_alike": bool})
    holdout = labelled_pairs[labelled_pairs.held_out]

    def compute_roc_auc(scores):
        margins = (
            scores[holdout.looks_alike].to_numpy()[:, None]
            - scores[~holdout.looks_alike].to_numpy()
        )
        return np.mean(np.sign(margins) + 1) / 2

    best_single_feature_auc = max(
        compute_roc_auc(-holdout.hamming), compute_roc_auc(-holdout.cosine_distance)
    )
    assert compute_roc_auc(holdout.probability) >= best_single_feature_auc - 0.03
    base_rate = labelled_pairs[~labelled_pairs.held_out].looks_alike.mean()
    assert np.mean((holdout.probability - holdout.looks_alike) ** 2) < np.mean(
        (base_rate - holdout.looks_alike) ** 2
    )
    saved_model = learning.PairModel.load(spark, f"{tmp_path}/pair_model")
    assert_same_rows(
        scored_df.withColumn("probability", saved_model.probability()), scored_df
    )


def test_pair_model_ignores_held_out_labels(spark, tmp_path):
    frames = [("v", n, 0.0, f"{n:x}", None, make_histogram(n)) for n in range(20)]
    labels = [(n, "v", 0, "v", n, n % 5 == 0) for n in range(20)]
    scored_df = learning.learn_pair_similarity(
        spark, append_rows(tmp_path, frame_features=frames, pair_labels=labels)
    )
    assert [row.probability for row in scored_df.collect()] == pytest.approx(
        [1 / 18] * 20
    )


def test_reduced_embeddings_retain_maximum_variance(case, tmp_path):
    stills = load_embeddings(case[1], "still_embeddings", "still_path")
    reduced = np.array(
        [
            row.reduced
            for row in stills.in_order(
                embeddings.reduce_embeddings(*case, str(tmp_path))
            )
        ]
    )
    top_eigenvalues = np.linalg.eigvalsh(np.cov(stills.unit.T, bias=True))[::-1][:16]
    np.testing.assert_allclose(reduced.var(axis=0), top_eigenvalues)
    np.testing.assert_allclose(reduced.mean(axis=0), 0, atol=1e-9)
    saved_projection = Projection.load(case[0], f"{tmp_path}/embedding_projection")
    np.testing.assert_allclose(
        saved_projection.directions @ saved_projection.directions.T,
        np.eye(16),
        atol=1e-9,
    )
    np.testing.assert_array_equal(saved_projection.apply(stills.unit), reduced)


def test_colour_codes_preserve_similarity(case, tmp_path):
    frames = load_frame_vectors(case[1])
    rows = frames.in_order(learning.learn_colour_codes(*case, str(tmp_path)))
    codes = np.array([int(row.colour_code, 16) for row in rows], np.uint64)
    has_similar_code = np.bitwise_count(codes[:, None] ^ codes) <= 8
    distances = 1 - frames.unit @ frames.unit.T
    is_similar_to_next = (np.diff(frames.group) == 0) & (
        np.diagonal(distances, 1) <= 0.01
    )
    assert np.diagonal(has_similar_code, 1)[is_similar_to_next].mean() >= 0.9
    assert has_similar_code[distances >= 0.5].mean() <= 0.01
    saved_projection = Projection.load(case[0], f"{tmp_path}/colour_code")
    assert (
        np.packbits(saved_projection.apply(frames.unit[:1]) > 0).tobytes().hex()
        == rows[0].colour_code
    )


def test_colour_code_search_ranks_frames_with_nearest_codes(case, tmp_path):
    spark, data_dir = case
    frames = load_frame_vectors(data_dir)
    queries = load_query_vectors(data_dir)
    result_df = learned_search.search_colour_codes(spark, data_dir, str(tmp_path))
    codes = np.array(
        [
            int(row[2], 16)
            for row in frames.in_order(load_table(spark, f"{tmp_path}/frame_codes"))
        ],
        "u8",
    )
    rows, hits = collect_sorted_tuples(result_df), 0
    assert len(rows) == 30 * len(queries.keys)
    for matches in (rows[start : start + 30] for start in range(0, len(rows), 30)):
        exact_distances = 1 - frames.unit @ queries.unit[queries.place[matches[0][:2]]]
        hamming_distances = np.bitwise_count(codes ^ np.uint64(int(matches[0][5], 16)))
        indices = [frames.place[row[3:5]] for row in matches]
        assert sorted(indices) == sorted(
            np.argsort(hamming_distances, kind="stable")[:30]
        )
        assert [row[7] for row in matches] == hamming_distances[indices].tolist()
        np.testing.assert_allclose(
            [row[8] for row in matches], np.sort(exact_distances[indices]), atol=5.1e-7
        )
        hits += np.sum(exact_distances[indices] <= np.sort(exact_distances)[29] + 0.1)
    assert hits >= 0.75 * len(rows) or len(frames.keys) < 5000
    assert_same_rows(
        learned_search.search_colour_codes(spark, data_dir, index=str(tmp_path)),
        result_df,
    )


def test_pair_model_search_matches_brute_force(case, tmp_path):
    result_df = learned_search.search_pair_model(*case, str(tmp_path))
    intercept, hamming_weight, cosine_weight = learning.PairModel.load(
        case[0], f"{tmp_path}/pair_model"
    )
    logit_sql = f"'{intercept}'::DOUBLE + '{hamming_weight}'::DOUBLE * hamming + '{cosine_weight}'::DOUBLE * sqrt(cosine_distance)"
    order_by = (
        "ORDER BY probability DESC, cosine_distance, hamming, videoname, framenumber"
    )
    brute_force_sql = f"""
        SELECT {QUERY_KEY_COLUMNS}, row_number() OVER (PARTITION BY {QUERY_KEY_COLUMNS} {order_by})::INTEGER AS match_rank,
               videoname, framenumber, hamming, cosine_distance, probability
        FROM (SELECT *, 1 / (1 + exp(-({logit_sql}))) AS probability FROM scored
              QUALIFY row_number() OVER (PARTITION BY {QUERY_KEY_COLUMNS}, videoname {order_by}) = 1)
        QUALIFY match_rank <= 3"""
    assert_same_rows(result_df, run_sql(build_query(SEARCH, brute_force_sql), case[1]))


def test_downscaled_frame_ranks_match_brute_force(any_spark, tmp_path):
    samples = {
        "odd": [picture(seed % 9, 33, 35) for seed in range(20)],
        "even": [picture(3), picture(4)],
    }
    files = [
        (path, at(0), encode_raw_video([frame for frame in frames for _ in range(5)]))
        for path, frames in samples.items()
    ]
    expected = []
    for path, frames in samples.items():
        frames, downscaled = np.stack(frames), np.stack(frames)
        for y, x in np.ndindex(*frames.shape[1:3]):
            downscaled[:, y, x] = frames[
                :, y & ~1 : (y | 1) + 1, x & ~1 : (x | 1) + 1
            ].mean(axis=(1, 2))
        cosine_distances = np.round(
            1
            - normalize_rows(1.0 * colour_counts(downscaled))
            @ normalize_rows(1.0 * colour_counts(frames)).T,
            6,
        )
        hamming_distances = np.bitwise_count(
            (perceptual_hash(downscaled)[:, None] ^ perceptual_hash(frames)).view(
                np.uint64
            )
        )
        for n, distance_rows in enumerate(zip(cosine_distances, hamming_distances)):
            metrics = [
                (row[n], 1 + np.sum(row < row[n]), 5 + 5 * row.argmin())
                for row in distance_rows
            ]
            expected.append((path, 5 + 5 * n, *metrics[0], *metrics[1]))
    result_df = robustness.shrunk_frame_recall(
        any_spark, append_rows(tmp_path, video_files=[*files, ("bad", at(0), b"")])
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)
