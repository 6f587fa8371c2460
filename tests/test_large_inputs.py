"""Check that resource usage stays bounded as inputs grow. All frames, hashes and videos are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans

from framematch import limits
from framematch.functions.batches import to_packed, normalize_rows
from framematch.operators import clustering, components, joins, radius, scan
from framematch.operators.cluster_index import ClusterIndex
from framematch.operators.extraction import split_frames_and_errors
from framematch.operators.matrices import sum_over_vectors
from framematch.operators.pictures import (
    Feature,
    extract_picture_features,
    sampled_pictures,
)
from framematch.operators.top_k import COSINE, HAMMING, TopK
from framematch.plans.duplicates import near_duplicate_groups
from framematch.sources.files import read_files
from framematch.sources.store import TableLayout, Store
from framematch.workspace import materialize_and_measure
from tests.archive import (
    append_rows,
    make_histogram,
    picture,
    encode_raw_video,
    make_request,
)
from tests.support import collect_sorted_tuples


def make_limited_session(spark, settings):
    session = spark.newSession()
    for limit, value in settings.items():
        session.conf.set(limit.setting, value)
    return session


def histograms(count):
    """Generate `count` histograms by randomly perturbing 200 base histograms."""
    base_vectors = np.array([make_histogram(seed) for seed in range(200)])[
        np.arange(count) % 200
    ]
    return (
        base_vectors
        * np.random.default_rng(count).uniform(0.7, 1.3, base_vectors.shape)
    ).astype(np.float32)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    frames = [
        (f"v{n // 50}", n, 0.0, "f", None, vector)
        for n, vector in enumerate(histograms(8000).tolist())
    ]
    requests = [
        (n, 0, n, make_request(f"image{n}", "f", vector))
        for n, vector in enumerate(histograms(20).tolist())
    ]
    return append_rows(
        tmp_path_factory.mktemp("archive"),
        frame_features=frames,
        search_requests=requests,
    )


@pytest.fixture
def fitted(monkeypatch):
    """Record the DataFrames used to fit cluster centroids."""
    inputs, original_fit = [], KMeans.fit
    monkeypatch.setattr(
        KMeans, "fit", lambda self, df: inputs.append(df) or original_fit(self, df)
    )
    monkeypatch.setattr(
        "framematch.operators.clustering.sum_over_vectors",
        lambda df, *args: inputs.append(df) or sum_over_vectors(df, *args),
    )
    return inputs


def test_large_cluster_index_caps_partition_count_and_supports_upserts(spark, tmp_path):
    session = make_limited_session(spark, {limits.BUCKET_ROWS: 20})
    vectors = histograms(10_000)
    path = str(tmp_path)
    df = session.createDataFrame(
        pa.table({"id": np.arange(10_000), "vector": to_packed(vectors)})
    )
    ClusterIndex.build(df, 96).save(path, ["id"])
    assert (
        1 < len({file.parent for file in tmp_path.glob("rows-*/*/*/*.parquet")}) <= 64
    )

    updates = df.filter("id < 200").selectExpr("id + 9901 AS id", "vector")
    ClusterIndex.upsert(
        path, updates.selectExpr("id", "1 AS version"), updates, ["version"]
    )
    index = ClusterIndex.load(session, path)
    top_k = TopK(["asked"], COSINE, 2, ["id"])
    queries = df.filter("id < 200").toDF("asked", "query_vector")
    result = index.nearest(index.exact_visits(queries, top_k), top_k)
    assert collect_sorted_tuples(result, "asked", "id") == [
        (n, n + shift) for n in range(200) for shift in (0, 9901)
    ]
    assert index.rows.count() == 10_101


@pytest.mark.parametrize("broadcast_queries", [10, 1000])
def test_top_k_scan_matches_every_value_of_array_join_key(spark, broadcast_queries):
    session = make_limited_session(spark, {limits.BROADCAST_QUERIES: broadcast_queries})
    df = session.range(0, 400, 1, 1).selectExpr("id", "id AS bits", "id div 4 AS part")
    join_key_expr = "array_remove(sequence(0L, 99L), id div 4) AS part"
    queries = session.range(300).selectExpr(
        "id AS asked", "id AS query_bits", join_key_expr
    )
    result = TopK(["asked"], HAMMING, 2, ["id"]).scan(df, queries, on="part")
    ranked = {
        n: sorted(
            ((n ^ row).bit_count(), row) for row in range(400) if row // 4 != n // 4
        )
        for n in range(300)
    }
    assert collect_sorted_tuples(result, "asked", "hamming", "id") == [
        (n, *pair) for n in ranked for pair in ranked[n][:2]
    ]


def test_nearest_centre_computes_full_scores_only_for_near_ties(monkeypatch):
    points = normalize_rows(histograms(8000).astype(float))
    centroids = np.vstack(
        [points[:200], points[:10] + np.random.default_rng(0).normal(0, 1e-8, (10, 96))]
    )
    scored_counts = []
    closeness = clustering.closeness
    monkeypatch.setattr(
        clustering,
        "closeness",
        lambda *args: scored_counts.append(len(args[0])) or closeness(*args),
    )
    assert (
        clustering.nearest_centre(points, centroids)
        == closeness(points, centroids).argmax(axis=1)
    ).all()
    assert 400 <= sum(scored_counts) < 500


def test_large_upsert_joins_only_affected_rows(spark, tmp_path, monkeypatch):
    session = make_limited_session(spark, {limits.BROADCAST_BYTES: 2000})
    row_counts = []
    join = joins.salted_join
    monkeypatch.setattr(
        joins,
        "salted_join",
        lambda df, *args: row_counts.append(df.count()) or join(df, *args),
    )
    layout = TableLayout(
        "version int, name string", key=("name",), version=("version",)
    )
    existing = {f"a rather long video name {n}": 1 for n in range(1000)}
    updates = {f"a rather long video name {n}": n % 3 for n in range(950, 1050)}
    store = Store(session, str(tmp_path), layout)
    for batch in (existing, updates):
        store.upsert(session.createDataFrame(zip(batch.values(), batch), layout.schema))
    assert row_counts == [50, 50, 50]
    expected = [
        (max(existing.get(name, 0), updates.get(name, 0)), name)
        for name in existing | updates
    ]
    assert collect_sorted_tuples(store.read()) == sorted(expected)


def test_near_pair_join_replicates_each_hash_nine_times(spark, monkeypatch):
    base_hashes = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 15_000)
    hashes = np.sort(np.concatenate([base_hashes, base_hashes ^ 0xFF]))
    row_counts, mask_fn = [], radius._masked
    monkeypatch.setattr(
        radius,
        "_masked",
        lambda *args: row_counts.append(mask_fn(*args).count()) or mask_fn(*args),
    )
    result = radius.find_near_pairs(
        materialize_and_measure(spark.createDataFrame(pa.table({"bits": hashes})))
    )
    assert sum(row_counts) == 9 * len(hashes)
    neighbours = (
        (bits, hashes[np.bitwise_count((hashes ^ bits).view(np.uint64)) <= 8])
        for bits in hashes
    )
    expected = [
        (bits, other) for bits, others in neighbours for other in others if bits < other
    ]
    assert collect_sorted_tuples(result, "bits", "other_bits") == expected


def test_grouping_transitive_near_duplicates_replicates_hashes_in_one_pass(
    spark, tmp_path, monkeypatch
):
    base_hashes = np.random.default_rng(0).integers(1 << 63, size=300).tolist()
    chains = [
        [f"{base_hash ^ mask:016x}" for mask in (0, 0xFF, 0xFFFF, 0xFFFFFF)]
        for base_hash in base_hashes
    ]
    frames = [
        (hex_hash, 5, 0.0, hex_hash, None, None)
        for chain in chains
        for hex_hash in chain
    ]
    row_counts, mask_fn = [], radius._masked
    monkeypatch.setattr(
        radius,
        "_masked",
        lambda *args: row_counts.append(mask_fn(*args).count()) or mask_fn(*args),
    )
    result = near_duplicate_groups(spark, append_rows(tmp_path, frame_features=frames))
    assert sum(row_counts) == 9 * len(frames)
    assert collect_sorted_tuples(result) == sorted(
        (hex_hash, min(chain), 4, 4) for chain in chains for hex_hash in chain
    )


@pytest.fixture
def sent_on(monkeypatch):
    """Record the number of rows shuffled by each connected components iteration."""
    row_counts = []
    local_stars = components._local_stars
    monkeypatch.setattr(
        components,
        "_local_stars",
        lambda *args: row_counts.append(local_stars(*args).count())
        or local_stars(*args),
    )
    return row_counts


def test_long_chain_does_not_reshuffle_converged_components(spark, sent_on):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = np.random.default_rng(0).permutation(200).tolist()
    pairs = [(n + 1, n) for n in range(1000, 11_000, 2)]
    edges = session.createDataFrame(
        [*zip(chain, chain[1:]), *pairs], "a bigint, b bigint"
    ).repartition(4)
    assert (
        collect_sorted_tuples(components.connected_components(edges))
        == [(n, 0) for n in range(1, 200)] + pairs
    )
    assert 0 < sum(sent_on[1:]) < 2 * len(chain)


def test_dense_component_shuffles_one_row_per_node(spark, sent_on):
    session = make_limited_session(spark, {limits.SLICE_ROWS: 200})
    edges = session.range(0, 300 * 300, 1, 1).selectExpr(
        "id div 300 AS a", "id % 300 AS b"
    )
    assert collect_sorted_tuples(components.connected_components(edges)) == [
        (n, 0) for n in range(1, 300)
    ]
    assert sum(sent_on) == 300


def test_feature_extraction_limits_arrow_batch_bytes(spark, tmp_path):
    for video in range(8):
        (tmp_path / f"{video}.mp4").write_bytes(
            encode_raw_video([picture(20 * video + n, 256, 256) for n in range(20)])
        )
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    batch_bytes = Feature(
        "bigint", lambda batch: np.full(len(batch), batch.nbytes), least_pictures=1000
    )
    pictures = sampled_pictures(read_files(spark, str(tmp_path)), every=1)
    sizes = collect_sorted_tuples(
        split_frames_and_errors(
            extract_picture_features(pictures, bits=batch_bytes)
        ).frames,
        "bits",
    )
    assert len(sizes) == 160 and max(sizes)[0] < 5 << 20
    assert spark.conf.get(config_key) == original_value
