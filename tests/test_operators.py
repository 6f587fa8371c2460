"""Compare the generic operators with brute-force results on skewed data, where a third of the rows share one key."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framematch import limits
from framematch.functions.hashes import to_signed_long
from framematch.operators import radius, scan
from framematch.operators.clips import clip_votes
from framematch.operators.components import connected_components
from framematch.operators.joins import join_lookup, salted_join
from framematch.operators.nearest import nearest
from framematch.operators.overlap import find_common_segments, find_similar_videos
from framematch.operators.search import compute_distance_series
from framematch.operators.sequences import collapse_runs, number_runs, with_next_value
from framematch.operators.thinning import downsample_by_hash
from framematch.operators.top_k import COSINE, HAMMING
from framematch.workspace import materialize_and_measure
from tests.support import collect_sorted_tuples


def flip_random_bits(rng, value, count):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), count))


def count_differing_bits(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


@settings(max_examples=300, deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=10), st.data())
def test_masks_cover_their_radius(differing_bits, data):
    parts = data.draw(st.integers(1, len(differing_bits) + 1))
    difference = sum(1 << bit for bit in differing_bits)
    assert any(
        mask & difference == 0
        for mask in radius.covering_masks(len(differing_bits), parts)
    )


def test_larger_inputs_use_more_selective_masks():
    families = [
        radius.cheapest_masks(8, num_candidates, 40)
        for num_candidates in (1e2, 1e5, 1e6, 1e10)
    ]
    assert [len(masks) for masks in families] == [9, 21, 46, 511]
    collision_rates = [
        sum(0.5 ** mask.bit_count() for mask in masks) for masks in families
    ]
    assert all(
        rate < bound for rate, bound in zip(collision_rates, (1e-1, 1e-2, 1e-3, 1e-5))
    )


@pytest.fixture(scope="module")
def hashes():
    rng = random.Random(3)
    base_hashes = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(6))]
    return sorted(
        {
            to_signed_long(flip_random_bits(rng, bits, rng.randrange(10)))
            for bits in base_hashes * 30
        }
    )


@pytest.mark.parametrize("reach", [0, 8, 20, 64])
def test_radius_join_matches_brute_force(any_spark, hashes, reach):
    rows = list(enumerate(hashes + [0] * 100))
    queries = hashes[::17]
    result = radius.within_radius(
        any_spark.createDataFrame(rows, "id int, bits bigint"),
        any_spark.createDataFrame(zip(queries), "query_bits bigint"),
        reach,
    )
    pairs = (
        (n, query, count_differing_bits(bits, query))
        for n, bits in rows
        for query in queries
    )
    assert collect_sorted_tuples(result, "id", "query_bits", "hamming") == sorted(
        pair for pair in pairs if pair[2] <= reach
    )


@pytest.mark.parametrize("parts", [1, 2, 3, 9])
def test_every_mask_family_finds_each_near_pair_once(
    tight_spark, hashes, parts, monkeypatch
):
    monkeypatch.setattr(
        radius,
        "cheapest_masks",
        lambda max_distance, *_: radius.covering_masks(max_distance, parts),
    )
    result = radius.find_near_pairs(
        materialize_and_measure(tight_spark.createDataFrame(zip(hashes), "bits bigint"))
    )
    pairs = (
        (*pair, count_differing_bits(*pair))
        for pair in itertools.combinations(hashes, 2)
    )
    assert collect_sorted_tuples(result, "bits", "other_bits", "hamming") == [
        pair for pair in pairs if pair[2] <= 8
    ]


@pytest.mark.parametrize("one_per", [None, "video"])
@pytest.mark.parametrize("metric", [COSINE, HAMMING], ids=["cosine", "hamming"])
@pytest.mark.parametrize("broadcast_queries", [1000, 100], ids=["one scan", "pruned"])
def test_nearest_matches_brute_force_across_batches(
    spark, metric, one_per, broadcast_queries
):
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_QUERIES.setting, broadcast_queries)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 90)
    rng = np.random.default_rng(5)
    vectors = rng.integers(1, 5, (900, 4)).astype(float)
    bits = rng.integers(-64, 64, 900)
    bits[1::7] = rng.integers(1 << 62, size=len(bits[1::7]))
    vectors[::3], bits[::3] = vectors[0], bits[0]
    videos = [f"v{number}" for number in np.minimum(rng.integers(0, 60, 900), 40)]
    rows = zip(videos, range(900), bits.tolist(), vectors.tolist())
    df = session.createDataFrame(
        rows, "video string, id int, bits bigint, vector array<float>"
    )
    queries = df.filter("id < 230").selectExpr(
        "id AS query", "bits AS query_bits", "vector AS query_vector"
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for query in range(230):
        hamming_distances = np.bitwise_count((bits ^ bits[query]).view(np.uint64))
        distances = (
            np.round(1 - unit_vectors @ unit_vectors[query], 6)
            if metric is COSINE
            else hamming_distances
        )
        best_by_key = {}
        for entry in sorted(zip(distances.tolist(), videos, range(900))):
            best_by_key.setdefault(entry[1] if one_per else entry, entry)
        expected += [
            (query, rank, *entry)
            for rank, entry in enumerate(list(best_by_key.values())[:4], 1)
        ]
    if metric is HAMMING:
        df = df.drop("vector")
        queries = queries.drop("query_vector")
    result = nearest(df, queries, ["query"], metric, 4, ["video", "id"], one_per)
    assert (
        collect_sorted_tuples(result, "query", "rank", metric.column, "video", "id")
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_spark, how):
    df = any_spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, 1, nullif(id % 50, 7)) AS key"
    )
    lookup = any_spark.range(60).selectExpr("id % 40 AS key", "id AS value")
    assert collect_sorted_tuples(
        join_lookup(df, lookup, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup, "key", how))


def test_salting_spreads_a_hot_key(tight_spark):
    df = tight_spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined = salted_join(
        df, tight_spark.range(9000).toDF("key"), ["key"], partitions=16
    )
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2 * 9000 / 16
    )


def test_measured_size_includes_strings_and_nested_values(spark):
    table = materialize_and_measure(
        spark.range(10).selectExpr(
            "repeat('x', 1000) AS text", "array(struct(repeat('y', 500))) AS deep"
        )
    )
    assert table.row_count == 10
    assert 15_000 < table.size_bytes < 16_000


def test_runs_span_window_partition_boundaries(any_spark):
    rng = random.Random(2)
    frame_numbers = sorted(rng.sample([*range(-400, 900), *range(5000, 5400)], 500))
    states = [state for state in range(30) for _ in range(rng.choice((1, 2, 9, 130)))]
    rows = [("long", number, state) for number, state in zip(frame_numbers, states)] + [
        ("short", 5, 0)
    ]
    frames = any_spark.createDataFrame(
        rows, "videoname string, framenumber bigint, state int"
    )
    args = (
        frames,
        ["videoname"],
        F.col("state"),
        lambda previous, current: previous == current,
    )

    runs = [
        list(run) for _, run in itertools.groupby(rows, lambda row: (row[0], row[2]))
    ]
    expected = [
        (run[0][0], run[0][1], run[-1][1], len(run), run in runs[-2:]) for run in runs
    ]
    assert collect_sorted_tuples(collapse_runs(*args)) == expected
    positions = [*range(1, len(rows)), 1]
    assert collect_sorted_tuples(number_runs(*args)) == [
        (*row, position, row[2] + 1) for row, position in zip(rows, positions)
    ]
    with_next = with_next_value(frames, ["videoname"], "framenumber", 100, "next")
    assert [
        row[-1] for row in collect_sorted_tuples(with_next, *frames.columns, "next")
    ] == [*frame_numbers[1 : len(rows) - 1], None, None]


def test_downsampling_is_exact_when_greedy_scans_never_converge(tight_spark):
    # One more bit flips per frame, so a greedy scan keeps every ninth frame, counting from its starting frame.
    drifting_hashes = itertools.accumulate(
        range(180), lambda bits, step: bits ^ (1 << step % 64)
    )
    rows = [
        ("drift", 5 * (position + 1), to_signed_long(bits))
        for position, bits in enumerate(drifting_hashes)
    ]
    result = downsample_by_hash(
        tight_spark.createDataFrame(
            rows, "videoname string, framenumber bigint, bits bigint"
        )
    )
    assert collect_sorted_tuples(result) == [
        (*row, 9, row[1] + 40) for row in rows[::9]
    ]


@pytest.mark.parametrize("slice_rows", [4, limits.SLICE_ROWS.default])
def test_connected_components_of_chain_and_star_graphs(spark, slice_rows):
    session = spark.newSession()
    session.conf.set(limits.SLICE_ROWS.setting, slice_rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    rng = random.Random(4)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 240)]
    chain = nodes[:120]
    star = nodes[120:220]
    pairs = [nodes[n : n + 2] for n in range(220, 240, 2)]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *map(tuple, pairs * 2),
    ]
    rng.shuffle(edges)
    expected = [
        (node, min(group))
        for group in (chain, star, *pairs)
        for node in group
        if node != min(group)
    ]
    assert collect_sorted_tuples(
        connected_components(session.createDataFrame(edges, "a string, b string"))
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_prefix_filter_retains_all_similar_pairs(spark, threshold):
    rng = random.Random(6)
    hash_sets = {
        f"v{n:02}": {0, *rng.sample(range(14), rng.randrange(9))} for n in range(60)
    }
    frames = spark.createDataFrame(
        [(v, bits) for v in hash_sets for bits in hash_sets[v]],
        "videoname string, bits bigint",
    )
    expected = [
        (a, b, len(hash_sets[a]), len(hash_sets[b]), len(hash_sets[a] & hash_sets[b]))
        for a, b in itertools.combinations(hash_sets, 2)
        if len(hash_sets[a] & hash_sets[b]) / len(hash_sets[a] | hash_sets[b])
        >= threshold
    ]
    assert collect_sorted_tuples(find_similar_videos(frames, threshold)) == expected


def make_video_frames(videoname, *runs):
    """Build frame rows from (seed, length) runs, repeating each seed's hash for `length` samples."""
    hashes = [
        to_signed_long(random.Random(seed).getrandbits(64))
        for seed, length in runs
        for _ in range(length)
    ]
    return [(videoname, 5 * position, bits) for position, bits in enumerate(hashes, 1)]


def test_clip_alignment_avoids_voting_for_every_static_frame(any_spark):
    video_frames = make_video_frames(
        "camera", (0, 2), (1, 900), (2, 3), (1, 7), (3, 400)
    )
    clips = {
        "inside": [(1, 9)],
        "entering": [(0, 1), (1, 4)],
        "leaving": [(1, 8), (2, 2)],
        "torn": [(3, 2), (9, 3)],
    }
    votes = clip_votes(
        any_spark.createDataFrame(
            video_frames, "videoname string, framenumber bigint, bits bigint"
        ),
        any_spark.createDataFrame(
            [
                row
                for name, runs in clips.items()
                for row in make_video_frames(name, *runs)
            ],
            "file_path string, picture bigint, query_bits bigint",
        ),
    ).collect()
    assert len(votes) < 200
    for name, runs in clips.items():
        pairs = itertools.product(video_frames, make_video_frames(name, *runs))
        offsets = Counter(
            frame[1] - sample[1] for frame, sample in pairs if frame[2] == sample[2]
        )
        best = min(
            (-row.votes, row.frame_offset) for row in votes if row.file_path == name
        )
        assert best == min((-count, offset) for offset, count in offsets.items())


@pytest.mark.parametrize(
    ("length", "most_places"),
    [(100, 700), (600, 21_000)],
    ids=["one block", "three blocks"],
)
def test_clip_alignment_bounds_candidates_for_noisy_static_scene(
    spark, length, most_places
):
    rng = np.random.default_rng(0)
    video_hashes, clip_hashes = (
        1 << rng.integers(0, 63, size) for size in (20_000, length)
    )
    frames, samples = (
        [("v", 5 * n, bits) for n, bits in enumerate(side.tolist(), 1)]
        for side in (video_hashes, clip_hashes)
    )
    candidates = clip_votes(
        spark.createDataFrame(
            frames, "videoname string, framenumber bigint, bits bigint"
        ),
        spark.createDataFrame(
            samples, "file_path string, picture bigint, query_bits bigint"
        ),
    ).collect()
    totals = np.bitwise_count(
        np.lib.stride_tricks.sliding_window_view(video_hashes, length) ^ clip_hashes
    ).sum(axis=1)
    best = min((-row.votes, row.total_hamming, row.frame_offset) for row in candidates)
    assert best == (-length, totals.min(), 5 * totals.argmin())
    assert len(candidates) < most_places


def test_distance_series_bounds_tile_size_for_many_queries_on_one_video(
    spark, monkeypatch
):
    session = spark.newSession()
    make_tiles = scan._tiles
    tiled_dfs = []
    session.conf.set(limits.BROADCAST_QUERIES.setting, 50)
    session.conf.set(limits.SLICE_ROWS.setting, 1000)
    monkeypatch.setattr(
        scan, "_tiles", lambda *args: tiled_dfs.extend(make_tiles(*args)) or tiled_dfs
    )

    frames = session.range(2000).selectExpr(
        "'v' videoname", "id framenumber", "id bits", "array(1F, float(id)) vector"
    )
    queries = session.range(120).selectExpr(
        "id query", "id query_bits", "array(float(id), 1F) query_vector"
    )
    matches = queries.selectExpr("query", "'v' videoname", "query framenumber")
    assert (
        compute_distance_series(frames, queries, matches, ["query"]).distinct().count()
        == 2000 * 120
    )
    frame_counts, query_counts = (
        Counter(df.select("_row_tile", "_query_tile").collect()) for df in tiled_dfs
    )
    assert max(frame_counts[tile] * query_counts[tile] for tile in frame_counts) < 7500


def test_common_segment_extends_into_static_scenes(spark):
    motion_runs = [(seed, 1) for seed in (2, 3, 4)]
    rows = make_video_frames("a", (1, 3000), *motion_runs, (5, 10)) + make_video_frames(
        "b", (1, 2000), *motion_runs, (5, 4000)
    )
    segments = find_common_segments(
        spark.createDataFrame(rows, "videoname string, framenumber bigint, bits bigint")
    )
    assert collect_sorted_tuples(segments) == [("a", "b", 5 * 1001, 5 * 3013, -5000)]
