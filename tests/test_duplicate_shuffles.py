"""Test shuffle volume and edge-case handling in the duplicate detection jobs. All videos are synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from framematch import limits
from framematch.functions.pixels import perceptual_hash
from framematch.operators.clips import clip_votes
from framematch.operators.overlap import STOCK_VIDEO_THRESHOLD, find_common_segments
from framematch.plans.duplicates import locate_clips, near_duplicate_hashes
from tests.archive import append_rows, picture, encode_raw_video
from tests.support import collect_sorted_tuples
from tests.test_large_inputs import make_limited_session
from tests.test_operators import make_video_frames

FRAME_BITS_SCHEMA = "videoname string, framenumber bigint, bits bigint"
SAMPLE_BITS_SCHEMA = "file_path string, picture bigint, query_bits bigint"


class Shuffle(NamedTuple):
    columns: list[str]
    rows: int
    size_bytes: int


def find_shuffles(plan) -> Iterator[Shuffle]:
    node_name = plan.nodeName()
    if node_name == "Exchange":
        num_rows, size_bytes = (
            plan.metrics().apply(metric).value()
            for metric in ("shuffleRecordsWritten", "dataSize")
        )
        yield Shuffle(list(plan.schema().fieldNames()), num_rows, size_bytes)
    if node_name == "AdaptiveSparkPlan":
        yield from find_shuffles(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        yield from find_shuffles(plan.plan())
    for child_index in range(plan.children().size()):
        yield from find_shuffles(plan.children().apply(child_index))


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that collects a DataFrame's rows and shuffles, including shuffles in upstream checkpoints."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    def collect_rows_and_shuffles(result_df):
        rows = collect_sorted_tuples(result_df.checkpoint())
        return rows, [
            shuffle
            for df in checkpointed_dfs
            for shuffle in find_shuffles(df._jdf.queryExecution().executedPlan())
        ]

    return collect_rows_and_shuffles


def action(image_ids):
    return [(image_id, 1) for image_id in image_ids]


def test_video_names_are_not_shuffled_with_each_frame(spark, run):
    names = [letter * 5000 for letter in "abc"]
    frames = [
        row for name in names for row in make_video_frames(name, *action(range(300)))
    ]
    segments, shuffles = run(
        find_common_segments(spark.createDataFrame(frames, FRAME_BITS_SCHEMA))
    )
    assert segments == [
        (*pair, 5, 1500, 0) for pair in itertools.combinations(names, 2)
    ]
    assert 0 < sum(shuffle.size_bytes for shuffle in shuffles) < len(frames) * 5000 / 2


@pytest.mark.parametrize(
    "collide", [False, True], ids=["distinct digests", "one digest"]
)
def test_segments_span_frame_ranges_and_order_pairs_by_video_name(
    any_spark, collide, monkeypatch
):
    if collide:
        monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0))
    scene = [(1, 2), (2, 70), (3, 1), (4, 29), (5, 3)]
    frames = [
        row
        for n in range(6)
        for row in make_video_frames(f"v{n}", (100 + n, 25 + n), *scene)
    ]
    pairs = itertools.combinations(range(6), 2)
    expected = [
        (f"v{a}", f"v{b}", 5 * (26 + a), 5 * (130 + a), 5 * (b - a)) for a, b in pairs
    ]
    assert (
        collect_sorted_tuples(
            find_common_segments(any_spark.createDataFrame(frames, FRAME_BITS_SCHEMA))
        )
        == expected
    )


@pytest.mark.parametrize("nameless", [False, True])
def test_segments_skip_nulls_and_match_each_hash_of_duplicate_frames(spark, nameless):
    first_scene = action(range(6))
    second_scene = action(range(10, 16))
    frames = (
        make_video_frames("a", *first_scene)
        + make_video_frames("a", *second_scene)
        + 2 * make_video_frames("b", *first_scene)
        + make_video_frames("c", *second_scene)
    )
    frames += [
        ("c", None, frames[0][2]),
        ("a", 35, None),
        ("b", 35, None),
        *(make_video_frames(None, *first_scene) * nameless),
    ]
    assert collect_sorted_tuples(
        find_common_segments(spark.createDataFrame(frames, FRAME_BITS_SCHEMA))
    ) == [("a", b, 5, 30, 0) for b in "bc"]


def test_duplicate_first_frame_of_static_scene_does_not_split_segment(spark):
    frames = [
        row
        for name in "ab"
        for row in make_video_frames(name, *((image_id, 4) for image_id in range(6)))
    ]
    assert collect_sorted_tuples(
        find_common_segments(
            spark.createDataFrame(frames + frames[::4], FRAME_BITS_SCHEMA)
        )
    ) == [("a", "b", 5, 120, 0)]


def make_frame_rows(videoname, hex_hashes):
    return [
        (videoname, 5 * n, 0.0, hex_hash, None, None)
        for n, hex_hash in enumerate(hex_hashes, 1)
    ]


def test_near_duplicates_shuffle_hashes_with_mask_only_and_pairs_once_per_lookup(
    spark, run, tmp_path
):
    groups = [
        [f"{random.Random(seed).getrandbits(60):015x}{digit}" for digit in "0123"]
        for seed in range(50)
    ]
    data_dir = append_rows(
        tmp_path, frame_features=make_frame_rows("v", itertools.chain(*groups))
    )
    pairs, shuffles = run(
        near_duplicate_hashes(
            make_limited_session(spark, {limits.BROADCAST_BYTES: 0}), data_dir
        )
    )
    assert [pair[:2] for pair in pairs] == sorted(
        pair for group in groups for pair in itertools.combinations(group, 2)
    )
    assert [shuffle.columns for shuffle in shuffles if shuffle.rows == 9 * 200] == [
        ["bits", "_mask"]
    ]
    assert [shuffle.columns for shuffle in shuffles if shuffle.rows == 300] == [
        ["a", "b"],
        ["a", "b", "frames_a"],
    ]


def test_near_duplicates_count_duplicate_and_null_name_rows_but_skip_invalid_hashes(
    any_spark, tmp_path
):
    # The malformed hashes are synthetic test data.
    frames = make_frame_rows(
        "v", ["0", "000", "fF", "8000000000000000", None, "", "xyz", "1" * 17]
    )
    result_df = near_duplicate_hashes(
        any_spark,
        append_rows(tmp_path, frame_features=2 * frames + make_frame_rows(None, ["0"])),
    )
    zero_hash, low_byte_hash, high_bit_hash = (
        f"{bits:016x}" for bits in (0, 0xFF, 1 << 63)
    )
    assert collect_sorted_tuples(result_df) == [
        (zero_hash, low_byte_hash, 8, 5, 2),
        (zero_hash, high_bit_hash, 1, 5, 2),
    ]


def test_only_frames_matching_clip_are_shuffled_with_video_name(spark, run):
    frames_df = spark.createDataFrame(
        make_video_frames("film", *action(range(2000))), FRAME_BITS_SCHEMA
    )
    samples_df = spark.createDataFrame(
        make_video_frames("clip", *action(range(40, 50))), SAMPLE_BITS_SCHEMA
    )
    matches, shuffles = run(clip_votes(frames_df, samples_df))
    assert matches == [("clip", 10, "film", 200, 10, 0)]
    assert (
        max(shuffle.rows for shuffle in shuffles if "videoname" in shuffle.columns)
        == 10
    )


def test_clip_votes_exclude_stock_footage_and_nulls_but_count_duplicate_frames(
    any_spark,
):
    film_frames = make_video_frames("film", *action(range(6)))
    # Including "film", image 0 exceeds the stock footage threshold by one video and image 1 is exactly at it.
    other_frames = [
        (f"other{n}", *film_frames[image_id][1:])
        for image_id in (0, 1)
        for n in range(STOCK_VIDEO_THRESHOLD - image_id)
    ]
    frames_df = any_spark.createDataFrame(
        [
            *film_frames,
            *other_frames,
            film_frames[2],
            (None, *film_frames[3][1:]),
            ("film", 35, None),
        ],
        FRAME_BITS_SCHEMA,
    )
    samples_df = any_spark.createDataFrame(
        make_video_frames("clip", *action(range(6))), SAMPLE_BITS_SCHEMA
    )
    expected_votes = [
        ("film", 6),
        *((f"other{n}", 1) for n in range(STOCK_VIDEO_THRESHOLD - 1)),
    ]
    assert collect_sorted_tuples(clip_votes(frames_df, samples_df)) == [
        ("clip", 6, name, 0, votes, 0) for name, votes in sorted(expected_votes)
    ]


@pytest.mark.parametrize("packed", [True, False], ids=["table", "folder"])
def test_clips_are_hashed_without_shuffling_pixels(spark, run, tmp_path, packed):
    frames = np.stack([picture(seed) for seed in range(30)])
    hashes = perceptual_hash(frames[4::5]).view(np.uint64)
    data_dir = append_rows(
        tmp_path,
        frame_features=make_frame_rows("film", (f"{bits:x}" for bits in hashes)),
    )
    # The unreadable file is synthetic test data.
    files = {
        "all.mp4": encode_raw_video(frames),
        "cut.mp4": encode_raw_video(frames[10:25]),
        "unreadable.mp4": b"RAWV",
    }
    for name, content in files.items():
        if packed:
            append_rows(tmp_path, video_files=[(name, 0, content)])
        else:
            (tmp_path / "video_files").mkdir(exist_ok=True)
            (tmp_path / "video_files" / name).write_bytes(content)

    session = make_limited_session(
        spark,
        {limits.LONG_FILE_BYTES: 1000, limits.WHOLE_FILE_BYTES: len(files["cut.mp4"])},
    )
    matches, shuffles = run(locate_clips(session, data_dir))
    assert [match[1:] for match in matches] == [
        ("film", 0, 6, 0, 6),
        ("film", 10, 3, 0, 3),
    ]
    assert not any("pixels" in shuffle.columns for shuffle in shuffles)
    # A file too large to load whole is still split across tasks by byte range.
    byte_range_counts = [
        shuffle.rows
        for shuffle in shuffles
        if {"framenumber", "offset"} <= set(shuffle.columns)
    ]
    assert byte_range_counts == ([] if packed else [6])
