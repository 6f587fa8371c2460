"""Tests for properties of Spark physical plans that only matter at scale."""

from __future__ import annotations

import re
import shutil
from types import SimpleNamespace

import pytest

from framematch.operators.pictures import picture_stretches, sampled_pictures
from framematch.plans import frame_store, hash_index, ingest, scenes, search, series
from framematch.sources.files import read_video_files
from framematch.sources.tables import read_table
from framematch.workspace import materialize, get_shared_folder
from tests.support import assert_same_rows


def get_physical_plan(rows) -> str:
    return rows._sc._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def operators(rows) -> list[str]:
    """Return the physical plan's operator names, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(rows), re.MULTILINE)


def test_search_shuffles_only_per_task_top_k(spark, odd_dir):
    nodes = operators(search.search_cosine(spark, odd_dir))
    assert nodes.count("Exchange") == 1
    assert (
        nodes.index("MapInArrow")
        < nodes.index("WindowGroupLimit")
        < nodes.index("Exchange")
    )
    assert not any("Join" in node or "Cartesian" in node for node in nodes)


def test_search_does_not_shuffle_store_after_repeated_writes(spark, odd_dir, tmp_path):
    session = spark.newSession()
    data_dir = str(shutil.copytree(odd_dir, tmp_path / "data"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxRecordsPerFile", 50)
    for job in (ingest.ingest_videos, frame_store.upsert_frames, ingest.ingest_videos):
        job(session, data_dir, data_dir)
    nodes = operators(search.search_cosine(session, data_dir))
    assert nodes.count("Scan") > 1 and nodes.index("MapInArrow") < nodes.index(
        "Exchange"
    )
    assert not any("Join" in node for node in nodes)


@pytest.mark.parametrize(
    ("job", "index", "expected"),
    [
        (
            hash_index.band_index_search,
            "band_index",
            r"band#\d+ = 8\)\]\nPushedFilters: \[In\(band_value",
        ),
        (
            hash_index.bucket_table_search,
            "hash_buckets",
            r"Left keys \[1\]: \[pivot_bucket",
        ),
    ],
)
def test_saved_hash_index_is_searched_without_frame_table(
    spark, odd_dir, tmp_path, job, index, expected
):
    initial_result = job(spark, odd_dir, str(tmp_path))
    (tmp_path / "search_requests.parquet").symlink_to(
        f"{odd_dir}/search_requests.parquet"
    )
    saved_index_result = job(spark, str(tmp_path), index=f"{tmp_path}/{index}")
    assert re.search(expected, get_physical_plan(saved_index_result))
    assert_same_rows(saved_index_result, initial_result)


@pytest.mark.parametrize("cut", [sampled_pictures, picture_stretches])
def test_video_bytes_are_scanned_once(spark, odd_dir, cut):
    assert operators(cut(read_video_files(spark, odd_dir))).count("Scan") == 1


def test_frame_downsampling_uses_no_python_udfs(spark, odd_dir):
    assert not re.search(
        "Arrow|Python|Pandas", " ".join(operators(scenes.thin_frames(spark, odd_dir)))
    )


def test_hash_searches_do_not_read_histograms(spark, odd_dir):
    for job in (search.search_hamming, hash_index.radius_search):
        assert "histogramvector" not in get_physical_plan(job(spark, odd_dir))


def test_radius_search_with_few_queries_avoids_shuffle(spark, odd_dir):
    nodes = operators(hash_index.radius_search(spark, odd_dir))
    assert "BroadcastHashJoin" in nodes and "Exchange" not in nodes


@pytest.mark.parametrize("job", [search.search_cosine, hash_index.radius_search])
def test_no_broadcast_above_thresholds(tight_spark, odd_dir, job):
    assert not any(
        node.startswith(("Broadcast", "Cartesian"))
        for node in operators(job(tight_spark, odd_dir))
    )


def test_distance_series_pushes_down_matched_video_filter(spark, odd_dir):
    assert re.search(
        r"PushedFilters: .*In\(videoname",
        get_physical_plan(search.winner_distances(spark, odd_dir)),
    )


def test_lookups_use_predicate_pushdown_and_partition_pruning(spark, odd_dir, tmp_path):
    series_df = series.get_series(
        read_table(spark, odd_dir, "prior_distances"), "v", "f", "a.png", between=(1, 2)
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(videoname,v\).*GreaterThanOrEqual\(frametime",
        get_physical_plan(series_df),
    )
    frame_store.build_search_snapshot(spark, odd_dir, str(tmp_path))
    video_plan = get_physical_plan(
        frame_store.read_snapshot_video(spark, f"{tmp_path}/search_snapshot", "v")
    )
    assert (
        re.search(r"PartitionFilters: .*shelf#\d+ = \d+", video_plan)
        and "EqualTo(videoname,v)" in video_plan
    )


def test_windows_are_not_partitioned_by_video_alone(spark, odd_dir):
    windows = re.findall(
        r"windowspecdefinition\((.*?) ASC",
        get_physical_plan(scenes.dark_scenes(spark, odd_dir)),
    )
    assert windows and all(
        "_stretch" in window or "_lane" in window for window in windows
    )


def test_payloads_are_parsed_once(spark, odd_dir):
    assert (
        get_physical_plan(search.decode_requests(spark, odd_dir)).count("from_json(")
        == 2
    )


def test_intermediate_results_are_reliable_checkpoints(spark):
    lineage = materialize(spark.range(3))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
