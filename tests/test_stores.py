"""Tests for keyed stores, journals and the jobs that maintain them."""

from __future__ import annotations

import json
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framematch.plans import (
    answers,
    frame_store,
    hash_index,
    hash_log,
    ingest,
    reports,
    series,
)
from framematch.sources.folders import create_in_task, map_in_task
from framematch.sources.journal import Journal
from framematch.sources.store import TableLayout, Store, load_table
from framematch.sources.tables import SERIES_KEY, read_table
from tests.archive import (
    BLACK,
    LONG_VIDEO,
    ODD_NAMES,
    append_rows,
    at,
    picture,
    encode_raw_video,
)
from tests.support import assert_same_rows, collect_sorted_tuples

SCHEMA = "name string, version int, value string"
LAST_WRITE_WINS_LAYOUT = TableLayout(SCHEMA, key=("name",), many_per_key=True)
VERSIONED_LAYOUT = TableLayout(SCHEMA, key=("name",), version=("version",))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def inject_write_failure(rows):
    """Return a DataFrame that raises on the row named "z" to simulate a partial write."""
    return rows.withColumn(
        "value",
        F.when(F.col("name") == "z", F.raise_error("name")).otherwise(F.col("value")),
    )


def test_upsert_replaces_all_rows_for_matching_keys(spark, rows, tmp_path):
    store = Store(spark, str(tmp_path), LAST_WRITE_WINS_LAYOUT)
    assert collect_sorted_tuples(store.read()) == []
    store.upsert(
        rows(("a", 1, "x"), ("a", 2, "y")),
        initial=rows(("a", 0, "old"), ("b", 0, "old")),
    )
    assert collect_sorted_tuples(store.read()) == [
        ("a", 1, "x"),
        ("a", 2, "y"),
        ("b", 0, "old"),
    ]
    store.upsert(
        rows(("a", 0, "z"), ("c", 0, "z")).drop("value"),
        initial=rows(("ignored", 0, "")),
    )
    assert collect_sorted_tuples(store.read()) == [
        ("a", 0, None),
        ("b", 0, "old"),
        ("c", 0, None),
    ]


@pytest.mark.parametrize(
    "layout",
    [LAST_WRITE_WINS_LAYOUT, VERSIONED_LAYOUT],
    ids=["last wins", "newest wins"],
)
def test_random_upserts_match_reference_dict(spark, rows, tmp_path, layout):
    rng, expected = random.Random(1), {}
    store = Store(spark, str(tmp_path), layout)
    for step in range(11):
        batch = [
            (name, rng.randrange(9), str(step))
            for name in rng.sample("abcdefghijkl", 4)
        ]
        store.upsert(rows(*batch))
        expected |= {
            row[0]: row
            for row in batch
            if not layout.version or row[1] >= expected.get(row[0], row)[1]
        }
    assert collect_sorted_tuples(load_table(spark, str(tmp_path))) == sorted(
        expected.values()
    )
    assert len({Path(file).parent for file in store.read().inputFiles()}) <= 4
    assert collect_sorted_tuples(store.compact().read()) == sorted(expected.values())
    assert (
        len(store.superseded())
        == len(list(tmp_path.glob("0*"))) - 1
        == store.writes() - 1
    )


def test_upserts_do_not_rewrite_unaffected_files_for_any_layout(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    frames = [
        (f"v{video}.mp4", 5 * n, 0.0, "f", None, BLACK)
        for video in range(9)
        for n in range(1, 11)
    ]
    data_dir = append_rows(
        tmp_path,
        frame_features=frames,
        video_files=[("v2.mp4", at(0), encode_raw_video([picture(1)] * 10))],
        frame_writes=[(1, at(0), "v6.mp4", 5, 0.0, "a", None, BLACK)],
    )
    for job in (ingest.ingest_videos, frame_store.upsert_frames) * 2:
        job(session, data_dir, data_dir)
    store = Store.open(session, f"{data_dir}/frame_features")
    write_dirs = sorted(tmp_path.glob("frame_features/0*"))
    assert [pq.read_table(write_dir).num_rows for write_dir in write_dirs] == [
        90,
        10,
        10,
        10,
    ]

    before = store.read().toArrow()
    expired = [Path(path.removeprefix("file:")) for path in store.superseded()]
    assert [path.is_dir() for path in expired] == [True, False, False]
    vacuumed_dir = shutil.copytree(
        store.folder.path,
        tmp_path / "kept",
        ignore=lambda *_: [path.name for path in expired],
    )
    assert_same_rows(load_table(session, str(vacuumed_dir)), before)
    assert before.num_rows == 90


def test_readers_see_only_committed_writes(spark, rows, tmp_path):
    store = Store(spark, str(tmp_path), TableLayout(SCHEMA)).replace(
        rows(("a", 0, "old"))
    )
    snapshot_df = store.read()
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.replace(inject_write_failure(rows(("a", 1, "half"), ("z", 1, "half"))))
    assert len(list(tmp_path.glob("0*"))) == 2
    assert collect_sorted_tuples(store.read()) == [("a", 0, "old")]
    assert collect_sorted_tuples(store.replace(rows(("a", 2, "new"))).read()) == [
        ("a", 2, "new")
    ]
    assert collect_sorted_tuples(snapshot_df) == [("a", 0, "old")]


def test_create_in_task_writes_atomically(tmp_path):
    uri = f"file:{tmp_path}/new folder/file"
    with pytest.raises(InterruptedError), create_in_task(uri) as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "new folder" / "file").exists()
    with create_in_task(uri) as first_writer, create_in_task(uri) as second_writer:
        first_writer.write(b"whole")
        second_writer.write(b"whole")
    assert map_in_task(uri).to_pybytes() == b"whole"


def test_schema_evolution_preserves_all_columns(spark, rows, tmp_path):
    Store(spark, str(tmp_path), VERSIONED_LAYOUT).upsert(rows(("a", 2, "new"))).upsert(
        rows(("a", 1, "late"))
    )
    wide_store = Store(
        spark, str(tmp_path), TableLayout(f"{SCHEMA}, note string", key=("name",))
    )
    wide_store.upsert(rows(("b", 0, "x")).withColumn("note", F.lit("n")))
    assert collect_sorted_tuples(wide_store.read()) == [
        ("a", 2, "new", None),
        ("b", 0, "x", "n"),
    ]
    narrow_store = Store(
        spark, str(tmp_path), TableLayout("name string", key=("name",))
    )
    narrow_store.upsert(rows(("c", 0, "y")).select("name"))
    assert collect_sorted_tuples(narrow_store.read()) == [("a",), ("b",), ("c",)]
    assert collect_sorted_tuples(wide_store.read()) == [
        ("a", 2, "new", None),
        ("b", 0, "x", "n"),
        ("c", None, None, None),
    ]


def test_lookup_prevents_sql_injection(spark, rows, tmp_path):
    name = "a' OR '1' = '1"
    store = Store(spark, str(tmp_path), LAST_WRITE_WINS_LAYOUT).replace(
        rows(("a", 0, "x"), (name, 0, "y"))
    )
    assert collect_sorted_tuples(store.lookup(name=name)) == [(name, 0, "y")]
    assert collect_sorted_tuples(store.lookup(value="x")) == [("a", 0, "x")]


def test_journal_deduplicates_by_batch_label_and_key(spark, rows, tmp_path):
    journal = Journal(spark, str(tmp_path), SCHEMA)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        journal.append(
            inject_write_failure(rows(("a", 1, "half"), ("z", 1, "half"))), "batch-1"
        )
    assert collect_sorted_tuples(journal.read()) == []
    journal.append(rows(("a", 1, "x")), "batch-1").append(
        rows(("a", 1, "again")), "batch-1"
    )
    journal.append_new(rows(("a", 1, "again"), ("b", 2, "y")), "version")
    assert collect_sorted_tuples(journal.read()) == [("a", 1, "x"), ("b", 2, "y")]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_videos,
        frame_store.upsert_frames,
        frame_store.append_frame_writes,
        answers.upsert_matches,
        series.upsert_distances,
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_result = job(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_result)


def test_jobs_read_upstream_output_from_shared_data_dir(spark, odd_dir, tmp_path):
    data_dir = str(shutil.copytree(odd_dir, tmp_path / "data"))
    initial_count = read_table(spark, data_dir, "prior_distances").count()
    ingest.ingest_videos(spark, data_dir, data_dir)
    assert ("clip.mp4", 4) in collect_sorted_tuples(
        reports.video_catalog(spark, data_dir), "videoname", "frame_count"
    )

    first_df = answers.answer_uploads(spark, data_dir, data_dir)
    assert {row.from_cache for row in first_df.collect()} == {True, False}
    distances_df = read_table(spark, data_dir, "prior_distances")
    assert distances_df.count() > initial_count
    assert (
        first_df.filter("NOT from_cache")
        .join(distances_df, list(SERIES_KEY), "left_anti")
        .isEmpty()
    )

    second_df = answers.answer_uploads(spark, data_dir, data_dir)
    assert {row.from_cache for row in second_df.collect()} == {True}
    assert_same_rows(
        *(df.drop("from_cache", "cosine_distance") for df in (second_df, first_df))
    )


def test_new_output_is_seeded_with_prior_matches_and_distances(
    spark, odd_dir, tmp_path
):
    answers.answer_uploads(spark, odd_dir, str(tmp_path))
    for table in ("prior_matches", "prior_distances"):
        input_df, output_df = (
            read_table(spark, path, table).select(*SERIES_KEY)
            for path in (odd_dir, str(tmp_path))
        )
        assert input_df.exceptAll(output_df).isEmpty()


def test_snapshot_is_ordered_and_complete(tight_spark, odd_dir, tmp_path):
    snapshot_df = frame_store.build_search_snapshot(tight_spark, odd_dir, str(tmp_path))
    rejected_df = load_table(tight_spark, f"{tmp_path}/unsearchable_frames")
    assert (
        snapshot_df.count() + rejected_df.count()
        == read_table(tight_spark, odd_dir, "frame_features").count()
    )
    for file in tmp_path.glob("search_snapshot/*/shelf=*/*.parquet"):
        keys = [
            (row["videoname"].encode(), row["framenumber"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert keys == sorted(keys)
    video_df = frame_store.read_snapshot_video(
        tight_spark, f"{tmp_path}/search_snapshot", ODD_NAMES[1]
    )
    assert_same_rows(video_df, snapshot_df.filter(F.col("videoname") == ODD_NAMES[1]))
    assert [row.frame_position for row in video_df.collect()] == list(
        range(1, video_df.count() + 1)
    )


@pytest.mark.parametrize(
    ("job", "table", "quarantine"),
    [
        (hash_index.hash_bucket_table, "legacy_frames", "unhashed_frames"),
        (hash_log.parse_hash_log, "hash_log", "rejected_log_lines"),
    ],
)
def test_every_row_is_kept_or_quarantined(
    spark, odd_dir, tmp_path, job, table, quarantine
):
    valid_count = job(spark, odd_dir, str(tmp_path)).count()
    rejected_count = load_table(spark, f"{tmp_path}/{quarantine}").count()
    assert rejected_count > 0
    assert valid_count + rejected_count == read_table(spark, odd_dir, table).count()


def test_series_and_playlist_lookups_match_full_output(spark, odd_dir, tmp_path):
    image_name = "other's.png"
    series_df = series.distance_series(spark, odd_dir, str(tmp_path))
    expected_df = series_df.filter(
        (F.col("imagename") == image_name) & (F.col("videoname") == LONG_VIDEO)
    )
    row = expected_df.first()
    distances_df = read_table(spark, odd_dir, "prior_distances")
    assert_same_rows(series.get_series(distances_df, *row[:3]), expected_df)
    assert series.get_series(distances_df, *row[:3], between=(1, 2)).first().times == [
        t for t in row.times if 1 <= t <= 2
    ]

    records = [
        json.loads(line)
        for file in tmp_path.glob("series/*/part-*")
        for line in file.read_text().splitlines()
    ]
    assert len(records) == series_df.count()
    (chart,) = (
        chart
        for chart in records
        if tuple(chart[column] for column in SERIES_KEY) == row[:3]
    )
    assert (chart["distances"], chart["cosinedistances"]) == (
        row.distances,
        row.cosinedistances,
    )
    assert chart["times"] == pytest.approx(row.times)

    playlist_df = answers.get_playlist(
        read_table(spark, odd_dir, "prior_matches"), row.targetimagehash, image_name
    )
    assert playlist_df.count() == 3
    assert_same_rows(
        playlist_df,
        answers.result_playlist(spark, odd_dir).filter(
            F.col("imagename") == image_name
        ),
    )
