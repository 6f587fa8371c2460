"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import json
import os
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from framematch.operators.uploads import rejected_uploads
from framematch.plans.search_sql import DECODE_REQUESTS, WINNER_DISTANCES
from framematch.sources.channels import (
    open_request_journal,
    stream_requests,
    open_text_journal,
)
from framematch.sources.journal import Journal
from framematch.sources.store import Store
from framematch.sources.tables import FRAME_LAYOUT, FRAME_SCHEMA, SCHEMAS, read_table
from framematch.streaming import (
    frames,
    indexed_search,
    live_search,
    search,
    traffic,
    uploads,
)
from tests.archive import (
    BLACK,
    append_rows,
    at,
    make_histogram,
    picture,
    encode_raw_video,
    make_request,
)
from tests.support import assert_same_rows, run_sql, get_job_sql, collect_sorted_tuples


class Stopped(Exception):
    """Raised to simulate an application crash."""


def stop_after_next_upsert(monkeypatch, job, *job_args):
    original_upsert = Store.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Store, "upsert", upsert_then_fail)
        job(*job_args)


@pytest.fixture
def run_in_two_deliveries(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that feeds a table to a job in two batches.

    The job crashes during the second batch and is restarted. Its result must match the reference SQL.
    """

    def run(job, table, order=None):
        data_dir = shutil.copytree(
            odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns(f"{table}.*")
        )
        table_dir = Path(data_dir, f"{table}.parquet")
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        rows = rows.sort_by(order) if order else rows
        job_args = (spark, str(data_dir), str(tmp_path))
        table_dir.mkdir()
        pq.write_table(rows[: len(rows) // 2], table_dir / "first.parquet")
        job(*job_args)
        pq.write_table(rows[len(rows) // 2 :], table_dir / "second.parquet")
        stop_after_next_upsert(monkeypatch, job, *job_args)
        result_df = job(*job_args)
        assert_same_rows(result_df, run_sql(get_job_sql(job), odd_dir))
        return result_df

    return run


def test_search_by_histogram(spark, odd_dir, tmp_path, run_in_two_deliveries):
    matches_df = run_in_two_deliveries(search.stream_search_cosine, "search_requests")
    sinks = search.SearchSinks.under(f"{tmp_path}/cosine_search")
    expected = run_sql(WINNER_DISTANCES, odd_dir)
    assert_same_rows(
        search.HISTOGRAM_RANKING.curve_store(spark, sinks.distances)
        .read()
        .select(expected.column_names),
        expected,
    )

    rejected_df = (
        Journal(spark, sinks.rejected_requests, search.REJECTED_SCHEMA)
        .read()
        .select("message_id", "status")
    )
    rejected_sql = (
        f"SELECT message_id, status FROM ({DECODE_REQUESTS}) WHERE status != 'ok'"
    )
    assert_same_rows(rejected_df, run_sql(rejected_sql, odd_dir))

    top_matches = (
        json.loads(line)[0]
        for (line,) in open_text_journal(spark, sinks.replies).read().collect()
    )
    reply_counts = Counter(
        (match["imagename"], match["targetimagehash"]) for match in top_matches
    )
    assert set(reply_counts) == set(
        collect_sorted_tuples(matches_df, "imagename", "targetimagehash")
    )
    assert max(reply_counts.values()) == 2
    timings_df = spark.read.json(sinks.stage_times).filter(
        "stage = 'search' AND seconds > 0"
    )
    assert timings_df.select("batch").distinct().count() == 2


def test_search_by_hash(spark, odd_dir, tmp_path, run_in_two_deliveries):
    matches_df = run_in_two_deliveries(search.stream_search_hamming, "search_requests")
    columns = ("targetimagehash", "imagename", "videoname", "framenumber")
    hashed_df = search.HASH_RANKING.eligible_frames(
        read_table(spark, odd_dir, "legacy_frames")
    )
    distances_df = search.HASH_RANKING.curve_store(
        spark, f"{tmp_path}/hamming_search/distances"
    ).read()
    assert collect_sorted_tuples(distances_df, *columns) == collect_sorted_tuples(
        matches_df.drop("framenumber").join(hashed_df, "videoname"), *columns
    )
    assert collect_sorted_tuples(
        distances_df.filter("is_match"), *columns, "hamming"
    ) == collect_sorted_tuples(matches_df, *columns, "hamming")


def test_live_search(run_in_two_deliveries):
    run_in_two_deliveries(live_search.stream_search_live_store, "search_requests")


def test_indexed_search(spark, tmp_path, run_in_two_deliveries):
    run_in_two_deliveries(indexed_search.stream_search_indexed, "search_requests")
    (index_rows_dir,) = tmp_path.glob("indexed_search/index/rows-*")
    assert Store.open(spark, str(index_rows_dir)).writes() == 2
    compared_shares = collect_sorted_tuples(
        Store.open(spark, f"{tmp_path}/indexed_search/answers").read(), "compared_share"
    )
    assert 0 < compared_shares[0][0] < 0.9


def test_serving_uploads(spark, odd_dir, tmp_path, run_in_two_deliveries):
    arrival_order = [("uploaded_at", "ascending"), ("upload_id", "ascending")]
    served_df = run_in_two_deliveries(
        uploads.stream_serve_uploads, "image_uploads", arrival_order
    )
    sent_df = open_request_journal(spark, f"{tmp_path}/serving/requests").read()
    assert collect_sorted_tuples(sent_df, "message_id") == collect_sorted_tuples(
        served_df.select("sent_upload").dropna().distinct()
    )
    rejected_df = Journal(
        spark, f"{tmp_path}/serving/rejected_uploads", uploads.REJECTED_SCHEMA
    ).read()
    assert_same_rows(
        rejected_df, rejected_uploads(read_table(spark, odd_dir, "image_uploads"))
    )


def test_request_traffic(run_in_two_deliveries):
    run_in_two_deliveries(traffic.stream_request_traffic, "search_requests")


def test_video_ingest(spark, tmp_path, run_in_two_deliveries):
    run_in_two_deliveries(
        frames.stream_ingest_videos, "video_files", [("file_path", "descending")]
    )
    assert (
        Journal(
            spark, f"{tmp_path}/video_ingest/unreadable_files", frames.UNREADABLE_SCHEMA
        )
        .read()
        .count()
        == 4
    )


def test_frame_upserts(spark, odd_dir, tmp_path, run_in_two_deliveries):
    run_in_two_deliveries(frames.stream_frame_upserts, "frame_writes")
    rejected_df = Journal(
        spark, f"{tmp_path}/frame_upserts/rejected_writes", SCHEMAS["frame_writes"]
    ).read()
    assert_same_rows(
        rejected_df,
        run_sql(
            "FROM frame_writes WHERE videoname IS NULL OR framenumber IS NULL", odd_dir
        ),
    )


def test_standing_queries(run_in_two_deliveries):
    run_in_two_deliveries(frames.stream_standing_queries, "frame_writes")


def test_request_deduplication(spark, tmp_path, run_in_two_deliveries):
    arrival_order = [("arrived_at", "ascending"), ("message_id", "ascending")]
    forwarded_df = run_in_two_deliveries(
        traffic.stream_suppress_repeats, "search_requests", arrival_order
    )
    sent_df = (
        open_request_journal(spark, f"{tmp_path}/repeat_filter/requests")
        .read()
        .filter("payload IS NOT NULL")
    )
    assert collect_sorted_tuples(sent_df, "message_id") == collect_sorted_tuples(
        forwarded_df, "message_id"
    )


def test_late_requests_are_forwarded_or_counted_as_duplicates(spark, tmp_path):
    def process_batch(*requests):
        append_rows(
            tmp_path,
            search_requests=[
                (n, 0, at(time), make_request(name, "f")) for n, time, name in requests
            ],
        )
        return collect_sorted_tuples(
            traffic.stream_suppress_repeats(spark, str(tmp_path), str(tmp_path)),
            "message_id",
            "suppressed",
        )

    assert process_batch((1, 500_000, "a")) == [(1, 0)]
    assert process_batch((2, 0, "a"), (3, 0, "b"), (4, 500_600, "a")) == [
        (1, 1),
        (3, 0),
        (4, 0),
    ]


def test_duplicate_request_skips_search_and_stale_request_gets_no_reply(
    spark, tmp_path
):
    def run_search(message_id, histogram):
        append_rows(
            tmp_path,
            search_requests=[
                (message_id, 0, at(message_id), make_request("a.png", "f", histogram))
            ],
        )
        top_video = (
            search.stream_search_cosine(spark, data_dir, data_dir)
            .filter("match_rank = 1")
            .first()
            .videoname
        )
        reply_count = (
            open_text_journal(spark, f"{data_dir}/cosine_search/replies").read().count()
        )
        return (
            top_video,
            reply_count,
            Store.open(spark, f"{data_dir}/cosine_search/distances").writes(),
        )

    frame_rows = [
        ("dark", 5, 0.2, "f", None, BLACK),
        ("colourful", 5, 0.2, "f", None, make_histogram(1)),
    ]
    data_dir = append_rows(tmp_path, frame_features=frame_rows)
    assert run_search(2, BLACK) == ("dark", 1, 1)
    assert run_search(4, BLACK) == ("dark", 2, 1)
    assert run_search(3, make_histogram(1)) == ("dark", 2, 1)
    assert run_search(5, make_histogram(1)) == ("colourful", 3, 2)


def test_live_search_updates_history_only_for_new_writes(spark, tmp_path):
    def run_search(seconds, write_ids=()):
        append_rows(
            tmp_path,
            search_requests=[
                (seconds, 0, at(seconds), make_request(str(seconds), "f", BLACK))
            ],
        )
        if write_ids:
            append_rows(
                tmp_path,
                frame_writes=[
                    (n, at(n), "v", 5, 0.2, "f", None, make_histogram(n))
                    for n in write_ids
                ],
            )
        answers_df = live_search.stream_search_live_store(spark, data_dir, data_dir)
        (history_dir,) = tmp_path.glob("live_search/checkpoint/history/*/versions")
        return (
            answers_df.filter(f"message_id = {seconds}").first().write_id,
            Store.open(spark, str(history_dir)).writes(),
        )

    data_dir = append_rows(tmp_path, frame_features=[("v", 5, 0.2, "f", None, BLACK)])
    assert run_search(5, write_ids=[10, 30]) == (None, 1)
    assert run_search(35) == (30, 1)
    assert run_search(25, write_ids=[20]) == (20, 2)
    assert run_search(15) == (10, 2)


def test_open_deduplication_windows_survive_restart(spark, tmp_path, monkeypatch):
    def drain_stream():
        requests_df = stream_requests(spark, f"{tmp_path}/search_requests.parquet")
        sinks = (f"{tmp_path}/{name}" for name in ("out", "forwarded", "checkpoint"))
        traffic.start_repeat_filter(requests_df, *sinks, drain=True).awaitTermination()

    def append_requests(*times):
        append_rows(
            tmp_path,
            search_requests=[
                (int(10 * time), 0, at(time), make_request("a", "f")) for time in times
            ],
        )

    append_requests(300, 0)
    drain_stream()
    append_requests(599.9, 600, 1199)
    stop_after_next_upsert(monkeypatch, drain_stream)
    append_requests(1199.5, 500_000)
    drain_stream()
    forwarded_df = Store(
        spark, f"{tmp_path}/forwarded", traffic.FORWARDED_LAYOUT
    ).read()
    assert collect_sorted_tuples(forwarded_df, "message_id", "suppressed") == [
        (0, 2),
        (6000, 2),
        (5_000_000, 0),
    ]
    sent_rows = collect_sorted_tuples(
        open_request_journal(spark, f"{tmp_path}/out").read(), "message_id", "payload"
    )
    assert sent_rows == [
        (message_id, make_request("a", "f")) for message_id in (0, 6000, 5_000_000)
    ]


def test_file_stream_prefers_frames_from_latest_file_with_same_name(
    any_spark, tmp_path
):
    def ingest_file(subdir, frame_count, mtime):
        file = tmp_path / "video_files" / subdir / "v.mp4"
        file.parent.mkdir(parents=True)
        file.write_bytes(encode_raw_video([picture(frame_count)] * frame_count))
        os.utime(file, (mtime, mtime))
        frames_df = frames.stream_ingest_videos(any_spark, str(tmp_path), str(tmp_path))
        return [
            Path(path).parent.name
            for _, path in collect_sorted_tuples(frames_df, "framenumber", "file_path")
        ]

    assert ingest_file("new", 10, mtime=1_700_000_000) == ["new", "new"]
    assert ingest_file("old", 20, mtime=1_000_000_000) == ["new", "new", "old", "old"]
    assert Store.open(any_spark, f"{tmp_path}/video_ingest/frames").writes() == 2


def test_running_query_refreshes_snapshot_with_new_frames(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/frames", FRAME_LAYOUT)
    request_journal = open_request_journal(spark, f"{tmp_path}/requests")
    sinks = search.SearchSinks.under(str(tmp_path))
    snapshot = search.FrameSnapshot(spark, f"{tmp_path}/frames", cache=True)

    def add_video_and_send_request(message_id, videoname, histogram):
        store.upsert(
            spark.createDataFrame(
                [(videoname, 5, 0.2, "f", None, histogram)], FRAME_SCHEMA
            )
        )
        message = (message_id, 0, at(message_id), make_request("a.png", "f", BLACK))
        request_journal.append(
            spark.createDataFrame([message], SCHEMAS["search_requests"])
        )

    def wait_for_matches():
        query.processAllAvailable()
        return collect_sorted_tuples(
            search.HISTOGRAM_RANKING.match_store(spark, sinks.matches).read(),
            "match_rank",
            "videoname",
        )

    add_video_and_send_request(1, "colourful", make_histogram(1))
    requests_df = stream_requests(spark, request_journal.folder.path)
    query = search.start_search(requests_df, snapshot, sinks, f"{tmp_path}/checkpoint")
    try:
        assert wait_for_matches() == [(1, "colourful")]
        initial_snapshot_df = snapshot.current()
        add_video_and_send_request(2, "dark", BLACK)
        assert wait_for_matches() == [(1, "dark"), (2, "colourful")]
        assert snapshot.current().is_cached and not initial_snapshot_df.is_cached
    finally:
        query.stop()
        snapshot.release()
