"""Tests for incremental maintenance of materialized answers, distance series and indexes."""

from __future__ import annotations

import pytest

from framematch.operators.standing_answers import MaterializedAnswers
from framematch.plans import hash_index, hash_index_sql, series, upkeep
from framematch.plans.frame_store_sql import UPSERT_FRAMES
from framematch.plans.inputs import read_queries
from framematch.plans.upkeep_sql import REFRESH_ANSWERS, UPDATE_HASH_INDEXES
from framematch.sources.store import Store, load_table
from framematch.sources.tables import read_table
from tests.archive import BLACK, append_rows, at, make_histogram, make_request
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

HASH = "000000000000000f"


def split_into_reversed_batches(writes_df):
    """Split writes at the median timestamp, later batch first. Rows at the median appear in both."""
    median_ts = writes_df.selectExpr("percentile_approx(written_at, 0.5)").first()[0]
    return writes_df.filter(writes_df.written_at >= median_ts), writes_df.filter(
        writes_df.written_at <= median_ts
    )


def assert_expected_answers(answers, data_dir):
    expected = run_sql(REFRESH_ANSWERS, data_dir)
    assert_same_rows(answers.matches().select(expected.column_names), expected)


def test_out_of_order_refresh_matches_full_search(spark, odd_dir, tmp_path):
    answers = MaterializedAnswers(
        spark, str(tmp_path), read_table(spark, odd_dir, "frame_features")
    )
    answers.add(read_queries(spark, odd_dir))
    for batch_df in split_into_reversed_batches(
        read_table(spark, odd_dir, "frame_writes")
    ):
        answers.refresh(batch_df)
    assert_expected_answers(answers, odd_dir)


@pytest.mark.parametrize(("overwritten", "searched_again"), [(30, 0), (31, 1)])
def test_refresh_rescans_store_only_when_reserve_candidates_are_exhausted(
    spark, tmp_path, overwritten, searched_again
):
    frames = [
        (f"v{n // 8}", n, 0.0, "f", None, [100.0, float(n), *[0.0] * 94])
        for n in range(80)
    ]
    data_dir = append_rows(
        tmp_path,
        frame_features=frames,
        frame_writes=[(n, at(0), *frames[n][:5], None) for n in range(overwritten)],
        search_requests=[(1, 0, at(0), make_request("a", HASH, frames[0][5]))],
    )
    answers = MaterializedAnswers(
        spark, f"{data_dir}/answers", read_table(spark, data_dir, "frame_features")
    )
    answers.add(read_queries(spark, data_dir))
    assert (
        answers.refresh(read_table(spark, data_dir, "frame_writes")) == searched_again
    )
    assert_expected_answers(answers, data_dir)


def test_repair_backfills_distances_and_reports_unrepaired_series(spark, tmp_path):
    data_dir = append_rows(
        tmp_path,
        frame_features=[
            (video, 5 * n, n / 5, "f", None, make_histogram(n))
            for video in "uv"
            for n in range(1, 5)
        ],
        search_requests=[(1, 0, at(0), make_request("asked", HASH, BLACK))],
        image_uploads=[],
        prior_matches=[
            (HASH, image, distance, 0, video, 5, 0.2, HASH, None)
            for image, distance, video in (
                ("asked", 0.1, "u"),
                ("asked", 0.2, "v"),
                ("never asked", 0.1, "u"),
            )
        ],
        prior_distances=[("v", HASH, "asked", 0.2, 5, HASH, 0, 0.2)],
    )
    repaired_df = upkeep.repair_series(spark, data_dir, data_dir)
    assert (
        repaired_df.count(),
        repaired_df.filter("cosine_distance IS NULL").count(),
    ) == (12, 4)
    assert collect_sorted_tuples(
        load_table(spark, f"{data_dir}/unrepaired_series")
    ) == [("u", HASH, "never asked", 0, True)]
    assert series.incomplete_series(spark, data_dir).isEmpty()


def test_hash_indexes_include_upserted_frames_after_interrupted_update(
    spark, odd_dir, tmp_path, monkeypatch
):
    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    output_dir = str(tmp_path)
    original_upsert = Store.upsert
    upkeep.save_hash_indexes(read_table(spark, odd_dir, "frame_features"), output_dir)
    later_df, earlier_df = split_into_reversed_batches(
        read_table(spark, odd_dir, "frame_writes")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "upsert", upsert_then_fail)
        upkeep.apply_to_hash_indexes(earlier_df, output_dir)
    for batch_df in (later_df, earlier_df):
        upkeep.apply_to_hash_indexes(batch_df, output_dir)

    (tmp_path / "search_requests.parquet").symlink_to(
        f"{odd_dir}/search_requests.parquet"
    )
    for job, index, sql in (
        (hash_index.band_index_search, "band_index", hash_index_sql.BAND_INDEX_SEARCH),
        (hash_index.bucket_table_search, "frame_buckets", hash_index_sql.RADIUS_SEARCH),
    ):
        expected_sql = f"WITH written AS ({UPSERT_FRAMES}) FROM ({sql.replace('frame_features', 'written')})"
        assert_same_rows(
            job(spark, output_dir, index=f"{output_dir}/{index}"),
            run_sql(expected_sql, odd_dir),
        )
    assert_same_rows(
        upkeep.update_hash_indexes(spark, odd_dir, output_dir),
        run_sql(UPDATE_HASH_INDEXES, odd_dir),
    )
