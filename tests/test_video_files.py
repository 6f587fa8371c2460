"""Tests for jobs that read files from disk. The videos are synthetic and some are deliberately corrupt."""

from __future__ import annotations

import bz2
import gzip
import hashlib
import io
import lzma
import os
import struct
import sys
import zlib
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from framematch.operators import image_model
from framematch.operators.decoding import archived_raw_decoder, container_decoder
from framematch.operators.extraction import extract_frames
from framematch.operators.pictures import picture_stretches, sampled_pictures
from framematch.plans import ingest
from framematch.plans.embeddings import embed_frames
from framematch.plans.hash_log import compute_hash_histogram
from framematch.plans.uploads import image_hashes, image_histograms
from framematch.sources.files import read_files, read_hash_log, read_video_files
from framematch.sources.journal import Journal
from framematch.sources.store import load_table
from framematch.sources.tables import read_table
from framematch.streaming.frames import UNREADABLE_SCHEMA, stream_ingest_videos
from tests.archive import append_rows, at, picture, encode_raw_video
from tests.support import assert_same_rows, collect_sorted_tuples


def write_video_files(spark, data_dir, output_dir: Path, encode=bytes) -> str:
    """Write each row of the video_files table as a file and return the new data directory."""
    for path, modified_at, content in read_table(
        spark, data_dir, "video_files"
    ).collect():
        file = output_dir / "video_files" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(encode(content))
        os.utime(file, (modified_at.timestamp(),) * 2)
    return append_rows(output_dir, frame_features=[])


def test_directory_ingest_matches_table_ingest(any_spark, odd_dir, tmp_path):
    data_dir = write_video_files(any_spark, odd_dir, tmp_path / "50% of it")
    ingested_df = ingest.ingest_videos(any_spark, data_dir, str(tmp_path)).drop(
        "replaced"
    )
    assert_same_rows(
        ingested_df, ingest.ingest_videos(any_spark, odd_dir).drop("replaced")
    )
    unreadable_df = load_table(any_spark, f"{tmp_path}/frame_features/unreadable_files")
    names = {Path(row.file_path).name for row in unreadable_df.collect()}
    assert names == {"cut.mp4", "empty.mp4", "narrow.mp4", "no-rate.mp4"}


def test_file_discovery_includes_hidden_nested_and_empty_files(spark, tmp_path):
    names = [
        "_a.mp4",
        ".b.mp4",
        "_new/c.mp4",
        "día/[d]*é.mp4",
        *(f"wide/{n}/deep/{n}.mp4" for n in range(70)),
    ]
    contents = dict.fromkeys(names, encode_raw_video([picture(1)] * 5)) | {
        "empty.mp4": b"",
        "_SUCCESS": b"",
        ".x.crc": b"?",
    }
    for name, content in contents.items():
        (tmp_path / "video_files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "video_files" / name).write_bytes(content)
    data_dir = append_rows(tmp_path, frame_features=[])
    expected_videos = sorted((Path(name).name,) for name in names)

    assert (
        collect_sorted_tuples(
            ingest.ingest_videos(spark, data_dir, data_dir), "videoname"
        )
        == expected_videos
    )
    assert (
        collect_sorted_tuples(
            stream_ingest_videos(spark, data_dir, data_dir), "videoname"
        )
        == expected_videos
    )
    stream_unreadable_df = Journal(
        spark, f"{data_dir}/video_ingest/unreadable_files", UNREADABLE_SCHEMA
    ).read()
    for unreadable_df in (
        load_table(spark, f"{data_dir}/frame_features/unreadable_files"),
        stream_unreadable_df,
    ):
        assert [Path(row.file_path).name for row in unreadable_df.collect()] == [
            "empty.mp4"
        ]
    inventory = collect_sorted_tuples(
        ingest.video_file_inventory(spark, data_dir), "videoname", "pictures"
    )
    assert inventory == sorted(
        [("empty.mp4", None), *((name, 5) for (name,) in expected_videos)]
    )


def test_oversized_files_are_read_in_chunks(tight_spark, odd_dir, tmp_path):
    data_dir = write_video_files(tight_spark, odd_dir, tmp_path)
    assert (
        read_video_files(tight_spark, data_dir)
        .filter("NOT is_whole AND length(file_bytes) < size_bytes")
        .count()
        == 3
    )
    for job in (ingest.video_colour_profiles, ingest.ingest_compressed_videos):
        assert_same_rows(
            *(
                job(tight_spark, path).drop("file_path", "replaced")
                for path in (data_dir, odd_dir)
            )
        )


def test_chunks_contain_each_frame_exactly_once(any_spark, tmp_path):
    video = encode_raw_video([picture(seed) for seed in range(23)])
    files_df = read_video_files(
        any_spark, append_rows(tmp_path, video_files=[("v", at(0), video + b"tail")])
    )
    chunks = (
        picture_stretches(files_df, stretch_bytes=16_000)
        .orderBy("framenumber")
        .collect()
    )
    assert [row.pictures for row in chunks] == [5, 5, 5, 5, 3]
    assert b"".join(row.pixels for row in chunks) == video[16:]


def test_read_files_filters_by_glob_pattern(spark, odd_dir, tmp_path):
    files_df = read_files(
        spark, f"{write_video_files(spark, odd_dir, tmp_path)}/video_files", "*.txt"
    )
    assert [Path(row.file_path).name for row in files_df.collect()] == [
        "same bytes.txt"
    ]


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, bz2.compress, lzma.compress],
    ids=["gzip", "bzip2", "xz"],
)
def test_compressed_and_raw_videos_yield_same_frames(
    spark, odd_dir, tmp_path, compress
):
    compressed_df = read_video_files(
        spark, write_video_files(spark, odd_dir, tmp_path, compress)
    )
    actual = extract_frames(compressed_df, decoder=archived_raw_decoder)
    expected = extract_frames(read_video_files(spark, odd_dir))
    columns = (
        "videoname",
        "framenumber",
        "frametime",
        "hashvalue",
        "histogramvector",
        "modified_at",
    )
    assert_same_rows(actual.frames.select(*columns), expected.frames.select(*columns))
    assert actual.unreadable.count() == expected.unreadable.count() == 4


def test_decoder_error_skips_only_remainder_of_file(spark, tmp_path):
    def decode_then_fail(file):
        for frame_index in range(int(file.read())):
            yield frame_index / 10, picture(frame_index, 8, 6)
        raise ValueError("bad block")

    files_df = read_video_files(
        spark,
        append_rows(tmp_path, video_files=[("a", at(0), b"12"), ("b", at(0), b"x")]),
    )
    frames_df, unreadable_df = extract_frames(files_df, decoder=decode_then_fail)
    assert collect_sorted_tuples(frames_df, "videoname", "framenumber") == [
        ("a", 5),
        ("a", 10),
    ]
    assert collect_sorted_tuples(unreadable_df, "file_path", "problem")[0] == (
        "a",
        "ValueError: bad block",
    )
    assert unreadable_df.count() == 2


def test_container_decoder_requests_bgr_format(monkeypatch):
    # Stub out PyAV, the optional FFmpeg binding.
    frame = SimpleNamespace(time=0.5, to_ndarray=lambda format: format)
    container = SimpleNamespace(decode=lambda video: [frame])
    monkeypatch.setitem(
        sys.modules, "av", SimpleNamespace(open=lambda file: nullcontext(container))
    )
    assert list(container_decoder(io.BytesIO())) == [(0.5, "bgr24")]


def test_upload_and_frame_with_same_pixels_have_same_features(spark, tmp_path):
    video = encode_raw_video([picture(3, 41, 35)] * 5)
    data_dir = append_rows(
        tmp_path,
        video_files=[("v", at(0), video)],
        image_uploads=[(1, at(0), "a.png", video)],
    )
    frame = extract_frames(read_video_files(spark, data_dir)).frames.first()
    assert frame.hashvalue == image_hashes(spark, data_dir).first().hashvalue
    assert (
        frame.histogramvector
        == image_histograms(spark, data_dir).first().histogramvector
    )


def test_frame_export_is_lossless_and_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        exported_count = ingest.export_sampled_frames(
            spark, odd_dir, str(tmp_path)
        ).count()
    assert (
        sum(len(files) for _, _, files in os.walk(tmp_path / "stills"))
        == exported_count
    )
    for still in load_table(spark, f"{tmp_path}/still_index").collect():
        png = (tmp_path / "stills" / still.still_path).read_bytes()
        assert struct.unpack(">II", png[16:24]) == (still.width, still.height)
        scanlines = np.frombuffer(zlib.decompress(png[41:-16]), np.uint8).reshape(
            still.height, -1
        )
        assert (
            hashlib.sha256(
                scanlines[:, 1:].reshape(-1, 3)[:, ::-1].tobytes()
            ).hexdigest()
            == still.pixel_sha256
        )


def make_mean_colour_model() -> image_model.ImageModel:
    """Build an ONNX model with a single GlobalAveragePool operator from hand-encoded protobuf fields."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_float_tensor_info(name):
        return encode_field(1, name) + encode_field(2, encode_field(1, b"\x08\x01"))

    node = (
        encode_field(1, b"x")
        + encode_field(2, b"y")
        + encode_field(4, b"GlobalAveragePool")
    )
    graph = (
        encode_field(1, node)
        + encode_field(2, b"mean")
        + encode_field(11, encode_float_tensor_info(b"x"))
        + encode_field(12, encode_float_tensor_info(b"y"))
    )
    model_bytes = b"\x08\x08" + encode_field(7, graph) + encode_field(8, b"\x10\x0d")
    return image_model.ImageModel(
        model_bytes, side=16, mean=(0, 0, 0), deviation=(1, 1, 1)
    )


def test_model_receives_each_sampled_frame_as_rgb(spark, tmp_path):
    pictures = [picture(seed, 64, 32) for seed in range(200)]
    data_dir = append_rows(
        tmp_path,
        video_files=[
            ("in/v.mp4", at(0), encode_raw_video(pictures)),
            ("bad", at(0), b""),
        ],
    )
    rows = (
        embed_frames(spark, data_dir, make_mean_colour_model())
        .orderBy("framenumber")
        .collect()
    )
    assert [(row.videoname, row.framenumber) for row in rows] == [
        ("v.mp4", n) for n in range(5, 201, 5)
    ]
    expected = np.mean(pictures[4::5], axis=(1, 2))[:, ::-1] / 255
    np.testing.assert_allclose([row.embedding for row in rows], expected, rtol=1e-5)


def test_model_is_loaded_once_per_worker(spark, tmp_path, monkeypatch):
    original_start_session = image_model._start_session
    log_path = str(tmp_path / "loads")

    def log_and_start_session(model_bytes):
        with open(log_path, "a") as log_file:
            log_file.write(f"{os.getpid()}\n")
        return original_start_session(model_bytes)

    monkeypatch.setattr(image_model, "_start_session", log_and_start_session)
    data_dir = append_rows(
        tmp_path, video_files=[("v", at(0), encode_raw_video([picture(0)] * 400))]
    )
    pictures_df = sampled_pictures(read_video_files(spark, data_dir)).repartition(80)
    assert (
        len(image_model.embed_pictures(pictures_df, make_mean_colour_model()).collect())
        == 80
    )
    worker_pids = Path(log_path).read_text().split()
    assert len(worker_pids) == len(set(worker_pids)) < 80


def test_log_histogram_from_text_files(spark, tmp_path):
    (tmp_path / "hash_log").mkdir()
    bin_edge = -(-((1 << 64) - 1) * 7 // 50)
    hashes = ["0", f"{bin_edge - 1:x}", f"{bin_edge:x}", "f" * 16, "f\r", "oops"]
    (tmp_path / "hash_log" / "run.txt").write_bytes(
        "".join(f"videoName: v, hashValue: {h}\n" for h in hashes).encode()
    )
    histogram_df, skipped_count = compute_hash_histogram(
        read_hash_log(spark, str(tmp_path))
    )
    assert skipped_count == 2
    assert collect_sorted_tuples(histogram_df, "bin", "line_count") == [
        (n, int(n in (0, 6, 7, 49))) for n in range(50)
    ]


def test_log_histogram_with_single_distinct_value(spark):
    histogram_df, _ = compute_hash_histogram(
        spark.createDataFrame([("a, b: ff",)] * 2, "log_line string")
    )
    assert collect_sorted_tuples(histogram_df.filter("line_count > 0")) == [
        (49, 255.0, 2)
    ]
