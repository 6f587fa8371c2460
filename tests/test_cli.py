"""End-to-end CLI tests, from indexing videos to returning matches for an uploaded image."""

from __future__ import annotations

import gzip
import json

import pytest

from framematch.cli import main
from framematch.jobs import discover_jobs
from framematch.sources.channels import open_request_journal
from framematch.sources.store import load_table
from tests.archive import append_rows, at, picture, encode_raw_video


def test_uploaded_frame_matches_source_video(spark, tmp_path, capsys):
    (tmp_path / "videos").mkdir()
    for seed_offset, name in ((0, "one-AAAAAAAAAAA.mp4"), (200, "two-BBBBBBBBBBB.mp4")):
        (tmp_path / "videos" / name).write_bytes(
            encode_raw_video([picture(seed_offset + n) for n in range(1, 151)])
        )
    upload = (1, at(0), "it's.png", gzip.compress(encode_raw_video([picture(325)])))
    data_dir = append_rows(tmp_path, image_uploads=[upload], prior_matches=[])

    def run_cli(command):
        main(command.replace("@", data_dir).split())
        return capsys.readouterr().out.splitlines()

    for pattern in ("one*", "two*"):
        (report,) = run_cli(
            f"index --videos @/videos --store @/frame_features --pattern {pattern}"
        )
        assert report.startswith("wrote 30 frames")
    assert len(run_cli("compact --store @/frame_features")) == 2

    def publish_requests(channel):
        decoder = "framematch.operators.decoding:archived_raw_decoder"
        run_cli(
            f"run publish_upload_requests --data @ --channel @/{channel} --decoder {decoder}"
        )
        return open_request_journal(spark, f"{data_dir}/{channel}").read().count()

    assert publish_requests("requests") == publish_requests("requests") == 1
    run_cli(
        "serve --requests @/requests --frames @/frame_features --output @ --checkpoint @/checkpoint --drain"
    )
    assert publish_requests("later_requests") == 0
    top_match = (
        load_table(spark, f"{data_dir}/matches").filter("match_rank = 1").first()
    )
    assert (
        top_match.videoname,
        top_match.framenumber,
        top_match.hamming,
        top_match.cosine_distance,
    ) == ("two-BBBBBBBBBBB.mp4", 125, 0, 0)

    run_cli("run result_playlist --data @ --result @/playlists")
    assert (
        load_table(spark, f"{data_dir}/playlists")
        .filter("match_rank = 1")
        .first()
        .videoname
        == top_match.videoname
    )
    image_args = f"--data @ --hash {top_match.targetimagehash} --image it_s.png"
    entry = json.loads(run_cli(f"playlist {image_args}")[0])
    assert (entry["video_id"], entry["start_second"]) == ("BBBBBBBBBBB", 2)
    (series,) = map(
        json.loads, run_cli(f"series {image_args} --video {top_match.videoname}")
    )
    assert (
        series["points"] == 30 and series["times"][series["distances"].index(0)] == 5.0
    )


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_descriptions.keys() == discover_jobs().keys()


def test_rejects_unsupported_job_options(spark):
    with pytest.raises(SystemExit, match="channel"):
        main(["run", "video_catalog", "--data", "nowhere", "--channel", "replies"])
