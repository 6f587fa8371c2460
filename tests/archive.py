"""A small synthetic archive covering edge-case rows. All names, images and corrupt values are made up for the tests."""

from __future__ import annotations

import json
import math
import random
import struct
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framematch.sources.tables import SCHEMAS

LONG_VIDEO = "harbour_cam--HHHHHHHHHH.mp4"
BLACK = [1.0] + [0.0] * 95

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
ODD_NAMES = [
    "",
    'it\'s, "cut".mp4.mp4',
    "no_suffix",
    "\uff5a-wide.mp4",
    "\U0001f3ac-clap.mp4",
]
BAD_HASHES = [None, "", "0xff", "12345678901234567", "ab\n", " ab", "-1", "\uff11"]


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after a base time shortly before midnight UTC."""
    return datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )


def picture(seed: int, width: int = 32, height: int = 32) -> np.ndarray:
    """Generate an image of 4 x 4 coloured blocks with a little noise."""
    rng = np.random.default_rng(seed)
    blocks = rng.integers(0, 240, (4, 4, 3))[np.arange(height) * 4 // height][
        :, np.arange(width) * 4 // width
    ]
    return (blocks + rng.integers(0, 16, blocks.shape)).astype(np.uint8)


def encode_raw_video(
    images: Sequence[np.ndarray], frames: int = 25, seconds: int = 1
) -> bytes:
    height, width, _ = images[0].shape
    return struct.pack(">4sHHII", b"RAWV", width, height, frames, seconds) + b"".join(
        img.tobytes() for img in images
    )


def make_histogram(seed: int, size: int = 96) -> list[float]:
    """Generate a sparse histogram."""
    rng = random.Random(seed)
    return [
        rng.random() if i % 8 == seed % 8 or rng.random() < 0.1 else 0.0
        for i in range(size)
    ]


def make_invalid_vectors(size: int = 96) -> list[list | None]:
    valid = make_histogram(1, size)
    return [
        None,
        [],
        valid[1:],
        [*valid, 1.0],
        [0.0] * size,
        *([invalid, *valid[1:]] for invalid in (None, math.nan, -math.inf)),
    ]


def make_request(
    name: object, hashvalue: object, histogram: object = None, **fields: object
) -> str:
    histogram_field = {} if histogram is None else {"histogramvector": histogram}
    return json.dumps({"imgName": name, "hash": hashvalue, **histogram_field, **fields})


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_rows(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet part file to each named table in a data directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def write_edge_case_archive(folder: Path, image_hashes: Sequence[int]) -> str:
    """Write each table as two files in random row order. ``image_hashes[n]`` is the hash of ``picture(n)``."""
    rng = random.Random(7)
    frames = _frames(rng, image_hashes)
    requests = _make_requests(rng, frames)
    matches, distances = _make_cache_rows(rng, frames, image_hashes)
    tables = {
        "frame_features": frames,
        "legacy_frames": _make_legacy_frames(rng, frames),
        "frame_writes": _make_frame_writes(rng, frames),
        "search_requests": requests,
        "video_files": _make_videos(),
        "image_uploads": _make_uploads(),
        "prior_matches": matches,
        "prior_distances": distances,
        "hash_log": _make_hash_log(frames),
        "still_embeddings": _make_stills(rng, frames),
        "query_embeddings": [
            (f"q{n}.jpg", v)
            for n, v in enumerate([make_histogram(3, 128), *make_invalid_vectors(128)])
        ],
        "pair_labels": _make_labels(rng, frames),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    append_rows(folder, **{name: rows[::2] for name, rows in tables.items()})
    return append_rows(folder, **{name: rows[1::2] for name, rows in tables.items()})


def _make_frame_features(
    rng: random.Random, length: int, shot_length: int
) -> list[tuple[int, list[float]]]:
    """Generate (hash, histogram) pairs. Hashes drift by 0-2 bits per frame and reset every ``shot_length`` frames."""
    features = []
    for i in range(length):
        if i % shot_length == 0:
            phash, histogram = rng.getrandbits(64), make_histogram(rng.randrange(40))
        for _ in range(rng.choice((0, 1, 1, 2))):
            phash ^= 1 << rng.randrange(64)
            histogram = [x * rng.uniform(0.97, 1.03) for x in histogram]
        features.append((phash, histogram))
    return features


def _frames(rng: random.Random, image_hashes: Sequence[int]) -> list[tuple]:
    film = _make_frame_features(rng, 60, 9)
    black = (0, BLACK)
    credits = ((1 << 64) - 1, [9.0, 1.0, *BLACK[2:]])
    flicker = [film[0], film[20]] * 5
    videos = {
        LONG_VIDEO: _make_frame_features(rng, 90, 90)
        + [film[3]] * 70
        + [black] * 45
        + _make_frame_features(rng, 30, 7)
        + [credits] * 3,
        "film-AAAAAAAAAAA.mp4": film,
        "copy-BBBBBBBBBBB.mp4": film,
        "copy-CCCCCCCCCCC.mp4": film[::-1],
        "cut-DDDDDDDDDDD.mp4": [film[3]] * 4
        + film[3:25]
        + flicker
        + film[30:50]
        + [black]
        + film[50:],
        "clip-EEEEEEEEEEE.mp4": flicker + film[30:42] + film[30:42],
        "filmed-FFFFFFFFFFF.mp4": [
            (phash % (1 << 64), make_histogram(n))
            for n, phash in enumerate(image_hashes)
        ],
        "signed-GGGGGGGGGGG.mp4": [
            (5, [x * scale for x in make_histogram(2)]) for scale in (-1, 1e30, 1e-30)
        ],
        **{
            name: _make_frame_features(rng, 6, 3) + [black, credits]
            for name in ODD_NAMES
        },
        **{
            f"logo{n}.mp4": [black] + _make_frame_features(rng, n % 3, 1)
            for n in range(20)
        },
    }
    frames = []
    for name, features in videos.items():
        first_frame_number = -23 if name.startswith("clip") else 5
        for i, (phash, histogram) in enumerate(features):
            frame_number = first_frame_number + 5 * i + (1000 if i > 170 else 0)
            frame_time = rng.choice(
                [frame_number / 25] * 25 + [None, math.nan, math.inf, 1.0, -0.0]
            )
            hash_hex = rng.choice(
                [f"{phash:016x}"] * 30 + [f"{phash:X}"] * 5 + [rng.choice(BAD_HASHES)]
            )
            url = rng.choice(
                [f"www.tube.example/watch?v={name.split('.mp4')[0][-11:]}"] * 9
                + [None, "short"]
            )
            vector = (
                rng.choice(make_invalid_vectors()) if rng.random() < 0.04 else histogram
            )
            frames.append((name, frame_number, frame_time, hash_hex, url, vector))
    return [
        *frames,
        (LONG_VIDEO, 12, 0.5, "f", None, BLACK),
        ("broken.mp4", 5, None, None, None, None),
    ]


def _filter_valid_frames(frames: list[tuple]) -> list[tuple]:
    return [
        frame
        for frame in frames
        if frame[3] not in BAD_HASHES and frame[5] not in make_invalid_vectors()
    ]


def _make_legacy_frames(rng: random.Random, frames: list[tuple]) -> list[tuple]:
    sampled_frames = [
        (*frame[:3], rng.choice([frame[3]] * 5 + ["ff", None]), frame[4])
        for frame in frames[::2]
    ]
    return sampled_frames + [
        ("gone.mp4", 5 * n, n / 5, f"{n:x}", None) for n in range(1, 9)
    ]


def _make_frame_writes(rng: random.Random, frames: list[tuple]) -> list[tuple]:
    keys = (
        [frame[:2] for frame in frames[:25]]
        + [("new.mp4", 5), (None, 5), ("new.mp4", None)]
        + [frames[0][:2]] * 12
    )
    writes = [
        (n, at(60 * rng.randrange(60)), *rng.choice(keys), *rng.choice(frames)[2:])
        for n in range(120)
    ]
    return writes + writes[:15]


def _make_requests(rng: random.Random, frames: list[tuple]) -> list[tuple]:
    images = [
        (f"img{n}.png", frame[3], frame[5])
        for n, frame in enumerate(_filter_valid_frames(frames)[::45])
    ]
    images += [("black.png", "0", BLACK)] * 8 + [
        ('say "é"\n.png', "0000", BLACK),
        ("img0.png", "FFFF", make_histogram(5)),
    ]
    payloads = [
        make_request(
            name,
            hash_hex,
            rng.choice([vector] * 4 + [make_histogram(n), None]),
            time=at(0).timestamp() + 700,
        )
        for n, (name, hash_hex, vector) in enumerate(rng.choices(images, k=110))
    ]
    payloads += [
        make_request("hash-only.gif", "8" * 16, vector, time="noon")
        for vector in (None, "text", [1], ["1"] * 96)
    ]
    payloads += [
        make_request("a.png", hash_hex, BLACK) for hash_hex in (*BAD_HASHES, 12)
    ]
    payloads += [make_request(name, "ff", BLACK) for name in (None, "", 7, ["a"])]
    payloads += [
        None,
        "",
        "null",
        "[]",
        "{}",
        "{'imgName': 'a', 'hash': 'f'}",
        payloads[0][:-1],
        payloads[0] + "}",
    ]
    time_offsets = [0, 1, 4.999999, 5, 599.999999, 600, 601, 1200, 1260, 1801, 3000]
    return [
        (n, n % 2, at(rng.choice(time_offsets)), payload)
        for n, payload in enumerate(payloads)
    ]


def _make_videos() -> list[tuple]:
    clip = encode_raw_video([picture(2 + n // 5) for n in range(24)], 30000, 1001)
    content_by_path = {
        "a/clip.mp4": clip,
        "b/clip.mp4": encode_raw_video([picture(9)] * 10),
        "c/clip.mp4": encode_raw_video([picture(8)] * 5),
        "a/same bytes.txt": clip,
        "a/film-AAAAAAAAAAA.mp4": encode_raw_video(
            [picture(n, 45, 37) for n in range(11)]
        )[:-7],
        "a/plain.mp4": encode_raw_video(
            [np.full((32, 64, 3), shade, np.uint8) for shade in (0,) * 5 + (90,) * 5]
        ),
        "a/short.mp4": clip[: 16 + 4 * 3072],
        "a/header.mp4": clip[:16],
        "a/cut.mp4": clip[:15],
        "a/empty.mp4": b"",
        "a/narrow.mp4": encode_raw_video([picture(1, 31)] * 5),
        "no-rate.mp4": encode_raw_video([picture(1)] * 5, 0),
    }
    return [
        (path, at(-9 if path.startswith("c/") else 0), content)
        for path, content in content_by_path.items()
    ]


def _make_uploads() -> list[tuple]:
    names = ["a b.jpg", "a_b.jpg", "\U0001f319.png", "../x.txt", ".gif", "cached.jpeg"]
    valid = [
        (names[n % 6], encode_raw_video([picture(n % 4), picture(9)]))
        for n in range(20)
    ]
    invalid_names = [
        (name, valid[0][1]) for name in (None, "", "png", "a.PNG", "a.png ", "a.png\n")
    ]
    invalid_content = [
        ("a.png", content) for content in (None, b"", b"RAWV", valid[0][1][:3000])
    ]
    wide = [("wide.jpg", encode_raw_video([picture(3, 70, 33)]))]
    return [
        (n, at(-(n % 3)), *upload)
        for n, upload in enumerate(valid + invalid_names + invalid_content + wide)
    ]


def _make_cache_rows(
    rng: random.Random, frames: list[tuple], image_hashes: Sequence[int]
) -> tuple[list, list]:
    first_hash = f"{int(_filter_valid_frames(frames)[0][3], 16):016x}"
    keys = [
        (first_hash, "img0.png"),
        (first_hash, "other's.png"),
        ("0", "black.png"),
        ("000000000000ffff", "img0.png"),
    ]
    keys.append((f"{image_hashes[1] % (1 << 64):016x}", "cached.jpeg"))
    videos = [LONG_VIDEO, LONG_VIDEO, "logo2.mp4", "logo1.mp4", "gone.mp4", None]
    times = [1.5, 3.0, 7.9, -2.5, None, math.nan, 1e30]
    matches = [
        (
            *key,
            distance,
            rng.choice([3, None]),
            rng.choice(videos),
            5,
            rng.choice(times),
            "f",
            url,
        )
        for key, count in zip(keys, (30, 2, 1, 4, 5))
        for distance in [math.nan, *(n / 2000 for n in range(count))]
        for url in [rng.choice([None, "short", "www.tube.example/watch?v=-HHHHHHHHHH"])]
    ]
    distances = [
        (
            video,
            *key,
            frame_number / 25,
            frame_number,
            "f",
            rng.choice([1, None]),
            rng.choice([0.5, None]),
        )
        for key in [*keys[:2], ("f", "orphan.png")]
        for video, frame_number, *_ in frames
        if video == "logo2.mp4" or (video == LONG_VIDEO and rng.random() < 0.9)
    ]
    edge_case_times = (math.nan, -math.inf, -1e-30, 700.0, 1e30)
    return matches, distances + [
        (LONG_VIDEO, *keys[0], time, None, None, 9, math.nan)
        for time in edge_case_times
    ]


def _make_hash_log(frames: list[tuple]) -> list[tuple]:
    lines = [
        f"videoName: {name}, hashValue: {hash_hex}, frameNumber: {frame_number}"
        for name, frame_number, _, hash_hex, *_ in frames
    ]
    lines += [
        None,
        "",
        "warning",
        "a, b",
        "a, hashValue: ff\r",
        "a, hashValue: ff",
        "a,: f: 0",
        f"a, x: {'f' * 16}",
    ]
    return list(enumerate(lines))


def _make_stills(rng: random.Random, frames: list[tuple]) -> list[tuple]:
    keys = [frame[:2] for frame in frames[::9]] + [
        (None, 5),
        ("a.mp4", None),
        ("unknown.mp4", 5),
    ] * 5
    vectors = [make_histogram(n, 128) for n in range(25)] + make_invalid_vectors(128)
    suffixes = [".jpg"] * 4 + [".JPG", ".png"]
    return [
        (f"{n}{rng.choice(suffixes)}", *rng.choice(keys), rng.choice(vectors))
        for n in range(150)
    ]


def _make_labels(rng: random.Random, frames: list[tuple]) -> list[tuple]:
    keys = (
        [frame[:2] for frame in frames[:40] + frames[::30]]
        + [frames[0][:2]] * 30
        + [(None, 5), ("unknown.mp4", 5)]
    )
    labels = [True, False, None]
    return [
        (n, *rng.choice(keys), *rng.choice(keys), rng.choice(labels))
        for n in range(-10, 140)
    ]
