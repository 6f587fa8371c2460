"""Tests for the column functions, using known values and synthetic edge cases."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from framematch.functions import hashes, is_finite, names, vectors
from tests.archive import BAD_HASHES, make_histogram, make_invalid_vectors


def evaluate(spark, schema, rows, *columns):
    """Evaluate column expressions on each row. Single-column inputs may be scalars; single outputs are unwrapped."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    results = spark.createDataFrame(rows, schema).select(*columns).collect()
    return [tuple(result) if len(columns) > 1 else result[0] for result in results]


def test_hamming_and_digit_distances(spark):
    cases = {
        ("6daab6a32cb6b209", "77a888d7aa2f882b"): (26, 15),
        ("6daab6a32cb6b209", "f7a888d7aa2f882b"): (27, 15),
        ("ffffffffffffffff", "0"): (64, 16),
        ("0f", "FF"): (4, 1),
        ("00AB", "ab"): (0, 0),
        ("zz", "ab"): (None, None),
    }
    left = hashes.hash_bits("a")
    right = hashes.hash_bits("b")
    distances = hashes.hamming(left, right), hashes.digit_distance(left, right)
    assert evaluate(spark, "a string, b string", cases, *distances) == list(
        cases.values()
    )


def test_invalid_hashes_parse_to_null(spark):
    results = evaluate(
        spark, "h string", BAD_HASHES, hashes.is_valid_hash("h"), hashes.hash_bits("h")
    )
    assert set(results) == {(False, None)}


def test_hashes_are_unsigned(spark):
    numbers = [0, 1, (1 << 63) - 1, 1 << 63, hashes.PIVOT_HASH, (1 << 64) - 1]
    bits = hashes.hash_bits("h")
    columns = (
        hashes.hash_to_hex(bits),
        hashes.hash_number(bits),
        hashes.hash_to_binary(bits),
        hashes.pivot_bucket(bits),
    )
    results = evaluate(
        spark, "h string", [f"{n:X}" for n in numbers], *columns, hashes.flip_sign(bits)
    )
    assert results == [
        (
            f"{n:016x}",
            Decimal(n),
            f"{n:064b}",
            (n ^ hashes.PIVOT_HASH).bit_count(),
            n - (1 << 63),
        )
        for n in numbers
    ]


def test_concatenated_bands_reconstruct_hash(spark):
    (bands,) = evaluate(
        spark,
        "h string",
        ["f7a888d7aa2f882b"],
        hashes.band_values(hashes.hash_bits("h")),
    )
    assert (
        "".join(f"{v:0{width}b}" for v, width in zip(bands, hashes.BAND_WIDTHS))
        == f"{0xF7A888D7AA2F882B:b}"
    )


def test_is_usable_accepts_only_valid_vectors(spark):
    valid_vectors = [make_histogram(0), [-1.0] + [0.0] * 95, [1e-40] * 96]
    results = evaluate(
        spark,
        "v array<float>",
        valid_vectors + make_invalid_vectors(),
        vectors.is_usable("v"),
    )
    assert results == [True] * len(valid_vectors) + [False] * len(
        make_invalid_vectors()
    )


def test_cosine_distance(spark):
    rows = [
        ([1.0, 0.0], other)
        for other in (
            [3.0, 0.0],
            [0.0, 2.0],
            [-1.0, 0.0],
            [1.0, 1.0],
            [0.0, 0.0],
            [1.0],
            None,
        )
    ]
    distances = evaluate(
        spark, "a array<float>, b array<float>", rows, vectors.cosine_distance("a", "b")
    )
    assert distances == [0.0, 1.0, 2.0, 0.292893, None, None, None]


def test_distances_are_never_negative_zero(spark):
    (value,) = evaluate(spark, "x double", [-1e-16], vectors.round_to_six_decimals("x"))
    assert math.copysign(1, value) == 1


def test_unit_vector_and_argmax(spark):
    columns = vectors.unit_vector("v"), vectors.vector_argmax("v")
    ((unit_vector, max_index),) = evaluate(
        spark, "v array<bigint>", [[1 << 40, 1 << 41, 1 << 41]], *columns
    )
    assert unit_vector == pytest.approx([1 / 3, 2 / 3, 2 / 3])
    assert max_index == 1


def test_video_id_is_fixed_length_suffix(spark):
    cases = {
        "in/box/Regatta--0123456789.mp4": "-0123456789",
        "Orchard_-_Teaser-abc-defghij.mp4.mp4": "abc-defghij",
        "Cut_Suffix-ABCDEFGHIJK.mp": "DEFGHIJK.mp",
        "a.mp4/short.mp4": "short",
    }
    name = names.video_name("path")
    results = evaluate(
        spark, "path string", cases, names.video_id(name), names.video_link(name)
    )
    assert results == [
        (expected_id, names.LINK_PREFIX + expected_id) for expected_id in cases.values()
    ]


def test_playback_starts_before_the_match(spark):
    times = [214.8, 1.5, -0.5, None, math.nan, math.inf]
    columns = (
        names.start_second("t"),
        names.start_second("t", clamp=True),
        is_finite("t"),
    )
    results = evaluate(spark, "t float", times, *columns)
    assert results == [
        (211, 211, True),
        (-2, 0, True),
        (-3, 0, True),
        *[(None, None, False)] * 3,
    ]


def test_upload_filename_validation_and_sanitization(spark):
    cases = {
        "a.png": (True, "a.png"),
        "a.PNG": (False, "a.PNG"),
        "png": (False, "png"),
        "../é \U0001f319.tar.gif": (True, "..____.tar.gif"),
        "a.jpg\n": (False, "a.jpg_"),
        None: (False, None),
    }
    results = evaluate(
        spark,
        "name string",
        cases,
        names.is_allowed_name("name"),
        names.sanitize_filename("name"),
    )
    assert results == list(cases.values())
