"""Compare the image features with per-pixel reference implementations."""

from __future__ import annotations

import itertools
import math
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from framematch.functions.pixels import (
    FINE_HUE_BINS,
    STANDARD_BINS,
    colour_counts,
    cosine_coefficients,
    perceptual_hash,
    downsample,
)
from tests.archive import picture


def exact_bin_index(blue, green, red, bins):
    value = max(red, green, blue)
    chroma = max(red, green, blue) - min(red, green, blue)
    hue_numerator = {
        blue: 4 * chroma + red - green,
        green: 2 * chroma + blue - red,
        red: green - blue,
    }[value]
    hue = Fraction(30 * hue_numerator, chroma or 1) % 180
    saturation = Fraction(255 * chroma, value or 1)
    hue_saturation_index = (
        hue * bins.hue // 180 * bins.saturation + saturation * bins.saturation // 256
    )
    return hue_saturation_index * bins.value + value * bins.value // 256


@pytest.mark.parametrize("bins", [STANDARD_BINS, FINE_HUE_BINS])
def test_colour_bins_match_exact_reference(bins):
    boundary_pixels = itertools.product(
        (0, 1, 63, 64, 85, 86, 127, 128, 170, 171, 191, 192, 223, 255), repeat=3
    )
    pixels = [
        *boundary_pixels,
        *np.random.default_rng(0).integers(0, 256, (5000, 3)).tolist(),
    ]
    counts = colour_counts(np.array(pixels, np.uint8).reshape(-1, 1, 1, 3), bins)
    assert counts.argmax(axis=1).tolist() == [
        exact_bin_index(*pixel, bins) for pixel in pixels
    ]


def test_histogram_ignores_pixel_order():
    original = picture(1, 48, 32)
    shuffled = (
        np.random.default_rng(0)
        .permutation(original.reshape(-1, 3))
        .reshape(original.shape)
    )
    counts = colour_counts(np.stack([original, shuffled]))
    assert counts[0].tolist() == counts[1].tolist()
    assert counts[0].sum() == 48 * 32


@pytest.mark.parametrize(("width", "height"), [(32, 32), (33, 47), (100, 32)])
def test_perceptual_hash_matches_reference(width, height):
    image = picture(4, width, height)
    cells = defaultdict(list)
    for y, x in itertools.product(range(height), range(width)):
        blue, green, red = image[y, x].tolist()
        cells[32 * y // height, 32 * x // width].append(
            0.299 * red + 0.587 * green + 0.114 * blue
        )

    def dct_basis(frequency, cell):
        return math.cos(math.pi * frequency * (2 * cell + 1) / 64)

    expected = [
        sum(
            statistics.fmean(grey_values) * dct_basis(u, i) * dct_basis(v, j)
            for (i, j), grey_values in cells.items()
        )
        for u, v in itertools.product(range(8), repeat=2)
    ]
    bits = "".join(
        str(int(coefficient > statistics.median(expected))) for coefficient in expected
    )
    assert cosine_coefficients(image[None])[0].tolist() == pytest.approx(
        expected, abs=5.1e-5
    )
    assert perceptual_hash(image[None]).view(np.uint64)[0] == int(bits, 2)


def test_solid_colour_hashes_set_at_most_the_dc_bit():
    images = np.stack(
        [
            np.full((40, 50, 3), colour, np.uint8)
            for colour in ((0, 0, 0), (1, 0, 0), (255, 90, 17))
        ]
    )
    assert perceptual_hash(images).view(np.uint64).tolist() == [0, 1 << 63, 1 << 63]


def test_small_images_are_upsampled():
    assert (
        downsample(np.arange(4).reshape(1, 2, 2), 4)[0].tolist()
        == [[0, 0, 1, 1]] * 2 + [[2, 2, 3, 3]] * 2
    )
