"""Vectorized colour histograms and perceptual hashes for stacks of equally sized images.

A stack is a uint8 array of shape (image, row, column, channel) in BGR channel order.
Indexed frames and query images share this code, so identical pixels always give identical features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Luma weights of blue, green and red, in thousandths.
LUMA_THOUSANDTHS = (114, 587, 299)

# Images are downsampled to GRID x GRID; the hash uses the lowest FREQUENCIES DCT frequencies per axis.
GRID = 32
FREQUENCIES = 8


class BinLayout(NamedTuple):
    """Number of equal-width bins along each axis of a joint HSV histogram."""

    hue: int
    saturation: int
    value: int


STANDARD_BINS = BinLayout(4, 8, 3)
FINE_HUE_BINS = BinLayout(8, 4, 3)


def colour_counts(stack: np.ndarray, bins: BinLayout = STANDARD_BINS) -> np.ndarray:
    """Compute each image's joint HSV histogram as pixel counts.

    Each bin index comes from a single division of two small integers, so a colour exactly on a bin
    edge falls into the upper bin, as it would in exact arithmetic.
    """
    blue, green, red = (
        stack[..., channel].reshape(len(stack), -1).astype(np.int16)
        for channel in range(3)
    )
    value = np.maximum(np.maximum(red, green), blue)
    chroma = value - np.minimum(np.minimum(red, green), blue)
    # Hue in units of 60 degrees, multiplied by chroma.
    hue = np.where(value == green, 2 * chroma + blue - red, 4 * chroma + red - green)
    hue = np.where(value == red, green - blue + 6 * chroma * (green < blue), hue)

    bin_index = _floor_ratio(hue, bins.hue, 6 * chroma) * bins.saturation
    bin_index += _floor_ratio(chroma, 255 * bins.saturation / 256, value)
    bin_index = bin_index * bins.value + (value.astype(np.int32) * bins.value >> 8)

    num_bins = bins.hue * bins.saturation * bins.value
    bin_index += num_bins * np.arange(len(stack), dtype=np.int32)[:, None]
    return np.bincount(bin_index.ravel(), minlength=num_bins * len(stack)).reshape(
        len(stack), num_bins
    )


def _floor_ratio(
    numerator: np.ndarray, factor: float, denominator: np.ndarray
) -> np.ndarray:
    return (numerator * np.float32(factor) / np.maximum(denominator, 1)).astype(
        np.int32
    )


def downsample(stack: np.ndarray, size: int) -> np.ndarray:
    """Resize images to ``size`` x ``size`` by average pooling. Smaller images are upsampled by repeating pixels."""
    resized = stack
    for axis in (1, 2):
        length = stack.shape[axis]
        if length <= size:
            resized = resized.take(np.arange(size) * length // size, axis=axis)
        else:
            edges = -(-np.arange(size + 1) * length // size)
            widths = np.diff(edges).reshape((size,) + (1,) * (stack.ndim - axis - 1))
            resized = (
                np.add.reduceat(resized, edges[:-1], axis=axis, dtype=np.float64)
                / widths
            )
    return resized


def cosine_coefficients(stack: np.ndarray) -> np.ndarray:
    """Compute the 64 lowest-frequency DCT coefficients of each image in greyscale, rounded to four decimals."""
    luma_thousandths = downsample(
        stack @ np.array(LUMA_THOUSANDTHS, dtype=np.float64), GRID
    )
    basis = np.cos(
        np.pi * np.outer(np.arange(FREQUENCIES), 2 * np.arange(GRID) + 1) / (2 * GRID)
    )
    # Some coefficients are exact rounding ties. Remove floating-point noise first so they all round away from zero.
    scaled_coefficients = np.round(
        10 * (basis @ luma_thousandths @ basis.T).reshape(len(stack), -1), 5
    )
    return (
        np.trunc(scaled_coefficients + np.copysign(0.5, scaled_coefficients)) / 10_000
        + 0.0
    )


def perceptual_hash(stack: np.ndarray) -> np.ndarray:
    """Compute each image's perceptual hash: one bit per DCT coefficient, set if it exceeds the median."""
    coefficients = cosine_coefficients(stack)
    return pack_bits(coefficients > np.median(coefficients, axis=1, keepdims=True))


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of 64 flags into a signed long, most significant bit first."""
    return (
        np.ascontiguousarray(np.packbits(flags, axis=1))
        .view(">i8")
        .ravel()
        .astype(np.int64)
    )
