"""Bit-packed integers and Elias-Fano sequences, with vectorized lookups directly on the encoded data."""

from __future__ import annotations

import numpy as np

from framematch.llm.arrays import concat_ranges, ranked

_BLOCK_BITS = 7
_BLOCK = 1 << _BLOCK_BITS


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the lowest ``width`` bits of each value contiguously into 64-bit words."""
    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    return _pack_words(
        np.unpackbits(value_bytes, axis=1, count=width, bitorder="little").ravel()
    )


def read_bits(packed: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Read the values at ``indices`` from `pack_bits` output, row by row if ``packed`` has multiple rows."""
    bit_offsets = indices * width
    lower, upper = (
        packed.take((bit_offsets >> 6) + step, axis=-1, mode="clip") for step in (0, 1)
    )
    shifts = (bit_offsets & 63).view(np.uint64)
    return ((lower >> shifts | upper << 64 - shifts) & (1 << width) - 1).view(np.int64)


def _pack_words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")


class EliasFano:
    """A sorted sequence of n integers below u, encoded in about ``2 + log2(u / n)`` bits each, plus skip pointers.

    The low bits are bit-packed. The high parts are stored as unary-coded gaps: a zero for each increment
    over the previous high part, followed by a one. The first value of every block of 128 is also stored
    uncompressed as a skip pointer. It locates the block's bits, so a lookup decodes only one block.
    """

    def __init__(self, encoded: np.ndarray):
        self._size, self._low_width = map(int, encoded[:2])
        n_blocks = -(-self._size // _BLOCK)
        skips, low, high = np.split(
            encoded[2:],
            np.cumsum([n_blocks + 1, n_blocks * _BLOCK * self._low_width // 64]),
        )
        self._skips = skips.view(np.int64)
        self._low = low.reshape(n_blocks, -1)
        self._high = high.view(np.uint8)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, ascending array of non-negative integers as 64-bit words."""
        low_width = max(int(values[-1] // len(values)).bit_length() - 1, 1)
        blocks = np.pad(values, (0, -len(values) % _BLOCK), "edge").reshape(-1, _BLOCK)
        skips = np.append(blocks[:, 0], values[-1])
        high_parts = blocks >> low_width
        bit_offsets = 8 * _block_byte_offsets(skips >> low_width, np.arange(len(skips)))
        high = np.zeros(bit_offsets[-1], bool)
        high[
            high_parts
            + (bit_offsets[:-1, None] - high_parts[:, :1])
            + np.arange(_BLOCK)
        ] = True
        header = np.array([len(values), low_width], "<u8")
        return np.concatenate(
            [
                header,
                skips.view("<u8"),
                pack_bits(blocks.ravel(), low_width),
                _pack_words(high),
            ]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        block_ids, rows = ranked(indices.ravel() >> _BLOCK_BITS)
        return self._decode(block_ids)[
            rows.reshape(indices.shape) << _BLOCK_BITS | indices & _BLOCK - 1
        ]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        block_ids = np.searchsorted(self._skips[1:-1], targets)
        unique_block_ids, rows = ranked(block_ids)
        values = self._decode(unique_block_ids)
        indices = np.minimum(np.searchsorted(values, targets), rows + 1 << _BLOCK_BITS)
        offsets = indices - (rows << _BLOCK_BITS)
        successor = np.where(
            offsets < _BLOCK,
            values.take(indices, mode="clip"),
            self._skips[block_ids + 1],
        )
        return (
            np.minimum((block_ids << _BLOCK_BITS) + offsets, self._size),
            successor == targets,
        )

    def _decode(self, block_ids: np.ndarray) -> np.ndarray:
        first_high_parts = self._skips[block_ids] >> self._low_width
        starts = _block_byte_offsets(first_high_parts, block_ids)
        stops = _block_byte_offsets(
            self._skips[block_ids + 1] >> self._low_width, block_ids + 1
        )
        bits = np.unpackbits(
            self._high[concat_ranges(starts, stops - starts)], bitorder="little"
        )
        values = np.flatnonzero(bits.view(bool)).reshape(-1, _BLOCK)
        values += first_high_parts[:, None] - values[:, :1]
        values -= np.arange(_BLOCK)
        values <<= self._low_width
        values |= read_bits(self._low[block_ids], self._low_width, np.arange(_BLOCK))
        return values.ravel()


def _block_byte_offsets(
    first_high_parts: np.ndarray, block_ids: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each block's high bits. One padding byte per block keeps blocks byte-aligned."""
    return (first_high_parts + block_ids * _BLOCK) // 8 + block_ids
