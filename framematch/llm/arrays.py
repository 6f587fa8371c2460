"""Moving between Arrow batches and flat NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_TABLE_SIZE = 1 << 21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, all in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and then where the last one ends."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """A stable argsort of 64-bit integers. If their places fit beside them, a plain sort does it far faster."""
    bits = len(values).bit_length()
    if values.view(np.uint64).max(initial=0) >> 63 - bits:
        return np.argsort(values, kind="stable")
    return np.sort(values << bits | np.arange(len(values))) & (1 << bits) - 1


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different 64-bit integers in order, and each value's place among them. Small ones need no sorting."""
    is_small = values.view(np.uint64) < _TABLE_SIZE
    if 2 * np.count_nonzero(is_small) <= len(values) or values.min() < 0:
        order = stable_argsort(values)
        places = np.empty(len(values), np.int64)
        ascending = values[order]
        is_new = np.diff(ascending, prepend=~ascending[:1]) != 0
        places[order] = is_new.cumsum() - 1
        return ascending[is_new], places

    others = np.flatnonzero(~is_small)
    slots = np.where(is_small, values, values.min())
    present = np.zeros(slots.max() + 1, bool)
    present[slots] = True
    small, (large, large_places) = np.flatnonzero(present), ranked(values[others])
    table = np.empty(len(present), np.int32)
    table[small] = np.arange(len(small))
    places = table[slots].astype(np.int64)
    places[others] = len(small) + large_places
    return np.concatenate([small, large]), places


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, not copied, and the bounds of each value in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for the numbers between each two bounds, not copied."""
    offsets = pa.array(bounds * numbers.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, offsets.buffers()[1], pa.py_buffer(numbers)],
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that ``column`` holds at most ``size`` bytes beyond its first value."""
    for batch in _with_memory_release(batches):
        ends = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )[1:]
        for start, stop in pairwise(run_bounds(ends // size)):
            yield batch.slice(start, stop - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each value of the whole-number column ``key``, by which the batches are sorted, with a stream of its rows."""

    def slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in _with_memory_release(batches):
            keys = batch[key].to_numpy()
            for start, stop in pairwise(run_bounds(keys)):
                yield int(keys[start]), batch.slice(start, stop - start)

    for value, group in groupby(slices(), lambda keyed: keyed[0]):
        yield value, (rows for _, rows in group)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Put consecutive batches together, ending a table as soon as it holds ``size`` bytes."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield pa.Table.from_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _with_memory_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Workers are reused, and the allocators of Arrow and of NumPy would each keep the peak of all past tasks."""

    def release() -> None:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    release()
    yield from batches
    release()
