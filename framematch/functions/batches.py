"""Moving between Arrow batches and NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """A non-empty column of equally long vectors, packed or not, as a matrix with one row each."""
    vectors = _combine_chunks(vectors)
    if pa.types.is_list(vectors.type):
        entries = vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        packed = vectors.cast(pa.binary(vectors[0].as_buffer().size))
        size = packed.type.byte_width
        entries = np.frombuffer(
            packed.buffers()[1].slice(packed.offset * size, len(packed) * size), "<f4"
        )
    return entries.astype(dtype, copy=False).reshape(len(vectors), -1)


def to_packed(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as *packed* vectors: the bytes of their entries as little-endian 32-bit floats."""
    entries = pa.py_buffer(np.ascontiguousarray(matrix, "<f4"))
    return pa.Array.from_buffers(
        pa.binary(4 * matrix.shape[1]), len(matrix), [None, entries]
    ).cast(pa.binary())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Every row scaled to Euclidean length 1."""
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def split_batches(
    batches: Iterable[pa.RecordBatch | pa.Table], most_rows: int
) -> Iterator[pa.RecordBatch | pa.Table]:
    """The same rows in pieces of at most ``most_rows``."""
    return (
        batch.slice(start, most_rows)
        for batch in batches
        for start in range(0, len(batch), most_rows)
    )


def filter_valid_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the rows whose ``vector`` is all zero or has a null, infinite or NaN entry, and empty batches."""
    for batch in filter(len, batches):
        if "vector" in batch.column_names:
            largest = np.abs(to_matrix(batch["vector"], np.float32)).max(axis=1)
            usable = np.isfinite(largest) & (largest > 0)
            batch = batch if usable.all() else batch.filter(pa.array(usable))
        if len(batch):
            yield batch


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def factorize(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct values of a column: each row's number, and the values in that order."""
    encoded = _combine_chunks(column).dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy(), encoded.dictionary


def group_row_indices(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[Any, np.ndarray]]:
    """Each distinct value of a column with the positions of its rows."""
    codes, values = factorize(column)
    ends = np.cumsum(np.bincount(codes))
    return zip(
        values.to_pylist(), np.split(np.argsort(codes, kind="stable"), ends[:-1])
    )


def sum_by(groups: np.ndarray, matrix: np.ndarray, group_count: int) -> np.ndarray:
    """The sum of the rows of ``matrix`` for each group number."""
    width = matrix.shape[1]
    places = (groups[:, None] * width + np.arange(width)).ravel()
    return np.bincount(places, matrix.ravel(), group_count * width).reshape(
        group_count, width
    )
