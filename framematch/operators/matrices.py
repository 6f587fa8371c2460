"""Batched linear algebra on the L2-normalized ``vector`` column.

All vectors must have the same dimension. Rows with otherwise invalid vectors are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions import to_ddl
from framematch.functions.batches import (
    sum_by,
    to_matrix,
    to_packed,
    to_vectors,
    normalize_rows,
    filter_valid_vectors,
    factorize,
)
from framematch.functions.vectors import vector_sum
from framematch.sources.store import load_table, save_table


def pack_vectors(rows: DataFrame) -> DataFrame:
    """Pack ``vector`` into a binary column, for jobs that make multiple passes over it.

    Spark shuffles, stores and sends a binary value to Python without per-element serialization.
    """

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            packed = to_packed(to_matrix(batch["vector"], np.float32))
            yield batch.set_column(
                batch.schema.get_field_index("vector"), "vector", packed
            )

    return rows.mapInArrow(
        lambda batches: filter_valid_vectors(pack_batches(batches)),
        to_ddl(dict(rows.dtypes) | {"vector": "binary"}),
    )


def map_vectors(
    rows: DataFrame,
    func: Callable[[np.ndarray], Sequence[np.ndarray]],
    keep_vector: bool = True,
    **output_types: str,
) -> DataFrame:
    """Apply ``func`` to each batch's matrix of unit vectors and add the results as the ``output_types`` columns."""
    passthrough_types = {
        name: dtype for name, dtype in rows.dtypes if keep_vector or name != "vector"
    }

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter_valid_vectors(batches):
            results = func(normalize_rows(to_matrix(batch["vector"])))
            new_columns = {
                name: to_vectors(values) if values.ndim > 1 else values
                for name, values in zip(output_types, results)
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_types} | new_columns
            )

    return rows.mapInArrow(map_batches, to_ddl(passthrough_types | output_types))


def sum_over_vectors(
    rows: DataFrame,
    aggregate_batch: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the results of ``aggregate_batch`` over all batches. Each result must have the given ``shape``."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in filter_valid_vectors(batches):
            partial_sum += aggregate_batch(normalize_rows(to_matrix(batch["vector"])))
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": partial_sum.flat[nonzero_indices]}
        )

    partial_sums = rows.select("vector").mapInArrow(
        sum_partition, "place bigint, value double"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def sum_unit_vectors(rows: DataFrame, key: str, dim: int) -> DataFrame:
    """Sum the unit vectors per ``key`` into ``vector``, pre-aggregating each batch to one row per key."""

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter_valid_vectors(batches):
            group_ids, unique_keys = factorize(batch[key])
            sums = sum_by(
                group_ids, normalize_rows(to_matrix(batch["vector"])), len(unique_keys)
            )
            yield pa.record_batch({key: unique_keys, "vector": to_vectors(sums)})

    partial_sums = rows.select(key, "vector").mapInArrow(
        sum_batches, f"{to_ddl(rows.select(key).dtypes)}, vector array<double>"
    )
    return partial_sums.groupBy(key).agg(vector_sum("vector", dim).alias("vector"))


class Projection(NamedTuple):
    """A transform that subtracts ``origin`` from unit vectors and projects them onto the rows of ``directions``."""

    origin: np.ndarray
    directions: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        # Unlike a blocked matrix product, einsum gives bitwise-identical results for equal rows at any position.
        return np.einsum("ij,kj->ik", vectors - self.origin, self.directions)

    def save(self, spark: SparkSession, path: str) -> None:
        model = {
            "origin": [self.origin.tolist()],
            "directions": [self.directions.tolist()],
        }
        save_table(spark.createDataFrame(pa.table(model)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Projection:
        model = load_table(spark, path).first()
        return cls(np.array(model["origin"]), np.array(model["directions"]))


def principal_components(rows: DataFrame, dim: int, num_components: int) -> Projection:
    """Fit PCA on the unit vectors in a single pass, returning their mean and top principal components."""

    def compute_moments(vectors: np.ndarray) -> np.ndarray:
        # Append a column of ones so the Gram matrix also contains the row count and column sums.
        augmented = np.column_stack([vectors, np.ones(len(vectors))])
        return augmented.T @ augmented

    totals = sum_over_vectors(rows, compute_moments, (dim + 1, dim + 1))
    moments = totals / max(totals[-1, -1], 1)
    mean = moments[-1, :-1]
    _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    directions = eigenvectors.T[::-1][:num_components]
    # Eigenvector signs are arbitrary. Normalize them so the model is deterministic across runs.
    signs = np.sign(
        directions[np.arange(num_components), np.abs(directions).argmax(axis=1)]
    )
    return Projection(mean, np.ascontiguousarray(directions * signs[:, None]))
