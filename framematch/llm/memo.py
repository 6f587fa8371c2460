"""Caching helpers that run expensive work once per distinct word, or once per Python worker instead of per task."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Made = TypeVar("Made")


class BoundedCache:
    """Memoize a vectorized function over strings.

    When the cache exceeds ``most_bytes``, entries not used by the current call are evicted.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        most_bytes: int = 48 << 20,
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._known = pa.schema({"key": pa.binary(), "value": kind}).empty_table()

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        key_indices = pc.index_in(self._known["key"], encoded.dictionary)
        batch_entries = self._known.filter(key_indices.is_valid())
        hit_indices = key_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(encoded.dictionary)) == 0
        )
        if miss_indices.size:
            new_keys = encoded.dictionary.take(miss_indices)
            new_entries = pa.table({"key": new_keys, "value": self._compute(new_keys)})
            batch_entries, self._known = pa.concat_tables(
                [batch_entries, new_entries]
            ), pa.concat_tables([self._known, new_entries])
        if self._known.nbytes > self._most_bytes:
            self._known = batch_entries
        row_indices = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return (
            batch_entries["value"]
            .combine_chunks()
            .take(row_indices)
            .take(encoded.indices)
        )


def once_per_worker(
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Return a getter for tasks that calls ``factory`` once per worker, caching the result in a broadcast variable."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Made:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
