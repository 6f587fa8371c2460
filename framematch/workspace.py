"""Helpers for checkpointing intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from framematch.limits import SLICE_ROWS

_SLOT_BYTES = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="framematch-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique output path under the shared folder."""
    if output is not None:
        return output.rstrip("/")
    return f"{get_shared_folder(spark)}/framematch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


class MeasuredDataFrame(NamedTuple):
    """A materialized DataFrame with its exact row count and estimated in-memory size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    def renamed(self, *columns: str) -> MeasuredDataFrame:
        """Return a copy with the columns renamed."""
        return self._replace(rows=self.rows.toDF(*columns))


def materialize_and_measure(rows: DataFrame) -> MeasuredDataFrame:
    """Materialize ``rows`` and collect row count and size statistics for choosing an execution plan."""
    column_sizes = [
        _estimate_size_bytes(F.col(field.name), field.dataType) for field in rows.schema
    ]
    materialized, stats = materialize_with_aggregates(
        rows, rows=F.count("*"), size=F.sum(sum(column_sizes, F.lit(_SLOT_BYTES)))
    )
    return MeasuredDataFrame(materialized, stats["rows"], stats["size"] or 0)


def _estimate_size_bytes(column: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + _SLOT_BYTES
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            _SLOT_BYTES,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            column,
            F.lit(0),
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, F.lit(0)) + _SLOT_BYTES
    return _SLOT_BYTES


def spread(df: DataFrame) -> DataFrame:
    """Repartition a streaming or under-partitioned DataFrame across all cores before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.isStreaming or 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def limit_partition_size(
    table: MeasuredDataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Limit partitions to roughly ``SLICE_ROWS`` rows, regardless of how many rows each input split produced."""
    spark = table.rows.sparkSession
    min_partitions = math.ceil(table.row_count / SLICE_ROWS.get(spark))
    parallelism = spark.sparkContext.defaultParallelism
    if min_partitions <= 1:
        return table.rows
    # Sort within partitions to make seeded sampling deterministic.
    return materialize(
        table.rows.repartition(
            parallelism * math.ceil(min_partitions / parallelism), *key_cols
        ).sortWithinPartitions(*key_cols)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query built and run in this context as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
