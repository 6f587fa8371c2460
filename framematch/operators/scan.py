"""Compare stored rows with queries without materializing the cross join.

Each task computes the distances between its rows and the queries as matrix products and immediately
reduces them to the nearest rows or a few aggregates. Only these partial results are shuffled.

A query set within the broadcast limits is broadcast, so the stored rows are not shuffled. Otherwise
both sides are partitioned into tiles, and every task gets one bounded tile of each.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from framematch.functions import to_ddl
from framematch.functions.batches import (
    split_batches,
    group_row_indices,
    to_matrix,
    normalize_rows,
    filter_valid_vectors,
)
from framematch.functions.vectors import DISTANCE_STEPS
from framematch.limits import BROADCAST_BYTES, BROADCAST_QUERIES, SLICE_ROWS
from framematch.operators.joins import MOST_LISTED_VALUES, join_lookup
from framematch.workspace import materialize, materialize_and_measure

# Maximum dimensions of a distance matrix, which keep it within 16 MB.
_MATRIX_QUERIES = 200
_MATRIX_ROWS = 10_000

# A task flushes its reducers early if they would hold more queries than this.
_OPEN_QUERIES = 20_000

_VECTORS = ("vector", "query_vector")

# Approximate output size of a tile, in slices, when every pair emits a row.
_OUTPUT_SLICES = 5

# A batch of output rows, as a mapping from column name to array.
Columns = dict[str, np.ndarray | pa.Array | pa.ChunkedArray]


class Block:
    """A batch of rows or queries, holding their unit vectors, hashes and non-vector columns."""

    def __init__(self, table: pa.Table, prefix: str = ""):
        vector_col = f"{prefix}vector"
        bits_col = f"{prefix}bits"
        names = table.column_names
        self.unit = (
            normalize_rows(to_matrix(table[vector_col]))
            if vector_col in names
            else None
        )
        self.bits = (
            table[bits_col].to_numpy().view(np.uint64) if bits_col in names else None
        )
        self.table = table.select([name for name in names if name != vector_col])
        self.size = table.num_rows

    def values(self, name: str) -> np.ndarray:
        return self.table[name].to_numpy()

    def columns_at(self, indices: np.ndarray) -> Columns:
        return dict(zip(self.table.column_names, self.table.take(indices).columns))


def cosine_steps(queries: Block, rows: Block) -> np.ndarray:
    """Return the cosine distance matrix in integer millionths, with one row per query."""
    distances = (queries.unit * -DISTANCE_STEPS) @ rows.unit.T
    distances += DISTANCE_STEPS + 0.5
    return distances.astype(np.int32)


def hamming_steps(queries: Block, rows: Block) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per query."""
    return np.bitwise_count(queries.bits[:, None] ^ rows.bits)


class Reducer(ABC):
    """Aggregates a task's row blocks for one block of queries."""

    def __init__(self, queries: Block):
        self.queries = queries

    @abstractmethod
    def add(self, rows: Block) -> Iterable[Columns]:
        """Process a block of rows and emit any output that is ready."""

    def finish(self) -> Iterable[Columns]:
        """Emit the remaining output."""
        return ()


class QuerySet(NamedTuple):
    """Queries evaluated once: collected into ``held`` if small enough to broadcast, otherwise materialized."""

    rows: DataFrame
    held: pa.Table | None

    @classmethod
    def of(cls, queries: DataFrame | QuerySet) -> QuerySet:
        if isinstance(queries, QuerySet):
            return queries
        max_rows = BROADCAST_QUERIES.get(queries.sparkSession)
        collected = queries.limit(max_rows + 1).toArrow()
        if collected.num_rows <= max_rows and collected.nbytes <= BROADCAST_BYTES.get(
            queries.sparkSession
        ):
            return cls(queries, collected)
        return cls(materialize(queries), None)


def passthrough_schema(*dfs: DataFrame) -> str:
    """Return DDL for the columns that a `Block` of each DataFrame passes through, deduplicated by name."""
    return to_ddl(
        (name, dtype) for df in dfs for name, dtype in df.dtypes if name not in _VECTORS
    )


def scan(
    rows: DataFrame,
    queries: DataFrame | QuerySet,
    reducer_factory: Callable[[Block], Reducer],
    schema: str,
    on: str | None = None,
    columns: Sequence[str] | None = None,
    emits_pairs: bool = False,
) -> DataFrame:
    """Pass every row-query pair to a reducer exactly once, and return the reducers' output.

    Args:
        rows: distinct stored rows with ``vector``, ``bits`` or both. Vectors must have the same length;
            a row whose vector is otherwise unusable is skipped.
        queries: distinct queries with ``query_vector``, ``query_bits`` or both.
        reducer_factory: creates the `Reducer` for a block of queries. A query has many reducers across tasks.
        schema: the reducers' output schema, as DDL.
        on: a non-null join key; each query is then compared only with rows that have the same key.
            A query may have an array of distinct keys instead, which works best when rows are sorted by key.
        columns: the columns of ``rows`` that the reducers need. Defaults to all columns.
        emits_pairs: whether the reducers emit a row for every pair. Tiles are then sized by pair count.
    """
    columns = list(columns or rows.columns)
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    queries, collected_queries = QuerySet.of(queries)
    if collected_queries is not None:
        broadcast_queries = rows.sparkSession.sparkContext.broadcast(collected_queries)
        if collected_queries.num_rows == 0:
            rows = rows.limit(0)
        elif on is not None:
            rows = _filter_by_values(
                rows, on, _flatten_query_values(collected_queries[on])[1].unique()
            )
        return rows.select(*columns).mapInArrow(
            lambda batches: _reduce(
                batches, broadcast_queries.value, reducer_factory, on, output_schema
            ),
            schema,
        )

    def reduce_tile(row_tile, query_tile):
        batches = row_tile.select(columns).to_batches()
        return pa.Table.from_batches(
            _reduce(batches, query_tile, reducer_factory, on, output_schema),
            output_schema,
        )

    tile_key = ("_group", "_row_tile", "_query_tile")
    if on is not None and isinstance(queries.schema[on].dataType, ArrayType):
        queries = queries.withColumn(on, F.explode(on))
    tiled_rows, tiled_queries = _tiles(rows, queries, on, emits_pairs)
    row_groups = tiled_rows.select(*columns, *tile_key).groupBy(*tile_key)
    # Re-alias the query columns to avoid ambiguous references when both sides come from the same table.
    query_groups = tiled_queries.toDF(*tiled_queries.columns).groupBy(*tile_key)
    return row_groups.cogroup(query_groups).applyInArrow(reduce_tile, schema)


def _flatten_query_values(
    column: pa.ChunkedArray,
) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Flatten a scalar or array column into parallel arrays of query indices and values."""
    if pa.types.is_list(column.type):
        return np.repeat(
            np.arange(len(column)), pc.list_value_length(column).to_numpy()
        ), pc.list_flatten(column)
    return np.arange(len(column)), column


def _group_queries_by_value(column: pa.ChunkedArray) -> dict[object, np.ndarray]:
    query_indices, values = _flatten_query_values(column)
    return {
        value: query_indices[indices] for value, indices in group_row_indices(values)
    }


def _filter_by_values(rows: DataFrame, column: str, values: pa.Array) -> DataFrame:
    if len(values) <= MOST_LISTED_VALUES:
        return rows.filter(F.col(column).isin(values.to_pylist()))
    return join_lookup(
        rows,
        rows.sparkSession.createDataFrame(pa.table({column: values})),
        [column],
        "left_semi",
    )


def _tiles(
    rows: DataFrame, queries: DataFrame, on: str | None, emits_pairs: bool
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each side into tiles and replicate it across the other side's tiles, per value of ``on``."""
    tile_rows = SLICE_ROWS.get(rows.sparkSession)
    tile_queries = BROADCAST_QUERIES.get(rows.sparkSession)
    if emits_pairs:
        tile_queries = min(tile_queries, _MATRIX_QUERIES)
        tile_rows = max(1, _OUTPUT_SLICES * tile_rows // tile_queries)
    sides = {"_row_tiles": (rows, tile_rows), "_query_tiles": (queries, tile_queries)}
    if on is None:
        counts = {
            name: F.lit(side.count() // size + 1)
            for name, (side, size) in sides.items()
        }
        rows, queries = (
            side.withColumns({"_group": F.lit(0), **counts}) for side in (rows, queries)
        )
    else:
        counts = [
            side.groupBy(on).agg(F.ceil(F.count("*") / size).alias(name))
            for name, (side, size) in sides.items()
        ]
        grid = materialize_and_measure(counts[0].join(counts[1], on))
        rows, queries = (
            join_lookup(side, grid, [on]).withColumn("_group", F.col(on))
            for side in (rows, queries)
        )

    def assign_tiles(side: DataFrame, own_col: str, other_col: str) -> DataFrame:
        hash_columns = ", ".join(name for name in side.columns if name not in _VECTORS)
        tile_exprs = (
            f"pmod(xxhash64({hash_columns}), {own_col}s) AS {own_col}",
            f"explode(sequence(0L, {other_col}s - 1)) AS {other_col}",
        )
        return side.selectExpr("*", *tile_exprs).drop(*sides)

    return assign_tiles(rows, "_row_tile", "_query_tile"), assign_tiles(
        queries, "_query_tile", "_row_tile"
    )


def _reduce(
    batches: Iterable[pa.RecordBatch],
    queries: pa.Table,
    reducer_factory: Callable[[Block], Reducer],
    on: str | None,
    output: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    query_groups = (
        _group_queries_by_value(queries[on])
        if on
        else {None: np.arange(queries.num_rows)}
    )
    if on and pa.types.is_list(queries[on].type):
        queries = queries.drop_columns(on)
    reducers: dict[object, list[Reducer]] = {}
    active_query_count = 0

    def emit(results: Iterable[Columns]) -> Iterator[pa.RecordBatch]:
        for result in results:
            yield from pa.table({name: result[name] for name in output.names}).cast(
                output
            ).to_batches()

    def flush_reducers() -> Iterator[pa.RecordBatch]:
        for group in reducers.values():
            for reducer in group:
                yield from emit(reducer.finish())
        reducers.clear()

    for batch in filter_valid_vectors(batches):
        table = pa.Table.from_batches([batch])
        for key, row_indices in group_row_indices(table[on]) if on else [(None, None)]:
            if key not in query_groups:
                continue
            if key not in reducers:
                active_query_count += len(query_groups[key])
                if active_query_count > _OPEN_QUERIES:
                    yield from flush_reducers()
                    active_query_count = len(query_groups[key])
                query_chunks = split_batches(
                    [queries.take(query_groups[key])], _MATRIX_QUERIES
                )
                reducers[key] = [
                    reducer_factory(Block(chunk, "query_")) for chunk in query_chunks
                ]
            for chunk in split_batches(
                [table.take(row_indices) if on else table], _MATRIX_ROWS
            ):
                block = Block(chunk)
                for reducer in reducers[key]:
                    yield from emit(reducer.add(block))
    yield from flush_reducers()
