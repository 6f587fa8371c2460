"""Scan-based top-k nearest-neighbor search. Each task emits only its local top k rows per query."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from framematch.functions.batches import factorize
from framematch.functions.hashes import HASH_BITS
from framematch.functions.vectors import DISTANCE_STEPS
from framematch.operators.ranking import top_k_distinct_per_key, top_k_per_key
from framematch.operators.scan import (
    Block,
    Columns,
    QuerySet,
    Reducer,
    passthrough_schema,
    cosine_steps,
    hamming_steps,
    scan,
)

PairMatrix = Callable[[Block, Block], np.ndarray]

# Optional query column: an inclusive upper bound on the distance of the query's top-k rows.
KNOWN_BOUND = "known_bound"


class Metric(NamedTuple):
    """A distance metric quantized to integer steps, and its output column."""

    column: str
    sql_type: str
    steps: PairMatrix
    steps_per_unit: int
    most_steps: int


COSINE = Metric(
    "cosine_distance", "double", cosine_steps, DISTANCE_STEPS, 2 * DISTANCE_STEPS
)
HAMMING = Metric("hamming", "int", hamming_steps, 1, HASH_BITS)


@dataclass(frozen=True)
class TopK:
    """Specification of a top-k search.

    Attributes:
        key: the columns that identify a query.
        metric: the distance metric used to rank rows.
        k: the maximum number of results per query.
        ties: non-null columns that identify a row and break ties in distance.
        one_per: a column to deduplicate on; only the nearest row for each value is ranked.
        admit: given a query block and a row block, returns a boolean mask of the eligible pairs.
    """

    key: Sequence[str]
    metric: Metric
    k: int
    ties: Sequence[str]
    one_per: str | None = None
    admit: PairMatrix | None = None

    def scan(
        self, rows: DataFrame, queries: DataFrame | QuerySet, on: str | None = None
    ) -> DataFrame:
        """Return the ranked top-k rows per query, optionally restricted to rows matching on the join key ``on``."""
        queries = QuerySet.of(queries)
        schema = f"{passthrough_schema(queries.rows, rows)}, {self.metric.column} {self.metric.sql_type}"
        return self.rank(
            scan(rows, queries, partial(_TopKReducer, top=self), schema, on)
        )

    def rank(self, pairs: DataFrame) -> DataFrame:
        """Keep the top-k (query, row) pairs per query and add a 1-based ``rank`` column."""
        order_by = [self.metric.column, *self.ties]
        if self.one_per is None:
            return top_k_per_key(pairs, self.key, order_by, self.k, "rank")
        return top_k_distinct_per_key(
            pairs, self.key, order_by, self.one_per, self.k, "rank"
        )


def top_k_per_metric(
    rows: DataFrame,
    queries: DataFrame,
    key: Sequence[str],
    metrics: Sequence[Metric],
    k: int,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Like `TopK.scan`, for several metrics in one scan. The ``metric`` column labels each row's ``distance``."""
    reducer = partial(
        _MultiMetricTopKReducer,
        tops=[TopK(key, metric, k, tie_breakers) for metric in metrics],
    )
    candidates = scan(
        rows,
        queries,
        reducer,
        f"{passthrough_schema(queries, rows)}, metric string, distance double",
    )
    return top_k_per_key(
        candidates, [*key, "metric"], ["distance", *tie_breakers], k, "rank"
    )


class _TopKReducer(Reducer):
    """Keeps the ``k`` nearest rows per query, using the k-th distance to prune rows in later blocks."""

    def __init__(self, queries: Block, top: TopK):
        super().__init__(queries)
        self.top = top
        self.bound = np.full(queries.size, top.metric.most_steps)
        if KNOWN_BOUND in queries.table.column_names:
            self.bound[:] = np.rint(
                queries.values(KNOWN_BOUND) * top.metric.steps_per_unit
            )
        # Each column of a matrix in `pairs` is (query index, distance, row index into the concatenated `pools`).
        self.pairs: list[np.ndarray] = []
        self.pools: list[pa.Table] = []
        self.unsorted = 0

    def add(self, rows: Block) -> Iterable[Columns]:
        distances = self.top.metric.steps(self.queries, rows)
        if self.top.admit is not None:
            distances[~self.top.admit(self.queries, rows)] = (
                self.top.metric.most_steps + 1
            )
        query_idx, row_idx = np.divmod(
            np.flatnonzero(self._contenders(distances, rows)), rows.size
        )
        if len(query_idx):
            used_rows, pool_idx = np.unique(row_idx, return_inverse=True)
            self.pairs.append(
                np.stack(
                    [
                        query_idx,
                        distances[query_idx, row_idx],
                        pool_idx + sum(map(len, self.pools)),
                    ]
                )
            )
            self.pools.append(rows.table.take(used_rows))
            self.unsorted += len(query_idx)
        if self.unsorted >= self.top.k * self.queries.size:
            self._keep_best()
        return ()

    def finish(self) -> Iterable[Columns]:
        if self.pairs:
            self._keep_best()
            query_idx, distances, row_idx = self.pairs[0]
            distance_column = {
                self.top.metric.column: distances / self.top.metric.steps_per_unit
            }
            yield self.queries.columns_at(query_idx) | Block(self.pools[0]).columns_at(
                row_idx
            ) | distance_column

    def _contenders(self, distances: np.ndarray, rows: Block) -> np.ndarray:
        """Return a mask of the pairs that can still reach the top k, based on distance alone."""
        is_candidate = distances <= self.bound.astype(distances.dtype)[:, None]
        queries_to_prune = np.flatnonzero(
            np.count_nonzero(is_candidate, axis=1) > 4 * self.top.k
        )
        if len(queries_to_prune) == 0:
            return is_candidate
        distances = min_distances = distances[queries_to_prune]
        if self.top.one_per is not None:
            group_ids, unique_values = factorize(rows.table[self.top.one_per])
            group_order = np.argsort(group_ids, kind="stable")
            group_starts = np.searchsorted(
                group_ids[group_order], np.arange(len(unique_values))
            )
            min_distances = np.minimum.reduceat(
                distances.take(group_order, axis=1), group_starts, axis=1
            )
            is_candidate[queries_to_prune] &= distances == min_distances.take(
                group_ids, axis=1
            )
        if min_distances.shape[1] > self.top.k:
            is_candidate[queries_to_prune] &= (
                distances
                <= np.partition(min_distances, self.top.k - 1, axis=1)[
                    :, self.top.k - 1, None
                ]
            )
        return is_candidate

    def _keep_best(self) -> None:
        """Truncate the buffered pairs to the top ``k`` per query and drop unreferenced rows from the pools."""
        pairs = np.hstack(self.pairs)
        pool = pa.concat_tables(self.pools)
        tie_order = pc.sort_indices(
            pool, [(name, "ascending") for name in self.top.ties]
        ).to_numpy()
        query_idx, distances, row_idx = pairs
        pairs = pairs[
            :, np.lexsort((np.argsort(tie_order)[row_idx], distances, query_idx))
        ]
        if self.top.one_per is not None:
            group_ids, unique_values = factorize(pool[self.top.one_per])
            _, first_idx = np.unique(
                pairs[0] * len(unique_values) + group_ids[pairs[2]], return_index=True
            )
            pairs = pairs[:, np.sort(first_idx)]

        query_idx, distances, row_idx = pairs
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        is_kth = ranks == self.top.k - 1
        in_top_k = ranks < self.top.k
        self.bound[query_idx[is_kth]] = distances[is_kth]
        used_rows, row_idx = np.unique(row_idx[in_top_k], return_inverse=True)
        self.pairs, self.pools = [
            np.stack([query_idx[in_top_k], distances[in_top_k], row_idx])
        ], [pool.take(used_rows)]
        self.unsorted = 0


class _MultiMetricTopKReducer(Reducer):
    def __init__(self, queries: Block, tops: Sequence[TopK]):
        super().__init__(queries)
        self.rankings = {top.metric.column: _TopKReducer(queries, top) for top in tops}

    def add(self, rows: Block) -> Iterable[Columns]:
        for reducer in self.rankings.values():
            reducer.add(rows)
        return ()

    def finish(self) -> Iterable[Columns]:
        for metric_name, reducer in self.rankings.items():
            for batch in reducer.finish():
                yield batch | {
                    "metric": pa.repeat(metric_name, len(batch[metric_name])),
                    "distance": batch[metric_name],
                }
