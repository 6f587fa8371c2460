"""Exact k-nearest-neighbour search by cosine or Hamming distance, with a strategy based on query count.

With few queries, reading the rows costs more than comparing them, so a single scan is best. With many,
comparisons would dominate, so each query is compared only with candidates that could be in its top k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.operators.cluster_index import ClusterIndex
from framematch.operators.radius import within_radius
from framematch.operators.ranking import top_k_per_key
from framematch.operators.scan import QuerySet
from framematch.operators.top_k import COSINE, Metric, PairMatrix, TopK
from framematch.workspace import materialize


def nearest(
    rows: DataFrame,
    queries: DataFrame,
    key: Sequence[str],
    metric: Metric,
    k: int,
    ties: Sequence[str],
    one_per: str | None = None,
    admit: PairMatrix | None = None,
) -> DataFrame:
    """Return the ``k`` nearest rows per query, with both sides' columns, the distance and a 1-based ``rank``.

    The arguments after ``queries`` are passed to `TopK`.
    """
    top = TopK(key, metric, k, ties, one_per, admit)
    if metric is not COSINE:
        rows = rows.drop("vector")
        queries = queries.drop("query_vector")
    query_set = QuerySet.of(queries)
    if query_set.held is None:
        if metric is COSINE:
            return _search_by_cluster_index(rows, query_set.rows, top)
        if one_per is None and admit is None:
            return _search_by_radius_join(rows, query_set.rows, top)
    return top.scan(rows, query_set)


def _search_by_cluster_index(
    rows: DataFrame, queries: DataFrame, top: TopK
) -> DataFrame:
    dim = queries.select(F.size("query_vector")).first()[0]
    index = ClusterIndex.build(rows, dim)
    return index.nearest(index.exact_visits(queries, top), top)


def _search_by_radius_join(rows: DataFrame, queries: DataFrame, top: TopK) -> DataFrame:
    """Search with a radius join, falling back to a scan for queries with fewer than ``k`` matches."""
    # Among rows with the same hash, only the first k in tie-break order can appear in the result.
    rows = materialize(
        top_k_per_key(rows, ["bits"], top.ties, top.k, "rank").drop("rank")
    )
    matches = materialize(top.rank(within_radius(rows, queries)))
    resolved_keys = matches.filter(F.col("rank") == top.k).select(*top.key)
    resolved_matches = matches.join(resolved_keys, list(top.key), "left_semi")
    return resolved_matches.unionByName(
        top.scan(rows, queries.join(resolved_keys, list(top.key), "left_anti"))
    )
