"""Connected components of a graph of any size.

Each task first reduces its own edges to stars, which leaves at most one edge per node per task.
Stars from different tasks are merged by large-star and small-star steps (Kiveris et al., "Connected
components in MapReduce and beyond", 2014). These converge in a logarithmic number of iterations even
for long chains, and use only aggregations and skew-safe joins, so neither a high-degree node nor a
giant component is ever collected into a single partition.

Leaf nodes (those with no incoming edges) are pruned, and their roots are propagated from their parents at
the end (Lulli et al., "Cracker: crumbling large graphs into connected components", 2015). Each iteration
therefore shuffles only unresolved nodes, and a few long chains do not force a reshuffle of the whole graph.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.limits import SLICE_ROWS
from framematch.operators.joins import join_lookup
from framematch.workspace import materialize, materialize_with_aggregates

# Number of edges a task buffers in memory, as a multiple of SLICE_ROWS.
_SLICES_IN_MEMORY = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    in_memory = _SLICES_IN_MEMORY * SLICE_ROWS.get(edges.sparkSession)
    edges = edges.toDF("node", "root")
    pruned_leaves = []
    while True:
        stars = _local_stars(edges, in_memory).repartition("node")
        nodes = stars.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
        nodes, totals = materialize_with_aggregates(
            nodes, unsettled=F.count_if(F.size("roots") > 1)
        )
        pruned_leaves.append(
            nodes.filter("array_max(roots) IS DISTINCT FROM node").selectExpr(
                "node", "roots[0] AS root"
            )
        )
        if not totals["unsettled"]:
            return reduce(_attach_leaves, reversed(pruned_leaves))
        edges = _large_star(_small_star(nodes))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, count: int
) -> np.ndarray:
    """Label nodes 0 to ``count - 1`` with the smallest node in their component, within a single task."""
    root = np.arange(count)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour. Edges run from larger to smaller nodes."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return join_lookup(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(nodes: DataFrame) -> DataFrame:
    """Link each node's ``roots`` to the smallest of them. A node with incoming edges is in its own ``roots``."""
    return nodes.selectExpr(
        "explode(slice(roots, 2, size(roots))) AS node", "roots[0] AS root"
    )


def _attach_leaves(settled: DataFrame, leaves: DataFrame) -> DataFrame:
    """Resolve and append the previous iteration's ``leaves``. A parent missing from ``settled`` is itself a root."""
    joined = join_lookup(leaves, settled.toDF("root", "lowest"), ["root"], "left")
    return materialize(
        settled.union(joined.select("node", F.coalesce("lowest", "root")))
    )


def _local_stars(edges: DataFrame, in_memory: int) -> DataFrame:
    """Link each node to the smallest node connected to it within its partition, which may be itself."""

    def reduce_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > in_memory:
                buffer = [_to_star_edges(pa.Table.from_batches(buffer))]
                # Flush only when over half full, so a dense component's output scales with its nodes, not its edges.
                if 2 * len(buffer[0]) > in_memory:
                    yield buffer.pop()
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    return edges.mapInArrow(reduce_edges, edges.schema)


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = (
        pa.chunked_array([*edges["node"].chunks, *edges["root"].chunks]).unique().sort()
    )
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("node", "root")
    )
    root = local_connected_components(src, dst, len(nodes))
    return pa.record_batch([nodes, nodes.take(root)], edges.schema)
