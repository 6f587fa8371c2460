"""An inverted file (IVF) index: vectors are partitioned by cluster, so a query reads only nearby clusters."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions import to_ddl
from framematch.functions.batches import (
    split_batches,
    to_matrix,
    to_packed,
    to_vectors,
    normalize_rows,
)
from framematch.functions.vectors import DISTANCE_STEPS
from framematch.limits import BUCKET_ROWS
from framematch.operators.clustering import (
    Clustering,
    closeness,
    fit_centres,
    fit_centres_to_sample,
    with_cluster,
)
from framematch.operators.joins import fits_broadcast
from framematch.operators.matrices import pack_vectors
from framematch.operators.scan import QuerySet
from framematch.operators.top_k import KNOWN_BOUND, TopK
from framematch.sources.store import Store, load_table, save_table
from framematch.workspace import MeasuredDataFrame, materialize, materialize_and_measure

_MIN_CLUSTERS = 32
_NO_CLUSTER = -1

# Above this count, clusters share partition directories to avoid the overhead of thousands of small files.
_NUM_BUCKETS = 64

# A query probes clusters until they cover this many rows per requested neighbour.
_ROWS_PER_NEIGHBOUR = 12

_ROUTING_BATCH_SIZE = 512


@dataclass(frozen=True)
class ClusterIndex:
    """Rows with a packed ``vector`` and a ``cluster_id``, and the clustering used to assign them.

    ``by_cluster`` indicates that each cluster's rows are co-located, as they are in a saved index.
    """

    rows: DataFrame
    clustering: Clustering
    by_cluster: bool = False

    @classmethod
    def build(cls, rows: DataFrame, dimension: int) -> ClusterIndex:
        """Build an index over ``rows``, whose vectors have ``dimension`` entries.

        For large inputs, the cluster count grows with the square root of the row count and the centres
        are fitted to a sample. Every row is still assigned to its nearest centre.
        """
        packed = materialize_and_measure(pack_vectors(rows))
        num_clusters = min(
            packed.row_count // BUCKET_ROWS.get(rows.sparkSession),
            math.isqrt(packed.row_count),
        )
        if num_clusters > _MIN_CLUSTERS:
            centres = fit_centres_to_sample(packed, num_clusters)
        else:
            centres = fit_centres(packed.rows, _MIN_CLUSTERS, dimension)
        clustered = materialize(with_cluster(packed.rows, centres))
        return cls(
            clustered,
            Clustering(centres, centres, _cluster_sizes(clustered, len(centres))),
        )

    def save(self, path: str, key_columns: Sequence[str]) -> ClusterIndex:
        """Write the rows, partitioned by cluster, and the centres. Return the index backed by the saved files.

        With many clusters, rows are partitioned by ``shelf`` (a range of cluster IDs) and sorted by cluster.
        The centres are written last and reference the data directory, so a rebuild replaces the index atomically.
        """
        data_dir = f"rows-{uuid.uuid4().hex}"
        rows = self.rows
        write_options = {"split_by": "cluster_id"}
        if len(self.clustering.sizes) > _NUM_BUCKETS:
            rows = rows.withColumn("shelf", _cluster_bucket(self.clustering))
            write_options = {"split_by": "shelf", "order": ("cluster_id", *key_columns)}
        rows = save_table(
            rows, f"{path}/{data_dir}", key=tuple(key_columns), **write_options
        ).read()
        _save_centres(rows.sparkSession, path, self.clustering, data_dir)
        return ClusterIndex(rows, self.clustering, by_cluster=True)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return Store.open(spark, f"{path}/centres") is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterIndex:
        """Load the latest index saved at ``path``."""
        clustering, data_dir = _load_centres(spark, path)
        store = Store.open(spark, f"{path}/{data_dir}")
        return cls(
            store.read().drop(*store.layout.version), clustering, by_cluster=True
        )

    @staticmethod
    def upsert(
        path: str, changes: DataFrame, vectors: DataFrame, version: Sequence[str]
    ) -> None:
        """Upsert rows into a saved index without refitting its centres. The highest ``version`` per key wins.

        ``changes`` holds the key and version of each changed row. Rows without a usable vector
        in ``vectors`` are assigned to a sentinel cluster that is never probed.
        """
        spark = changes.sparkSession
        clustering, data_dir = _load_centres(spark, path)
        layout = Store.open(spark, f"{path}/{data_dir}").layout
        clustered = with_cluster(
            pack_vectors(vectors), clustering.guides, clustering.means
        )
        rows = changes.join(clustered, list(layout.key), "left").fillna(
            {"cluster_id": _NO_CLUSTER}
        )
        if layout.split_by == "shelf":
            rows = rows.withColumn("shelf", _cluster_bucket(clustering))
        store = Store(
            spark,
            f"{path}/{data_dir}",
            replace(layout, schema=to_ddl(rows.dtypes), version=tuple(version)),
        )
        sizes = _cluster_sizes(store.upsert(rows).read(), len(clustering.sizes))
        _save_centres(spark, path, clustering._replace(sizes=sizes), data_dir)

    def visits(
        self, queries: DataFrame, k: int, clusters: int | None = None
    ) -> MeasuredDataFrame:
        """Add each query's clusters to probe (the ``cluster_id`` array) and their total size (``cluster_rows``).

        A query probes its ``clusters`` nearest clusters, by default logarithmic in the cluster count,
        plus as many more as needed to cover well over ``k`` rows.
        """
        clusters = clusters or math.ceil(
            1.25 * math.log2(len(self.clustering.sizes) + 1)
        )
        select_clusters = partial(
            _nearest_clusters, clusters=clusters, rows=k * _ROWS_PER_NEIGHBOUR
        )
        return self._route(queries, select_clusters)

    def exact_visits(self, queries: DataFrame, top: TopK) -> MeasuredDataFrame:
        """Like `visits`, but probe every cluster that could contain one of a query's exact nearest neighbours.

        An approximate search gives an upper bound on their distance. A cluster is pruned if the
        hyperplane separating it from the query's own cluster lies beyond that bound.
        """
        approx_neighbours = self.nearest(self.visits(queries, top.k, clusters=2), top)
        kth_neighbours = approx_neighbours.filter(F.col("rank") == top.k)
        bounds = kth_neighbours.select(
            *top.key, F.col("cosine_distance").alias(KNOWN_BOUND)
        )
        return self._route(
            queries.join(bounds, list(top.key), "left").fillna({KNOWN_BOUND: 2.0}),
            _candidate_clusters,
        )

    def nearest(self, probes: MeasuredDataFrame, top: TopK) -> DataFrame:
        """Return each query's nearest neighbours in its probed clusters, reading only those partitions.

        A saved index is not shuffled if the queries can be broadcast, however many clusters each one probes.
        """
        rows = self.rows.drop("centre_distance")
        queries = probes.rows.drop("cluster_rows")
        exploded_probes = queries.withColumn("cluster_id", F.explode("cluster_id"))
        if not self.by_cluster:
            queries = exploded_probes
        elif "shelf" in rows.columns:
            buckets = exploded_probes.agg(
                F.collect_set(_cluster_bucket(self.clustering))
            ).first()[0]
            rows = rows.filter(F.col("shelf").isin(buckets)).drop("shelf")
        neighbours = top.scan(
            rows,
            queries if fits_broadcast(probes) else QuerySet(queries, None),
            on="cluster_id",
        )
        return neighbours.drop("cluster_id", KNOWN_BOUND)

    def compared_share(
        self, probes: MeasuredDataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return each query's probed ``clusters``, ``compared_rows`` and fraction of the index (``compared_share``)."""
        return probes.rows.select(
            *key_columns,
            F.size("cluster_id").cast("bigint").alias("clusters"),
            F.col("cluster_rows").alias("compared_rows"),
            F.try_divide("cluster_rows", F.lit(int(self.clustering.sizes.sum()))).alias(
                "compared_share"
            ),
        )

    def _route(
        self, queries: DataFrame, select_clusters: Callable[..., np.ndarray]
    ) -> MeasuredDataFrame:
        clustering = self.clustering

        def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _ROUTING_BATCH_SIZE):
                vectors = to_matrix(batch["query_vector"])
                scores = closeness(normalize_rows(vectors), clustering.guides)
                probe_mask = select_clusters(batch, scores, clustering) & (
                    clustering.sizes > 0
                )
                offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
                cluster_ids = pa.ListArray.from_arrays(
                    offsets, np.nonzero(probe_mask)[1].astype(np.int32)
                )
                probe_cols = {
                    "cluster_id": cluster_ids,
                    "cluster_rows": probe_mask @ clustering.sizes,
                }
                query_cols = {name: batch[name] for name in batch.column_names} | {
                    "query_vector": to_packed(vectors)
                }
                yield pa.record_batch(query_cols | probe_cols).filter(
                    pa.array(probe_mask.any(axis=1))
                )

        output_types = {
            "query_vector": "binary",
            "cluster_id": "array<int>",
            "cluster_rows": "bigint",
        }
        return materialize_and_measure(
            queries.mapInArrow(route, to_ddl(dict(queries.dtypes) | output_types))
        )


def _cluster_bucket(clustering: Clustering) -> Column:
    return F.expr(
        f"int(cluster_id div {math.ceil(len(clustering.sizes) / _NUM_BUCKETS)})"
    )


def _cluster_sizes(rows: DataFrame, clusters: int) -> np.ndarray:
    sizes = np.zeros(clusters, np.int64)
    counts = (
        rows.filter(F.col("cluster_id") != _NO_CLUSTER)
        .groupBy("cluster_id")
        .count()
        .toArrow()
    )
    sizes[counts["cluster_id"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _save_centres(
    spark: SparkSession, path: str, clustering: Clustering, data_dir: str
) -> None:
    assignment_centres, means, sizes = clustering
    centres = {
        "cluster_id": np.arange(len(sizes), dtype=np.int32),
        "centre": to_vectors(means),
        "guide": to_vectors(assignment_centres),
        "row_count": sizes,
        "folder": [data_dir] * len(sizes),
    }
    save_table(spark.createDataFrame(pa.table(centres)), f"{path}/centres")


def _load_centres(spark: SparkSession, path: str) -> tuple[Clustering, str]:
    centres = load_table(spark, f"{path}/centres").toArrow().sort_by("cluster_id")
    assignment_centres = to_matrix(centres["guide"])
    means = to_matrix(centres["centre"])
    return (
        Clustering(assignment_centres, means, centres["row_count"].to_numpy()),
        centres["folder"][0].as_py(),
    )


def _nearest_clusters(
    _queries: pa.RecordBatch,
    scores: np.ndarray,
    clustering: Clustering,
    clusters: int,
    rows: int,
) -> np.ndarray:
    by_distance = np.argsort(-scores, axis=1)
    sizes = clustering.sizes[by_distance]
    probe_mask = (np.arange(sizes.shape[1]) < clusters) | (
        np.cumsum(sizes, axis=1) - sizes < rows
    )
    return np.take_along_axis(probe_mask, np.argsort(by_distance, axis=1), axis=1)


def _candidate_clusters(
    queries: pa.RecordBatch, scores: np.ndarray, clustering: Clustering
) -> np.ndarray:
    radius = np.sqrt(2 * (queries[KNOWN_BOUND].to_numpy() + 1 / DISTANCE_STEPS))
    nearest = clustering.guides[scores.argmax(axis=1)]
    centre_dists = np.sqrt(
        np.maximum(
            np.square(nearest).sum(axis=1)[:, None]
            - 2 * closeness(nearest, clustering.guides),
            0,
        )
    )
    # The distance to the separating hyperplane is the score difference divided by the distance between the centres.
    return scores.max(axis=1)[:, None] - scores <= radius[:, None] * (
        centre_dists + 1e-6
    )
