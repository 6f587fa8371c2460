"""k-means over unit vectors.

Spark ML fits the centres to all rows. Further Lloyd iterations, one scan each, then compute cluster
statistics and run until convergence. A large index has many centres, so these are fitted to a sample instead.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.functions.batches import sum_by, to_matrix, normalize_rows
from framematch.operators.matrices import map_vectors, sum_over_vectors
from framematch.workspace import MeasuredDataFrame, materialize, spread

_SCORES_AT_ONCE = 1 << 20

# Above this many centres, a first pass in single precision is worth its overhead.
_FEW_CENTRES = 32

_SAMPLED_PER_CLUSTER = 64
_MOST_SAMPLED = 1_000_000
_SAMPLE_PASSES = 5


class Clustering(NamedTuple):
    """The centres used to assign rows (``guides``), and the ``means`` and ``sizes`` of the resulting clusters."""

    guides: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def fit_centres(
    rows: DataFrame, clusters: int, size: int, iter_factor: int = 1
) -> np.ndarray:
    """Fit up to ``clusters`` centres (at least one) to ``vector``. ``iter_factor`` scales the iteration counts."""
    if clusters < 2 or rows.isEmpty():
        return np.zeros((1, size))
    points = map_vectors(
        rows.select("vector"),
        lambda unit_vectors: [unit_vectors],
        False,
        features="array<double>",
    )
    points = materialize(points).select(array_to_vector("features").alias("dense"))
    # VectorAssembler uses a sparse vector when that is smaller, which reduces the data read per iteration.
    points = (
        VectorAssembler(inputCols=["dense"], outputCol="features")
        .transform(points)
        .select("features")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=clusters,
        seed=0,
        solver="row",
        initSteps=2 * iter_factor,
        maxIter=5 * iter_factor,
    ).fit(points)
    return np.array(model.clusterCenters())


def fit_centres_to_sample(rows: MeasuredDataFrame, clusters: int) -> np.ndarray:
    """Fit up to ``clusters`` centres to a sample of the packed ``vector`` column. ``rows`` must not be empty.

    The sample has about 64 rows per cluster, capped at a million. Centres are initialized from random
    distinct vectors, since k-means|| initialization takes far longer than the fit when there are many centres.
    """
    fraction = min(
        1.0, min(clusters * _SAMPLED_PER_CLUSTER, _MOST_SAMPLED) / rows.row_count
    )
    sample = materialize(spread(rows.rows.select("vector").sample(fraction, seed=0)))
    seed_vectors = sample.distinct().orderBy(F.xxhash64("vector")).limit(clusters)
    centres = normalize_rows(to_matrix(seed_vectors.toArrow()["vector"]))
    for _ in range(_SAMPLE_PASSES):
        totals = sum_over_vectors(
            sample,
            partial(_cluster_sums, centres=centres),
            (len(centres), centres.shape[1] + 1),
        )
        sums, sizes = totals[:, :-1], totals[:, -1:]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def refine_centres(
    rows: DataFrame, centres: np.ndarray, tolerance: float = 0.02
) -> Clustering:
    """Run Lloyd iterations until the fraction of rows nearer to another cluster's mean is at most ``tolerance``."""
    clustering = None
    while True:
        previous = centres if clustering is None else clustering.guides
        shape = (len(centres), centres.shape[1] + 2)
        totals = sum_over_vectors(
            rows, partial(_cluster_totals, centres=centres, previous=previous), shape
        )
        sums = totals[:, :-2]
        sizes = totals[:, -2]
        reassigned = totals[:, -1]
        if clustering is not None and reassigned.sum() <= tolerance * sizes.sum():
            return clustering
        means = np.where(
            sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres
        )
        clustering = Clustering(centres, means, sizes.astype(np.int64))
        centres = means


def with_cluster(
    rows: DataFrame, centres: np.ndarray, means: np.ndarray | None = None
) -> DataFrame:
    """Add ``cluster_id`` (the nearest centre) and ``centre_distance`` (the squared distance to the cluster mean)."""

    def assign_clusters(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cluster_ids = nearest_centre(points, centres)
        residuals = points - (centres if means is None else means)[cluster_ids]
        return cluster_ids.astype(np.int32), np.einsum("ij,ij->i", residuals, residuals)

    return map_vectors(
        rows, assign_clusters, cluster_id="int", centre_distance="double"
    )


def closeness(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a similarity score for each point and centre. A higher score means a nearer centre."""
    scores = points @ centres.T
    scores -= np.einsum("ij,ij->i", centres, centres) / 2
    return scores


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each unit vector's nearest centre, working in chunks to bound memory use.

    Single precision is enough for most points. Those within its rounding error are rescored in full precision.
    """
    if len(centres) <= _FEW_CENTRES:
        return _nearest_centre_exact(points, centres)
    # Append a bias term so that a single matrix product gives the `closeness` scores.
    left = np.hstack([points, np.ones((len(points), 1))], dtype=np.float32)
    right = np.vstack(
        [centres.T, np.einsum("ij,ij->i", centres, centres) / -2], dtype=np.float32
    )
    chunk_size = max(1, _SCORES_AT_ONCE // len(centres))
    score_buffer = np.empty((chunk_size, len(centres)), np.float32)
    nearest = np.empty(len(points), np.intp)
    margins = np.empty(len(points), np.float32)
    for start in range(0, len(points), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = np.matmul(left[chunk], right, out=score_buffer[: len(points) - start])
        nearest[chunk] = scores.argmax(axis=1)
        best_indices = np.arange(len(scores)), nearest[chunk]
        best_scores, scores[best_indices] = scores[best_indices], -np.inf
        margins[chunk] = best_scores - scores.max(axis=1)
    is_ambiguous = margins <= 4 * len(right) * np.finfo(np.float32).eps
    nearest[is_ambiguous] = _nearest_centre_exact(points[is_ambiguous], centres)
    return nearest


def _nearest_centre_exact(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, 1 + len(points) * len(centres) // _SCORES_AT_ONCE)
    return np.concatenate(
        [closeness(chunk, centres).argmax(axis=1) for chunk in chunks]
    )


def _cluster_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's vector sum and point count."""
    return sum_by(
        nearest_centre(points, centres),
        np.column_stack([points, np.ones(len(points))]),
        len(centres),
    )


def _cluster_totals(
    points: np.ndarray, centres: np.ndarray, previous: np.ndarray
) -> np.ndarray:
    """Return each cluster's vector sum, point count and number of points reassigned since the ``previous`` centres."""
    cluster_ids = nearest_centre(points, centres)
    reassigned = cluster_ids != nearest_centre(points, previous)
    return sum_by(
        cluster_ids,
        np.column_stack([points, np.ones(len(points)), reassigned]),
        len(centres),
    )
