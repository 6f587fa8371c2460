"""Summary statistics of the distances from each query to all stored frames, computed in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framematch.functions.batches import to_vectors
from framematch.functions.hashes import (
    BAND_SHIFTS,
    BAND_WIDTHS,
    HASH_BITS,
    PIVOT_HASH,
    SIMILAR_BITS,
)
from framematch.functions.vectors import DISTANCE_STEPS
from framematch.operators.scan import (
    Block,
    Columns,
    Reducer,
    passthrough_schema,
    cosine_steps,
    hamming_steps,
    scan,
)
from framematch.workspace import materialize

_HAMMING_VALUES = HASH_BITS + 1
_PRUNING_RULE_NAMES = ("all_frames", "by_ones", "by_pivot", "by_bands", "within_radius")

# A quantile summary samples this many evenly spaced points from the sorted distances. Two levels of
# summaries keep the rank error below 0.2% of the row count.
_QUANTILE_POINTS = 1024
_SUMMARIES_PER_MERGE = 64


def summarize_cosine_by_hamming(
    frames: DataFrame, queries: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``frame_count`` and the min, mean and max cosine distance per query and ``hamming`` distance."""
    schema = f"{passthrough_schema(queries)}, hamming int, frames bigint, low bigint, total double, high bigint"
    return (
        scan(
            frames, queries, _CosineByHammingReducer, schema, columns=["bits", "vector"]
        )
        .groupBy(*key, "hamming")
        .agg(
            F.sum("frames").alias("frame_count"),
            (F.min("low") / DISTANCE_STEPS).alias("min_cosine"),
            (F.sum("total") / F.sum("frames") / DISTANCE_STEPS).alias("mean_cosine"),
            (F.max("high") / DISTANCE_STEPS).alias("max_cosine"),
        )
    )


def compute_distance_quantiles(
    frames: DataFrame,
    queries: DataFrame,
    key: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the approximate ``cosine_distance`` quantile per query and ``pct``.

    The rank error is at most 0.2%; ``frame_count`` is exact.
    """
    schema = f"{passthrough_schema(queries)}, steps array<int>, frames array<bigint>"
    summaries = scan(
        frames, queries, _QuantileSummaryReducer, schema, columns=["vector"]
    )
    # Distances are integer millionths, so a query has at most two million rows after this aggregation.
    counts = (
        summaries.selectExpr(*key, "inline(arrays_zip(steps, frames))")
        .groupBy(*key, "steps")
        .sum("frames")
    )
    window = Window.partitionBy(*key)
    ranks = {
        "reached": F.sum("sum(frames)").over(window.orderBy("steps")),
        "total": F.sum("sum(frames)").over(window),
    }
    quantiles = ", ".join(
        f"{pct}, min(IF(100 * reached >= {pct} * total, steps, NULL))"
        for pct in percentiles
    )
    return (
        counts.withColumns(ranks)
        .groupBy(*key)
        .agg(
            F.max("total").alias("frame_count"),
            F.expr(f"map({quantiles}) AS quantiles"),
        )
        .select(*key, "frame_count", F.explode("quantiles").alias("pct", "steps"))
        .select(
            *key,
            "pct",
            "frame_count",
            (F.col("steps") / DISTANCE_STEPS).alias("cosine_distance"),
        )
    )


def count_pruning_candidates(
    hashes: DataFrame,
    queries: DataFrame,
    key: Sequence[str],
    radius: int = SIMILAR_BITS,
) -> DataFrame:
    """Count the frames that pass each exact pruning rule, per query.

    ``hashes`` must be distinct and have a ``frame_count`` column.
    """
    queries = materialize(queries)
    schema = ", ".join(
        [
            passthrough_schema(queries),
            *(f"{rule} bigint" for rule in _PRUNING_RULE_NAMES),
        ]
    )
    counts = scan(
        hashes, queries, partial(_PruningCountsReducer, radius=radius), schema
    )
    all_query_counts = counts.unionByName(queries, allowMissingColumns=True)
    return (
        all_query_counts.groupBy(*key)
        .agg(*(F.sum(rule).alias(rule) for rule in _PRUNING_RULE_NAMES))
        .fillna(0)
    )


def find_min_radius(
    frames: DataFrame, queries: DataFrame, key: Sequence[str], k: int
) -> DataFrame:
    """Return each query's smallest Hamming ``radius`` containing at least ``k`` frames, or 64 if there are fewer.

    ``frame_count``, ``video_count`` and ``min_hamming`` describe all frames within that radius.
    """
    queries = materialize(queries)
    schema = (
        f"{passthrough_schema(queries)}, hamming int, videoname string, frames bigint"
    )
    candidates = materialize(
        scan(
            frames,
            queries,
            partial(_MinRadiusReducer, k=k),
            schema,
            columns=["bits", "videoname"],
        )
    )
    # Count each video only at its minimum distance, so both frame and video counts are additive across distances.
    videos = candidates.groupBy(*key, "videoname").agg(
        F.min("hamming").alias("hamming"), F.lit(1).alias("videos")
    )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("hamming")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.unionByName(videos, allowMissingColumns=True)
        .unionByName(queries, allowMissingColumns=True)
        .groupBy(*key, "hamming")
        .agg(F.sum("frames").alias("frames"), F.count("videos").alias("videos"))
        .withColumn(
            "nearer", F.coalesce(F.sum("frames").over(preceding_window), F.lit(0))
        )
        .filter(F.col("nearer") < k)
        .groupBy(*key)
        .agg(
            F.when(F.sum("frames") >= k, F.max("hamming"))
            .otherwise(HASH_BITS)
            .alias("radius"),
            F.coalesce(F.sum("frames"), F.lit(0)).alias("frame_count"),
            F.sum("videos").alias("video_count"),
            F.min("hamming").alias("min_hamming"),
        )
    )


class _CosineByHammingReducer(Reducer):
    """Keeps running aggregates in one bin per query and Hamming distance."""

    def __init__(self, queries: Block):
        super().__init__(queries)
        self.cells = queries.size * _HAMMING_VALUES
        self.totals = {
            "frames": np.zeros(self.cells, np.int64),
            "total": np.zeros(self.cells),
            "low": np.full(self.cells, np.iinfo(np.int32).max, np.int32),
            "high": np.zeros(self.cells, np.int32),
        }

    def add(self, rows: Block) -> Iterable[Columns]:
        bin_indices = (
            hamming_steps(self.queries, rows)
            + np.arange(0, self.cells, _HAMMING_VALUES)[:, None]
        ).ravel()
        distances = cosine_steps(self.queries, rows).ravel()
        self.totals["frames"] += np.bincount(bin_indices, minlength=self.cells)
        self.totals["total"] += np.bincount(bin_indices, distances, self.cells)
        np.minimum.at(self.totals["low"], bin_indices, distances)
        np.maximum.at(self.totals["high"], bin_indices, distances)
        return ()

    def finish(self) -> Iterable[Columns]:
        nonempty_bins = np.flatnonzero(self.totals["frames"])
        query_indices, distances = np.divmod(nonempty_bins, _HAMMING_VALUES)
        totals = {name: values[nonempty_bins] for name, values in self.totals.items()}
        yield self.queries.columns_at(query_indices) | {"hamming": distances} | totals


class _QuantileSummaryReducer(Reducer):
    """Emits distances sampled at evenly spaced ranks, each weighted by the number of frames it represents."""

    def __init__(self, queries: Block):
        super().__init__(queries)
        self.steps: list[np.ndarray] = []
        self.frames: list[np.ndarray] = []

    def add(self, rows: Block) -> Iterable[Columns]:
        ranks = _quantile_ranks(rows.size)
        self.steps.append(
            np.sort(cosine_steps(self.queries, rows), axis=1)[:, ranks - 1]
        )
        self.frames.append(np.diff(ranks, prepend=0))
        return self.finish() if len(self.steps) == _SUMMARIES_PER_MERGE else ()

    def finish(self) -> Iterable[Columns]:
        if not self.steps:
            return ()
        distances = np.hstack(self.steps)
        weights = np.concatenate(self.frames)
        self.steps, self.frames = [], []
        ranks = _quantile_ranks(weights.sum())
        sample_indices = [
            order[np.searchsorted(np.cumsum(weights[order]), ranks)]
            for order in np.argsort(distances, axis=1)
        ]
        summary = {
            "steps": to_vectors(
                np.take_along_axis(distances, np.array(sample_indices), axis=1)
            ),
            "frames": to_vectors(
                np.tile(np.diff(ranks, prepend=0), (self.queries.size, 1))
            ),
        }
        return [self.queries.columns_at(np.arange(self.queries.size)) | summary]


def _quantile_ranks(count: int) -> np.ndarray:
    return np.unique(
        np.ceil(np.linspace(0, count, _QUANTILE_POINTS + 1)[1:]).astype(np.int64)
    )


class _PruningCountsReducer(Reducer):
    """Sums the frame counts of the hashes that pass each pruning rule, per query."""

    def __init__(self, queries: Block, radius: int):
        super().__init__(queries)
        self.radius = radius
        self.counts = {
            rule: np.zeros(queries.size, np.int64) for rule in _PRUNING_RULE_NAMES
        }

    def add(self, rows: Block) -> Iterable[Columns]:
        rule_masks = {
            "by_ones": self._as_far_from(0, rows),
            "by_pivot": self._as_far_from(PIVOT_HASH, rows),
            "by_bands": self._sharing_a_band(rows),
            "within_radius": hamming_steps(self.queries, rows) <= self.radius,
        }
        frame_counts = rows.values("frame_count")
        self.counts["all_frames"] += frame_counts.sum()
        for rule, mask in rule_masks.items():
            self.counts[rule] += np.einsum("ij,j->i", mask, frame_counts)
        return ()

    def finish(self) -> Iterable[Columns]:
        yield self.queries.columns_at(np.arange(self.queries.size)) | self.counts

    def _as_far_from(self, pivot: int, rows: Block) -> np.ndarray:
        query_distances, row_distances = (
            np.bitwise_count(side.bits ^ np.uint64(pivot))
            for side in (self.queries, rows)
        )
        return (
            np.abs(
                query_distances.astype(np.int8)[:, None] - row_distances.astype(np.int8)
            )
            <= self.radius
        )

    def _sharing_a_band(self, rows: Block) -> np.ndarray:
        shares_band = np.zeros((self.queries.size, rows.size), bool)
        for width, shift in zip(BAND_WIDTHS, BAND_SHIFTS):
            query_bands, row_bands = (
                ((side.bits >> shift) % (1 << width)).astype(np.uint8)
                for side in (self.queries, rows)
            )
            shares_band |= query_bands[:, None] == row_bands
        return shares_band


class _MinRadiusReducer(Reducer):
    """Counts frames per video within the smallest radius that contains ``k`` of the frames seen so far."""

    def __init__(self, queries: Block, k: int):
        super().__init__(queries)
        self.k = k
        self.least = np.full((queries.size, k), HASH_BITS, np.int16)

    def add(self, rows: Block) -> Iterable[Columns]:
        distances = hamming_steps(self.queries, rows)
        self.least = np.partition(
            np.hstack([self.least, distances]), self.k - 1, axis=1
        )[:, : self.k]
        query_indices, row_indices = np.nonzero(distances <= self.least[:, -1:])
        candidates = pa.table(
            {
                "query": query_indices,
                "hamming": distances[query_indices, row_indices],
                "videoname": rows.table["videoname"].take(row_indices),
            }
        )
        counts = candidates.group_by(
            candidates.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        totals = {
            "hamming": counts["hamming"],
            "videoname": counts["videoname"],
            "frames": counts["count_all"],
        }
        yield self.queries.columns_at(counts["query"].to_numpy()) | totals
