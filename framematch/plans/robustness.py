"""Evaluate how well hashes and histograms retrieve a source frame from a degraded copy."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.hashes import hamming
from framematch.functions.vectors import DISTANCE_STEPS, cosine_distance
from framematch.operators.pictures import (
    HASH,
    HISTOGRAM,
    Feature,
    extract_picture_features,
    sampled_pictures,
)
from framematch.operators.scan import (
    Block,
    Columns,
    Reducer,
    cosine_steps,
    hamming_steps,
    scan,
)
from framematch.sources.files import read_video_files
from framematch.workspace import materialize

_METRICS = {"cosine": cosine_steps, "hamming": hamming_steps}
_RECALL_STATS = ("own", "nearer", "least", "best")


def to_half_resolution(images: np.ndarray) -> np.ndarray:
    """Replace each 2x2 pixel block with its mean, rounded down, preserving the image dimensions."""
    height, width = images.shape[1:3]
    # Edge padding makes the dimensions even without changing the means of the border blocks.
    padded = np.pad(
        images, ((0, 0), (0, height % 2), (0, width % 2), (0, 0)), "edge"
    ).astype(np.uint16)
    means = (
        sum(padded[:, row::2, column::2] for row in (0, 1) for column in (0, 1)) // 4
    )
    return np.ascontiguousarray(
        means.repeat(2, axis=1).repeat(2, axis=2)[:, :height, :width], np.uint8
    )


def shrunk_frame_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate histogram and hash recall using a half-resolution copy of each sampled frame as the query.

    For each query and metric, return the source frame's distance and rank, and the nearest frame.
    Queries are only compared with sampled frames from the same file.
    """
    features = {"bits": HASH, "vector": HISTOGRAM}
    query_features = {
        f"query_{name}": _half_resolution_feature(feature)
        for name, feature in features.items()
    }
    pictures = sampled_pictures(read_video_files(spark, data_dir))
    samples = materialize(
        extract_picture_features(pictures, **features, **query_features)
    )
    queries = samples.select(
        "file_path",
        F.col("framenumber").alias("copy"),
        *query_features,
        F.rint(cosine_distance("vector", "query_vector") * DISTANCE_STEPS)
        .cast("long")
        .alias("cosine_own"),
        hamming("bits", "query_bits").alias("hamming_own"),
    )
    stats_schema = ", ".join(
        f"{metric}_{stat} bigint" for metric in _METRICS for stat in _RECALL_STATS
    )
    frames = samples.select("file_path", "framenumber", *features)
    block_stats = scan(
        frames,
        queries,
        _RecallReducer,
        f"file_path string, copy bigint, {stats_schema}",
        on="file_path",
    )

    def build_metric_exprs(metric: str) -> list[str]:
        nearest_expr = f"min(struct({metric}_least, {metric}_best)).{metric}_best"
        return [
            f"1 + sum({metric}_nearer) AS {metric}_rank",
            f"{nearest_expr} AS {metric}_best",
        ]

    agg_exprs = [
        f"first(cosine_own) / {DISTANCE_STEPS} AS cosine_distance",
        *build_metric_exprs("cosine"),
        "int(first(hamming_own)) AS hamming",
        *build_metric_exprs("hamming"),
    ]
    return block_stats.groupBy("file_path", F.col("copy").alias("framenumber")).agg(
        *map(F.expr, agg_exprs)
    )


def _half_resolution_feature(feature: Feature) -> Feature:
    return feature._replace(
        compute=lambda images: feature.compute(to_half_resolution(images))
    )


class _RecallReducer(Reducer):
    """For each block and query, find the nearest frame and count the frames closer than the source frame."""

    def add(self, rows: Block) -> Iterable[Columns]:
        frame_numbers = rows.values("framenumber")
        sort_idx = np.argsort(frame_numbers)
        stats = self.queries.columns_at(np.arange(self.queries.size))
        for metric, distance_fn in _METRICS.items():
            distances = distance_fn(self.queries, rows)[:, sort_idx]
            stats[f"{metric}_nearer"] = (
                distances < self.queries.values(f"{metric}_own")[:, None]
            ).sum(axis=1)
            stats[f"{metric}_least"] = distances.min(axis=1)
            stats[f"{metric}_best"] = frame_numbers[sort_idx[distances.argmin(axis=1)]]
        yield stats
