"""Jobs that evaluate the cosine and Hamming distances against each other and against manual labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.hashes import HASH_BITS, hamming
from framematch.operators.joins import join_lookup
from framematch.operators.search import MAX_CANDIDATES, MAX_VIDEOS
from framematch.operators.summaries import (
    summarize_cosine_by_hamming,
    compute_distance_quantiles,
)
from framematch.operators.top_k import COSINE, HAMMING, Metric, top_k_per_metric
from framematch.plans.inputs import (
    read_hashed_frames,
    read_queries,
    read_frames_for_scan,
)
from framematch.sources.tables import FRAME_KEY, QUERY_KEY, read_table
from framematch.workspace import materialize_and_measure

PERCENTILES = (1, 10, 50, 90)


def with_pair_features(
    labels: DataFrame, frames: DataFrame, *features: str
) -> DataFrame:
    """Add each feature to the labelled pairs as ``<name>_a`` and ``<name>_b``, dropping pairs with a missing frame.

    The frames are first filtered to the labelled keys, so the frame store is scanned only once.
    """
    labelled_keys = labels.selectExpr(
        "stack(2, video_a, frame_a, video_b, frame_b) AS (videoname, framenumber)"
    ).distinct()
    labelled_frames = materialize_and_measure(
        join_lookup(
            frames.select(*FRAME_KEY, *features), labelled_keys, FRAME_KEY, "left_semi"
        )
    )
    for side in "ab":
        columns = [f"{name}_{side}" for name in ("video", "frame", *features)]
        labels = join_lookup(labels, labelled_frames.renamed(*columns), columns[:2])
    return labels


def distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frame counts and cosine distance statistics per query image and Hamming distance."""
    return summarize_cosine_by_hamming(
        read_frames_for_scan(spark, data_dir), read_queries(spark, data_dir), QUERY_KEY
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each query image's cosine distance to all frames, as a baseline for its best match."""
    return compute_distance_quantiles(
        read_frames_for_scan(spark, data_dir),
        read_queries(spark, data_dir),
        QUERY_KEY,
        PERCENTILES,
    )


def metric_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frames and videos that appear in both the histogram and hash rankings, per query image."""
    frames = read_frames_for_scan(spark, data_dir).select(*FRAME_KEY, "bits", "vector")
    candidates = top_k_per_metric(
        frames,
        read_queries(spark, data_dir),
        QUERY_KEY,
        [COSINE, HAMMING],
        MAX_CANDIDATES,
        FRAME_KEY,
    )

    def collect_ranking(metric: Metric) -> Column:
        entry = F.when(
            F.col("metric") == metric.column,
            F.struct("rank", F.struct(*FRAME_KEY).alias("frame")),
        )
        ranked_frames = F.sort_array(F.collect_list(entry))["frame"]
        top_videos = F.slice(
            F.array_distinct(ranked_frames["videoname"]), 1, MAX_VIDEOS
        )
        return F.struct(ranked_frames.alias("frames"), top_videos.alias("videos"))

    rankings = candidates.groupBy(*QUERY_KEY).agg(
        collect_ranking(COSINE).alias("colour"), collect_ranking(HAMMING).alias("hash")
    )
    return rankings.selectExpr(
        *QUERY_KEY,
        "size(array_intersect(colour.frames, hash.frames)) AS shared_frames",
        "size(colour.videos) AS cosine_videos",
        "size(hash.videos) AS hamming_videos",
        "size(array_intersect(colour.videos, hash.videos)) AS shared_videos",
        "colour.videos[0] = hash.videos[0] AS same_first_video",
    )


def hamming_cutoff_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against manual similarity labels at each Hamming distance cutoff."""
    labels = read_table(spark, data_dir, "pair_labels").filter(
        "looks_alike IS NOT NULL"
    )
    pairs = with_pair_features(labels, read_hashed_frames(spark, data_dir), "bits")
    counts = pairs.groupBy(
        hamming("bits_a", "bits_b").alias("hamming"), "looks_alike"
    ).agg(F.count("*").alias("pairs"))
    # Add a zero-count row so that every cutoff appears even when there are no labelled pairs.
    counts = counts.union(spark.range(1, numPartitions=1).selectExpr("0", "true", "0L"))
    outcome_conditions = {
        "true_pos": "hamming <= cutoff AND looks_alike",
        "false_pos": "hamming <= cutoff AND NOT looks_alike",
        "false_neg": "hamming > cutoff AND looks_alike",
        "true_neg": "hamming > cutoff AND NOT looks_alike",
    }
    return (
        counts.withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(HASH_BITS))))
        .groupBy("cutoff")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, pairs, 0)) AS {name}")
                for name, condition in outcome_conditions.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS precision_rate",
            "try_divide(true_pos, true_pos + false_neg) AS recall_rate",
        )
    )
