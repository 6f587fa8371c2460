"""Jobs that segment videos into shots and scenes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.hashes import SIMILAR_BITS, hamming, hash_to_hex
from framematch.functions.vectors import (
    HISTOGRAM_SIZE,
    cosine_distance,
    is_usable,
    squared_norm,
)
from framematch.operators.frames import searchable_frames
from framematch.operators.radius import within_radius
from framematch.operators.sequences import collapse_runs, number_runs
from framematch.operators.thinning import downsample_by_hash
from framematch.plans.inputs import read_hash_queries, read_hashed_frames
from framematch.sources.tables import FRAME_KEY, read_table

# Consecutive frames form a shot boundary if their hashes are dissimilar and the cosine distance
# between their histograms exceeds this threshold.
SHOT_COLOUR_CHANGE = 0.1

# Maximum gap, in frame numbers, between consecutive matches in the same scene.
SCENE_GAP = 25

# A frame is dark if the first histogram bin (dark grey) accounts for at least this fraction of the squared norm.
DARK_FRACTION_THRESHOLD = 0.95


def detect_shots(frames: DataFrame) -> DataFrame:
    """Segment searchable frames into shots, using the middle frame of each shot as its keyframe."""

    def is_same_shot(prev: Column, curr: Column) -> Column:
        similar_hash = hamming(prev["bits"], curr["bits"]) <= SIMILAR_BITS
        return similar_hash | (
            cosine_distance(prev["vector"], curr["vector"]) <= SHOT_COLOUR_CHANGE
        )

    frames = frames.select(*FRAME_KEY, "bits", "vector")
    numbered_frames = number_runs(
        frames, ["videoname"], F.struct("bits", "vector"), is_same_shot
    )
    shots = numbered_frames.groupBy("videoname", F.col("run").alias("shot_number")).agg(
        F.min("framenumber").alias("first_frame"),
        F.max("framenumber").alias("last_frame"),
        F.count("*").alias("frame_count"),
        F.expr("(min(position) + max(position)) div 2 AS position"),
    )
    key_frames = shots.join(numbered_frames, ["videoname", "position"]).withColumn(
        "key_hash", hash_to_hex("bits")
    )
    return key_frames.selectExpr(
        "videoname",
        "shot_number",
        "first_frame",
        "last_frame",
        "frame_count",
        "framenumber AS key_frame",
        "key_hash",
    )


def shot_keyframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split videos into shots where both hash and histogram change sharply, and return one keyframe per shot."""
    return detect_shots(
        searchable_frames(read_table(spark, data_dir, "frame_features"))
    )


def matching_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frame intervals that match each query hash, with the best frame in each interval."""
    matches = within_radius(
        read_hashed_frames(spark, data_dir).select(*FRAME_KEY, "bits"),
        read_hash_queries(spark, data_dir),
    )
    group_key = ["targetimagehash", "videoname"]
    scenes = collapse_runs(
        matches,
        group_key,
        F.col("framenumber"),
        lambda prev, curr: curr - prev <= SCENE_GAP,
        best=(F.min, F.struct("hamming", "framenumber")),
    )
    best_frame_exprs = (
        "best.framenumber AS best_frame",
        "best.hamming AS best_hamming",
    )
    return scenes.selectExpr(
        *group_key,
        "first_frame",
        "last_frame",
        "frame_count AS hits",
        *best_frame_exprs,
    )


def dark_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of dark frames, such as black screens and credits, which look similar across videos."""
    dark_bin_squared = F.pow(F.col("histogramvector")[0], 2)
    # Cheap precheck: the full test implies this condition, and most frames fail it.
    may_be_dark = dark_bin_squared >= F.pow(F.array_max("histogramvector"), 2)
    other_bins = F.slice("histogramvector", 2, HISTOGRAM_SIZE)
    frames = (
        read_table(spark, data_dir, "frame_features")
        .filter(is_usable("histogramvector"))
        .withColumn(
            "dark",
            may_be_dark
            & (
                dark_bin_squared
                >= DARK_FRACTION_THRESHOLD * squared_norm("histogramvector")
            ),
        )
        .withColumn("black", F.col("dark") & (squared_norm(other_bins) == 0))
    )
    runs = collapse_runs(
        frames.select(*FRAME_KEY, "dark", "black"),
        ["videoname"],
        F.col("dark"),
        lambda prev, curr: prev == curr,
        dark=(F.max, F.col("dark")),
        black_frames=(F.sum, F.col("black").cast("int")),
    )
    return runs.filter("dark").selectExpr(
        "videoname",
        "first_frame",
        "last_frame",
        "frame_count",
        "black_frames",
        "is_last AS ends_video",
    )


def thin_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each video by dropping frames within Hamming distance 8 of the last retained frame."""
    sampled_frames = downsample_by_hash(read_hashed_frames(spark, data_dir))
    return sampled_frames.select(
        *FRAME_KEY, hash_to_hex("bits").alias("hashvalue"), "covers", "last_covered"
    )
