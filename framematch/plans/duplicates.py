"""Jobs that detect duplicate frames, shared footage and duplicate videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.hashes import flip_sign, hamming, hash_to_hex
from framematch.operators.clips import clip_votes
from framematch.operators.components import connected_components
from framematch.operators.frames import hash_counts
from framematch.operators.joins import fits_broadcast, join_lookup
from framematch.operators.overlap import (
    find_common_segments,
    find_linked_videos,
    find_similar_videos,
)
from framematch.operators.pictures import (
    HASH,
    SAMPLE_EVERY,
    extract_picture_features,
    sampled_pictures,
)
from framematch.operators.radius import find_near_pairs
from framematch.operators.ranking import top_k_per_key
from framematch.plans.inputs import read_hashed_frames
from framematch.sources.files import read_video_files, small_batches
from framematch.sources.tables import FRAME_KEY, read_table
from framematch.workspace import materialize, materialize_and_measure

# Minimum Jaccard similarity between two videos' hash sets for them to count as duplicates.
DUPLICATE_JACCARD = 0.5

# Minimum number of a clip's frames that must agree on a video and offset for a match.
MIN_VOTES = 2


def recurring_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashes that occur in multiple videos, each with the video where it is most frequent."""
    grouped_frames = read_hashed_frames(spark, data_dir).groupBy("bits", "videoname")
    return (
        grouped_frames.agg(
            F.count("*").alias("frames"), F.min("framenumber").alias("first_frame")
        )
        .groupBy("bits")
        .agg(
            F.sum("frames").alias("frame_count"),
            F.count("*").alias("video_count"),
            F.min(
                F.struct(
                    (-F.col("frames")).alias("order"),
                    "videoname",
                    "frames",
                    "first_frame",
                )
            ).alias("top"),
        )
        .filter("video_count > 1")
        .withColumn("hashvalue", hash_to_hex("bits"))
        .selectExpr(
            "hashvalue",
            "frame_count",
            "video_count",
            "top.videoname AS top_video",
            "top.frames AS top_video_frames",
            "top.first_frame",
        )
    )


def near_duplicate_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of distinct stored hashes within Hamming distance 8, with each hash's frame count."""
    hashes = materialize_and_measure(
        hash_counts(read_table(spark, data_dir, "frame_features"))
    )
    sort_keys = (flip_sign("bits"), flip_sign("other_bits"))
    # Recompute the distance from the hashes at the end instead of carrying it through the joins.
    pairs = find_near_pairs(hashes).select(
        flip_sign(F.least(*sort_keys)).alias("a"),
        flip_sign(F.greatest(*sort_keys)).alias("b"),
    )
    pairs = join_lookup(materialize(pairs), hashes.renamed("a", "frames_a"), ["a"])
    if not fits_broadcast(hashes):
        # A shuffled lookup join first samples its input for hot keys, which would run the join above twice.
        pairs = materialize(pairs)
    pairs = join_lookup(pairs, hashes.renamed("b", "frames_b"), ["b"])
    hex_cols = (hash_to_hex(side).alias(f"hash_{side}") for side in "ab")
    return pairs.select(
        *hex_cols, hamming("a", "b").alias("hamming"), "frames_a", "frames_b"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored hashes into connected components of near-duplicates, each labeled with its smallest hash."""
    hashes = materialize_and_measure(
        hash_counts(read_table(spark, data_dir, "frame_features"))
    )
    roots = connected_components(
        find_near_pairs(hashes).select(flip_sign("bits"), flip_sign("other_bits"))
    )
    nodes = hashes.rows.withColumn("node", flip_sign("bits"))
    group_aggs = (
        F.count("*").alias("group_hashes"),
        F.sum("frame_count").alias("group_frames"),
    )
    members = _with_component_root(nodes, roots)
    return join_lookup(
        members, members.groupBy("root").agg(*group_aggs), ["root"]
    ).select(
        hash_to_hex("bits").alias("hashvalue"),
        hash_to_hex(flip_sign("root")).alias("group_hash"),
        "group_hashes",
        "group_frames",
    )


def duplicate_videos(
    spark: SparkSession, data_dir: str, threshold: float = DUPLICATE_JACCARD
) -> DataFrame:
    """Return the pairs of videos whose hash sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_videos(read_hashed_frames(spark, data_dir), threshold)
    return pairs.withColumn(
        "jaccard", F.expr("shared / (hashes_a + hashes_b - shared)")
    )


def shared_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments that match frame for frame between two videos, with their frame range in each."""
    return find_common_segments(read_hashed_frames(spark, data_dir)).selectExpr(
        "video_a",
        "video_b",
        "start_a",
        "start_a + shift AS start_b",
        "end_a",
        "end_a + shift AS end_b",
        f"(end_a - start_a) div {SAMPLE_EVERY} + 1 AS frame_count",
    )


def video_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group videos that share footage directly or transitively, labeling each group with the name that sorts first."""
    edges = materialize(find_linked_videos(read_hashed_frames(spark, data_dir)))
    videos = read_table(spark, data_dir, "frame_features").selectExpr(
        "videoname AS node", "0L AS links"
    )
    endpoints = edges.selectExpr("explode(array(video_a, video_b))", "1L")
    nodes = videos.union(endpoints).groupBy("node").agg(F.sum("links").alias("links"))
    members = _with_component_root(nodes, connected_components(edges))
    family_sizes = members.groupBy("root").agg(F.count("*").alias("family_size"))
    return join_lookup(members, family_sizes, ["root"]).selectExpr(
        "node AS videoname", "root AS family_name", "family_size", "links"
    )


def locate_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each video file to the indexed video and frame offset with the most votes from its sampled frames."""
    pictures = sampled_pictures(read_video_files(spark, data_dir), spread_pixels=False)
    pictures = pictures.selectExpr(
        "file_path", "framenumber AS picture", "width", "height", "pixels"
    )
    with small_batches(spark):
        samples = materialize(extract_picture_features(pictures, query_bits=HASH))
    candidates = clip_votes(
        read_hashed_frames(spark, data_dir).select(*FRAME_KEY, "bits"), samples
    )
    order_by = [F.desc("votes"), "total_hamming", "videoname", "frame_offset"]
    best_matches = top_k_per_key(
        candidates.filter(F.col("votes") >= MIN_VOTES),
        ["file_path"],
        order_by,
        1,
        "place",
    )
    return best_matches.select(
        "file_path", "videoname", "frame_offset", "votes", "total_hamming", "samples"
    )


def _with_component_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return materialize(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
