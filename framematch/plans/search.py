"""Batch jobs that process all stored search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framematch.functions.hashes import hamming
from framematch.functions.vectors import is_usable, vector_digest
from framematch.operators.joins import join_lookup
from framematch.operators.nearest import nearest
from framematch.operators.radius import within_radius
from framematch.operators.ranking import top_k_per_key
from framematch.operators.requests import (
    batch_start,
    build_hash_queries,
    histogram_requests,
    parse_requests,
    replies,
    get_requested_images,
    with_histogram,
)
from framematch.operators.search import (
    MAX_CANDIDATES,
    MATCH_COLUMNS,
    MAX_VIDEOS,
    select_best_frame_per_video,
    compute_distance_series,
    find_nearest_frames,
    search,
)
from framematch.operators.top_k import COSINE, HAMMING, TopK
from framematch.plans.inputs import (
    read_hash_queries,
    read_hashed_frames,
    read_queries,
    read_frames_for_scan,
)
from framematch.sources.channels import publish_text, materialize_with_idempotency_key
from framematch.sources.store import save_table
from framematch.sources.tables import FRAME_KEY, QUERY_KEY, read_table
from framematch.workspace import materialize, resolve_output_folder


def decode_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw messages into typed columns with a status, and quarantine invalid messages."""
    messages = read_table(spark, data_dir, "search_requests")
    parsed = parse_requests(messages)
    invalid = parsed.filter("problem IS NOT NULL").selectExpr(
        *messages.columns, "problem AS status"
    )
    save_table(invalid, f"{resolve_output_folder(spark, output)}/rejected_requests")
    return with_histogram(parsed).selectExpr(
        "message_id",
        "coalesce(problem, IF(query_vector IS NULL, 'hash_only', 'ok')) AS status",
        *QUERY_KEY,
        "sent_time",
        "query_vector AS histogramvector",
    )


def search_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three videos per query image, each with its best frame by histogram cosine distance."""
    matches = search(
        read_frames_for_scan(spark, data_dir), read_queries(spark, data_dir)
    )
    return matches.select(*QUERY_KEY, *MATCH_COLUMNS, "cosine_distance")


def search_hamming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three videos per query image, each with its best frame by Hamming distance."""
    queries = build_hash_queries(
        read_table(spark, data_dir, "search_requests"), QUERY_KEY
    )
    return search(read_hashed_frames(spark, data_dir), queries, HAMMING).select(
        *QUERY_KEY, *MATCH_COLUMNS
    )


def top_frames_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 nearest frames per query image by cosine distance, without deduplicating by video."""
    frames = read_frames_for_scan(spark, data_dir).select(*FRAME_KEY, "bits", "vector")
    nearest_frames = find_nearest_frames(frames, read_queries(spark, data_dir))
    return nearest_frames.select(
        *QUERY_KEY, "frame_rank", *FRAME_KEY, "hamming", "cosine_distance"
    )


def top_frames_hamming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 nearest frames per query hash from the hash-only legacy table."""
    frames = read_hashed_frames(spark, data_dir, "legacy_frames").select(
        *FRAME_KEY, "bits"
    )
    nearest_frames = find_nearest_frames(
        frames, read_hash_queries(spark, data_dir), HAMMING, key=["targetimagehash"]
    )
    return nearest_frames.select(
        "targetimagehash", "frame_rank", *FRAME_KEY, "framehash", "hamming"
    )


def best_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest videos per query image.

    Only the best frame of each video is ranked, so a single video cannot fill the candidate list.
    """
    frames = read_frames_for_scan(spark, data_dir).drop("videolink")
    matches = nearest(
        frames,
        read_queries(spark, data_dir),
        QUERY_KEY,
        COSINE,
        MAX_VIDEOS,
        FRAME_KEY,
        one_per="videoname",
    )
    return matches.withColumn("hamming", hamming("bits", "query_bits")).selectExpr(
        *QUERY_KEY,
        "rank AS video_rank",
        *FRAME_KEY,
        "frametime",
        "hamming",
        "cosine_distance",
    )


def search_both_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefilter frames to within Hamming distance 8 of the query hash, then search by cosine distance."""
    queries = materialize(read_queries(spark, data_dir))
    frames = read_frames_for_scan(spark, data_dir).select(*FRAME_KEY, "bits", "vector")
    candidates = materialize(
        within_radius(frames, queries.select("query_bits").distinct())
    ).filter(is_usable("vector"))
    ranked = TopK(QUERY_KEY, COSINE, MAX_CANDIDATES, FRAME_KEY).scan(
        candidates, queries, on="query_bits"
    )
    candidate_counts = candidates.groupBy("query_bits").agg(
        F.count("*").alias("candidates")
    )
    matches = join_lookup(
        select_best_frame_per_video(ranked, QUERY_KEY, "rank"),
        candidate_counts,
        ["query_bits"],
    )
    return matches.select(
        *QUERY_KEY, "match_rank", *FRAME_KEY, "hamming", "cosine_distance", "candidates"
    )


def search_shared_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with a limit of 30 candidates and 3 videos shared by all requests in each 5-second batch.

    Each distinct histogram is searched once. Within a batch, messages with the same histogram are
    deduplicated to the lowest message ID, but each of their frames counts towards the candidate limit
    once per original message.
    """
    requests = materialize(
        histogram_requests(read_table(spark, data_dir, "search_requests"))
        .withColumns(
            {
                "batch_start": batch_start("arrived_at"),
                "digest": vector_digest("query_vector"),
            }
        )
        .select("batch_start", "message_id", "imagename", "digest.*", "query_vector")
    )
    digest_key = ["high", "low"]
    histograms = requests.select(*digest_key, "query_vector").dropDuplicates(digest_key)
    frames = read_frames_for_scan(spark, data_dir).select(*FRAME_KEY, "vector")
    nearest_frames = nearest(
        frames, histograms, digest_key, COSINE, MAX_CANDIDATES, FRAME_KEY
    )
    deduped_requests = (
        requests.groupBy("batch_start", *digest_key)
        .agg(
            F.min(F.struct("message_id", "imagename")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("batch_start", *digest_key, "first.*", "copies")
    )
    pairs = join_lookup(deduped_requests, nearest_frames, digest_key).filter(
        f"(rank - 1) * copies < {MAX_CANDIDATES}"
    )

    ranked = top_k_per_key(
        pairs,
        ["batch_start"],
        ["cosine_distance", *FRAME_KEY, "message_id"],
        MAX_CANDIDATES,
        "frame_rank",
    )
    preceding_count = F.sum("copies").over(
        Window.partitionBy("batch_start").orderBy("frame_rank")
    ) - F.col("copies")
    candidates = ranked.withColumn("taken_before", preceding_count).filter(
        F.col("taken_before") < MAX_CANDIDATES
    )
    matches = select_best_frame_per_video(candidates, ["batch_start"])
    return matches.select(
        "batch_start",
        "match_rank",
        "message_id",
        "imagename",
        *FRAME_KEY,
        "cosine_distance",
    )


def winner_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Hamming and cosine distances from each query image to every frame of its matched videos."""
    frames = read_frames_for_scan(spark, data_dir).drop("videolink")
    queries = materialize(read_queries(spark, data_dir))
    distances = compute_distance_series(frames, queries, search(frames, queries))
    return distances.select(
        *QUERY_KEY,
        *FRAME_KEY,
        "frametime",
        "framehash",
        "hamming",
        "cosine_distance",
        "is_match",
    )


def reply_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Publish each query image's matches as a JSON array to ``channel`` (default: the ``replies`` directory)."""
    responses, idempotency_key = materialize_with_idempotency_key(
        replies(search_cosine(spark, data_dir))
    )
    publish_text(
        responses.select("reply"),
        channel or f"{resolve_output_folder(spark, output)}/replies",
        idempotency_key,
    )
    return responses.selectExpr(
        *QUERY_KEY,
        "matches.videoname AS videonames",
        "matches.framenumber AS framenumbers",
        "matches.cosinesimilarity AS cosine_distances",
        "reply",
    )


def winning_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search results per video: query, request and top-ranked match counts, and minimum distance."""
    images = get_requested_images(read_table(spark, data_dir, "search_requests"))
    queries = images.filter("query_vector IS NOT NULL").drop(
        "first_arrival", "last_arrival"
    )
    frames = read_frames_for_scan(spark, data_dir).select(*FRAME_KEY, "bits", "vector")
    return (
        search(frames, queries)
        .groupBy("videoname")
        .agg(
            F.count("*").alias("query_count"),
            F.count_if(F.col("match_rank") == 1).alias("first_places"),
            F.sum("request_count").alias("request_count"),
            F.min("cosine_distance").alias("best_distance"),
        )
    )
