"""Jobs that process user-uploaded images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.hashes import (
    bits_literal,
    digit_distance,
    hamming,
    hash_to_hex,
)
from framematch.functions.pixels import FINE_HUE_BINS
from framematch.functions.vectors import vector_argmax
from framematch.operators.decoding import Decoder
from framematch.operators.joins import join_lookup
from framematch.operators.nearest import nearest
from framematch.operators.pictures import (
    COEFFICIENTS,
    HASH,
    HISTOGRAM,
    PIXEL_COUNTS,
    Feature,
    extract_picture_features,
    histogram_feature,
    sampled_pictures,
)
from framematch.operators.ranking import latest_rows
from framematch.operators.requests import build_request_payload
from framematch.operators.search import SHORTLIST_SIZE, with_similarity_and_reverse_rank
from framematch.operators.top_k import COSINE
from framematch.operators.uploads import (
    UPLOAD_ORDER,
    get_accepted_uploads,
    check_uploads,
    extract_upload_features,
    build_query_images,
    rejected_uploads,
    build_upload_requests,
)
from framematch.plans.inputs import read_uploads
from framematch.sources.channels import (
    publish_requests,
    materialize_with_idempotency_key,
)
from framematch.sources.files import read_video_files
from framematch.sources.store import save_table
from framematch.sources.tables import QUERY_KEY, read_table
from framematch.workspace import materialize, resolve_output_folder, run_concurrently

_PICTURE_KEY = ("file_path", "framenumber")


def build_upload_queries(uploads: DataFrame, output: str) -> DataFrame:
    """Build a query from each accepted upload's features and write the other uploads to ``rejected_uploads``."""
    queries, _ = run_concurrently(
        uploads.sparkSession,
        lambda: materialize(build_query_images(uploads)),
        lambda: save_table(rejected_uploads(uploads), f"{output}/rejected_uploads"),
    )
    return queries


def publish_uncached(queries: DataFrame, cache: DataFrame, channel: str) -> DataFrame:
    """Publish a request for each uncached query from `build_upload_queries` and return those queries."""
    cached_keys = cache.select(*QUERY_KEY).distinct()
    cache_misses, idempotency_key = materialize_with_idempotency_key(
        join_lookup(queries, cached_keys, QUERY_KEY, "left_anti")
    )
    publish_requests(build_upload_requests(cache_misses), channel, idempotency_key)
    return cache_misses


def validate_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Validate each upload's name and content, sanitize its name, and quarantine invalid uploads."""
    uploads = read_uploads(spark, data_dir, decoder)
    save_table(
        rejected_uploads(uploads),
        f"{resolve_output_folder(spark, output)}/rejected_uploads",
    )
    dimension_exprs = (
        f"IF(status = 'accepted', {column}, NULL) AS {column}"
        for column in ("width", "height")
    )
    return check_uploads(uploads).selectExpr(
        "upload_id", "status", "imagename", *dimension_exprs
    )


def upload_gallery(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Return the latest accepted upload per sanitized name, with counts of uploads and distinct contents."""
    latest_upload = F.max(F.struct(*UPLOAD_ORDER, "size_bytes"))
    return (
        _read_accepted_uploads(spark, data_dir, decoder)
        .withColumn("content", F.sha2("file_bytes", 256))
        .groupBy("imagename")
        .agg(
            *(
                latest_upload[name].alias(name)
                for name in ("upload_id", "uploaded_at", "size_bytes")
            ),
            F.count("*").alias("upload_count"),
            F.countDistinct("content").alias("distinct_contents"),
        )
    )


def image_histograms(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Compute the joint HSV histogram of each accepted upload, both as raw counts and L2-normalized."""
    features = {"pixel_counts": PIXEL_COUNTS, "histogramvector": HISTOGRAM}
    histograms = extract_upload_features(
        _read_accepted_uploads(spark, data_dir, decoder), "upload_id", **features
    )
    return histograms.withColumn("dominant_bin", vector_argmax("pixel_counts"))


def image_hashes(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Compute the perceptual hash of each accepted upload and the DCT coefficients it is derived from."""
    hashes = extract_upload_features(
        _read_accepted_uploads(spark, data_dir, decoder),
        "upload_id",
        coefficients=COEFFICIENTS,
        bits=HASH,
    )
    return hashes.select(
        "upload_id", "coefficients", hash_to_hex("bits").alias("hashvalue")
    )


def hex_digit_distances(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Compute the hash distance, in hex digits and bits, from each .jpg upload to the earliest accepted upload."""
    hashes = materialize(
        extract_upload_features(
            _read_accepted_uploads(spark, data_dir, decoder),
            "imagename",
            *UPLOAD_ORDER,
            bits=HASH,
        )
    )
    first_upload = hashes.orderBy(*UPLOAD_ORDER).select("bits").first()
    target_bits = bits_literal(first_upload["bits"] if first_upload else 0)
    return hashes.filter(F.col("imagename").endswith(".jpg")).select(
        "upload_id",
        "imagename",
        hash_to_hex("bits").alias("hashvalue"),
        digit_distance("bits", target_bits).alias("digit_distance"),
        hamming("bits", target_bits).alias("hamming"),
    )


def publish_upload_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Publish a search request for each accepted upload that has no cached result.

    Requests go to ``channel`` (the ``requests`` folder by default) for the streaming search to
    consume. Publishing to a folder is idempotent, so retrying the job does not duplicate requests.
    """
    output = resolve_output_folder(spark, output)
    queries = build_upload_queries(read_uploads(spark, data_dir, decoder), output)
    published = publish_uncached(
        queries,
        read_table(spark, data_dir, "prior_matches"),
        channel or f"{output}/requests",
    )
    return published.select(
        "upload_id",
        *QUERY_KEY,
        F.col("uploaded_at").alias("sent_at"),
        F.col("query_vector").alias("histogramvector"),
        build_request_payload(*QUERY_KEY, "uploaded_at", "query_vector").alias(
            "payload"
        ),
    )


def nearest_raw_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each gallery image's five most similar frames in the raw video files, listing the best match last."""
    images, frames = _extract_gallery_and_frame_features(
        spark, data_dir, histogram=HISTOGRAM
    )
    top_frames = with_similarity_and_reverse_rank(
        _find_nearest_frames(images, frames, "histogram"), ["imagename"]
    )
    return top_frames.select(
        "imagename", "list_position", *_PICTURE_KEY, "cosine_similarity"
    )


def compare_bin_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gallery image's best match under bin layouts 4x8x3 (a) and 8x4x3 (b), and their top-k overlap."""
    feature_dfs = _extract_gallery_and_frame_features(
        spark, data_dir, a=HISTOGRAM, b=histogram_feature(FINE_HUE_BINS)
    )
    images, frames = map(materialize, feature_dfs)
    rankings = [
        _find_nearest_frames(images, frames, layout).selectExpr(
            "imagename",
            *_PICTURE_KEY,
            f"rank AS rank_{layout}",
            f"cosine_distance AS distance_{layout}",
        )
        for layout in "ab"
    ]
    best_match_aggs = (
        F.min_by(column, f"rank_{layout}").alias(f"{name}_{layout}")
        for layout in "ab"
        for name, column in (
            ("file", "file_path"),
            ("frame", "framenumber"),
            ("distance", f"distance_{layout}"),
        )
    )
    overlap_count = (
        F.count(F.col("rank_a") + F.col("rank_b")).cast("int").alias("shared")
    )
    return (
        rankings[0]
        .join(rankings[1], ["imagename", *_PICTURE_KEY], "full")
        .groupBy("imagename")
        .agg(*best_match_aggs, overlap_count)
    )


def _read_accepted_uploads(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    return get_accepted_uploads(read_uploads(spark, data_dir, decoder))


def _extract_gallery_and_frame_features(
    spark: SparkSession, data_dir: str, **features: Feature
) -> tuple[DataFrame, DataFrame]:
    """Extract features for the latest upload per image name and for the sampled frames of all video files."""
    uploads = extract_upload_features(
        _read_accepted_uploads(spark, data_dir), "imagename", *UPLOAD_ORDER, **features
    )
    frames = sampled_pictures(read_video_files(spark, data_dir)).drop(
        "modified_at", "frametime", "problem"
    )
    return latest_rows(uploads, ["imagename"], UPLOAD_ORDER), extract_picture_features(
        frames, **features
    )


def _find_nearest_frames(
    images: DataFrame, frames: DataFrame, feature_column: str
) -> DataFrame:
    queries = images.select("imagename", F.col(feature_column).alias("query_vector"))
    candidates = frames.select(*_PICTURE_KEY, F.col(feature_column).alias("vector"))
    return nearest(
        candidates, queries, ["imagename"], COSINE, SHORTLIST_SIZE, ties=_PICTURE_KEY
    )
