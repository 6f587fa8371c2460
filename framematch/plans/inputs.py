"""Shared readers for job inputs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framematch.operators.decoding import Decoder
from framematch.operators.frames import hashed_frames, scannable_frames
from framematch.operators.requests import build_hash_queries, build_histogram_queries
from framematch.operators.uploads import decode_uploads
from framematch.sources.tables import read_table


def read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid histogram for each query image, skipping images that have none."""
    return build_histogram_queries(read_table(spark, data_dir, "search_requests"))


def read_hash_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct query hashes from the search requests."""
    return build_hash_queries(read_table(spark, data_dir, "search_requests"))


def read_uploads(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Read uploaded files as raw images, or decode them with ``decoder`` if provided."""
    uploads = read_table(spark, data_dir, "image_uploads")
    return uploads if decoder is None else decode_uploads(uploads, decoder)


def read_frames_for_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored frames for scanning. Downstream operators must filter out invalid histograms."""
    return scannable_frames(read_table(spark, data_dir, "frame_features"))


def read_hashed_frames(
    spark: SparkSession, data_dir: str, table: str = "frame_features"
) -> DataFrame:
    """Read stored frames that have a valid hash."""
    return hashed_frames(read_table(spark, data_dir, table))
