"""Validate uploaded files and convert them to query images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.functions.hashes import hash_to_hex
from framematch.functions.names import is_allowed_name, sanitize_filename
from framematch.operators.decoding import Decoder, as_raw_image
from framematch.operators.pictures import (
    HASH,
    HEADER_BYTES,
    HISTOGRAM,
    Feature,
    extract_picture_features,
    with_header,
)
from framematch.operators.requests import build_request_payload

UPLOAD_ORDER = ("uploaded_at", "upload_id")


def decode_uploads(uploads: DataFrame, decoder: Decoder) -> DataFrame:
    """Decode files with an allowed name to raw images where ``decoder`` can read them. Leave others unchanged."""
    raw_image = as_raw_image(
        F.when(is_allowed_name("file_name"), F.col("file_bytes")), decoder
    )
    return uploads.withColumn("file_bytes", F.coalesce(raw_image, "file_bytes"))


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``size_bytes``, the header columns, a sanitized ``imagename`` and a validation ``status``.

    The status is the first of 'no_name', 'bad_extension' and 'unreadable' that applies, or else
    'accepted'.
    """
    has_name = F.coalesce("file_name", F.lit("")) != ""
    status = (
        F.when(~has_name, "no_name")
        .when(~is_allowed_name("file_name"), "bad_extension")
        .when(F.col("pictures") > 0, "accepted")
        .otherwise("unreadable")
    )
    files = with_header(
        uploads.selectExpr("*", "bigint(length(file_bytes)) AS size_bytes")
    )
    return files.withColumns(
        {
            "status": status,
            "imagename": F.when(has_name, sanitize_filename("file_name")),
        }
    )


def get_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Validate uploads and return those that have an allowed name and contain an image."""
    return check_uploads(uploads).filter("status = 'accepted'")


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that fail validation, with their original columns and ``status``."""
    return (
        check_uploads(uploads)
        .filter("status != 'accepted'")
        .select(*uploads.columns, "status")
    )


def extract_upload_features(
    accepted_uploads: DataFrame, *carried: str, **features: Feature
) -> DataFrame:
    """Extract ``features`` from the first image of each accepted upload, passing through the ``carried`` columns."""
    pixels_sql = (
        f"substring(file_bytes, {HEADER_BYTES + 1}, int(picture_bytes)) AS pixels"
    )
    return extract_picture_features(
        accepted_uploads.selectExpr(*carried, "width", "height", pixels_sql), **features
    )


def build_query_images(uploads: DataFrame) -> DataFrame:
    """Compute the query key and features for each accepted upload."""
    features = {"query_bits": HASH, "query_vector": HISTOGRAM}
    upload_features = extract_upload_features(
        get_accepted_uploads(uploads), "imagename", *UPLOAD_ORDER, **features
    )
    return upload_features.withColumn("targetimagehash", hash_to_hex("query_bits"))


def build_upload_requests(query_images: DataFrame) -> DataFrame:
    """Build a request message for each image produced by `build_query_images`."""
    payload = build_request_payload(
        "imagename", "targetimagehash", "uploaded_at", "query_vector"
    )
    envelope_exprs = (
        "upload_id AS message_id",
        "0 AS topic_partition",
        "uploaded_at AS arrived_at",
    )
    return query_images.select(*map(F.expr, envelope_exprs), payload.alias("payload"))
