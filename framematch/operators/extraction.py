"""Extract frame store rows from video files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from framematch.functions.hashes import hash_to_hex
from framematch.functions.names import video_link, video_name
from framematch.operators.decoding import Decoder, decoded_pictures
from framematch.operators.pictures import (
    HASH,
    HISTOGRAM,
    extract_picture_features,
    sampled_pictures,
)
from framematch.operators.ranking import latest_rows
from framematch.sources.files import small_batches
from framematch.sources.tables import FRAME_KEY
from framematch.workspace import materialize

# Deduplication order for files with the same video name: keep each frame's row with the highest values.
FILE_ORDER = ("modified_at", "file_path")


class Extraction(NamedTuple):
    """The extracted frames, deduplicated by key, and the files that could not be read."""

    frames: DataFrame
    unreadable: DataFrame


def extract_frames(
    files: DataFrame, histograms: bool = True, decoder: Decoder | None = None
) -> Extraction:
    """Extract frames from the videos in ``files``, which are read as raw video unless ``decoder`` is given."""
    return split_frames_and_errors(extract_video_features(files, histograms, decoder))


def extract_video_features(
    files: DataFrame, histograms: bool = True, decoder: Decoder | None = None
) -> DataFrame:
    """Return features for each sampled picture and an error for each unreadable file. ``files`` may be a stream."""
    pictures = (
        sampled_pictures(files, report_problems=True)
        if decoder is None
        else decoded_pictures(files, decoder)
    )
    features = (
        {"bits": HASH, "histogramvector": HISTOGRAM} if histograms else {"bits": HASH}
    )
    return extract_picture_features(pictures, **features)


def split_frames_and_errors(features: DataFrame) -> Extraction:
    """Split extracted video features into deduplicated frames and error rows.

    The features are far smaller than the videos, so they are materialized to avoid decoding any file twice.
    """
    with small_batches(features.sparkSession):
        features = materialize(features)
    valid_frames = features.filter("problem IS NULL").withColumn(
        "videoname", video_name("file_path")
    )
    frames = latest_rows(valid_frames, FRAME_KEY, FILE_ORDER)
    return Extraction(
        frames.withColumns(
            {"hashvalue": hash_to_hex("bits"), "videolink": video_link("videoname")}
        ),
        features.filter("problem IS NOT NULL").select(
            "file_path", "modified_at", "problem"
        ),
    )
