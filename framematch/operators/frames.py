"""Frame table views used by the search operators.

Operators expect a frame's hash in the ``bits`` column and its histogram or embedding in ``vector``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framematch.functions.hashes import is_valid_hash, parse_valid_hash
from framematch.functions.vectors import HISTOGRAM_SIZE, is_usable


def is_searchable() -> Column:
    """Return a predicate that is true for frames with a valid hash and a usable histogram, and never null."""
    return is_valid_hash("hashvalue") & is_usable("histogramvector")


def hashed_frames(frames: DataFrame) -> DataFrame:
    """Return frames with a valid hash, parsed into ``bits``. Histograms are not read."""
    return _with_bits(frames.filter(is_valid_hash("hashvalue"))).drop("histogramvector")


def searchable_frames(frames: DataFrame) -> DataFrame:
    """Return frames with a valid hash (``bits``) and a usable histogram (``vector``)."""
    return _with_bits(frames.filter(is_searchable())).withColumnRenamed(
        "histogramvector", "vector"
    )


def scannable_frames(frames: DataFrame) -> DataFrame:
    """Like `searchable_frames`, but validate histograms by length only.

    This is the input for the scan and matrix operators. They already filter out unusable vectors
    a batch at a time, so validating every element up front would be redundant work.
    """
    candidates = frames.filter(is_valid_hash("hashvalue")).filter(
        f"size(histogramvector) = {HISTOGRAM_SIZE}"
    )
    return _with_bits(candidates).withColumnRenamed("histogramvector", "vector")


def hash_counts(frames: DataFrame) -> DataFrame:
    """Return the ``frame_count`` for each distinct valid hash (``bits``) in a frame table."""
    return hashed_frames(frames).groupBy("bits").agg(F.count("*").alias("frame_count"))


def _with_bits(frames: DataFrame) -> DataFrame:
    return frames.withColumn("bits", parse_valid_hash("hashvalue")).drop("hashvalue")
