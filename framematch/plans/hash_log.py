"""Jobs on the text log of an extraction run: ``videoName: NAME, hashValue: HASH, frameNumber: N``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.hashes import (
    flip_sign,
    hash_to_binary,
    hash_bits,
    hash_number,
    hash_to_hex,
)
from framematch.sources.files import read_hash_log
from framematch.sources.store import save_table
from framematch.workspace import materialize_with_aggregates, resolve_output_folder

HISTOGRAM_BINS = 50

logger = logging.getLogger(__name__)


def with_logged_hash(lines: DataFrame) -> DataFrame:
    """Add ``bits``, parsed from each line's second comma-separated field, or null if it is not a valid hash."""
    return lines.withColumn(
        "bits", hash_bits(F.expr("split_part(split_part(log_line, ',', 2), ': ', 2)"))
    )


def compute_hash_histogram(
    lines: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> tuple[DataFrame, int]:
    """Return an equal-width histogram over the range of logged hashes, and the count of lines without a valid hash."""
    hashes, stats = materialize_with_aggregates(
        with_logged_hash(lines).select("bits"),
        low=hash_number(flip_sign(F.min(flip_sign("bits")))),
        high=hash_number(flip_sign(F.max(flip_sign("bits")))),
        skipped=F.count_if(F.col("bits").isNull()),
    )
    min_hash = int(stats["low"] or 0)
    max_hash = int(stats["high"] or 0)
    # Use decimals because a double cannot represent all 64 bits exactly.
    bin_expr = f"int(IF(number = {max_hash}BD, {num_bins - 1}, ({num_bins} * (number - {min_hash}BD)) div {max(max_hash - min_hash, 1)}BD))"
    binned = (
        hashes.dropna()
        .select(hash_number("bits").alias("number"))
        .selectExpr(f"{bin_expr} AS bin", "1L AS lines")
    )
    all_bins = lines.sparkSession.range(
        0 if stats["low"] is None else num_bins, numPartitions=1
    )
    counts = (
        binned.union(all_bins.selectExpr("int(id)", "0L"))
        .groupBy("bin")
        .agg(F.sum("lines").alias("line_count"))
    )
    lower_edge = float(min_hash) + F.col("bin") * ((max_hash - min_hash) / num_bins)
    return (
        counts.select("bin", lower_edge.alias("lower_edge"), "line_count"),
        stats["skipped"],
    )


def hash_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the logged hashes with 50 equal-width bins, and log the number of skipped lines."""
    histogram, skipped_count = compute_hash_histogram(read_hash_log(spark, data_dir))
    logger.log(
        logging.WARNING if skipped_count else logging.INFO,
        "skipped %d log lines without a hash",
        skipped_count,
    )
    return histogram


def parse_hash_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each logged hash in hex, decimal, binary and log1p form; quarantine lines without a valid hash."""
    lines = with_logged_hash(read_hash_log(spark, data_dir))
    save_table(
        lines.filter("bits IS NULL").drop("bits"),
        f"{resolve_output_folder(spark, output)}/rejected_log_lines",
    )
    return lines.filter("bits IS NOT NULL").select(
        "line_id",
        hash_to_hex("bits").alias("hashvalue"),
        hash_number("bits").alias("hash_number"),
        hash_to_binary("bits").alias("hash_bits"),
        F.log1p(hash_number("bits")).alias("hash_ln"),
    )
