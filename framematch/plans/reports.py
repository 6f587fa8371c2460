"""Summary statistics and data quality reports for the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions import is_finite
from framematch.functions.hashes import hamming, hash_bits, is_valid_hash
from framematch.functions.names import video_link
from framematch.functions.vectors import is_usable
from framematch.operators.pictures import SAMPLE_EVERY
from framematch.operators.sequences import collapse_runs
from framematch.plans.inputs import read_hashed_frames
from framematch.sources.tables import FRAME_KEY, QUERY_KEY, SERIES_KEY, read_table

# Lookup key columns for each table.
_LOOKUP_KEYS = {
    "frame_features": ("videoname",),
    "legacy_frames": ("videoname",),
    "prior_matches": QUERY_KEY,
    "prior_distances": SERIES_KEY,
}
_HASH_TABLES = ("frame_features", "legacy_frames", "frame_writes")

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def video_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List indexed videos with their link, length, frame count and distinct hash count."""
    return (
        read_table(spark, data_dir, "frame_features")
        .groupBy("videoname")
        .agg(
            F.min("videolink").alias("videolink"),
            F.count("*").alias("frame_count"),
            F.min("framenumber").alias("first_frame"),
            F.max("framenumber").alias("last_frame"),
            F.max(F.when(is_finite("frametime"), F.col("frametime"))).alias(
                "last_time"
            ),
            F.countDistinct(hash_bits("hashvalue")).alias("distinct_hashes"),
        )
    )


def audit_frame_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searchable, invalid, out-of-order and missing frames per video."""
    frames = read_table(spark, data_dir, "frame_features")
    is_sample = F.expr(f"framenumber > 0 AND framenumber % {SAMPLE_EVERY} = 0")
    expected_count = F.expr(f"greatest(max(framenumber), 0) div {SAMPLE_EVERY}")
    quality_metrics = (
        frames.withColumns(
            {
                "hashed": is_valid_hash("hashvalue"),
                "usable": is_usable("histogramvector"),
            }
        )
        .groupBy("videoname")
        .agg(
            F.count("*").alias("frame_count"),
            F.count_if(F.col("hashed") & F.col("usable")).alias("searchable"),
            F.count_if(~F.col("hashed")).alias("bad_hashes"),
            F.count_if(~F.col("usable")).alias("bad_histograms"),
            F.count_if(~is_finite("frametime")).alias("bad_times"),
            F.count_if(~F.col("videolink").eqNullSafe(video_link("videoname"))).alias(
                "bad_links"
            ),
            (expected_count - F.count_if(is_sample)).alias("missing_frames"),
        )
    )
    # Each non-increasing timestamp starts a new run, so the violation count is the run count minus one.
    frame_times = frames.filter(is_finite("frametime")).select(*FRAME_KEY, "frametime")
    increasing_runs = collapse_runs(
        frame_times, ["videoname"], F.col("frametime"), lambda prev, curr: curr > prev
    )
    order_violations = increasing_runs.groupBy("videoname").agg(
        (F.count("*") - 1).alias("stuck_times")
    )
    audit = quality_metrics.join(order_violations, "videoname", "left").fillna(0)
    return audit.select(*quality_metrics.columns[:-1], "stuck_times", "missing_frames")


def reconcile_frame_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current and legacy frame tables, counting unmatched frames and changed hashes per video."""

    def read_hashes(table: str, side: str) -> DataFrame:
        frames = read_table(spark, data_dir, table)
        return frames.select(
            *FRAME_KEY,
            hash_bits("hashvalue").alias(side),
            F.lit(True).alias(f"in_{side}"),
        )

    joined = read_hashes("frame_features", "current").join(
        read_hashes("legacy_frames", "legacy"), list(FRAME_KEY), "full"
    )
    distance = hamming("current", "legacy")
    in_both = F.col("in_current") & F.col("in_legacy")
    return joined.groupBy("videoname").agg(
        F.count_if(F.col("in_legacy").isNull()).alias("only_current"),
        F.count_if(F.col("in_current").isNull()).alias("only_legacy"),
        F.count_if(in_both).alias("in_both"),
        F.count_if(in_both & distance.isNull()).alias("incomparable"),
        F.count_if(distance > 0).alias("changed"),
        F.max(distance).alias("max_hamming"),
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's row count, distinct lookup key count and maximum rows per key."""

    def compute_counts(table: str, key_columns: tuple[str, ...]) -> DataFrame:
        rows_per_key = (
            read_table(spark, data_dir, table)
            .groupBy(*key_columns)
            .agg(F.count("*").alias("n"))
        )
        return rows_per_key.agg(
            F.lit(table).alias("store_name"),
            F.sum("n").alias("row_count"),
            F.count("*").alias("key_count"),
            F.max("n").alias("largest_key_rows"),
        )

    return reduce(
        DataFrame.union,
        (compute_counts(table, key) for table, key in _LOOKUP_KEYS.items()),
    ).fillna(0)


def approx_distinct_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hash counts per frame table and overall, scanning each table once."""

    def build_sketch(table: str) -> DataFrame:
        totals = read_hashed_frames(spark, data_dir, table).agg(
            F.count("*").alias("hash_rows"),
            F.hll_sketch_agg("bits", _SKETCH_BITS).alias("sketch"),
        )
        return totals.withColumn("store_name", F.explode(F.lit([table, "all"])))

    return (
        reduce(DataFrame.union, map(build_sketch, _HASH_TABLES))
        .groupBy("store_name")
        .agg(
            F.sum("hash_rows").alias("hash_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_hashes"),
        )
    )
