"""Jobs that ingest, list and inspect a folder of video files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.names import VIDEO_SUFFIX, video_id, video_link, video_name
from framematch.functions.vectors import (
    HISTOGRAM_SIZE,
    vector_argmax,
    unit_vector,
    vector_sum,
)
from framematch.operators.decoding import Decoder, archived_raw_decoder
from framematch.operators.extraction import extract_frames
from framematch.operators.joins import join_lookup
from framematch.operators.pictures import (
    HEADER_BYTES,
    PIXEL_COUNTS,
    SAMPLE_EVERY,
    extract_picture_features,
    picture_stretches,
    sampled_pictures,
    with_header,
)
from framematch.operators.stills import write_stills
from framematch.sources.files import read_files, read_video_files
from framematch.sources.store import Store, save_table
from framematch.sources.tables import (
    FRAME_KEY,
    FRAME_LAYOUT,
    HASH_FRAME_LAYOUT,
    read_table,
)
from framematch.workspace import materialize, resolve_output_folder, run_concurrently


def index_videos(
    files: DataFrame,
    store_path: str,
    initial: DataFrame | None = None,
    histograms: bool = True,
    decoder: Decoder | None = None,
) -> tuple[Store, DataFrame]:
    """Upsert every fifth frame of ``files`` into a frame store and return the store and the upserted keys.

    A new store is seeded with ``initial``. If ``histograms`` is false, only hashes are stored. Unreadable
    files do not fail the job; they are recorded in the ``unreadable_files`` table in the store's folder.
    The upsert is atomic and idempotent, so an interrupted run can safely be retried.
    """
    spark = files.sparkSession
    store = Store(spark, store_path, FRAME_LAYOUT if histograms else HASH_FRAME_LAYOUT)
    frames, unreadable_files = extract_frames(files, histograms, decoder)
    run_concurrently(
        spark,
        lambda: store.upsert(frames, initial),
        lambda: save_table(unreadable_files, f"{store.folder.path}/unreadable_files"),
    )
    return store, frames.select(*FRAME_KEY)


def index_video_folder(
    spark: SparkSession,
    folder: str,
    store_path: str,
    name_pattern: str = "*",
    **options: Any,
) -> tuple[Store, DataFrame]:
    """Run `index_videos` with ``options`` on the files under ``folder`` that match ``name_pattern``."""
    return index_videos(read_files(spark, folder, name_pattern), store_path, **options)


def ingest_files(
    files: DataFrame,
    existing_frames: DataFrame,
    output: str,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Index ``files`` into a store seeded with ``existing_frames`` and return the upserted rows.

    The ``replaced`` column indicates whether the row's key was already in ``existing_frames``.
    """
    store, upserted_keys = index_videos(
        files, f"{output}/frame_features", existing_frames, decoder=decoder
    )
    existing_keys = existing_frames.select(*FRAME_KEY, F.lit(True).alias("replaced"))
    return join_lookup(
        store.read(),
        upserted_keys.join(existing_keys, list(FRAME_KEY), "left").fillna(False),
        FRAME_KEY,
    )


def ingest_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the hash and colour histogram of every fifth frame of the video files into the frame store."""
    existing_frames = read_table(spark, data_dir, "frame_features")
    return ingest_files(
        read_video_files(spark, data_dir),
        existing_frames,
        resolve_output_folder(spark, output),
    )


def ingest_compressed_videos(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decoder: Decoder = archived_raw_decoder,
) -> DataFrame:
    """Decode and ingest compressed video files, using the same sampling, features and upsert as for raw files."""
    existing_frames = read_table(spark, data_dir, "frame_features")
    return ingest_files(
        read_video_files(spark, data_dir),
        existing_frames,
        resolve_output_folder(spark, output),
        decoder,
    )


def ingest_video_hashes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the hash of every fifth frame into the hash-only store and return all rows in the store."""
    store_path = f"{resolve_output_folder(spark, output)}/legacy_frames"
    existing_frames = read_table(spark, data_dir, "legacy_frames")
    store, upserted_keys = index_videos(
        read_video_files(spark, data_dir), store_path, existing_frames, histograms=False
    )
    return join_lookup(
        store.read(),
        upserted_keys.withColumn("from_file", F.lit(True)),
        FRAME_KEY,
        "left",
    ).fillna(False)


def video_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the video files with their ID, link, status and frame count, and whether they are indexed."""
    status = (
        F.when(F.col("pictures").isNull(), "unreadable")
        .when(
            (F.col("size_bytes") - HEADER_BYTES) % F.col("picture_bytes") != 0,
            "cut_off",
        )
        .otherwise("ok")
    )
    files = with_header(read_video_files(spark, data_dir, heads_only=True))
    inventory = files.withColumn("videoname", video_name("file_path")).select(
        "file_path",
        "videoname",
        video_id("videoname").alias("video_id"),
        video_link("videoname").alias("videolink"),
        F.col("videoname").contains(VIDEO_SUFFIX).alias("has_mp4"),
        "size_bytes",
        status.alias("status"),
        "width",
        "height",
        "pictures",
        F.expr(f"pictures div {SAMPLE_EVERY} AS sampled"),
    )
    indexed_videos = (
        read_table(spark, data_dir, "frame_features")
        .selectExpr("videoname", "true AS is_indexed")
        .distinct()
    )
    return (
        join_lookup(inventory, indexed_videos, ["videoname"], "left")
        .fillna(False)
        .select(*inventory.columns, "is_indexed")
    )


def export_sampled_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every fifth frame as a PNG file under ``stills``, and list them in ``still_index``."""
    output = resolve_output_folder(spark, output)
    pictures = sampled_pictures(read_video_files(spark, data_dir)).selectExpr(
        "file_path",
        "framenumber",
        "concat('frame', framenumber) AS still_name",
        "width",
        "height",
        "sha2(pixels, 256) AS pixel_sha256",
        "pixels",
    )
    exported_stills = materialize(write_stills(pictures, f"{output}/stills"))
    return (
        save_table(
            exported_stills, f"{output}/still_index", key=("file_path", "framenumber")
        )
        .read()
        .drop("still_path")
    )


def video_colour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one colour histogram per video file over all of its frames. Long files are split across tasks."""
    chunk_features = extract_picture_features(
        picture_stretches(read_video_files(spark, data_dir)), pixel_counts=PIXEL_COUNTS
    )
    file_totals = chunk_features.groupBy("file_path").agg(
        F.sum("pictures").alias("pictures"),
        vector_sum("pixel_counts", HISTOGRAM_SIZE).alias("pixel_counts"),
    )
    return file_totals.withColumns(
        {
            "colour_profile": unit_vector("pixel_counts"),
            "dominant_bin": vector_argmax("pixel_counts"),
        }
    )
