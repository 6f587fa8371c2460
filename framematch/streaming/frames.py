"""Streaming jobs that keep a frame store up to date and alert on matching frame writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from framematch.limits import BATCH_BYTES
from framematch.operators.decoding import Decoder
from framematch.operators.extraction import (
    FILE_ORDER,
    extract_video_features,
    split_frames_and_errors,
)
from framematch.operators.frames import hashed_frames
from framematch.operators.radius import within_radius
from framematch.operators.requests import build_hash_queries
from framematch.operators.writes import (
    WRITTEN_FRAME_LAYOUT,
    has_frame_key,
    latest_writes,
)
from framematch.sources.channels import stream_rows
from framematch.sources.files import list_files, load_files, stream_packed_files
from framematch.sources.journal import Journal
from framematch.sources.store import TableLayout, Store
from framematch.sources.tables import (
    FRAME_KEY,
    FRAME_SCHEMA,
    SCHEMAS,
    is_parquet,
    read_table,
    get_table_location,
)
from framematch.streaming.batches import start_foreach_batch
from framematch.workspace import (
    materialize_with_aggregates,
    materialize_and_measure,
    resolve_output_folder,
    run_concurrently,
)

# Versioned by source file, so a late-arriving file cannot overwrite frames from a newer one.
WATCHED_FRAME_LAYOUT = TableLayout(
    f"{FRAME_SCHEMA}, file_path string, modified_at timestamp",
    key=FRAME_KEY,
    version=FILE_ORDER,
)
UNREADABLE_SCHEMA = "file_path string, modified_at timestamp, problem string"
ALERT_SCHEMA = "write_id bigint, targetimagehash string, videoname string, framenumber bigint, written_at timestamp, hamming int"
_ALERTED_LAYOUT = TableLayout("write_id bigint", key=("write_id",))
_PROCESSED_FILE_LAYOUT = TableLayout(
    "file_path string, modified_at timestamp, size_bytes bigint", key=("file_path",)
)


def start_video_ingest(
    spark: SparkSession,
    videos_path: str,
    store_path: str,
    errors_path: str,
    checkpoint_dir: str,
    drain: bool = False,
    decoder: Decoder | None = None,
) -> StreamingQuery:
    """Start indexing files from ``videos_path`` into ``store_path``, logging unreadable ones to ``errors_path``.

    A directory source is listed on every micro-batch and anti-joined against the processed files
    tracked under ``checkpoint_dir``. Files are therefore indexed regardless of name or age, and
    reindexed when they change.
    """

    def write_features(features: DataFrame) -> None:
        frames, errors = split_frames_and_errors(features)
        run_concurrently(
            spark,
            lambda: Store(spark, store_path, WATCHED_FRAME_LAYOUT).upsert(frames),
            lambda: Journal(spark, errors_path, UNREADABLE_SCHEMA).append_new(
                errors, "file_path", "problem"
            ),
        )

    def ingest_new_files(_tick: DataFrame, _batch_label: str) -> None:
        processed_store = Store(spark, f"{checkpoint_dir}/done", _PROCESSED_FILE_LAYOUT)
        listing = list_files(spark, videos_path)
        unprocessed = listing.join(processed_store.read(), listing.columns, "left_anti")
        new_files, aggregates = materialize_with_aggregates(
            unprocessed, size=F.sum("size_bytes")
        )
        num_chunks = (aggregates["size"] or 0) // BATCH_BYTES.get(spark) + 1
        new_files = new_files.withColumn(
            "part", F.pmod(F.xxhash64("file_path"), F.lit(num_chunks))
        )
        for (chunk_id,) in new_files.select("part").distinct().collect():
            files = new_files.filter(F.col("part") == chunk_id).drop("part")
            write_features(extract_video_features(load_files(files), decoder=decoder))
            processed_store.upsert(files)

    if is_parquet(videos_path):
        features = extract_video_features(
            stream_packed_files(spark, videos_path), decoder=decoder
        )
        return start_foreach_batch(
            features, lambda batch, _: write_features(batch), checkpoint_dir, drain
        )
    ticks = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    return start_foreach_batch(ticks, ingest_new_files, checkpoint_dir, drain)


def stream_ingest_videos(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Index video files as they arrive and return the final contents of the frame store."""
    job_dir = f"{resolve_output_folder(spark, output)}/video_ingest"
    videos_path = get_table_location(spark, data_dir, "video_files")
    sink_paths = f"{job_dir}/frames", f"{job_dir}/unreadable_files"
    start_video_ingest(
        spark, videos_path, *sink_paths, f"{job_dir}/checkpoint", drain
    ).awaitTermination()
    return (
        Store(spark, f"{job_dir}/frames", WATCHED_FRAME_LAYOUT)
        .read()
        .drop("modified_at")
    )


def start_frame_upserts(
    writes: DataFrame,
    store_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    drain: bool = False,
) -> StreamingQuery:
    """Start upserting frame writes into ``store_path``, routing those with a missing key to ``quarantine_path``.

    The store keeps the latest write for each frame, so the query is stateless, needs no watermark
    and accepts arbitrarily late data.
    """

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        spark = batch.sparkSession
        run_concurrently(
            spark,
            lambda: Store(spark, store_path, WRITTEN_FRAME_LAYOUT).upsert(
                latest_writes(batch)
            ),
            lambda: Journal(spark, quarantine_path, SCHEMAS["frame_writes"]).append(
                batch.filter(~has_frame_key()), batch_label
            ),
        )

    return start_foreach_batch(writes, process_batch, checkpoint_dir, drain)


def stream_frame_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Build a frame store from possibly late, duplicate or out-of-order writes and return its contents."""
    job_dir = f"{resolve_output_folder(spark, output)}/frame_upserts"
    sink_paths = f"{job_dir}/frames", f"{job_dir}/rejected_writes"
    start_frame_upserts(
        _read_writes_stream(spark, data_dir),
        *sink_paths,
        f"{job_dir}/checkpoint",
        drain,
    ).awaitTermination()
    return Store(spark, f"{job_dir}/frames", WRITTEN_FRAME_LAYOUT).read()


def start_alerts(
    writes: DataFrame,
    queries: DataFrame,
    alerts_path: str,
    checkpoint_dir: str,
    drain: bool = False,
) -> StreamingQuery:
    """Start appending alerts to ``alerts_path`` for writes whose hash is within Hamming distance 8 of a query.

    The IDs of writes that have already triggered an alert are stored, sorted, under ``checkpoint_dir``.
    Each batch reads only its own ID range, and duplicates are detected however late they arrive.
    """
    standing_queries = materialize_and_measure(queries)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        frames = hashed_frames(batch.filter(has_frame_key())).select(
            "write_id", *FRAME_KEY, "written_at", "bits"
        )
        matches = within_radius(frames, standing_queries).select(
            *StructType.fromDDL(ALERT_SCHEMA).names
        )
        matches, bounds = materialize_with_aggregates(
            matches.distinct(), low=F.min("write_id"), high=F.max("write_id")
        )
        if bounds["low"] is None:
            return
        alerted_store = Store(
            batch.sparkSession, f"{checkpoint_dir}/alerted", _ALERTED_LAYOUT
        )
        alerted_ids = alerted_store.read().filter(
            F.col("write_id").between(bounds["low"], bounds["high"])
        )
        Journal(batch.sparkSession, alerts_path, ALERT_SCHEMA).append(
            matches.join(alerted_ids, "write_id", "left_anti"), batch_label
        )
        alerted_store.upsert(matches.select("write_id").distinct())

    return start_foreach_batch(
        writes.drop("histogramvector"), process_batch, checkpoint_dir, drain
    )


def stream_standing_queries(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Alert once for each frame write that matches a requested image, and return all alerts."""
    job_dir = f"{resolve_output_folder(spark, output)}/standing_queries"
    queries = build_hash_queries(read_table(spark, data_dir, "search_requests"))
    writes = _read_writes_stream(spark, data_dir)
    start_alerts(
        writes, queries, f"{job_dir}/alerts", f"{job_dir}/checkpoint", drain
    ).awaitTermination()
    return Journal(spark, f"{job_dir}/alerts", ALERT_SCHEMA).read()


def _read_writes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_rows(
        spark,
        get_table_location(spark, data_dir, "frame_writes"),
        SCHEMAS["frame_writes"],
    )
