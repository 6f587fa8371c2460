"""Schemas and readers for the tables in a data directory.

A table ``name`` is either plain Parquet at ``name.parquet`` or a subdirectory ``name`` containing a
store (or raw files, for videos and logs). The subdirectory takes precedence, so output that a job
writes to the data directory becomes the next job's input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.sources.folders import Folder
from framematch.sources.store import TableLayout, Store

HASH_FRAME_SCHEMA = "videoname string, framenumber bigint, frametime float, hashvalue string, videolink string"
FRAME_SCHEMA = f"{HASH_FRAME_SCHEMA}, histogramvector array<float>"

SCHEMAS = {
    "video_files": "file_path string, modified_at timestamp, file_bytes binary",
    "frame_features": FRAME_SCHEMA,
    "legacy_frames": HASH_FRAME_SCHEMA,
    "frame_writes": f"write_id bigint, written_at timestamp, {FRAME_SCHEMA}",
    "image_uploads": "upload_id bigint, uploaded_at timestamp, file_name string, file_bytes binary",
    "search_requests": "message_id bigint, topic_partition int, arrived_at timestamp, payload string",
    "prior_matches": (
        "targetimagehash string, imagename string, cosinesimilarity float, hammingdistance int, "
        "videoname string, framenumber bigint, frametime float, framehash string, videolink string"
    ),
    "prior_distances": (
        "videoname string, targetimagehash string, imagename string, frametime float, "
        "framenumber bigint, framehash string, hammingdistance int, cosinesimilarity float"
    ),
    "hash_log": "line_id bigint, log_line string",
    "still_embeddings": "still_path string, videoname string, framenumber bigint, embedding array<float>",
    "query_embeddings": "imagename string, embedding array<float>",
    "pair_labels": (
        "label_id bigint, video_a string, frame_a bigint, video_b string, frame_b bigint, looks_alike boolean"
    ),
}

_FILE_TABLES = ("video_files", "hash_log")

FRAME_KEY = ("videoname", "framenumber")
QUERY_KEY = ("imagename", "targetimagehash")
SERIES_KEY = ("videoname", "targetimagehash", "imagename")

FRAME_LAYOUT = TableLayout(FRAME_SCHEMA, key=FRAME_KEY)
HASH_FRAME_LAYOUT = TableLayout(HASH_FRAME_SCHEMA, key=FRAME_KEY)


def get_table_location(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Resolve the path of ``table_name`` in ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{table_name}"
    in_subdir = (
        Folder(spark, path).exists()
        if table_name in _FILE_TABLES
        else Store.open(spark, path)
    )
    return path if in_subdir else f"{path}.parquet"


def read_rows(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the store or plain Parquet table at ``location`` with exactly the columns in ``schema``."""
    if not is_parquet(location) and Store.open(spark, location):
        return Store(spark, location, TableLayout(schema)).read()
    return spark.read.schema(schema).parquet(location)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``data_dir``."""
    return read_rows(
        spark, get_table_location(spark, data_dir, table_name), SCHEMAS[table_name]
    )


def read_table_if_present(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame | None:
    """Read ``table_name`` from ``data_dir``, or return None if the table does not exist."""
    location = get_table_location(spark, data_dir, table_name)
    table_exists = Folder(spark, data_dir).has(location.rpartition("/")[2])
    return read_rows(spark, location, SCHEMAS[table_name]) if table_exists else None


def get_table_version(spark: SparkSession, location: str) -> str:
    """Return a short fingerprint that changes on every write to the table, computed from metadata only."""
    if not is_parquet(location) and (store := Store.open(spark, location)):
        state = store.writes(), max(store.read().inputFiles(), default="")
    else:
        file_hashes = spark.read.load(location, "binaryFile").select(
            F.xxhash64("path", "modificationTime", "length")
        )
        state = tuple(file_hashes.toDF("file").agg(F.bit_xor("file")).first())
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def is_parquet(location: str) -> bool:
    """Return True if the path has a ``.parquet`` suffix, which marks a plain Parquet table."""
    return location.rstrip("/").endswith(".parquet")
