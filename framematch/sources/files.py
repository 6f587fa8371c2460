"""Read directories of videos, images and logs as DataFrames.

Each reader also accepts an equivalent Parquet table, which is the preferred way to store many small
files. Video directories are listed and read on the executors through Arrow, because Spark's built-in
file source skips empty files and names that start with a dot or an underscore.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions import to_ddl
from framematch.functions.batches import group_row_indices
from framematch.limits import LONG_FILE_BYTES, PIXEL_BATCH_BYTES, WHOLE_FILE_BYTES
from framematch.sources.channels import stream_rows
from framematch.sources.folders import Folder, resolve_arrow_filesystem, open_in_task
from framematch.sources.tables import SCHEMAS, is_parquet, get_table_location
from framematch.workspace import materialize_with_aggregates

# Hadoop's success markers, checksum files and in-progress copies.
_HADOOP_FILE = re.compile(r"_SUCCESS|\..+\.crc|.+\._COPYING_", re.DOTALL)

# Directory entries have a null size.
_ENTRY_SCHEMA = pa.schema(
    {"file_path": pa.string(), "modified": pa.int64(), "size_bytes": pa.int64()}
)
# Once a task has more pending subdirectories than this, it stops and they are redistributed across tasks.
_MAX_PENDING_FOLDERS = 64

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_HEAD_BYTES = 1024
_TASK_BYTES = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 256 << 10


def list_files(
    spark: SparkSession, location: str, name_pattern: str = "*"
) -> DataFrame:
    """Recursively list files whose name matches a glob, returning ``file_path``, ``modified_at`` and ``size_bytes``."""
    pending_dirs = spark.range(1).select(F.lit(Folder(spark, location).address()))
    num_pending = 1
    listings = []
    while num_pending:
        num_partitions = min(
            num_pending,
            spark.sparkContext.defaultParallelism + num_pending // _MAX_PENDING_FOLDERS,
        )
        walk_results = pending_dirs.repartition(num_partitions).mapInArrow(
            partial(_walk, name_pattern=name_pattern),
            "file_path string, modified bigint, size_bytes bigint",
        )
        entries, aggregates = materialize_with_aggregates(
            walk_results, folders=F.count_if(F.isnull("size_bytes"))
        )
        listings.append(entries.filter("size_bytes IS NOT NULL"))
        pending_dirs = entries.filter("size_bytes IS NULL").select("file_path")
        num_pending = aggregates["folders"]
    files = reduce(DataFrame.union, listings)
    return files.select(
        "file_path", F.timestamp_micros("modified").alias("modified_at"), "size_bytes"
    )


def load_files(listing: DataFrame, heads_only: bool = False) -> DataFrame:
    """Add ``file_bytes``, ``is_whole`` and ``is_short`` columns to a file listing.

    If a file is too large for one row, ``is_whole`` is false and ``file_bytes`` contains only its
    header; jobs fetch the byte ranges they need with `read_ranges`. ``is_short`` marks files too
    small to be worth splitting across tasks.
    """
    spark = listing.sparkSession
    is_whole = (
        F.lit(False)
        if heads_only
        else F.col("size_bytes") <= WHOLE_FILE_BYTES.get(spark)
    )
    is_short = is_whole & (F.col("size_bytes") <= LONG_FILE_BYTES.get(spark))
    length = F.when(is_whole, F.col("size_bytes")).otherwise(
        F.least("size_bytes", F.lit(_HEAD_BYTES))
    )
    total_cost_bytes = listing.agg(F.sum(length + _OPEN_COST_BYTES)).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_cost_bytes // _TASK_BYTES
    )
    ranges = listing.withColumns({"offset": F.lit(0), "length": length})

    # The flags are literals in each union branch, so filtering on them prunes the other branches' reads.
    branches = (
        read_ranges(
            ranges.filter((is_whole == whole) & (is_short == short)).repartition(
                num_partitions
            ),
            "file_bytes",
        ).withColumns({"is_whole": F.lit(whole), "is_short": F.lit(short)})
        for whole, short in ((True, True), (True, False), (False, False))
    )
    return reduce(DataFrame.union, branches)


def read_files(
    spark: SparkSession,
    location: str,
    name_pattern: str = "*",
    heads_only: bool = False,
) -> DataFrame:
    """Read files from a directory tree or a Parquet table of files, with the same columns as `load_files`."""
    if is_parquet(location):
        return _with_file_metadata(
            spark.read.schema(SCHEMAS["video_files"]).parquet(location)
        )
    return load_files(list_files(spark, location, name_pattern), heads_only)


def stream_packed_files(spark: SparkSession, location: str) -> DataFrame:
    """Stream a Parquet table of files, with the same columns as `read_files`."""
    return _with_file_metadata(stream_rows(spark, location, SCHEMAS["video_files"]))


def read_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    """Read each row's byte range from ``file_path`` into ``output_col``, dropping ``offset`` and ``length``."""
    passthrough_dtypes = ranges.drop("offset", "length").dtypes
    batch_bytes = PIXEL_BATCH_BYTES.get(ranges.sparkSession)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bytes_by_row in _read_range_batches(batch, batch_bytes):
                rows = batch.drop_columns(["offset", "length"]).take(list(bytes_by_row))
                yield rows.append_column(
                    output_col, pa.array(bytes_by_row.values(), pa.binary())
                )

    return ranges.mapInArrow(
        read_partition, f"{to_ddl(passthrough_dtypes)}, {output_col} binary"
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes for queries that pass files or images to Python.

    Spark's default batch size suits small rows. A Python worker holds several copies of each batch
    and retains that memory when it is reused.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES)
    spark.conf.set(_ARROW_BATCH_BYTES, PIXEL_BATCH_BYTES.get(spark))
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES, previous_limit)


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Read a text file, or all text files under a directory, as ``line_id`` and ``log_line`` columns."""
    if is_parquet(location):
        return spark.read.schema(SCHEMAS["hash_log"]).parquet(location)
    lines = spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("log_line"),
    )


def read_video_files(
    spark: SparkSession, data_dir: str, heads_only: bool = False
) -> DataFrame:
    """Read the video files in ``data_dir``."""
    return read_files(
        spark, get_table_location(spark, data_dir, "video_files"), heads_only=heads_only
    )


def read_hash_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extraction log in ``data_dir``."""
    return read_log(spark, get_table_location(spark, data_dir, "hash_log"))


def _with_file_metadata(files: DataFrame) -> DataFrame:
    # is_short is always false because separating out the small files would require an extra scan.
    return files.selectExpr(
        "*",
        "bigint(length(file_bytes)) AS size_bytes",
        "true AS is_whole",
        "false AS is_short",
    )


def _walk(
    batches: Iterable[pa.RecordBatch], name_pattern: str
) -> Iterator[pa.RecordBatch]:
    for root_uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
        pending_dirs = [root_uri]
        while 0 < len(pending_dirs) <= _MAX_PENDING_FOLDERS:
            matched_files = []
            for uri, entry in _list_entries(pending_dirs.pop()):
                if entry.type == fs.FileType.Directory:
                    pending_dirs.append(uri)
                elif entry.is_file and _should_include_file(
                    entry.base_name, name_pattern
                ):
                    matched_files.append(
                        {
                            "file_path": uri,
                            "modified": entry.mtime_ns // 1000,
                            "size_bytes": entry.size,
                        }
                    )
            yield pa.RecordBatch.from_pylist(matched_files, _ENTRY_SCHEMA)
        yield pa.RecordBatch.from_pylist(
            [{"file_path": uri} for uri in pending_dirs], _ENTRY_SCHEMA
        )


def _list_entries(address: str) -> list[tuple[str, fs.FileInfo]]:
    """Return (URI, file info) pairs for a directory's entries, or a single pair if ``address`` is a file."""
    filesystem, path = resolve_arrow_filesystem(address)
    if (file_info := filesystem.get_file_info(path)).is_file:
        return [(address, file_info)]
    return [
        (f"{address}/{entry.base_name}", entry)
        for entry in filesystem.get_file_info(fs.FileSelector(path))
    ]


def _should_include_file(name: str, pattern: str) -> bool:
    return fnmatchcase(name, pattern) and not _HADOOP_FILE.fullmatch(name)


def _read_range_batches(
    ranges: pa.RecordBatch, batch_bytes: int
) -> Iterator[dict[int, bytes | None]]:
    """Yield range contents keyed by row index, in batches of about ``batch_bytes``. Each file is opened once."""
    offsets = ranges["offset"].to_pylist()
    lengths = ranges["length"].to_pylist()
    buffer, buffered_bytes = {}, 0
    for uri, row_indices in group_row_indices(ranges["file_path"]):
        with open_in_task(uri) as file:
            for index in row_indices.tolist():
                buffer[index] = (
                    None
                    if lengths[index] is None
                    else file.read_at(lengths[index], offsets[index])
                )
                buffered_bytes += lengths[index] or 0
                if buffered_bytes >= batch_bytes:
                    yield buffer
                    buffer, buffered_bytes = {}, 0
    if buffer:
        yield buffer
