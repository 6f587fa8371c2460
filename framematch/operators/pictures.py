"""Decode raw video files into one row per picture and extract picture features.

The raw format is a 16-byte header (``RAWV``; width and height in two bytes each; the frame rate's
numerator and denominator in four bytes each; all big-endian) followed by the pictures, three bytes
per pixel in BGR order. Files are sliced with Spark SQL expressions, so only the selected pictures
are sent to Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.functions import eval_once_sql, to_ddl
from framematch.functions.batches import (
    group_row_indices,
    to_vectors,
    normalize_rows,
    factorize,
)
from framematch.functions.pixels import (
    GRID,
    STANDARD_BINS,
    BinLayout,
    colour_counts,
    cosine_coefficients,
    perceptual_hash,
)
from framematch.sources.files import read_ranges

MAGIC = b"RAWV"
HEADER_BYTES = 16

# Sampling interval for indexing: pictures 5, 10, 15 and so on (1-based).
SAMPLE_EVERY = 5

# Features are computed on stacks of about this many pixels, so each stack fits in the CPU cache.
_STACK_PIXELS = 1 << 16

_CHUNK_KEY = ("file_path", "framenumber")
_TASKS_PER_CORE = 4


class Feature(NamedTuple):
    """A feature column's SQL type, its function (one value or vector per picture) and its minimum batch size."""

    sql_type: str
    compute: Callable[[np.ndarray], np.ndarray]
    least_pictures: int = 1


def histogram_feature(bins: BinLayout) -> Feature:
    """Build an L2-normalized colour histogram feature with the given bins."""
    return Feature(
        "array<float>",
        lambda stack: normalize_rows(colour_counts(stack, bins).astype(float)).astype(
            np.float32
        ),
    )


HASH = Feature("bigint", perceptual_hash)
COEFFICIENTS = Feature("array<double>", cosine_coefficients)
PIXEL_COUNTS = Feature("array<bigint>", colour_counts)
HISTOGRAM = histogram_feature(STANDARD_BINS)


def with_header(files: DataFrame) -> DataFrame:
    """Parse the header in ``file_bytes`` into columns, all null if the header is missing or invalid.

    Adds ``width``, ``height``, ``frame_rate``, ``picture_bytes`` and ``pictures``, the number of
    complete pictures within ``size_bytes``.
    """
    fields = ", ".join(
        f"'{name}', bigint(conv(hex(substring(file_bytes, {start}, {size})), 16, 10))"
        for name, start, size in (
            ("width", 5, 2),
            ("height", 7, 2),
            ("frames", 9, 4),
            ("seconds", 13, 4),
        )
    )
    has_header = f"size_bytes >= {HEADER_BYTES} AND substring(file_bytes, 1, 4) = X'{MAGIC.hex()}'"
    is_valid = f"least(header.width, header.height) >= {GRID} AND least(header.frames, header.seconds) > 0"
    return (
        files.selectExpr(
            "*",
            eval_once_sql(f"IF({has_header}, named_struct({fields}), NULL)", "header"),
        )
        .selectExpr(*files.columns, f"IF({is_valid}, header, NULL) AS header")
        .selectExpr(
            *files.columns,
            "int(header.width) AS width",
            "int(header.height) AS height",
            "header.frames / header.seconds AS frame_rate",
            "3 * header.width * header.height AS picture_bytes",
            f"(size_bytes - {HEADER_BYTES}) div (3 * header.width * header.height) AS pictures",
        )
    )


def sampled_pictures(
    files: DataFrame,
    every: int = SAMPLE_EVERY,
    report_problems: bool = False,
    spread_pixels: bool = True,
) -> DataFrame:
    """Sample each raw video file at an interval of ``every`` pictures, returning one row per sample.

    The columns are ``file_path``, ``modified_at``, ``framenumber``, ``frametime``, ``width``,
    ``height``, ``problem`` and ``pixels``. With ``report_problems``, an unreadable file produces one
    row with a ``problem`` instead of a picture, so error reporting needs no second scan.

    Without ``spread_pixels``, pictures from fully loaded files are not repartitioned. This suits
    downstream work that is about as cheap as shuffling the pixels would be.
    """
    unreadable_sql = "array(NULL)" if report_problems else "NULL"
    frame_numbers_sql = (
        f"CASE WHEN pictures >= {every} THEN sequence({every}L, pictures, {every}L)"
    )
    chunks = with_header(files).selectExpr(
        "*",
        f"explode({frame_numbers_sql} WHEN pictures IS NULL THEN {unreadable_sql} END) AS framenumber",
        "IF(pictures IS NULL, 'no readable header', NULL) AS problem",
        "picture_bytes AS length",
    )
    chunks = chunks.selectExpr("*", "float(framenumber / frame_rate) AS frametime")
    columns = (
        "file_path",
        "modified_at",
        "framenumber",
        "frametime",
        "width",
        "height",
        "problem",
    )
    return _with_pixels(chunks, *columns, spread_pixels=spread_pixels)


def picture_stretches(files: DataFrame, stretch_bytes: int = 1 << 18) -> DataFrame:
    """Split each raw video file into chunks of about ``stretch_bytes``, with their pictures stacked vertically.

    The columns are ``file_path``, the first ``framenumber``, the number of ``pictures``, ``width``,
    ``height`` and ``pixels``.
    """
    chunks = (
        with_header(files)
        .selectExpr("*", f"greatest(1, {stretch_bytes} div picture_bytes) AS step")
        .selectExpr(
            "*",
            "explode(IF(pictures > 0, sequence(1L, pictures, step), NULL)) AS framenumber",
        )
        .withColumn("pictures", F.expr("least(step, pictures - framenumber + 1)"))
        .withColumns(
            {
                "height": F.expr("int(height * pictures)"),
                "length": F.expr("picture_bytes * pictures"),
            }
        )
    )
    return _with_pixels(
        chunks, "file_path", "framenumber", "pictures", "width", "height"
    )


def _with_pixels(
    chunks: DataFrame, *columns: str, spread_pixels: bool = True
) -> DataFrame:
    """Select ``columns`` and add ``pixels``, the ``length`` bytes starting at each chunk's first picture.

    Chunks of short files are not shuffled. Chunks of longer files are repartitioned if ``spread_pixels``
    is set. For files too large to load, byte ranges are repartitioned first and read by the receiving
    task. The filters are constant-folded during query planning, so each file is read only once.
    """
    spark = chunks.sparkSession
    chunks = chunks.selectExpr(
        "*", f"{HEADER_BYTES} + (framenumber - 1) * picture_bytes AS offset"
    )
    pixels_sql = "substring(file_bytes, int(offset) + 1, int(length)) AS pixels"
    short_file_chunks = chunks.filter("is_short").selectExpr(*columns, pixels_sql)
    long_file_chunks = chunks.filter("is_whole AND NOT is_short").selectExpr(
        *columns, pixels_sql
    )
    long_file_chunks = (
        long_file_chunks.repartition(*_CHUNK_KEY) if spread_pixels else long_file_chunks
    )
    byte_ranges = chunks.filter("NOT is_whole").select(*columns, "offset", "length")
    num_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return short_file_chunks.union(long_file_chunks).union(
        read_ranges(byte_ranges.repartition(num_partitions, *_CHUNK_KEY), "pixels")
    )


def extract_picture_features(pictures: DataFrame, **features: Feature) -> DataFrame:
    """Replace ``width``, ``height`` and ``pixels`` with the named features. Null pixels produce null features."""
    passthrough_types = {
        name: dtype
        for name, dtype in pictures.dtypes
        if name not in ("width", "height", "pixels")
    }
    output_types = passthrough_types | {
        name: feature.sql_type for name, feature in features.items()
    }
    extract_features = partial(
        _extract_batch_features, carried=list(passthrough_types), features=features
    )
    return pictures.mapInArrow(extract_features, to_ddl(output_types))


def _extract_batch_features(
    batches: Iterable[pa.RecordBatch], carried: list[str], features: dict[str, Feature]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        height, width = (
            batch[name].fill_null(0).to_numpy().astype(np.int64)
            for name in ("height", "width")
        )
        has_pixels = batch["pixels"].is_valid().to_numpy(zero_copy_only=False)
        for packed_shape, row_indices in group_row_indices(
            pa.array((height << 32 | width) * has_pixels)
        ):
            if packed_shape:
                # Popular uploads and black frames repeat, so deduplicate pictures before computing features.
                inverse_indices, unique_pictures = factorize(
                    batch["pixels"].take(row_indices)
                )
                stack_shape = (len(unique_pictures), *divmod(packed_shape, 1 << 32), 3)
                stack = np.ndarray(stack_shape, np.uint8, unique_pictures.buffers()[2])
            else:
                inverse_indices, stack = pa.nulls(
                    len(row_indices), pa.int32()
                ), np.zeros((1, GRID, GRID, 3), np.uint8)
            feature_columns = {
                name: _compute(feature, stack).take(inverse_indices)
                for name, feature in features.items()
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in carried}
                | feature_columns
            )


def _compute(feature: Feature, stack: np.ndarray) -> pa.Array:
    batch_size = max(
        feature.least_pictures, _STACK_PIXELS // (stack.shape[1] * stack.shape[2])
    )
    values = np.concatenate(
        [
            feature.compute(stack[start : start + batch_size])
            for start in range(0, len(stack), batch_size)
        ]
    )
    return to_vectors(values) if values.ndim > 1 else pa.array(values)
