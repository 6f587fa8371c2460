"""Write images as PNG files."""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.sources.folders import Folder, resolve_arrow_filesystem

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def write_stills(images: DataFrame, output_dir: str) -> DataFrame:
    """Replace ``pixels`` with the ``still_path`` of a PNG file, written lazily when the result is evaluated.

    Paths are relative to ``output_dir``: the SHA-256 of the source's ``file_path``, then
    ``frame<number>.png``. Paths are deterministic and each file is written atomically, so task
    retries and reruns are idempotent.
    """
    path = F.concat(
        F.sha2("file_path", 256),
        F.lit("/frame"),
        F.col("framenumber").cast("string"),
        F.lit(".png"),
    )
    images_with_paths = images.withColumn("still_path", path)
    write_partition = partial(
        _write_batches, address=Folder(images.sparkSession, output_dir).address()
    )
    return images_with_paths.mapInArrow(
        write_partition, images_with_paths.drop("pixels").schema
    )


def encode_png(pixels: bytes, width: int, height: int) -> bytes:
    """Encode BGR pixels as a lossless PNG."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    # Each scanline starts with a filter type byte of 0 (no filter).
    scanlines = np.zeros((height, 1 + 3 * width), np.uint8)
    scanlines[:, 1:] = (
        np.frombuffer(pixels, np.uint8)
        .reshape(height, width, 3)[..., ::-1]
        .reshape(height, -1)
    )
    header = encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    )
    return (
        _PNG_SIGNATURE
        + header
        + encode_chunk(b"IDAT", zlib.compress(scanlines.tobytes(), 1))
        + encode_chunk(b"IEND", b"")
    )


def _write_batches(
    batches: Iterable[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_filesystem(address)
    for batch in batches:
        paths = batch["still_path"].to_pylist()
        for subfolder in {path.partition("/")[0] for path in paths}:
            fs.create_dir(f"{root}/{subfolder}")
        for path, pixels, width, height in zip(
            paths, batch["pixels"], batch["width"], batch["height"]
        ):
            temp_path = f"{root}/{path.partition('/')[0]}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(encode_png(pixels.as_py(), width.as_py(), height.as_py()))
            fs.move(temp_path, f"{root}/{path}")
        yield batch.drop_columns("pixels")
