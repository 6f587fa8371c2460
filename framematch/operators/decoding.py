"""Decode pictures from compressed video and image files with a pluggable decoder.

A decoder takes an open binary file and yields, for each picture in order, its timestamp in seconds and
its pixels as a (row, column, channel) uint8 array in BGR order.
"""

from __future__ import annotations

import bz2
import gzip
import io
import itertools
import lzma
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framematch.functions.pixels import GRID
from framematch.operators.pictures import HEADER_BYTES, MAGIC, SAMPLE_EVERY
from framematch.sources.folders import open_in_task

Decoder = Callable[[BinaryIO], Iterable[tuple[float, np.ndarray]]]

_PICTURE_SCHEMA = (
    "file_path string, modified_at timestamp, framenumber bigint, frametime float, "
    "width int, height int, pixels binary, problem string"
)
_PICTURE_FIELDS = (
    ("framenumber", pa.int64()),
    ("frametime", pa.float32()),
    ("width", pa.int32()),
    ("height", pa.int32()),
    ("pixels", pa.binary()),
    ("problem", pa.string()),
)

# Target size of each output batch of decoded pictures, regardless of video length.
_BATCH_BYTES = 16 << 20

_HEADER = ">4sHHII"

# Magic bytes of gzip, bzip2 and xz streams.
_ARCHIVE_OPENERS = {b"\x1f\x8b": gzip.open, b"BZh": bz2.open, b"\xfd7zXZ": lzma.open}


def decoded_pictures(
    files: DataFrame, decoder: Decoder, every: int = SAMPLE_EVERY
) -> DataFrame:
    """Like `sampled_pictures` with ``report_problems``, for files that need ``decoder``.

    If decoding a file fails, the pictures decoded so far are kept and the error is reported in ``problem``.
    """
    decode = partial(_decode_batches, decoder=decoder, every=every)
    return files.select(
        "file_path", "modified_at", "file_bytes", "is_whole"
    ).mapInArrow(decode, _PICTURE_SCHEMA)


def as_raw_image(content: Column, decoder: Decoder) -> Column:
    """Return a file's first picture in raw format, or null if ``decoder`` finds none. Tiny pictures are upscaled."""

    def convert_to_raw(encoded: bytes | None) -> bytes | None:
        first_frame = (
            next(_sample_frames(io.BytesIO(encoded), decoder, every=1), {})
            if encoded
            else {}
        )
        if "pixels" not in first_frame:
            return None
        picture = np.frombuffer(first_frame["pixels"], np.uint8).reshape(
            first_frame["height"], first_frame["width"], 3
        )
        for axis in (0, 1):
            picture = picture.repeat(-(-GRID // picture.shape[axis]), axis)
        return (
            struct.pack(_HEADER, MAGIC, picture.shape[1], picture.shape[0], 1, 1)
            + picture.tobytes()
        )

    @F.arrow_udf("binary")
    def convert_to_raw_udf(files: pa.Array) -> pa.Array:
        return pa.array(map(convert_to_raw, files.to_pylist()), pa.binary())

    # Mark the UDF nondeterministic so that filters on the result do not make Spark decode twice.
    return convert_to_raw_udf.asNondeterministic()(content)


def archived_raw_decoder(stream: BinaryIO) -> Iterator[tuple[float, np.ndarray]]:
    """Decode a raw video one picture at a time. The stream may be compressed with gzip, bzip2 or xz."""
    prefix = stream.read(HEADER_BYTES)
    stream.seek(0)
    for magic, opener in _ARCHIVE_OPENERS.items():
        if prefix.startswith(magic):
            stream = opener(stream)
    header = stream.read(HEADER_BYTES)
    magic, width, height, fps_num, fps_den = struct.unpack(
        _HEADER, header.ljust(HEADER_BYTES)
    )
    if (
        len(header) < HEADER_BYTES
        or magic != MAGIC
        or min(width, height) < GRID
        or min(fps_num, fps_den) == 0
    ):
        raise ValueError("no readable header")
    for frame_number in itertools.count(1):
        pixels = stream.read(3 * width * height)
        if len(pixels) < 3 * width * height:
            return
        yield frame_number / (fps_num / fps_den), np.frombuffer(
            pixels, np.uint8
        ).reshape(height, width, 3)


def container_decoder(stream: BinaryIO) -> Iterator[tuple[float, np.ndarray]]:
    """Decode MP4, WebM or any other format FFmpeg supports. Requires the ``av`` package on the executors."""
    import av

    with av.open(stream) as container:
        for frame in container.decode(video=0):
            yield frame.time, frame.to_ndarray(format="bgr24")


def _decode_batches(
    batches: Iterable[pa.RecordBatch], decoder: Decoder, every: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = pa.schema(
            [batch.field("file_path"), batch.field("modified_at"), *_PICTURE_FIELDS]
        )
        rows, buffered_bytes = [], 0
        for path, modified_at, content, is_whole in zip(*batch.columns):
            file = (
                io.BytesIO(content.as_py())
                if is_whole.as_py()
                else open_in_task(path.as_py())
            )
            for picture in _sample_frames(file, decoder, every):
                rows.append(
                    {
                        "file_path": path.as_py(),
                        "modified_at": modified_at.value,
                        **picture,
                    }
                )
                buffered_bytes += len(picture.get("pixels", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _sample_frames(file: BinaryIO, decoder: Decoder, every: int) -> Iterator[dict]:
    try:
        for frame_number, (frame_time, picture) in enumerate(decoder(file), 1):
            if frame_number % every == 0:
                height, width, channels = picture.shape
                if channels != 3 or picture.dtype != np.uint8 or picture.size == 0:
                    raise ValueError(
                        f"picture {frame_number} is not made of three bytes per pixel"
                    )
                dimensions = {"width": width, "height": height}
                yield {
                    "framenumber": frame_number,
                    "frametime": frame_time,
                    **dimensions,
                    "pixels": picture.tobytes(),
                }
    except (ImportError, MemoryError):
        # These are executor failures. Reporting them as per-file errors would silently skip valid videos.
        raise
    except Exception as error:
        yield {"problem": f"{type(error).__name__}: {error}"}
    finally:
        file.close()
