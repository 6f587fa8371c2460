"""Shuffle per-token records without the overhead of one Spark row per token.

Records are stored as columns of 64-bit integers. The first column is the *address*, the id of the record's
logical destination partition. Each task compresses records with the same destination into a single-row
*block*, and Spark shuffles the blocks. With many addresses, a multi-stage shuffle keeps the blocks large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from framematch.limits import Limit
from framematch.llm.arrays import stable_argsort, ranked, run_bounds, iter_sorted_groups

Records = Sequence[np.ndarray]

# Maximum number of destinations a task splits its records across in one shuffle stage.
FAN_OUT = Limit("spark.framematch.llm.fanOut", 512)

_SCHEMA = "address long, count long, small binary, large binary"
_SMALL_BYTES = 3
_LARGE = (1 << 8 * _SMALL_BYTES) - 1
# Sequences of word ids rarely repeat, so minimize the time zstandard spends on match finding.
_ENTROPY_CODING = {"strategy": zstandard.STRATEGY_FAST, "hash_log": 8, "min_match": 7}
_RECORDS_AT_A_TIME = 1 << 20


def shuffle_records(
    rows: DataFrame,
    make_records: Callable[[Iterable[pa.RecordBatch]], Iterable[Records]],
    num_addresses: int,
    divisible: bool = False,
) -> DataFrame:
    """Convert ``rows`` to records and shuffle them by address. Read the result with `read_shuffled_records`.

    Each address gets one task, unless ``divisible`` allows its records to be rebalanced across evenly sized tasks.
    """
    fan_out = FAN_OUT.get(rows.sparkSession)
    bucket_width = 1
    while bucket_width * fan_out < num_addresses:
        bucket_width *= fan_out
    while bucket_width > 1:
        rows = _rebalance_by_address(
            _serialize_records(rows, make_records, bucket_width)
        )
        make_records = _forward_records
        bucket_width = bucket_width // fan_out
    blocks = _serialize_records(rows, make_records, 1)
    return (
        _rebalance_by_address(blocks)
        if divisible
        else blocks.repartitionById(num_addresses, blocks["address"].cast("int"))
    )


def read_shuffled_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each address in a partition with its records, as bounded-size matrices of shape (columns, records)."""
    for address, blocks in iter_sorted_groups(batches, "address"):
        yield address, _decode_blocks(blocks)


def sort_order(columns: Records) -> np.ndarray:
    """Return the indices that sort records by ``columns``, packed into one composite key for a much faster sort."""
    key = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if column.min(initial=0) < 0 or column.max(initial=0) >> 31:
            column = ranked(column)[1]
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >> 63:
            key = ranked(key)[1]
        key = key * radix + column
    return np.argsort(key)


def sum_by_key(keys: Records, values: Records) -> list[np.ndarray]:
    """Group by ``keys`` and return the sorted distinct key columns, followed by the summed value columns."""
    order = sort_order(keys)
    keys = [column[order] for column in keys]
    starts = run_bounds(*keys)[:-1]
    return [column[starts] for column in keys] + [
        np.add.reduceat(column[order], starts) for column in values
    ]


def _serialize_records(
    rows: DataFrame, make_records: Callable, bucket_width: int
) -> DataFrame:
    """Serialize records into blocks, where each block address covers ``bucket_width`` consecutive record addresses."""

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            compression_params=zstandard.ZstdCompressionParameters(**_ENTROPY_CODING)
        )
        for records in make_records(batches):
            order = stable_argsort(records[0] // bucket_width)
            records = [column.take(order) for column in records]
            destinations = records[0] // bucket_width
            blocks = [
                _encode_block(
                    destinations[start],
                    np.stack([column[start:stop] for column in records]),
                    compressor,
                )
                for start, stop in pairwise(run_bounds(destinations))
            ]
            if blocks:
                yield pa.RecordBatch.from_pylist(blocks)

    return rows.mapInArrow(serialize_partition, _SCHEMA)


def _rebalance_by_address(blocks: DataFrame) -> DataFrame:
    return blocks.hint("rebalance", "address").sortWithinPartitions("address")


def _forward_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    for _, matrices in read_shuffled_records(batches):
        yield from matrices


def _encode_block(
    address: int, records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> dict:
    """Encode records as a block. Most values take three bytes before compression; larger ones are stored separately."""
    values = records.view("<u8")
    small = (
        np.minimum(values, _LARGE)
        .astype("<u4")
        .view(np.uint8)
        .reshape(*records.shape, 4)
    )
    large = values[values >= _LARGE].view(np.uint8).reshape(1, -1, 8)
    return {
        "address": int(address),
        "count": records.shape[1],
        "small": _compress_columns(small[..., :_SMALL_BYTES], compressor),
        "large": _compress_columns(large, compressor),
    }


def _compress_columns(
    columns: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress each byte plane of each column as a separate zstandard block, since their distributions differ."""
    stream = compressor.compressobj(columns.size)
    parts = []
    for column in columns:
        for plane in column.T:
            parts += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    buffer, num_buffered = [], 0
    for block in (block for batch in batches for block in batch.to_pylist()):
        small, large = (
            np.frombuffer(decompress(block[field]), np.uint8)
            for field in ("small", "large")
        )
        planes = small.reshape(-1, _SMALL_BYTES, block["count"]).astype(np.int32)
        records = sum(
            planes[:, byte_index] << 8 * byte_index
            for byte_index in range(_SMALL_BYTES)
        ).astype(np.int64)
        records[records == _LARGE] = np.frombuffer(
            large.reshape(8, -1).T.tobytes(), "<i8"
        )
        buffer.append(records)
        num_buffered += block["count"]
        if num_buffered >= _RECORDS_AT_A_TIME:
            combined = np.hstack(buffer)
            buffer = []
            num_buffered = 0
            yield combined
    if buffer:
        yield np.hstack(buffer)
