"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

A document is split only if it exceeds the sequence capacity, into full-length segments and a remainder.
Segments are hash-partitioned into pools of a few thousand, enough to fill nearly every sequence exactly,
and each pool is packed by one task. Each sequence starts with the longest remaining segment. A subset-sum
over the remaining length counts then selects the segments that come closest to filling it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.llm.arrays import (
    to_binary_array,
    chunks,
    flat_bytes,
    coalesce_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_sorted_groups,
)
from framematch.llm.corpus import select_texts
from framematch.llm.memo import once_per_worker
from framematch.llm.tokens import ID_TYPE, TOKENIZE_CHUNK_BYTES, Tokenizer

_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long"
_BATCH_IDS = 1 << 20


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    pad_id: int = 0,
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    Each row has a unique ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces`` (its segments, contiguous
    from offset 0). Each segment has ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens``
    and its ``offset`` in the sequence. ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power
    of two. Each pool covers about ``pool_bytes`` of input text.

    All rows are packed, including duplicates and rows with a null id. A null or empty text yields only
    the end token. Segments of equal length are assigned in order of ``doc_id`` and ``start``.
    """
    texts = select_texts(docs)
    get_encoder = once_per_worker(docs.sparkSession, tokenizer.encoder)
    num_pools = (
        texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) // pool_bytes + 1

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=TOKENIZE_CHUNK_BYTES):
            yield _split_into_segments(
                chunk["doc_id"], *get_encoder()(chunk["text"]), capacity
            )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in iter_sorted_groups(batches, "pool"):
            num_packed = 0
            # Only skew from many identical rows can overfill a pool, which is then packed in several parts.
            for segments in coalesce_batches(
                chunks(pool_batches, "ids"), 2 * pool_bytes
            ):
                for sequences in _pack_pool(
                    segments.drop_columns("pool"), tokenizer.id_type, capacity, pad_id
                ):
                    local_ids = np.arange(
                        num_packed, num_packed := num_packed + len(sequences)
                    )
                    yield sequences.add_column(
                        0, "sequence_id", pa.array(local_ids * num_pools + pool_id)
                    )

    segments = texts.mapInArrow(tokenize_and_split, f"{_SEGMENT_SCHEMA}, ids binary")
    pooled_segments = segments.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_pools))
    )
    schema = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{_SEGMENT_SCHEMA}, offset long>>"
    return pooled_segments.repartitionById(
        num_pools, F.col("pool").cast("int")
    ).mapInArrow(pack_partition, schema)


def minimum_slack_patterns(
    counts: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack ``counts[length]`` segments of each length, yielding (segment lengths, sequence count) per pattern."""
    counts = counts.copy()
    while (remaining_lengths := np.flatnonzero(counts)).size:
        longest = int(remaining_lengths[-1])
        counts[longest] -= 1
        pattern = Counter([longest, *find_best_fill(counts, capacity - longest)])
        counts[longest] += 1
        repeats = int(
            min(counts[length] // num_used for length, num_used in pattern.items())
        )
        for length, num_used in pattern.items():
            counts[length] -= repeats * num_used
        yield list(pattern.elements()), repeats


def find_best_fill(counts: np.ndarray, capacity: int) -> list[int]:
    """Return the available lengths with the largest sum up to ``capacity``, avoiding short segments on ties."""
    # Bit s is set if a subset of the lengths tried so far sums to s.
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in np.flatnonzero(counts[: capacity + 1])[::-1].tolist():
        history.append((length, reachable))
        available = min(int(counts[length]), capacity // length)
        multiplier = 1
        while available:
            multiplier = min(multiplier, available)
            reachable |= (reachable << multiplier * length) & capacity_mask
            available = available - multiplier
            multiplier = 2 * multiplier
        if reachable >> capacity:
            break

    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected.append(length)
    return selected[::-1]


def _split_into_segments(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(offsets)
    counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    starts = capacity * concat_ranges(0, counts)
    segment_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(segment_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(token_ids, segment_offsets),
        }
    )


def _pack_pool(
    pool: pa.Table, id_type: np.dtype, capacity: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    sort_keys = [(name, "ascending") for name in ("length", "doc_id", "start", "ids")]
    (segments,) = pool.sort_by(sort_keys).combine_chunks().to_batches()
    patterns = minimum_slack_patterns(np.bincount(segments["length"]), capacity)
    sequences = [lengths for lengths, repeats in patterns for _ in range(repeats)]
    # Assign the n-th segment of each length to the n-th slot of that length.
    slot_to_segment = np.argsort(np.argsort(np.concatenate(sequences), kind="stable"))
    bounds = lengths_to_offsets(list(map(len, sequences)))
    batch_size = max(1, _BATCH_IDS // capacity)
    for start in range(0, len(sequences), batch_size):
        batch_bounds = bounds[start : start + batch_size + 1]
        batch = segments.take(slot_to_segment[batch_bounds[0] : batch_bounds[-1]])
        yield _build_sequences(
            batch,
            batch_bounds - batch_bounds[0],
            flat_bytes(batch["ids"])[0].view(id_type),
            capacity,
            pad_id,
        )


def _build_sequences(
    segments: pa.RecordBatch,
    bounds: np.ndarray,
    token_ids: np.ndarray,
    capacity: int,
    pad_id: int,
) -> pa.RecordBatch:
    """Build one sequence from the segments between each pair of consecutive bounds."""
    segment_starts = lengths_to_offsets(segments["length"])
    sequence_starts = segment_starts[bounds]
    n_tokens = np.diff(sequence_starts)
    pad_lengths = np.where(np.bitwise_count(n_tokens) == 1, 0, capacity - n_tokens)
    padded = np.insert(
        token_ids.astype(ID_TYPE), np.repeat(sequence_starts[1:], pad_lengths), pad_id
    )
    offsets = pa.array(
        segment_starts[:-1] - np.repeat(sequence_starts[:-1], np.diff(bounds))
    )
    segment_metadata = (
        segments.drop_columns("ids").append_column("offset", offsets).to_struct_array()
    )
    return pa.record_batch(
        {
            "n_tokens": n_tokens,
            "ids": to_binary_array(padded, lengths_to_offsets(n_tokens + pad_lengths)),
            "pieces": pa.ListArray.from_arrays(bounds, segment_metadata),
        }
    )
