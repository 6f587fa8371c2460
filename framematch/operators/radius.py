"""Exact Hamming distance joins, implemented as equi-joins on masked hashes.

A family of masks *covers* a radius if any two hashes within it agree on all bits of at least one
mask. Joining on the masked hashes therefore has no false negatives, and the long masks of covering codes
(Pagh, "Locality-sensitive hashing without false negatives", 2016) produce very few false positives.
For a radius of 8, families range from 9 masks of 7 bits to 511 masks of 32 bits. More masks mean more
row replication but fewer candidate pairs, so the family is chosen based on input size.

A join of two large inputs uses two families. The shuffle uses the smallest family whose buckets fit in
a task. Within each bucket, a second family over the remaining bits finds the pairs with no further shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.functions.hashes import HASH_BITS, SIMILAR_BITS, hamming, to_signed_long
from framematch.limits import SLICE_ROWS
from framematch.operators.joins import fits_broadcast, join_lookup
from framematch.workspace import MeasuredDataFrame, materialize_and_measure, spread

# Cost of a hash-table lookup or a sort for one extra masked row, relative to one pair comparison.
_LOOKUP_COST = 2
_SORT_COST = 20

# Maximum mask count for deduplicating pairs with a compiled CASE expression. More would make it too long.
_MOST_COMPILED_MASKS = 64

_SLICES = ("_left_slice", "_right_slice")
_SLICES_PER_TASK = 5
_PAIRS_AT_ONCE = 1 << 16


def within_radius(
    rows: DataFrame, queries: DataFrame | MeasuredDataFrame, radius: int = SIMILAR_BITS
) -> DataFrame:
    """Join rows (``bits``) to queries (``query_bits``) within ``radius``, adding the ``hamming`` distance.

    A small query set is broadcast to avoid shuffling the rows. Otherwise the distinct hashes of both
    sides are joined first, so a hash shared by many rows is compared only once.
    """
    queries = (
        queries
        if isinstance(queries, MeasuredDataFrame)
        else materialize_and_measure(queries)
    )
    masks = cheapest_masks(radius, queries.row_count, _LOOKUP_COST)
    if len(masks) <= _MOST_COMPILED_MASKS and fits_broadcast(
        queries, copies=len(masks)
    ):
        masked_queries = F.broadcast(
            _masked(queries.rows, "query_bits", masks).drop("_mask")
        )
        candidates = _masked(rows, "bits", masks).join(masked_queries, "_bucket")
        return _filter_near_pairs(candidates, "bits", "query_bits", masks, radius)

    row_hashes = materialize_and_measure(rows.select("bits").distinct())
    query_hashes = materialize_and_measure(
        queries.rows.select(F.col("query_bits").alias("bits")).distinct()
    )
    pairs = _hash_pairs(row_hashes, query_hashes, radius).withColumnRenamed(
        "other_bits", "query_bits"
    )
    return join_lookup(rows, join_lookup(pairs, queries, ["query_bits"]), ["bits"])


def find_near_pairs(hashes: MeasuredDataFrame, radius: int = SIMILAR_BITS) -> DataFrame:
    """Return each pair of distinct hashes within ``radius`` once, as ``bits``, ``other_bits`` and ``hamming``."""
    return _hash_pairs(hashes, None, radius)


def _hash_pairs(
    left: MeasuredDataFrame, right: MeasuredDataFrame | None, radius: int
) -> DataFrame:
    """Join hashes within ``radius``. If ``right`` is None, self-join ``left`` with the smaller hash first."""
    spark = left.rows.sparkSession
    is_self_join = right is None
    sides = [left] if is_self_join else [left, right]
    total_rows = sum(side.row_count for side in sides)
    slice_rows = SLICE_ROWS.get(spark)
    masks = _choose_shuffle_masks(radius, total_rows / slice_rows)
    candidates_per_hash = (
        left.row_count / 2
        if is_self_join
        else left.row_count * right.row_count / max(total_rows, 1)
    )
    local_masks = {
        to_signed_long(mask): cheapest_masks(
            radius, candidates_per_hash / 2 ** mask.bit_count(), _SORT_COST, mask
        )
        for mask in masks
    }

    def join_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _tile_pairs(
            pa.Table.from_batches(batches), local_masks, radius, is_self_join
        )

    hashes = left.rows.selectExpr("bits", "false AS _is_right")
    if not is_self_join:
        hashes = hashes.union(right.rows.selectExpr("bits", "true"))
    tiled = _replicate_to_tiles(
        _masked(spread(hashes), "bits", masks), slice_rows, is_self_join
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_rows * len(masks) // (_SLICES_PER_TASK * SLICE_ROWS.default),
    )
    # The bucket is derived from the hash and mask, so recompute it after the shuffle instead of sending it.
    tile_key = [
        "_mask",
        F.expr("bits & _mask"),
        *(name for name in _SLICES if name in tiled.columns),
    ]
    tiles = tiled.repartition(num_partitions, *tile_key).groupBy(*tile_key)
    return tiles.applyInArrow(join_tile, "bits bigint, other_bits bigint, hamming int")


def _choose_shuffle_masks(radius: int, num_slices: float) -> tuple[int, ...]:
    """Return the smallest covering family whose buckets hold about one of the input's ``num_slices`` slices."""
    if radius >= HASH_BITS:
        return (0,)
    for parts in range(radius + 1, 0, -1):
        masks = covering_masks(radius, parts)
        if num_slices * sum(0.5 ** mask.bit_count() for mask in masks) <= len(masks):
            break
    return masks


def _replicate_to_tiles(
    masked_hashes: DataFrame, slice_rows: int, is_self_join: bool
) -> DataFrame:
    """Split both sides of each bucket into slices and replicate each row to every tile (slice pair) with its slice.

    Returns ``bits`` and ``_mask``, plus side and slice columns only if there are multiple sides or slices.
    """
    side_counts = {
        "_lefts": F.count_if(~F.col("_is_right")),
        "_rights": F.count_if("_is_right"),
    }
    slice_counts = masked_hashes.groupBy("_bucket").agg(
        *(
            F.ceil(row_count / slice_rows).alias(name)
            for name, row_count in side_counts.items()
        )
    )
    skewed_buckets = materialize_and_measure(
        slice_counts.filter("greatest(_lefts, _rights) > 1")
    )
    if not skewed_buckets.row_count:
        return (
            masked_hashes.select("bits", "_mask")
            if is_self_join
            else masked_hashes.select("bits", "_mask", "_is_right")
        )

    num_replicas_sql = "_lefts" if is_self_join else "IF(_is_right, _lefts, _rights)"
    with_slice_counts = (
        join_lookup(masked_hashes, skewed_buckets, ["_bucket"], "left")
        .fillna(1, list(side_counts))
        .filter(f"{num_replicas_sql} > 0")
    )
    slice_id_sql = "int(pmod(xxhash64(bits), IF(_is_right, _rights, _lefts))) AS _own"
    replicated = with_slice_counts.selectExpr(
        "*",
        slice_id_sql,
        f"explode(sequence(0, int({num_replicas_sql}) - 1)) AS _other",
    )
    if is_self_join:
        replicated = replicated.withColumn("_is_right", F.expr("_own > _other"))
    return replicated.selectExpr(
        "bits",
        "_mask",
        "_is_right",
        "IF(_is_right, _other, _own) AS _left_slice",
        "IF(_is_right, _own, _other) AS _right_slice",
    )


def _tile_pairs(
    tile: pa.Table,
    local_masks: dict[int, Sequence[int]],
    radius: int,
    is_self_join: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's pairs within ``radius``, deduplicated by keeping only each family's first matching mask."""
    bits, (first_row,) = (
        tile["bits"].to_numpy().view(np.uint64),
        tile.slice(0, 1).to_pylist(),
    )
    if is_self_join and first_row.get("_left_slice", 0) == first_row.get(
        "_right_slice", 0
    ):
        left, right = bits, None
    else:
        is_right = tile["_is_right"].to_numpy()
        left, right = bits[~is_right], bits[is_right]
    shuffle_masks = list(local_masks)
    tile_mask = first_row["_mask"]
    previous_masks = list(
        np.array(shuffle_masks[: shuffle_masks.index(tile_mask)], np.int64).view(
            np.uint64
        )
    )
    for mask in map(np.uint64, local_masks[tile_mask]):
        for matches, diff_bits in _near_pairs_for_mask(left, right, mask, radius):
            for previous_mask in previous_masks:
                if not len(matches):
                    break
                is_new = (diff_bits & previous_mask) != 0
                matches = matches[is_new]
                diff_bits = diff_bits[is_new]
            if len(matches):
                pairs = np.stack([matches, matches ^ diff_bits]).view(np.int64)
                first, second = (
                    (pairs.min(axis=0), pairs.max(axis=0)) if is_self_join else pairs
                )
                distances = np.bitwise_count(diff_bits).astype(np.int32)
                yield pa.record_batch(
                    {"bits": first, "other_bits": second, "hamming": distances}
                )
        previous_masks.append(mask)


def _near_pairs_for_mask(
    left: np.ndarray, right: np.ndarray | None, mask: np.uint64, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (left hashes, differing bits) for pairs within ``radius`` that agree on ``mask``."""
    left = left[np.argsort(left & mask)]
    if right is None:
        right, starts = left, np.arange(1, len(left) + 1)
    else:
        right = right[np.argsort(right & mask)]
        starts = np.searchsorted(right & mask, left & mask)
    candidate_counts = np.searchsorted(right & mask, left & mask, "right") - starts
    # Sort by descending candidate count, so the hashes that still have a candidate at each offset form a prefix.
    order = np.argsort(-candidate_counts)
    left, starts = left[order], starts[order]
    active_counts = len(left) - np.cumsum(np.bincount(candidate_counts))[:-1]

    match_buffer = []
    diff_buffer = []
    num_buffered = 0
    for offset, count in enumerate(active_counts.tolist()):
        diff_bits = right[offset:].take(starts[:count])
        diff_bits ^= left[:count]
        (match_indices,) = (np.bitwise_count(diff_bits) <= radius).nonzero()
        match_buffer.append(left[match_indices])
        diff_buffer.append(diff_bits[match_indices])
        num_buffered += len(match_indices)
        if num_buffered >= _PAIRS_AT_ONCE or offset == len(active_counts) - 1:
            yield np.concatenate(match_buffer), np.concatenate(diff_buffer)
            match_buffer = []
            diff_buffer = []
            num_buffered = 0


def _masked(rows: DataFrame, bits: str, masks: Sequence[int]) -> DataFrame:
    exploded_masks = F.explode(
        F.expr(
            "array({})".format(", ".join(f"{to_signed_long(mask)}L" for mask in masks))
        )
    )
    bucket = F.xxhash64("_mask", F.col(bits).bitwiseAND(F.col("_mask")))
    return rows.withColumn("_mask", exploded_masks).withColumn("_bucket", bucket)


def _filter_near_pairs(
    candidates: DataFrame,
    left_column: str,
    right_column: str,
    masks: Sequence[int],
    radius: int,
) -> DataFrame:
    """Filter candidate pairs to those within ``radius``, deduplicated by keeping only the first matching mask."""
    matches = candidates.withColumn(
        "hamming", hamming(left_column, right_column)
    ).filter(F.col("hamming") <= radius)
    when_clauses = " ".join(
        f"WHEN ({left_column} ^ {right_column}) & {to_signed_long(mask)}L = 0 THEN {to_signed_long(mask)}L"
        for mask in masks
    )
    return matches.filter(f"_mask = CASE {when_clauses} END").drop("_mask", "_bucket")


def cheapest_masks(
    radius: int, partners: float, row_cost: float, agreed: int = 0
) -> tuple[int, ...]:
    """Return the cheapest covering family, given ``partners`` candidates per hash that match on the ``agreed`` bits."""
    num_free_bits = HASH_BITS - agreed.bit_count()
    if radius >= num_free_bits:
        return (0,)

    def estimate_cost(parts: int) -> float:
        mask_counts = [2**dim - 1 for dim in _shares(radius + 1, parts)]
        # Each mask selects slightly more than half of its part's bits.
        return sum(
            count
            * (
                row_cost
                + partners / 2 ** (num_free_bits / parts * (count + 1) / (2 * count))
            )
            for count in mask_counts
        )

    return covering_masks(radius, min(range(1, radius + 2), key=estimate_cost), agreed)


@cache
def covering_masks(radius: int, parts: int, agreed: int = 0) -> tuple[int, ...]:
    """Build masks that cover ``radius`` by assigning all but the ``agreed`` bits round-robin to ``parts`` parts.

    The parts have ``radius + 1`` dimensions in total, so by the pigeonhole principle some part has fewer
    differing bits than dimensions. Each bit in a part is assigned a binary vector. Some vector is orthogonal
    to those of all the differing bits, so its mask (the bits not orthogonal to it) excludes them all.
    """
    rng = random.Random(0)
    free_bits = [bit for bit in range(HASH_BITS) if not agreed >> bit & 1]
    masks = []
    for part, dim in enumerate(_shares(radius + 1, parts)):
        vectors = range(1, 2**dim)
        part_bits = free_bits[part::parts]
        assigned_vectors = rng.sample(vectors, len(vectors))
        for vector in vectors:
            odd_parity_bits = (
                bit
                for i, bit in enumerate(part_bits)
                if (assigned_vectors[i % len(assigned_vectors)] & vector).bit_count()
                % 2
            )
            masks.append(sum(1 << bit for bit in odd_parity_bits))
    return tuple(dict.fromkeys(masks))


def _shares(total: int, parts: int) -> list[int]:
    return [total // parts + (part < total % parts) for part in range(parts)]
