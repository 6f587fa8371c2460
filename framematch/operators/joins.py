"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.limits import BROADCAST_BYTES, SLICE_ROWS
from framematch.workspace import MeasuredDataFrame, materialize_and_measure

# Rows per key are estimated from a sample, sized so that a key filling one salt bucket yields about this many rows.
_SAMPLED_PER_SLICE = 32

# Maximum number of values to put in an IN filter, which enables file skipping.
MOST_LISTED_VALUES = 1_000

_IN_AND_OUT = ("left_semi", "left_anti")


def broadcast_if_small(table: MeasuredDataFrame) -> DataFrame:
    """Hint a broadcast join if ``table`` is small enough, and a sort-merge join otherwise."""
    return (
        F.broadcast(table.rows) if fits_broadcast(table) else table.rows.hint("merge")
    )


def fits_broadcast(table: MeasuredDataFrame, copies: int = 1) -> bool:
    """Return whether ``copies`` times the size of ``table`` is within the broadcast threshold."""
    return table.size_bytes * copies <= BROADCAST_BYTES.get(table.rows.sparkSession)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | MeasuredDataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` of any size that has few rows per key.

    The lookup is measured first. A small one is broadcast to avoid shuffling ``rows``; a large
    one falls back to `salted_join`. ``how`` is inner, left, left_semi or left_anti.
    """
    table = (
        lookup
        if isinstance(lookup, MeasuredDataFrame)
        else materialize_and_measure(lookup)
    )
    if fits_broadcast(table):
        return rows.join(F.broadcast(table.rows), list(on), how)
    return salted_join(rows, table.rows, on, how)


def filter_by_keys(rows: DataFrame, keys: MeasuredDataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``. Enables file skipping on data range-partitioned by the first key column."""
    leading_column = keys.rows.columns[0]
    values = (
        keys.rows.select(leading_column)
        .distinct()
        .limit(MOST_LISTED_VALUES + 1)
        .collect()
    )
    if len(values) <= MOST_LISTED_VALUES:
        pushdown_filter = F.col(leading_column).isin([value for (value,) in values])
    else:
        pushdown_filter = F.col(leading_column).between(
            *keys.rows.agg(F.min(leading_column), F.max(leading_column)).first()
        )
    return join_lookup(
        rows.filter(pushdown_filter), keys, keys.rows.columns, "left_semi"
    )


def split_by_keys(
    rows: DataFrame, keys: MeasuredDataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that match ``keys`` and those that do not.

    If the keys are too large to broadcast but their hashes are not, only rows with a matching hash are shuffled.
    """
    key_cols, candidates, ruled_out = keys.rows.columns, rows, []
    hashes = MeasuredDataFrame(
        keys.rows.select(F.xxhash64(*key_cols).alias("_key_hash")),
        keys.row_count,
        16 * keys.row_count,
    )
    if fits_broadcast(hashes) and not fits_broadcast(keys):
        hashed = rows.withColumn("_key_hash", F.xxhash64(*key_cols))
        candidates, *ruled_out = (
            join_lookup(hashed, hashes, ["_key_hash"], how).drop("_key_hash")
            for how in _IN_AND_OUT
        )
    matched, unmatched = (
        join_lookup(candidates, keys, key_cols, how).select(*rows.columns)
        for how in _IN_AND_OUT
    )
    return matched, reduce(DataFrame.unionByName, ruled_out, unmatched)


def adaptive_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_lookup`, but lazy: adaptive query execution (AQE) decides whether to broadcast and handles skew.

    AQE splits skewed partitions only when both join inputs are plain shuffles. The rebalance hint stops
    the join from reusing the shuffle of a final aggregation in ``lookup`` instead.
    """
    return rows.join(lookup.hint("rebalance"), list(on), how)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    slice_rows: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run a shuffle join that splits each hot key of ``rows`` into salt buckets of about ``slice_rows`` rows.

    In ``other``, only rows with a hot key are replicated, once per salt. A row's salt is a hash of its
    content, so a retried task sends it to the same partition.
    """
    on = list(on)
    slice_rows = slice_rows or SLICE_ROWS.get(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_SLICE / slice_rows)
    salts_needed = (
        F.ceil(F.count("*") / (fraction * slice_rows)).cast("int").alias("_salts")
    )
    hot_keys = materialize_and_measure(
        rows.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg(salts_needed)
        .filter("_salts > 1")
    )
    if hot_keys.row_count:
        num_salts = F.coalesce("_salts", F.lit(1))
        row_salt = F.pmod(F.xxhash64(*rows.columns), num_salts).cast("int")
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        rows = (
            rows.join(broadcast_if_small(hot_keys), on, "left")
            .withColumn("_salt", row_salt)
            .drop("_salts")
        )
        other = (
            other.join(broadcast_if_small(hot_keys), on, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        on.append("_salt")
    if partitions:
        rows = rows.repartition(partitions, *on)
        other = other.repartition(partitions, *on)
    return rows.join(other.hint("merge"), on, how).drop("_salt")
