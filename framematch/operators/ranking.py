"""Window-based selection of the top-k, latest or earliest rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in ``rank_column``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def top_k_distinct_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    distinct_column: str,
    k: int,
    rank_column: str,
) -> DataFrame:
    """Deduplicate on ``distinct_column`` within each key, keeping the first row, then apply `top_k_per_key`."""
    deduplicated = top_k_per_key(
        rows, [*key, distinct_column], order_by, 1, "_place"
    ).drop("_place")
    return top_k_per_key(deduplicated, key, order_by, k, rank_column)


def latest_rows(
    rows: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``version_columns``."""
    return top_k_per_key(
        rows, key, [F.desc(name) for name in version_columns], 1, "_place"
    ).drop("_place")


def earliest_rows(
    rows: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key according to ``version_columns``."""
    return top_k_per_key(rows, key, version_columns, 1, "_place").drop("_place")
