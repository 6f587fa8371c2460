"""Column expressions, plus NumPy helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def eval_once_sql(expr: str, alias: str) -> str:
    """Wrap an expensive SQL expression in a generator so that downstream filters do not re-evaluate it."""
    return f"explode(array({expr})) AS {alias}"


def to_ddl(columns: Mapping[str, str] | Iterable[tuple[str, str]]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in dict(columns).items())


def is_finite(col: Column | str) -> Column:
    """Return true if the value is not null, infinite or NaN (which Spark sorts above infinity)."""
    return F.coalesce(F.abs(col) < float("inf"), F.lit(False))
