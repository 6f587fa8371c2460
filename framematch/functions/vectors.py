"""Column expressions for feature vectors (colour histograms and model embeddings) stored as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from framematch.functions import as_column

HISTOGRAM_SIZE = 96
EMBEDDING_SIZE = 128

# Cosine distances are rounded to six decimals so that summation order does not affect rankings.
DISTANCE_STEPS = 1_000_000


def is_usable(col_name: str, size: int = HISTOGRAM_SIZE) -> Column:
    """Return true if the vector has exactly ``size`` finite, non-null elements, not all zero. Never returns null."""
    # Unlike higher-order functions, these support codegen. The NaN check returns null on a null element.
    max_abs = f"greatest(array_max({col_name}), -array_min({col_name}))"
    return F.expr(
        f"(size({col_name}) = {size} AND NOT array_contains({col_name}, float('NaN'))"
        f" AND {max_abs} NOT IN (0, float('Infinity'))) IS TRUE"
    )


def squared_norm(vector: Column | str) -> Column:
    """Compute the squared L2 norm in double precision."""
    return F.aggregate(vector, F.lit(0.0), _add_square)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision, or null if the lengths differ."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def unit_vector(vector: Column | str) -> Column:
    """Scale a vector to unit L2 norm, returning 32-bit floats."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        _add_square,
        lambda sum_squares: F.transform(
            vector, lambda x: F.try_divide(x, F.sqrt(sum_squares)).cast("float")
        ),
    )


def round_to_six_decimals(col: Column | str) -> Column:
    """Round to six decimals, returning a double that is never negative zero."""
    return F.rint(as_column(col).cast("double") * DISTANCE_STEPS) / DISTANCE_STEPS + 0.0


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity, or null if either vector is zero or the lengths differ."""
    return F.try_divide(
        dot(left, right), F.sqrt(squared_norm(left) * squared_norm(right))
    )


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """Return one minus the cosine similarity, rounded to six decimals."""
    return round_to_six_decimals(1 - cosine_similarity(left, right))


def vector_digest(vector: Column | str) -> Column:
    """Hash a vector to a 128-bit grouping or join key, about a twentieth of its size."""
    return F.struct(
        *(
            F.xxhash64(F.lit(seed), vector).alias(field)
            for seed, field in enumerate(("high", "low"))
        )
    )


def vector_argmax(vector: Column | str) -> Column:
    """Return the zero-based index of the largest element, taking the first on ties."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def vector_sum(col_name: str, size: int) -> Column:
    """Sum an array column element-wise across rows, with partial aggregation before the shuffle."""
    return F.expr(
        "array({})".format(", ".join(f"sum(`{col_name}`[{i}])" for i in range(size)))
    )


def _add_square(total: Column, entry: Column) -> Column:
    return total + entry.cast("double") * entry
