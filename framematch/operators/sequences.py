"""Window operations over ordered video frames that avoid putting a whole video into one task.

Each sequence is split into chunks that cover a fixed range of frame numbers. Window functions run
within each chunk, and a second window over one or two rows per chunk handles the chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framematch.limits import CHUNK_FRAMES
from framematch.operators.joins import join_lookup
from framematch.workspace import materialize

# Given the states of two adjacent rows, returns whether the second continues the run of the first.
RunPredicate = Callable[[Column, Column], Column]

# An aggregate function that can merge its own partial results, such as min or sum, and its input column.
RunAggregate = tuple[Callable[[Column], Column], Column]


def frame_chunk_id(spark: SparkSession) -> Column:
    """Return the ID of the chunk that contains ``framenumber``."""
    return F.expr(f"framenumber div {CHUNK_FRAMES.get(spark)}")


def float_chunk_id(value_col: str, chunk_width: float) -> Column:
    """Return the chunk ID for a float column. NaN sorts last, so it goes in the last chunk."""
    return F.floor(F.nanvl(F.col(value_col) / chunk_width, F.lit(float("inf"))))


def collapse_runs(
    frames: DataFrame,
    key: Sequence[str],
    state: Column,
    continues_run: RunPredicate,
    **aggregates: RunAggregate,
) -> DataFrame:
    """Aggregate each run of adjacent frames into one row. Frame numbers must be unique within a ``key``.

    The output columns are the key, ``first_frame``, ``last_frame``, ``frame_count``, the aggregates,
    and ``is_last``, which flags the last run of each sequence.
    """
    aggregates = {
        "first_frame": (F.min, F.col("framenumber")),
        "last_frame": (F.max, F.col("framenumber")),
        "frame_count": (F.sum, F.lit(1)),
        **aggregates,
    }
    partial_runs = (
        _number_runs_within_chunks(frames, key, state, continues_run)
        .groupBy(*key, "_stretch", "run")
        .agg(
            F.min_by("_state", "framenumber").alias("_first"),
            F.max_by("_state", "framenumber").alias("_last"),
            F.max("_at_border").alias("_at_border"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            ),
        )
    )
    # Only runs at a chunk boundary can merge. They share the null _lane partition; the rest are partitioned by chunk.
    window = Window.partitionBy(*key, "_lane").orderBy("first_frame")
    should_merge = (
        F.lag("_stretch").over(window) != F.col("_stretch")
    ) & continues_run(F.col("_before"), F.col("_first"))
    return (
        partial_runs.withColumn(
            "_lane", F.when(~F.col("_at_border"), F.col("_stretch"))
        )
        .withColumn("_before", F.lag("_last").over(window))
        .withColumns(
            {
                "_opens": _run_start_flag(should_merge),
                "is_last": F.lead("run").over(window).isNull() & F.col("_at_border"),
            }
        )
        .withColumn("run", F.sum("_opens").over(window))
        .groupBy(*key, "_lane", "run")
        .agg(
            *(
                agg_func(F.col(name)).alias(name)
                for name, (agg_func, _) in aggregates.items()
            ),
            F.max("is_last").alias("is_last"),
        )
        .drop("_lane", "run")
    )


def number_runs(
    frames: DataFrame, key: Sequence[str], state: Column, continues_run: RunPredicate
) -> DataFrame:
    """Add each frame's ``position`` in its sequence and its ``run`` number, both 1-based.

    A ``vector`` column may be part of the state, but is dropped from the output.
    """
    columns = [name for name in frames.columns if name != "vector"]
    boundary_state = F.when(F.col("_at_border"), F.col("_state")).alias("_state")
    chunked_frames = _number_runs_within_chunks(frames, key, state, continues_run)
    chunked_frames = materialize(
        chunked_frames.select(*columns, "_stretch", "position", "run", boundary_state)
    )
    chunk_boundaries = chunked_frames.filter(F.col("_state").isNotNull()).groupBy(
        *key, "_stretch"
    )
    cross_chunk_window = Window.partitionBy(*key).orderBy("_stretch")
    offsets = (
        chunk_boundaries.agg(
            F.max("position").alias("_frames"),
            F.max("run").alias("_runs"),
            F.min_by("_state", "position").alias("_first"),
            F.max_by("_state", "position").alias("_last"),
        )
        .withColumn("_before", F.lag("_last").over(cross_chunk_window))
        .withColumn(
            "_new_runs",
            F.col("_runs")
            - 1
            + _run_start_flag(continues_run(F.col("_before"), F.col("_first"))),
        )
        .select(
            *key,
            "_stretch",
            (F.sum("_frames").over(cross_chunk_window) - F.col("_frames")).alias(
                "_frames_before"
            ),
            (F.sum("_new_runs").over(cross_chunk_window) - F.col("_runs")).alias(
                "_runs_before"
            ),
        )
        .filter("_frames_before > 0")
    )
    return join_lookup(chunked_frames, offsets, [*key, "_stretch"], "left").select(
        *columns,
        (F.col("position") + F.coalesce("_frames_before", F.lit(0))).alias("position"),
        (F.col("run") + F.coalesce("_runs_before", F.lit(0))).alias("run"),
    )


def with_row_number(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    chunk_id: Column,
    output_col: str,
    in_ranges: bool = False,
) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``. ``chunk_id`` must be non-decreasing in ``order_by``.

    With ``in_ranges``, the single shuffle this requires leaves the rows range-partitioned by key and sort order.
    """
    chunk_key = [*key, "_stretch"]
    rows = rows.withColumn("_stretch", chunk_id)
    preceding_count = F.sum("count").over(
        Window.partitionBy(*key).orderBy("_stretch")
    ) - F.col("count")
    offsets = (
        rows.groupBy(*chunk_key)
        .count()
        .select(*chunk_key, preceding_count.alias("_before"))
        .filter("_before > 0")
    )
    rows = join_lookup(rows, offsets, chunk_key, "left")
    row_number = F.row_number().over(
        Window.partitionBy(*chunk_key).orderBy(*order_by)
    ) + F.coalesce("_before", F.lit(0))
    numbered = (rows.repartitionByRange(*chunk_key) if in_ranges else rows).withColumn(
        output_col, row_number
    )
    return numbered.drop("_stretch", "_before")


def with_next_value(
    rows: DataFrame,
    key: Sequence[str],
    value_col: str,
    chunk_width: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the next larger ``value_col`` for the same key, or null if there is none.

    Values must be longs that are unique within a key. ``chunk_width`` is the range of values that one task sorts.
    """
    chunk_key = [*key, "_stretch"]
    rows = rows.withColumn("_stretch", F.expr(f"{value_col} div {chunk_width}"))
    next_chunk_min = (
        F.lead("_lowest")
        .over(Window.partitionBy(*key).orderBy("_stretch"))
        .alias("_following")
    )
    boundaries = (
        rows.groupBy(*chunk_key)
        .agg(F.min(value_col).alias("_lowest"))
        .select(*chunk_key, next_chunk_min)
        .dropna()
    )
    next_in_chunk = F.lead(value_col).over(
        Window.partitionBy(*chunk_key).orderBy(value_col)
    )
    joined = join_lookup(rows, boundaries, chunk_key, "left")
    return joined.withColumn(output_col, F.coalesce(next_in_chunk, "_following")).drop(
        "_stretch", "_following"
    )


def _number_runs_within_chunks(
    frames: DataFrame, key: Sequence[str], state: Column, continues_run: RunPredicate
) -> DataFrame:
    chunk_window = Window.partitionBy(*key, "_stretch").orderBy("framenumber")
    cumulative_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        "position": F.row_number().over(chunk_window),
        "_before": F.lag("_state").over(chunk_window),
        "_at_end": F.lead("framenumber").over(chunk_window).isNull(),
    }
    return (
        frames.withColumns(
            {"_stretch": frame_chunk_id(frames.sparkSession), "_state": state}
        )
        .withColumns(window_columns)
        .withColumn(
            "_opens", _run_start_flag(continues_run(F.col("_before"), F.col("_state")))
        )
        .withColumns(
            {
                "run": F.sum("_opens").over(cumulative_window),
                "_at_border": F.expr("position = 1 OR _at_end"),
            }
        )
    )


def _run_start_flag(is_continuation: Column) -> Column:
    """Return 0 where ``is_continuation`` is true, and 1 where it is false or null (no previous row)."""
    return F.when(is_continuation, 0).otherwise(1)
