"""Incremental writes to the frame store, which may be late, duplicated or missing a key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.operators.joins import join_lookup, filter_by_keys
from framematch.operators.ranking import latest_rows
from framematch.operators.sequences import with_next_value
from framematch.sources.folders import Folder
from framematch.sources.store import TableLayout, Store
from framematch.sources.tables import (
    FRAME_KEY,
    FRAME_SCHEMA,
    SCHEMAS,
    read_rows,
    get_table_version,
)
from framematch.workspace import materialize, materialize_and_measure

WRITE_ORDER = ("written_at", "write_id")

# A frame store in which an older write never overwrites a newer one.
WRITTEN_FRAME_LAYOUT = TableLayout(
    f"{FRAME_SCHEMA}, write_id bigint, written_at timestamp",
    key=FRAME_KEY,
    version=WRITE_ORDER,
)

_APPLIED_LAYOUT = TableLayout("write_id bigint", key=("write_id",))
_MINUTE_MICROS = 60_000_000
_MAX_VALID_TO = (1 << 63) - 1


def has_frame_key() -> Column:
    """Return a predicate that is true when both ``videoname`` and ``framenumber`` are non-null."""
    return F.col("videoname").isNotNull() & F.col("framenumber").isNotNull()


def latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each frame."""
    return latest_rows(writes.filter(has_frame_key()), FRAME_KEY, WRITE_ORDER)


def apply_new_writes(
    spark: SparkSession,
    location: str,
    checkpoint_dir: str,
    apply_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``apply_batch`` with the unprocessed writes at ``location``, tracking progress in ``checkpoint_dir``.

    No rows are read if the table is unchanged. Delivery is at-least-once: writes may be replayed after an interruption.
    """
    checkpoint = Folder(spark, checkpoint_dir)
    marker = f"caught_up/{get_table_version(spark, location)}"
    if not checkpoint.has(marker):
        writes = read_rows(spark, location, SCHEMAS["frame_writes"])
        applied_store = Store(
            spark, f"{checkpoint_dir}/applied_writes", _APPLIED_LAYOUT
        )
        new_ids = materialize_and_measure(
            writes.select("write_id")
            .distinct()
            .join(applied_store.read(), "write_id", "left_anti")
        )
        apply_batch(filter_by_keys(writes, new_ids))
        applied_store.upsert(new_ids.rows)
        checkpoint.write_text(marker, "")


def build_frame_history(frames: DataFrame, writes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each frame, with each version's ``write_id`` (null for the original).

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), in epoch microseconds.
    """
    timestamped_writes = (
        writes.filter(has_frame_key())
        .withColumn("valid_from", F.unix_micros("written_at"))
        .drop("written_at")
    )
    changes = materialize(
        latest_rows(timestamped_writes, [*FRAME_KEY, "valid_from"], ["write_id"])
    )
    first_change = changes.groupBy(*FRAME_KEY).agg(
        F.min("valid_from").alias("valid_to")
    )
    write_versions = with_next_value(
        changes, FRAME_KEY, "valid_from", _MINUTE_MICROS, "valid_to"
    )
    history = join_lookup(frames, first_change, FRAME_KEY, "left").unionByName(
        write_versions, allowMissingColumns=True
    )
    return history.fillna({"valid_from": -_MAX_VALID_TO, "valid_to": _MAX_VALID_TO})


def update_frame_history(history: DataFrame, writes: DataFrame) -> DataFrame:
    """Return all versions of only the frames affected by ``writes``, given ``history`` from `build_frame_history`."""
    affected_keys = materialize_and_measure(
        writes.filter(has_frame_key()).select(*FRAME_KEY).distinct()
    )
    existing_versions = materialize(filter_by_keys(history, affected_keys))
    is_original = F.col("valid_from") == -_MAX_VALID_TO
    previous_writes = existing_versions.filter(~is_original).withColumn(
        "written_at", F.timestamp_micros("valid_from")
    )
    original_frames = existing_versions.filter(is_original).drop(
        "write_id", "valid_from", "valid_to"
    )
    return build_frame_history(
        original_frames, previous_writes.select(*writes.columns).union(writes)
    )
