"""Jobs that write to the frame stores: upserts, write history, snapshots and migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.hashes import hash_to_hex
from framematch.operators.frames import is_searchable, scannable_frames
from framematch.operators.matrices import map_vectors
from framematch.operators.sequences import frame_chunk_id, with_row_number
from framematch.operators.writes import (
    WRITTEN_FRAME_LAYOUT,
    has_frame_key,
    latest_writes,
)
from framematch.sources.journal import Journal
from framematch.sources.store import TableLayout, Store, load_table, save_table
from framematch.sources.tables import FRAME_KEY, FRAME_SCHEMA, SCHEMAS, read_table
from framematch.workspace import materialize, resolve_output_folder, run_concurrently

SNAPSHOT_LAYOUT = TableLayout(
    f"{FRAME_SCHEMA}, frame_position bigint, shelf int", key=FRAME_KEY, split_by="shelf"
)
MIGRATED_LAYOUT = TableLayout(
    f"{FRAME_SCHEMA}, origin string, needs_extraction boolean", key=FRAME_KEY
)

_NUM_PARTITIONS = 16
_DAY_MICROS = 86_400_000_000


def upsert_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest write for each frame into the frame store and return the store's contents."""
    output = resolve_output_folder(spark, output)
    writes = read_table(spark, data_dir, "frame_writes")
    store = Store(spark, f"{output}/frame_features", WRITTEN_FRAME_LAYOUT)
    run_concurrently(
        spark,
        lambda: store.upsert(
            latest_writes(writes), read_table(spark, data_dir, "frame_features")
        ),
        lambda: save_table(
            writes.filter(~has_frame_key()), f"{output}/rejected_writes"
        ),
    )
    return store.read().drop("written_at")


def append_frame_writes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new writes to the history, deduplicated by ``write_id``, and summarise the history by UTC day."""
    journal = Journal(
        spark,
        f"{resolve_output_folder(spark, output)}/write_history",
        SCHEMAS["frame_writes"],
    )
    writes = (
        read_table(spark, data_dir, "frame_writes")
        .filter(has_frame_key())
        .dropDuplicates(["write_id"])
    )
    history = journal.append_new(writes, "write_id").read()

    utc_date = F.date_from_unix_date(
        F.floor(F.unix_micros("written_at").cast("decimal(20,0)") / _DAY_MICROS).cast(
            "int"
        )
    )
    daily_frame_writes = history.groupBy(*FRAME_KEY, utc_date.alias("write_day")).agg(
        F.count("*").alias("writes")
    )
    is_first_write_day = F.expr(
        "write_day = min(write_day) OVER (PARTITION BY videoname, framenumber)"
    )
    return (
        daily_frame_writes.withColumn("is_first", is_first_write_day)
        .groupBy("write_day")
        .agg(
            F.sum("writes").alias("write_count"),
            F.countDistinct("videoname").alias("video_count"),
            F.count("*").alias("frame_count"),
            F.count_if("is_first").alias("first_writes"),
        )
    )


def build_search_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the searchable frames, normalised and sorted, to ``search_snapshot`` and quarantine the rest."""
    output = resolve_output_folder(spark, output)
    frames = read_table(spark, data_dir, "frame_features")
    normalized_frames = map_vectors(
        scannable_frames(frames),
        lambda unit_vectors: [unit_vectors.astype("float32")],
        False,
        histogramvector="array<float>",
    ).withColumn("hashvalue", hash_to_hex("bits"))

    def write_snapshot() -> Store:
        snapshot_frames = materialize(
            normalized_frames.withColumn("shelf", _partition_id(F.col("videoname")))
        )
        numbered_frames = with_row_number(
            snapshot_frames,
            ["shelf", "videoname"],
            ["framenumber"],
            frame_chunk_id(spark),
            "frame_position",
            in_ranges=True,
        )
        return Store(spark, f"{output}/search_snapshot", SNAPSHOT_LAYOUT).replace(
            numbered_frames, in_ranges=True
        )

    rejected_frames = frames.filter(~is_searchable())
    snapshot, _ = run_concurrently(
        spark,
        write_snapshot,
        lambda: save_table(rejected_frames, f"{output}/unsearchable_frames"),
    )
    return snapshot.read().drop("shelf")


def read_snapshot_video(
    spark: SparkSession, snapshot_path: str, videoname: str
) -> DataFrame:
    """Read one video from a snapshot in frame order, using partition and row group pruning."""
    partition_frames = load_table(spark, snapshot_path).filter(
        F.col("shelf") == _partition_id(F.lit(videoname))
    )
    return (
        partition_frames.filter(F.col("videoname") == videoname)
        .drop("shelf")
        .orderBy("framenumber")
    )


def migrate_legacy_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the legacy hash-only store into the frame store, flagging frames whose features need re-extraction."""
    current = read_table(spark, data_dir, "frame_features")
    legacy = read_table(spark, data_dir, "legacy_frames")
    merged = (
        _join_current_and_legacy(
            current,
            legacy.withColumn("histogramvector", F.lit(None).cast("array<float>")),
        )
        .selectExpr(
            "coalesce(current, legacy) AS frame",
            "CASE WHEN current IS NULL THEN 'legacy' WHEN legacy IS NULL THEN 'current' ELSE 'both' END AS origin",
        )
        .select("frame.*", "origin")
        .withColumn("needs_extraction", ~is_searchable())
    )
    return (
        Store(
            spark,
            f"{resolve_output_folder(spark, output)}/frame_features",
            MIGRATED_LAYOUT,
        )
        .replace(merged)
        .read()
    )


def _join_current_and_legacy(current: DataFrame, legacy: DataFrame) -> DataFrame:
    def nest_as_struct(frames: DataFrame, struct_col: str) -> DataFrame:
        return frames.select(*FRAME_KEY, F.struct("*").alias(struct_col))

    return nest_as_struct(current, "current").join(
        nest_as_struct(legacy, "legacy"), list(FRAME_KEY), "full"
    )


def _partition_id(videoname: Column) -> Column:
    return F.pmod(F.xxhash64(videoname), F.lit(_NUM_PARTITIONS)).cast("int")
