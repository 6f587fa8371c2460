"""Downsample videos by dropping frames that are near-duplicates of the last retained frame.

The algorithm is sequential, but a chunk depends on earlier frames only through its *anchor*: the
last retained frame. Chunks are processed in parallel from estimated anchors, and only those whose
anchor changes are recomputed. Results from different anchors converge at the first scene cut, so two
passes usually suffice for a video of any length. The output always matches a single sequential pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framematch.functions import eval_once_sql
from framematch.functions.hashes import SIMILAR_BITS
from framematch.operators.joins import join_lookup
from framematch.operators.sequences import frame_chunk_id
from framematch.workspace import materialize, materialize_with_aggregates

_CHUNK_KEY = ["videoname", "_stretch"]


def downsample_by_hash(frames: DataFrame, radius: int = SIMILAR_BITS) -> DataFrame:
    """Return the retained frames as ``videoname``, ``framenumber``, ``bits``, ``covers`` and ``last_covered``.

    A frame is retained if its Hamming distance from the video's last retained frame exceeds ``radius``.
    ``covers`` counts the frame itself and the dropped frames that follow it.
    """
    sorted_frames = F.sort_array(F.collect_list(F.struct("framenumber", "bits"))).alias(
        "frames"
    )
    chunk_id = frame_chunk_id(frames.sparkSession).alias("_stretch")
    chunks = materialize(frames.groupBy("videoname", chunk_id).agg(sorted_frames))
    anchored_chunks = join_lookup(
        chunks, _resolve_anchors(chunks, radius), _CHUNK_KEY, "left"
    )
    return (
        _downsample_chunks(anchored_chunks, radius)
        .groupBy("videoname", "framenumber", "bits")
        .agg(
            F.sum("covers").alias("covers"), F.max("last_covered").alias("last_covered")
        )
    )


def _resolve_anchors(chunks: DataFrame, radius: int) -> DataFrame:
    """Compute the ``anchor`` of each chunk in multi-chunk videos, iterating until convergence."""
    video_window = Window.partitionBy("videoname")
    preceding_window = video_window.orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    null_frame = F.lit(None).cast("struct<framenumber:bigint,bits:bigint>")
    anchors = chunks.select(
        *_CHUNK_KEY,
        null_frame.alias("anchor"),
        null_frame.alias("last_kept"),
        (F.count("*").over(video_window) > 1).alias("stale"),
    ).filter("stale")
    while True:
        anchors, totals = materialize_with_aggregates(
            anchors, stale=F.count_if("stale")
        )
        if not totals["stale"]:
            return anchors.select(*_CHUNK_KEY, "anchor")
        downsampled = _downsample_chunks(
            join_lookup(chunks, anchors.filter("stale"), _CHUNK_KEY), radius
        )
        last_frames = downsampled.groupBy(*_CHUNK_KEY).agg(
            F.max(F.struct("framenumber", "bits")).alias("end")
        )
        # last_kept is null for a chunk that retains nothing, so an anchor propagates across a static scene in one pass.
        last_kept = F.when(F.col("stale"), F.nullif("end", "anchor")).otherwise(
            F.col("last_kept")
        )
        anchors = (
            anchors.join(last_frames, _CHUNK_KEY, "left")
            .withColumn("last_kept", last_kept)
            .withColumn(
                "guess", F.last("last_kept", ignorenulls=True).over(preceding_window)
            )
            .selectExpr(
                *_CHUNK_KEY,
                "guess AS anchor",
                "last_kept",
                "NOT guess <=> anchor AS stale",
            )
        )


def _downsample_chunks(chunks: DataFrame, radius: int) -> DataFrame:
    """Return each chunk's anchor and retained frames, with their coverage within that chunk."""
    anchored_frames_sql = "IF(anchor IS NULL, frames, concat(array(anchor), frames))"
    # Appending to an array copies it, so track retained frames in bitmasks of 64 frames per entry.
    bitmasks_sql = f"""aggregate(
        sequence(0, size(frames) - 1, 64),
        CAST(array() AS array<struct<leader: bigint, kept: bigint>>),
        (entries, start) -> array_append(entries, aggregate(
            sequence(start, least(start + 63, size(frames) - 1)),
            named_struct('leader', try_element_at(entries, -1).leader, 'kept', 0L),
            (entry, place) -> IF(
                bit_count(entry.leader ^ frames[place].bits) <= {radius},
                entry,
                named_struct('leader', frames[place].bits, 'kept', entry.kept | shiftleft(1L, place - start))))))"""
    kept_indices_sql = "filter(sequence(0, size(frames) - 1), place -> bit_get(entries[int(place div 64)].kept, place % 64) = 1)"
    end_index_sql = "coalesce(get(kept, rank + 1), size(frames))"
    coverage_sql = f"""transform(kept, (place, rank) -> named_struct(
        'framenumber', frames[place].framenumber,
        'bits', frames[place].bits,
        'covers', {end_index_sql} - place - int(place = 0 AND anchor IS NOT NULL),
        'last_covered', frames[{end_index_sql} - 1].framenumber))"""
    return (
        chunks.selectExpr(
            *_CHUNK_KEY, "anchor", eval_once_sql(anchored_frames_sql, "frames")
        )
        .selectExpr("*", eval_once_sql(bitmasks_sql, "entries"))
        .selectExpr("*", eval_once_sql(kept_indices_sql, "kept"))
        .selectExpr(*_CHUNK_KEY, f"inline({coverage_sql})")
    )
