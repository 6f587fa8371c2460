"""Maintain search results incrementally as frames are written, without rescanning the whole store.

Each query is stored with its histogram and a *shortlist*: its candidates plus some spare frames. Every
frame outside the shortlist is further away than its last entry. A refresh drops overwritten frames
and merges in newly written ones up to that cutoff. The frame store is rescanned only for queries
left with too few candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.operators.frames import scannable_frames
from framematch.operators.joins import join_lookup, filter_by_keys
from framematch.operators.search import MAX_CANDIDATES, MAX_VIDEOS, find_nearest_frames
from framematch.operators.writes import WRITTEN_FRAME_LAYOUT, latest_writes
from framematch.sources.store import TableLayout, Store
from framematch.sources.tables import FRAME_KEY, QUERY_KEY
from framematch.workspace import (
    materialize,
    materialize_with_aggregates,
    materialize_and_measure,
)

# The field order determines the sort order of shortlist entries.
_FRAME_FIELDS = ("cosine_distance", *FRAME_KEY, "frametime", "hamming", "write_id")
_FRAME_ARRAY_TYPE = (
    "array<struct<cosine_distance: double, videoname: string, framenumber: bigint, "
    "frametime: float, hamming: int, write_id: bigint>>"
)
_LAYOUT = TableLayout(
    "imagename string, targetimagehash string, query_bits bigint, query_vector array<float>, "
    f"shortlist {_FRAME_ARRAY_TYPE}, lists_all boolean, first_answer {_FRAME_ARRAY_TYPE}",
    key=QUERY_KEY,
)
_QUERY_COLUMNS = (*QUERY_KEY, "query_bits", "query_vector")
_IS_FIRST_PER_VIDEO = f"(frame, n) -> n < {MAX_CANDIDATES} AND array_position(shortlist.videoname, frame.videoname) = n + 1"
_TOP_MATCHES_EXPR = f"slice(filter(shortlist, {_IS_FIRST_PER_VIDEO}), 1, {MAX_VIDEOS})"


class MaterializedAnswers:
    """Search results stored in ``folder``, covering the ``frames`` table and all writes applied by `refresh`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        frames: DataFrame,
        spare_frames: int = MAX_CANDIDATES,
    ):
        self._frames = frames
        self._length = MAX_CANDIDATES + spare_frames
        self._store = Store(spark, f"{folder}/shortlists", _LAYOUT)
        self._written = Store(spark, f"{folder}/written_frames", WRITTEN_FRAME_LAYOUT)

    def add(self, queries: DataFrame) -> None:
        """Search and upsert the queries that are new or whose histogram changed. ``queries`` must be distinct."""
        new_queries = materialize_and_measure(
            queries.select(*_QUERY_COLUMNS).join(
                self._store.read(), list(_QUERY_COLUMNS), "left_anti"
            )
        )
        if new_queries.row_count:
            self._store.upsert(
                self._searched(new_queries.rows).withColumn(
                    "first_answer", F.expr(_TOP_MATCHES_EXPR)
                )
            )

    def refresh(self, writes: DataFrame) -> int:
        """Apply writes, which may be out of order or replayed. Return the number of queries that needed a rescan."""
        latest = materialize(latest_writes(writes))
        updated_keys = materialize_and_measure(latest.select(*FRAME_KEY))
        stored = self._store.read()
        updated_frames = filter_by_keys(
            self._written.upsert(latest).read(), updated_keys
        )
        unchanged = join_lookup(
            stored.select(*QUERY_KEY, F.inline("shortlist")),
            updated_keys,
            FRAME_KEY,
            "left_anti",
        )
        merged = _with_frame_lists(
            stored, unchanged.unionByName(self._nearest(updated_frames, stored))
        )
        frames_within_cutoff = F.expr(
            "IF(lists_all, frames, filter(frames, frame -> frame <= element_at(shortlist, -1)))"
        )
        is_exhaustive = F.col("lists_all") & (F.size("frames") < self._length)
        merged = merged.withColumns(
            {
                "shortlist": F.slice(frames_within_cutoff, 1, self._length),
                "lists_all": is_exhaustive,
            }
        )

        needs_rescan = ~F.col("lists_all") & (F.size("shortlist") < MAX_CANDIDATES)
        merged, totals = materialize_with_aggregates(
            merged.drop("frames"), short=F.count_if(needs_rescan)
        )
        if totals["short"]:
            merged = merged.filter(~needs_rescan).unionByName(
                self._searched(merged.filter(needs_rescan))
            )
        self._store.upsert(merged)
        return totals["short"]

    def matches(self) -> DataFrame:
        """Return one row per query and match, with its ``match_rank`` and its ``old_rank`` from the initial search."""
        answers = self._store.read().selectExpr(
            *QUERY_KEY,
            "first_answer",
            f"posexplode({_TOP_MATCHES_EXPR}) AS (place, frame)",
        )
        is_same_frame = "old -> old.videoname = frame.videoname AND old.framenumber = frame.framenumber"
        old_rank = f"int(nullif(array_position(transform(first_answer, {is_same_frame}), true), 0)) AS old_rank"
        return answers.selectExpr(
            *QUERY_KEY, "place + 1 AS match_rank", "frame.*", old_rank
        )

    def _searched(self, queries: DataFrame) -> DataFrame:
        written = self._written.read()
        unchanged = join_lookup(
            self._frames, written.select(*FRAME_KEY), FRAME_KEY, "left_anti"
        )
        results = _with_frame_lists(
            queries,
            self._nearest(
                unchanged.unionByName(written, allowMissingColumns=True), queries
            ),
        )
        shortlist_columns = {
            "shortlist": F.col("frames"),
            "lists_all": F.size("frames") < self._length,
        }
        return results.withColumns(shortlist_columns).drop("frames")

    def _nearest(self, frames: DataFrame, queries: DataFrame) -> DataFrame:
        frames = scannable_frames(frames).select(
            *FRAME_KEY, "frametime", "write_id", "bits", "vector"
        )
        return find_nearest_frames(
            frames, queries.select(*_QUERY_COLUMNS), candidates=self._length
        ).select(*QUERY_KEY, *_FRAME_FIELDS)


def _with_frame_lists(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    frame_lists = candidates.groupBy(*QUERY_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*_FRAME_FIELDS))).alias("frames")
    )
    return queries.join(frame_lists, list(QUERY_KEY), "left").withColumn(
        "frames", F.coalesce("frames", F.array())
    )
