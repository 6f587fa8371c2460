"""The answer cache and the distance curve store.

For compatibility with downstream readers, both store cosine distance as a 32-bit float in a column
named ``cosinesimilarity``. Rows written by this library's searches are flagged with ``is_fresh``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions import is_finite
from framematch.functions.names import extract_video_id, start_second
from framematch.functions.vectors import round_to_six_decimals
from framematch.operators.ranking import top_k_per_key, latest_rows
from framematch.operators.search import MAX_VIDEOS
from framematch.operators.sequences import float_chunk_id, with_row_number
from framematch.sources.store import TableLayout, Store
from framematch.sources.tables import (
    FRAME_KEY,
    QUERY_KEY,
    SCHEMAS,
    SERIES_KEY,
    read_table_if_present,
)

# Upserts replace all of an image's matches together, so matches tied on distance do not overwrite each other.
CACHE_LAYOUT = TableLayout(
    f"{SCHEMAS['prior_matches']}, is_fresh boolean",
    key=("targetimagehash", "imagename"),
    many_per_key=True,
    order=("targetimagehash", "imagename", "cosinesimilarity"),
)
CURVE_LAYOUT = TableLayout(
    f"{SCHEMAS['prior_distances']}, is_fresh boolean", key=(*SERIES_KEY, "frametime")
)

_MATCH_ORDER = ("cosinesimilarity", *FRAME_KEY)
_STORED_NAMES = {"cosine_distance": "cosinesimilarity", "hamming": "hammingdistance"}


@dataclass(frozen=True)
class AnswerCache:
    """Match and curve stores under ``output``. On first write, each is seeded from its ``data_dir`` table, if any."""

    data_dir: str
    output: str

    def matches(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "prior_matches", CACHE_LAYOUT)

    def curves(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "prior_distances", CURVE_LAYOUT)

    def put(self, matches: DataFrame, curves: DataFrame) -> None:
        """Upsert matches and curves. Curves are written first so readers never see a match without its curve."""
        self.put_curves(curves)
        self.put_matches(matches)

    def put_matches(self, matches: DataFrame) -> Store:
        return self._upsert("prior_matches", CACHE_LAYOUT, to_cache_rows(matches))

    def put_curves(self, curves: DataFrame) -> Store:
        return self._upsert("prior_distances", CURVE_LAYOUT, to_curve_rows(curves))

    def _read(self, spark: SparkSession, table: str, layout: TableLayout) -> DataFrame:
        store = Store(spark, f"{self.output}/{table}", layout)
        seed_df = (
            None
            if store.writes()
            else read_table_if_present(spark, self.data_dir, table)
        )
        return (
            store.read()
            if seed_df is None
            else seed_df.withColumn("is_fresh", F.lit(False))
        )

    def _upsert(self, table: str, layout: TableLayout, rows: DataFrame) -> Store:
        store = Store(rows.sparkSession, f"{self.output}/{table}", layout)
        return store.upsert(
            rows,
            (
                None
                if store.writes()
                else read_table_if_present(store.spark, self.data_dir, table)
            ),
        )


def to_cache_rows(matches: DataFrame) -> DataFrame:
    """Rename the distance columns to match the cache schema and flag the rows as fresh."""
    return matches.withColumnsRenamed(_STORED_NAMES).withColumn("is_fresh", F.lit(True))


def to_curve_rows(curves: DataFrame) -> DataFrame:
    """Convert distance curves to curve store rows, keeping each curve's last frame per finite frame time."""
    return to_cache_rows(
        latest_rows(
            curves.filter(is_finite("frametime")), CURVE_LAYOUT.key, ["framenumber"]
        )
    )


def with_distances(stored_df: DataFrame) -> DataFrame:
    """Add ``hamming`` and ``cosine_distance`` to rows from either store, and fill null ``is_fresh`` with False.

    A 32-bit float preserves six decimal places in this range, so rounding restores fresh distances exactly.
    """
    distance = F.col("cosinesimilarity").cast("double")
    return stored_df.fillna(False, ["is_fresh"]).withColumns(
        {
            "hamming": F.col("hammingdistance"),
            "cosine_distance": F.when(
                F.col("is_fresh"), round_to_six_decimals(distance)
            ).otherwise(distance),
        }
    )


def cached_answers(cache: DataFrame) -> DataFrame:
    """Return the three nearest cached matches for each image, with their ``match_rank``."""
    return top_k_per_key(cache, QUERY_KEY, _MATCH_ORDER, MAX_VIDEOS, "match_rank")


def with_match_rank(cache: DataFrame) -> DataFrame:
    """Add ``match_rank``, ranking all of each image's cached matches by distance with no top-k limit."""
    ranked = with_row_number(
        cache,
        QUERY_KEY,
        _MATCH_ORDER,
        float_chunk_id("cosinesimilarity", 0.001),
        "match_rank",
    )
    return ranked.withColumn("match_rank", F.col("match_rank").cast("int"))


def with_playback(matches: DataFrame) -> DataFrame:
    """Add the ``video_id`` and ``start_second`` columns needed to play back a match."""
    return matches.withColumns(
        {
            "video_id": extract_video_id("videolink"),
            "start_second": start_second("frametime"),
        }
    )
