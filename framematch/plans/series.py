"""Jobs on distance series: the distances between one image and the frames of one video, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions import is_finite
from framematch.operators.cache import (
    CURVE_LAYOUT,
    AnswerCache,
    with_distances,
    with_match_rank,
)
from framematch.operators.joins import join_lookup
from framematch.operators.sequences import float_chunk_id
from framematch.plans.search import winner_distances
from framematch.sources.store import save_table, filter_by_values
from framematch.sources.tables import FRAME_KEY, SERIES_KEY, read_table
from framematch.workspace import materialize, resolve_output_folder

# Maps each output array used for charting to its source column.
_ARRAY_COLUMNS = {
    "times": "frametime",
    "distances": "hammingdistance",
    "cosinedistances": "cosinesimilarity",
}

PAGE_SECONDS = 600
ZOOM_SECONDS = 3


def paginate_series(points: DataFrame, page_seconds: float = PAGE_SECONDS) -> DataFrame:
    """Aggregate points into time-ordered arrays, one row per series and ``page`` of playback time."""
    sorted_points = F.sort_array(
        F.collect_list(F.struct(*_ARRAY_COLUMNS.values()))
    ).alias("ordered")
    pages = points.groupBy(
        *SERIES_KEY, float_chunk_id("frametime", page_seconds).alias("page")
    ).agg(sorted_points)
    array_exprs = (
        f"ordered.{column} AS {name}" for name, column in _ARRAY_COLUMNS.items()
    )
    return pages.selectExpr(
        *SERIES_KEY, "page", "bigint(size(ordered)) AS points", *array_exprs
    )


def collect_series(points: DataFrame) -> DataFrame:
    """Aggregate points into time-ordered arrays, one row per series.

    Pages are sorted in parallel and then concatenated, at 12 bytes per point. A series must still
    fit in one row; use `paginate_series` for videos with more than about ten million frames.
    """
    sorted_pages = F.sort_array(
        F.collect_list(F.struct("page", *_ARRAY_COLUMNS))
    ).alias("pages")
    series = (
        paginate_series(points)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("points").alias("points"), sorted_pages)
    )
    return series.selectExpr(
        *SERIES_KEY,
        "points",
        *(f"flatten(pages.{name}) AS {name}" for name in _ARRAY_COLUMNS),
    )


def get_series(
    points: DataFrame,
    videoname: str,
    targetimagehash: str,
    imagename: str,
    between: tuple[float, float] | None = None,
) -> DataFrame:
    """Return one series, optionally limited to the time range ``between``. Key values may contain any characters."""
    points = filter_by_values(
        points,
        videoname=videoname,
        targetimagehash=targetimagehash,
        imagename=imagename,
    )
    return collect_series(
        points
        if between is None
        else points.filter(F.col("frametime").between(*between))
    )


def distance_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each stored series as three time-ordered arrays and write the result to ``series`` as JSON Lines."""
    series = materialize(collect_series(read_table(spark, data_dir, "prior_distances")))
    save_table(
        series, f"{resolve_output_folder(spark, output)}/series", file_format="json"
    )
    return series


def distance_series_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored series into ten-minute pages so that charts can load videos of any length."""
    return paginate_series(read_table(spark, data_dir, "prior_distances"))


def series_around_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each stored series within three seconds of its cached match."""
    # Adding a time bucket to the join key reduces skew from long series and prunes points far from the match.
    radius_seconds = ZOOM_SECONDS + 1
    time_buckets = F.sequence(
        *(
            F.floor(
                (F.col("match_time") + sign * radius_seconds) / (2 * radius_seconds)
            )
            for sign in (-1, 1)
        )
    )
    matches = (
        with_match_rank(read_table(spark, data_dir, "prior_matches"))
        .filter(is_finite("frametime"))
        .selectExpr(*SERIES_KEY, "match_rank", "double(frametime) AS match_time")
        .withColumn("slot", F.explode(time_buckets))
    )
    points = read_table(spark, data_dir, "prior_distances").withColumn(
        "slot", float_chunk_id("frametime", 2 * radius_seconds)
    )
    return (
        join_lookup(points, matches, [*SERIES_KEY, "slot"])
        .selectExpr(
            "targetimagehash",
            "imagename",
            "match_rank",
            "frametime",
            "videoname",
            "frametime - match_time AS time_offset",
            "hammingdistance AS hamming",
            "cosinesimilarity AS cosine_distance",
        )
        .filter(F.abs("time_offset") <= ZOOM_SECONDS)
    )


def incomplete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached matches whose series is missing or partial, and orphaned series with no match."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("prior_distances", "frame_features", "prior_matches")
    )
    return find_incomplete_series(*tables)


def find_incomplete_series(
    points: DataFrame, frames: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return missing, partial and orphaned series with their ``points`` and ``missing_frames`` counts."""
    frames = frames.select(*FRAME_KEY)
    matches = matches.filter("videoname IS NOT NULL")
    points_per_frame = points.groupBy(*SERIES_KEY, "framenumber").agg(
        F.count("*").alias("points")
    )
    series_counts = (
        points_per_frame.join(
            frames.withColumn("covered", F.lit(True)), list(FRAME_KEY), "left"
        )
        .unionByName(
            matches.selectExpr(*SERIES_KEY, "true AS matched"), allowMissingColumns=True
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("points").alias("points"),
            F.count("covered").alias("covered"),
            F.count("matched").alias("matches"),
        )
    )
    status = (
        F.when(F.col("matches") == 0, "orphan")
        .when(F.col("points") == 0, "missing")
        .when(F.col("missing_frames") > 0, "partial")
    )
    return (
        join_lookup(
            series_counts,
            frames.groupBy("videoname").agg(F.count("*").alias("frames")),
            ["videoname"],
            "left",
        )
        .fillna(0)
        .withColumn("missing_frames", F.col("frames") - F.col("covered"))
        .select(*SERIES_KEY, status.alias("status"), "points", "missing_frames")
        .filter("status IS NOT NULL")
    )


def upsert_distances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the distance series of each image's top-ranked videos and return all rows in the series store."""
    store = AnswerCache(data_dir, resolve_output_folder(spark, output)).put_curves(
        winner_distances(spark, data_dir)
    )
    points = with_distances(store.read())
    return points.select(
        *CURVE_LAYOUT.key, "framenumber", "hamming", "cosine_distance", "is_fresh"
    )
