"""Jobs that serve cached answers, fall back to a search on a cache miss, and update the cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.operators.cache import (
    AnswerCache,
    cached_answers,
    with_distances,
    with_match_rank,
    with_playback,
)
from framematch.operators.decoding import Decoder, archived_raw_decoder
from framematch.operators.joins import join_lookup
from framematch.operators.ranking import earliest_rows, top_k_distinct_per_key
from framematch.operators.requests import get_requested_images
from framematch.operators.search import MAX_VIDEOS, compute_distance_series, search
from framematch.operators.top_k import HAMMING
from framematch.operators.uploads import UPLOAD_ORDER, decode_uploads
from framematch.plans.inputs import (
    read_hash_queries,
    read_hashed_frames,
    read_queries,
    read_frames_for_scan,
    read_uploads,
)
from framematch.plans.search import search_cosine
from framematch.plans.uploads import publish_uncached, build_upload_queries
from framematch.sources.store import filter_by_values
from framematch.sources.tables import FRAME_KEY, QUERY_KEY, read_table
from framematch.workspace import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
)


def split_by_cache(queries: DataFrame, cache: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cached answers and the cache misses for already deduplicated ``queries``."""
    queries = materialize(queries)
    answers = materialize(
        cached_answers(
            join_lookup(cache, queries.select(*QUERY_KEY), QUERY_KEY, "left_semi")
        )
    )
    distance_cols = {
        "hamming": F.col("hammingdistance"),
        "cosine_distance": F.col("cosinesimilarity").cast("double"),
    }
    return answers.withColumns(distance_cols), queries.join(
        answers.select(*QUERY_KEY), list(QUERY_KEY), "left_anti"
    )


def build_playlists(cache: DataFrame) -> DataFrame:
    """Return the top three matches of each cached answer, with playback columns."""
    return with_playback(cached_answers(cache)).selectExpr(
        "targetimagehash",
        "imagename",
        "match_rank",
        "videoname",
        "video_id",
        "frametime",
        "start_second",
        "hammingdistance AS hamming",
        "cosinesimilarity AS cosine_distance",
    )


def get_playlist(cache: DataFrame, targetimagehash: str, imagename: str) -> DataFrame:
    """Return the playlist for one image. The key is pushed down as a filter and may contain any characters."""
    return build_playlists(
        filter_by_values(cache, targetimagehash=targetimagehash, imagename=imagename)
    ).orderBy("match_rank")


def result_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every cached answer to a playlist with video ids and playback start times."""
    return build_playlists(read_table(spark, data_dir, "prior_matches"))


def uncached_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested images that have no cached answer, with request counts and arrival times."""
    images = get_requested_images(read_table(spark, data_dir, "search_requests"))
    cached_keys = (
        read_table(spark, data_dir, "prior_matches").select(*QUERY_KEY).distinct()
    )
    return images.join(cached_keys, list(QUERY_KEY), "left_anti").selectExpr(
        *QUERY_KEY,
        "request_count",
        "first_arrival",
        "last_arrival",
        "query_vector IS NOT NULL AS has_histogram",
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each requested image from the cache; on a miss, search by histogram if available, else by hash."""
    images = get_requested_images(read_table(spark, data_dir, "search_requests"))
    cached_matches, uncached_queries = split_by_cache(
        images.select(*QUERY_KEY, "query_bits", "query_vector"),
        read_table(spark, data_dir, "prior_matches"),
    )
    histogram_matches = search(
        read_frames_for_scan(spark, data_dir).select(*FRAME_KEY, "bits", "vector"),
        uncached_queries.filter("query_vector IS NOT NULL"),
    )
    hash_matches = search(
        read_hashed_frames(spark, data_dir).select(*FRAME_KEY, "bits"),
        uncached_queries.filter("query_vector IS NULL").drop("query_vector"),
        HAMMING,
    ).withColumn("cosine_distance", F.lit(None).cast("double"))

    def format_answers(matches: DataFrame, source: str) -> DataFrame:
        source_col = F.lit(source).alias("answered_by")
        return matches.select(
            *QUERY_KEY,
            "match_rank",
            source_col,
            *FRAME_KEY,
            "hamming",
            "cosine_distance",
        )

    return (
        format_answers(cached_matches, "cache")
        .union(format_answers(histogram_matches, "cosine"))
        .union(format_answers(hash_matches, "hamming"))
    )


def answer_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Return matches with playback columns for each accepted upload. On a cache miss, search and cache the result."""
    output = resolve_output_folder(spark, output)
    return _get_or_compute_answers(
        build_upload_queries(read_uploads(spark, data_dir, decoder), output),
        data_dir,
        output,
    )


def answer_image_files(
    files: DataFrame, decoder: Decoder, data_dir: str, output: str
) -> DataFrame:
    """Decode uploaded ``files``, publish the uncached ones to ``requests``, and answer all accepted uploads."""
    uploads = build_upload_queries(decode_uploads(files, decoder), output)
    publish_uncached(
        uploads,
        read_table(files.sparkSession, data_dir, "prior_matches"),
        f"{output}/requests",
    )
    return _get_or_compute_answers(uploads, data_dir, output)


def answer_compressed_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decoder: Decoder = archived_raw_decoder,
) -> DataFrame:
    """Decode compressed uploads, then validate, publish and answer them like raw uploads."""
    return answer_image_files(
        read_uploads(spark, data_dir),
        decoder,
        data_dir,
        resolve_output_folder(spark, output),
    )


def _get_or_compute_answers(
    uploads: DataFrame, data_dir: str, output: str
) -> DataFrame:
    cache = read_table(uploads.sparkSession, data_dir, "prior_matches")
    frames = read_frames_for_scan(uploads.sparkSession, data_dir)
    cached_matches, uncached_queries = split_by_cache(
        earliest_rows(uploads, QUERY_KEY, UPLOAD_ORDER).drop(*UPLOAD_ORDER), cache
    )

    new_matches = materialize(search(frames, uncached_queries))
    AnswerCache(data_dir, output).put(
        new_matches, compute_distance_series(frames, uncached_queries, new_matches)
    )

    def format_answers(matches: DataFrame, from_cache: bool) -> DataFrame:
        match_cols = (*FRAME_KEY, "cosine_distance", "video_id", "start_second")
        return with_playback(matches).select(
            "match_rank", *QUERY_KEY, F.lit(from_cache).alias("from_cache"), *match_cols
        )

    answers = format_answers(cached_matches, True).union(
        format_answers(new_matches, False)
    )
    upload_answers = join_lookup(
        uploads.select("upload_id", *QUERY_KEY), answers, QUERY_KEY
    )
    return upload_answers.select("upload_id", *answers.columns)


def upsert_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search for all requested images, upsert the answers into the cache, and return the updated cache."""
    store = AnswerCache(data_dir, resolve_output_folder(spark, output)).put_matches(
        search_cosine(spark, data_dir)
    )
    cache = with_match_rank(with_distances(store.read()))
    return cache.select(
        *QUERY_KEY,
        "match_rank",
        *FRAME_KEY,
        "frametime",
        "hamming",
        "cosine_distance",
        "is_fresh",
    )


def matches_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top cached matches for each requested hash, regardless of image name."""
    cache = read_table(spark, data_dir, "prior_matches").filter("videoname IS NOT NULL")
    cached_matches = join_lookup(
        cache, read_hash_queries(spark, data_dir), ["targetimagehash"], "left_semi"
    )
    order_by = ["cosinesimilarity", "imagename", "videoname"]
    return top_k_distinct_per_key(
        cached_matches,
        ["targetimagehash"],
        order_by,
        "videoname",
        MAX_VIDEOS,
        "match_rank",
    ).selectExpr(
        "targetimagehash",
        "match_rank",
        "imagename AS cached_name",
        *FRAME_KEY,
        "cosinesimilarity AS cosine_distance",
    )


def stale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cached answers with a search of the current frames, labeling each video kept, dropped or new."""
    queries = materialize_and_measure(read_queries(spark, data_dir))
    cache = join_lookup(
        read_table(spark, data_dir, "prior_matches"), queries, QUERY_KEY, "left_semi"
    )
    old_matches = materialize(
        cached_answers(cache).selectExpr(
            *QUERY_KEY, "videoname", "match_rank AS old_rank"
        )
    )
    frames = read_frames_for_scan(spark, data_dir).select(*FRAME_KEY, "bits", "vector")
    new_matches = search(
        frames, queries.rows.join(old_matches, list(QUERY_KEY), "left_semi")
    )
    status_sql = "CASE WHEN old_rank IS NULL THEN 'new' WHEN new_rank IS NULL THEN 'dropped' ELSE 'kept' END AS status"
    return (
        old_matches.filter("videoname IS NOT NULL")
        .unionByName(
            new_matches.selectExpr(*QUERY_KEY, "videoname", "match_rank AS new_rank"),
            allowMissingColumns=True,
        )
        .groupBy(*QUERY_KEY, "videoname")
        .agg(F.min("old_rank").alias("old_rank"), F.min("new_rank").alias("new_rank"))
        .selectExpr(*QUERY_KEY, "videoname", status_sql, "old_rank", "new_rank")
    )
