"""Serving pipeline: convert uploads to search requests and populate the lookup cache with the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framematch.functions import is_finite
from framematch.operators.cache import AnswerCache, cached_answers, with_distances
from framematch.operators.decoding import Decoder
from framematch.operators.joins import filter_by_keys
from framematch.operators.ranking import earliest_rows
from framematch.operators.uploads import (
    UPLOAD_ORDER,
    decode_uploads,
    build_query_images,
    rejected_uploads,
    build_upload_requests,
)
from framematch.sources.channels import (
    publish_requests,
    replay_messages,
    stream_requests,
    stream_rows,
)
from framematch.sources.journal import Journal
from framematch.sources.store import TableLayout, Store
from framematch.sources.tables import (
    FRAME_KEY,
    QUERY_KEY,
    SCHEMAS,
    SERIES_KEY,
    read_table,
    get_table_location,
)
from framematch.streaming.batches import start_foreach_batch
from framematch.streaming.search import FrameSnapshot, SearchSinks, start_search
from framematch.workspace import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
)

# One row per uploaded image. `sent_upload` is the ID of the upload submitted for search, or null on a cache hit.
IMAGE_LAYOUT = TableLayout(
    "imagename string, targetimagehash string, sent_upload bigint", key=QUERY_KEY[::-1]
)
REJECTED_SCHEMA = f"{SCHEMAS['image_uploads']}, status string"


def start_upload_requests(
    uploads: DataFrame,
    cache: AnswerCache,
    channel: str,
    folder: str,
    checkpoint_path: str,
    drain: bool = False,
) -> StreamingQuery:
    """Start publishing a request to ``channel`` for the first upload of each uncached image.

    Also writes to ``folder``: the ``images`` store, which deduplicates across batches, and ``rejected_uploads``.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        spark = batch_df.sparkSession
        key_cols = list(IMAGE_LAYOUT.key)
        Journal(spark, f"{folder}/rejected_uploads", REJECTED_SCHEMA).append(
            rejected_uploads(batch_df), batch_label
        )
        first_uploads = materialize(
            earliest_rows(build_query_images(batch_df), key_cols, UPLOAD_ORDER)
        )
        image_store = Store(spark, f"{folder}/images", IMAGE_LAYOUT)
        image_keys = materialize_and_measure(first_uploads.select(*key_cols))
        cache_hits = (
            filter_by_keys(cache.matches(spark), image_keys)
            .selectExpr(*key_cols, "true AS is_cached")
            .distinct()
        )
        new_images = first_uploads.join(
            filter_by_keys(image_store.read(), image_keys), key_cols, "left_anti"
        ).join(cache_hits, key_cols, "left")
        new_images = materialize(
            new_images.withColumn(
                "sent_upload", F.when(F.isnull("is_cached"), F.col("upload_id"))
            )
        )
        publish_requests(
            build_upload_requests(new_images.filter("sent_upload IS NOT NULL")),
            channel,
            batch_label,
        )
        image_store.upsert(new_images)

    return start_foreach_batch(uploads, process_batch, checkpoint_path, drain)


def lookup_cached_answers(images: DataFrame, cache: AnswerCache) -> DataFrame:
    """Return the cached matches for ``images``, each with its curve's point count and mean distance."""
    spark = images.sparkSession
    image_keys = materialize_and_measure(images.select(*IMAGE_LAYOUT.key))
    matches = materialize(
        cached_answers(with_distances(filter_by_keys(cache.matches(spark), image_keys)))
    )
    curve_points = with_distances(
        filter_by_keys(
            cache.curves(spark),
            materialize_and_measure(matches.select(*SERIES_KEY).distinct()),
        )
    )
    mean_distance = F.avg(
        F.when(is_finite("cosine_distance"), F.col("cosine_distance"))
    )
    curve_stats = curve_points.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("curve_points"), mean_distance.alias("curve_mean")
    )
    results = (
        images.join(matches, list(QUERY_KEY))
        .join(curve_stats, list(SERIES_KEY), "left")
        .fillna(0, "curve_points")
    )
    match_cols = (
        *FRAME_KEY,
        "frametime",
        "videolink",
        "cosine_distance",
        "curve_points",
        "curve_mean",
    )
    return results.select(*QUERY_KEY, "match_rank", "sent_upload", *match_cols)


def stream_serve_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    drain: bool = True,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Stream uploads to the search service via the request channel, then return their results from the cache.

    With ``drain``, stored uploads are replayed in order. Otherwise, input files must arrive in order.
    """
    output = resolve_output_folder(spark, output)
    cache = AnswerCache(data_dir, output)
    folder = f"{output}/serving"
    channel = f"{output}/serving/requests"
    if drain:
        uploads = replay_messages(
            read_table(spark, data_dir, "image_uploads"),
            f"{folder}/replay",
            UPLOAD_ORDER,
        )
    else:
        uploads = stream_rows(
            spark,
            get_table_location(spark, data_dir, "image_uploads"),
            SCHEMAS["image_uploads"],
        )
    uploads = decode_uploads(uploads, decoder) if decoder else uploads

    active_queries = [
        start_upload_requests(
            uploads, cache, channel, folder, f"{folder}/upload_checkpoint", drain
        )
    ]
    try:
        if drain:
            active_queries[0].awaitTermination()
        snapshot = FrameSnapshot(
            spark, get_table_location(spark, data_dir, "frame_features")
        )
        requests = stream_requests(spark, channel)
        sinks = SearchSinks.under(folder, cache=cache)
        active_queries.append(
            start_search(
                requests, snapshot, sinks, f"{folder}/search_checkpoint", drain
            )
        )
        # Poll each streaming query so that a failure in either one is raised.
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
    return lookup_cached_answers(
        Store(spark, f"{folder}/images", IMAGE_LAYOUT).read(), cache
    )
