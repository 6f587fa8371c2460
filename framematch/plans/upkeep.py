"""Jobs that incrementally update search results, distance series and hash indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.hashes import (
    band_values,
    hash_to_hex,
    is_valid_hash,
    pivot_bucket,
    parse_valid_hash,
)
from framematch.operators.cache import CURVE_LAYOUT, AnswerCache, with_distances
from framematch.operators.frames import (
    hashed_frames,
    scannable_frames,
    searchable_frames,
)
from framematch.operators.joins import join_lookup, filter_by_keys
from framematch.operators.pictures import HASH, HISTOGRAM
from framematch.operators.ranking import earliest_rows, latest_rows
from framematch.operators.search import compute_distance_series
from framematch.operators.standing_answers import MaterializedAnswers
from framematch.operators.uploads import (
    UPLOAD_ORDER,
    get_accepted_uploads,
    extract_upload_features,
)
from framematch.operators.writes import WRITE_ORDER, latest_writes
from framematch.plans.hash_index import (
    BAND_LAYOUT,
    build_band_entries,
    write_band_index,
)
from framematch.plans.inputs import read_queries, read_uploads
from framematch.plans.series import incomplete_series, find_incomplete_series
from framematch.sources.store import TableLayout, Store, load_table, save_table
from framematch.sources.tables import (
    FRAME_KEY,
    HASH_FRAME_SCHEMA,
    QUERY_KEY,
    SERIES_KEY,
    read_table,
)
from framematch.workspace import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
)

# Bucket table that supports upserts. Frames written with an invalid hash go to a sentinel bucket that searches skip.
LIVE_BUCKET_LAYOUT = TableLayout(
    f"{HASH_FRAME_SCHEMA}, pivot_bucket int, write_id bigint, written_at timestamp",
    key=FRAME_KEY,
    version=WRITE_ORDER,
    split_by="pivot_bucket",
)
_NO_BUCKET = -1


def refresh_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the requested images' saved results from the frame writes and return them.

    The output equals that of a full search after applying the writes. Images not yet in
    ``standing_answers`` are searched first.
    """
    folder = f"{resolve_output_folder(spark, output)}/standing_answers"
    answers = MaterializedAnswers(
        spark, folder, read_table(spark, data_dir, "frame_features")
    )
    answers.add(read_queries(spark, data_dir))
    answers.refresh(read_table(spark, data_dir, "frame_writes"))
    match_columns = (
        *FRAME_KEY,
        "frametime",
        "hamming",
        "cosine_distance",
        "write_id",
        "old_rank",
    )
    return answers.matches().select(*QUERY_KEY, "match_rank", *match_columns)


def repair_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute the missing and partial series of cached matches and return their updated rows.

    Only the affected videos are read. An image's histogram comes from its latest request, falling back
    to its first upload. Without a histogram, only the gaps are backfilled, with Hamming distances.
    ``unrepaired_series`` lists the series that have no histogram or are still missing frames.
    """
    output = resolve_output_folder(spark, output)
    cache = AnswerCache(data_dir, output)
    frames = read_table(spark, data_dir, "frame_features")
    series_with_gaps = incomplete_series(spark, data_dir).filter(
        "status != 'orphan' AND missing_frames > 0"
    )
    repair_keys = materialize_and_measure(
        series_with_gaps.filter(is_valid_hash("targetimagehash")).select(*SERIES_KEY)
    )
    queries = materialize(
        _with_query_features(repair_keys.rows.select(*QUERY_KEY).distinct(), data_dir)
    )
    hash_only_queries = queries.filter("query_vector IS NULL").drop("query_vector")

    frames = filter_by_keys(
        frames, materialize_and_measure(repair_keys.rows.select("videoname").distinct())
    )
    videos = repair_keys.rows.withColumn("framenumber", F.lit(None).cast("long"))
    recomputed = compute_distance_series(
        scannable_frames(frames), queries.filter("query_vector IS NOT NULL"), videos
    )
    existing = filter_by_keys(cache.curves(spark), repair_keys)
    backfilled = compute_distance_series(
        searchable_frames(frames), hash_only_queries, videos
    ).join(existing, [*CURVE_LAYOUT.key], "left_anti")
    store = cache.put_curves(
        recomputed.unionByName(backfilled, allowMissingColumns=True)
    )

    repaired = filter_by_keys(store.read(), repair_keys)
    remaining_gaps = find_incomplete_series(repaired, frames, repair_keys.rows).select(
        *SERIES_KEY, "missing_frames"
    )
    missing_histograms = repair_keys.rows.join(
        hash_only_queries, list(QUERY_KEY), "left_semi"
    ).withColumn("lacks_histogram", F.lit(True))
    save_table(
        remaining_gaps.join(missing_histograms, list(SERIES_KEY), "full")
        .fillna(0)
        .fillna(False),
        f"{output}/unrepaired_series",
    )
    return with_distances(repaired).select(
        *CURVE_LAYOUT.key, "framenumber", "hamming", "cosine_distance", "is_fresh"
    )


def save_hash_indexes(frames: DataFrame, folder: str) -> None:
    """Write ``band_index`` and the bucket table ``frame_buckets`` in a layout `apply_to_hash_indexes` can update."""
    write_band_index(frames, f"{folder}/band_index")
    Store(frames.sparkSession, f"{folder}/frame_buckets", LIVE_BUCKET_LAYOUT).replace(
        _with_pivot_bucket(frames)
    )


def apply_to_hash_indexes(writes: DataFrame, folder: str) -> None:
    """Apply frame writes to both indexes in ``folder``. The update is idempotent and order-independent.

    Replaced hashes are looked up in the bucket table. The band index only receives a revision of count
    deltas. That revision is written first, so the next run overwrites it if this one is interrupted.
    """
    bucket_store = Store(
        writes.sparkSession, f"{folder}/frame_buckets", LIVE_BUCKET_LAYOUT
    )
    updates = materialize(latest_writes(writes.drop("histogramvector")))
    updated_keys = materialize_and_measure(updates.select(*FRAME_KEY))
    if not updated_keys.row_count:
        return
    invalid_hash_rows = updates.filter(~is_valid_hash("hashvalue")).withColumn(
        "pivot_bucket", F.lit(_NO_BUCKET)
    )
    existing = materialize(filter_by_keys(bucket_store.read(), updated_keys))
    merged = materialize(
        latest_rows(
            existing.unionByName(_with_pivot_bucket(updates)).unionByName(
                invalid_hash_rows
            ),
            FRAME_KEY,
            WRITE_ORDER,
        )
    )

    deltas = (
        hashed_frames(merged)
        .selectExpr("bits", "1 AS change")
        .union(hashed_frames(existing).selectExpr("bits", "-1"))
    )
    net_deltas = deltas.groupBy("bits").agg(F.sum("change").alias("frame_count"))
    Store(writes.sparkSession, f"{folder}/band_index", BAND_LAYOUT).upsert(
        build_band_entries(net_deltas, bucket_store.writes())
    )
    bucket_store.upsert(merged)


def update_hash_indexes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply frame writes to the saved band index and bucket table, and report the changes per posting list."""
    folder = resolve_output_folder(spark, output)
    frames = read_table(spark, data_dir, "frame_features")
    if not Store.open(spark, f"{folder}/frame_buckets"):
        save_hash_indexes(frames, folder)
    apply_to_hash_indexes(read_table(spark, data_dir, "frame_writes"), folder)
    buckets, bands = (
        load_table(spark, f"{folder}/{name}")
        for name in ("frame_buckets", "band_index")
    )

    index_key = ["list_kind", "list_value"]
    band_entries = bands.selectExpr(
        "concat('band', band) AS list_kind",
        "band_value AS list_value",
        "bits",
        "frame_count",
    )
    entries = band_entries.union(
        hashed_frames(buckets).selectExpr("'pivot'", "pivot_bucket", "bits", "1")
    )
    frames_per_hash = (
        entries.groupBy(*index_key, "bits")
        .agg(F.sum("frame_count").alias("frames"))
        .filter("frames > 0")
    )
    list_sizes = frames_per_hash.groupBy(*index_key).agg(
        F.sum("frames").alias("frame_count"), F.count("*").alias("hash_count")
    )

    upserted = buckets.filter("write_id IS NOT NULL")
    replaced = filter_by_keys(
        frames, materialize_and_measure(upserted.select(*FRAME_KEY))
    )
    added_entries, removed_entries = (
        hashed_frames(df).select(
            *FRAME_KEY, F.lit(delta).alias("change"), F.inline(_index_keys("bits"))
        )
        for df, delta in ((upserted, 1), (replaced, -1))
    )
    net_deltas = (
        added_entries.union(removed_entries)
        .groupBy(*FRAME_KEY, *index_key)
        .agg(F.sum("change").alias("net"))
    )
    change_counts = net_deltas.groupBy(*index_key).agg(
        F.expr("count_if(net > 0) frames_in"), F.expr("count_if(net < 0) frames_out")
    )
    return list_sizes.join(change_counts, index_key, "full").fillna(0)


def _with_query_features(images: DataFrame, data_dir: str) -> DataFrame:
    spark = images.sparkSession
    join_keys = list(QUERY_KEY)
    request_vectors = read_queries(spark, data_dir).selectExpr(
        *join_keys, "query_vector AS requested"
    )
    image_names = images.select("imagename").distinct()
    uploads = join_lookup(
        get_accepted_uploads(read_uploads(spark, data_dir)),
        image_names,
        ["imagename"],
        "left_semi",
    )
    uploads = extract_upload_features(
        uploads, "imagename", *UPLOAD_ORDER, bits=HASH, uploaded=HISTOGRAM
    )
    first_uploads = earliest_rows(
        uploads.withColumn("targetimagehash", hash_to_hex("bits")),
        join_keys,
        UPLOAD_ORDER,
    )
    bits = parse_valid_hash("targetimagehash")
    vector = F.coalesce("requested", "uploaded")
    joined = images.join(request_vectors, join_keys, "left").join(
        first_uploads, join_keys, "left"
    )
    return joined.select(
        *join_keys, bits.alias("query_bits"), vector.alias("query_vector")
    )


def _with_pivot_bucket(frames: DataFrame) -> DataFrame:
    bucketed = hashed_frames(frames).withColumns(
        {"hashvalue": hash_to_hex("bits"), "pivot_bucket": pivot_bucket("bits")}
    )
    return bucketed.drop("bits")


def _index_keys(bits: str) -> Column:
    def build_key(kind: Column, value: Column) -> Column:
        return F.struct(kind.alias("list_kind"), value.cast("int").alias("list_value"))

    band_keys = F.transform(
        band_values(bits),
        lambda value, band: build_key(F.concat(F.lit("band"), band), value),
    )
    return F.concat(band_keys, F.array(build_key(F.lit("pivot"), pivot_bucket(bits))))
