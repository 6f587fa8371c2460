"""Jobs that run Hamming radius searches and build and evaluate the supporting indexes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framematch.functions.hashes import (
    HASH_BITS,
    PIVOT_HASH,
    SIMILAR_BITS,
    band_values,
    bits_literal,
    flip_sign,
    hamming,
    hash_to_binary,
    hash_to_hex,
    is_valid_hash,
    pivot_bucket,
    to_signed_long,
    parse_valid_hash,
)
from framematch.operators.frames import hash_counts, hashed_frames
from framematch.operators.joins import join_lookup
from framematch.operators.radius import within_radius
from framematch.operators.search import MAX_CANDIDATES
from framematch.operators.summaries import count_pruning_candidates, find_min_radius
from framematch.plans.inputs import read_hash_queries, read_hashed_frames
from framematch.sources.store import TableLayout, Store, load_table, save_table
from framematch.sources.tables import FRAME_KEY, HASH_FRAME_SCHEMA, read_table
from framematch.workspace import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
    run_concurrently,
)

BUCKET_LAYOUT = TableLayout(
    f"{HASH_FRAME_SCHEMA}, pivot_bucket int, ones_bucket int",
    key=FRAME_KEY,
    order=("hashvalue", *FRAME_KEY),
    split_by="pivot_bucket",
)
# Revisions after the first store count deltas, so updates never rewrite a posting list.
BAND_LAYOUT = TableLayout(
    "band int, band_value int, bits bigint, frame_count bigint, revision bigint",
    key=("revision",),
    many_per_key=True,
    order=("band_value", "bits"),
    split_by="band",
)

MAX_BUCKET_FRAMES = 256
NUM_PIVOTS = 16

# Prefix buckets are computed this many bits at a time, which limits each window partition to 2^16 rows.
_STRIDE_BITS = 16

# Number of farthest hashes collected per scan; one scan usually yields several pivots.
_MAX_PIVOT_CANDIDATES = 256


def radius_search(
    spark: SparkSession, data_dir: str, radius: int = SIMILAR_BITS
) -> DataFrame:
    """Return all stored frames within ``radius`` bits (8 by default) of each query hash."""
    return _select_hit_columns(
        within_radius(
            read_hashed_frames(spark, data_dir),
            read_hash_queries(spark, data_dir),
            radius,
        )
    )


def growing_radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest radius around each query hash that contains the 30 candidates needed for ranking."""
    frames = read_hashed_frames(spark, data_dir).select(*FRAME_KEY, "bits")
    return find_min_radius(
        frames, read_hash_queries(spark, data_dir), ["targetimagehash"], MAX_CANDIDATES
    )


def hash_bucket_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the hash-only frames to ``hash_buckets``, partitioned by their distance to the pivot hash."""
    output = resolve_output_folder(spark, output)
    frames = read_table(spark, data_dir, "legacy_frames")
    bucketed_frames = hashed_frames(frames).withColumns(
        {
            "hashvalue": hash_to_hex("bits"),
            "pivot_bucket": pivot_bucket("bits"),
            "ones_bucket": F.bit_count("bits"),
        }
    )
    store, _ = run_concurrently(
        spark,
        lambda: Store(spark, f"{output}/hash_buckets", BUCKET_LAYOUT).replace(
            bucketed_frames
        ),
        lambda: save_table(
            frames.filter(~is_valid_hash("hashvalue")), f"{output}/unhashed_frames"
        ),
    )
    return store.read()


def search_buckets(
    bucket_table: DataFrame, queries: DataFrame, radius: int = SIMILAR_BITS
) -> DataFrame:
    """Run an exact radius search on a bucket table, joining each query only to buckets that could contain a match.

    By the triangle inequality, a match's distance to the pivot is within ``radius`` of the query's.
    Buckets that no query probes are pruned from the scan.
    """
    query_bucket = pivot_bucket("query_bits")
    bucket_range = F.sequence(
        F.greatest(query_bucket - radius, F.lit(0)),
        F.least(query_bucket + radius, F.lit(HASH_BITS)),
    )
    probes = materialize_and_measure(
        queries.withColumn("pivot_bucket", F.explode(bucket_range))
    )
    pruned_table = bucket_table.filter(
        F.col("pivot_bucket").isin(
            probes.rows.agg(F.collect_set("pivot_bucket")).first()[0]
        )
    )
    # Wrap the parse in explode() so that it runs once per frame rather than once per frame-query pair.
    frames = pruned_table.select(
        "*", F.explode(F.array(parse_valid_hash("hashvalue"))).alias("bits")
    )
    candidates = join_lookup(frames, probes, ["pivot_bucket"]).withColumn(
        "hamming", hamming("bits", "query_bits")
    )
    return _select_hit_columns(candidates.filter(F.col("hamming") <= radius))


def bucket_table_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Search the bucket table for all hash-only frames within 8 bits of each query hash.

    ``index`` is the path to a saved bucket table. If omitted, one is built and saved as ``hash_buckets``.
    """
    bucket_table = (
        hash_bucket_table(spark, data_dir, output)
        if index is None
        else load_table(spark, index)
    )
    return search_buckets(bucket_table, read_hash_queries(spark, data_dir))


def build_band_entries(counts: DataFrame, revision: int = 0) -> DataFrame:
    """Explode each hash (``bits``) and its ``frame_count`` into one index entry per band."""
    bands = F.posexplode(band_values("bits")).alias("band", "band_value")
    return counts.select(bands, "*", F.lit(revision).alias("revision"))


def write_band_index(frames: DataFrame, path: str) -> Store:
    """Write an inverted index that maps each ``(band, band_value)`` to the distinct hashes containing it."""
    return Store(frames.sparkSession, path, BAND_LAYOUT).replace(
        build_band_entries(hash_counts(frames))
    )


def search_band_index(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the indexed hashes within 8 bits of each query, reading only the probed posting lists and no frames."""
    probes = materialize_and_measure(
        queries.select(
            "*", F.posexplode(band_values("query_bits")).alias("band", "band_value")
        )
    )
    # Safe to collect: each band has at most 256 distinct values.
    probed_bands = (
        probes.rows.groupBy("band").agg(F.collect_set("band_value")).collect()
    )
    posting_lists = (
        index.filter((F.col("band") == band) & F.col("band_value").isin(values))
        for band, values in probed_bands
    )
    entries = reduce(DataFrame.union, posting_lists, index.limit(0))
    candidates = join_lookup(entries, probes, ["band", "band_value"]).withColumn(
        "hamming", hamming("bits", "query_bits")
    )
    matches_by_band = candidates.filter(F.col("hamming") <= SIMILAR_BITS).groupBy(
        "targetimagehash", "bits", "hamming", "band"
    )
    matches = matches_by_band.agg(F.sum("frame_count").alias("frame_count")).filter(
        "frame_count > 0"
    )
    return matches.select(
        "targetimagehash",
        hash_to_hex("bits").alias("framehash"),
        "hamming",
        "frame_count",
    ).distinct()


def band_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the band index to ``band_index`` and return frame and hash counts per posting list."""
    posting_lists = _build_band_index(spark, data_dir, output).groupBy(
        "band", "band_value"
    )
    return posting_lists.agg(
        F.sum("frame_count").alias("frame_count"), F.count("*").alias("hash_count")
    )


def band_index_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Search the band index for stored hashes within 8 bits of each query hash.

    ``index`` is the path to a saved band index. If omitted, one is built and saved as ``band_index``.
    """
    entries = (
        _build_band_index(spark, data_dir, output)
        if index is None
        else load_table(spark, index)
    )
    return search_band_index(entries, read_hash_queries(spark, data_dir))


def _build_band_index(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    frames = read_table(spark, data_dir, "frame_features")
    return write_band_index(
        frames, f"{resolve_output_folder(spark, output)}/band_index"
    ).read()


def bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew when frames are bucketed by the popcount, pivot distance or first byte of their hash."""
    bucket_by_scheme = F.create_map(
        *(F.lit("ones"), F.bit_count("bits")),
        *(F.lit("pivot"), pivot_bucket("bits")),
        *(F.lit("prefix"), F.shiftrightunsigned("bits", HASH_BITS - 8).cast("int")),
    )
    return (
        read_hashed_frames(spark, data_dir)
        .groupBy("videoname", "bits")
        .agg(F.count("*").alias("frames"))
        .select("*", F.explode(bucket_by_scheme).alias("scheme", "bucket"))
        .groupBy("scheme", "bucket")
        .agg(
            F.sum("frames").alias("frame_count"),
            F.countDistinct("bits").alias("hash_count"),
            F.countDistinct("videoname").alias("video_count"),
        )
        .withColumn(
            "frame_share",
            F.col("frame_count")
            / F.sum("frame_count").over(Window.partitionBy("scheme")),
        )
    )


def pruning_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate frames left by each exact pruning rule at a radius of 8 bits, per query hash."""
    hashes = hash_counts(read_table(spark, data_dir, "frame_features"))
    return count_pruning_candidates(
        hashes, read_hash_queries(spark, data_dir), ["targetimagehash"]
    )


def build_prefix_buckets(
    hashes: DataFrame, capacity: int = MAX_BUCKET_FRAMES
) -> DataFrame:
    """Split distinct hashes by bit prefix until each bucket has at most ``capacity`` frames or a single hash.

    A prefix is a leaf bucket if its parent exceeds the capacity and it either fits or is a full hash.
    This needs no iteration: counts are aggregated at every 16th prefix length, and at intermediate
    lengths only under prefixes that exceed the capacity.
    """

    def mask_to_prefix(length_expr: str) -> Column:
        return F.expr(
            f"IF({length_expr} <= 0, 0L, bits & shiftleft(-1L, {HASH_BITS} - ({length_expr})))"
        )

    def aggregate_by_prefix(df: DataFrame) -> DataFrame:
        groups = df.groupBy("length", mask_to_prefix("length").alias("bits"))
        return groups.agg(
            F.sum("frame_count").alias("frame_count"),
            F.sum("hash_count").alias("hash_count"),
        )

    def count_ancestor_frames(levels_up: int) -> Column:
        return F.sum("frame_count").over(
            Window.partitionBy("length", mask_to_prefix(f"length - {levels_up}"))
        )

    stride_lengths = F.explode(
        F.sequence(F.lit(0), F.lit(HASH_BITS), F.lit(_STRIDE_BITS))
    )
    coarse_counts = aggregate_by_prefix(
        hashes.withColumn("hash_count", F.lit(1)).withColumn("length", stride_lengths)
    )
    is_candidate = (F.col("above") > capacity) | (F.col("length") == 0)
    intermediate_lengths = F.expr(
        f"explode(sequence(greatest(length - {_STRIDE_BITS - 1}, 0), length))"
    )
    candidate_prefixes = coarse_counts.withColumn(
        "above", count_ancestor_frames(_STRIDE_BITS)
    ).filter(is_candidate)
    fine_counts = aggregate_by_prefix(
        candidate_prefixes.withColumn("length", intermediate_lengths)
    )
    is_leaf = (F.col("frame_count") <= capacity) | (F.col("length") == HASH_BITS)
    return (
        fine_counts.withColumn("above", count_ancestor_frames(1))
        .filter(is_candidate & is_leaf)
        .select(
            F.left(hash_to_binary("bits"), "length").alias("bit_prefix"),
            "frame_count",
            "hash_count",
        )
    )


def split_hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the frames by hash prefix into buckets of at most 256 frames, or of a single hash."""
    return build_prefix_buckets(
        hash_counts(read_table(spark, data_dir, "frame_features"))
    )


def select_farthest_pivots(
    hashes: DataFrame, num_pivots: int = NUM_PIVOTS
) -> list[tuple[int, int | None]]:
    """Select up to ``num_pivots`` pivots by farthest-first traversal.

    Returns each pivot's unsigned hash and its distance to the nearest earlier pivot (None for the first).
    """
    pivots: dict[int, int | None] = {PIVOT_HASH: None}

    def sort_key(hash_value: int) -> tuple[int, int]:
        return -min((hash_value ^ pivot).bit_count() for pivot in pivots), hash_value

    while len(pivots) < num_pivots:
        min_distances = hashes.select(
            "bits", F.array_min(_pivot_distances(list(pivots))).alias("gap")
        ).filter("gap > 0")
        farthest_rows = min_distances.orderBy(F.desc("gap"), flip_sign("bits")).take(
            _MAX_PIVOT_CANDIDATES
        )
        if not farthest_rows:
            break
        candidates = [row["bits"] % (1 << HASH_BITS) for row in farthest_rows]
        # Nearest-pivot distances never increase, so no uncollected hash can beat the last candidate's current key.
        cutoff_key = sort_key(candidates[-1])
        while (
            len(pivots) < num_pivots
            and (best_key := min(map(sort_key, candidates))) <= cutoff_key
        ):
            pivots[best_key[1]] = -best_key[0]
    return list(pivots.items())


def select_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 16 well-separated pivot hashes and count the frames nearest to each."""
    hashes = materialize(hash_counts(read_table(spark, data_dir, "frame_features")))
    pivots = select_farthest_pivots(hashes)
    distances = _pivot_distances([hash_value for hash_value, _ in pivots])
    assignments = hashes.select(
        F.array_position(distances, F.array_min(distances))
        .cast("int")
        .alias("pivot_number"),
        F.array_min(distances).alias("distance"),
        "frame_count",
    )
    pivot_struct = F.array(
        *(
            F.struct(
                bits_literal(hash_value).alias("bits"),
                F.lit(gap).cast("int").alias("gap"),
            )
            for hash_value, gap in pivots
        )
    )[F.col("pivot_number") - 1]
    all_pivots = spark.range(1, len(pivots) + 1, numPartitions=1).selectExpr(
        "int(id) AS pivot_number"
    )
    return (
        assignments.unionByName(all_pivots, allowMissingColumns=True)
        .groupBy("pivot_number")
        .agg(
            F.coalesce(F.sum("frame_count"), F.lit(0)).alias("frame_count"),
            F.max("distance").alias("radius"),
        )
        .withColumn("pivot", pivot_struct)
        .select(
            "pivot_number",
            hash_to_hex("pivot.bits").alias("pivot_hash"),
            "pivot.gap",
            "frame_count",
            "radius",
        )
    )


def _pivot_distances(pivots: list[int]) -> Column:
    return F.expr(
        "array({})".format(
            ", ".join(f"bit_count(bits ^ {to_signed_long(pivot)}L)" for pivot in pivots)
        )
    )


def _select_hit_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "targetimagehash",
        *FRAME_KEY,
        "frametime",
        hash_to_hex("bits").alias("framehash"),
        "hamming",
    )
