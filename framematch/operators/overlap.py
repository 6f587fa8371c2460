"""Detect footage shared between videos by matching frame hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framematch.limits import BUCKET_ROWS, CHUNK_FRAMES
from framematch.operators.joins import adaptive_join, join_lookup, salted_join
from framematch.operators.pictures import SAMPLE_EVERY
from framematch.operators.ranking import top_k_per_key
from framematch.operators.sequences import collapse_runs, frame_chunk_id
from framematch.workspace import materialize, materialize_and_measure

# A hash found in more videos than this is treated as stock footage (black screens, studio logos, credits).
STOCK_VIDEO_THRESHOLD = 20

# Minimum number of distinct hashes two videos must have in common to count as sharing footage.
MIN_SHARED_HASHES = 5


def collect_videos_by_hash(
    frames: DataFrame, stock_threshold: int = STOCK_VIDEO_THRESHOLD
) -> DataFrame:
    """Return each non-stock hash (``bits``) with the sorted array of ``videos`` that contain it.

    At most ``stock_threshold + 1`` videos are collected per hash, which is enough to detect stock footage.
    """
    capped_videos = top_k_per_key(
        frames.select("bits", "videoname").distinct(),
        ["bits"],
        ["videoname"],
        stock_threshold + 1,
        "n",
    )
    videos_by_hash = capped_videos.groupBy("bits").agg(
        F.sort_array(F.collect_list("videoname")).alias("videos")
    )
    return videos_by_hash.filter(F.size("videos") <= stock_threshold)


def find_hash_runs(
    frames: DataFrame, step: int = SAMPLE_EVERY, carried: Sequence[str] = ()
) -> DataFrame:
    """Find runs of frames that are ``step`` apart and have the same hash.

    Returns ``videoname``, ``bits``, ``first_frame``, ``last_frame`` and the ``carried`` columns, which
    must be functionally dependent on the hash. Runs within a video chunk need one shuffle. Only runs
    that touch a chunk boundary are shuffled again.
    """
    key = ["videoname", "phase", "bits"]
    frame_number = F.col("framenumber")
    columns = ["videoname", "bits", "first_frame", "last_frame", *carried]
    hash_window = Window.partitionBy(*key, "stretch").orderBy(frame_number)
    cumulative_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = F.coalesce(
        F.lag(frame_number).over(hash_window) + step != frame_number, F.lit(True)
    )
    chunk_size = CHUNK_FRAMES.get(frames.sparkSession)
    is_inside_chunk = F.expr(
        f"(first_frame - {step}) div {chunk_size} = (last_frame + {step}) div {chunk_size}"
    )
    # A run continues if the next row is its next frame or a duplicate of its first frame.
    run_continues = F.expr(f"next <=> last_frame + {step}") | (
        is_inside_chunk & F.expr("next <=> first_frame")
    )
    runs = materialize(
        _repartition_by_chunk(frames.filter(frame_number.isNotNull()))
        .withColumn("phase", F.pmod(frame_number, F.lit(step)))
        .withColumns(
            {
                "opening": F.when(is_run_start, frame_number),
                "next": F.lead(frame_number).over(hash_window),
            }
        )
        .withColumns(
            {
                "first_frame": F.max("opening").over(cumulative_window),
                "last_frame": frame_number,
            }
        )
        .filter(~run_continues)
        .select(*columns, "phase")
    )
    merged_boundary_runs = collapse_runs(
        runs.filter(~is_inside_chunk).withColumn("framenumber", F.col("first_frame")),
        [*key, *carried],
        F.struct("first_frame", "last_frame"),
        lambda prev, curr: prev["last_frame"] + step == curr["first_frame"],
        last_frame=(F.max, F.col("last_frame")),
    )
    return (
        runs.filter(is_inside_chunk)
        .select(*columns)
        .union(merged_boundary_runs.select(*columns))
    )


def _repartition_by_chunk(frames: DataFrame) -> DataFrame:
    """Repartition by video and chunk (``stretch``). Adjacent frames are similar, so they compress well together."""
    return frames.withColumn(
        "stretch", frame_chunk_id(frames.sparkSession)
    ).repartition("videoname", "stretch")


def find_linked_videos(
    frames: DataFrame, min_shared_hashes: int = MIN_SHARED_HASHES
) -> DataFrame:
    """Return the pairs ``video_a`` < ``video_b`` that share at least ``min_shared_hashes`` non-stock hashes."""
    pairs = (
        collect_videos_by_hash(frames)
        .select("videos", F.posexplode("videos").alias("place", "video_a"))
        .select(
            "video_a",
            F.expr("explode(slice(videos, place + 2, size(videos))) AS video_b"),
        )
    )
    return (
        pairs.groupBy("video_a", "video_b")
        .count()
        .filter(F.col("count") >= min_shared_hashes)
        .drop("count")
    )


def find_common_segments(
    frames: DataFrame,
    min_shared_hashes: int = MIN_SHARED_HASHES,
    step: int = SAMPLE_EVERY,
) -> DataFrame:
    """Find maximal runs of frames, ``step`` apart, with matching hashes in two videos. Stock frames break a run.

    Returns ``video_a`` < ``video_b``, ``start_a``, ``end_a`` and ``shift``, the offset to the frame numbers
    of ``video_b``. A run needs at least ``min_shared_hashes`` distinct hashes, which must be 2 or more.

    Every such run contains a hash transition at the same position in both videos, so only transitions
    are joined. A static scene, where every frame would match every other, reduces to one row.
    """
    # Video names dominate the row size, so use a compact surrogate key until the segments are found.
    video_names = materialize(frames.select("videoname").distinct())
    video_key = _video_key(video_names)
    segments = _match_segments(
        frames.withColumn("videoname", video_key), min_shared_hashes, step
    )
    for side in "ab":
        name_lookup = video_names.select(
            video_key.alias(f"video_{side}"), F.col("videoname").alias(f"name_{side}")
        )
        segments = adaptive_join(segments, name_lookup, [f"video_{side}"])
    # Surrogate keys do not preserve name order, so the two sides of a pair may need to be swapped.
    return segments.selectExpr(
        "least(name_a, name_b) AS video_a",
        "greatest(name_a, name_b) AS video_b",
        "IF(name_a < name_b, start_a, start_a + shift) AS start_a",
        "IF(name_a < name_b, end_a, end_a + shift) AS end_a",
        "IF(name_a < name_b, shift, -shift) AS shift",
    )


def _video_key(video_names: DataFrame) -> Column:
    """Return a 64-bit hash of ``videoname`` if each of the distinct ``video_names`` has a unique one, else the name."""
    name = F.col("videoname")
    digest = F.when(name.isNotNull(), F.xxhash64(name))
    num_videos, num_digests = video_names.agg(
        F.count("*"), F.count_distinct(digest)
    ).first()
    return digest if num_digests == num_videos else name


def _match_segments(frames: DataFrame, min_shared_hashes: int, step: int) -> DataFrame:
    """Compute the segments for `find_common_segments`. ``videoname`` may be of any orderable type."""
    transitions = _hash_transitions(frames, step)
    # Including the other video in the join key prevents self-matches, however often a video repeats itself.
    side_a = transitions.withColumnRenamed("videoname", "video_a").withColumn(
        "video_b", F.explode("videos")
    )
    side_a = side_a.filter("video_a < video_b").drop("videos")
    side_b = transitions.selectExpr(
        "old",
        "new",
        "videoname AS video_b",
        "framenumber AS at",
        "first_frame AS first_b",
        "last_frame AS last_b",
    )
    matches = (
        salted_join(
            side_a,
            side_b,
            ["old", "new", "video_b"],
            slice_rows=BUCKET_ROWS.get(frames.sparkSession),
        )
        .withColumn("shift", F.expr("at - framenumber"))
        .withColumn("low", F.expr("greatest(first_frame, first_b - shift)"))
        .withColumn("high", F.expr("least(last_frame, last_b - shift)"))
    )

    def collect_distinct_capped(hashes: Column) -> Column:
        return F.slice(
            F.array_distinct(F.flatten(F.collect_set(hashes))), 1, min_shared_hashes
        )

    segments = collapse_runs(
        matches,
        ["video_a", "video_b", "shift"],
        F.struct("low", "high"),
        lambda prev, curr: prev["high"] >= curr["low"],
        start_a=(F.min, F.col("low")),
        end_a=(F.max, F.col("high")),
        hashes=(collect_distinct_capped, F.array("old", "new")),
    )
    return segments.filter(F.size("hashes") >= min_shared_hashes).select(
        "video_a", "video_b", "start_a", "end_a", "shift"
    )


def _hash_transitions(frames: DataFrame, step: int) -> DataFrame:
    """Find each ``framenumber`` where a video's hash changes from ``old`` to ``new``, if other ``videos`` have both.

    The old hash's run starts at ``first_frame``, and the new hash's run ends at ``last_frame``.
    """
    frames = frames.select("videoname", "framenumber", "bits")
    shared_hashes = materialize_and_measure(
        collect_videos_by_hash(frames).filter(F.size("videos") > 1)
    )
    runs = find_hash_runs(
        join_lookup(frames, shared_hashes, ["bits"]), step, carried=["videos"]
    )
    # Emit each run at its first frame and one step past its last, so adjacent runs share a frame number.
    boundaries = runs.withColumn(
        "framenumber", F.explode(F.array("first_frame", F.col("last_frame") + step))
    )
    is_run_start = F.expr("framenumber = first_frame")
    previous_run = F.when(
        ~is_run_start, F.expr("struct(first_frame, bits AS old, videos AS had)")
    )
    transitions = (
        _repartition_by_chunk(boundaries.filter("videoname IS NOT NULL"))
        .withColumn(
            "before",
            F.collect_list(previous_run).over(
                Window.partitionBy("videoname", "stretch", "framenumber")
            ),
        )
        .filter(is_run_start)
        .selectExpr(
            "videoname",
            "framenumber",
            "inline(before)",
            "last_frame",
            "bits AS new",
            "videos",
        )
        .withColumn("videos", F.array_intersect("had", "videos"))
    )
    return materialize(transitions.filter(F.size("videos") > 1).drop("had"))


def find_similar_videos(frames: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of videos whose hash sets have a Jaccard similarity of at least ``threshold``.

    Returns ``video_a`` < ``video_b``, the set sizes ``hashes_a`` and ``hashes_b``, and the intersection
    size ``shared``. Identical sets are deduplicated and compared once, represented by their first video.
    """
    video_hashes = materialize(frames.select("videoname", "bits").distinct())
    # Fingerprint each set with its size and two independent 64-bit digests.
    digests = (
        F.bit_xor(F.xxhash64(F.lit(seed), "bits")).alias(f"digest_{seed}")
        for seed in (1, 2)
    )
    fingerprints = materialize(
        video_hashes.groupBy("videoname").agg(F.count("*").alias("size"), *digests)
    )
    fingerprint_columns = ["size", "digest_1", "digest_2"]
    originals = materialize_and_measure(
        fingerprints.groupBy(*fingerprint_columns).agg(
            F.min("videoname").alias("original")
        )
    )
    copies = materialize_and_measure(
        join_lookup(fingerprints, originals, fingerprint_columns).select(
            "original", "videoname"
        )
    )

    hash_sets = join_lookup(
        video_hashes.withColumnRenamed("videoname", "original"), originals, ["original"]
    )
    cross_group_pairs = _set_similarity_join(
        hash_sets.selectExpr("original AS name", "size", "bits"), threshold
    )
    same_group_pairs = originals.rows.selectExpr(
        "original AS a",
        "original AS b",
        "size AS size_a",
        "size AS size_b",
        "size AS shared",
    )
    # Expand one side at a time, repartitioning in between, so a large duplicate group is spread over many tasks.
    left_expanded = join_lookup(
        copies.rows.toDF("a", "copy_a"),
        cross_group_pairs.unionByName(same_group_pairs),
        ["a"],
    )
    num_partitions = frames.sparkSession.sparkContext.defaultParallelism
    pairs = join_lookup(
        left_expanded.repartition(num_partitions, "copy_a", "b"),
        copies.renamed("b", "copy_b"),
        ["b"],
    )
    return pairs.filter("a != b OR copy_a < copy_b").selectExpr(
        "least(copy_a, copy_b) AS video_a",
        "greatest(copy_a, copy_b) AS video_b",
        "IF(copy_a < copy_b, size_a, size_b) AS hashes_a",
        "IF(copy_a < copy_b, size_b, size_a) AS hashes_b",
        "shared",
    )


def _set_similarity_join(hash_sets: DataFrame, threshold: float) -> DataFrame:
    """Self-join hash sets on Jaccard similarity using prefix filtering.

    With hashes ordered by ascending frequency, the rarest shared hash of a similar pair must start a
    long enough suffix in both sets. Only hashes that do are joined, so stock footage, which sorts
    last, generates no candidates. It still counts during candidate verification.

    See Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.
    """
    # A hash that occurs in only one set cannot contribute to an intersection.
    hash_frequencies = (
        hash_sets.groupBy("bits").agg(F.count("*").alias("spread")).filter("spread > 1")
    )
    shared_hashes = materialize(join_lookup(hash_sets, hash_frequencies, ["bits"]))
    # The window runs over a set's distinct frequencies (`spread`), which are few even if the set is huge.
    suffix_size = (
        F.sum("count")
        .over(Window.partitionBy("name").orderBy(F.desc("spread")))
        .alias("behind")
    )
    suffix_sizes = (
        shared_hashes.groupBy("name", "spread")
        .count()
        .select("name", "spread", suffix_size)
    )
    ranked = join_lookup(shared_hashes, suffix_sizes, ["name", "spread"])

    # A similar pair shares at least `min_overlap_ratio` times the sum of its sizes. Epsilon absorbs float error.
    epsilon = 1e-9
    min_overlap_ratio = threshold / (1 + threshold) - epsilon
    smaller_set_prefixes = ranked.filter(
        F.col("behind") >= 2 * min_overlap_ratio * F.col("size")
    )
    larger_set_prefixes = ranked.filter(
        F.col("behind") >= (threshold - epsilon) * F.col("size")
    )
    candidates = (
        salted_join(
            larger_set_prefixes.selectExpr(
                "bits", "name AS b", "size AS size_b", "behind AS behind_b"
            ),
            smaller_set_prefixes.selectExpr(
                "bits", "name AS a", "size AS size_a", "behind AS behind_a"
            ),
            ["bits"],
            slice_rows=BUCKET_ROWS.get(hash_sets.sparkSession),
        )
        .filter("size_a < size_b OR size_a = size_b AND a < b")
        .filter(
            F.least("behind_a", "behind_b")
            >= min_overlap_ratio * (F.col("size_a") + F.col("size_b"))
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    candidate_hashes = join_lookup(
        shared_hashes.selectExpr("name AS a", "bits"), candidates, ["a"]
    )
    overlap_counts = (
        candidate_hashes.join(
            shared_hashes.selectExpr("name AS b", "bits").hint("merge"), ["b", "bits"]
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
    )
    return overlap_counts.filter(
        F.expr("shared / (size_a + size_b - shared)") >= threshold
    )
