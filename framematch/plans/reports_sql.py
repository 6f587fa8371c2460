"""DuckDB reference queries for the jobs in `reports`."""

from framematch.plans.terms_sql import (
    FRAMES,
    LEGACY,
    QUERY_KEY_COLUMNS,
    hamming,
    video_link,
    build_query,
)

VIDEO_CATALOG = build_query(
    FRAMES,
    """SELECT videoname, min(videolink) AS videolink, count(*) AS frame_count, min(framenumber) AS first_frame,
       max(framenumber) AS last_frame, max(frametime) FILTER (isfinite(frametime)) AS last_time,
       count(DISTINCT bits) AS distinct_hashes
FROM frames GROUP BY videoname""",
)

AUDIT_FRAME_STORE = build_query(
    FRAMES,
    """
timed AS (
  SELECT *, IF(isfinite(frametime), frametime, NULL) AS seconds,
         lag(seconds IGNORE NULLS) OVER (PARTITION BY videoname ORDER BY framenumber) AS seconds_before
  FROM frames)""",
    f"""SELECT videoname, count(*) AS frame_count, count(*) FILTER (bits IS NOT NULL AND is_usable) AS searchable,
       count(*) FILTER (bits IS NULL) AS bad_hashes, count(*) FILTER (NOT is_usable) AS bad_histograms,
       count(*) FILTER (seconds IS NULL) AS bad_times,
       count(*) FILTER (videolink IS DISTINCT FROM {video_link("videoname")}) AS bad_links,
       count(*) FILTER (seconds <= seconds_before) AS stuck_times,
       greatest(max(framenumber), 0) // 5 - count(*) FILTER (framenumber > 0 AND framenumber % 5 = 0) AS missing_frames
FROM timed GROUP BY videoname""",
)

RECONCILE_FRAME_STORES = build_query(
    FRAMES,
    LEGACY,
    f"""
paired AS (
  SELECT videoname, f.framenumber IS NOT NULL AS in_current, l.framenumber IS NOT NULL AS in_legacy,
         {hamming("f.bits", "l.bits")} AS distance
  FROM frames f FULL JOIN legacy l USING (videoname, framenumber))""",
    """SELECT videoname, count(*) FILTER (NOT in_legacy) AS only_current,
       count(*) FILTER (NOT in_current) AS only_legacy, count(*) FILTER (in_current AND in_legacy) AS in_both,
       in_both - count(distance) AS incomparable, count(*) FILTER (distance > 0) AS changed,
       max(distance) AS max_hamming
FROM paired GROUP BY videoname""",
)

TABLE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS store_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS key_count,
       coalesce(max(n), 0) AS largest_key_rows
FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in (
        ("frame_features", "videoname"),
        ("legacy_frames", "videoname"),
        ("prior_matches", QUERY_KEY_COLUMNS),
        ("prior_distances", f"videoname, {QUERY_KEY_COLUMNS}"),
    )
)
