"""DuckDB reference queries for the jobs in `scenes`."""

from framematch.plans.terms_sql import (
    FRAMES,
    HAMMING,
    REQUESTS,
    cosine,
    hamming,
    build_query,
)

_IN_VIDEO = "OVER (PARTITION BY videoname ORDER BY framenumber)"

SHOT_KEYFRAMES = build_query(
    FRAMES,
    f"""
neighbours AS (
  SELECT *, lag(bits) {_IN_VIDEO} AS old_bits, lag(histogramvector) {_IN_VIDEO} AS old_vector FROM searchable),
cuts AS (
  SELECT *, {hamming("bits", "old_bits")} > 8 AND {cosine("histogramvector", "old_vector")} > 0.1 AS is_cut
  FROM neighbours),
numbered AS (SELECT *, 1 + count(*) FILTER (is_cut) {_IN_VIDEO} AS shot_number FROM cuts)""",
    """SELECT videoname, shot_number, min(framenumber) AS first_frame, max(framenumber) AS last_frame,
       count(*) AS frame_count, list(framenumber ORDER BY framenumber)[(frame_count + 1) // 2] AS key_frame,
       list(framehash ORDER BY framenumber)[(frame_count + 1) // 2] AS key_hash
FROM numbered GROUP BY videoname, shot_number""",
)

MATCHING_SCENES = build_query(
    FRAMES,
    REQUESTS,
    f"""
found AS (
  SELECT targetimagehash, videoname, framenumber, {HAMMING},
         framenumber - lag(framenumber) OVER (PARTITION BY targetimagehash, videoname ORDER BY framenumber) AS gap
  FROM asked, hashed WHERE hamming <= 8),
numbered AS (
  SELECT *, count(*) FILTER (gap > 25) OVER (PARTITION BY targetimagehash, videoname ORDER BY framenumber) AS scene
  FROM found)""",
    """SELECT targetimagehash, videoname, min(framenumber) AS first_frame, max(framenumber) AS last_frame,
       count(*) AS hits, first(framenumber ORDER BY hamming, framenumber) AS best_frame, min(hamming) AS best_hamming
FROM numbered GROUP BY targetimagehash, videoname, scene""",
)

DARK_SCENES = build_query(
    FRAMES,
    f"""
judged AS (
  SELECT videoname, framenumber, histogramvector::DOUBLE[] AS h, h[1] * h[1] >= 0.95 * list_dot_product(h, h) AS dark,
         len(list_filter(h[2:], lambda x: x <> 0)) = 0 AS black
  FROM (FROM frames WHERE is_usable OFFSET 0)),
numbered AS (
  SELECT *, count(*) FILTER (NOT dark) {_IN_VIDEO} AS run, lead(framenumber) {_IN_VIDEO} IS NULL AS is_last
  FROM judged)""",
    """SELECT videoname, min(framenumber) AS first_frame, max(framenumber) AS last_frame, count(*) AS frame_count,
       count(*) FILTER (black) AS black_frames, bool_or(is_last) AS ends_video
FROM numbered WHERE dark GROUP BY videoname, run""",
)

THIN_FRAMES = build_query(
    FRAMES,
    f"""
successors AS MATERIALIZED (
  SELECT videoname, a.framenumber, min(b.framenumber) AS successor FROM hashed a JOIN hashed b USING (videoname)
  WHERE b.framenumber > a.framenumber AND {hamming("a.bits", "b.bits")} > 8 GROUP BY ALL),
kept(videoname, framenumber) AS (
  SELECT videoname, min(framenumber) FROM hashed GROUP BY videoname
  UNION ALL SELECT videoname, successor FROM kept JOIN successors USING (videoname, framenumber))""",
    """SELECT k.videoname, k.framenumber, arg_min(framehash, f.framenumber) AS hashvalue, count(*) AS covers,
       max(f.framenumber) AS last_covered
FROM hashed f ASOF JOIN kept k ON f.videoname = k.videoname AND f.framenumber >= k.framenumber GROUP BY ALL""",
)
