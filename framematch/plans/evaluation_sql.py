"""DuckDB SQL equivalents of the jobs in `evaluation`."""

from framematch.plans.terms_sql import (
    BY_HAMMING,
    FRAMES,
    QUERY_KEY_COLUMNS,
    SEARCH,
    top_matches_ctes,
    hamming,
    build_query,
)

DISTANCE_PROFILE = build_query(
    SEARCH,
    f"""SELECT {QUERY_KEY_COLUMNS}, hamming, count(*) AS frame_count, min(cosine_distance) AS min_cosine,
       avg(cosine_distance) AS mean_cosine, max(cosine_distance) AS max_cosine
FROM scored GROUP BY ALL""",
)

_FRAME_LIST = f"SELECT {QUERY_KEY_COLUMNS}, list((videoname, framenumber)) AS items FROM {{}} GROUP BY ALL"
_VIDEO_LIST = f"SELECT {QUERY_KEY_COLUMNS}, list(videoname ORDER BY match_rank) AS items FROM {{}} GROUP BY ALL"

METRIC_AGREEMENT = build_query(
    SEARCH,
    top_matches_ctes("by_hash", "scored", QUERY_KEY_COLUMNS, BY_HAMMING),
    f"""SELECT {QUERY_KEY_COLUMNS}, len(list_intersect(cf.items, hf.items))::INTEGER AS shared_frames,
       len(cv.items)::INTEGER AS cosine_videos, len(hv.items)::INTEGER AS hamming_videos,
       len(list_intersect(cv.items, hv.items))::INTEGER AS shared_videos, cv.items[1] = hv.items[1] AS same_first_video
FROM ({_FRAME_LIST.format("matches_top")}) cf JOIN ({_FRAME_LIST.format("by_hash_top")}) hf USING ({QUERY_KEY_COLUMNS})
     JOIN ({_VIDEO_LIST.format("matches")}) cv USING ({QUERY_KEY_COLUMNS})
     JOIN ({_VIDEO_LIST.format("by_hash")}) hv USING ({QUERY_KEY_COLUMNS})""",
)

HAMMING_CUTOFF_QUALITY = build_query(
    FRAMES,
    f"""
judged AS (
  SELECT looks_alike, {hamming("a.bits", "b.bits")} AS distance FROM pair_labels
  JOIN hashed a ON a.videoname = video_a AND a.framenumber = frame_a
  JOIN hashed b ON b.videoname = video_b AND b.framenumber = frame_b)""",
    """SELECT n::INTEGER AS cutoff, count(*) FILTER (distance <= n AND looks_alike) AS true_pos,
       count(*) FILTER (distance <= n AND NOT looks_alike) AS false_pos,
       count(*) FILTER (distance > n AND looks_alike) AS false_neg,
       count(*) FILTER (distance > n AND NOT looks_alike) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM range(65) AS cutoffs(n) LEFT JOIN judged ON true GROUP BY n""",
)
