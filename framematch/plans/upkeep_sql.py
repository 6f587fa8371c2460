"""DuckDB reference queries for the jobs in `upkeep`."""

from framematch.plans.frame_store_sql import UPSERT_FRAMES
from framematch.plans.hash_index_sql import bands
from framematch.plans.search_sql import SEARCH_COSINE
from framematch.plans.series_sql import INCOMPLETE_SERIES
from framematch.plans.terms_sql import (
    FRAMES,
    PIVOT,
    QUERY_KEY_COLUMNS,
    REQUESTS,
    UPLOADS,
    cosine,
    hamming,
    normalize_hash,
    number,
    build_query,
)

_SERIES_KEY = "videoname, targetimagehash, imagename"

REFRESH_ANSWERS = build_query(
    f"written AS ({UPSERT_FRAMES})",
    f"old AS (SELECT {QUERY_KEY_COLUMNS}, videoname, framenumber, match_rank AS old_rank FROM ({SEARCH_COSINE}))",
    f"new AS ({SEARCH_COSINE.replace('frame_features', 'written')})",
    f"""SELECT {QUERY_KEY_COLUMNS}, match_rank, videoname, framenumber, new.frametime, hamming, cosine_distance, write_id, old_rank
FROM new JOIN written USING (videoname, framenumber) LEFT JOIN old USING ({QUERY_KEY_COLUMNS}, videoname, framenumber)""",
)

REPAIR_SERIES = build_query(
    FRAMES,
    REQUESTS,
    UPLOADS,
    f"""
damaged AS (
  SELECT {_SERIES_KEY}, {number(normalize_hash("targetimagehash"))} AS target FROM ({INCOMPLETE_SERIES})
  WHERE status != 'orphan' AND missing_frames > 0 AND target IS NOT NULL),
uploaded AS (
  SELECT imagename, hashvalue AS targetimagehash, first(histogramvector ORDER BY uploaded_at, upload_id) AS picture
  FROM uploads JOIN uploads_hashes USING (id) JOIN uploads_colours USING (id) GROUP BY ALL),
old AS (FROM prior_distances SEMI JOIN damaged USING ({_SERIES_KEY})),
computed AS (
  SELECT {_SERIES_KEY}, frametime, framenumber, {hamming("bits", "target")} AS hamming,
         {cosine("histogramvector", "coalesce(query_vector, picture)")} AS cosine_distance
  FROM damaged JOIN searchable USING (videoname) LEFT JOIN queries USING ({QUERY_KEY_COLUMNS}) LEFT JOIN uploaded USING ({QUERY_KEY_COLUMNS})
  WHERE isfinite(frametime)
  QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY}, frametime ORDER BY framenumber DESC) = 1),
fresh AS (
  FROM computed WHERE cosine_distance IS NOT NULL
  UNION FROM computed ANTI JOIN old USING ({_SERIES_KEY}, frametime))""",
    f"""SELECT *, true AS is_fresh FROM fresh
UNION ALL SELECT {_SERIES_KEY}, frametime, framenumber, hammingdistance, cosinesimilarity, false
FROM old ANTI JOIN fresh USING ({_SERIES_KEY}, frametime)""",
)

UPDATE_HASH_INDEXES = build_query(
    f"""
both_stores AS (
  SELECT videoname, framenumber, is_new, {number(normalize_hash("hashvalue"))} AS bits
  FROM (SELECT *, false AS is_new FROM frame_features
        UNION ALL BY NAME SELECT *, true AS is_new FROM ({UPSERT_FRAMES}))),
listed AS (
  SELECT *, unnest(list_transform(range(9), lambda band: 'band' || band) || ['pivot']) AS list_kind,
         unnest({bands("bits")}::INTEGER[] || [{hamming("bits", PIVOT)}]) AS list_value
  FROM both_stores WHERE bits IS NOT NULL)""",
    """SELECT list_kind, list_value, count(*) FILTER (is_new) AS frame_count,
       count(DISTINCT bits) FILTER (is_new) AS hash_count, count(*) FILTER (is_new AND stores = 1) AS frames_in,
       count(*) FILTER (NOT is_new AND stores = 1) AS frames_out
FROM (SELECT *, count(*) OVER (PARTITION BY videoname, framenumber, list_kind, list_value) AS stores FROM listed)
GROUP BY ALL""",
)
