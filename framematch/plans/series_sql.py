"""DuckDB reference queries for the jobs in `series`."""

from framematch.plans.terms_sql import CACHE, SEARCH, build_query

_SERIES_KEY = "videoname, targetimagehash, imagename"
_ARRAY_AGGREGATES = """count(*) AS points, list(frametime ORDER BY frametime) AS times,
       list(hammingdistance ORDER BY frametime) AS distances,
       list(cosinesimilarity ORDER BY frametime) AS cosinedistances"""

DISTANCE_SERIES = (
    f"SELECT {_SERIES_KEY}, {_ARRAY_AGGREGATES} FROM prior_distances GROUP BY ALL"
)

DISTANCE_SERIES_PAGES = f"""
SELECT {_SERIES_KEY},
       coalesce(TRY_CAST(floor(frametime::DOUBLE / 600) AS BIGINT),
                IF(frametime > 0, 9223372036854775807, -9223372036854775808)) AS page, {_ARRAY_AGGREGATES}
FROM prior_distances GROUP BY ALL"""

SERIES_AROUND_MATCH = build_query(
    CACHE,
    f"""SELECT targetimagehash, imagename, match_rank, p.frametime, videoname,
       p.frametime::DOUBLE - m.frametime::DOUBLE AS time_offset, p.hammingdistance AS hamming,
       p.cosinesimilarity AS cosine_distance
FROM cache m JOIN prior_distances p USING ({_SERIES_KEY}) WHERE abs(time_offset) <= 3""",
)

INCOMPLETE_SERIES = build_query(
    f"""
matched AS (SELECT DISTINCT {_SERIES_KEY}, true AS has_match FROM prior_matches WHERE videoname IS NOT NULL),
curves AS (SELECT {_SERIES_KEY}, count(*) AS stored, list(framenumber) AS covered FROM prior_distances GROUP BY ALL),
judged AS (
  SELECT {_SERIES_KEY}, has_match, coalesce(stored, 0) AS points,
         count(framenumber) FILTER (list_contains(covered, framenumber) IS NOT TRUE) AS missing_frames
  FROM matched FULL JOIN curves USING ({_SERIES_KEY}) LEFT JOIN frame_features USING (videoname) GROUP BY ALL)""",
    f"""SELECT {_SERIES_KEY},
       CASE WHEN has_match IS NULL THEN 'orphan' WHEN points = 0 THEN 'missing'
            WHEN missing_frames > 0 THEN 'partial' END AS status, points, missing_frames
FROM judged WHERE status IS NOT NULL""",
)

UPSERT_DISTANCES = build_query(
    SEARCH,
    f"""
fresh AS (
  FROM scored SEMI JOIN matches USING ({_SERIES_KEY}) WHERE isfinite(frametime)
  QUALIFY row_number() OVER (PARTITION BY {_SERIES_KEY}, frametime ORDER BY framenumber DESC) = 1)""",
    f"""SELECT {_SERIES_KEY}, frametime, framenumber, hamming, cosine_distance, true AS is_fresh FROM fresh
UNION ALL SELECT {_SERIES_KEY}, frametime, framenumber, hammingdistance, cosinesimilarity, false
FROM prior_distances ANTI JOIN fresh USING ({_SERIES_KEY}, frametime)""",
)
