"""DuckDB SQL equivalent of the final result of the streaming job in `uploads`."""

from framematch.plans.terms_sql import (
    CACHE,
    FRAMES,
    QUERY_KEY_COLUMNS,
    SCORED,
    UPLOADS,
    build_query,
)

_SERIES = "videoname, targetimagehash, imagename"

STREAM_SERVE_UPLOADS = build_query(
    FRAMES,
    UPLOADS,
    CACHE,
    f"""
firsts AS (
  SELECT upload_id, imagename, hashvalue AS targetimagehash, bits AS query_bits, histogramvector AS query_vector
  FROM uploads JOIN uploads_hashes USING (id) JOIN uploads_colours USING (id)
  QUALIFY row_number() OVER (PARTITION BY imagename, hashvalue ORDER BY uploaded_at, upload_id) = 1),
queries AS (FROM firsts ANTI JOIN cache USING ({QUERY_KEY_COLUMNS}))""",
    SCORED,
    f"""
answers AS (
  SELECT *, cosinesimilarity::DOUBLE AS cosine_distance
  FROM cache SEMI JOIN firsts USING ({QUERY_KEY_COLUMNS}) WHERE match_rank <= 3
  UNION ALL BY NAME FROM matches JOIN queries USING ({QUERY_KEY_COLUMNS})),
fresh AS (
  FROM scored SEMI JOIN matches USING ({_SERIES}) WHERE isfinite(frametime)
  QUALIFY row_number() OVER (PARTITION BY {_SERIES}, frametime ORDER BY framenumber DESC) = 1),
curves AS (
  SELECT {_SERIES}, count(*) AS points, avg(cosine_distance) FILTER (isfinite(cosine_distance)) AS curve_mean
  FROM (SELECT {_SERIES}, cosine_distance FROM fresh UNION ALL
        SELECT {_SERIES}, cosinesimilarity FROM prior_distances ANTI JOIN fresh USING ({_SERIES}, frametime))
  GROUP BY ALL)""",
    f"""SELECT {QUERY_KEY_COLUMNS}, match_rank, upload_id AS sent_upload, videoname, framenumber, frametime, videolink,
       cosine_distance, coalesce(points, 0) AS curve_points, curve_mean
FROM answers LEFT JOIN curves USING ({_SERIES})""",
)
