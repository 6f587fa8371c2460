"""DuckDB reference queries for the jobs in `answers`."""

from framematch.plans.terms_sql import (
    BY_HAMMING,
    CACHE,
    FRAMES,
    HAMMING,
    QUERY_KEY_COLUMNS,
    REQUESTS,
    SCORED,
    SEARCH,
    START_SECOND,
    UPLOADS,
    top_matches_ctes,
    build_query,
)

RESULT_PLAYLIST = build_query(
    CACHE,
    f"""SELECT targetimagehash, imagename, match_rank, videoname, right(videolink, 11) AS video_id, frametime,
       {START_SECOND} AS start_second, hammingdistance AS hamming, cosinesimilarity AS cosine_distance
FROM cache WHERE match_rank <= 3""",
)

UNCACHED_REQUESTS = build_query(
    REQUESTS,
    f"""SELECT {QUERY_KEY_COLUMNS}, count(*) AS request_count, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       bool_or(status = 'ok') AS has_histogram
FROM requests ANTI JOIN prior_matches USING ({QUERY_KEY_COLUMNS}) GROUP BY ALL""",
)

ANSWER_REQUESTS = build_query(
    SEARCH,
    CACHE,
    f"hash_only AS (FROM images ANTI JOIN queries USING ({QUERY_KEY_COLUMNS}))",
    top_matches_ctes(
        "by_hash",
        f"(SELECT *, {HAMMING} FROM hash_only, hashed)",
        QUERY_KEY_COLUMNS,
        BY_HAMMING,
    ),
    f"""SELECT {QUERY_KEY_COLUMNS}, match_rank, 'cache' AS answered_by, videoname, framenumber, hammingdistance AS hamming,
       cosinesimilarity::DOUBLE AS cosine_distance
FROM cache SEMI JOIN images USING ({QUERY_KEY_COLUMNS}) WHERE match_rank <= 3
UNION ALL SELECT {QUERY_KEY_COLUMNS}, match_rank, 'cosine', videoname, framenumber, hamming, cosine_distance
FROM matches ANTI JOIN cache USING ({QUERY_KEY_COLUMNS})
UNION ALL SELECT {QUERY_KEY_COLUMNS}, match_rank, 'hamming', videoname, framenumber, hamming, NULL
FROM by_hash ANTI JOIN cache USING ({QUERY_KEY_COLUMNS})""",
)

ANSWER_UPLOADS = build_query(
    FRAMES,
    UPLOADS,
    CACHE,
    f"""
described AS (
  SELECT upload_id, uploaded_at, imagename, hashvalue AS targetimagehash, bits AS query_bits,
         histogramvector AS query_vector
  FROM uploads JOIN uploads_hashes USING (id) JOIN uploads_colours USING (id)),
queries AS (
  FROM described ANTI JOIN cache USING ({QUERY_KEY_COLUMNS})
  QUALIFY row_number() OVER (PARTITION BY {QUERY_KEY_COLUMNS} ORDER BY uploaded_at, upload_id) = 1)""",
    SCORED,
    """
answers AS (
  SELECT *, true AS from_cache, cosinesimilarity::DOUBLE AS cosine_distance FROM cache WHERE match_rank <= 3
  UNION ALL BY NAME SELECT *, false AS from_cache FROM matches)""",
    f"""SELECT upload_id, match_rank, {QUERY_KEY_COLUMNS}, from_cache, videoname, framenumber, cosine_distance,
       right(videolink, 11) AS video_id, {START_SECOND} AS start_second
FROM described JOIN answers USING ({QUERY_KEY_COLUMNS})""",
)

UPSERT_MATCHES = build_query(
    SEARCH,
    CACHE,
    f"""SELECT {QUERY_KEY_COLUMNS}, match_rank, videoname, framenumber, frametime, hamming, cosine_distance, true AS is_fresh
FROM matches
UNION ALL SELECT {QUERY_KEY_COLUMNS}, match_rank, videoname, framenumber, frametime, hammingdistance, cosinesimilarity, false
FROM cache ANTI JOIN matches USING ({QUERY_KEY_COLUMNS})""",
)

MATCHES_BY_HASH = build_query(
    REQUESTS,
    """
leaders AS (
  FROM prior_matches SEMI JOIN asked USING (targetimagehash) WHERE videoname IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY targetimagehash, videoname ORDER BY cosinesimilarity, imagename) = 1)""",
    """SELECT targetimagehash,
       row_number() OVER (PARTITION BY targetimagehash ORDER BY cosinesimilarity, imagename)::INTEGER AS match_rank,
       imagename AS cached_name, videoname, framenumber, cosinesimilarity AS cosine_distance
FROM leaders QUALIFY match_rank <= 3""",
)

STALE_MATCHES = build_query(
    SEARCH,
    CACHE,
    f"""
earlier AS (
  SELECT {QUERY_KEY_COLUMNS}, videoname, min(match_rank) AS old_rank FROM cache SEMI JOIN queries USING ({QUERY_KEY_COLUMNS})
  WHERE match_rank <= 3 AND videoname IS NOT NULL GROUP BY ALL),
today AS (SELECT {QUERY_KEY_COLUMNS}, videoname, match_rank AS new_rank FROM matches SEMI JOIN cache USING ({QUERY_KEY_COLUMNS}))""",
    f"""SELECT {QUERY_KEY_COLUMNS}, videoname,
       CASE WHEN old_rank IS NULL THEN 'new' WHEN new_rank IS NULL THEN 'dropped' ELSE 'kept' END AS status,
       old_rank, new_rank
FROM earlier FULL JOIN today USING ({QUERY_KEY_COLUMNS}, videoname)""",
)
