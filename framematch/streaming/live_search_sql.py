"""DuckDB SQL equivalent of the final result of the streaming job in `live_search`."""

from framematch.plans.terms_sql import (
    BY_COSINE,
    KEYED_WRITES,
    QUERY_KEY_COLUMNS,
    REQUESTS,
    top_matches_ctes,
    cosine,
    normalize_hash,
    build_query,
    usable,
)

STREAM_SEARCH_LIVE_STORE = build_query(
    REQUESTS,
    KEYED_WRITES,
    f"""
firsts AS (
  FROM requests WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY {QUERY_KEY_COLUMNS} ORDER BY arrived_at, message_id) = 1),
states AS MATERIALIZED (
  SELECT videoname, framenumber, write_id, written_at,
         IF({normalize_hash("hashvalue")} IS NOT NULL AND {usable("histogramvector")}, histogramvector, NULL) AS vector
  FROM (FROM frame_features UNION ALL BY NAME FROM keyed_writes)),
seen AS (
  FROM (SELECT {QUERY_KEY_COLUMNS}, message_id, videoname, framenumber, write_id, written_at,
               {cosine("vector", "query_vector")} AS cosine_distance
        FROM firsts, states WHERE written_at IS NULL OR written_at <= arrived_at)
  QUALIFY cosine_distance IS NOT NULL AND row_number()
    OVER (PARTITION BY message_id, videoname, framenumber ORDER BY written_at DESC NULLS LAST, write_id DESC) = 1)""",
    top_matches_ctes("found", "seen", QUERY_KEY_COLUMNS, BY_COSINE),
    f"SELECT {QUERY_KEY_COLUMNS}, match_rank, message_id, videoname, framenumber, write_id, cosine_distance FROM found",
)
