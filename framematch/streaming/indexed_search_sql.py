"""DuckDB SQL equivalent of the final result of the streaming job in `indexed_search`."""

from framematch.plans.terms_sql import QUERY_KEY_COLUMNS, REQUESTS, build_query
from framematch.plans.upkeep_sql import REFRESH_ANSWERS

STREAM_SEARCH_INDEXED = build_query(
    REQUESTS,
    f"""
latest AS (
  SELECT {QUERY_KEY_COLUMNS}, last(message_id ORDER BY arrived_at, message_id) AS message_id
  FROM requests WHERE status = 'ok' GROUP BY ALL)""",
    f"""SELECT {QUERY_KEY_COLUMNS}, message_id, list(videoname ORDER BY match_rank) AS videonames,
       list(framenumber ORDER BY match_rank) AS framenumbers,
       list(cosine_distance ORDER BY match_rank) AS cosine_distances
FROM ({REFRESH_ANSWERS}) JOIN latest USING ({QUERY_KEY_COLUMNS}) GROUP BY ALL""",
)
