"""DuckDB SQL equivalents of the final results of the streaming jobs in `search`."""

from framematch.plans.search_sql import SEARCH_COSINE
from framematch.plans.terms_sql import (
    BY_HAMMING,
    HAMMING,
    LEGACY,
    REQUESTS,
    top_matches_ctes,
    build_query,
)

STREAM_SEARCH_COSINE = SEARCH_COSINE

STREAM_SEARCH_HAMMING = build_query(
    LEGACY,
    REQUESTS,
    """
named AS (
  SELECT targetimagehash, query_bits, imagename FROM requests
  QUALIFY row_number() OVER (PARTITION BY targetimagehash ORDER BY arrived_at DESC, message_id DESC) = 1)""",
    top_matches_ctes(
        "found",
        f"(SELECT *, {HAMMING} FROM named, legacy_hashed)",
        "targetimagehash",
        BY_HAMMING,
    ),
    """SELECT targetimagehash, match_rank, imagename, videoname, framenumber, frametime, videolink, framehash, hamming
FROM found""",
)
