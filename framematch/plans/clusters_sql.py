"""DuckDB reference query for the exact search in `clusters`."""

from framematch.plans.terms_sql import QUERY_KEY_COLUMNS, SEARCH, build_query

SEARCH_CLUSTERED_EXACT = build_query(
    SEARCH,
    f"SELECT {QUERY_KEY_COLUMNS}, frame_rank, videoname, framenumber, cosine_distance FROM matches_top",
)
