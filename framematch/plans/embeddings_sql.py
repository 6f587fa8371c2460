"""DuckDB SQL equivalents of the jobs in `embeddings`."""

from framematch.plans.terms_sql import (
    BY_COSINE,
    top_matches_ctes,
    cosine,
    build_query,
    usable,
)

_PAIRS = f"""
asking AS MATERIALIZED (FROM query_embeddings WHERE {usable("embedding", 128)}),
stills AS MATERIALIZED (FROM still_embeddings WHERE {usable("embedding", 128)}),
pairs AS (
  SELECT imagename, still_path, videoname, framenumber, {cosine("q.embedding", "s.embedding")} AS cosine_distance
  FROM asking q, stills s)"""

NEAREST_EMBEDDINGS = build_query(
    _PAIRS,
    """SELECT imagename, row_number() OVER (PARTITION BY imagename ORDER BY place DESC)::INTEGER AS list_position,
       still_path, videoname, framenumber, round(1 - cosine_distance, 6) AS cosine_similarity
FROM (SELECT *, row_number() OVER (PARTITION BY imagename ORDER BY cosine_distance, still_path) AS place
      FROM pairs WHERE still_path LIKE '%.jpg' QUALIFY place <= 5)""",
)

SEARCH_EMBEDDINGS = build_query(
    _PAIRS,
    "keyed AS (FROM pairs WHERE videoname IS NOT NULL AND framenumber IS NOT NULL)",
    top_matches_ctes("found", "keyed", "imagename", f"{BY_COSINE}, still_path"),
    """SELECT imagename, match_rank, still_path, videoname, framenumber, frametime, videolink, cosine_distance
FROM found LEFT JOIN frame_features USING (videoname, framenumber)""",
)
