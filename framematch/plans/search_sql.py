"""DuckDB reference queries for the jobs in `search`."""

from framematch.plans.terms_sql import (
    BY_COSINE,
    BY_HAMMING,
    FRAMES,
    HAMMING,
    LEGACY,
    MATCH_COLUMNS,
    QUERY_KEY_COLUMNS,
    REQUESTS,
    SEARCH,
    top_matches_ctes,
    cosine,
    build_query,
)

DECODE_REQUESTS = build_query(
    REQUESTS,
    f"SELECT message_id, status, {QUERY_KEY_COLUMNS}, sent_time, query_vector AS histogramvector FROM messages",
)

SEARCH_COSINE = build_query(
    SEARCH, f"SELECT {QUERY_KEY_COLUMNS}, {MATCH_COLUMNS}, cosine_distance FROM matches"
)

SEARCH_HAMMING = build_query(
    FRAMES,
    REQUESTS,
    top_matches_ctes(
        "found",
        f"(SELECT *, {HAMMING} FROM images, hashed)",
        QUERY_KEY_COLUMNS,
        BY_HAMMING,
    ),
    f"SELECT {QUERY_KEY_COLUMNS}, {MATCH_COLUMNS} FROM found",
)

TOP_FRAMES_COSINE = build_query(
    SEARCH,
    f"SELECT {QUERY_KEY_COLUMNS}, frame_rank, videoname, framenumber, hamming, cosine_distance FROM matches_top",
)

TOP_FRAMES_HAMMING = build_query(
    LEGACY,
    REQUESTS,
    top_matches_ctes(
        "found",
        f"(SELECT *, {HAMMING} FROM asked, legacy_hashed)",
        "targetimagehash",
        BY_HAMMING,
    ),
    "SELECT targetimagehash, frame_rank, videoname, framenumber, framehash, hamming FROM found_top",
)

BEST_VIDEOS = build_query(
    SEARCH,
    f"""SELECT {QUERY_KEY_COLUMNS}, row_number() OVER (PARTITION BY {QUERY_KEY_COLUMNS} ORDER BY {BY_COSINE})::INTEGER AS video_rank,
       videoname, framenumber, frametime, hamming, cosine_distance
FROM (FROM scored QUALIFY row_number() OVER (PARTITION BY {QUERY_KEY_COLUMNS}, videoname ORDER BY {BY_COSINE}) = 1)
QUALIFY video_rank <= 3""",
)

SEARCH_BOTH_DISTANCES = build_query(
    SEARCH,
    f"admitted AS (SELECT *, count(*) OVER (PARTITION BY {QUERY_KEY_COLUMNS}) AS candidates FROM scored WHERE hamming <= 8)",
    top_matches_ctes("found", "admitted", QUERY_KEY_COLUMNS, BY_COSINE),
    f"SELECT {QUERY_KEY_COLUMNS}, match_rank, videoname, framenumber, hamming, cosine_distance, candidates FROM found",
)

SEARCH_SHARED_SLOTS = build_query(
    FRAMES,
    REQUESTS,
    f"""
pairs AS (
  SELECT to_timestamp(epoch_us(arrived_at) // 5000000 * 5) AS batch_start, message_id, imagename, videoname,
         framenumber, {cosine("histogramvector", "query_vector")} AS cosine_distance
  FROM requests, searchable WHERE status = 'ok')""",
    top_matches_ctes("found", "pairs", "batch_start", f"{BY_COSINE}, message_id"),
    "SELECT batch_start, match_rank, message_id, imagename, videoname, framenumber, cosine_distance FROM found",
)

WINNER_DISTANCES = build_query(
    SEARCH,
    f"""SELECT s.* EXCLUDE (videolink), s.framenumber = m.framenumber AS is_match
FROM scored s JOIN matches m USING ({QUERY_KEY_COLUMNS}, videoname)""",
)

WINNING_VIDEOS = build_query(
    SEARCH,
    f"""SELECT videoname, count(*) AS query_count, count_if(match_rank = 1)::BIGINT AS first_places,
       sum(sent)::BIGINT AS request_count, min(cosine_distance) AS best_distance
FROM matches JOIN (SELECT {QUERY_KEY_COLUMNS}, count(*) AS sent FROM requests GROUP BY ALL) USING ({QUERY_KEY_COLUMNS}) GROUP BY videoname""",
)
