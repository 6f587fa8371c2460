"""DuckDB SQL equivalents of the jobs in `frame_store`."""

from framematch.plans.terms_sql import (
    FRAME_COLUMNS,
    FRAMES,
    KEYED_WRITES,
    build_query,
    unit,
)

UPSERT_FRAMES = build_query(
    KEYED_WRITES,
    f"""SELECT {FRAME_COLUMNS}, write_id FROM latest_writes
UNION ALL SELECT *, NULL FROM frame_features ANTI JOIN latest_writes USING (videoname, framenumber)""",
)

APPEND_FRAME_WRITES = build_query(
    KEYED_WRITES,
    """SELECT make_timestamp(epoch_us(written_at))::DATE AS write_day, count(*) AS write_count,
       count(DISTINCT videoname) AS video_count, count(DISTINCT (videoname, framenumber)) AS frame_count,
       count_if(turn = 1)::BIGINT AS first_writes
FROM (SELECT *, row_number() OVER (PARTITION BY videoname, framenumber ORDER BY written_at) AS turn FROM keyed_writes)
GROUP BY ALL""",
)

BUILD_SEARCH_SNAPSHOT = build_query(
    FRAMES,
    f"""SELECT videoname, framenumber, frametime, framehash AS hashvalue, videolink,
       {unit("searchable.histogramvector")} AS histogramvector,
       row_number() OVER (PARTITION BY videoname ORDER BY framenumber) AS frame_position
FROM searchable""",
)

MIGRATE_LEGACY_FRAMES = build_query(
    FRAMES,
    f"""SELECT {FRAME_COLUMNS}, coalesce(origin, 'current') AS origin, bits IS NULL OR NOT is_usable AS needs_extraction
FROM frames LEFT JOIN (SELECT videoname, framenumber, 'both' AS origin FROM legacy_frames)
     USING (videoname, framenumber)
UNION ALL SELECT *, NULL, 'legacy', true FROM legacy_frames ANTI JOIN frames USING (videoname, framenumber)""",
)
