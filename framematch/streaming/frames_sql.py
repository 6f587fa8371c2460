"""DuckDB SQL equivalents of the final results of the streaming jobs in `frames`."""

from framematch.plans.terms_sql import (
    FRAME_COLUMNS,
    HAMMING,
    KEYED_WRITES,
    REQUESTS,
    SAMPLES,
    normalize_hash,
    number,
    build_query,
)

STREAM_INGEST_VIDEOS = build_query(
    SAMPLES,
    f"SELECT {FRAME_COLUMNS}, file_path FROM extracted JOIN samples_colours USING (id)",
)

STREAM_FRAME_UPSERTS = build_query(
    KEYED_WRITES, f"SELECT {FRAME_COLUMNS}, write_id, written_at FROM latest_writes"
)

STREAM_STANDING_QUERIES = build_query(
    REQUESTS,
    KEYED_WRITES,
    f"""SELECT write_id, targetimagehash, videoname, framenumber, written_at, {HAMMING}
FROM asked, (SELECT *, {number(normalize_hash("hashvalue"))} AS bits FROM keyed_writes) WHERE hamming <= 8""",
)
