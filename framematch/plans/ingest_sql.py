"""DuckDB reference queries for the jobs in `ingest`."""

from framematch.plans.terms_sql import (
    FRAME_COLUMNS,
    SAMPLES,
    features,
    video_link,
    build_query,
    unit,
    video_id,
)

INGEST_VIDEOS = build_query(
    SAMPLES,
    f"""SELECT {FRAME_COLUMNS},
       EXISTS (FROM frame_features f WHERE f.videoname = e.videoname AND f.framenumber = e.framenumber) AS replaced
FROM extracted e JOIN samples_colours USING (id)""",
)

INGEST_VIDEO_HASHES = build_query(
    SAMPLES,
    """SELECT videoname, framenumber, frametime, hashvalue, videolink, true AS from_file FROM extracted
UNION ALL SELECT *, false FROM legacy_frames ANTI JOIN extracted USING (videoname, framenumber)""",
)

VIDEO_FILE_INVENTORY = build_query(
    SAMPLES,
    f"""SELECT file_path, videoname, {video_id("videoname")} AS video_id, {video_link("videoname")} AS videolink,
       contains(videoname, '.mp4') AS has_mp4, octet_length(file_bytes) AS size_bytes,
       CASE WHEN pictures IS NULL THEN 'unreadable'
            WHEN size_bytes = 16 + 3 * pictures * width * height THEN 'ok' ELSE 'cut_off' END AS status,
       width, height, pictures, pictures // 5 AS sampled,
       videoname IN (SELECT videoname FROM frame_features) AS is_indexed
FROM files""",
)

EXPORT_SAMPLED_FRAMES = build_query(
    SAMPLES,
    """SELECT file_path, framenumber, 'frame' || framenumber AS still_name, width, height,
       sha256(pixels) AS pixel_sha256
FROM samples""",
)

VIDEO_COLOUR_PROFILES = build_query(
    SAMPLES,
    """
reels AS MATERIALIZED (
  SELECT row_number() OVER () AS id, file_path, pictures, width, files.height * pictures AS height,
         file_bytes[17:16 + 3 * width * files.height * pictures] AS pixels
  FROM files WHERE pictures > 0)""",
    features("reels"),
    f"""SELECT file_path, pictures, pixel_counts, {unit("pixel_counts")} AS colour_profile,
       list_position(pixel_counts, list_max(pixel_counts)) - 1 AS dominant_bin
FROM reels JOIN reels_colours USING (id)""",
)
