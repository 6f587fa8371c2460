"""DuckDB reference queries for the jobs in `uploads`."""

from framematch.plans.terms_sql import SAMPLES, UPLOADS, cosine, hamming, build_query

VALIDATE_UPLOADS = build_query(
    UPLOADS,
    """SELECT upload_id, status, imagename, IF(status = 'accepted', width, NULL) AS width,
       IF(status = 'accepted', height, NULL) AS height
FROM checked""",
)

UPLOAD_GALLERY = build_query(
    UPLOADS,
    """SELECT imagename, upload_id, uploaded_at, octet_length(file_bytes) AS size_bytes,
       count(*) OVER (PARTITION BY imagename) AS upload_count,
       count(DISTINCT file_bytes) OVER (PARTITION BY imagename) AS distinct_contents
FROM uploads QUALIFY row_number() OVER (PARTITION BY imagename ORDER BY uploaded_at DESC, upload_id DESC) = 1""",
)

IMAGE_HISTOGRAMS = build_query(
    UPLOADS,
    """SELECT id AS upload_id, pixel_counts, histogramvector,
       list_position(pixel_counts, list_max(pixel_counts)) - 1 AS dominant_bin
FROM uploads_colours""",
)

IMAGE_HASHES = build_query(
    UPLOADS, "SELECT id AS upload_id, coefficients, hashvalue FROM uploads_hashes"
)

HEX_DIGIT_DISTANCES = build_query(
    UPLOADS,
    "described AS (FROM uploads JOIN uploads_hashes USING (id))",
    f"""SELECT u.upload_id, u.imagename, u.hashvalue, mismatches(u.hashvalue, t.hashvalue)::INTEGER AS digit_distance,
       {hamming("u.bits", "t.bits")} AS hamming
FROM described u, (FROM described ORDER BY uploaded_at, upload_id LIMIT 1) t WHERE u.file_name LIKE '%.jpg'""",
)

_GALLERY_PAIRS = f"""
gallery AS (
  FROM uploads JOIN uploads_colours USING (id)
  QUALIFY row_number() OVER (PARTITION BY imagename ORDER BY uploaded_at DESC, upload_id DESC) = 1),
pairs AS (
  SELECT *, row_number() OVER (PARTITION BY imagename ORDER BY a, file_path, framenumber) AS rank_a,
         row_number() OVER (PARTITION BY imagename ORDER BY b, file_path, framenumber) AS rank_b
  FROM (SELECT imagename, file_path, framenumber, {cosine("g.histogramvector", "c.histogramvector")} AS a,
               {cosine("g.fine_hue_vector", "c.fine_hue_vector")} AS b
        FROM gallery g, samples s, samples_colours c WHERE s.id = c.id))"""

NEAREST_RAW_FRAMES = build_query(
    UPLOADS,
    SAMPLES,
    _GALLERY_PAIRS,
    """SELECT imagename, row_number() OVER (PARTITION BY imagename ORDER BY rank_a DESC)::INTEGER AS list_position,
       file_path, framenumber, round(1 - a, 6) AS cosine_similarity
FROM pairs WHERE rank_a <= 5""",
)

COMPARE_BIN_LAYOUTS = build_query(
    UPLOADS,
    SAMPLES,
    _GALLERY_PAIRS,
    """SELECT imagename,
       arg_min(file_path, rank_a) AS file_a, arg_min(framenumber, rank_a) AS frame_a, min(a) AS distance_a,
       arg_min(file_path, rank_b) AS file_b, arg_min(framenumber, rank_b) AS frame_b, min(b) AS distance_b,
       count_if(rank_a <= 5 AND rank_b <= 5)::INTEGER AS shared
FROM pairs GROUP BY imagename""",
)
