"""Shared DuckDB SQL expressions and CTEs used to build each job's reference query.

The queries use cross joins and windows over entire videos. They are meant to be easy to verify on
small tables, so that tests can compare the Spark jobs' output against them.
"""


def build_query(*parts: str) -> str:
    """Build a query from common table expressions followed by the final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def normalize_hash(raw_hash: str) -> str:
    return f"CASE WHEN regexp_full_match({raw_hash}, '[0-9a-fA-F]{{1,16}}') THEN lpad(lower({raw_hash}), 16, '0') END"


def number(normalized_hash: str) -> str:
    return f"('0x' || {normalized_hash})::UBIGINT"


def hamming(left: str, right: str) -> str:
    return f"bit_count(xor({left}, {right}))::INTEGER"


def usable(vector: str, size: int = 96) -> str:
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    nonzero_count = f"len(list_filter({vector}, lambda x: x <> 0))"
    return f"coalesce(len({vector}) = {size} AND {finite_count} = {size} AND {nonzero_count} > 0, false)"


def cosine(left: str, right: str) -> str:
    return f"abs(round(1 - list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[]), 6))"


def unit(vector: str) -> str:
    l2_norm = f"sqrt(list_dot_product({vector}::DOUBLE[], {vector}::DOUBLE[]))"
    return f"list_transform([{l2_norm}], lambda n: list_transform({vector}, lambda x: (x / n)::FLOAT))[1]"


def video_id(name: str) -> str:
    return f"right(split_part({name}, '.mp4', 1), 11)"


def video_link(name: str) -> str:
    return f"'www.tube.example/watch?v=' || {video_id(name)}"


def top_matches_ctes(
    name: str, scored_table: str, partition_by: str, order_by: str
) -> str:
    """Build CTEs ``<name>_top`` (top 30 frames per partition) and ``<name>`` (the top three videos among them)."""
    return f"""
{name}_top AS (
  SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INTEGER AS frame_rank
  FROM {scored_table} QUALIFY frame_rank <= 30),
{name} AS (
  SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY frame_rank)::INTEGER AS match_rank
  FROM (FROM {name}_top QUALIFY row_number() OVER (PARTITION BY {partition_by}, videoname ORDER BY frame_rank) = 1)
  QUALIFY match_rank <= 3)"""


def with_header(table: str) -> str:
    """Build a subquery that adds parsed file header fields to ``table``, or nulls if the header is invalid."""
    return f"""(
  SELECT * EXCLUDE (w, h, n, d), IF(readable, w, NULL)::INTEGER AS width, IF(readable, h, NULL)::INTEGER AS height,
         IF(readable, n / d, NULL) AS frame_rate,
         IF(readable, (octet_length(file_bytes) - 16) // (3 * w * h), NULL) AS pictures
  FROM (SELECT *, hex(file_bytes[1:16]) AS head,
               TRY_CAST('0x' || head[9:12] AS BIGINT) AS w, TRY_CAST('0x' || head[13:16] AS BIGINT) AS h,
               TRY_CAST('0x' || head[17:24] AS BIGINT) AS n, TRY_CAST('0x' || head[25:32] AS BIGINT) AS d,
               len(head) = 32 AND head[1:8] = hex('RAWV') AND least(w, h) >= 32 AND least(n, d) > 0 AS readable
        FROM {table}))"""


def features(name: str) -> str:
    """Build CTEs ``<name>_hashes`` and ``<name>_colours`` from the images in ``<name>`` (id, width, height, pixels)."""
    return f"""
{name}_pixels AS NOT MATERIALIZED (
  SELECT id, 32 * (place // width) // height AS i, 32 * (place % width) // width AS j,
         bgr >> 16 AS b, (bgr >> 8) & 255 AS g, bgr & 255 AS r
  FROM (SELECT id, width, height, unnest(range(width * height)) AS place,
               ('0x' || unnest(regexp_extract_all(hex(pixels), '......')))::INTEGER AS bgr FROM {name})),
{name}_coefficients AS (
  SELECT id, 8 * u + v AS place,
         sum(grey * cos(pi() * u * (2 * i + 1) / 64) * cos(pi() * v * (2 * j + 1) / 64)) AS thousandths,
         round(round(10 * thousandths, 5)) / 10000 AS value
  FROM (SELECT id, i, j, avg(299 * r + 587 * g + 114 * b) AS grey FROM {name}_pixels GROUP BY ALL),
       range(8) AS us(u), range(8) AS vs(v)
  GROUP BY ALL),
{name}_hashes AS (
  SELECT id, list(value ORDER BY place) AS coefficients,
         sum(IF(value > middle, 1::HUGEINT << (63 - place), 0))::UBIGINT AS bits,
         lpad(lower(hex(bits)), 16, '0') AS hashvalue
  FROM (SELECT *, median(value) OVER (PARTITION BY id) AS middle FROM {name}_coefficients) GROUP BY id),
{name}_hsv AS (
  SELECT id, greatest(r, g, b) AS v, v - least(r, g, b) AS c, IF(v = 0, 0, 255 * c / v) AS s,
         CASE WHEN c = 0 THEN 0 WHEN v = r THEN 30 * (g - b + IF(g < b, 6 * c, 0)) / c
              WHEN v = g THEN 30 * (b - r + 2 * c) / c ELSE 30 * (r - g + 4 * c) / c END AS h
  FROM {name}_pixels),
{name}_colours AS (
  SELECT id, list_transform(range(96), lambda k: coalesce(a[k], 0)::BIGINT) AS pixel_counts,
         list_transform(range(96), lambda k: coalesce(b[k], 0)::BIGINT) AS fine_hue_counts,
         {unit("pixel_counts")} AS histogramvector, {unit("fine_hue_counts")} AS fine_hue_vector
  FROM (SELECT id, histogram((24 * floor(h / 45) + 3 * floor(s / 32) + 3 * v // 256)::BIGINT) AS a,
               histogram((12 * floor(h / 22.5) + 3 * floor(s / 64) + 3 * v // 256)::BIGINT) AS b
        FROM {name}_hsv GROUP BY id))"""


QUERY_KEY_COLUMNS = "imagename, targetimagehash"
PIVOT = number("'aaaaaaaaaaaaaaaa'")
START_SECOND = "TRY_CAST(trunc(frametime) AS BIGINT) - 3"

FRAMES = f"""
frames AS (
  SELECT *, {normalize_hash("hashvalue")} AS framehash, {number("framehash")} AS bits,
         {usable("histogramvector")} AS is_usable
  FROM frame_features),
hashed AS (SELECT * EXCLUDE (histogramvector) FROM frames WHERE bits IS NOT NULL),
searchable AS (FROM frames WHERE bits IS NOT NULL AND is_usable)"""

LEGACY = f"""
legacy AS (SELECT *, {normalize_hash("hashvalue")} AS framehash, {number("framehash")} AS bits FROM legacy_frames),
legacy_hashed AS (FROM legacy WHERE bits IS NOT NULL)"""

_NUMBERS = "('UBIGINT', 'BIGINT', 'DOUBLE')"

REQUESTS = f"""
fields AS (
  SELECT message_id, arrived_at, json_type(body) AS body_type,
         IF(json_type(body, '$.imgName') = 'VARCHAR', body ->> '$.imgName', NULL) AS given_name,
         IF(json_type(body, '$.hash') = 'VARCHAR', body ->> '$.hash', NULL) AS given_hash,
         IF(json_type(body, '$.time') IN {_NUMBERS}, TRY_CAST(body ->> '$.time' AS DOUBLE), NULL) AS given_time,
         IF(len(list_filter(json_type(body, '$.histogramvector[*]'), lambda t: t NOT IN {_NUMBERS})) = 0,
            TRY_CAST(body ->> '$.histogramvector[*]' AS FLOAT[]), NULL) AS given_vector
  FROM (SELECT *, IF(json_valid(payload), payload, NULL) AS body FROM search_requests)),
messages AS MATERIALIZED (
  SELECT message_id, arrived_at,
         CASE WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'malformed'
              WHEN coalesce(given_name, '') = '' THEN 'bad_name'
              WHEN {normalize_hash("given_hash")} IS NULL THEN 'bad_hash'
              WHEN {usable("given_vector")} THEN 'ok' ELSE 'hash_only' END AS status,
         status IN ('ok', 'hash_only') AS is_valid,
         IF(is_valid, given_name, NULL) AS imagename,
         IF(is_valid, {normalize_hash("given_hash")}, NULL) AS targetimagehash,
         {number("targetimagehash")} AS query_bits,
         IF(is_valid, given_time, NULL) AS sent_time, IF(status = 'ok', given_vector, NULL) AS query_vector
  FROM fields),
requests AS (FROM messages WHERE is_valid),
asked AS (SELECT DISTINCT targetimagehash, query_bits FROM requests),
images AS (SELECT DISTINCT {QUERY_KEY_COLUMNS}, query_bits FROM requests),
queries AS (
  SELECT {QUERY_KEY_COLUMNS}, query_bits, query_vector FROM requests WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY {QUERY_KEY_COLUMNS} ORDER BY arrived_at DESC, message_id DESC) = 1)"""

BY_COSINE = "cosine_distance, videoname, framenumber"
BY_HAMMING = "hamming, videoname, framenumber"
HAMMING = f"{hamming('bits', 'query_bits')} AS hamming"

SCORED = f"""
scored AS (
  SELECT {QUERY_KEY_COLUMNS}, videoname, framenumber, frametime, videolink, framehash, {HAMMING},
         {cosine("histogramvector", "query_vector")} AS cosine_distance
  FROM queries, searchable),{top_matches_ctes("matches", "scored", QUERY_KEY_COLUMNS, BY_COSINE)}"""

SEARCH = ",".join((FRAMES, REQUESTS, SCORED))

CACHE = f"""
cache AS (
  SELECT *, row_number() OVER (PARTITION BY {QUERY_KEY_COLUMNS} ORDER BY cosinesimilarity)::INTEGER AS match_rank
  FROM prior_matches)"""

UPLOADS = f"""
checked AS (
  SELECT *, nullif(regexp_replace(file_name, '[^A-Za-z0-9_.-]', '_', 'g'), '') AS imagename,
         CASE WHEN imagename IS NULL THEN 'no_name'
              WHEN NOT regexp_matches(file_name, '[.](txt|png|jpg|jpeg|gif)$') THEN 'bad_extension'
              WHEN pictures > 0 THEN 'accepted' ELSE 'unreadable' END AS status
  FROM {with_header("image_uploads")}),
uploads AS (
  SELECT *, upload_id AS id, file_bytes[17:16 + 3 * width * height] AS pixels FROM checked WHERE status = 'accepted'),
{features("uploads")}"""

SAMPLES = f"""
files AS (SELECT *, string_split(file_path, '/')[-1] AS videoname FROM {with_header("video_files")}),
samples AS MATERIALIZED (
  SELECT row_number() OVER () AS id, *, (framenumber / frame_rate)::FLOAT AS frametime
  FROM (SELECT file_path, videoname, modified_at, frame_rate, width, height,
               unnest(generate_series(5, pictures, 5)) AS framenumber,
               unnest(list_transform(generate_series(5, pictures, 5), lambda k:
                 file_bytes[17 + 3 * width * height * (k - 1):16 + 3 * width * height * k])) AS pixels
        FROM files)),
{features("samples")},
extracted AS (
  SELECT *, {video_link("videoname")} AS videolink FROM samples JOIN samples_hashes USING (id)
  QUALIFY row_number() OVER (PARTITION BY videoname, framenumber ORDER BY modified_at DESC, file_path DESC) = 1)"""

KEYED_WRITES = """
keyed_writes AS (SELECT DISTINCT * FROM frame_writes WHERE videoname IS NOT NULL AND framenumber IS NOT NULL),
latest_writes AS (
  FROM keyed_writes
  QUALIFY row_number() OVER (PARTITION BY videoname, framenumber ORDER BY written_at DESC, write_id DESC) = 1)"""

FRAME_COLUMNS = (
    "videoname, framenumber, frametime, hashvalue, videolink, histogramvector"
)
MATCH_COLUMNS = (
    "match_rank, videoname, framenumber, frametime, videolink, framehash, hamming"
)
