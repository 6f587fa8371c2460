"""DuckDB SQL equivalents of the jobs in `hash_index`."""

from framematch.plans.terms_sql import (
    FRAMES,
    HAMMING,
    LEGACY,
    PIVOT,
    REQUESTS,
    hamming,
    build_query,
)


def bands(bits: str) -> str:
    return f"list_transform(range(9), lambda b: ({bits} >> (56 - 7 * b)::UBIGINT) % IF(b = 0, 256, 128))"


_HITS = (
    f"SELECT targetimagehash, videoname, framenumber, frametime, framehash, {HAMMING}"
)

RADIUS_SEARCH = build_query(
    FRAMES, REQUESTS, f"{_HITS} FROM asked, hashed WHERE hamming <= 8"
)

BUCKET_TABLE_SEARCH = build_query(
    LEGACY, REQUESTS, f"{_HITS} FROM asked, legacy_hashed WHERE hamming <= 8"
)

BAND_INDEX_SEARCH = build_query(
    FRAMES,
    REQUESTS,
    f"""SELECT targetimagehash, framehash, {HAMMING}, count(*) AS frame_count
FROM asked, hashed WHERE hamming <= 8 GROUP BY ALL""",
)

GROWING_RADIUS_SEARCH = build_query(
    FRAMES,
    REQUESTS,
    f"""
pairs AS (SELECT targetimagehash, videoname, {HAMMING} FROM asked LEFT JOIN hashed ON true),
radii AS (SELECT targetimagehash, coalesce(list(hamming ORDER BY hamming)[30], 64) AS radius FROM pairs GROUP BY 1)""",
    """SELECT targetimagehash, radius, count(hamming) AS frame_count, count(DISTINCT videoname) AS video_count,
       min(hamming) AS min_hamming
FROM pairs JOIN radii USING (targetimagehash) WHERE coalesce(hamming, 0) <= radius GROUP BY ALL""",
)

HASH_BUCKET_TABLE = build_query(
    LEGACY,
    f"""SELECT videoname, framenumber, frametime, framehash AS hashvalue, videolink,
       {hamming("bits", PIVOT)} AS pivot_bucket, bit_count(bits)::INTEGER AS ones_bucket
FROM legacy_hashed""",
)

BAND_INDEX = build_query(
    FRAMES,
    f"""SELECT band::INTEGER AS band, band_value::INTEGER AS band_value, count(*) AS frame_count,
       count(DISTINCT bits) AS hash_count
FROM (SELECT bits, unnest(range(9)) AS band, unnest({bands("bits")}) AS band_value FROM hashed) GROUP BY ALL""",
)

BUCKET_BALANCE = build_query(
    FRAMES,
    f"""SELECT scheme, bucket::INTEGER AS bucket, count(*) AS frame_count, count(DISTINCT bits) AS hash_count,
       count(DISTINCT videoname) AS video_count, count(*) / (SELECT count(*) FROM hashed) AS frame_share
FROM (SELECT videoname, bits, unnest(['ones', 'pivot', 'prefix']) AS scheme,
             unnest([bit_count(bits), {hamming("bits", PIVOT)}, (bits >> 56)::INTEGER]) AS bucket FROM hashed)
GROUP BY 1, 2""",
)

PRUNING_SELECTIVITY = build_query(
    FRAMES,
    REQUESTS,
    f"""SELECT targetimagehash, count(bits) AS all_frames,
       count(*) FILTER (abs(bit_count(bits) - bit_count(query_bits)) <= 8) AS by_ones,
       count(*) FILTER (abs({hamming("bits", PIVOT)} - {hamming("query_bits", PIVOT)}) <= 8) AS by_pivot,
       count(*) FILTER (list_contains({bands("xor(bits, query_bits)")}, 0)) AS by_bands,
       count(*) FILTER ({hamming("bits", "query_bits")} <= 8) AS within_radius
FROM asked LEFT JOIN hashed ON true GROUP BY targetimagehash""",
)

SPLIT_HASH_BUCKETS = build_query(
    FRAMES,
    """
prefixes AS (
  SELECT left(lpad(bin(bits), 64, '0'), n) AS bit_prefix, count(*) AS frame_count, count(DISTINCT bits) AS hash_count
  FROM hashed, range(65) AS lengths(n) GROUP BY ALL)""",
    """FROM prefixes
WHERE (frame_count <= 256 OR len(bit_prefix) = 64)
  AND (bit_prefix = '' OR left(bit_prefix, -1) IN (SELECT bit_prefix FROM prefixes WHERE frame_count > 256))""",
)

SELECT_PIVOTS = build_query(
    FRAMES,
    f"""
picks(chosen, gap) AS (
  SELECT [{PIVOT}], NULL::INTEGER
  UNION ALL
  (SELECT list_append(chosen, bits), list_min(list_transform(chosen, lambda p: {hamming("p", "bits")})) AS distance
   FROM picks, hashed WHERE len(chosen) < 16 AND distance > 0 ORDER BY distance DESC, bits LIMIT 1)),
pivots AS (SELECT len(chosen)::INTEGER AS pivot_number, chosen[-1] AS query_bits, gap FROM picks),
members AS (
  SELECT pivot_number, {HAMMING} FROM pivots, hashed
  QUALIFY row_number() OVER (PARTITION BY videoname, framenumber ORDER BY hamming, pivot_number) = 1)""",
    """SELECT pivot_number, lpad(lower(hex(query_bits)), 16, '0') AS pivot_hash, gap, count(hamming) AS frame_count,
       max(hamming) AS radius
FROM pivots LEFT JOIN members USING (pivot_number) GROUP BY ALL""",
)
