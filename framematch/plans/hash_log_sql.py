"""DuckDB SQL equivalents of the jobs in `hash_log`."""

from framematch.plans.terms_sql import normalize_hash, number, build_query

_LOGGED = f"""
logged AS (
  SELECT line_id, {normalize_hash("field")} AS hashvalue, {number("hashvalue")} AS bits
  FROM (SELECT line_id, string_split(string_split(log_line, ',')[2], ': ')[2] AS field FROM hash_log)
  WHERE hashvalue IS NOT NULL)"""

HASH_LOG_HISTOGRAM = build_query(
    _LOGGED,
    """
span AS (SELECT min(bits)::HUGEINT AS low, max(bits)::HUGEINT AS high FROM logged HAVING count(*) > 0),
binned AS (SELECT IF(bits = high, 49, 50 * (bits - low) // (high - low)) AS place FROM logged, span)""",
    """SELECT n::INTEGER AS bin, low + n * (high - low) / 50 AS lower_edge,
       (SELECT count(*) FROM binned WHERE place = n) AS line_count
FROM range(50) AS bins(n), span""",
)

PARSE_HASH_LOG = build_query(
    _LOGGED,
    """SELECT line_id, hashvalue, bits::DECIMAL(20, 0) AS hash_number, lpad(bin(bits), 64, '0') AS hash_bits,
       ln(bits::DOUBLE + 1) AS hash_ln
FROM logged""",
)
