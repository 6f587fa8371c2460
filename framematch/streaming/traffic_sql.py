"""DuckDB SQL equivalents of the final results of the streaming jobs in `traffic`."""

from framematch.plans.terms_sql import QUERY_KEY_COLUMNS, REQUESTS, build_query

STREAM_REQUEST_TRAFFIC = build_query(
    REQUESTS,
    f"""SELECT to_timestamp(epoch_us(arrived_at) // 5000000 * 5) AS batch_start, count(*) AS message_count,
       count(*) FILTER (NOT is_valid) AS invalid, count(*) FILTER (status = 'hash_only') AS hash_only,
       count(DISTINCT ({QUERY_KEY_COLUMNS})) FILTER (is_valid) AS query_count,
       count(*) FILTER (sent_time < epoch(arrived_at) - 600) AS overdue
FROM messages GROUP BY ALL""",
)

STREAM_SUPPRESS_REPEATS = build_query(
    REQUESTS,
    f"""
queue AS MATERIALIZED (
  SELECT message_id, {QUERY_KEY_COLUMNS}, arrived_at, epoch_us(arrived_at) AS micros,
         row_number() OVER (PARTITION BY {QUERY_KEY_COLUMNS} ORDER BY arrived_at, message_id) AS turn
  FROM requests),
waits AS MATERIALIZED (
  SELECT a.*, count(*) AS waiting FROM queue a JOIN queue b USING ({QUERY_KEY_COLUMNS})
  WHERE b.turn >= a.turn AND b.micros < a.micros + 600000000 GROUP BY ALL),
forwarded AS (
  FROM waits WHERE turn = 1
  UNION ALL SELECT w.* FROM forwarded f JOIN waits w USING ({QUERY_KEY_COLUMNS}) WHERE w.turn = f.turn + f.waiting)""",
    f"SELECT message_id, {QUERY_KEY_COLUMNS}, arrived_at, waiting - 1 AS suppressed FROM forwarded",
)
