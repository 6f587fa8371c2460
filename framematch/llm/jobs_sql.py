"""DuckDB reference queries for the jobs in `jobs` that can be expressed in SQL."""

EXACT_COPY_GROUPS = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same_text AS (PARTITION BY text)
"""

SOURCE_QUALITY = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source AS host, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS content
    FROM placed
    WINDOW onward AS (PARTITION BY row_id ORDER BY place)),
repeated AS (
    SELECT row_id, place FROM windows WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, content) > 1),
repeats AS (
    SELECT row_id, count(DISTINCT covered) AS words
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY row_id),
measured AS (
    SELECT doc_id, host, len(texts.words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (row_id)),
hosts AS (
    SELECT host, count(*)::DOUBLE AS size, count(*) FILTER (base_failed)::DOUBLE AS failures
    FROM measured WHERE host IS NOT NULL GROUP BY host),
prior AS (
    SELECT sum(failures) / sum(size) AS mean,
           ((sum(failures * failures / size) - sum(failures) * mean) / nullif(mean * (1 - mean), 0) - count(*) + 1)
               / nullif(sum(size) - sum(size * size) / sum(size) - count(*) + 1, 0) AS correlation,
           CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength
    FROM hosts),
rates AS (SELECT host, (failures + mean * strength) / (size + strength) AS host_failure_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept, host, host_failure_rate
FROM measured LEFT JOIN rates USING (host)
"""
