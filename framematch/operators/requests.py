"""Parse JSON search requests, build queries from them, and serialize JSON replies.

A request is an object with ``imgName``, ``hash`` and, optionally, ``time`` and ``histogramvector``.
Operators read a query's hash from the column ``query_bits`` and its histogram from ``query_vector``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framematch.functions import eval_once_sql, is_finite
from framematch.functions.hashes import HASH_PATTERN, hash_to_hex, parse_valid_hash
from framematch.functions.vectors import is_usable
from framematch.operators.ranking import latest_rows
from framematch.sources.tables import QUERY_KEY
from framematch.workspace import spread

ARRIVAL_ORDER = ("arrived_at", "message_id")

# The request batch interval and the client's reply timeout.
BATCH_SECONDS = 5
WAIT_SECONDS = 600

_STRICT_JSON = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"""

# Spark's parser ignores anything after the first JSON value. To detect trailing content, append the
# payload's checksum, which parses as the second of two elements only if the payload is exactly one value.
_GUARDED_PARSE_SQL = f"""from_json(
    concat('{{"parts":[', payload, ',{{"seal":', crc32(payload), '}}]}}'),
    'parts array<struct<imgName variant, hash variant, time variant, seal variant>>, error string',
    {_STRICT_JSON})"""

# Variants preserve the JSON type, so the number 12 is not accepted as the hash "12".
_FIELDS_SQL = """named_struct(
    'well_formed', (sealed.error IS NULL AND size(sealed.parts) = 2 AND request IS NOT NULL
                    AND try_cast(get(sealed.parts, 1).seal AS bigint) = crc32(payload)) IS TRUE,
    'name', IF(schema_of_variant(request.imgName) = 'STRING', string(request.imgName), ''),
    'hash', IF(schema_of_variant(request.hash) = 'STRING', string(request.hash), ''),
    'time', IF(schema_of_variant(request.time) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', double(request.time), NULL))"""

_VALIDATION_ERROR_SQL = f"""CASE WHEN NOT fields.well_formed THEN 'malformed' WHEN fields.name = '' THEN 'bad_name'
    WHEN fields.hash NOT RLIKE r'{HASH_PATTERN}' THEN 'bad_hash' END"""

_HISTOGRAM_SQL = f"""from_json(
    IF(problem IS NULL, payload, NULL), 'histogramvector array<float>, error string', {_STRICT_JSON}).histogramvector"""


def parse_requests(messages: DataFrame) -> DataFrame:
    """Add ``problem``, ``imagename``, ``targetimagehash``, ``query_bits`` and ``sent_time``.

    ``problem`` is null for a valid request. Otherwise it is 'malformed', 'bad_name' or 'bad_hash',
    and the other four columns are null. Histograms are not parsed here because many jobs do not need them.
    """
    input_columns = messages.columns
    bits = F.when(F.expr("problem IS NULL"), parse_valid_hash("hash"))
    return (
        spread(messages)
        .selectExpr("*", eval_once_sql(_GUARDED_PARSE_SQL, "sealed"))
        .selectExpr("*", "get(sealed.parts, 0) AS request")
        .selectExpr(*input_columns, eval_once_sql(_FIELDS_SQL, "fields"))
        .selectExpr(*input_columns, f"{_VALIDATION_ERROR_SQL} AS problem", "fields")
        .selectExpr(
            *input_columns,
            "problem",
            "fields.hash",
            "IF(problem IS NULL, fields.name, NULL) AS imagename",
            "IF(problem IS NULL, fields.time, NULL) AS sent_time",
        )
        .withColumns({"targetimagehash": hash_to_hex(bits), "query_bits": bits})
        .drop("hash")
    )


def with_histogram(requests: DataFrame) -> DataFrame:
    """Add ``query_vector`` to parsed requests: the histogram, or null if it is unusable or the request is invalid."""
    parsed = requests.selectExpr("*", eval_once_sql(_HISTOGRAM_SQL, "query_vector"))
    return parsed.withColumn(
        "query_vector", F.when(is_usable("query_vector"), F.col("query_vector"))
    )


def valid_requests(messages: DataFrame) -> DataFrame:
    """Return the parsed requests that have a valid name and hash."""
    return parse_requests(messages).filter("problem IS NULL")


def histogram_requests(messages: DataFrame) -> DataFrame:
    """Return the valid requests that also have a usable histogram."""
    return with_histogram(parse_requests(messages)).filter("query_vector IS NOT NULL")


def build_histogram_queries(messages: DataFrame) -> DataFrame:
    """Return one query per image name and hash, with its latest usable histogram."""
    requests = histogram_requests(messages).select(
        *QUERY_KEY, "query_bits", "query_vector", *ARRIVAL_ORDER
    )
    return latest_rows(requests, QUERY_KEY, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


def build_hash_queries(
    messages: DataFrame, key: Sequence[str] = ("targetimagehash",)
) -> DataFrame:
    """Deduplicate valid requests into one query per ``key``, which defaults to the hash."""
    return valid_requests(messages).select(*key, "query_bits").distinct()


def get_requested_images(messages: DataFrame) -> DataFrame:
    """Aggregate valid requests per image into ``request_count``, ``first_arrival`` and ``last_arrival``.

    ``query_vector`` is the image's latest usable histogram, or null if none was ever sent.
    """
    histogram_arrival_order = F.when(
        F.col("query_vector").isNotNull(), F.struct(*ARRIVAL_ORDER)
    )
    return (
        with_histogram(valid_requests(messages))
        .groupBy(*QUERY_KEY, "query_bits")
        .agg(
            F.max_by("query_vector", histogram_arrival_order).alias("query_vector"),
            F.count("*").alias("request_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def batch_start(timestamp_col: str) -> Column:
    """Return the start of the epoch-aligned 5-second window that contains the timestamp."""
    micros = F.unix_micros(timestamp_col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(BATCH_SECONDS * 1_000_000)))


def build_request_payload(
    image_name_col: str, hash_col: str, sent_at_col: str, histogram_col: str
) -> Column:
    """Build the JSON request for an image from the named columns."""
    return F.to_json(
        F.struct(
            F.col(image_name_col).alias("imgName"),
            F.col(hash_col).alias("hash"),
            (F.unix_micros(sent_at_col) / 1e6).alias("time"),
            F.col(histogram_col).alias("histogramvector"),
        )
    )


def replies(matches: DataFrame) -> DataFrame:
    """Return one row per query, with its ranked matches as the array ``matches`` and the JSON string ``reply``.

    Consumers expect the cosine distance in ``cosinesimilarity`` and the Hamming distance in
    ``distance``. Hash-only results have no cosine field.
    """
    cosine_fields = (
        [F.col("cosine_distance").alias("cosinesimilarity")]
        if "cosine_distance" in matches.columns
        else []
    )
    match = F.struct(
        *cosine_fields,
        F.col("hamming").alias("distance"),
        "videolink",
        "imagename",
        "targetimagehash",
        "framehash",
        "videoname",
        F.when(is_finite("frametime"), F.col("frametime")).alias("frametime"),
        "framenumber",
    )
    ranked_matches = F.sort_array(
        F.collect_list(F.struct("match_rank", match.alias("match")))
    )["match"]
    answers = matches.groupBy(*QUERY_KEY).agg(ranked_matches.alias("matches"))
    return answers.withColumn(
        "reply", F.to_json("matches", {"ignoreNullFields": "false"})
    )
