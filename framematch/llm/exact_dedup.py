"""Exact text deduplication by progressive refinement.

Rows are grouped by length, groups with multiple rows are split by a prefix hash, and only the
remaining candidates are grouped by the SHA-256 of the full text. No text is shuffled, and every
grouping is an aggregation, so any number of duplicates of a text reduces to one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framematch.llm.corpus import (
    resolve_duplicates,
    with_bloom_flag,
    bloom_prefilter,
    text_digest,
    select_texts,
)
from framematch.operators.joins import adaptive_join
from framematch.workspace import materialize


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 256, **carried: Column
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``carried`` columns and ``digest`` for each row.

    Exactly one row per group of identical texts is kept: the one with the largest id, with null ids
    sorting lowest. Fully duplicated rows are all counted, and only one is kept. Null text equals empty text.
    ``digest`` is the text's SHA-256, or null if the row was found to be unique without computing it.
    """
    fingerprint_columns = {
        "length": F.octet_length("text"),
        "prefix": F.xxhash64(F.substring("text", 1, prefix_chars)),
    }
    payload = F.struct(
        F.lit(0), *(column.alias(name) for name, column in carried.items())
    )
    texts = select_texts(docs, payload=payload).withColumns(fingerprint_columns)

    fingerprints = materialize(texts.select("length", "prefix"))
    same_length = bloom_prefilter(
        fingerprints, _find_duplicate_keys(fingerprints, "length"), "length"
    )
    same_prefix = _find_duplicate_keys(same_length, "length", "prefix")
    rows = materialize(
        with_bloom_flag(texts, same_prefix, "length", "prefix").select(
            F.struct("doc_id", F.monotonically_increasing_id().alias("number")).alias(
                "row"
            ),
            F.when(F.col("suspect"), text_digest()).alias("digest"),
            "payload",
        )
    )

    hashed = rows.filter("digest IS NOT NULL")
    unique = rows.filter("digest IS NULL")
    groups = (
        hashed.groupBy("digest")
        .agg(F.count("*").alias("size"), F.max("row").alias("keeper"))
        .filter("size > 1")
    )
    annotated = adaptive_join(hashed, groups, ["digest"], "left").unionByName(
        unique, allowMissingColumns=True
    )
    canonical_row = F.coalesce("keeper", "row")
    return annotated.select(
        "row.doc_id",
        canonical_row["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (canonical_row["number"] == F.col("row.number")).alias("kept"),
        *(F.col("payload")[name].alias(name) for name in carried),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, with all their original columns."""
    return resolve_duplicates(
        docs, mark_exact_duplicates(docs).filter("group_size > 1")
    )


def _find_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).count().filter("count > 1")
