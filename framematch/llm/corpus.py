"""Helpers to extract document text and apply deduplication results without shuffling the full corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framematch.limits import BROADCAST_BYTES
from framematch.workspace import materialize

_FILTER_ROW_BYTES = 32


def alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` by position; ``toDF(*docs.columns)`` restores the names."""
    required = {docs.columns.index(name): name for name in ("doc_id", "text")}
    return docs.toDF(
        *(required.get(index, f"column_{index}") for index in range(len(docs.columns)))
    )


def select_texts(docs: DataFrame, **derived_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any ``derived_columns``, replacing null text with an empty string."""
    aliased = alias_extra_columns(docs.select("*", *derived_columns.values()))
    derived_aliases = aliased.columns[len(docs.columns) :]
    return aliased.select(
        F.col("doc_id").cast("long"),
        _text_or_empty().alias("text"),
        *(
            F.col(column).alias(name)
            for column, name in zip(derived_aliases, derived_columns)
        ),
    )


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded ``text`` column."""
    return F.unhex(F.sha2(_text_or_empty(), 256))


def with_bloom_flag(rows: DataFrame, build_side: DataFrame, *keys: str) -> DataFrame:
    """Add a ``suspect`` flag that is true for all rows whose keys are in ``build_side``, plus some false positives.

    The Bloom filter is stored as a table of 64-bit words. The word count is fixed, so the filter can be
    broadcast regardless of the size of ``build_side``; more keys only raise the false positive rate.
    """
    num_words = max(1, BROADCAST_BYTES.get(rows.sparkSession) // _FILTER_ROW_BYTES)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({key_hash} >> 12, {num_words})")
    mask = F.expr(
        f"shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(({key_hash} >> 6) & 63))"
    )
    bloom_filter = build_side.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    joined = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    return joined.select(
        *rows.columns,
        mask.eqNullSafe(mask.bitwiseAND(F.col("filter_bits"))).alias("suspect"),
    )


def bloom_prefilter(rows: DataFrame, build_side: DataFrame, *keys: str) -> DataFrame:
    """Prune ``rows`` with a Bloom filter, without shuffling them, before a join with ``build_side``."""
    return with_bloom_flag(rows, build_side, *keys).filter("suspect").drop("suspect")


def resolve_duplicates(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, given the ``doc_id``, ``digest`` and ``kept`` flag of every row in a duplicate group.

    Rows with the same id and text are duplicates; one of them is retained if any is marked as kept.
    """
    # Grouping by the digest itself would leave all duplicates of a text in the task that joined them.
    by_row_key = duplicates.groupBy(
        F.col("doc_id").alias("id"), _row_key(F.col("digest"))
    )
    keep_flags = materialize(by_row_key.agg(F.max("kept").alias("kept")))
    aliased = alias_extra_columns(docs)
    flagged = with_bloom_flag(
        aliased.withColumn("id", F.col("doc_id").cast("long")), keep_flags, "id"
    )
    keys_to_drop = keep_flags.filter("NOT kept").select("row_key")
    candidates = (
        flagged.filter("suspect")
        .select("*", _row_key(text_digest()))
        .dropDuplicates(["row_key"])
    )
    retained = candidates.join(keys_to_drop, "row_key", "left_anti").select(
        *aliased.columns
    )
    return (
        flagged.filter("NOT suspect")
        .select(*aliased.columns)
        .union(retained)
        .toDF(*docs.columns)
    )


def _row_key(digest: Column) -> Column:
    return F.concat(
        digest, F.concat_ws("", F.col("doc_id").cast("long")).cast("binary")
    ).alias("row_key")
