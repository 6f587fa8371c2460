"""Passage-level deduplication: remove long passages that already appear in an earlier document.

Paragraphs are joined by MinHash banding, verified against their full n-gram sets and clustered by
connected components. Each cluster is kept only in its first document.

Paragraph matching misses passages that are embedded in a line or span many short lines, so an
exact-match pass follows. Every sliding *window* of ``min_words`` words has an *anchor*, the minimum
hash of its half-length n-grams (Schleimer et al., "Winnowing", 2003). Identical windows have the same
anchor and adjacent windows usually share one, so only anchors are shuffled. Individual windows are
compared only where documents share an anchor but differ in the surrounding text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framematch.llm.arrays import (
    to_binary_array,
    chunks,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from framematch.llm.corpus import (
    with_bloom_flag,
    bloom_prefilter,
    select_texts,
    alias_extra_columns,
)
from framematch.llm.jaccard_join import jaccard_clusters
from framematch.llm.minhash import SimilarityConfig
from framematch.llm.words import Words, hash_pairs, ngram_starts, sliding_reduce
from framematch.operators.joins import adaptive_join
from framematch.workspace import materialize, short_lived_shuffles

MIN_WORDS = 50
PARAGRAPH_SIMILARITY = SimilarityConfig(recall=0.999, most_hashes=96)

# The ``mark`` column is a fingerprint that identifies a passage within a given document:
# an anchor, a window hash or a paragraph digest prefix.
_DIGEST_FINGERPRINT_BYTES = 7
_REMOVAL_SCHEMA = "struct<text: string, removed_words: long, removed_spans: array<struct<start: long, end: long>>>"


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``removed_words`` and ``removed_spans`` (character offsets) per row.

    A paragraph is a line of at least ``min_words`` words. It is removed if its cluster contains a paragraph
    from a document with a smaller id. Any run of ``min_words`` words that also appears in such a document is
    removed too, ignoring whitespace differences. Duplicates within a document are kept, and rows with the
    same id count as one document. Rows with a null id, null text or empty text are returned unchanged.
    """
    return _with_removals(alias_extra_columns(docs), min_words, similarity).select(
        F.col("doc_id").cast("long"), "cut.*"
    )


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Remove the passages detected by `find_repeated_passages`, preserving all input columns.

    Rows whose words are all removed are dropped. If ``n_chars`` is present, it is recomputed for modified rows.
    """
    aliased_docs = alias_extra_columns(docs)
    has_removals = F.col("cut.removed_words") > 0
    text = F.col("cut.text")
    result = (
        _with_removals(aliased_docs, min_words, similarity)
        .filter(~has_removals | text.rlike(r"\S"))
        .withColumn("text", text)
    )
    if "n_chars" in docs.columns:
        field = aliased_docs.schema[docs.columns.index("n_chars")]
        result = result.withColumn(
            field.name,
            F.when(has_removals, F.length(text)).otherwise(F.col(field.name)),
        )
    return result.select(*aliased_docs.columns).toDF(*docs.columns)


def _with_removals(
    docs: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    with short_lived_shuffles(docs.sparkSession):
        duplicates = materialize(
            _find_duplicate_paragraphs(texts, min_words, similarity)
        ).union(_find_duplicate_windows(texts, min_words))
        fingerprints = materialize(
            _collect_fingerprints_by_doc(duplicates)
        ).withColumnRenamed("doc_id", "id")
    flagged_docs = with_bloom_flag(
        docs.withColumn("id", F.col("doc_id").cast("long")), fingerprints, "id"
    )
    text = F.col("text").cast("string")
    no_removals = F.struct(text, F.lit(0), F.array()).cast(_REMOVAL_SCHEMA)
    unchanged_docs = flagged_docs.filter("NOT suspect").select(
        *docs.columns, no_removals.alias("cut")
    )
    candidate_docs = adaptive_join(
        flagged_docs.filter("suspect"), fingerprints, ["id"], "left"
    )
    return unchanged_docs.union(
        candidate_docs.select(
            *docs.columns, _remove_passages(text, F.col("marks"), min_words)
        )
    )


def _collect_fingerprints_by_doc(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))


def _find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    lines = texts.select("doc_id", F.explode(F.split("text", "\n")).alias("text"))
    paragraphs = lines.filter(
        F.col("text").rlike(rf"^\s*+(?:\S++\s++){{{min_words - 1}}}\S")
    )
    fingerprint = F.conv(
        F.hex(F.substring("digest", 1, _DIGEST_FINGERPRINT_BYTES)), 16, 10
    ).cast("long")
    return (
        jaccard_clusters(paragraphs, similarity)
        .filter("doc_id > class_id")
        .select("doc_id", fingerprint.alias("mark"))
    )


def _find_duplicate_windows(texts: DataFrame, min_words: int) -> DataFrame:
    def extract_anchor_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            text_indices, anchors, window_hashes = _hash_windows(
                Words.of(chunk["text"]), min_words
            )
            run_starts = run_bounds(text_indices, anchors)[:-1]
            checksums = np.add.reduceat(window_hashes, run_starts).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(text_indices[run_starts]),
                    "mark": anchors[run_starts],
                    "content": checksums,
                }
            )

    def extract_candidate_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            text_indices, anchors, window_hashes = _hash_windows(
                Words.of(chunk["text"]), min_words
            )
            is_candidate = np.isin(anchors, chunk["marks"].flatten())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(text_indices[is_candidate]),
                    "mark": window_hashes[is_candidate],
                }
            )

    anchor_runs = texts.mapInArrow(
        extract_anchor_runs, "doc_id long, mark long, content int"
    )
    shared_anchors = materialize(
        _filter_shared_fingerprints(
            anchor_runs, (F.min("content") == F.max("content")).alias("same_everywhere")
        )
    )
    ambiguous_anchors = shared_anchors.filter("NOT same_everywhere")
    candidate_docs = adaptive_join(
        bloom_prefilter(texts, ambiguous_anchors, "doc_id"),
        _collect_fingerprints_by_doc(ambiguous_anchors),
        ["doc_id"],
    )
    shared_windows = _filter_shared_fingerprints(
        candidate_docs.mapInArrow(extract_candidate_windows, "doc_id long, mark long")
    )
    duplicates = (
        shared_anchors.filter("same_everywhere")
        .drop("same_everywhere")
        .unionByName(shared_windows)
    )
    return duplicates.filter("doc_id > first_id").select("doc_id", "mark")


def _filter_shared_fingerprints(
    fingerprints: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Keep rows whose fingerprint occurs in multiple documents, adding its ``first_id`` and any extra aggregates."""
    fingerprints = materialize(fingerprints)
    stats = fingerprints.groupBy("mark").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), *extra_aggs
    )
    return adaptive_join(
        fingerprints.select("doc_id", "mark"),
        stats.filter("first_id < last_id").drop("last_id"),
        ["mark"],
    )


def _hash_windows(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, anchor and hash of every window, in order."""
    starts, offsets = ngram_starts(words.bounds, window_size)
    shift = window_size // 2
    half_hashes = sliding_reduce(words.hashes(), window_size - shift)
    anchors = sliding_reduce(half_hashes, shift + 1, np.minimum)[starts]
    window_hashes = hash_pairs(half_hashes[starts], half_hashes[starts + shift])
    return (
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
        anchors.view(np.int64),
        window_hashes.view(np.int64),
    )


def _remove_passages(text: Column, fingerprints: Column, min_words: int) -> Column:
    def remove_from_batch(texts: pa.Array, fingerprints: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts, "marks": fingerprints})])
        return pa.concat_arrays(
            [
                _remove_passages_batch(chunk["text"], chunk["marks"], min_words)
                for chunk in text_chunks
            ]
        )

    # Mark the UDF as nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return F.arrow_udf(remove_from_batch, _REMOVAL_SCHEMA).asNondeterministic()(
        text, fingerprints
    )


def _remove_passages_batch(
    texts: pa.Array, fingerprints: pa.ListArray, min_words: int
) -> pa.StructArray:
    filled_texts = texts.fill_null("")
    words, (data, text_offsets) = Words.of(filled_texts), flat_bytes(filled_texts)
    text_indices = np.repeat(np.arange(len(texts)), words.counts())
    line_indices = text_indices + np.searchsorted(
        np.flatnonzero(data == ord("\n")), words.starts
    )
    is_removed = (
        _in_marked_window(words, fingerprints, min_words)
        | _marked_lines(filled_texts, fingerprints)[line_indices]
    )

    run_offsets = run_bounds(text_indices, is_removed)
    run_starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    run_stops = run_offsets[1:][is_removed[run_offsets[:-1]]]
    span_to_text = text_indices[run_starts]
    # Also remove the whitespace on one side of each passage, choosing the side that avoids merging lines.
    has_next_word = run_stops < words.bounds[span_to_text + 1]
    starts_line = (run_starts == words.bounds[span_to_text]) | (
        has_next_word & (line_indices[run_starts] != line_indices[run_starts - 1])
    )
    next_start = np.where(
        has_next_word,
        words.starts[run_stops * has_next_word],
        text_offsets[span_to_text + 1],
    )
    starts = np.where(starts_line, words.starts[run_starts], words.ends[run_starts - 1])
    ends = np.where(starts_line, next_start, words.ends[run_stops - 1])

    span_offsets = np.searchsorted(span_to_text, np.arange(len(texts) + 1))
    cleaned_offsets = text_offsets - lengths_to_offsets(ends - starts)[span_offsets]
    cleaned_texts = to_binary_array(
        np.delete(data, concat_ranges(starts, ends - starts)), cleaned_offsets
    )
    byte_to_char = lengths_to_offsets(data & 0xC0 != 0x80)
    char_offsets = (
        byte_to_char[offsets] - byte_to_char[text_offsets[span_to_text]]
        for offsets in (starts, ends)
    )
    return pc.make_struct(
        pc.if_else(texts.is_valid(), cleaned_texts.cast(pa.string()), None),
        np.diff(lengths_to_offsets(run_stops - run_starts)[span_offsets]),
        pa.ListArray.from_arrays(
            span_offsets, pc.make_struct(*char_offsets, field_names=["start", "end"])
        ),
        field_names=["text", "removed_words", "removed_spans"],
    )


def _in_marked_window(
    words: Words, fingerprints: pa.ListArray, window_size: int
) -> np.ndarray:
    text_indices, anchors, window_hashes = _hash_windows(words, window_size)
    is_duplicate = _is_marked(text_indices, anchors, fingerprints) | _is_marked(
        text_indices, window_hashes, fingerprints
    )
    starts = ngram_starts(words.bounds, window_size)[0][is_duplicate]
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.starts) + 1)
        for positions in (starts, starts + window_size)
    )
    return (start_counts - end_counts).cumsum()[:-1] > 0


def _marked_lines(texts: pa.Array, fingerprints: pa.ListArray) -> np.ndarray:
    lines = pc.split_pattern(texts.cast(pa.binary()), b"\n")
    digests = (
        hashlib.sha256(line).digest()
        for line in lines.flatten().to_numpy(zero_copy_only=False)
    )
    line_hashes = np.fromiter(
        (
            int.from_bytes(digest[:_DIGEST_FINGERPRINT_BYTES], "big")
            for digest in digests
        ),
        np.int64,
    )
    return _is_marked(
        lines.value_parent_indices().to_numpy(), line_hashes, fingerprints
    )


def _is_marked(
    text_indices: np.ndarray, hashes: np.ndarray, fingerprints: pa.ListArray
) -> np.ndarray:
    """Return whether each hash is in the fingerprint list of its corresponding text."""
    fingerprint_keys = hash_pairs(
        *(
            array.to_numpy().view(np.uint64)
            for array in (fingerprints.value_parent_indices(), fingerprints.flatten())
        )
    )
    lookup_keys = hash_pairs(text_indices.view(np.uint64), hashes.view(np.uint64))
    return pc.is_in(lookup_keys, pa.array(fingerprint_keys)).to_numpy(
        zero_copy_only=False
    )
