"""Document selection by importance resampling (Xie et al., "Data selection for language models", 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one to the target text and one
to the raw corpus. A document's importance weight is its likelihood ratio under the two. Taking the
top k log weights after adding Gumbel noise gives a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framematch.llm.arrays import chunks
from framematch.llm.corpus import select_texts
from framematch.llm.words import Words, sliding_reduce
from framematch.workspace import materialize

# Strength of the prior that smooths the target model toward the raw model, in pseudo-counts per bucket.
_PRIOR_FEATURES = 20
# Spark stores the row index within a partition in the low 33 bits of a monotonically increasing id.
_ROW_BITS = 33


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = 10_000
) -> np.ndarray:
    """Return the log ratio of each feature bucket's probability in ``target`` to its probability in ``raw``.

    All rows are counted, including duplicates. If there is no target text, all ratios are 1 (log ratio 0).
    """
    target_counts = _feature_counts(target, buckets)
    raw_counts = _feature_counts(raw, buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    smoothed_counts = target_counts + _PRIOR_FEATURES * buckets * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def importance_sample(
    docs: DataFrame, log_ratios: np.ndarray, size: int, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, 1-based ``rank`` and ``kept`` (true for the top ``size``).

    Null and empty texts have a log weight of 0. The noise is derived from a hash of the seed, id and
    text, so task retries are deterministic. Duplicate rows tie and receive consecutive ranks.
    """

    def compute_log_weights(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            text_indices, features = _extract_hashed_features(
                chunk["text"], len(log_ratios)
            )
            log_weights = np.bincount(text_indices, log_ratios[features], len(chunk))
            yield chunk.drop_columns("text").append_column(
                "log_weight", pa.array(log_weights, pa.float64())
            )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    with_noise = select_texts(docs).withColumn("noise", -F.log(-F.log(uniform)))
    weighted = materialize(
        with_noise.mapInArrow(
            compute_log_weights, "doc_id long, noise double, log_weight double"
        )
    )
    ranked = _with_global_rank(
        weighted.orderBy(F.desc(F.col("log_weight") + F.col("noise")), "doc_id")
    )
    return ranked.select(
        "doc_id", "log_weight", "rank", (F.col("rank") <= size).alias("kept")
    )


def _with_global_rank(sorted_df: DataFrame) -> DataFrame:
    """Add a 1-based global ``rank`` to sorted rows. Only per-partition row counts are gathered and broadcast."""
    rows = materialize(sorted_df.withColumn("place", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("place", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        rows.groupBy("part").count().select("part", offset.alias("before"))
    )
    rank = F.col("before") + F.col("place") % (1 << _ROW_BITS) + 1
    return rows.join(F.broadcast(partition_offsets), "part").withColumn("rank", rank)


def _feature_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for chunk in chunks(batches):
            counts += np.bincount(
                _extract_hashed_features(chunk["text"], buckets)[1], minlength=buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_features, "bucket long, count long")
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def _extract_hashed_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = Words.of(texts, split_punctuation=True)
    hashes = tokens.hashes()
    text_idx = np.repeat(np.arange(len(texts)), tokens.counts())
    same_text = text_idx[1:] == text_idx[:-1]
    features = np.concatenate([hashes, sliding_reduce(hashes, 2)[same_text]])
    return np.concatenate([text_idx, text_idx[1:][same_text]]), (
        (features >> 32) * buckets >> 32
    ).view(np.int64)
