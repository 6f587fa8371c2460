"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. A sliding window over each
document is compressed with both. A window is a *hit* if its compressed size under the toxic dictionary is
small enough, both in absolute terms and compared with the non-toxic dictionary. These two thresholds, and
the logistic regression that maps hits to a probability, are calibrated by cross-validation.

Even toxic documents consist mostly of neutral words, which would dilute the signal. Each window is
therefore a single word with surrounding spaces, and the toxic dictionary is trained only on the
discriminative words of toxic documents.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.llm.arrays import (
    chunks,
    lengths_to_offsets,
    run_bounds,
    iter_sorted_groups,
)
from framematch.llm.corpus import select_texts, alias_extra_columns
from framematch.llm.memo import BoundedCache, once_per_worker
from framematch.llm.words import sliding_reduce

_CHUNK_BYTES = 4 << 20
_DICTIONARY_BYTES = 64 << 10
# zstandard stores very short inputs uncompressed. This padding ensures every window gets compressed.
_TAIL_PADDING = bytes(24)
# Hits are also counted per passage of this many words, so a long document cannot dilute a toxic passage.
_PASSAGE_WORDS = 256
_FOLDS = 4
# Each class of the sorted sample is split into this many contiguous chunks, assigned to folds round-robin.
_FOLD_CHUNKS = 61
# Minimum toxic to non-toxic document frequency ratio of a discriminative word, normalized for text volume.
_MIN_TOXIC_ODDS = 20
# Words are scored both whole and by prefixes of these byte lengths, so rare forms share their stem's signal.
_STEM_BYTES = (5, 7)


class _Windows(NamedTuple):
    """Lowercased, punctuation-trimmed words from ``count`` texts. ``owners`` holds each word's text index."""

    words: pa.Array
    owners: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: pa.Array) -> _Windows:
        word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        words = pc.ascii_trim(word_lists.flatten(), string.punctuation).cast(
            pa.binary()
        )
        all_windows = cls(
            words, word_lists.value_parent_indices().to_numpy(), len(texts)
        )
        return all_windows.where(pc.binary_length(words).to_numpy() > 0)

    def where(self, mask: np.ndarray) -> _Windows:
        return _Windows(self.words.filter(mask), self.owners[mask], self.count)

    def evidence(self, hits: np.ndarray) -> np.ndarray:
        """Return each text's length-normalized hit score: the maximum over its densest passage and its full text."""
        positions = np.flatnonzero(hits)
        text_indices = self.owners[hits]
        lengths = np.bincount(self.owners, minlength=self.count)
        passage_ends = np.minimum(
            positions + _PASSAGE_WORDS, lengths.cumsum()[text_indices]
        )
        max_passage_hits = np.zeros(self.count)
        np.maximum.at(
            max_passage_hits,
            text_indices,
            np.searchsorted(positions, passage_ends) - np.arange(len(positions)),
        )
        passage_scores = max_passage_hits**2 / (np.minimum(lengths, _PASSAGE_WORDS) + 1)
        return np.log1p(
            100
            * np.maximum(
                passage_scores,
                np.bincount(text_indices, minlength=self.count) ** 2 / (lengths + 1),
            )
        )


class Thresholds(NamedTuple):
    """Hit thresholds: maximum size under the toxic dictionary, and minimum bytes saved over the non-toxic one."""

    most_bytes: float
    least_saving: int

    def hits(self, lengths: np.ndarray) -> np.ndarray:
        nontoxic_size, toxic_size = lengths.T
        return (toxic_size <= self.most_bytes) & (
            nontoxic_size - toxic_size >= self.least_saving
        )


_THRESHOLD_GRID = [
    Thresholds(max_bytes, min_saving)
    for max_bytes in (0, 1, 2, 4, np.inf)
    for min_saving in range(1, 7)
]


class Dictionaries(NamedTuple):
    """The contents of the two zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def measurer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function mapping words to both compressed window sizes, minus a single-match baseline."""
        compress_nontoxic, compress_toxic = (
            _build_compressor(content).compress for content in self
        )
        baseline_size = len(compress_toxic(self.toxic[-8:] + _TAIL_PADDING))

        def compute_sizes(words: pa.Array) -> pa.Array:
            windows = (
                b" %b %b" % (word, _TAIL_PADDING)
                for word in words.to_numpy(zero_copy_only=False)
            )
            return pa.array(
                [
                    len(compress_nontoxic(window)) | len(compress_toxic(window)) << 32
                    for window in windows
                ]
            )

        cache = BoundedCache(compute_sizes, pa.int64())
        return (
            lambda words: cache(words).to_numpy().view("<i4").reshape(-1, 2)
            - baseline_size
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: two dictionaries of up to 64 kB each, hit thresholds and logistic regression coefficients."""

    dictionaries: Dictionaries
    thresholds: Thresholds
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2000,
    sample_text_bytes: int = 16 << 10,
) -> ToxicityModel:
    """Fit a toxicity model from ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Up to ``sample_rows`` ids per class are sampled by hash, then texts larger than ``sample_text_bytes``
    are dropped. Label rows with nulls are ignored, ids with conflicting labels are treated as toxic,
    and identical texts are deduplicated. If the sample lacks either class, the model scores everything 0.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = _limit_per_class(labels, "doc_id", sample_rows)
    texts = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= sample_text_bytes)
    )
    sample = _limit_per_class(
        texts.groupBy("text").agg(F.max("toxic").alias("toxic")), "text", sample_rows
    )
    *folds, full_fit = sorted(_cross_validate(sample).collect()) or [None]
    is_toxic = np.array([label for fold in folds for label in fold.toxic], bool)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(Dictionaries(b"", b""), _THRESHOLD_GRID[0], -np.inf, 0.0)

    # Reweight the sample to match the class distribution of the full label set.
    toxic_rate = labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    weights = np.where(
        is_toxic, toxic_rate / is_toxic.mean(), (1 - toxic_rate) / (1 - is_toxic.mean())
    )
    fits = [
        _fit_logistic_regression(evidence, is_toxic, weights)
        for evidence in np.hstack([fold.evidence for fold in folds])
    ]
    best = fits.index(min(fits))
    return ToxicityModel(
        Dictionaries(*map(bytes, full_fit.dictionaries)),
        _THRESHOLD_GRID[best],
        *fits[best][1:],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a full-text ``score`` in [0, 1] and ``predicted`` (1 if ``score >= 0.5``) for each row.

    The score depends only on the text. Null and empty texts get the same score as any text with no hits.
    """
    scored = _with_score(select_texts(docs), model)
    return scored.select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts to be toxic. Preserves all columns and requires no shuffle."""
    return (
        _with_score(alias_extra_columns(docs), model)
        .filter("score < 0.5")
        .drop("score")
        .toDF(*docs.columns)
    )


def _with_score(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    get_measurer = once_per_worker(rows.sparkSession, model.dictionaries.measurer)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=_CHUNK_BYTES):
            windows = _Windows.of(chunk["text"].fill_null(""))
            evidence = windows.evidence(
                model.thresholds.hits(get_measurer()(windows.words))
            )
            yield chunk.append_column(
                "score", pa.array(_logistic(model.intercept + model.slope * evidence))
            )

    return rows.mapInArrow(
        score_partition, rows.withColumn("score", F.lit(None).cast("double")).schema
    )


def _limit_per_class(rows: DataFrame, key: str, limit: int) -> DataFrame:
    toxic_df, nontoxic_df = (
        rows.filter(condition).orderBy(F.xxhash64(key)).limit(limit)
        for condition in ("toxic", "NOT toxic")
    )
    return toxic_df.union(nontoxic_df)


def _cross_validate(sample: DataFrame) -> DataFrame:
    """Cross-validate with one task per fold, returning held-out labels and evidence for all candidate thresholds.

    One extra task trains on the full sample to produce the final model's dictionaries.
    """

    def evaluate_folds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, fold_batches in iter_sorted_groups(batches, "fold"):
            # Sort by text so that most near-duplicates land in the same fold.
            table = pa.Table.from_batches(fold_batches).sort_by("text")
            is_toxic = table["toxic"].to_numpy()
            windows = _Windows.of(table["text"].combine_chunks())
            rank_in_class = (
                np.where(is_toxic, is_toxic.cumsum(), (~is_toxic).cumsum()) - 1
            )
            held_out = (
                rank_in_class
                * _FOLD_CHUNKS
                // np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
                % _FOLDS
                == fold
            )

            dictionaries = _train_dictionaries(
                windows.where(~held_out[windows.owners]), is_toxic
            )
            test_windows = windows.where(held_out[windows.owners])
            lengths = dictionaries.measurer()(test_windows.words)
            evidence = [
                test_windows.evidence(candidate.hits(lengths))[held_out]
                for candidate in _THRESHOLD_GRID
            ]
            yield pa.record_batch(
                {
                    "fold": [fold],
                    "toxic": [is_toxic[held_out]],
                    "evidence": [evidence],
                    "dictionaries": [[*dictionaries]],
                }
            )

    replicated_df = sample.withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(_FOLDS)))
    )
    schema = "fold long, toxic array<boolean>, evidence array<array<double>>, dictionaries array<binary>"
    return replicated_df.repartitionById(_FOLDS + 1, "fold").mapInArrow(
        evaluate_folds, schema
    )


def _train_dictionaries(windows: _Windows, is_toxic: np.ndarray) -> Dictionaries:
    is_toxic_term = _has_toxic_term(windows, is_toxic)
    in_toxic_text = is_toxic[windows.owners]
    nontoxic_windows = windows.where(~in_toxic_text & ~is_toxic_term)
    toxic_windows = windows.where(in_toxic_text & is_toxic_term)
    return Dictionaries(
        _train_dictionary(nontoxic_windows, 6), _train_dictionary(toxic_windows, 8)
    )


def _has_toxic_term(windows: _Windows, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose word, or one of its stems, is associated with toxic texts."""
    encoded = windows.words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    # Count a word once per trigram context and once per text, so near-duplicates do not inflate the counts.
    contexts = (
        pa.array(sliding_reduce(np.pad(word_ids, 1).astype(np.uint64), 3))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_new_context = np.diff(np.maximum.accumulate(contexts), prepend=-1) > 0
    pairs = np.sort(
        windows.owners[is_new_context] * vocab_size + word_ids[is_new_context]
    )
    text_indices, pair_word_ids = np.divmod(pairs[run_bounds(pairs)[:-1]], vocab_size)
    counts = [
        np.bincount(
            pair_word_ids[is_toxic[text_indices] == label], minlength=vocab_size
        )
        for label in (False, True)
    ]

    is_toxic_term = _is_toxic_term(np.array(counts))
    for size in _STEM_BYTES:
        stems = (
            pc.binary_slice(encoded.dictionary, 0, size)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_toxic_term |= _is_toxic_term(
            np.array([np.bincount(stems, class_counts) for class_counts in counts])
        )[stems]
    return (is_toxic_term & (counts[1] > counts[0]))[word_ids]


def _is_toxic_term(counts: np.ndarray) -> np.ndarray:
    """Flag terms whose (non-toxic, toxic) counts skew strongly toxic, beyond chance for the number of terms tested."""
    rates = counts * (counts.sum() + 2) / (counts.sum(axis=1, keepdims=True) + 1)
    log_likelihood_ratio = (
        counts * np.log(np.maximum(rates, 1) / np.maximum(counts.sum(axis=0), 1))
    ).sum(axis=0)
    return (rates[1] >= _MIN_TOXIC_ODDS * rates[0]) & (
        log_likelihood_ratio > np.log1p(counts.shape[1])
    )


def _train_dictionary(windows: _Windows, match_bytes: int) -> bytes:
    lengths = np.bincount(windows.owners)
    texts = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(lengths[lengths > 0]), windows.words
        ),
        b" ",
    )
    samples = [b" %b " % text for text in texts.to_pylist()]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=match_bytes, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using the raw samples as the dictionary.
        return b"".join(samples)[-_DICTIONARY_BYTES:]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a thorough dictionary search. Entropy tables are ignored, so only matches count."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=6,
        hash_log=17,
        chain_log=17,
        window_log=17,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _fit_logistic_regression(
    evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression with weak L2 regularization by Newton's method. Return (loss, intercept, slope)."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    l2_penalty = 0.1
    coefs = np.zeros(2)
    for _ in range(50):
        predicted = _logistic(features @ coefs)
        hessian = features.T * (
            weights * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (weights * (is_toxic - predicted)) - l2_penalty * coefs,
        )
        coefs += step / max(1.0, np.abs(step).max())
    loss = weights @ np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ coefs))
    return float(loss), float(coefs[0]), float(coefs[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
