"""A distributed n-gram language model, stored as a sharded Elias-Fano trie.

A text is tokenized into ASCII-lowercased words followed by an end token, which also left-pads the
context at the start of the text. No n-grams are pruned. Orders are interpolated with absolute discounting,
down to a unigram model with add-0.5 smoothing and a single entry for all out-of-vocabulary words.

No task loads the full model. N-grams are sharded by the last word of their context, so all orders of
an n-gram are co-located; the longer contexts of a frequent word are sub-partitioned by the preceding word.
Scoring shuffles a text's n-grams to their shards, and only per-document partial sums are shuffled back.

The most frequent words form the *head*, a bounded-size table broadcast to every task. It provides their
compact ids and unigram probabilities. All other words (the *tail*) are identified by hash, and the
unigram model quantizes their counts to the tail mean.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.llm.arrays import (
    chunks,
    lengths_to_offsets,
    concat_ranges,
    ranked,
    run_bounds,
)
from framematch.llm.corpus import select_texts
from framematch.llm.parcels import (
    Records,
    read_shuffled_records,
    shuffle_records,
    sum_by_key,
)
from framematch.llm.trie import Trie, write_trie
from framematch.llm.words import Words, hash_pairs, mix64
from framematch.sources.folders import Folder, create_in_task, map_in_task
from framematch.workspace import materialize, short_lived_shuffles

_END = 0
_CHUNK_BYTES = 4 << 20
_DOCUMENTS_PER_ADDRESS = 10_000
# Log probabilities are summed in fixed point with this unit, so results do not depend on summation order.
_LOG_UNIT = -(2.0**-32)


class _ShardLayout(NamedTuple):
    """Model metadata broadcast to all tasks. Words are hashed into groups; group g starts at shard ``groups[g]``."""

    order: int
    tokens: int
    vocabulary_size: int
    head_hashes: np.ndarray
    head_ids: np.ndarray
    head_counts: np.ndarray
    tail_count: float
    groups: np.ndarray
    empty_files: np.ndarray

    @classmethod
    def read(cls, model_dir: str) -> _ShardLayout:
        with np.load(io.BytesIO(map_in_task(f"{model_dir}/layout.npz"))) as arrays:
            return cls(
                **{
                    name: array if array.ndim else array.item()
                    for name, array in arrays.items()
                }
            )

    def write(self, model_dir: str) -> None:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        with create_in_task(f"{model_dir}/layout.npz") as file:
            file.write(buffer.getbuffer())

    @property
    def shards(self) -> int:
        return int(self.groups[-1])

    def file_of(self, shard: np.ndarray | int, order: int) -> np.ndarray | int:
        """Return the file id for a shard and n-gram order. All shards in a group share one bigram file."""
        if order == 2:
            return self.groups[np.searchsorted(self.groups, shard, "right") - 1]
        return (order - 2) * self.shards + shard

    def tries(self, model_dir: str, shard: int) -> dict[int, Trie]:
        """Memory-map a shard's trie files, keyed by n-gram order."""
        file_ids = {
            order: self.file_of(shard, order) for order in range(2, self.order + 1)
        }
        return {
            order: Trie(f"{model_dir}/{file_id}.trie")
            for order, file_id in file_ids.items()
            if file_id not in self.empty_files
        }

    def unigram(self, counts: np.ndarray | float) -> np.ndarray | float:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary_size + 1))


class _Ngrams(NamedTuple):
    """One n-gram per token in a batch of texts. ``ids[words[k]]`` is the id of the token k positions earlier."""

    owners: np.ndarray
    shards: np.ndarray
    words: list[np.ndarray]
    ids: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, layout: _ShardLayout) -> _Ngrams:
        tokens, lengths = _tokens(texts)
        encoded = pa.array(tokens).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        positions = concat_ranges(0, lengths)
        words = [encoded.indices.to_numpy()]
        words += [
            np.where(positions < lag, words[0][-1], np.roll(words[0], lag))
            for lag in range(1, layout.order)
        ]

        # Look up hashes in sorted order for better CPU cache locality.
        head_indices = np.empty_like(hashes)
        sort_indices = np.argsort(hashes)
        head_indices[sort_indices] = np.searchsorted(
            layout.head_hashes[:-1], hashes[sort_indices]
        )
        ids = np.where(
            layout.head_hashes[head_indices] == hashes,
            layout.head_ids[head_indices],
            hashes,
        )
        group_ids = hashes % (len(layout.groups) - 1)
        shard_ids = layout.groups[group_ids][words[1]]
        if layout.order > 2:
            context_hashes = hash_pairs(
                *(hashes.view(np.uint64)[words[lag]] for lag in (1, 2))
            )
            shard_ids += (context_hashes >> 32).view(np.int64) * np.diff(layout.groups)[
                group_ids
            ][words[1]] >> 32
        return cls(np.repeat(np.arange(len(texts)), lengths), shard_ids, words, ids)


def fit_language_model(
    docs: DataFrame,
    path: str,
    order: int = 3,
    discount: float = 0.9,
    head_words: int = 1 << 20,
    shard_tokens: int = 1 << 21,
) -> None:
    """Count the n-grams in all rows and write the model to the new directory ``path``.

    Duplicate rows are each counted, and a null or empty text yields only the end token. Empty input produces
    a model with no vocabulary that assigns probability 1 to every text. Shard size does not affect scores.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("need an order of at least 2 and a discount between 0 and 1")
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    if Folder(spark, path).has("layout.npz"):
        raise FileExistsError(f"{path} already holds a model")
    model_dir = Folder(spark, path).address()

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        layout = _ShardLayout(*layout_broadcast.value)
        for chunk in chunks(batches, size=_CHUNK_BYTES):
            ngrams = _Ngrams.of(chunk["text"], layout)
            for length in range(2, order + 1):
                keys = [
                    layout.file_of(ngrams.shards, length),
                    *_trie_path(ngrams.words, length),
                ]
                file_ids, *words, counts = sum_by_key(
                    keys, [np.ones(len(ngrams.shards), np.int64)]
                )
                padding = [np.zeros_like(file_ids)] * (order - length)
                yield [
                    file_ids,
                    *(ngrams.ids[column] for column in words),
                    *padding,
                    counts,
                ]

    def write_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, matrices in read_shuffled_records(batches):
            *trie_paths, counts = _aggregate_records(matrices, values=1)
            write_trie(
                f"{model_dir}/{file_id}.trie",
                trie_paths[: 2 + file_id // num_shards],
                counts,
                discount,
            )
            yield pa.record_batch({"id": [file_id]})

    with short_lived_shuffles(spark):
        layout = _plan_layout(
            materialize(_word_counts(texts)), order, head_words, shard_tokens
        )
        layout_broadcast = spark.sparkContext.broadcast(tuple(layout))
        num_shards = layout.shards
        num_files = (order - 1) * num_shards
        written_files = materialize(
            shuffle_records(texts, count_ngrams, num_files).mapInArrow(
                write_tries, "id long"
            )
        )
    empty_files = (
        spark.range(num_files)
        .join(written_files, "id", "left_anti")
        .toArrow()["id"]
        .to_numpy()
    )
    layout._replace(empty_files=empty_files).write(model_dir)


def score_texts(docs: DataFrame, path: str) -> DataFrame:
    """Score whole texts with the model at ``path``. Return one row per ``doc_id`` with:

    - ``n_tokens`` and ``n_known``: the total number of tokens and the number seen in training;
    - ``train_tokens``: the number of tokens the model was trained on;
    - ``base_score``: the log10 probability under exact unigram counts with add-0.5 smoothing;
    - ``score``: the log10 probability under the model.

    A null or empty text yields only the end token. Rows with the same id, including a null id, are
    treated as one document and their metrics are summed.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    model_dir = Folder(spark, path).address()
    layout = _ShardLayout.read(model_dir)
    layout_broadcast = spark.sparkContext.broadcast(tuple(layout))
    train_tokens = layout.tokens
    num_partitions = texts.count() // _DOCUMENTS_PER_ADDRESS + 1

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for chunk in chunks(batches, size=_CHUNK_BYTES):
            ngrams = _Ngrams.of(chunk["text"], _ShardLayout(*layout_broadcast.value))
            doc_keys = chunk["doc_id"].is_valid().cast(pa.int64()), chunk[
                "doc_id"
            ].fill_null(0)
            ngram_doc_keys = (key.to_numpy()[ngrams.owners] for key in doc_keys)
            yield [
                ngrams.shards,
                *ngram_doc_keys,
                *(ngrams.ids[column] for column in ngrams.words),
            ]

    def score_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        layout = _ShardLayout(*layout_broadcast.value)
        for shard, matrices in read_shuffled_records(batches):
            tries = layout.tries(model_dir, shard)
            for _, has_id, doc_ids, *words in matrices:
                doc_starts = run_bounds(has_id, doc_ids)[:-1]
                partition_ids = (
                    mix64(doc_ids[doc_starts].view(np.uint64)) % num_partitions
                ).view(np.int64)
                partial_sums = (
                    np.add.reduceat(metric, doc_starts)
                    for metric in _token_metrics(words, tries, layout)
                )
                yield [
                    partition_ids,
                    has_id[doc_starts],
                    doc_ids[doc_starts],
                    *partial_sums,
                ]

    def aggregate_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrices in read_shuffled_records(batches):
            has_id, doc_ids, n_tokens, n_known, base_score, score = _aggregate_records(
                matrices, values=4
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=has_id == 0),
                    "n_tokens": n_tokens,
                    "n_known": n_known,
                    "train_tokens": np.full(len(n_tokens), train_tokens),
                    "base_score": base_score * _LOG_UNIT,
                    "score": score * _LOG_UNIT,
                }
            )

    shuffled_ngrams = shuffle_records(
        texts, extract_ngrams, layout.shards, divisible=True
    )
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return shuffle_records(shuffled_ngrams, score_ngrams, num_partitions).mapInArrow(
        aggregate_scores, schema
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the token count per text. Word hashes are far larger than any head id."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = (words.hashes() >> 2 | 1 << 62).view(np.int64)
    return np.insert(hashes, words.bounds[1:], _END), words.counts() + 1


def _trie_path(words: Sequence, order: int) -> list:
    return [*words[1:order], words[0]]


def _word_counts(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=2 * _CHUNK_BYTES):
            hashes, counts = np.unique(_tokens(chunk["text"])[0], return_counts=True)
            yield pa.record_batch({"hash": hashes, "count": counts})

    return (
        texts.mapInArrow(count_tokens, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )


def _plan_layout(
    vocabulary: DataFrame, order: int, head_words: int, shard_tokens: int
) -> _ShardLayout:
    # Safe to collect: N tokens produce at most sqrt(2N) distinct counts.
    histogram = (
        vocabulary.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts = histogram["count"].to_numpy()
    words_per_count = histogram["words"].to_numpy()
    total_tokens = int(counts @ words_per_count)
    in_tail = words_per_count.cumsum() > head_words
    in_head = (F.col("count") > int(counts[in_tail].max(initial=0))) | (
        F.col("hash") == _END
    )
    head = (
        vocabulary.filter(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("hash", "ascending")])
    )
    hashes, head_counts = (
        head[name].to_numpy() if total_tokens else np.zeros(1, np.int64)
        for name in ("hash", "count")
    )
    tail_count = (total_tokens - int(head_counts.sum())) / max(
        int(words_per_count.sum()) - len(head), 1
    )

    num_groups = total_tokens // shard_tokens + 1
    group_sizes = (
        vocabulary.groupBy((F.col("hash") % num_groups).alias("group"))
        .agg(F.sum("count").alias("tokens"))
        .toArrow()
    )
    shard_counts = np.rint(
        np.bincount(
            group_sizes["group"].to_numpy(),
            group_sizes["tokens"].to_numpy(),
            num_groups,
        )
        / shard_tokens
    )
    head_ids = np.argsort(hashes).astype(np.int32)
    return _ShardLayout(
        order=order,
        tokens=total_tokens,
        vocabulary_size=int(words_per_count.sum()),
        head_hashes=hashes[head_ids],
        head_ids=head_ids,
        head_counts=head_counts,
        tail_count=tail_count,
        groups=lengths_to_offsets(np.maximum(shard_counts, 1).astype(np.int64)),
        empty_files=np.zeros(0, np.int64),
    )


def _aggregate_records(matrices: Iterable[np.ndarray], values: int) -> list[np.ndarray]:
    """Sum the last ``values`` columns of one address's records, grouped by the other columns.

    Buffered records are merged whenever the buffer doubles in size.
    """

    def merge_parts(parts: list[Records]) -> list[np.ndarray]:
        columns = [np.concatenate(column) for column in zip(*parts)]
        parts.clear()
        return sum_by_key(columns[:-values], columns[-values:])

    buffer: list[Records] = []
    for records in matrices:
        if len(buffer) > 2 and sum(len(part[0]) for part in buffer) > 2 * len(
            buffer[0][0]
        ):
            buffer = [merge_parts(buffer)]
        buffer.append(records[1:])
    return merge_parts(buffer)


def _token_metrics(
    words: Records, tries: dict[int, Trie], layout: _ShardLayout
) -> list[np.ndarray]:
    """Return each n-gram's contribution to its document's token count, known token count, base score and score.

    A word's exact count is only available in its own shard. However, a text's tokens are a permutation of the
    last words of its contexts, so every term that depends on that count is attributed to the context word.
    """
    encoded_columns = list(map(ranked, words))
    ids, inverse = encoded_columns[0]
    in_head = ids < len(layout.head_counts)
    probability = layout.unigram(
        np.where(in_head, layout.head_counts[ids * in_head], layout.tail_count)
    )[inverse]
    context_counts = np.zeros(len(probability), np.int64)
    for order, trie in tries.items():
        estimates = trie.estimates(_trie_path(encoded_columns, order))
        probability = estimates.share + estimates.backoff * probability
        if order == 2:
            context_counts = estimates.context_count
    # Correct for out-of-vocabulary words, which were scored as tail words when they were the predicted token.
    probability[context_counts == 0] *= layout.unigram(0) / layout.unigram(
        layout.tail_count
    )
    log_probs = (
        np.rint(np.log10(value) / _LOG_UNIT)
        for value in (layout.unigram(context_counts), probability)
    )
    return [
        metric.astype(np.int64)
        for metric in (np.ones(len(context_counts)), context_counts > 0, *log_probs)
    ]
