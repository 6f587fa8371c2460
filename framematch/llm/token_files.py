"""Read and write a tokenized corpus as Arrow stream files that training jobs can memory-map.

Token ids from all documents are concatenated in ``doc_id`` order and packed into fixed-length
sequences. Each row of a file holds one sequence:

- ``input_ids`` and ``attention_mask`` are fixed-size lists. Only a file's last sequence is padded.
- ``doc_ids`` and ``doc_offsets`` list the documents that start in the sequence and their offsets.

The Parquet table ``index`` in the same folder lists each file with its global token and sequence offsets.
It is written last, so files left by failed task attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framematch.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    chunks,
    flat_bytes,
    coalesce_batches,
    run_bounds,
)
from framematch.llm.corpus import select_texts
from framematch.llm.memo import once_per_worker
from framematch.llm.tokens import ID_TYPE, TOKENIZE_CHUNK_BYTES, Tokenizer
from framematch.sources.folders import Folder, create_in_task, map_in_task

_BATCH_SEQUENCES = 1024
_FILES_PER_TASK = 4


class TokenFile:
    """Memory-mapped token file. ``file[i]`` returns zero-copy views of the token ids and mask of sequence ``i``."""

    def __init__(self, address: str):
        self.sequences = pa.ipc.open_stream(map_in_task(address)).read_all()

    def __len__(self) -> int:
        return self.sequences.num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        ids, mask = (
            self.sequences[name][index].values
            for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(zero_copy_only=True), mask

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches with ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in the file."""
        ids, mask, doc_ids, offsets = (
            column.combine_chunks() for column in self.sequences.columns
        )
        starts = (
            offsets.value_parent_indices().to_numpy() * ids.type.list_size
            + offsets.flatten().to_numpy()
        )
        doc_offsets = np.append(starts, mask.flatten().true_count)
        flat_ids = ids.flatten().to_numpy()
        for start, stop in pairwise(run_bounds(starts // CHUNK_BYTES)):
            chunk_offsets = doc_offsets[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.flatten()[start:stop],
                    "start": first_token + chunk_offsets[:-1],
                    "n_tokens": np.diff(chunk_offsets),
                    "ids": to_binary_array(
                        flat_ids[chunk_offsets[0] : chunk_offsets[-1]].astype(ID_TYPE),
                        chunk_offsets - chunk_offsets[0],
                    ),
                }
            )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    file_bytes: int = 32 << 20,
) -> None:
    """Tokenize all rows into the new folder ``path``, rolling files at a document boundary soon after ``file_bytes``.

    A null or empty text yields only the end-of-document token. Null ``doc_id`` values sort first. Rows with
    the same ``doc_id`` are all written, ordered by text hash. Empty input produces an empty index.
    """
    folder = Folder(docs.sparkSession, path).address()
    get_encoder = once_per_worker(docs.sparkSession, tokenizer.encoder)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=min(file_bytes, TOKENIZE_CHUNK_BYTES)):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": to_binary_array(*get_encoder()(chunk["text"])),
                }
            )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, documents in enumerate(
            coalesce_batches(encode_batches(batches), file_bytes)
        ):
            data, offsets = flat_bytes(documents["ids"].combine_chunks())
            ids = data.view(tokenizer.id_type)
            starts = offsets[:-1] // tokenizer.id_type.itemsize
            sequences = _sequences(
                ids, documents["doc_id"].combine_chunks(), starts, sequence_length
            )
            name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:08}-{uuid.uuid4().hex}.arrows"
            with create_in_task(f"{folder}/{name}") as file, pa.ipc.new_stream(
                file, sequences.schema
            ) as stream:
                stream.write_table(sequences, _BATCH_SEQUENCES)
            yield pa.record_batch(
                {"file": [name], "tokens": [len(ids)], "sequences": [len(sequences)]}
            )

    sort_keys = "doc_id", F.xxhash64("text")
    sorted_df = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = sorted_df.mapInArrow(
        write_partition, "file string, tokens long, sequences long"
    )
    cumulative_window = Window.orderBy("file")
    files.select(
        "*",
        (F.sum("tokens").over(cumulative_window) - F.col("tokens")).alias(
            "first_token"
        ),
        (F.sum("sequences").over(cumulative_window) - F.col("sequences")).alias(
            "first_sequence"
        ),
    ).write.parquet(f"{folder}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each stored document."""
    folder = Folder(spark, path).address()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenFile(f"{folder}/{entry['file']}").documents(
                    entry["first_token"]
                )

    index = spark.read.parquet(f"{folder}/index")
    n_partitions = max(
        index.count() // _FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return index.repartition(n_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_sequence(
    spark: SparkSession, path: str, sequence_index: int
) -> tuple[np.ndarray, pa.BooleanArray]:
    """Return the token ids and attention mask at the zero-based, corpus-wide ``sequence_index``."""
    folder = Folder(spark, path).address()
    offset = sequence_index - F.col("first_sequence")
    entry = (
        spark.read.parquet(f"{folder}/index")
        .filter((offset >= 0) & (offset < F.col("sequences")))
        .first()
    )
    if entry is None:
        raise IndexError(f"{path} has no sequence {sequence_index}")
    return TokenFile(f"{folder}/{entry.file}")[sequence_index - entry.first_sequence]


def _sequences(
    ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, length: int
) -> pa.Table:
    padding = 0, -len(ids) % length
    padded = np.pad(ids, padding)
    mask = np.pad(np.ones(len(ids), bool), padding)
    list_offsets = np.searchsorted(starts, np.arange(0, len(padded) + 1, length))
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(
                list_offsets, pa.array(starts % length, pa.int32())
            ),
        }
    )
