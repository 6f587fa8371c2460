"""One shard of an n-gram model: an Elias-Fano trie (Pibiri and Venturini, SIGIR 2017) in a memory-mapped file.

Each path holds a context in reverse order, followed by the next word. Each level has two sequences.
*Pointers* holds the offset of each parent's first child. *Words* holds the child word ids, made monotonic
by adding the last value under the previous parent, so a child lookup is one successor search relative
to its context. Probabilities are estimated with absolute discounting and quantised to ten bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from framematch.llm.arrays import lengths_to_offsets, ranked, run_bounds
from framematch.llm.elias_fano import EliasFano, pack_bits, read_bits
from framematch.sources.folders import create_in_task, map_in_task

STEPS_PER_DECADE = 64
_CODE_BITS = 10
_SHORT_ID_LIMIT = 1 << 32


class Estimates(NamedTuple):
    """N-gram estimates. A word's probability is ``share + backoff * p``, where p is its lower-order probability."""

    share: np.ndarray
    backoff: np.ndarray
    context_count: np.ndarray


def write_trie(
    address: str, paths: Sequence[np.ndarray], counts: np.ndarray, discount: float
) -> None:
    """Write sorted, distinct n-grams and their counts as a trie. ``paths`` has one column of word ids per level."""
    columns = [(ids, indices.astype(np.int32)) for ids, indices in map(ranked, paths)]
    vocabulary, _ = ranked(np.concatenate([ids for ids, _ in columns]))
    paths = [
        np.searchsorted(vocabulary, ids).astype(np.int32)[indices]
        for ids, indices in columns
    ]
    cumulative_counts = lengths_to_offsets(counts)

    # Encode short ids and hashes separately because their densities differ too much for one sequence.
    short_ids = vocabulary[vocabulary < _SHORT_ID_LIMIT]
    hashes = vocabulary[vocabulary >= _SHORT_ID_LIMIT]
    arrays = {
        name: EliasFano.encode(ids)
        for name, ids in (("short_ids", short_ids), ("hashes", hashes))
        if len(ids)
    }
    nodes = np.array([0, len(counts)])
    for level, column in enumerate(paths):
        parents = nodes
        nodes = run_bounds(*paths[: level + 1])
        pointers = np.searchsorted(nodes, parents)
        words = column[nodes[:-1]] + 1
        bases = lengths_to_offsets(words[pointers[1:] - 1])[:-1]
        arrays[f"pointers{level}"] = EliasFano.encode(pointers)
        arrays[f"words{level}"] = EliasFano.encode(
            np.append(0, words + np.repeat(bases, np.diff(pointers)))
        )

    context_counts = np.diff(cumulative_counts[parents])
    n_successors = np.diff(parents)
    arrays["counts"] = EliasFano.encode(cumulative_counts[parents])
    arrays["backoffs"] = _quantise(discount * n_successors / context_counts)
    arrays["shares"] = _quantise(
        (np.diff(cumulative_counts) - discount)
        / np.repeat(context_counts, n_successors)
    )
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(data)], data)
            for name, data in arrays.items()
        }
    )
    with create_in_task(address) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)


class Trie:
    """Memory-mapped reader that queries a file written by `write_trie` in place."""

    def __init__(self, address: str):
        batch = pa.ipc.open_file(map_in_task(address)).get_batch(0)
        arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        self._backoffs = arrays.pop("backoffs")
        self._shares = arrays.pop("shares")
        self._sequences = {name: EliasFano(encoded) for name, encoded in arrays.items()}

    def estimates(self, paths: Sequence[tuple[np.ndarray, np.ndarray]]) -> Estimates:
        """Look up n-grams, given as the `ranked` word ids of each level.

        An unseen context has a count of 0 and a backoff of 1. An unseen n-gram has a ``share`` of 0.
        """
        # Query i is at ``nodes[indices[i]]``. Unmatched queries get the sentinel index ``len(nodes)``.
        nodes = np.zeros(1, np.int64)
        indices = np.zeros(1, np.int64)
        for level, column in enumerate(paths[:-1]):
            nodes, indices = self._descend(level, nodes, indices, *column)
        leaves, leaf_indices = self._descend(len(paths) - 1, nodes, indices, *paths[-1])
        count_starts, count_ends = self._sequences["counts"][
            np.array([nodes, nodes + 1])
        ]
        return Estimates(
            np.append(_dequantise(self._shares, leaves), 0)[leaf_indices],
            np.append(_dequantise(self._backoffs, nodes), 1)[indices],
            np.append(count_ends - count_starts, 0)[indices],
        )

    def _local_words(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's index in this shard's vocabulary, and a mask of the ids that were found."""
        results = (
            self._sequences[name].successors(ids)
            for name in ("short_ids", "hashes")
            if name in self._sequences
        )
        indices, in_vocab = zip(*results)
        return np.sum(indices, axis=0), np.any(in_vocab, axis=0)

    def _descend(
        self,
        level: int,
        parents: np.ndarray,
        parent_indices: np.ndarray,
        ids: np.ndarray,
        id_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the queries one level. Return the distinct child nodes reached and each query's index into them."""
        edges, edge_indices = ranked(parent_indices * len(ids) + id_indices)
        edge_parents = edges[: np.searchsorted(edges, len(parents) * len(ids))] // len(
            ids
        )
        edge_words = edges[: len(edge_parents)] - edge_parents * len(ids)
        local_ids, in_vocab = self._local_words(ids)

        pointers = self._sequences[f"pointers{level}"]
        children = self._sequences[f"words{level}"]
        starts, stops = pointers[np.array([parents, parents + 1])]
        positions, is_match = children.successors(
            children[starts][edge_parents] + local_ids[edge_words] + 1
        )
        matched_edges = np.flatnonzero(
            in_vocab[edge_words] & is_match & (positions <= stops[edge_parents])
        )
        edge_to_child = np.full(len(edges), len(matched_edges))
        edge_to_child[matched_edges] = np.arange(len(matched_edges))
        return positions[matched_edges] - 1, edge_to_child[edge_indices]


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.rint(-STEPS_PER_DECADE * np.log10(probabilities))
    return pack_bits(np.minimum(codes, (1 << _CODE_BITS) - 1), _CODE_BITS)


def _dequantise(codes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return (10.0 ** (-np.arange(1 << _CODE_BITS) / STEPS_PER_DECADE))[
        read_bits(codes, _CODE_BITS, indices)
    ]
