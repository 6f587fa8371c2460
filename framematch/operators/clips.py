"""Locate the source of a clip in the indexed videos.

Each pair of a clip picture and a similar frame votes for an alignment (video and frame offset). In a
static scene nearly every pair matches, so pairs are never materialized as rows. A join on the hashes only
pairs clip blocks with video segments (``stretch``), and each such *tile* counts its votes in a bounded matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framematch.functions.batches import split_batches
from framematch.functions.hashes import SIMILAR_BITS
from framematch.operators.joins import join_lookup
from framematch.operators.overlap import collect_videos_by_hash
from framematch.operators.pictures import SAMPLE_EVERY
from framematch.operators.radius import within_radius
from framematch.workspace import materialize, materialize_and_measure, spread

# A video segment spans many clip blocks, so few alignments cross a segment boundary.
_BLOCK_SAMPLES, _STRETCH_SAMPLES = 256, 8192
_TILES_PER_BATCH = 256
_BLOCK = ["file_path", "block"]
_STRETCH = ["videoname", "stretch"]
_VOTE_COLUMNS = ("frame_offset", "votes", "total_hamming")


def clip_votes(
    frames: DataFrame, samples: DataFrame, step: int = SAMPLE_EVERY
) -> DataFrame:
    """Return ``votes`` and ``total_hamming`` for each clip's candidate alignments (``videoname``, ``frame_offset``).

    ``samples`` holds each clip's ``file_path`` and pictures (``picture``, ``query_bits``), sampled every
    ``step`` frames. A picture votes for every frame within Hamming distance 8, excluding stock footage.
    An alignment is pruned only if another has more votes, or ties with a smaller total distance or offset.
    """
    samples = samples.withColumn(
        "block", F.expr(f"picture div {step * _BLOCK_SAMPLES}")
    )
    # Detecting stock footage shuffles video names, so defer it until after the hash-only search.
    stored_hashes = spread(materialize(frames.select("bits").distinct()))
    hash_pairs = materialize(
        within_radius(stored_hashes, samples.select("query_bits").distinct()).drop(
            "hamming"
        )
    )
    candidates = materialize(
        join_lookup(frames, hash_pairs.select("bits").distinct(), ["bits"], "left_semi")
    )
    non_stock_hashes = materialize_and_measure(
        collect_videos_by_hash(candidates).select("bits")
    )

    matches = join_lookup(hash_pairs, non_stock_hashes, ["bits"], "left_semi")
    queries = samples.select(*_BLOCK, "query_bits").distinct()
    probes = materialize_and_measure(
        join_lookup(queries, matches, ["query_bits"]).select(*_BLOCK, "bits").distinct()
    )
    hits = join_lookup(candidates, non_stock_hashes, ["bits"], "left_semi")
    hits = materialize(
        hits.withColumn("stretch", F.expr(f"framenumber div {step * _STRETCH_SAMPLES}"))
    )
    tiles = (
        join_lookup(hits.select(*_STRETCH, "bits").distinct(), probes, ["bits"])
        .drop("bits")
        .distinct()
    )

    segments = hits.groupBy(*_STRETCH).agg(
        F.collect_list(F.struct("framenumber", "bits")).alias("frames")
    )
    blocks = samples.groupBy(*_BLOCK).agg(
        F.collect_list(F.struct("picture", "query_bits")).alias("pictures")
    )
    blocks = join_lookup(
        blocks,
        samples.groupBy("file_path").agg(F.count("*").alias("samples")),
        ["file_path"],
    )
    schema = "file_path string, samples long, videoname string, frame_offset long, votes long, total_hamming long"
    return (
        join_lookup(join_lookup(tiles, blocks, _BLOCK), segments, _STRETCH)
        .mapInArrow(_count_votes, schema)
        .groupBy("file_path", "samples", "videoname", "frame_offset")
        .agg(
            F.sum("votes").alias("votes"), F.sum("total_hamming").alias("total_hamming")
        )
    )


def _count_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tiles in split_batches(batches, _TILES_PER_BATCH):
        alignments = [
            _tile_votes(
                frames.values,
                pictures.values,
                whole_clip=len(pictures) == sample_count.as_py(),
            )
            for frames, pictures, sample_count in zip(
                tiles["frames"], tiles["pictures"], tiles["samples"]
            )
        ]
        tile_indices = np.repeat(
            np.arange(len(alignments)), [votes.shape[1] for votes in alignments]
        )
        key_columns = {
            name: tiles[name].take(tile_indices)
            for name in ("file_path", "samples", "videoname")
        }
        yield pa.record_batch(
            key_columns | dict(zip(_VOTE_COLUMNS, np.hstack(alignments)))
        )


def _tile_votes(
    frames: pa.StructArray, pictures: pa.StructArray, whole_clip: bool
) -> np.ndarray:
    """Return one tile's offsets, vote counts and total Hamming distances as the three rows of a matrix."""
    frame_nums, bits = (column.to_numpy() for column in frames.flatten())
    clip_nums, query_bits = (column.to_numpy() for column in pictures.flatten())
    distances = np.bitwise_count((query_bits[:, None] ^ bits).view(np.uint64))
    is_similar = distances <= SIMILAR_BITS
    min_offset = frame_nums.min() - clip_nums.max()
    offset_bins = (frame_nums - clip_nums[:, None])[is_similar] - min_offset
    votes = np.bincount(offset_bins)
    totals = np.bincount(offset_bins, distances[is_similar]).astype(np.int64)
    offsets, votes, totals = alignments = np.array(
        [np.flatnonzero(votes) + min_offset, votes[votes > 0], totals[votes > 0]]
    )

    # Alignments that put the whole clip inside this tile get no votes from other tiles, so keep only the best of them.
    keep = ~(
        whole_clip
        & (offsets + clip_nums.min() >= frame_nums.min())
        & (offsets + clip_nums.max() <= frame_nums.max())
    )
    keep[np.lexsort((offsets, totals, -votes, keep))[0]] = True
    return alignments[:, keep]
