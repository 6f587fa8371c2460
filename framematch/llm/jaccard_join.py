"""Similarity self-join of texts on n-gram Jaccard similarity, using MinHash LSH banding.

1. Band hashes are shuffled without their texts. A *bucket* is a band hash shared by distinct texts.
2. Buckets with the same first member (lowest text hash) form a *cell*. Two texts that collide in many
   bands are therefore shuffled once, and identical texts are shuffled as a single row.
3. The members of a large cell are compared with its first member. Those highly similar to it form a *core*.
   By the triangle inequality they all match each other, so their edges are counted without comparing them.
4. The cell is split into blocks. Each pair of blocks, unless both are core, is a *tile* of bounded size.
5. Each tile verifies its candidate pairs on the full n-gram sets. A pair is assigned to the first band in
   which it collides, so it is counted once. The output has one row per matched text, never one per pair.
6. The clusters are the connected components of the resulting similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framematch.functions.batches import group_row_indices
from framematch.llm.arrays import (
    CHUNK_BYTES,
    chunks,
    coalesce_batches,
    iter_sorted_groups,
)
from framematch.llm.corpus import (
    resolve_duplicates,
    bloom_prefilter,
    text_digest,
    select_texts,
)
from framematch.llm.minhash import SimilarityConfig, jaccard_matrix
from framematch.operators.components import (
    connected_components,
    local_connected_components,
)
from framematch.operators.joins import adaptive_join
from framematch.workspace import materialize

NEAR_COPY = SimilarityConfig()
BLOCK_TEXTS = 256

_RESULT_BATCH_BYTES = 64 << 10


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_COPY,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``class_size``, ``kept`` and the text ``digest`` for each row.

    ``n_links`` counts the other matching rows, including identical texts and duplicate rows. A cluster is
    a connected component of matches. Exactly one row per cluster is kept, and ``class_id`` is its id: the
    smallest, with nulls last and ties broken by digest. Null texts are treated as empty and match each other.
    """
    return _similarity_join(
        docs, similarity, (1 + similarity.threshold) / 2, block_texts
    )


def jaccard_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_COPY,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Like `jaccard_join`, but without ``n_links``. Cores only need to be connected, which skips more comparisons."""
    return _similarity_join(docs, similarity, similarity.threshold, block_texts).drop(
        "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_COPY
) -> DataFrame:
    """Return one row per near-duplicate cluster, with all its original columns."""
    return resolve_duplicates(
        docs, jaccard_clusters(docs, similarity).filter("class_size > 1")
    )


def _similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig,
    core_threshold: float,
    block_texts: int,
) -> DataFrame:
    texts = select_texts(docs).withColumn("digest", text_digest())
    signatures = materialize(
        _compute_signatures(texts, similarity).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    members = materialize(_assign_buckets(signatures))
    candidates = materialize(
        bloom_prefilter(texts.drop("doc_id"), members, "digest").dropDuplicates(
            ["digest"]
        )
    )

    cores = materialize(
        _find_cores(members, candidates, similarity, core_threshold, block_texts)
    )
    tiles = _tiles(
        _assign_blocks(members, cores, block_texts).join(candidates, "digest")
    )
    totals = cores.groupBy("core").agg(F.sum("copies").alias("core_copies"))
    core_links = adaptive_join(cores, totals, ["core"]).selectExpr(
        "digest", "root", "core_copies - copies AS links"
    )
    return _assign_clusters(
        signatures,
        materialize(_verified(tiles, similarity)).union(materialize(core_links)),
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_band_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            bands = similarity.band_hashes(*similarity.ngrams(chunk["text"]))
            yield chunk.drop_columns("text").append_column(
                "bands", _to_list_array(bands)
            )

    with_size = texts.withColumn("size", F.octet_length("text"))
    return with_size.mapInArrow(
        compute_band_hashes, "doc_id long, digest binary, size int, bands array<long>"
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct text and cell, with its ``copies`` and a bitmask of the bands that map it there."""
    keys = signatures.select(
        "row",
        F.xxhash64("digest").alias("text_hash"),
        F.posexplode("bands").alias("band", "key"),
    )
    hash_bounds = keys.groupBy("key").agg(
        F.min("text_hash").alias("cell"), F.max("text_hash").alias("last")
    )
    collisions = adaptive_join(
        keys.drop("text_hash"), hash_bounds.filter("cell < last").drop("last"), ["key"]
    )
    band_masks = collisions.groupBy("row", "cell").agg(
        F.expr("bit_or(shiftleft(1L, band))").alias("home_bands")
    )
    return (
        band_masks.join(signatures.select("row", "digest", "size"), "row")
        .groupBy("cell", "digest", "size", "home_bands")
        .agg(F.count("*").alias("copies"))
    )


def _block_count(text_count: Column, size: Column, block_texts: int) -> Column:
    """Return the number of blocks needed for ``text_count`` texts totalling ``size`` bytes."""
    return F.least(
        F.ceil(F.greatest(text_count / block_texts, size / CHUNK_BYTES)), text_count
    )


def _find_cores(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    threshold: float,
    block_texts: int,
) -> DataFrame:
    """Find texts similar to the first member (``root``) of a large cell, and assign each to one such cell and root."""

    def filter_similar_to_root(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            for _, indices in group_row_indices(chunk["cell"]):
                rows = chunk.take(indices)
                ngrams, offsets = similarity.ngrams(
                    pa.concat_arrays([rows["text"], rows["root_text"][:1]])
                )
                (scores,) = jaccard_matrix(
                    ngrams,
                    np.diff(offsets),
                    np.array([len(rows)]),
                    np.arange(len(rows)),
                )
                yield rows.select(["digest", "copies", "cell", "root"]).filter(
                    scores >= threshold
                )

    num_blocks = _block_count(F.count("*"), F.sum("size"), block_texts)
    large_cells = (
        members.groupBy("cell").agg(num_blocks.alias("blocks")).filter("blocks > 1")
    )
    candidates = adaptive_join(members, large_cells, ["cell"], "left_semi")
    candidates = candidates.join(bloom_prefilter(texts, candidates, "digest"), "digest")
    roots = candidates.filter("xxhash64(digest) = cell").selectExpr(
        "cell", "digest AS root", "text AS root_text"
    )
    matches = adaptive_join(candidates, roots, ["cell"]).mapInArrow(
        filter_similar_to_root, "digest binary, copies long, cell long, root binary"
    )
    return matches.groupBy("digest", "copies").agg(
        F.min("cell").alias("core"), F.min_by("root", "cell").alias("root")
    )


def _assign_blocks(members: DataFrame, cores: DataFrame, block_texts: int) -> DataFrame:
    """Add each member's ``core``, ``block`` and ``partners`` (it is compared with blocks 0 to ``partners - 1``).

    The largest core in a cell is assigned the last blocks, which are not compared with each other.
    """
    members = members.join(cores.select("digest", "core"), "digest", "left")
    core_stats = members.groupBy("cell", "core").agg(
        F.count("*").alias("texts"), F.sum("size").alias("size")
    )
    largest_core = F.max(F.when(F.isnotnull("core"), F.struct("texts", "size", "core")))
    core_texts, core_size = (
        F.coalesce(largest_core[name], F.lit(0)) for name in ("texts", "size")
    )
    cells = core_stats.groupBy("cell").agg(
        largest_core["core"].alias("largest"),
        _block_count(core_texts, core_size, block_texts).alias("core_blocks"),
        _block_count(
            F.sum("texts") - core_texts, F.sum("size") - core_size, block_texts
        ).alias("open_blocks"),
    )
    in_largest = F.col("core") == F.col("largest")
    open_blocks = F.col("open_blocks")
    core_blocks = F.col("core_blocks")
    salt = F.hash("digest")
    return adaptive_join(members, cells, ["cell"]).withColumns(
        {
            "block": F.when(
                in_largest, open_blocks + F.pmod(salt, core_blocks)
            ).otherwise(F.pmod(salt, open_blocks)),
            "partners": F.when(in_largest, open_blocks).otherwise(
                open_blocks + core_blocks
            ),
        }
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member once per tile. ``side`` is 0 when a block is paired with itself, otherwise -1 or 1."""
    block = F.col("block")
    other_block = F.col("other")
    block_pairs = members.filter("partners > 0").selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS other"
    )
    return block_pairs.select(
        F.xxhash64(
            "cell", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.signum(block - other_block).cast("int").alias("side"),
        F.coalesce("core", F.xxhash64("digest")).alias("core"),
        "digest",
        "copies",
        "home_bands",
        "text",
    )


def _verified(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def add_ngrams_and_bands(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, offsets = similarity.ngrams(chunk["text"])
        chunk = chunk.drop_columns("text").append_column(
            "ngrams", pa.ListArray.from_arrays(offsets, ngrams)
        )
        return chunk.append_column(
            "bands", _to_list_array(similarity.band_hashes(ngrams, offsets))
        )

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = iter_sorted_groups(map(add_ngrams_and_bands, chunks(batches)), "tile")
        links = (
            _tile_links(pa.concat_batches(list(rows)), similarity.threshold)
            for _, rows in groups
        )
        for table in coalesce_batches(filter(len, links), _RESULT_BATCH_BYTES):
            yield from table.combine_chunks().to_batches()

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        verify_candidates, "digest binary, root binary, links long"
    )


def _tile_links(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return each matched text with its number of matching rows and its component root within the tile."""
    side, core, copies, band_masks = (
        tile[name].to_numpy() for name in ("side", "core", "copies", "home_bands")
    )
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    collisions = bands[left, None] == bands[right]
    is_candidate = collisions.any(axis=2) & (
        band_masks[left, None] >> collisions.argmax(axis=2) & 1 == 1
    )
    is_candidate &= core[left, None] != core[right]
    if not side.any():
        is_candidate &= left[:, None] < right

    ngrams = tile["ngrams"]
    is_similar = (
        jaccard_matrix(
            ngrams.flatten().to_numpy(), np.diff(ngrams.offsets), left, right
        )
        >= threshold
    )
    left_indices, right_indices = np.nonzero(is_candidate & is_similar)
    src = left[left_indices]
    dst = right[right_indices]
    match_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    matched = np.flatnonzero(match_counts)
    roots = local_connected_components(src, dst, len(tile))[matched]
    digests = tile["digest"]
    return pa.record_batch(
        {
            "digest": digests.take(matched),
            "root": digests.take(roots),
            "links": match_counts[matched].astype(np.int64),
        }
    )


def _assign_clusters(signatures: DataFrame, matches: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest", "row")
    roots = connected_components(
        matches.filter("digest != root").select("digest", "root")
    ).toDF("digest", "root")
    combined = (
        signatures.select("digest", sort_key.alias("first"))
        .unionByName(matches.select("digest", "links"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
    )
    text_stats = combined.groupBy("digest").agg(
        F.count("first").alias("copies"),
        F.min("first").alias("first"),
        (F.coalesce(F.sum("links"), F.lit(0)) + F.count("first") - 1).alias("n_links"),
        F.coalesce(F.min("root"), "digest").alias("root"),
    )
    matched = materialize(text_stats.filter("n_links > 0"))
    clusters = matched.groupBy("root").agg(
        F.sum("copies").alias("class_size"), F.min("first").alias("keeper")
    )
    assignments = adaptive_join(matched, clusters, ["root"]).select(
        "digest", "n_links", "class_size", "keeper"
    )
    canonical_row = F.coalesce("keeper", sort_key)
    return adaptive_join(signatures, assignments, ["digest"], "left").select(
        "doc_id",
        canonical_row["doc_id"].alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (canonical_row["row"] == F.col("row")).alias("kept"),
        "digest",
    )
