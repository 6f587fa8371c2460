"""Search jobs that use the saved colour code projection and pair similarity model."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.batches import factorize
from framematch.functions.hashes import hash_to_hex, parse_valid_hash
from framematch.functions.vectors import DISTANCE_STEPS, cosine_distance
from framematch.operators.joins import join_lookup, filter_by_keys
from framematch.operators.matrices import Projection
from framematch.operators.nearest import nearest
from framematch.operators.ranking import top_k_distinct_per_key, top_k_per_key
from framematch.operators.scan import (
    Block,
    Columns,
    Reducer,
    passthrough_schema,
    cosine_steps,
    hamming_steps,
    scan,
)
from framematch.operators.search import MAX_CANDIDATES, MAX_VIDEOS
from framematch.operators.top_k import HAMMING
from framematch.plans.inputs import read_queries, read_frames_for_scan
from framematch.plans.learning import (
    PairModel,
    learn_colour_codes,
    learn_pair_similarity,
    with_colour_code,
)
from framematch.sources.store import load_table, save_table
from framematch.sources.tables import FRAME_KEY, QUERY_KEY
from framematch.workspace import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
)


def search_colour_codes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Retrieve 30 candidate frames per query image by colour code, then rerank them by histogram distance.

    ``index`` is a directory containing the ``colour_code`` projection and the ``frame_codes`` table.
    If omitted, both are built and saved to the output directory.
    """
    if index is None:
        index = resolve_output_folder(spark, output)
        save_table(learn_colour_codes(spark, data_dir, index), f"{index}/frame_codes")
    frame_codes = load_table(spark, f"{index}/frame_codes").select(
        *FRAME_KEY, parse_valid_hash("colour_code").alias("bits")
    )
    queries = materialize(
        read_queries(spark, data_dir).select(*QUERY_KEY, "query_vector")
    )
    query_codes = with_colour_code(
        queries.toDF(*QUERY_KEY, "vector"),
        Projection.load(spark, f"{index}/colour_code"),
    )
    query_codes = query_codes.withColumnRenamed("colour_bits", "query_bits")
    candidates = materialize(
        nearest(frame_codes, query_codes, QUERY_KEY, HAMMING, MAX_CANDIDATES, FRAME_KEY)
    )

    frames = read_frames_for_scan(spark, data_dir).select(*FRAME_KEY, "vector")
    candidate_vectors = filter_by_keys(
        frames, materialize_and_measure(candidates.select(*FRAME_KEY).distinct())
    )
    pairs = join_lookup(
        join_lookup(candidates, candidate_vectors, FRAME_KEY), queries, QUERY_KEY
    ).select(
        *QUERY_KEY,
        *FRAME_KEY,
        hash_to_hex("query_bits").alias("query_code"),
        hash_to_hex("bits").alias("frame_code"),
        F.col("hamming").alias("code_distance"),
        cosine_distance("vector", "query_vector").alias("cosine_distance"),
    )
    ranked = top_k_per_key(
        pairs, QUERY_KEY, ["cosine_distance", *FRAME_KEY], MAX_CANDIDATES, "frame_rank"
    )
    return ranked.select(*QUERY_KEY, "frame_rank", *pairs.columns[len(QUERY_KEY) :])


def search_pair_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Return the top three videos per query image, ranked by their best frame's predicted match probability.

    ``index`` is a directory containing ``pair_model``. If omitted, one is trained and saved to the output directory.
    """
    if index is None:
        index = resolve_output_folder(spark, output)
        learn_pair_similarity(spark, data_dir, index)
    model = PairModel.load(spark, f"{index}/pair_model")
    frames = read_frames_for_scan(spark, data_dir).select(*FRAME_KEY, "bits", "vector")
    queries = read_queries(spark, data_dir).select(
        *QUERY_KEY, "query_bits", "query_vector"
    )
    schema = (
        f"{passthrough_schema(queries, frames)}, hamming int, cosine_distance double"
    )
    reducer = partial(
        _TopProbabilityReducer,
        per_bit=model.per_bit,
        per_colour_gap=model.per_colour_gap,
    )
    candidates = scan(frames, queries, reducer, schema).withColumn(
        "probability", model.probability()
    )
    order_by = [F.desc("probability"), "cosine_distance", "hamming", *FRAME_KEY]
    matches = top_k_distinct_per_key(
        candidates, QUERY_KEY, order_by, "videoname", MAX_VIDEOS, "match_rank"
    )
    return matches.select(
        *QUERY_KEY,
        "match_rank",
        *FRAME_KEY,
        "hamming",
        "cosine_distance",
        "probability",
    )


class _TopProbabilityReducer(Reducer):
    """For each block of frames, emit the highest-scoring frame from each query's top three videos."""

    def __init__(self, queries: Block, per_bit: float, per_colour_gap: float):
        super().__init__(queries)
        self.per_bit = per_bit
        self.per_colour_gap = per_colour_gap

    def add(self, rows: Block) -> Iterable[Columns]:
        scaled_cosine = cosine_steps(self.queries, rows)
        hamming = hamming_steps(self.queries, rows)
        scores = self.per_bit * hamming + self.per_colour_gap * np.sqrt(
            scaled_cosine / DISTANCE_STEPS
        )
        frame_order = np.argsort(
            pc.sort_indices(rows.table, [(name, "ascending") for name in FRAME_KEY])
        )
        tiebreakers = (
            scaled_cosine.astype(np.int64) << 7 | hamming
        ) * rows.size + frame_order
        video_codes, video_names = factorize(rows.table["videoname"])
        query_idx = np.arange(self.queries.size)
        for _ in range(min(MAX_VIDEOS, len(video_names))):
            row_idx = np.where(
                scores == scores.max(axis=1, keepdims=True),
                tiebreakers,
                np.iinfo(np.int64).max,
            ).argmin(axis=1)
            distances = {
                "hamming": hamming[query_idx, row_idx],
                "cosine_distance": scaled_cosine[query_idx, row_idx] / DISTANCE_STEPS,
            }
            yield self.queries.columns_at(query_idx) | rows.columns_at(
                row_idx
            ) | distances
            scores[video_codes[row_idx, None] == video_codes] = -np.inf
