"""Similarity search: find the top videos for each query and the best-matching frame in each."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framematch.functions.hashes import hamming, hash_to_hex
from framematch.functions.vectors import DISTANCE_STEPS, round_to_six_decimals
from framematch.operators.joins import join_lookup
from framematch.operators.nearest import nearest
from framematch.operators.ranking import top_k_distinct_per_key
from framematch.operators.scan import (
    Block,
    Columns,
    Reducer,
    passthrough_schema,
    cosine_steps,
    scan,
)
from framematch.operators.top_k import COSINE, Metric, PairMatrix
from framematch.sources.tables import FRAME_KEY, QUERY_KEY

# A query returns up to MAX_VIDEOS videos, chosen from its MAX_CANDIDATES nearest frames.
MAX_CANDIDATES = 30
MAX_VIDEOS = 3

# Number of entries in a plain list of similar images.
SHORTLIST_SIZE = 5

MATCH_COLUMNS = (
    "match_rank",
    *FRAME_KEY,
    "frametime",
    "videolink",
    "framehash",
    "hamming",
)


def find_nearest_frames(
    frames: DataFrame,
    queries: DataFrame,
    metric: Metric = COSINE,
    key: Sequence[str] = QUERY_KEY,
    candidates: int = MAX_CANDIDATES,
    admit: PairMatrix | None = None,
) -> DataFrame:
    """Return each query's nearest frames with ``frame_rank``, ``framehash`` and ``hamming``."""
    nearest_frames = nearest(
        frames, queries, key, metric, candidates, ties=FRAME_KEY, admit=admit
    )
    return with_hash_distance(nearest_frames).withColumnRenamed("rank", "frame_rank")


def select_best_frame_per_video(
    ranked_frames: DataFrame,
    key: Sequence[str],
    rank_col: str = "frame_rank",
    videos: int = MAX_VIDEOS,
) -> DataFrame:
    """Keep each video's best frame and return the top ``videos`` per query, ranked by ``match_rank``."""
    return top_k_distinct_per_key(
        ranked_frames, key, [rank_col], "videoname", videos, "match_rank"
    ).drop(rank_col)


def search(
    frames: DataFrame,
    queries: DataFrame,
    metric: Metric = COSINE,
    key: Sequence[str] = QUERY_KEY,
    candidates: int = MAX_CANDIDATES,
    videos: int = MAX_VIDEOS,
    admit: PairMatrix | None = None,
) -> DataFrame:
    """Find matches for each query independently. A query whose candidates all come from one video gets one match."""
    return select_best_frame_per_video(
        find_nearest_frames(frames, queries, metric, key, candidates, admit),
        key,
        videos=videos,
    )


def compute_distance_series(
    frames: DataFrame,
    queries: DataFrame,
    matches: DataFrame,
    key: Sequence[str] = QUERY_KEY,
) -> DataFrame:
    """Compute the distance from each query to every frame of its matched videos.

    Only those videos are rescanned. Queries with a ``query_vector`` get both cosine and Hamming
    distances; others get only the Hamming distance. ``is_match`` flags the matched frame.
    """
    matched_queries = matches.select(
        *key, "videoname", F.col("framenumber").alias("matched_frame")
    ).join(queries, list(key))
    frames = frames.drop("videolink")
    if "query_vector" in queries.columns:
        schema = (
            f"{passthrough_schema(matched_queries, frames)}, cosine_distance double"
        )
        pairs = scan(
            frames,
            matched_queries,
            _AllDistancesReducer,
            schema,
            on="videoname",
            emits_pairs=True,
        )
    else:
        pairs = join_lookup(frames, matched_queries, ["videoname"])
    is_match = F.col("framenumber") == F.col("matched_frame")
    return (
        with_hash_distance(pairs).withColumn("is_match", is_match).drop("matched_frame")
    )


def with_similarity_and_reverse_rank(
    ranked: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``cosine_similarity`` and ``list_position``, which reverses ``rank`` within each key."""
    reverse_rank = F.max("rank").over(Window.partitionBy(*key)) + 1 - F.col("rank")
    similarity = round_to_six_decimals(1 - F.col("cosine_distance"))
    return ranked.withColumns(
        {"list_position": reverse_rank, "cosine_similarity": similarity}
    )


def with_hash_distance(pairs: DataFrame) -> DataFrame:
    """Add the frame's hash in hex (``framehash``) and its distance to the query's hash (``hamming``)."""
    return pairs.withColumns(
        {"framehash": hash_to_hex("bits"), "hamming": hamming("bits", "query_bits")}
    )


class _AllDistancesReducer(Reducer):
    def add(self, rows: Block) -> Iterable[Columns]:
        frame_columns = rows.columns_at(np.arange(rows.size))
        for query_index, distances in enumerate(cosine_steps(self.queries, rows)):
            query_columns = self.queries.columns_at(np.full(rows.size, query_index))
            yield query_columns | frame_columns | {
                "cosine_distance": distances / DISTANCE_STEPS
            }
