"""Jobs that use image model embeddings instead of colour histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions.names import video_name
from framematch.functions.vectors import EMBEDDING_SIZE, is_usable
from framematch.operators.cluster_index import ClusterIndex
from framematch.operators.image_model import ImageModel, embed_pictures
from framematch.operators.joins import join_lookup
from framematch.operators.matrices import Projection, map_vectors, principal_components
from framematch.operators.nearest import nearest
from framematch.operators.pictures import sampled_pictures
from framematch.operators.search import (
    MAX_CANDIDATES,
    SHORTLIST_SIZE,
    select_best_frame_per_video,
    with_similarity_and_reverse_rank,
)
from framematch.operators.top_k import COSINE, TopK
from framematch.sources.files import read_video_files
from framematch.sources.store import TableLayout, Store
from framematch.sources.tables import FRAME_KEY, read_table
from framematch.workspace import materialize, resolve_output_folder

EMBEDDING_LAYOUT = TableLayout(
    "file_path string, videoname string, framenumber bigint, frametime float, embedding array<float>",
    key=("file_path", "framenumber"),
)

REDUCED_SIZE = 16


def embed_frames(
    spark: SparkSession, data_dir: str, model: ImageModel, output: str | None = None
) -> DataFrame:
    """Run an image model on every fifth frame and upsert the embeddings into ``frame_embeddings``."""
    pictures = sampled_pictures(read_video_files(spark, data_dir)).drop(
        "modified_at", "problem"
    )
    embeddings = materialize(embed_pictures(pictures, model)).withColumn(
        "videoname", video_name("file_path")
    )
    return (
        Store(
            spark,
            f"{resolve_output_folder(spark, output)}/frame_embeddings",
            EMBEDDING_LAYOUT,
        )
        .upsert(embeddings)
        .read()
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar .jpg stills per query image, numbered so that the best match is last."""
    stills = _read_jpg_embeddings(spark, data_dir)
    queries = _read_query_embeddings(spark, data_dir)
    neighbours = nearest(
        stills, queries, ["imagename"], COSINE, SHORTLIST_SIZE, ["still_path"]
    )
    return with_similarity_and_reverse_rank(neighbours, ["imagename"]).select(
        "imagename", "list_position", "still_path", *FRAME_KEY, "cosine_similarity"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best still from each of up to three videos per query image, with its frame time and link."""
    stills = _read_still_embeddings(spark, data_dir).dropna(subset=FRAME_KEY)
    candidates = nearest(
        stills,
        _read_query_embeddings(spark, data_dir),
        ["imagename"],
        COSINE,
        MAX_CANDIDATES,
        [*FRAME_KEY, "still_path"],
    )
    matches = materialize(
        select_best_frame_per_video(candidates, ["imagename"], "rank")
    )
    # A left outer join cannot broadcast its left side (the matches), so semi-join the frames first.
    frames = read_table(spark, data_dir, "frame_features").select(
        *FRAME_KEY, "frametime", "videolink"
    )
    matched_frames = join_lookup(
        frames, matches.select(*FRAME_KEY).distinct(), FRAME_KEY, "left_semi"
    )
    return join_lookup(matches, matched_frames, FRAME_KEY, "left").select(
        "imagename",
        "match_rank",
        "still_path",
        *FRAME_KEY,
        "frametime",
        "videolink",
        "cosine_distance",
    )


def approx_embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top five .jpg stills per query image, probing only nearby clusters."""
    stills = _read_jpg_embeddings(spark, data_dir).select("still_path", "vector")
    index = ClusterIndex.build(stills, EMBEDDING_SIZE)
    probes = index.visits(_read_query_embeddings(spark, data_dir), SHORTLIST_SIZE)
    neighbours = index.nearest(
        probes, TopK(["imagename"], COSINE, SHORTLIST_SIZE, ["still_path"])
    )
    return neighbours.selectExpr(
        "imagename", "rank AS still_rank", "still_path", "cosine_distance"
    )


def reduce_vectors(rows: DataFrame, projection: Projection) -> DataFrame:
    """Replace the ``vector`` column of stills or queries with its projection, ``reduced``."""
    return map_vectors(
        rows,
        lambda unit_vectors: [projection.apply(unit_vectors)],
        keep_vector=False,
        reduced="array<double>",
    )


def reduce_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shrink the stills' vectors to their 16 principal components, saved as ``embedding_projection``."""
    stills = _read_still_embeddings(spark, data_dir).select("still_path", "vector")
    projection = principal_components(stills, EMBEDDING_SIZE, REDUCED_SIZE)
    projection.save(
        spark, f"{resolve_output_folder(spark, output)}/embedding_projection"
    )
    return reduce_vectors(stills, projection)


def _read_valid_embeddings(
    spark: SparkSession, data_dir: str, table_name: str, output_col: str
) -> DataFrame:
    embeddings = read_table(spark, data_dir, table_name)
    return embeddings.filter(is_usable("embedding", EMBEDDING_SIZE)).withColumnRenamed(
        "embedding", output_col
    )


def _read_query_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_valid_embeddings(spark, data_dir, "query_embeddings", "query_vector")


def _read_still_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_valid_embeddings(spark, data_dir, "still_embeddings", "vector")


def _read_jpg_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_still_embeddings(spark, data_dir).filter(
        F.col("still_path").endswith(".jpg")
    )
