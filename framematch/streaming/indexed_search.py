"""Streaming search that queries and incrementally updates a saved cluster index to avoid full frame scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framematch.functions.vectors import HISTOGRAM_SIZE
from framematch.operators.cluster_index import ClusterIndex
from framematch.operators.frames import scannable_frames
from framematch.operators.ranking import latest_rows
from framematch.operators.requests import ARRIVAL_ORDER, histogram_requests
from framematch.operators.search import MAX_CANDIDATES, select_best_frame_per_video
from framematch.operators.top_k import COSINE, TopK
from framematch.operators.writes import WRITE_ORDER, apply_new_writes, latest_writes
from framematch.sources.channels import stream_requests
from framematch.sources.store import TableLayout, Store
from framematch.sources.tables import (
    FRAME_KEY,
    QUERY_KEY,
    read_table,
    get_table_location,
)
from framematch.streaming.batches import start_foreach_batch
from framematch.workspace import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
)

ANSWER_LAYOUT = TableLayout(
    "imagename string, targetimagehash string, message_id bigint, videonames array<string>, "
    "framenumbers array<bigint>, cosine_distances array<double>, arrived_at timestamp, compared_share double",
    key=QUERY_KEY,
    version=ARRIVAL_ORDER,
)


def index_writes(writes: DataFrame, index: str) -> None:
    """Upsert frame writes into the cluster index at ``index``. An unsearchable write deletes its frame."""
    latest = materialize(latest_writes(writes))
    vectors = scannable_frames(latest).select(*FRAME_KEY, "vector")
    ClusterIndex.upsert(
        index, latest.select(*FRAME_KEY, *WRITE_ORDER), vectors, WRITE_ORDER
    )


def search_index(index: ClusterIndex, requests: DataFrame) -> DataFrame:
    """Return each request's exact results as three arrays, plus the index fraction scanned (``compared_share``)."""
    key_cols = list(QUERY_KEY)
    top_k = TopK(QUERY_KEY, COSINE, MAX_CANDIDATES, FRAME_KEY)
    probes = index.exact_visits(requests.select(*key_cols, "query_vector"), top_k)
    matches = F.sort_array(
        F.collect_list(F.struct("match_rank", *FRAME_KEY, "cosine_distance"))
    )
    array_cols = (
        matches[name].alias(f"{name}s") for name in (*FRAME_KEY, "cosine_distance")
    )
    results = (
        select_best_frame_per_video(index.nearest(probes, top_k), key_cols, "rank")
        .groupBy(*key_cols)
        .agg(*array_cols)
    )
    return requests.join(results, key_cols, "left").join(
        index.compared_share(probes, key_cols), key_cols, "left"
    )


def start_indexed_search(
    requests: DataFrame,
    index: str,
    answers_path: str,
    checkpoint_path: str,
    writes_path: str | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Start streaming search results to ``answers_path``. Each batch first indexes new writes from ``writes_path``."""

    def process_batch(batch_df: DataFrame, _batch_label: str) -> None:
        spark = batch_df.sparkSession
        if writes_path:
            apply_new_writes(
                spark,
                writes_path,
                index,
                lambda new_writes: index_writes(new_writes, index),
            )
        valid_requests = histogram_requests(batch_df).select(
            *QUERY_KEY, "query_vector", *ARRIVAL_ORDER
        )
        latest = materialize_and_measure(
            latest_rows(valid_requests, QUERY_KEY, ARRIVAL_ORDER)
        )
        if latest.row_count:
            Store(spark, answers_path, ANSWER_LAYOUT).upsert(
                search_index(ClusterIndex.load(spark, index), latest.rows)
            )

    return start_foreach_batch(requests, process_batch, checkpoint_path, drain)


def stream_search_indexed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str | None = None,
    drain: bool = True,
) -> DataFrame:
    """Run the request stream against a cluster index updated from the frame writes, and return the results.

    The index is built from the frame store only if no saved index exists.
    """
    folder = f"{resolve_output_folder(spark, output)}/indexed_search"
    index = index or f"{folder}/index"
    answers_path = f"{folder}/answers"
    if not ClusterIndex.is_saved(spark, index):
        frames = scannable_frames(read_table(spark, data_dir, "frame_features")).select(
            *FRAME_KEY, "vector"
        )
        ClusterIndex.build(frames, HISTOGRAM_SIZE).save(index, FRAME_KEY)
    requests_path, writes_path = (
        get_table_location(spark, data_dir, table)
        for table in ("search_requests", "frame_writes")
    )
    requests = stream_requests(spark, requests_path)
    start_indexed_search(
        requests, index, answers_path, f"{folder}/checkpoint", writes_path, drain
    ).awaitTermination()
    results = (
        Store(spark, answers_path, ANSWER_LAYOUT)
        .read()
        .filter("videonames IS NOT NULL")
    )
    return results.drop("arrived_at", "compared_share")
