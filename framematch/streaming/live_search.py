"""Point-in-time search of the frame store as of each request's arrival time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framematch.operators.frames import scannable_frames
from framematch.operators.ranking import earliest_rows
from framematch.operators.requests import ARRIVAL_ORDER, histogram_requests
from framematch.operators.scan import Block
from framematch.operators.search import search
from framematch.operators.writes import (
    WRITE_ORDER,
    apply_new_writes,
    build_frame_history,
    update_frame_history,
)
from framematch.sources.channels import stream_requests
from framematch.sources.store import TableLayout, Store
from framematch.sources.tables import (
    FRAME_KEY,
    FRAME_SCHEMA,
    QUERY_KEY,
    read_rows,
    get_table_location,
    get_table_version,
)
from framematch.streaming.batches import start_foreach_batch
from framematch.workspace import materialize_with_aggregates, resolve_output_folder

# A query with no matches keeps one row with null match columns to mark it as processed.
ANSWER_LAYOUT = TableLayout(
    "imagename string, targetimagehash string, match_rank int, message_id bigint, videoname string, "
    "framenumber bigint, write_id bigint, cosine_distance double, arrived_at timestamp",
    key=QUERY_KEY,
    many_per_key=True,
)

_FEATURES = (*FRAME_KEY, "hashvalue", "histogramvector")
_VERSION_LAYOUT = TableLayout(
    "videoname string, framenumber bigint, hashvalue string, histogramvector array<float>, "
    "write_id bigint, valid_from bigint, valid_to bigint",
    key=FRAME_KEY,
    many_per_key=True,
    order=(*FRAME_KEY, "valid_from"),
)


class FrameHistory:
    """SCD Type 2 history of the ``frames`` table with ``writes`` applied, persisted in ``folder`` across batches.

    New writes, including late-arriving ones, update only the affected frames. The history is fully
    rebuilt only if the frames table itself is rewritten.
    """

    def __init__(self, spark: SparkSession, frames: str, writes: str, folder: str):
        self.spark = spark
        self.frames = frames
        self.writes = writes
        self.folder = folder

    def current(self) -> DataFrame:
        folder = f"{self.folder}/{get_table_version(self.spark, self.frames)}"
        version_store = Store(self.spark, f"{folder}/versions", _VERSION_LAYOUT)

        def merge_writes(writes: DataFrame) -> None:
            writes = writes.select(*_FEATURES, *WRITE_ORDER)
            frames = read_rows(self.spark, self.frames, FRAME_SCHEMA).select(*_FEATURES)
            is_initial_load = not version_store.writes()
            version_store.upsert(
                build_frame_history(frames, writes)
                if is_initial_load
                else update_frame_history(version_store.read(), writes)
            )

        apply_new_writes(self.spark, self.writes, folder, merge_writes)
        return version_store.read()


def answer_queries_as_of_arrival(
    messages: DataFrame, history: FrameHistory, answer_store: Store
) -> None:
    """Search and upsert results for a batch's new queries and those whose earliest request was delivered late."""
    requests = histogram_requests(messages).select(
        *QUERY_KEY, "query_bits", "query_vector", *ARRIVAL_ORDER
    )
    arrival = F.struct(*ARRIVAL_ORDER)
    processed_queries = (
        answer_store.read()
        .filter("coalesce(match_rank, 1) = 1")
        .select(*QUERY_KEY, arrival.alias("answered"))
    )
    queries, time_range = materialize_with_aggregates(
        earliest_rows(requests, QUERY_KEY, ARRIVAL_ORDER)
        .join(processed_queries, list(QUERY_KEY), "left")
        .filter(F.col("answered").isNull() | (arrival < F.col("answered")))
        .select(*requests.columns, F.unix_micros("arrived_at").alias("as_of")),
        earliest=F.min("as_of"),
        latest=F.max("as_of"),
    )
    if time_range["latest"] is None:
        return

    versions = history.current().filter(
        f"valid_from <= {time_range['latest']} AND valid_to > {time_range['earliest']}"
    )
    matches = search(
        scannable_frames(versions),
        queries.drop(*ARRIVAL_ORDER),
        admit=_is_valid_at_arrival,
    )
    answer_store.upsert(
        queries.select(*QUERY_KEY, *ARRIVAL_ORDER).join(
            matches, list(QUERY_KEY), "left"
        )
    )


def start_live_search(
    requests: DataFrame,
    frames: str,
    writes: str,
    answers_path: str,
    checkpoint_path: str,
    drain: bool = False,
) -> StreamingQuery:
    """Start the point-in-time search stream. Each batch reads the current ``frames`` and ``writes`` tables."""

    def process_batch(batch_df: DataFrame, _batch_label: str) -> None:
        spark = batch_df.sparkSession
        history = FrameHistory(spark, frames, writes, f"{checkpoint_path}/history")
        answer_queries_as_of_arrival(
            batch_df, history, Store(spark, answers_path, ANSWER_LAYOUT)
        )

    return start_foreach_batch(requests, process_batch, checkpoint_path, drain)


def stream_search_live_store(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Return one set of matches per streamed image, using the frames and writes as of its first request."""
    folder = f"{resolve_output_folder(spark, output)}/live_search"
    requests_path, frames_path, writes_path = (
        get_table_location(spark, data_dir, table)
        for table in ("search_requests", "frame_features", "frame_writes")
    )
    requests = stream_requests(spark, requests_path)
    answers_path = f"{folder}/answers"
    start_live_search(
        requests, frames_path, writes_path, answers_path, f"{folder}/checkpoint", drain
    ).awaitTermination()
    return (
        Store(spark, answers_path, ANSWER_LAYOUT)
        .read()
        .filter("match_rank IS NOT NULL")
        .drop("arrived_at")
    )


def _is_valid_at_arrival(queries: Block, versions: Block) -> np.ndarray:
    as_of = queries.values("as_of")[:, None]
    return (versions.values("valid_from") <= as_of) & (
        as_of < versions.values("valid_to")
    )
