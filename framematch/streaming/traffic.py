"""Streaming jobs for request traffic metrics and request deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from framematch.operators.joins import join_lookup
from framematch.operators.requests import (
    ARRIVAL_ORDER,
    WAIT_SECONDS,
    batch_start,
    parse_requests,
    valid_requests,
    with_histogram,
)
from framematch.sources.channels import (
    publish_requests,
    replay_messages,
    stream_requests,
)
from framematch.sources.store import TableLayout, Store
from framematch.sources.tables import QUERY_KEY, read_table, get_table_location
from framematch.streaming.batches import start_foreach_batch
from framematch.workspace import (
    materialize_with_aggregates,
    resolve_output_folder,
    run_concurrently,
)

# Message counts per window, image and micro-batch. Invalid messages are grouped under empty-string keys.
TRAFFIC_COUNTS_LAYOUT = TableLayout(
    "batch_start timestamp, imagename string, targetimagehash string, micro_batch string, "
    "messages bigint, hash_only bigint, overdue bigint",
    key=("batch_start", *QUERY_KEY, "micro_batch"),
)
FORWARDED_LAYOUT = TableLayout(
    "message_id bigint, imagename string, targetimagehash string, arrived_at timestamp, suppressed bigint",
    key=("message_id",),
)

_WAIT_MICROS = WAIT_SECONDS * 1_000_000
_WAIT_STATE_SCHEMA = "message_id bigint, arrived bigint, suppressed bigint"
_FORWARD_SCHEMA = (
    f"{_WAIT_STATE_SCHEMA}, imagename string, targetimagehash string, opens boolean"
)


def start_traffic_monitor(
    requests: DataFrame, counts_path: str, checkpoint_path: str, drain: bool = False
) -> StreamingQuery:
    """Start streaming message counts to the store at ``counts_path``, for use by `read_traffic_report`.

    Each micro-batch writes its own counts, so the stream is stateless, accepts arbitrarily late
    messages, and is idempotent when a batch is replayed.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        is_overdue = (
            F.unix_micros("arrived_at") / 1e6 - F.col("sent_time") > WAIT_SECONDS
        )
        counts = (
            with_histogram(parse_requests(batch_df))
            .fillna("", list(QUERY_KEY))
            .groupBy(batch_start("arrived_at").alias("batch_start"), *QUERY_KEY)
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.expr("problem IS NULL AND query_vector IS NULL")).alias(
                    "hash_only"
                ),
                F.count_if(is_overdue).alias("overdue"),
            )
        )
        Store(batch_df.sparkSession, counts_path, TRAFFIC_COUNTS_LAYOUT).upsert(
            counts.withColumn("micro_batch", F.lit(batch_label))
        )

    return start_foreach_batch(requests, process_batch, checkpoint_path, drain)


def read_traffic_report(spark: SparkSession, counts_path: str) -> DataFrame:
    """Return the traffic metrics per 5-second window. Filtering on ``batch_start`` enables file skipping."""
    is_valid = F.col("imagename") != ""
    return (
        Store(spark, counts_path, TRAFFIC_COUNTS_LAYOUT)
        .read()
        .groupBy("batch_start")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum(F.when(is_valid, 0).otherwise(F.col("messages"))).alias("invalid"),
            F.sum("hash_only").alias("hash_only"),
            F.countDistinct(
                F.when(is_valid, F.col("imagename")), "targetimagehash"
            ).alias("query_count"),
            F.sum("overdue").alias("overdue"),
        )
    )


def stream_request_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Count total, invalid, hash-only and overdue requests, and distinct images, per 5-second window."""
    folder = f"{resolve_output_folder(spark, output)}/request_traffic"
    requests = stream_requests(
        spark, get_table_location(spark, data_dir, "search_requests")
    )
    start_traffic_monitor(
        requests, f"{folder}/tallies", f"{folder}/checkpoint", drain
    ).awaitTermination()
    return read_traffic_report(spark, f"{folder}/tallies")


def start_repeat_filter(
    requests: DataFrame,
    channel: str,
    store_path: str,
    checkpoint_path: str,
    drain: bool = False,
) -> StreamingQuery:
    """Start forwarding the first request in each image's deduplication window to ``channel``.

    The store at ``store_path`` records forwarded requests and their suppressed duplicate counts. The
    state holds each image's latest window. There is no watermark, so no request is dropped as late: one
    delivered after a newer request for the same image counts as a duplicate in that latest window.

    Only IDs and timestamps are shuffled by image, at most one micro-batch at a time, bounded by the source.
    Payloads bypass the shuffle and are joined to the small set of forwarded requests.
    """
    dedup_windows = (
        valid_requests(requests)
        .select(*QUERY_KEY, "message_id", F.unix_micros("arrived_at").alias("arrived"))
        .groupBy(*QUERY_KEY)
        .applyInPandasWithState(
            _suppress_repeats,
            _FORWARD_SCHEMA,
            _WAIT_STATE_SCHEMA,
            "append",
            "NoTimeout",
        )
        .withColumn("arrived_at", F.timestamp_micros("arrived"))
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        rows, counts = materialize_with_aggregates(batch_df, waits=F.count("opens"))
        if counts["waits"]:
            messages = rows.filter("opens IS NULL")
            forwarded_ids = rows.filter("opens").select("message_id")
            forwarded = join_lookup(
                messages, forwarded_ids, ["message_id"], "left_semi"
            ).select(*requests.columns)
            run_concurrently(
                batch_df.sparkSession,
                lambda: publish_requests(forwarded, channel, batch_label),
                lambda: Store(
                    batch_df.sparkSession, store_path, FORWARDED_LAYOUT
                ).upsert(rows.filter("opens IS NOT NULL")),
            )

    return start_foreach_batch(
        dedup_windows.unionByName(requests, allowMissingColumns=True),
        process_batch,
        checkpoint_path,
        drain,
    )


def stream_suppress_repeats(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Forward at most one request per image every 600 seconds, and count the suppressed duplicates.

    With ``drain``, stored requests are replayed in order. Otherwise, input files must arrive in order.
    """
    folder = f"{resolve_output_folder(spark, output)}/repeat_filter"
    if drain:
        requests = replay_messages(
            read_table(spark, data_dir, "search_requests"),
            f"{folder}/replay",
            ARRIVAL_ORDER,
        )
    else:
        requests = stream_requests(
            spark, get_table_location(spark, data_dir, "search_requests")
        )
    sinks = f"{folder}/requests", f"{folder}/forwarded"
    start_repeat_filter(
        requests, *sinks, f"{folder}/checkpoint", drain
    ).awaitTermination()
    return Store(spark, f"{folder}/forwarded", FORWARDED_LAYOUT).read()


def _suppress_repeats(
    key: tuple[str, str], parts: Iterable[pd.DataFrame], wait: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit one image's new deduplication windows, and its previous window if that gained duplicates."""
    requests = pd.concat(parts).sort_values(["arrived", "message_id"])
    arrival_times = requests["arrived"].to_numpy()

    position = 0
    if wait.exists:
        message_id, window_start, suppressed_count = wait.get
        position = int(np.searchsorted(arrival_times, window_start + _WAIT_MICROS))
        if position:
            suppressed_count += position
            wait.update((message_id, window_start, suppressed_count))
            yield requests[:1].assign(
                message_id=message_id,
                arrived=window_start,
                suppressed=suppressed_count,
                opens=False,
            )

    start_indices = []
    while position < len(arrival_times):
        start_indices.append(position)
        position = np.searchsorted(
            arrival_times, arrival_times[position] + _WAIT_MICROS
        )
    if start_indices:
        forwarded = requests.iloc[start_indices].assign(
            suppressed=np.diff(start_indices, append=len(arrival_times)) - 1, opens=True
        )
        wait.update(
            tuple(
                int(forwarded[name].iloc[-1])
                for name in ("message_id", "arrived", "suppressed")
            )
        )
        yield forwarded
