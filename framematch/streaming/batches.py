"""Helpers for processing and timing micro-batches with ``foreachBatch``."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from framematch.operators.requests import BATCH_SECONDS
from framematch.sources.folders import Folder

Result = TypeVar("Result")


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    drain: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a label that is stable across replays.

    The query triggers every five seconds until stopped. With ``drain``, it processes all available
    input and then terminates.
    """

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so labels never collide across checkpoints.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}-{batch_id:010d}")

    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": f"{BATCH_SECONDS} seconds"}
    )
    return (
        stream.writeStream.foreachBatch(process_with_label)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir)
    )


class StageTimes:
    """Per-stage durations, in seconds, for one micro-batch."""

    def __init__(self, batch_label: str):
        self.label = batch_label
        self.seconds: dict[str, float] = {}

    def run(self, stage: str, action: Callable[[], Result]) -> Result:
        start_time = time.perf_counter()
        result = action()
        self.seconds[stage] = time.perf_counter() - start_time
        return result

    def save(self, folder: Folder) -> None:
        """Write one JSON line per stage."""
        lines = (
            json.dumps({"batch": self.label, "stage": stage, "seconds": s})
            for stage, s in self.seconds.items()
        )
        folder.write_text(f"{self.label}.{uuid.uuid4().hex}.json", "\n".join(lines))
