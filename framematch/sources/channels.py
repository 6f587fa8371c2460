"""Message channels backed by a Kafka topic (``kafka://host:port/topic``) or a directory.

Kafka requires Spark's ``spark-sql-kafka`` package. A directory contains JSON Lines, or Parquet if its
name ends in ``.parquet``. Requests use the ``search_requests`` schema with either backend.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.limits import BATCH_BYTES, BATCH_REQUESTS
from framematch.sources.folders import Folder
from framematch.sources.journal import FILE_OPTIONS, Journal
from framematch.sources.tables import SCHEMAS, is_parquet
from framematch.workspace import materialize_with_aggregates

MESSAGE_SCHEMA = SCHEMAS["search_requests"]

_KAFKA = "kafka://"

# A Kafka message ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16

# Typical size of a request, including its histogram.
_REQUEST_BYTES = 800

_FILES_PER_BATCH = 16
_MAX_FILE_AGE = "36500d"


def stream_rows(
    spark: SparkSession, location: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream rows from a file or directory tree in size-limited micro-batches, regardless of file age."""
    # The file stream source only accepts a single file as a glob pattern.
    parent, separator, name = location.rstrip("/").rpartition("/")
    batch_bytes = batch_bytes or BATCH_BYTES.get(spark)
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": _MAX_FILE_AGE,
        **FILE_OPTIONS,
    }
    return spark.readStream.load(
        f"{parent}{separator}{{{name}}}", _file_format(location), schema, **options
    )


def stream_requests(spark: SparkSession, location: str) -> DataFrame:
    """Stream messages from a request channel in size-limited micro-batches."""
    requests_per_batch = BATCH_REQUESTS.get(spark)
    if not location.startswith(_KAFKA):
        return stream_rows(
            spark, location, MESSAGE_SCHEMA, requests_per_batch * _REQUEST_BYTES
        )
    options = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": requests_per_batch,
    }
    return parse_kafka_records(
        spark.readStream.load(
            format="kafka", **options, **_kafka_options(location, "subscribe")
        )
    )


def replay_messages(
    messages: DataFrame, replay_path: str, sort_cols: Sequence[str]
) -> DataFrame:
    """Replay stored messages in size-limited micro-batches, ordered by ``sort_cols``.

    The last sort column must be the message ID. Messages not yet in ``replay_path`` are sorted and
    appended as new files, so an interrupted replay resumes from the same files and then continues
    with any messages stored in the meantime.
    """
    spark = messages.sparkSession
    replay_dir = Folder(messages.sparkSession, replay_path)
    part_paths = [
        f"{replay_dir.path}/{name}"
        for name in replay_dir.names()
        if not name.startswith("_")
    ]
    existing = spark.read.load(part_paths, "parquet", messages.schema)
    new_messages = (
        messages.join(existing, sort_cols[-1], "left_anti") if part_paths else messages
    )

    # The file stream source ignores underscore-prefixed names and orders files by modification time.
    staging_name = f"_draft{uuid.uuid4().hex}"
    staging_dir = Folder(spark, f"{replay_dir.path}/{staging_name}")
    records_per_file = max(1, BATCH_REQUESTS.get(spark) // _FILES_PER_BATCH)
    new_messages.orderBy(*sort_cols).write.save(
        staging_dir.path, "parquet", maxRecordsPerFile=records_per_file
    )
    for mtime, name in enumerate(
        (name for name in staging_dir.names() if is_parquet(name)),
        len(existing.inputFiles()) + 1,
    ):
        staging_dir.set_modified(name, mtime)
    replay_dir.publish(staging_name, f"{len(part_paths):010d}")

    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": _FILES_PER_BATCH,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return spark.readStream.load(replay_dir.path, "parquet", messages.schema, **options)


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the request message schema. Record keys are ignored."""
    return records.selectExpr(
        f"shiftleft(offset, {_PARTITION_BITS}) + partition AS message_id",
        "partition AS topic_partition",
        "timestamp AS arrived_at",
        "CAST(value AS string) AS payload",
    )


def open_request_journal(spark: SparkSession, location: str) -> Journal:
    """Open the directory-backed request channel at ``location``."""
    return Journal(spark, location, MESSAGE_SCHEMA, _file_format(location))


def open_text_journal(spark: SparkSession, location: str) -> Journal:
    """Open the directory-backed channel of single-line messages (``value``) at ``location``."""
    return Journal(spark, location, "value string", "text")


def materialize_with_idempotency_key(messages: DataFrame) -> tuple[DataFrame, str]:
    """Materialize a batch job's messages and return them with a content-based key that is stable across reruns."""
    messages, aggregates = materialize_with_aggregates(
        messages, digest=F.sum(F.xxhash64(*messages.columns).cast("decimal(28,0)"))
    )
    return messages, f"content{aggregates['digest'] or 0}"


def publish_requests(
    messages: DataFrame, location: str, idempotency_key: str | None = None
) -> None:
    """Publish request messages.

    Directory writes are deduplicated by ``idempotency_key``; Kafka delivery is at-least-once.
    """
    if location.startswith(_KAFKA):
        publish_text(messages.selectExpr("payload AS value"), location)
    else:
        open_request_journal(messages.sparkSession, location).append(
            messages, idempotency_key
        )


def publish_text(
    messages: DataFrame, location: str, idempotency_key: str | None = None
) -> None:
    """Publish a single text column, one message per row, with the delivery guarantees of `publish_requests`."""
    if location.startswith(_KAFKA):
        messages.toDF("value").write.save(
            format="kafka", **_kafka_options(location, "topic")
        )
    else:
        open_text_journal(messages.sparkSession, location).append(
            messages.toDF("value"), idempotency_key
        )


def _file_format(location: str) -> str:
    return "parquet" if is_parquet(location) else "json"


def _kafka_options(location: str, topic_option: str) -> dict[str, str]:
    servers, _, topic = location.removeprefix(_KAFKA).partition("/")
    return {"kafka.bootstrap.servers": servers, topic_option: topic}
