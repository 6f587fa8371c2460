"""Append-only storage for histories, alerts and messages."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.sources.folders import Folder
from framematch.workspace import materialize_with_aggregates

_MARKER = "_appended"

# JSON needs an explicit timestamp format to preserve microsecond precision.
FILE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


class Journal:
    """An append-only dataset with one immutable subdirectory per append."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.file_format = file_format

    def read(self) -> DataFrame:
        """Read the rows of all committed appends."""
        return self.spark.read.load(
            self.parts(), self.file_format, self.schema, **FILE_OPTIONS
        )

    def append(
        self, rows: DataFrame, idempotency_key: str | None = None, **options: object
    ) -> Journal:
        """Append ``rows`` unless ``idempotency_key`` (e.g. a micro-batch label) has already been committed."""
        idempotency_key = idempotency_key or uuid.uuid4().hex
        # An interrupted attempt leaves a directory with no commit marker, so each retry uses a new one.
        for attempt in itertools.count():
            dir_name = f"{idempotency_key}.{attempt}"
            if not self.folder.has(dir_name):
                rows.write.save(
                    f"{self.folder.path}/{dir_name}",
                    self.file_format,
                    **FILE_OPTIONS,
                    **options,
                )
                self.folder.write_text(f"{dir_name}/{_MARKER}", "")
            if self.folder.has(f"{dir_name}/{_MARKER}"):
                return self

    def append_new(self, rows: DataFrame, *key_cols: str) -> Journal:
        """Append the rows whose key is not yet in the journal. ``rows`` must be unique on ``key_cols``.

        Existing rows are read only within the input's min/max range of the first key column. With
        IDs that increase over time, this skips nearly all of a large journal.
        """
        if not self.parts():
            return self.append(rows)
        rows, bounds = materialize_with_aggregates(
            rows, low=F.min(key_cols[0]), high=F.max(key_cols[0])
        )
        existing_keys = (
            self.read()
            .filter(F.col(key_cols[0]).between(bounds["low"], bounds["high"]))
            .select(*key_cols)
        )
        return self.append(rows.join(existing_keys, list(key_cols), "left_anti"))

    def parts(self) -> list[str]:
        """Return the directory paths of all committed appends."""
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.names()
            if self.folder.has(f"{name}/{_MARKER}")
        ]
