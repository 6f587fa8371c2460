"""Keyed Parquet tables with atomic, copy-on-write upserts.

Files are range-partitioned by key. An upsert merges its rows with the files that contain matching
keys and leaves the other files in place, so reading a store is always a plain scan.

Every write goes to a new directory, which becomes visible only once a numbered commit log entry
references it. An interrupted job therefore leaves the store unchanged, and readers get snapshot
isolation. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framematch.functions import to_ddl
from framematch.operators.joins import join_lookup, filter_by_keys, split_by_keys
from framematch.operators.ranking import latest_rows
from framematch.sources.folders import Folder
from framematch.workspace import MeasuredDataFrame, materialize, materialize_and_measure

_FOLDER_NAME = re.compile(r"\d{10}-[0-9a-f]+")
_FILE_NAME = "_metadata.file_name"

# Tiered compaction: every 8th upsert also compacts the live files of the last 8, every 64th those of
# the last 64, and so on. This keeps directory and small-file counts logarithmic in the number of upserts.
_COMPACTION_FACTOR = 8


@dataclass(frozen=True)
class TableLayout:
    """The schema and physical layout of a store.

    Attributes:
        schema: column definitions as a DDL string.
        key: non-null key columns. An upsert replaces all existing rows with a matching key.
        many_per_key: whether a key identifies any number of rows rather than a single row.
        order: columns used to range-partition and sort the files, defaulting to the key. Filters
            on the leading columns can skip files using their statistics.
        version: if set, the rows with the highest values in these columns are kept for each key,
            regardless of write order. Otherwise the last upsert wins.
        split_by: partition column, with one subdirectory per value.
        file_format: storage format, for external readers that need something other than Parquet.
    """

    schema: str
    key: tuple[str, ...] = ()
    many_per_key: bool = False
    order: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    split_by: str | None = None
    file_format: str = "parquet"

    def columns(self) -> dict[str, str]:
        """Return a mapping of column name to data type."""
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    def including(self, other: TableLayout) -> TableLayout:
        """Return this layout with the schema of ``other`` merged in."""
        if other.schema == self.schema:
            return self
        other_cols = other.columns()
        own_cols = self.columns()
        return replace(
            self,
            schema=(
                other.schema
                if own_cols.items() <= other_cols.items()
                else to_ddl(other_cols | own_cols)
            ),
        )

    def reads_files_of(self, other: TableLayout) -> bool:
        """Return True if files written with ``other`` are readable without a rewrite. Missing columns read as null."""
        same_storage = (self.split_by, self.file_format) == (
            other.split_by,
            other.file_format,
        )
        return same_storage and other.columns().items() <= self.columns().items()


class _LogEntry(NamedTuple):
    """A store snapshot after ``writes`` commits. ``folders`` maps each live directory to its superseded files."""

    writes: int
    layout: TableLayout
    folders: dict[str, list[str]]


class Store:
    """A table stored at ``path`` and written with ``layout``."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Store | None:
        """Open the store at ``path`` with its last committed layout, or return None if it does not exist."""
        snapshot = _read_latest_log_entry(Folder(spark, path))
        return cls(spark, path, snapshot.layout) if snapshot else None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        snapshot = _read_latest_log_entry(self.folder)
        if not snapshot:
            return _conform_to_schema(self.spark.range(0).drop("id"), self.layout)
        return _conform_to_schema(
            reduce(
                DataFrame.union,
                (self._live_rows(snapshot, name) for name in snapshot.folders),
            ),
            self.layout,
        )

    def writes(self) -> int:
        """Return the commit count, which increases whenever the contents may have changed."""
        return _count_log_entries(self.folder)

    def lookup(self, **values: Any) -> DataFrame:
        """Return rows matching the given column values. Values are bound as literals to prevent SQL injection."""
        return filter_by_values(self.read(), **values)

    def replace(self, rows: DataFrame, in_ranges: bool = False) -> Store:
        """Overwrite the store with ``rows``.

        Set ``in_ranges`` to skip the shuffle if they are already range-partitioned by the store's sort order.
        """
        return self._commit(
            _conform_to_schema(rows, self.layout),
            _LogEntry(self.writes(), self.layout, {}),
            in_ranges,
        )

    def upsert(self, rows: DataFrame, initial: DataFrame | None = None) -> Store:
        """Insert or replace rows by key. ``rows`` must contain only one version per key.

        A new store is seeded with ``initial``. If the stored schema differs, the schemas are merged
        so that no existing column is lost. Missing columns are filled with nulls.
        """
        snapshot = _read_latest_log_entry(self.folder)
        layout = self.layout.including(snapshot.layout) if snapshot else self.layout
        rows = materialize(_conform_to_schema(rows, layout))
        if not snapshot and initial is None:
            return self.replace(rows)

        keys = rows.select(*layout.key)
        keys = materialize_and_measure(keys.distinct() if layout.many_per_key else keys)
        if not snapshot:
            rewrite_dfs, retained_dirs = [initial], {}
        elif layout.reads_files_of(snapshot.layout):
            rewrite_dfs, retained_dirs = self._take_out(
                snapshot._replace(layout=layout), keys
            )
        else:
            rewrite_dfs = [self._live_rows(snapshot, name) for name in snapshot.folders]
            retained_dirs = {}
        if rewrite_dfs:
            rows = _merge_rows(
                _conform_to_schema(reduce(DataFrame.union, rewrite_dfs), layout),
                rows,
                keys,
                layout,
            )
        return self._commit(
            rows, _LogEntry(snapshot.writes if snapshot else 0, layout, retained_dirs)
        )

    def compact(self) -> Store:
        """Compact the store into one directory of files with non-overlapping ranges."""
        snapshot = _read_latest_log_entry(self.folder)
        return (
            self.replace(self.read())
            if snapshot and len(snapshot.folders) > 1
            else self
        )

    def superseded(self) -> list[str]:
        """List the directories and files that the latest snapshot no longer needs, for a retention job to expire."""
        snapshot = _read_latest_log_entry(self.folder)
        if not snapshot:
            return []
        dir_names = filter(_FOLDER_NAME.fullmatch, self.folder.names())
        unused_dirs = [
            name
            for name in dir_names
            if name not in snapshot.folders
            and _parse_write_number(name) < snapshot.writes
        ]
        superseded_paths = [
            path
            for name, superseded_files in snapshot.folders.items()
            for path in self._paths(snapshot, name)
            if path.rpartition("/")[2] in superseded_files
        ]
        return [
            *(f"{self.folder.address()}/{name}" for name in unused_dirs),
            *superseded_paths,
        ]

    def _live_rows(self, snapshot: _LogEntry, dir_name: str) -> DataFrame:
        rows = self.spark.read.load(
            f"{self.folder.path}/{dir_name}",
            snapshot.layout.file_format,
            snapshot.layout.schema,
        )
        return (
            rows.filter(~F.col(_FILE_NAME).isin(snapshot.folders[dir_name]))
            if snapshot.folders[dir_name]
            else rows
        )

    def _paths(self, snapshot: _LogEntry, dir_name: str) -> list[str]:
        return [
            unquote(path).replace(":///", ":/", 1)
            for path in self._live_rows(snapshot, dir_name).inputFiles()
        ]

    def _take_out(
        self, snapshot: _LogEntry, keys: MeasuredDataFrame
    ) -> tuple[list[DataFrame], dict[str, list[str]]]:
        """Plan an upsert of ``keys``, returning the rows of the files to rewrite and the directories to retain."""
        compaction_window = 1
        while snapshot.writes % (compaction_window * _COMPACTION_FACTOR) == 0:
            compaction_window *= _COMPACTION_FACTOR
        rows_by_dir = {
            name: self._live_rows(snapshot, name) for name in snapshot.folders
        }
        rewrite_dfs = [
            rows_by_dir.pop(name)
            for name in snapshot.folders
            if _parse_write_number(name) > snapshot.writes - compaction_window
        ]
        if not rows_by_dir:
            return rewrite_dfs, {}

        key_locations = reduce(
            DataFrame.union,
            (
                rows.select(*snapshot.layout.key, _FILE_NAME)
                for rows in rows_by_dir.values()
            ),
        )
        matched_files = set(
            filter_by_keys(key_locations, keys)
            .agg(F.collect_set("file_name"))
            .first()[0]
        )
        retained_dirs = {}
        for name, rows in rows_by_dir.items():
            live_files = {path.rpartition("/")[2] for path in rows.inputFiles()} - set(
                snapshot.folders[name]
            )
            if files_to_rewrite := sorted(live_files & matched_files):
                rewrite_dfs.append(
                    rows.filter(F.col(_FILE_NAME).isin(files_to_rewrite))
                )
            if live_files - matched_files:
                retained_dirs[name] = snapshot.folders[name] + files_to_rewrite
        return rewrite_dfs, retained_dirs

    def _commit(
        self, rows: DataFrame, base_snapshot: _LogEntry, in_ranges: bool = False
    ) -> Store:
        """Write ``rows`` to a new directory and commit a log entry that adds it to ``base_snapshot``."""
        write_number, layout, retained_dirs = base_snapshot
        partition_cols = [layout.split_by] if layout.split_by else []
        sort_cols = [*partition_cols, *(layout.order or layout.key)]
        if sort_cols:
            rows = (
                rows if in_ranges else rows.repartitionByRange(*sort_cols)
            ).sortWithinPartitions(*sort_cols)
        dir_name = f"{write_number:010d}-{uuid.uuid4().hex}"
        rows.write.partitionBy(partition_cols).save(
            f"{self.folder.path}/{dir_name}", layout.file_format
        )
        entry = {"layout": asdict(layout), "folders": {**retained_dirs, dir_name: []}}
        self.folder.write_text(_log_entry_path(write_number), json.dumps(entry))
        return self


def save_table(rows: DataFrame, path: str, **layout_options: Any) -> Store:
    """Overwrite the store at ``path`` with ``rows``. ``layout_options`` are passed to `TableLayout`."""
    return Store(
        rows.sparkSession, path, TableLayout(to_ddl(rows.dtypes), **layout_options)
    ).replace(rows)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the store at ``path``, raising FileNotFoundError if it does not exist."""
    store = Store.open(spark, path)
    if store is None:
        raise FileNotFoundError(f"no store has been written at {path}")
    return store.read()


def filter_by_values(rows: DataFrame, **values: Any) -> DataFrame:
    """Filter rows by column equality, using predicates that can be pushed down to the Parquet scan."""
    for name, value in values.items():
        rows = rows.filter(F.col(name) == F.lit(value))
    return rows


def _log_entry_path(write_number: int) -> str:
    return f"_log/{write_number:010d}.json"


def _count_log_entries(folder: Folder) -> int:
    """Count log entries by exponential search, since a streaming job's log is too large to list on every batch."""
    upper_bound = 1
    while folder.has(_log_entry_path(upper_bound - 1)):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound - 1),
        True,
        lo=upper_bound // 2,
        key=lambda n: not folder.has(_log_entry_path(n)),
    )


def _read_latest_log_entry(folder: Folder) -> _LogEntry | None:
    num_writes = _count_log_entries(folder)
    if not num_writes:
        return None
    entry = json.loads(folder.read_text(_log_entry_path(num_writes - 1)))
    fields = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in entry["layout"].items()
    }
    return _LogEntry(num_writes, TableLayout(**fields), entry["folders"])


def _parse_write_number(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])


def _conform_to_schema(rows: DataFrame, layout: TableLayout) -> DataFrame:
    source_cols = set(rows.columns)
    target_dtypes = layout.columns().items()
    return rows.selectExpr(
        *(
            f"CAST({name if name in source_cols else 'NULL'} AS {dtype}) {name}"
            for name, dtype in target_dtypes
        )
    )


def _merge_rows(
    existing: DataFrame, rows: DataFrame, keys: MeasuredDataFrame, layout: TableLayout
) -> DataFrame:
    """Merge ``rows``, whose keys are given in ``keys``, into ``existing``. Unmatched rows bypass version ranking."""
    key_cols = list(layout.key)
    version_cols = [*layout.version, "_is_new"]
    matched, unmatched = split_by_keys(existing, keys)
    if not layout.version:
        return unmatched.union(rows)

    old_rows = matched.withColumn("_is_new", F.lit(False))
    candidates = rows.withColumn("_is_new", F.lit(True)).unionByName(old_rows)
    if layout.many_per_key:
        candidates = candidates.withColumn("_version", F.struct(*version_cols))
        max_versions = candidates.groupBy(*key_cols).agg(
            F.max("_version").alias("_version")
        )
        latest = join_lookup(
            candidates, max_versions, [*key_cols, "_version"], "left_semi"
        )
    else:
        latest = latest_rows(candidates, key_cols, version_cols)
    return unmatched.union(latest.select(*existing.columns))
