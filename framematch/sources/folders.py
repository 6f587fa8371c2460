"""Minimal file operations used by the stores, for any filesystem that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. No operation deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, for tools that do not share Spark's default filesystem settings."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return True if the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM so a large listing takes one Py4J call instead of one per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._root)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def set_modified(self, name: str, epoch_seconds: int) -> None:
        self._files.setTimes(self._child(name), 1000 * epoch_seconds, -1)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a new text file."""
        parent, separator, _ = name.rpartition("/")
        staging_name = f"{parent}{separator}_draft{uuid.uuid4().hex}"
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or subdirectory to its final ``name``, which must not already exist."""
        if self.has(name) or not self._files.rename(
            self._child(staging_name), self._child(name)
        ):
            raise OSError(f"could not create {self.path}/{name}")


def resolve_arrow_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path, since Python tasks cannot use Hadoop's FileSystem API."""
    return fs.FileSystem.from_uri(
        quote(address.replace("s3a://", "s3://", 1), safe="/:@")
    )


def open_in_task(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_arrow_filesystem(address)
    return filesystem.open_input_file(path)


def map_in_task(address: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if it is on a locally mounted filesystem and read in full otherwise."""
    filesystem, path = resolve_arrow_filesystem(address)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return file.read_buffer()


@contextmanager
def create_in_task(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, even if two task attempts write it concurrently."""
    filesystem, path = resolve_arrow_filesystem(address)
    parent = path.rpartition("/")[0]
    filesystem.create_dir(parent)
    staging_path = f"{parent}/_draft{uuid.uuid4().hex}"
    with filesystem.open_output_stream(staging_path) as file:
        yield file
    filesystem.move(staging_path, path)
