"""Metadata file I/O and directory listings through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )

    def any_data_file(self, path: str) -> str | None:
        """Return the path of one data file, if any, without listing the whole directory."""
        entries = self._fs.listStatusIterator(self._path(path))
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return f"{path}/{name}"
        return None

    def read_text(self, path: str) -> str:
        """Return the file's content, or an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique directory path under ``parent``. It is deleted on success and kept if the block raises."""
        temp_dir = f"{parent}/{uuid4().hex}"
        yield temp_dir
        self._fs.delete(self._path(temp_dir), True)


class JsonStateFile:
    """A small JSON object, replaced in full. Writes alternate between two files so the last version survives a crash."""

    def __init__(self, fs: FileSystem, path: str):
        self._files, self._path = fs, path

    def read(self) -> dict:
        """Return the latest state, or an empty dict if none has been written."""
        return self._latest()[1]

    def write(self, state: dict) -> None:
        version = self._latest()[0] + 1
        self._files.write_text(
            f"{self._path}.{version % 2}.json", json.dumps([version, state]) + "\n"
        )

    def _latest(self) -> list:
        payloads = (
            self._files.read_text(f"{self._path}.{slot}.json") for slot in (0, 1)
        )
        return max(
            (json.loads(payload) for payload in payloads if payload.endswith("\n")),
            default=[-1, {}],
        )
