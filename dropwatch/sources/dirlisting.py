"""A full directory listing as a Spark data source, one directory per task.

Spark's file sources are built to read data files and skip what is not one:
empty files, hidden names, names starting with ``_``, in-copy ``._COPYING_``
files and directories.  A directory watcher reports all of those, so this
source lists watched directories as they are: every direct child, with its
modification time, its size (null when it cannot be read) and whether it is
a directory.  The output has the layout of a listing table and feeds
:func:`dropwatch.sources.listing.arrivals`.

Each watched directory is one input partition, so a listing of many
directories spreads over the cluster; the directories must be reachable from
the executors (a shared mount).  Names are kept as listed, not URL-encoded.

A watcher that reports each new entry once compares successive listings (see
:mod:`dropwatch.streaming.watch`).

Usage::

    register(spark)
    entries = (spark.read.format("dirlisting")
               .option("paths", json.dumps(["/mnt/drop/a", "/mnt/drop/b"])).load())
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LISTING_DDL = "path string, modificationTime timestamp_ntz, length bigint, is_dir boolean"
# Size reported for a sub-directory entry, as a directory listing does.
DIRECTORY_LENGTH = 4096


class _Directory(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


def _list(partition: _Directory) -> Iterator[tuple]:
    """Direct children of one directory; none when it is missing."""
    directory = partition.path.removeprefix("file:").rstrip("/") or "/"
    try:
        entries = list(os.scandir(directory))
    except FileNotFoundError:
        return
    for entry in entries:
        yield _entry(directory, entry)


def _entry(directory: str, entry: os.DirEntry) -> tuple:
    path = "file:" + os.path.join(directory, entry.name)
    try:
        info = entry.stat(follow_symlinks=False)
    except OSError:
        return (path, None, None, False)
    is_dir = entry.is_dir(follow_symlinks=False)
    modified = dt.datetime.fromtimestamp(info.st_mtime_ns / 1e9, dt.timezone.utc).replace(tzinfo=None)
    length = DIRECTORY_LENGTH if is_dir else info.st_size
    return (path, modified, length, is_dir)


class _ListingReader(DataSourceReader):
    def __init__(self, paths: list[str]):
        self.paths = paths

    def partitions(self) -> list[InputPartition]:
        return [_Directory(p) for p in self.paths]

    def read(self, partition: _Directory) -> Iterator[tuple]:
        yield from _list(partition)


class DirectoryListing(DataSource):
    """``format("dirlisting")``: direct children of the directories in option ``paths``."""

    @classmethod
    def name(cls) -> str:
        return "dirlisting"

    def schema(self) -> str:
        return LISTING_DDL

    def _paths(self) -> list[str]:
        raw = self.options.get("paths", "").strip()
        if raw.startswith("["):
            paths = [str(p) for p in json.loads(raw)]
        else:
            paths = [p.strip() for p in raw.split(",") if p.strip()]
        if not paths:
            raise ValueError("dirlisting needs option 'paths': a JSON list or comma-separated directories")
        return paths

    def reader(self, schema) -> DataSourceReader:
        return _ListingReader(self._paths())


def register(spark: SparkSession) -> None:
    """Make ``format("dirlisting")`` available in this session."""
    spark.dataSource.register(DirectoryListing)


def read_listing(spark: SparkSession, directories: list[str]) -> DataFrame:
    """The direct children of ``directories`` as they are now; listed anew each time it is read."""
    register(spark)
    return spark.read.format("dirlisting").option("paths", json.dumps(directories)).load()
