"""Directory listings as a source of file arrivals.

A directory watcher reports every entry created in a watched directory after
it started: files of any size, hidden names, names starting with ``_``,
half-copied files and sub-directories alike, but nothing inside a
sub-directory and nothing that was there before.  Spark's file sources skip
several of these (empty files, hidden and underscore names, ``._COPYING_``
files, directories), so arrivals are computed here from a listing table
``(path, modificationTime, length, is_dir)``, such as the output of a
distributed listing job or of :func:`list_directories`.

Watched directories are the parents of listed entries that are not
themselves listed: a listed sub-directory's children are one level down and
are not reported.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codec import encode_file
from ..functions.text import iso_local_datetime, last_component, parent_path, strip_file_scheme
from ..functions.timing import MICROS_PER_MINUTE, epoch_micros
from ..workspace import staged
from .logs import to_log_rows, write_log

ARRIVAL_TOPIC = "file_arrivals"
# Records that one task numbers, about, when arrivals are appended to a log.
PART_RECORDS = 100_000

# Categories of arrivals that common file sources skip, in the order in which
# they are assigned.
SKIP_CATEGORIES = ("directory", "hidden", "underscore", "copying", "empty")


def with_path_parts(entries: DataFrame) -> DataFrame:
    """Add ``parent`` (text before the last '/') and ``name`` (text after it)."""
    return entries.withColumn("parent", parent_path(F.col("path"))).withColumn(
        "name", last_component(F.col("path"))
    )


def watched_directories(entries: DataFrame) -> DataFrame:
    """``parent``: parents of listed entries that are not listed themselves."""
    parents = with_path_parts(entries).select("parent").distinct()
    listed = entries.select(F.col("path").alias("parent"))
    return parents.join(listed, "parent", "left_anti")


def direct_children(entries: DataFrame) -> DataFrame:
    """Entries whose parent is a watched directory, with ``parent`` and ``name``."""
    return with_path_parts(entries).join(watched_directories(entries), "parent", "left_semi")


def arrivals(entries: DataFrame, since: str) -> DataFrame:
    """Entries a watcher started at ``since`` reports: created since, in a watched directory.

    Columns: ``path, directory, name, length, is_dir, modificationTime``;
    ``directory`` is the parent without the ``file:`` scheme and ``name`` is
    the last path component as listed.
    """
    return (
        direct_children(entries)
        .where(F.col("modificationTime") >= F.lit(since).cast("timestamp_ntz"))
        .select(
            "path",
            strip_file_scheme(F.col("parent")).alias("directory"),
            "name",
            "length",
            "is_dir",
            "modificationTime",
        )
    )


def skip_category(name: Column, length: Column, is_dir: Column) -> Column:
    """The first category of an entry that file sources skip, or null."""
    return (
        F.when(is_dir, F.lit("directory"))
        .when(name.startswith("."), F.lit("hidden"))
        .when(name.startswith("_"), F.lit("underscore"))
        .when(name.endswith("._COPYING_"), F.lit("copying"))
        .when(length == 0, F.lit("empty"))
    )


def change_report(entries: DataFrame, since: str) -> DataFrame:
    """Per watched directory: entries new since ``since``, older ones, new bytes, unreadable."""
    is_new = F.col("modificationTime") >= F.lit(since).cast("timestamp_ntz")
    return direct_children(entries).groupBy(strip_file_scheme(F.col("parent")).alias("directory")).agg(
        F.count_if(is_new).alias("new_entries"),
        F.count_if(~is_new).alias("old_entries"),
        F.coalesce(F.sum(F.when(is_new & ~F.col("is_dir"), F.col("length"))), F.lit(0)).cast("bigint").alias("new_bytes"),
        F.count_if(F.col("length").isNull()).alias("unreadable"),
    )


def list_directories(spark: SparkSession, paths: list[str], recursive: bool = False) -> DataFrame:
    """List files under ``paths`` with Spark's binary file source, content never read.

    Returns ``path, modificationTime, length, is_dir``.  Only the columns that
    do not need the file's bytes are selected, so Spark never opens the
    files.  Note that this source itself skips empty files, hidden and
    underscore names, in-copy files and directories; use a full listing
    table where those must be reported.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(paths)
    return files.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"),
        "length",
        F.lit(False).alias("is_dir"),
    )


def _file_record(detected: Column) -> Column:
    """The JSON file record of an entry that was detected at ``detected``."""
    return encode_file(
        F.struct(
            F.col("directory").alias("directory"),
            F.col("name").alias("filename"),
            iso_local_datetime(detected).alias("lastModifiedTime"),
            iso_local_datetime(detected).alias("creationTime"),
            F.col("length").alias("size"),
        )
    )


def _log_partition(partitions: int) -> Column:
    return F.pmod(F.xxhash64("directory"), F.lit(partitions)).cast("int")


def arrival_records(arrived: DataFrame, partitions: int) -> DataFrame:
    """File records of arrivals in the log envelope, keyed by directory.

    Entries whose size could not be read are left out.  A listing is read
    after the fact, so an entry's detection time is taken to be its
    modification time: both time fields of the record and the log timestamp
    carry it (the time fields as ISO local date-times), which puts each file
    in the window of its arrival.  Records are spread over ``partitions`` log
    partitions by key and numbered in arrival order within each: the offset
    is the minute of arrival times 2**32 plus the rank within that minute,
    so numbering sorts one minute of one partition at a time and offsets
    rise with arrival order, with gaps between minutes.
    """
    detected = F.col("modificationTime")
    minute = F.floor(epoch_micros(detected) / F.lit(MICROS_PER_MINUTE))
    numbered = Window.partitionBy("partition", "_minute").orderBy("modificationTime", "name", "path")
    return (
        arrived.where(F.col("length").isNotNull())
        .withColumn("partition", _log_partition(partitions))
        .withColumn("_minute", minute)
        .withColumn("offset", F.col("_minute") * F.lit(1 << 32) + F.row_number().over(numbered) - 1)
        .select(
            F.col("directory").alias("key_text"),
            _file_record(detected).alias("json"),
            F.lit(ARRIVAL_TOPIC).alias("topic"),
            "partition",
            "offset",
            detected.alias("timestamp"),
        )
    )


def missed_arrivals(arrived: DataFrame, records: DataFrame) -> DataFrame:
    """Arrivals that no valid record (``key_text``, ``file``) reports by directory and name, both compared exactly."""
    reported = records.select(F.col("key_text").alias("directory"), F.col("file.filename").alias("name"))
    return arrived.where(F.col("length").isNotNull()).join(reported, ["directory", "name"], "left_anti")


def append_arrivals(found: DataFrame, target: str, partitions: int, log: DataFrame | None = None, first: int = 0) -> int:
    """Publish entries found now behind the records of ``log``, or from offset ``first`` on; returns how many.

    ``found`` has ``path, directory, name, length``; the records are appended to
    the log folder ``target``, which may be where ``log`` is kept.  They carry the
    time of the call, so their windows are still open and their events go out.
    Each log partition goes on after its largest offset.  Entries are numbered in
    parts of about ``PART_RECORDS`` that each task ranks alone, so a partition is
    never on one task.
    """
    spark = found.sparkSession
    now = F.lit(datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    with staged(spark, found.select("path", "directory", "name", "length").withColumn("partition", _log_partition(partitions)), "arrivals") as rows:
        total = rows.count()
        if not total:
            return 0
        parts = F.lit(max(1, total // PART_RECORDS))
        in_parts = rows.withColumn("part", F.pmod(F.xxhash64("path"), parts))
        earlier = Window.partitionBy("partition").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        last = log.groupBy("partition").agg(F.max("offset").alias("last")) if log else spark.createDataFrame([], "partition int, last bigint")
        starts = (
            in_parts.groupBy("partition", "part")
            .count()
            .join(last, "partition", "left")
            .select("partition", "part", (F.coalesce("last", F.lit(first - 1)) + 1 + F.coalesce(F.sum("count").over(earlier), F.lit(0))).alias("start"))
        )
        ranked = F.row_number().over(Window.partitionBy("partition", "part").orderBy("path"))
        published = in_parts.withColumn("rank", ranked).join(starts, ["partition", "part"]).select(
            F.col("directory").alias("key_text"),
            _file_record(now).alias("json"),
            F.lit(ARRIVAL_TOPIC).alias("topic"),
            "partition",
            (F.col("start") + F.col("rank") - 1).alias("offset"),
            now.alias("timestamp"),
        )
        # Staged first: ``log`` may be read from ``target``.
        with staged(spark, to_log_rows(published, "key_text", "json"), "arrivals") as records:
            write_log(records, target, "append")
    return total
