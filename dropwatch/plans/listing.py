"""Jobs over directory listings: what a watcher reports, and what it publishes.

``since`` is the time the watcher started; entries modified before it
existed already and are not arrivals.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import with_decoded_file
from ..operators.validate import valid_records
from ..schemas import LOG_SCHEMA
from ..sources import listing
from ..sources.logs import read_log, to_log_rows, write_log
from ..sources.tables import read_dir_entries, read_record_log
from ..workspace import new_work_folder

LOGGER = logging.getLogger(__name__)

WATCH_START = "2026-02-02 00:00:00"
# Log partitions the input log is spread over, by directory key.
LOG_PARTITIONS = 8


def file_arrivals(spark: SparkSession, folder: str, since: str = WATCH_START) -> DataFrame:
    """Every entry created in a watched directory since the watcher started."""
    return listing.arrivals(read_dir_entries(spark, folder), since)


def skipped_entries(spark: SparkSession, folder: str, since: str = WATCH_START) -> DataFrame:
    """Reported arrivals that common file sources skip, with the reason."""
    arrived = file_arrivals(spark, folder, since)
    category = listing.skip_category(F.col("name"), F.col("length"), F.col("is_dir"))
    return (
        arrived.withColumn("category", category)
        .where(F.col("category").isNotNull())
        .select("path", "directory", "name", "category")
    )


def listing_change_report(spark: SparkSession, folder: str, since: str = WATCH_START) -> DataFrame:
    """Per watched directory: new and old entries, new bytes, unreadable entries."""
    return listing.change_report(read_dir_entries(spark, folder), since)


def publish_arrivals(arrived: DataFrame, path: str) -> dict[str, int]:
    """Write arrivals as file records to a new input log; returns ``paths_found`` and ``records_sent``.

    Both are counted while the log is written, without a second pass.
    """
    found, sent = Observation(), Observation()
    rows = listing.arrival_records(arrived.observe(found, F.count(F.lit(1)).alias("paths_found")), LOG_PARTITIONS)
    write_log(to_log_rows(rows, "key_text", "json").observe(sent, F.count(F.lit(1)).alias("records_sent")), path)
    return found.get | sent.get


def _published(spark: SparkSession, path: str) -> DataFrame:
    """``key, filename, size, value`` of the records in a log folder."""
    return with_decoded_file(read_log(spark, path), "value", "_d").select(
        F.col("key").cast("string").alias("key"),
        F.col("_d.record.filename").alias("filename"),
        F.col("_d.record.size").alias("size"),
        F.col("value").cast("string").alias("value"),
    )


def ingest_file_arrivals(spark: SparkSession, folder: str, since: str = WATCH_START) -> DataFrame:
    """Publish arrivals as file records to an input log and read what was published; the counts are logged."""
    path = new_work_folder(spark, "ingest_file_arrivals")
    counts = publish_arrivals(file_arrivals(spark, folder, since), path)
    LOGGER.info("paths found: %(paths_found)d, records sent: %(records_sent)d", counts)
    return _published(spark, path)


def publish_missed(arrived: DataFrame, log: DataFrame, target: str) -> int:
    """Append to the log folder ``target`` a record for each arrival that ``log`` does not report; returns how many."""
    missed = listing.missed_arrivals(arrived, valid_records(log))
    return listing.append_arrivals(missed, target, LOG_PARTITIONS, log)


def catch_up_missed_arrivals(spark: SparkSession, folder: str, since: str = WATCH_START) -> DataFrame:
    """Publish the arrivals that the input log never reported, and return their records.

    The new records continue the log in a folder of their own; the stored log
    stays as it is.  Running :func:`publish_missed` over both publishes nothing.
    """
    path = new_work_folder(spark, "catch_up_missed_arrivals")
    write_log(spark.createDataFrame([], LOG_SCHEMA), path)
    count = publish_missed(file_arrivals(spark, folder, since), read_record_log(spark, folder), path)
    LOGGER.info("missed arrivals published: %d", count)
    return _published(spark, path)


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the listing jobs with the default watch start, used to check them.
_CHILDREN_CTE = """
WITH e AS (
  SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent,
         regexp_extract(path, '[^/]*$') AS name
  FROM dir_entries),
w AS (SELECT DISTINCT parent FROM e WHERE parent NOT IN (SELECT path FROM dir_entries)),
c AS (
  SELECT e.*, CASE WHEN starts_with(parent, 'file:') THEN substr(parent, 6) ELSE parent END AS directory
  FROM e WHERE parent IN (SELECT parent FROM w))
"""

FILE_ARRIVALS_SQL = (
    _CHILDREN_CTE
    + """
SELECT path, directory, name, length, is_dir, modificationTime
FROM c WHERE modificationTime >= TIMESTAMP '2026-02-02 00:00:00'
"""
)

SKIPPED_ENTRIES_SQL = (
    _CHILDREN_CTE
    + """
SELECT path, directory, name, category FROM (
  SELECT path, directory, name,
    CASE WHEN is_dir THEN 'directory'
         WHEN starts_with(name, '.') THEN 'hidden'
         WHEN starts_with(name, '_') THEN 'underscore'
         WHEN ends_with(name, '._COPYING_') THEN 'copying'
         WHEN length = 0 THEN 'empty' END AS category
  FROM c WHERE modificationTime >= TIMESTAMP '2026-02-02 00:00:00')
WHERE category IS NOT NULL
"""
)

LISTING_CHANGE_SQL = (
    _CHILDREN_CTE
    + """
SELECT directory,
  count(*) FILTER (WHERE modificationTime >= TIMESTAMP '2026-02-02 00:00:00') AS new_entries,
  count(*) FILTER (WHERE modificationTime < TIMESTAMP '2026-02-02 00:00:00') AS old_entries,
  coalesce(sum(length) FILTER (WHERE modificationTime >= TIMESTAMP '2026-02-02 00:00:00' AND NOT is_dir), 0)
    AS new_bytes,
  count(*) FILTER (WHERE length IS NULL) AS unreadable
FROM c GROUP BY directory
"""
)
