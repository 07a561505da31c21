"""Table maintenance: de-duplicated log merges and idempotent event backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregate, validate
from ..schemas import LOG_SCHEMA
from ..sources.logs import LOG_COLUMNS
from ..sources.tables import read_record_log
from ..workspace import new_work_folder, stage_table

POSITION = ["topic", "partition", "offset"]

# Day recomputed by the backfill job: [start, end) on window_start.
BACKFILL_START = "2026-02-05 00:00:00"
BACKFILL_END = "2026-02-06 00:00:00"

EVENTS_DDL = (
    "name string, window_start timestamp_ntz, window_end timestamp_ntz, event_type string, "
    "file_count int, payload string"
)


def merge_new_positions(spark: SparkSession, log: DataFrame, table: str) -> None:
    """Append to the clean log ``table`` the positions of ``log`` it does not hold.

    Copies within ``log`` collapse to one row; positions already in the
    table are left as they are, so merging the same log twice adds nothing.
    The table is created empty when missing.
    """
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(table)
    held = spark.read.schema(LOG_SCHEMA).parquet(table).select(*POSITION)
    fresh = validate.distinct_positions(log).join(held, POSITION, "left_anti")
    staged = stage_table(spark, fresh.select(*LOG_COLUMNS), "log_merge")
    staged.write.mode("append").parquet(table)


def dedupe_record_log(spark: SparkSession, folder: str) -> DataFrame:
    """The input log merged into a new clean log table: one row per position."""
    table = new_work_folder(spark, "clean_record_log")
    log = read_record_log(spark, folder)
    merge_new_positions(spark, log, table)
    return spark.read.schema(LOG_SCHEMA).parquet(table)


def _day(ts: F.Column) -> F.Column:
    return F.to_date(ts)


def write_events_by_day(events: DataFrame, table: str) -> None:
    """Write events into ``table`` partitioned by day, replacing only the days present."""
    (
        events.withColumn("day", _day(F.col("window_start")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )


def read_events_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{EVENTS_DDL}, day date").parquet(table)


def backfill_events(
    spark: SparkSession, log: DataFrame, table: str, start: str, end: str
) -> None:
    """Recompute the events with ``start <= window_start < end`` and replace them in ``table``.

    Events are computed as the batch job computes them (all valid records,
    one-minute windows, every window closed).  Only the days that overlap the
    range are rewritten; rows of those days outside the range are kept, and
    other days are not touched.  Running it again leaves the table as it is.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    in_range = (F.col("window_start") >= lo) & (F.col("window_start") < hi)
    # A window starting in the range holds records from its start to one
    # window later; reading only those lets the scan skip the other days.
    records = validate.valid_records(
        log.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi + F.expr("INTERVAL 1 MINUTE"))),
    )
    fresh = aggregate.file_events(records).where(in_range)
    first_day = dt.date.fromisoformat(start[:10])
    kept = read_events_table(spark, table).where(
        (F.col("day") >= F.lit(first_day)) & (F.col("day") <= _day(hi)) & ~in_range
    )
    rows = stage_table(spark, fresh.unionByName(kept.drop("day")), "backfill")
    write_events_by_day(rows, table)
    # Overwriting by day leaves days without any row as they were; those get an empty file.
    last_day = (dt.datetime.fromisoformat(end) - dt.timedelta(microseconds=1)).date()
    filled = {r["day"] for r in rows.select(_day(F.col("window_start")).alias("day")).distinct().collect()}
    for day in (first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)):
        if day not in filled:
            rows.limit(0).write.mode("overwrite").parquet(f"{table}/day={day}")


def backfill_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily events table, backfill one day, return that day's rows."""
    table = new_work_folder(spark, "events_by_day")
    log = read_record_log(spark, folder)
    write_events_by_day(aggregate.file_events(validate.valid_records(log)), table)
    backfill_events(spark, log, table, BACKFILL_START, BACKFILL_END)
    lo = F.lit(BACKFILL_START).cast("timestamp_ntz")
    hi = F.lit(BACKFILL_END).cast("timestamp_ntz")
    return (
        read_events_table(spark, table)
        .where((F.col("window_start") >= lo) & (F.col("window_start") < hi))
        .drop("day")
    )


def repeated_positions(log: DataFrame) -> DataFrame:
    """Log positions that occur in more than one row, with their number of copies."""
    return (
        log.groupBy(*POSITION)
        .agg(F.count(F.lit(1)).cast("int").alias("copies"), F.first("key").alias("_key"))
        .where(F.col("copies") >= 2)
        .select(*POSITION, F.col("_key").cast("string").alias("key_text"), "copies")
    )


def redelivered_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the input log export read more than once, before de-duplication."""
    return repeated_positions(read_record_log(spark, folder))


# Reference SQL (DuckDB dialect) for the repeated-positions report.
REPEATED_POSITIONS_SQL = """
SELECT topic, "partition", "offset", decode(first(key)) AS key_text, CAST(count(*) AS INTEGER) AS copies
FROM record_log GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""
