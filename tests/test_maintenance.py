"""Merges, backfills and repeated positions."""

import datetime as dt
import json

from pyspark.sql import functions as F

from dropwatch.operators import aggregate, validate
from dropwatch.plans import maintenance, records
from dropwatch.schemas import LOG_SCHEMA
from dropwatch.sources.tables import read_record_log

from . import brute, oracle


def test_merge_adds_only_missing_positions(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    log = read_record_log(spark, folder)
    table = str(tmp_path / "clean")
    part = log.where(F.col("partition") == 0)
    maintenance.merge_new_positions(spark, part, table)
    first = spark.read.schema(LOG_SCHEMA).parquet(table).count()
    maintenance.merge_new_positions(spark, log, table)
    maintenance.merge_new_positions(spark, log, table)
    merged = spark.read.schema(LOG_SCHEMA).parquet(table)
    rows = brute.load(folder, "record_log")
    assert first == len({k for k in brute.positions(rows) if k[1] == 0})
    assert merged.count() == len(brute.positions(rows))
    assert merged.select("topic", "partition", "offset").distinct().count() == merged.count()


def test_backfill_replaces_only_the_range(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    log = read_record_log(spark, folder)
    table = str(tmp_path / "events")
    events = aggregate.file_events(validate.valid_records(log))
    # Start from a table whose rows in the range are wrong (made up for the
    # test: every count doubled), and with the rest as computed.
    damaged = events.withColumn("file_count", F.col("file_count") * 2)
    maintenance.write_events_by_day(damaged, table)
    start, end = "2026-02-05 06:00:00", "2026-02-05 18:00:00"
    maintenance.backfill_events(spark, log, table, start, end)
    maintenance.backfill_events(spark, log, table, start, end)
    got = {(r["name"], r["window_start"]): r["file_count"] for r in maintenance.read_events_table(spark, table).collect()}
    truth = {(r["name"], r["window_start"]): r["file_count"] for r in events.collect()}
    lo, hi = dt.datetime(2026, 2, 5, 6), dt.datetime(2026, 2, 5, 18)
    assert set(got) == set(truth)
    for k, n in truth.items():
        assert got[k] == (n if lo <= k[1] < hi else 2 * n)


def test_backfill_removes_events_of_a_day_without_records(spark, data_root, tmp_path):
    log, table = read_record_log(spark, f"{data_root}/sf0.001"), str(tmp_path / "events")
    maintenance.write_events_by_day(aggregate.file_events(validate.valid_records(log)), table)
    before = maintenance.read_events_table(spark, table).count()
    in_day = "window_start >= '2026-02-05' AND window_start < '2026-02-06'"
    stale = maintenance.read_events_table(spark, table).where(in_day).count()
    rest = log.where("NOT (timestamp >= '2026-02-05' AND timestamp < '2026-02-06')")
    for _ in range(2):
        maintenance.backfill_events(spark, rest, table, "2026-02-05 00:00:00", "2026-02-06 00:00:00")
        assert stale > 0 and maintenance.read_events_table(spark, table).count() == before - stale


def test_backfill_job_equals_batch_events_of_the_day(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r["name"], r["window_start"]): json.loads(r["payload"]) for r in maintenance.backfill_event_log(spark, folder).collect()}
    want = {
        (r["name"], r["window_start"]): json.loads(r["payload"])
        for r in records.file_events(spark, folder).collect()
        if dt.datetime(2026, 2, 5) <= r["window_start"] < dt.datetime(2026, 2, 6)
    }
    assert got == want


def test_repeated_positions_match_sql(spark, data_root):
    for scale in ("odd", "sf0.01"):
        folder = f"{data_root}/{scale}"
        assert oracle.rows_of_df(maintenance.redelivered_log_rows(spark, folder)) == oracle.rows_of_sql(
            folder, maintenance.REPEATED_POSITIONS_SQL
        )
