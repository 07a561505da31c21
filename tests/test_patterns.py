"""Forecast by held-out accuracy; anomalies on a built series with known departures."""

import datetime as dt

from pyspark.sql import functions as F

from dropwatch.operators import patterns, validate
from dropwatch.sources.tables import read_record_log

EPOCH = dt.datetime(1970, 1, 1)


def test_forecast_beats_naive_baselines_on_held_out_day(spark, data_root):
    """The forecast is an expected count, so it is scored by squared error per
    hour and by absolute error of each directory's daily total."""
    valid = validate.valid_records(read_record_log(spark, f"{data_root}/sf0.01"))
    counts = patterns.hourly_counts(valid).cache()
    last_day = counts.agg(F.max("day")).first()[0]
    actual = {
        (r["key_text"], r["hour"]): r["files"] for r in counts.where(F.col("day") == last_day).collect()
    }
    forecast = patterns.forecast_next_day(counts, target_day=last_day).collect()
    keys = {r["key_text"] for r in forecast}
    assert len(forecast) == 24 * len(keys)
    predicted = {(r["key_text"], r["hour_start"].hour): r["forecast_files"] for r in forecast}
    yesterday = {
        (r["key_text"], r["hour"]): r["files"] for r in counts.where(F.col("day") == last_day - 1).collect()
    }
    cells = [(k, h) for k in keys for h in range(24)]

    def mse(pred):
        return sum((pred.get(c, 0) - actual.get(c, 0)) ** 2 for c in cells) / len(cells)

    def daily_error(pred):
        return sum(
            abs(sum(pred.get((k, h), 0) for h in range(24)) - sum(actual.get((k, h), 0) for h in range(24)))
            for k in keys
        ) / len(keys)

    assert mse(predicted) < mse({})
    assert mse(predicted) < mse(yesterday)
    assert daily_error(predicted) < daily_error({})
    assert daily_error(predicted) < daily_error(yesterday)
    counts.unpersist()


def test_anomalies_flag_flood_gap_and_size(spark):
    # A made-up directory receiving 10 files of about 1 kB at 09:00 every day
    # for 14 days, except day 5 (no drop), day 9 (a flood of 80 files) and
    # day 11 (files of about 1 GB).
    rows = []
    for day in range(14):
        n = {5: 0, 9: 80}.get(day, 10)
        size = 1_000_000_000 if day == 11 else 1000
        for i in range(n):
            ts = EPOCH + dt.timedelta(days=20000 + day, hours=9, seconds=i)
            rows.append(("/in/x", ts, {"size": size + i}))
    valid = spark.createDataFrame(rows, "key_text string, timestamp timestamp_ntz, file struct<size:bigint>")
    flagged = {
        ((r["hour_start"] - EPOCH).days - 20000, r["hour_start"].hour): r["kind"]
        for r in patterns.anomalous_hours(patterns.hourly_counts(valid)).collect()
    }
    assert flagged == {(5, 9): "missing", (9, 9): "flood", (11, 9): "unusual_size"}


def test_empty_pattern_and_empty_name_count(spark):
    from dropwatch.operators.classify import classify_keys

    keys = spark.createDataFrame([("/a/b",), ("",)], "key_text string")
    rules = spark.createDataFrame([(2, "", "ANY"), (1, "/b", "B"), (0, None, "X")], "priority int, pattern string, code string")
    got = {r.key_text: r.code for r in classify_keys(keys, rules).collect()}
    assert got == {"/a/b": "B", "": "ANY"}
