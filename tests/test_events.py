"""Jobs over the output log against plain-Python versions."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from dropwatch.operators.events import compare_events, merge_latest
from dropwatch.plans import events, records
from dropwatch.schemas import EVENT_TYPE

from . import brute


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, brute.load(folder, "event_log")


def _expected_decoded(rows):
    out = {}
    for (t, p, o), r in brute.positions(rows).items():
        d = brute.decode_event(r["value"])
        if d is brute.BAD or d is brute.NO_RECORD:
            continue
        out[(p, o)] = (r, d[0], d[1])
    return out


def test_decode_and_encode_events(spark, case):
    folder, rows = case
    expected = _expected_decoded(rows)
    got = {(r["partition"], r["offset"]): r for r in events.decode_events(spark, folder).collect()}
    assert set(got) == set(expected)
    for pos, (r, ev, _) in expected.items():
        g = got[pos]
        assert (g["name"], g["event_type"], g["list_size"]) == (ev["name"], ev["eventType"], ev["size"])
        assert [None if f is None else f.asDict() for f in g["files"]] == ev["file"]
    encoded = {(r["partition"], r["offset"]): r["json"] for r in events.encode_events(spark, folder).collect()}
    for pos, (r, ev, _) in expected.items():
        parsed = json.loads(encoded[pos])
        assert parsed == {"name": ev["name"], "eventType": ev["eventType"], "filelist": {"size": ev["size"], "file": ev["file"]}}


def test_list_integrity(spark, case):
    folder, rows = case
    expected = {}
    for pos, (r, ev, present) in _expected_decoded(rows).items():
        if not present:
            expected[pos] = "missing_list"
        elif ev["size"] is None:
            expected[pos] = "null_size"
        elif ev["size"] != len(ev["file"]):
            expected[pos] = "size_mismatch"
    got = {(r["partition"], r["offset"]): r["problem"] for r in events.event_list_integrity(spark, folder).collect()}
    assert got == expected


def test_duplicates_and_oversized(spark, case):
    folder, rows = case
    sets = defaultdict(set)
    for (t, p, o), r in brute.positions(rows).items():
        if r["value"] is not None:
            sets[(r["key"], r["value"])].add((p, o))
    expected = {min(v): len(v) for v in sets.values() if len(v) >= 2}
    got = {(r["first_partition"], r["first_offset"]): r["copies"] for r in events.duplicate_published_events(spark, folder).collect()}
    assert got == expected
    big = {(p, o): len(r["value"]) for (t, p, o), r in brute.positions(rows).items() if r["value"] is not None and len(r["value"]) > 100_000}
    got_big = {(r["partition"], r["offset"]): r["bytes"] for r in events.oversized_events(spark, folder).collect()}
    assert got_big == big


def test_merge_latest_wins(spark, case):
    folder, rows = case
    best = {}
    for pos, (r, ev, _) in _expected_decoded(rows).items():
        if ev["name"] is None:
            continue
        k = (ev["name"], r["timestamp"])
        if k not in best or pos > best[k][0]:
            best[k] = (pos, ev)
    got = {(r["name"], r["window_end"]): r for r in events.merge_published_events(spark, folder).collect()}
    assert set(got) == set(best)
    for k, (pos, ev) in best.items():
        assert got[k]["file_count"] == len(ev["file"])
        assert json.loads(got[k]["payload"])["filelist"]["file"] == ev["file"]


def test_event_log_roundtrip(spark, case):
    folder, rows = case
    expected = _expected_decoded(rows)
    back = events.event_log_roundtrip(spark, folder).collect()
    assert len(back) == len(expected)
    for r in back:
        src, ev, _ = expected[(r["partition"], r["offset"])]
        assert r["timestamp"] == src["timestamp"] and r["topic"] == src["topic"]
        assert r["key"] == src["key"]
        assert json.loads(bytes(r["value"]))["filelist"]["file"] == ev["file"]


def test_merge_replaces_stored_events_and_repeats_without_change(spark, data_root, tmp_path):
    folder, table = f"{data_root}/sf0.001", str(tmp_path / "events")
    fresh = {(r["name"], r["window_end"]): r for r in events.merge_published_events(spark, folder).collect()}
    name, end = min(fresh)
    # Made-up stored rows: an outdated event, and one of a day that the log does not have.
    stored = [(name, end, "none", 0, 0, "old", -1, 0), ("/kept", dt.datetime(2025, 1, 1), "none", 0, 0, "kept", 0, 0)]
    columns = "name string, window_end timestamp_ntz, event_type string, list_size int, file_count int, payload string, partition int, offset bigint"
    merge_latest(spark.createDataFrame(stored, columns), table)
    for _ in range(2):
        got = events.merge_published_events(spark, folder, table).collect()
        assert len(got) == len(fresh) + 1
        assert all(r == fresh[r["name"], r["window_end"]] for r in got if r["name"] != "/kept")


def _lists(rows):
    """Files of each event by name and window end, as texts."""
    return {(r["name"], r["window_end"]): [json.dumps(f, sort_keys=True) for f in json.loads(r["payload"])["filelist"]["file"]] for r in rows}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_published_events_are_compared_with_the_input_log(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want_rows, got_rows = records.closed_file_events(spark, folder).collect(), events.merge_published_events(spark, folder).collect()
    want, got = _lists(want_rows), _lists(got_rows)
    payloads = [{(r["name"], r["window_end"]): json.loads(r["payload"]) for r in rows} for rows in (want_rows, got_rows)]
    expected = {}
    for key in {*want, *got}:
        a, b = Counter(want.get(key, [])), Counter(got.get(key, []))
        status = "missing" if key not in got else "extra" if key not in want else "same" if payloads[0][key] == payloads[1][key] else "different"
        expected[key] = (status, a.total(), b.total(), (a - b).total(), (b - a).total())
    found = events.verify_event_log(spark, folder).collect()
    assert {(r["name"], r["window_end"]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    assert {"missing", "extra"} <= {r["status"] for r in found}


def test_comparison_counts_repeats_and_order(spark):
    """Made-up events: a repeated file published once, a list in another order, and a wrong size."""
    file = lambda name: (None, name, None, None, 1)
    event = lambda name, files, size=None: (name, dt.datetime(2026, 2, 2), (name, "none", (len(files) if size is None else size, [file(f) for f in files])))
    schema = StructType([StructField("name", StringType()), StructField("window_end", TimestampNTZType()), StructField("event", EVENT_TYPE)])
    expected = spark.createDataFrame([event("a", "xxy"), event("b", "xy"), event("c", "x"), event("d", "x")], schema)
    published = spark.createDataFrame([event("a", "xyz"), event("b", "yx"), event("c", "x", 7), event("d", "x"), event("e", "")], schema)
    assert {r["name"]: tuple(r)[2:] for r in compare_events(expected, published).collect()} == {
        "a": ("different", 3, 3, 1, 1),
        "b": ("different", 2, 2, 0, 0),
        "c": ("different", 1, 1, 0, 0),
        "d": ("same", 1, 1, 0, 0),
        "e": ("extra", 0, 0, 0, 0),
    }


def test_log_of_just_the_expected_events_verifies(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    log = records.closed_file_events(spark, folder).select(
        F.col("name").cast("binary").alias("key"), F.col("payload").cast("binary").alias("value"), F.lit("file_events").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.col("window_end").alias("timestamp"),
    )
    log.write.parquet(str(tmp_path / "event_log.parquet"))
    os.symlink(f"{folder}/record_log.parquet", tmp_path / "record_log.parquet")
    found = events.verify_event_log(spark, str(tmp_path))
    assert found.count() == log.count() > 0 and found.where("status != 'same' OR lost_files != 0").isEmpty()
