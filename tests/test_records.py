"""Jobs over the input log against plain-Python versions on the test tables."""

import json
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from dropwatch.functions.codec import encode_event
from dropwatch.operators.aggregate import file_events, with_event
from dropwatch.operators.validate import distinct_positions, valid_records
from dropwatch.operators.windows import as_of, closed_condition, with_late_flag
from dropwatch.plans import records
from dropwatch.schemas import LOG_SCHEMA
from dropwatch.sources.tables import read_record_log

from . import brute

SCALES = ["odd", "sf0.001", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    rows = brute.load(folder, "record_log")
    return folder, rows


def _pos(r):
    return (r["partition"], r["offset"])


def test_decode_split_covers_every_position(spark, case):
    folder, rows = case
    decoded = {_pos(r): r for r in records.decode_files(spark, folder).collect()}
    rejects = {_pos(r): r for r in records.decode_rejects(spark, folder).collect()}
    expected_ok, expected_bad = {}, {}
    for (t, p, o), r in brute.positions(rows).items():
        d = brute.decode_file(r["value"])
        if d is brute.BAD:
            expected_bad[(p, o)] = r
        elif isinstance(d, dict):
            expected_ok[(p, o)] = d
    assert set(decoded) == set(expected_ok)
    assert set(rejects) == set(expected_bad)
    for pos, rec in expected_ok.items():
        got = decoded[pos]
        assert got["directory"] == rec["directory"]
        assert got["filename"] == rec["filename"]
        assert got["last_modified_time"] == rec["lastModifiedTime"]
        assert got["creation_time"] == rec["creationTime"]
        assert got["size"] == rec["size"]
    for pos, r in expected_bad.items():
        assert bytes(rejects[pos]["raw"]) == r["value"]


def test_validation_reasons(spark, case):
    folder, rows = case
    got = {_pos(r): r for r in records.validate_record_log(spark, folder).collect()}
    positions = brute.positions(rows)
    assert len(got) == len(positions)
    for (t, p, o), r in positions.items():
        d = brute.decode_file(r["value"])
        if r["key"] is None:
            reason = "null_key"
        elif d is brute.NO_RECORD:
            reason = "null_value"
        elif d is brute.BAD:
            reason = "bad_value"
        else:
            reason = None
        assert got[(p, o)]["reason"] == reason
        assert got[(p, o)]["valid"] == (reason is None)


def test_file_events_match_groups(spark, case):
    folder, rows = case
    valid = brute.valid_records(rows)
    expected = brute.groups(valid)
    got = records.file_events(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        items = expected[(r["name"], r["window_start"])]
        assert r["file_count"] == len(items)
        assert r["event_type"] == brute.classify(r["name"])
        payload = json.loads(r["payload"])
        assert payload == {
            "name": r["name"],
            "eventType": r["event_type"],
            "filelist": {"size": len(items), "file": [rec for _, _, rec in items]},
        }
        assert list(payload) == ["name", "eventType", "filelist"]


def test_late_records(spark, case):
    folder, rows = case
    valid = brute.valid_records(rows)
    expected = brute.late_positions(valid)
    got = {_pos(r): r for r in records.late_records(spark, folder).collect()}
    assert set(got) == {(p, o) for (_, p, o) in expected}
    for (t, p, o), st in expected.items():
        assert got[(p, o)]["stream_time"] == st
        assert got[(p, o)]["lateness_ms"] >= 0


def _closed_split(rows):
    valid = brute.valid_records(rows)
    late = brute.late_positions(valid)
    kept = {pos: v for pos, v in valid.items() if pos not in late}
    as_of = max(r["timestamp"] for r, _ in valid.values())
    g = brute.groups(kept)
    closed = {k: v for k, v in g.items() if k[1] + 2 * brute.MINUTE <= as_of}
    opened = {k: v for k, v in g.items() if k[1] + 2 * brute.MINUTE > as_of}
    return valid, late, closed, opened


def test_closed_and_open_windows(spark, case):
    folder, rows = case
    _, _, closed, opened = _closed_split(rows)
    got_closed = {(r["name"], r["window_start"]): r["file_count"] for r in records.closed_windows(spark, folder).collect()}
    got_open = {(r["name"], r["window_start"]): r["file_count"] for r in records.open_windows(spark, folder).collect()}
    assert got_closed == {k: len(v) for k, v in closed.items()}
    assert got_open == {k: len(v) for k, v in opened.items()}


def test_closed_events_and_audit(spark, case):
    folder, rows = case
    valid, late, closed, opened = _closed_split(rows)
    got = {(r["name"], r["window_start"]): r for r in records.closed_file_events(spark, folder).collect()}
    assert set(got) == set(closed)
    for k, items in closed.items():
        assert json.loads(got[k]["payload"])["filelist"]["file"] == [rec for _, _, rec in items]
    audit = records.audit_counts(spark, folder).collect()[0].asDict()
    positions = brute.positions(rows)
    assert audit["received"] == len(positions)
    assert audit["late"] == len(late)
    assert audit["emitted"] == sum(len(v) for v in closed.values())
    assert audit["open"] == sum(len(v) for v in opened.values())
    assert sum(audit.values()) - audit["received"] == audit["received"]


def test_group_by_key_and_counts(spark, case):
    folder, rows = case
    valid = brute.valid_records(rows)
    per_key = Counter(brute.key_text(r["key"]) for r, _ in valid.values())
    got = {r["key_text"]: r["records"] for r in records.group_by_key(spark, folder).collect()}
    assert got == dict(per_key)
    counts = {(r["name"], r["window_start"]): r for r in records.file_counts(spark, folder).collect()}
    for k, items in brute.groups(valid).items():
        sizes = [rec["size"] for _, _, rec in items]
        c = counts[k]
        assert c["file_count"] == len(items)
        assert c["zero_size"] == sizes.count(0)
        assert c["null_size"] == sizes.count(None)
        nn = [s for s in sizes if s is not None]
        assert c["total_size"] == (sum(nn) if nn else None)


def test_rule_table_classification(spark, case):
    folder, rows = case
    rules = brute.load(folder, "path_rules")
    keys = {brute.key_text(r["key"]) for r in rows if r["key"] is not None}
    got = {r["key_text"]: (r["code"], r["rule_priority"]) for r in records.classify_by_rule_table(spark, folder).collect()}
    assert set(got) == keys
    for k in keys:
        matches = sorted((r["priority"], r["code"]) for r in rules if r["pattern"] is not None and r["pattern"] in k)
        expected = (matches[0][1], matches[0][0]) if matches else ("none", None)
        assert got[k] == expected
    builtin = {r["key_text"]: r["event_type"] for r in records.classify_paths(spark, folder).collect()}
    assert builtin == {k: brute.classify(k) for k in keys}


def test_reordering_and_repartitioning_the_log_changes_nothing(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    shuffled = str(tmp_path)
    (
        spark.read.parquet(f"{folder}/record_log.parquet")
        .orderBy(F.rand(7))
        .repartition(7)
        .write.parquet(f"{shuffled}/record_log.parquet")
    )
    original = sorted((r["name"], r["window_start"], r["payload"]) for r in records.file_events(spark, folder).collect())
    again = sorted((r["name"], r["window_start"], r["payload"]) for r in records.file_events(spark, shuffled).collect())
    assert original == again
    late = sorted((r["partition"], r["offset"]) for r in records.late_records(spark, folder).collect())
    assert late == sorted((r["partition"], r["offset"]) for r in records.late_records(spark, shuffled).collect())


def test_validation_without_quarantine_stops_on_a_bad_value(spark, data_root, tmp_path):
    from dropwatch.operators import validate
    from dropwatch.sources.tables import read_record_log

    checked = validate.validated_records(read_record_log(spark, f"{data_root}/odd"))
    with pytest.raises(Exception, match="undecodable value"):
        validate.write_split(checked, str(tmp_path / "clean"), None)
    clean_only = checked.where(F.col("reason").isNull() | (F.col("reason") != "bad_value"))
    validate.write_split(clean_only, str(tmp_path / "clean2"), None)
    assert spark.read.parquet(str(tmp_path / "clean2")).count() == clean_only.where(F.col("valid")).count()


def test_corrections_hold_all_files_of_windows_with_late_records(spark, case):
    folder, rows = case
    late = {_pos(r) for r in records.late_records(spark, folder).collect()}
    events = {(r["name"], r["window_start"]): r for r in records.file_events(spark, folder).collect()}
    got = records.late_record_recovery(spark, folder).collect()
    assert sum(r["late_count"] for r in got) == len(late)
    for r in got:
        event = events[r["name"], r["window_start"]]
        assert (r["payload"], r["event_type"], r["file_count"]) == (event["payload"], event["event_type"], event["file_count"])
        assert r["published_count"] + r["late_count"] == r["file_count"]
        assert len(r["late_files"]) == r["late_count"] > 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_window_settings_agree_with_the_events_they_give(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r["window_minutes"]: r for r in records.compare_window_settings(spark, folder).collect()}
    valid = valid_records(read_record_log(spark, folder)).cache()
    for minutes, r in got.items():
        width = f"{minutes} minutes"
        flagged = with_late_flag(valid, width, width)
        listed = flagged.where("NOT late").where(closed_condition(as_of(valid), width))
        counts = [x["file_count"] for x in file_events(listed.select(valid.columns), width).collect()]
        assert (r["events"], r["files"], r["largest"]) == (len(counts), sum(counts), max(counts, default=0))
        assert r["late"] == flagged.where("late").count()
        assert r["files"] + r["late"] + r["open"] == valid.count()
        waited = [(x["window_end"] - x["timestamp"]).total_seconds() + 60 * minutes for x in listed.select("window_end", "timestamp").collect()]
        assert r["mean_wait_s"] == pytest.approx(sum(waited) / len(waited)) if waited else r["mean_wait_s"] is None
    assert sorted(got) == [1, 2, 5, 15, 60]


def test_audit_counts_are_readable_as_metrics(spark, data_root):
    metrics = Observation()
    row = records.audit_counts(spark, f"{data_root}/odd", metrics).first()
    assert metrics.get == row.asDict()


def test_payloads_are_the_encoded_events(spark, case):
    folder, _ = case
    whole = with_event(records.closed_groups(spark, folder)).select("name", "window_start", encode_event(F.col("event")).alias("payload"))
    got = records.closed_file_events(spark, folder).select(whole.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_copies_are_looked_for_after_the_shuffle(spark, capsys):
    log = spark.createDataFrame([(b"k", b"v", "t", 0, 1, None)] * 2 + [(b"k", b"w", "t", 0, 2, None)], LOG_SCHEMA)
    found = distinct_positions(log)
    assert sorted((r["offset"], bytes(r["value"])) for r in found.collect()) == [(1, b"v"), (2, b"w")]
    found.explain()
    after_shuffle, exchange, before_shuffle = capsys.readouterr().out.rpartition("Exchange")
    assert exchange and "Aggregate" in after_shuffle
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_a_log_partition_spreads_over_tasks(spark):
    ticks = spark.range(0, 400_000, 1, 4).selectExpr("0 AS partition", "id AS offset", "timestamp_ntz'2026-02-02' + make_interval(0, 0, 0, 0, 0, 0, id) AS timestamp")
    largest = with_late_flag(ticks).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 400_000
