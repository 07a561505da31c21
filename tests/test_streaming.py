"""The streaming pipeline on a small hand-built log, fed whole and in slices."""

import datetime as dt
import json
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from dropwatch.operators.aggregate import file_events
from dropwatch.operators.validate import valid_records
from dropwatch.operators.windows import as_of, closed_condition, with_late_flag
from dropwatch.plans import streams
from dropwatch.schemas import LOG_SCHEMA
from dropwatch.sources.tables import read_record_log
from dropwatch.streaming import counts, delivery, service
from dropwatch.streaming import pipeline as pl

from .oracle import rows_of_df

EPOCH = dt.datetime(1970, 1, 1)

# (offset, key, time in ms): window and grace are one minute; the comments
# give what happens to each record.
RECORDS = [
    (0, "A", 10_000),  # kept
    (1, "A", 59_999),  # kept, last instant of window 0
    (2, "A", 60_000),  # kept, next window
    (3, "B", 119_999),  # kept, 1 ms short of closing window 0
    (4, "A", 30_000),  # kept, within grace
    (5, "B", 120_000),  # kept, closes window 0
    (6, "A", 40_000),  # dropped as late
    (7, "A", 61_000),  # kept, within grace
    (8, "B", 180_000),  # kept, closes window 60
]


def _rows(items):
    out = []
    for offset, key, ms in items:
        record = {"directory": key, "filename": f"f{offset}", "lastModifiedTime": None, "creationTime": None, "size": offset}
        out.append((key.encode(), json.dumps(record).encode(), "file_arrivals", 0, offset, EPOCH + dt.timedelta(milliseconds=ms)))
    return out


def _events(spark, paths):
    got = {}
    for r in pl.read_events(spark, paths).collect():
        start = int((r["window_start"] - EPOCH).total_seconds())
        got[(r["name"], start)] = [f["filename"] for f in json.loads(r["payload"])["filelist"]["file"]]
    return got


EXPECTED = {("A", 0): ["f0", "f1", "f4"], ("A", 60): ["f2", "f7"], ("B", 60): ["f3"]}


def _append(spark, rows, source):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def _feed(spark, paths, source, batches):
    for batch in batches:
        _append(spark, _rows(batch), source)
        pl.run_available(spark, pl.read_log_stream(spark, source), paths, [0])


def _late(spark, paths):
    return [r["offset"] for r in pl.read_late(spark, paths).collect()]


def test_whole_log_in_one_run(spark, tmp_path):
    paths = pl.PipelinePaths(str(tmp_path / "p"))
    _feed(spark, paths, str(tmp_path / "in"), [RECORDS])
    assert _events(spark, paths) == EXPECTED
    assert _late(spark, paths) == [6]


def test_slices_with_restarts_and_repeated_copies(spark, tmp_path):
    paths = pl.PipelinePaths(str(tmp_path / "p"))
    # The second slice repeats offset 3, which must count once.
    batches = [RECORDS[:4], RECORDS[3:6], RECORDS[6:]]
    _feed(spark, paths, str(tmp_path / "in"), batches)
    assert _events(spark, paths) == EXPECTED
    assert pl.read_validated(spark, paths).count() == len(RECORDS)
    assert _late(spark, paths) == [6]


def test_bad_and_null_values_are_quarantined_not_counted(spark, tmp_path):
    paths = pl.PipelinePaths(str(tmp_path / "p"))
    source = str(tmp_path / "in")
    rows = _rows(RECORDS[:3]) + [
        (b"A", b"{'size':1}", "file_arrivals", 0, 3, EPOCH + dt.timedelta(seconds=70)),
        (b"A", None, "file_arrivals", 0, 4, EPOCH + dt.timedelta(seconds=71)),
        (None, b"{}", "file_arrivals", 0, 5, EPOCH + dt.timedelta(seconds=72)),
        (b"A", b"{}", "file_arrivals", 0, 6, EPOCH + dt.timedelta(seconds=200)),
    ]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(source)
    pl.run_available(spark, pl.read_log_stream(spark, source), paths, [0])
    reasons = {r["offset"]: (r["status"], r["reason"], r["raw"]) for r in pl.read_validated(spark, paths).collect()}
    assert reasons[3] == ("quarantine", "bad_value", b"{'size':1}")
    assert reasons[4][:2] == ("quarantine", "null_value")
    assert reasons[5][:2] == ("quarantine", "null_key")
    assert reasons[6][:2] == ("clean", None)
    assert _events(spark, paths) == {("A", 0): ["f0", "f1"], ("A", 60): ["f2"]}


def test_running_counts_revise_hours_once_per_position(spark, tmp_path):
    paths = pl.PipelinePaths(str(tmp_path / "p"))
    source = str(tmp_path / "in")
    table = str(tmp_path / "counts")
    for batch in [RECORDS[:5], RECORDS[4:]]:
        spark.createDataFrame(_rows(batch), LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        pl.start_pipeline(spark, pl.read_log_stream(spark, source), paths, [0]).awaitTermination()
        counts.start_counts(spark, pl.read_validated_stream(spark, paths), table, str(tmp_path / "ck")).awaitTermination()
    got = {r["key_text"]: (r["files"], r["bytes"]) for r in spark.read.parquet(table).collect()}
    assert got == {"A": (6, 0 + 1 + 2 + 4 + 6 + 7), "B": (3, 3 + 5 + 8)}


class RecordingTransport:
    """Keeps the body of every post in a folder and accepts it, unless it holds ``refused`` (made-up endpoint for the test)."""

    def __init__(self, folder, refused=b"\0", seconds=0.0):
        self.folder, self.refused, self.seconds = folder, refused, seconds

    def post(self, url, body, headers):
        time.sleep(self.seconds)
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, uuid.uuid4().hex), "wb") as out:
            out.write(body)
        return 503 if self.refused in body else 200


def _event_rows(offsets):
    rows = []
    for o in offsets:
        event = {"name": f"/d/{o}", "eventType": "none", "filelist": {"size": 1, "file": [{"filename": f"f{o}"}]}}
        rows.append((f"/d/{o}".encode(), json.dumps(event).encode(), "file_events", 0, o, EPOCH + dt.timedelta(minutes=o)))
    return rows


def test_delivery_resumes_without_posting_again(spark, tmp_path):
    source, outcomes, calls = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "calls")
    transport = RecordingTransport(calls)
    # A bad value, made up for the test, goes to the quarantine.
    first = _event_rows([0, 1, 2]) + [(b"/d/x", b"{'broken", "file_events", 0, 3, EPOCH)]
    for batch in [first, _event_rows([2, 4, 5])]:
        spark.createDataFrame(batch, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        delivery.start_delivery(
            spark,
            pl.read_log_stream(spark, source),
            outcomes,
            str(tmp_path / "ck"),
            "http://receiver.test",
            transport,
            quarantine_path=str(tmp_path / "quarantine"),
        ).awaitTermination()
    stored = delivery.stored_outcomes(spark, outcomes).collect()
    assert sorted(r["offset"] for r in stored) == [0, 1, 2, 4, 5]
    assert len(os.listdir(calls)) == 5
    assert [r["offset"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == [3]


def test_ingest_reports_audit_metrics(spark, tmp_path):
    paths = pl.PipelinePaths(str(tmp_path / "p"))
    source = str(tmp_path / "in")
    spark.createDataFrame(_rows(RECORDS), LOG_SCHEMA).coalesce(1).write.parquet(source)
    pl.run_available(spark, pl.read_log_stream(spark, source), paths, [0])
    counted = pl.read_progress(spark, paths).groupBy().sum("records", "quarantined", "late", "events").first()
    assert tuple(counted) == (len(RECORDS), 0, 1, len(EXPECTED))


def _at_minutes(minutes, partition=0):
    """One record of directory A in each minute, at its start."""
    return [(*r[:3], partition, *r[4:]) for r in _rows([(i, "A", i * 60_000 + partition) for i in minutes])]


def test_partition_that_delivers_late_loses_nothing(spark, tmp_path):
    """Partition 1 delivers its first record after partition 0 has delivered all of its own."""
    paths, source = pl.PipelinePaths(str(tmp_path / "p")), str(tmp_path / "in")
    for i, batch in enumerate([_at_minutes(range(8)), _at_minutes(range(3), 1), _at_minutes(range(3, 8), 1)]):
        _append(spark, batch, source)
        pl.run_available(spark, pl.read_log_stream(spark, source), paths, [0, 1], ended=i == 2)
    assert _events(spark, paths) == {("A", i * 60): [f"f{i}", f"f{i}"] for i in range(6)}
    assert _late(spark, paths) == []
    events = pl.read_events(spark, paths)
    assert events.select("partition", "offset").distinct().count() == events.count() == 6


def test_reversed_arrival_keeps_each_position(spark, tmp_path):
    paths, source = pl.PipelinePaths(str(tmp_path / "p")), str(tmp_path / "in")
    for minutes in (range(6, 12), range(7)):
        _append(spark, _at_minutes(minutes), source)
        pl.run_available(spark, pl.read_log_stream(spark, source), paths, [0])
    assert pl.read_validated(spark, paths).count() == 12


def test_published_windows_leave_the_working_set(spark, tmp_path):
    """Whatever ran before, a micro-batch finds only the folders that still have open windows."""
    paths, source = pl.PipelinePaths(str(tmp_path / "p")), str(tmp_path / "in")
    for first in range(0, 20, 5):
        _append(spark, _at_minutes(range(first, first + 5)), source)
    stream = pl.read_log_stream(spark, source, max_files_per_trigger=1)
    pl.run_available(spark, stream, paths, [0])
    assert len(_events(spark, paths)) == 18
    left = pl.State.load(spark, paths, pl.read_progress(spark, paths).agg(F.max("batch")).first()[0]).open
    assert [folder for folder, _, _ in left] == [f"{paths.open}/3"]
    assert sorted(os.listdir(paths.open)) == ["3"]


def _until(condition, seconds=90):
    end = time.time() + seconds
    while time.time() < end:
        if condition():
            return True
        time.sleep(0.5)
    return False


def test_silent_partition_delays_events_by_a_set_time_only(spark, tmp_path):
    paths, source = pl.PipelinePaths(str(tmp_path / "p")), str(tmp_path / "in")
    _append(spark, _at_minutes(range(8)), source)
    query = pl.start_pipeline(
        spark, pl.read_log_stream(spark, source), paths, [0, 1], idle="20 seconds", available_now=False, interval="1 second"
    )
    try:
        started = time.time()
        # No further record arrives: the time that passes is enough.
        assert _until(lambda: pl.read_events(spark, paths).count() == 6)
        assert time.time() - started > 15
        _append(spark, _at_minutes([2, 7], 1), source)
        assert _until(lambda: pl.read_validated(spark, paths).count() == 10)
        assert _until(lambda: _late(spark, paths) == [2])
    finally:
        query.stop()


def test_window_and_grace_are_settings(spark, tmp_path):
    paths, source = pl.PipelinePaths(str(tmp_path / "p")), str(tmp_path / "in")
    spark.createDataFrame(_rows([(i, "A", i * 60_000) for i in range(13)]), LOG_SCHEMA).coalesce(1).write.parquet(source)
    pl.run_available(spark, pl.read_log_stream(spark, source), paths, [0], width="5 minutes", grace="2 minutes")
    assert _events(spark, paths) == {("A", 0): [f"f{i}" for i in range(5)], ("A", 300): [f"f{i}" for i in range(5, 10)]}


@pytest.mark.parametrize("job", [streams.stream_file_events, streams.resume_file_events])
def test_streamed_events_equal_the_batch_events(spark, data_root, job):
    folder = f"{data_root}/sf0.01"
    valid = with_late_flag(valid_records(read_record_log(spark, folder)))
    batch = file_events(valid.where("NOT late")).where(closed_condition(as_of(valid)))
    assert rows_of_df(job(spark, folder)) == rows_of_df(batch)


def test_ingest_without_quarantine_stops_on_a_bad_value(spark, tmp_path):
    paths = pl.PipelinePaths(str(tmp_path / "p"))
    source = str(tmp_path / "in")
    # The single-quoted value is made up for the test: a strict decoder rejects it.
    rows = _rows(RECORDS[:2]) + [(b"A", b"{'size':1}", "file_arrivals", 0, 2, EPOCH + dt.timedelta(seconds=70))]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(source)
    query = pl.start_pipeline(spark, pl.read_log_stream(spark, source), paths, [0], quarantine=False)
    with pytest.raises(Exception, match="undecodable value"):
        query.awaitTermination()


def test_delivery_without_quarantine_stops_on_an_undecodable_event(spark, tmp_path):
    source = str(tmp_path / "log")
    # The broken value is made up for the test.
    rows = _event_rows([0]) + [(b"/d/x", b"{'broken", "file_events", 0, 1, EPOCH)]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(source)
    query = delivery.start_delivery(
        spark,
        pl.read_log_stream(spark, source),
        str(tmp_path / "out"),
        str(tmp_path / "ck"),
        "http://receiver.test",
        RecordingTransport(str(tmp_path / "calls")),
    )
    with pytest.raises(Exception, match="undecodable event"):
        query.awaitTermination()


def _start_service(spark, paths, source, transport):
    return service.start_service(
        spark, pl.read_log_stream(spark, source), paths, [0], "http://receiver.test", transport, interval="1 second"
    )


def test_service_posts_events_while_records_arrive_and_across_a_restart(spark, tmp_path):
    paths, source, calls = pl.PipelinePaths(str(tmp_path / "p")), str(tmp_path / "in"), str(tmp_path / "calls")
    transport = RecordingTransport(calls, refused=b'"f1"')
    _append(spark, _at_minutes(range(4)), source)
    running = _start_service(spark, paths, source, transport)
    # Two windows have closed and are posted, one of them without success; the input has not ended.
    assert _until(lambda: delivery.stored_outcomes(spark, f"{paths.root}/outcomes").count() == 2)
    assert not running.wait(0)
    running.stop()

    _append(spark, _at_minutes(range(4, 9)), source)
    running = _start_service(spark, paths, source, transport)
    running.finish()
    posted = service.posted_events(spark, paths).orderBy("window_start").collect()
    assert [(r["file_count"], r["ok"], r["status"]) for r in posted] == [(1, i != 1, 503 if i == 1 else 200) for i in range(7)]
    assert len({(r["partition"], r["offset"]) for r in posted}) == len(posted)
    bodies = sorted(open(os.path.join(calls, name), "rb").read().decode() for name in os.listdir(calls))
    assert bodies == sorted(r["payload"] for r in posted)
    assert service.service_counts(spark, paths).first().asDict() == {
        "records": 9, "quarantined": 0, "late": 0, "events": 7, "posted": 7, "accepted": 6,
    }


def test_slow_endpoint_delays_no_event(spark, tmp_path):
    paths, source = pl.PipelinePaths(str(tmp_path / "p")), str(tmp_path / "in")
    _append(spark, _at_minutes(range(6)), source)
    running = _start_service(spark, paths, source, RecordingTransport(str(tmp_path / "calls"), seconds=4))
    assert _until(lambda: pl.read_events(spark, paths).count() == 4)
    _append(spark, _at_minutes(range(6, 9)), source)
    assert _until(lambda: pl.read_events(spark, paths).count() == 7)
    assert delivery.stored_outcomes(spark, f"{paths.root}/outcomes").count() < 7
    running.finish()
    assert service.posted_events(spark, paths).where("ok").count() == 7


def test_failure_of_one_query_stops_the_service(spark, tmp_path):
    paths, source = pl.PipelinePaths(str(tmp_path / "p")), str(tmp_path / "in")
    _append(spark, _at_minutes(range(4)), source)
    running = _start_service(spark, paths, source, RecordingTransport(str(tmp_path / "calls")))
    # Made-up damage: a folder of the output log that is no Parquet file.
    os.makedirs(f"{paths.events}/broken")
    with open(f"{paths.events}/broken/part-0.parquet", "w") as out:
        out.write("no table")
    with pytest.raises(Exception):
        running.wait(90)
    assert not running.pipeline.isActive and not running.delivery.isActive


def test_service_job_gives_the_batch_events_of_five_minutes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    valid = with_late_flag(valid_records(read_record_log(spark, folder)), "5 minutes", "5 minutes")
    batch = file_events(valid.where("NOT late"), "5 minutes").where(closed_condition(as_of(valid), "5 minutes"))
    got = streams.stream_and_deliver_events(spark, folder)
    assert got.where("ok").count() == got.select("partition", "offset").distinct().count() == batch.count()
    assert rows_of_df(got.select(batch.columns)) == rows_of_df(batch)


def test_no_micro_batch_without_new_records(spark, tmp_path):
    paths, source = pl.PipelinePaths(str(tmp_path / "p")), str(tmp_path / "in")
    _feed(spark, paths, source, [RECORDS[:5], RECORDS[5:]])
    assert sorted(n for n in os.listdir(paths.state) if n.isdigit()) == ["0", "1"]
