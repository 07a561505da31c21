"""Delivery jobs: attempt reports against reference SQL, posting with fake transports."""

import json
import os
import threading
import time
import uuid

import pytest

from dropwatch.operators import delivery as dl
from dropwatch.plans import delivery

from . import brute, oracle

SQL_CHECKS = [
    (delivery.delivery_outcomes, delivery.LATEST_OUTCOMES_SQL),
    (delivery.delivery_success_rate, delivery.SUCCESS_RATE_SQL),
    (delivery.delivery_status_mix, delivery.STATUS_MIX_SQL),
    (delivery.repeated_posts, delivery.REPEATED_SUCCESSES_SQL),
    (delivery.endpoint_error_streaks, delivery.ERROR_STREAKS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
def test_attempt_reports_match_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert oracle.rows_of_df(job(spark, folder)) == oracle.rows_of_sql(folder, sql)


def test_reconciliation_accounts_for_every_postable_event(spark, data_root):
    folder = f"{data_root}/odd"
    rows = delivery.delivery_reconciliation(spark, folder).collect()
    postable = [
        r for r in brute.positions(brute.load(folder, "event_log")).values()
        if r["key"] is not None and brute.decode_event(r["value"]) not in (brute.BAD, brute.NO_RECORD)
    ]
    assert sum(r["events"] for r in rows) == len(postable)
    assert {r["status"] for r in rows} <= {"delivered", "failed", "never"}


class FlakyTransport:
    """Answers by the event name: made-up failures for the test."""

    def __init__(self, folder):
        self.folder = folder

    def post(self, url, body, headers):
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.json"), "w") as out:
            json.dump({"url": url, "headers": headers, "body": body.decode()}, out)
        name = json.loads(body)["name"]
        if name == "b":
            return 500
        if name == "c":
            raise ConnectionError("refused")
        return 201 if name == "a" else 200


def test_post_events_records_one_outcome_per_event(spark, tmp_path):
    calls = tmp_path / "calls"
    events = spark.createDataFrame(
        [(0, i, k, json.dumps({"name": k, "eventType": t, "filelist": {"size": 0, "file": []}}))
         for i, (k, t) in enumerate([("a", "FIRST"), ("b", "SECOND"), ("c", "none"), ("d", "none")])],
        "partition int, offset bigint, key string, body string",
    ).coalesce(1)
    got = {r["key"]: r for r in dl.post_events(events, "http://receiver.test", FlakyTransport(str(calls))).collect()}
    assert (got["a"]["ok"], got["a"]["status"]) == (True, 201)
    assert (got["b"]["ok"], got["b"]["status"]) == (False, 500)
    assert got["c"]["ok"] is False and got["c"]["status"] is None and "refused" in got["c"]["error"]
    assert (got["d"]["ok"], got["d"]["status"]) == (True, 200)
    posted = [json.load(open(calls / f)) for f in os.listdir(calls)]
    assert len(posted) == 4
    assert {p["url"] for p in posted} == {"http://receiver.test/api/generateFile"}
    assert {p["headers"]["Content-Type"] for p in posted} == {"application/json;charset=UTF-8"}


def test_backlog_counts_unattempted_postable_events(spark, data_root):
    folder = f"{data_root}/odd"
    attempted = {(r["event_partition"], r["event_offset"]) for r in brute.load(folder, "post_attempts")}
    waiting = []
    for (t, p, o), r in brute.positions(brute.load(folder, "event_log")).items():
        d = brute.decode_event(r["value"])
        if r["key"] is None or d in (brute.BAD, brute.NO_RECORD) or (p, o) in attempted:
            continue
        waiting.append((r["timestamp"].replace(minute=0, second=0, microsecond=0), len(d[0]["file"])))
    got = {r["hour_start"]: (r["events"], r["files"]) for r in delivery.delivery_backlog(spark, folder).collect()}
    want = {}
    for hour, files in waiting:
        n, f = want.get(hour, (0, 0))
        want[hour] = (n + 1, f + files)
    assert got == want


def test_redelivery_leaves_out_what_an_earlier_run_delivered(spark, data_root, tmp_path):
    folder, table = f"{data_root}/sf0.001", str(tmp_path / "attempts")
    attempts = spark.read.parquet(f"{folder}/post_attempts.parquet")
    attempts.write.parquet(table)
    posted = delivery.redeliver_failed_events(spark, folder, attempts_table=table).count()
    assert posted > 0
    assert spark.read.parquet(table).count() == attempts.count() + posted
    assert delivery.redeliver_failed_events(spark, folder, attempts_table=table).count() == 0


def test_ledger_follows_files_across_events(spark, data_root):
    folder = f"{data_root}/odd"
    attempts = {r["attempt_id"]: r for r in spark.read.parquet(f"{folder}/post_attempts.parquet").collect()}
    want = {}
    for (_, partition, offset), row in brute.positions(brute.load(folder, "event_log")).items():
        event = brute.decode_event(row["value"])
        if row["key"] is None or event in (brute.BAD, brute.NO_RECORD):
            continue
        tried = [a for a in attempts.values() if (a["event_partition"], a["event_offset"]) == (partition, offset)]
        times = [a["attempted_at"] for a in tried if a["ok"]]
        for name in {f["filename"] for f in event[0]["file"] if f is not None} - {None}:
            held = want.setdefault((row["key"].decode("utf-8", "replace"), name), [0, [], 0])
            held[0] += 1
            held[1] += times
            held[2] += len(tried)
    got = {(r["key_text"], r["filename"]): tuple(r)[2:] for r in delivery.file_delivery_ledger(spark, folder).collect()}
    assert got == {
        k: (n, len(times), min(times, default=None), "delivered" if times else "failed" if tried else "never")
        for k, (n, times, tried) in want.items()
    }


class OrderKeepingTransport:
    """Refuses what comes out of order for its directory or beyond a number of open requests (made-up endpoint for the test)."""

    def __init__(self, most):
        self.most = most

    def __getstate__(self):
        return {"most": self.most}

    def post(self, url, body, headers):
        state = self.__dict__
        with state.setdefault("lock", threading.Lock()):
            state["open"] = state.get("open", 0) + 1
            too_many = state["open"] > self.most
        name, number = body.decode().split()
        time.sleep(0.02)
        with state["lock"]:
            state["open"] -= 1
            in_order = state.setdefault("next", {}).get(name, 0) == int(number)
            state["next"][name] = int(number) + 1
        return 500 if too_many else 200 if in_order else 409


def test_directories_are_posted_side_by_side_and_each_in_order(spark):
    rows = [(0, i, f"d{i % 10}", f"d{i % 10} {i // 10}") for i in range(200)]
    events = spark.createDataFrame(rows, "partition int, offset bigint, key string, body string").coalesce(1)
    started = time.time()
    got = dl.post_events(events, "http://receiver.test", OrderKeepingTransport(5), at_once=5).collect()
    assert {r["status"] for r in got} == {200} and len(got) == 200
    assert time.time() - started < 200 * 0.02 + 3


def test_spool_has_one_file_per_task(spark, tmp_path):
    rows = [(0, i, f"d{i}", f"body {i}") for i in range(50)]
    events = spark.createDataFrame(rows, "partition int, offset bigint, key string, body string").coalesce(1)
    got = dl.post_events(events, "spool://events", dl.SpoolTransport(str(tmp_path))).collect()
    assert {r["status"] for r in got} == {202}
    (file,) = os.listdir(tmp_path)
    assert {json.loads(line)["body"] for line in open(tmp_path / file)} == {r[3] for r in rows}
