"""Events published again, and files traced through all tables, against plain-Python versions."""

import json

import pytest
from pyspark.sql import functions as F

from dropwatch.operators import events as ev
from dropwatch.operators.republish import split_long_lists
from dropwatch.plans import delivery, events, listing, tracing
from dropwatch.schemas import EVENT_TYPE
from dropwatch.sources.logs import read_log
from dropwatch.sources.tables import read_event_log, read_path_rules

from . import brute


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _compact(event):
    return json.dumps(event, ensure_ascii=False, separators=(",", ":"))


def _fits(event, limit):
    return len(_compact(event).encode()) <= limit


def _split(event, limit):
    """Parts of an event, each tried file by file."""
    files = event["filelist"]["file"]
    if _fits(event, limit) or len(files) < 2:
        return [event]
    part = lambda held: event | {"filelist": {"size": len(held), "file": held}}
    parts, held = [], []
    for file in files:
        if held and not _fits(part([*held, file]), limit):
            parts.append(part(held))
            held = []
        held = [*held, file]
    return [*parts, part(held)]


@pytest.mark.parametrize("limit", [1, 150, 400, 1100, 1101, 1102, 100_000])
def test_long_lists_are_cut_where_the_next_file_does_not_fit(spark, limit):
    """Made-up events with names that need escapes, a null file, repeats, and sizes that are wrong or missing."""
    file = lambda i: None if i == 5 else ("/d", f"ü\"\\\t\x01/{i % 9}" * (i % 4 + 1), None, "t", i)
    rows = [(n, (f"/d\n{n}", None if n == 1 else "FIRST", (size, [file(i) for i in range(n)]))) for n, size in [(0, None), (1, 9), (2, None), (12, 12), (130, 7)]]
    table = spark.createDataFrame(rows, f"offset int, event {EVENT_TYPE.simpleString()}")
    got = {}
    for r in split_long_lists(table, limit).orderBy("offset", "part").collect():
        got.setdefault(r.offset, []).append(r)
    for r in table.collect():
        want = _split(r.event.asDict(recursive=True), limit)
        parts = got.pop(r.offset)
        assert [json.loads(p.body) for p in parts] == want
        assert [(p.part, p.parts, p.files, p.fits) for p in parts] == [(i + 1, len(want), len(e["filelist"]["file"]), _fits(e, limit)) for i, e in enumerate(want)]
    assert not got


def test_parts_are_published_in_order_and_give_the_events_back(spark, folder, tmp_path):
    parts = events.publish_in_parts(read_event_log(spark, folder), str(tmp_path / "parts"), 20_000).orderBy("partition", "offset", "part").collect()
    want = {(r["partition"], r["offset"]): r for r in ev.with_body(ev.postable_events(read_event_log(spark, folder))).collect()}
    lists = {}
    for p in parts:
        lists.setdefault((p["partition"], p["offset"]), []).extend(json.loads(p["body"])["filelist"]["file"])
        assert p["fits"] or p["files"] == 1
    assert lists == {k: json.loads(r["body"])["filelist"]["file"] for k, r in want.items()}
    assert len(parts) > len(want)
    log = read_log(spark, str(tmp_path / "parts")).orderBy("partition", "offset").collect()
    assert [(r["partition"], r["key"].decode(), r["value"].decode()) for r in log] == [(p["partition"], p["key"], p["body"]) for p in parts]
    assert len({(r["partition"], r["offset"]) for r in log}) == len(log)


def test_changed_types_replace_the_old_events_once(spark, folder, tmp_path):
    log = str(tmp_path / "log")
    read_event_log(spark, folder).write.parquet(log)
    rules = read_path_rules(spark, folder)
    merged = lambda: {(r["name"], r["window_end"]): r for r in ev.latest_per_window(ev.decoded_events(read_log(spark, log))).collect()}
    before, rows = merged(), read_log(spark, log).collect()
    patterns = sorted((r["priority"], r["pattern"], r["code"]) for r in rules.collect() if r["pattern"] is not None)
    code = lambda name: next((c for _, p, c in patterns if p in name), "none")
    want = {k: (r["event_type"], code(k[0])) for k, r in before.items() if r["event_type"] != code(k[0])}

    changed = events.publish_changed_types(read_log(spark, log), rules, log).collect()
    assert {(r["name"], r["window_end"]): (r["old_type"], r["new_type"]) for r in changed} == want and len(changed) == len(want) > 0
    for r in changed:
        assert json.loads(r["payload"]) == json.loads(before[r["name"], r["window_end"]]["payload"]) | {"eventType": r["new_type"]}

    after = merged()
    position = lambda r: (r["partition"], r["offset"])
    assert after.keys() == before.keys()
    assert all(after[k]["event_type"] == want[k][1] and position(after[k]) > position(before[k]) for k in want)
    assert all(after[k] == before[k] for k in before.keys() - want.keys())
    extended = read_log(spark, log)
    assert extended.count() == len(rows) + len(want) == len(rows) + extended.select("partition", "offset").distinct().count() - len({position(r) for r in rows})
    assert events.publish_changed_types(read_log(spark, log), rules, log).isEmpty() and read_log(spark, log).count() == len(rows) + len(want)


def test_files_are_traced_through_all_tables(spark, folder):
    want = {}
    of = lambda directory, name: want.setdefault((directory, name), [False, 0, 0, 0, 0])
    for r in listing.file_arrivals(spark, folder).collect():
        of(r["directory"], r["name"])[0] = True
    valid = brute.valid_records(brute.load(folder, "record_log"))
    late = brute.late_positions(valid)
    for position, (row, file) in valid.items():
        if file["filename"] is not None:
            counts = of(brute.key_text(row["key"]), file["filename"])
            counts[1] += 1
            counts[2] += position in late
    for r in delivery.file_delivery_ledger(spark, folder).collect():
        of(r["key_text"], r["filename"])[3:] = r["events"], r["received"]

    def stage(found, reports, late, events, received):
        return "received" if received else "published" if events else "reported" if reports > late else "late" if reports else "found"

    got = tracing.trace_files(spark, folder)
    assert {(r["directory"], r["filename"]): tuple(r)[2:] for r in got.collect()} == {k: (*v, stage(*v)) for k, v in want.items()}
    assert dict(got.dtypes) == dict(directory="string", filename="string", found="boolean", reports="bigint", late="bigint", events="bigint", received="bigint", stage="string")
