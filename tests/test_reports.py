"""Reports over valid records against plain-Python versions."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from dropwatch.plans import reports

from . import brute


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    rows = brute.load(folder, "record_log")
    valid = brute.valid_records(rows)
    recs = [(pos, r, rec, brute.key_text(r["key"])) for pos, (r, rec) in valid.items()]
    return folder, rows, recs


def _sum_or_zero(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) if xs else 0


def test_daily_and_hourly_volume(spark, case):
    folder, _, recs = case
    daily = defaultdict(list)
    hourly = defaultdict(list)
    for pos, r, rec, k in recs:
        daily[(k, r["timestamp"].date())].append(rec)
        hourly[r["timestamp"].replace(minute=0, second=0, microsecond=0)].append((k, rec))
    got = {(x["key_text"], x["day"]): x for x in reports.arrivals_per_directory_day(spark, folder).collect()}
    assert set(got) == set(daily)
    for k, items in daily.items():
        assert got[k]["files"] == len(items)
        assert got[k]["bytes"] == _sum_or_zero(i["size"] for i in items)
        assert got[k]["distinct_names"] == len({i["filename"] for i in items if i["filename"] is not None})
    got_h = {x["hour_start"]: x for x in reports.hourly_arrival_volume(spark, folder).collect()}
    assert set(got_h) == set(hourly)
    for h, items in hourly.items():
        per_key = Counter(k for k, _ in items)
        assert got_h[h]["files"] == len(items)
        assert got_h[h]["active_directories"] == len(per_key)
        assert got_h[h]["max_per_directory"] == max(per_key.values())


def test_rankings(spark, case):
    folder, _, recs = case
    per_key = Counter(k for _, _, _, k in recs)
    expected = sorted(per_key.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = reports.top_directories_by_arrivals(spark, folder).orderBy("rank").collect()
    assert [(x["rank"], x["key_text"], x["files"]) for x in got] == [
        (i + 1, k, n) for i, (k, n) in enumerate(expected)
    ]
    groups = Counter((k, brute.minute_floor(r["timestamp"])) for _, r, _, k in recs)
    expected_g = sorted(groups.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1]))[:50]
    got_g = reports.largest_events(spark, folder).orderBy("rank").collect()
    assert [(x["name"], x["window_start"], x["file_count"]) for x in got_g] == [
        (k, w, n) for (k, w), n in expected_g
    ]
    hist = Counter()
    for n in groups.values():
        b = next((f"{lo}-{hi}" if lo != hi else str(hi)) for lo, hi in [(1, 1), (2, 2), (3, 4), (5, 8), (9, 16), (17, 32), (33, 64), (65, 128), (129, 256), (257, 10**9)] if n <= hi)
        hist["257+" if b.startswith("257") else b] += 1
    got_hist = {x["bucket"]: x["groups"] for x in reports.event_size_histogram(spark, folder).collect()}
    assert got_hist == dict(hist)


def test_late_rate_and_clock_skew(spark, case):
    folder, rows, recs = case
    valid = brute.valid_records(rows)
    late = brute.late_positions(valid)
    per_part = Counter(pos[1] for pos, _, _, _ in recs)
    late_part = Counter(pos[1] for pos in late)
    got = {x["partition"]: x for x in reports.late_rate_by_partition(spark, folder).collect()}
    assert {p: (x["records"], x["late"]) for p, x in got.items()} == {p: (n, late_part[p]) for p, n in per_part.items()}
    latest = max(r["timestamp"] for _, r, _, _ in recs)
    by_part = defaultdict(list)
    for pos, r, _, _ in recs:
        by_part[pos[1]].append((pos[2], r["timestamp"]))
    got_skew = {x["partition"]: x for x in reports.partition_clock_skew(spark, folder).collect()}
    for p, items in by_part.items():
        items.sort()
        disorder = sum(1 for a, b in zip(items, items[1:]) if b[1] < a[1])
        mx = max(t for _, t in items)
        assert got_skew[p]["out_of_order"] == disorder
        assert got_skew[p]["lag_ms"] == (latest - mx) // dt.timedelta(milliseconds=1)


def test_duplicates_extensions_empties_mismatches(spark, case):
    folder, _, recs = case
    by_name = defaultdict(list)
    for _, r, rec, k in recs:
        if rec["filename"] is not None:
            by_name[(k, rec["filename"])].append(r["timestamp"])
    expected = {kn: len(ts) for kn, ts in by_name.items() if len(ts) >= 2}
    got = {(x["key_text"], x["filename"]): x for x in reports.duplicate_file_reports(spark, folder).collect()}
    assert {k: x["reports"] for k, x in got.items()} == expected
    for kn, x in got.items():
        assert x["same_window"] == (len({brute.minute_floor(t) for t in by_name[kn]}) == 1)

    def ext(name):
        i = name.rfind(".")
        return "" if i <= 0 else name[i + 1 :].lower()

    exts = Counter(ext(rec["filename"]) for _, _, rec, _ in recs if rec["filename"] is not None)
    assert {x["extension"]: x["files"] for x in reports.file_extension_mix(spark, folder).collect()} == dict(exts)
    empties = Counter((k, r["timestamp"].date()) for _, r, rec, k in recs if rec["size"] == 0)
    got_e = {(x["key_text"], x["day"]): x["empty_files"] for x in reports.empty_file_arrivals(spark, folder).collect()}
    assert got_e == dict(empties)
    mism = {(pos[1], pos[2]) for pos, _, rec, k in recs if rec["directory"] != k}
    got_m = {(x["partition"], x["offset"]): x for x in reports.key_directory_mismatch(spark, folder).collect()}
    assert set(got_m) == mism
    for x in got_m.values():
        assert x["type_by_key"] == brute.classify(x["key_text"])
        assert x["type_by_directory"] == (None if x["directory"] is None else brute.classify(x["directory"]))


def test_gaps_and_bursts(spark, case):
    folder, _, recs = case
    per_key = defaultdict(list)
    for _, r, rec, k in recs:
        per_key[k].append((r["timestamp"], rec["size"]))
    gaps, bursts = set(), {}
    for k, items in per_key.items():
        instants = sorted({t for t, _ in items})
        for a, b in zip(instants, instants[1:]):
            if b - a > dt.timedelta(hours=6):
                gaps.add((k, a, b, (b - a) // dt.timedelta(minutes=1)))
        items.sort(key=lambda x: x[0])
        start, members = None, []
        for t, size in items + [(None, None)]:
            if t is None or (members and t - members[-1][0] > dt.timedelta(seconds=30)):
                if members:
                    bursts[(k, members[0][0])] = (members[-1][0], len(members), _sum_or_zero(s for _, s in members), len({brute.minute_floor(x) for x, _ in members}))
                members = []
            if t is not None:
                members.append((t, size))
    got = {(x["key_text"], x["gap_start"], x["gap_end"], x["gap_minutes"]) for x in reports.quiet_directories(spark, folder).collect()}
    assert got == gaps
    got_b = {(x["key_text"], x["burst_start"]): (x["burst_end"], x["files"], x["bytes"], x["windows"]) for x in reports.arrival_bursts(spark, folder).collect()}
    assert got_b == bursts


def test_detection_lag(spark, case):
    folder, _, recs = case
    pat = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?$")
    lags = defaultdict(list)
    for _, r, rec, k in recs:
        m = pat.match(rec["lastModifiedTime"] or "")
        if not m:
            continue
        try:
            det = dt.datetime(*map(int, m.groups()[:6]), int(((m.group(7) or "") + "000000")[:6]))
        except ValueError:
            continue
        lags[k].append((r["timestamp"] - det) // dt.timedelta(microseconds=1))
    got = {x["key_text"]: x for x in reports.detection_lag(spark, folder).collect()}
    assert set(got) == set(lags)
    for k, xs in lags.items():
        assert (got[k]["records"], got[k]["min_lag_us"], got[k]["max_lag_us"], got[k]["negative"]) == (
            len(xs), min(xs), max(xs), sum(1 for x in xs if x < 0))


def test_tree_rollup(spark, case):
    folder, _, recs = case
    per_key = Counter(k for _, _, _, k in recs)
    files, keys = Counter(), Counter()
    for k, n in per_key.items():
        prefixes = {k[:i] for i in range(1, len(k)) if k[i] == "/"} | {k}
        for p in prefixes:
            files[p] += n
            keys[p] += 1
    got = {x["prefix"]: (x["files"], x["keys"]) for x in reports.directory_tree_rollup(spark, folder).collect()}
    assert got == {p: (files[p], keys[p]) for p in files}


def test_rules_reports(spark, case):
    folder, rows, recs = case
    rules = brute.load(folder, "path_rules")
    keys = {brute.key_text(r["key"]) for r in rows if r["key"] is not None}
    files = Counter(k for _, _, _, k in recs)
    winner = {}
    for k in keys:
        m = sorted(r["priority"] for r in rules if r["pattern"] is not None and r["pattern"] in k)
        winner[k] = m[0] if m else None
    cov = {x["priority"]: x for x in reports.rule_coverage(spark, folder).collect()}
    for r in rules:
        matched = [k for k in keys if r["pattern"] is not None and r["pattern"] in k]
        won = [k for k in keys if winner[k] == r["priority"]]
        assert (cov[r["priority"]]["matched_keys"], cov[r["priority"]]["won_keys"], cov[r["priority"]]["won_files"]) == (
            len(matched), len(won), sum(files[k] for k in won))
    shadowed = {x["priority"]: (x["reason"], x["shadowed_by"]) for x in reports.shadowed_rules(spark, folder).collect()}
    expected = {}
    for r in rules:
        if any(winner[k] == r["priority"] for k in keys):
            continue
        if r["pattern"] is None:
            expected[r["priority"]] = ("null_pattern", None)
            continue
        matched = [k for k in keys if r["pattern"] in k]
        expected[r["priority"]] = ("no_match", None) if not matched else ("shadowed", min(winner[k] for k in matched))
    assert shadowed == expected
    uncl = {x["key_text"]: (x["files"], x["near_match"]) for x in reports.unclassified_directories(spark, folder).collect()}
    assert uncl == {
        k: (n, "uo1/bea1" in k.lower() or "uo1/bea2" in k.lower()) for k, n in files.items() if brute.classify(k) == "none"
    }


def test_sketch_reports_within_bounds(spark, case):
    folder, _, recs = case
    n = len(recs)
    per_key = Counter(k for _, _, _, k in recs)
    hh = {x["key_text"]: x["est_share"] for x in reports.heavy_hitter_directories(spark, folder).collect()}
    for k, c in per_key.items():
        share = c / n
        if share >= 0.01:
            assert k in hh and abs(hh[k] - share) <= 0.001
        if share < 0.009:
            assert k not in hh
    names = defaultdict(set)
    sizes = defaultdict(list)
    for _, _, rec, k in recs:
        if rec["filename"] is not None:
            names[k].add(rec["filename"])
        if rec["size"] is not None:
            sizes[k].append(rec["size"])
    est = {x["key_text"]: x["est_distinct"] for x in reports.distinct_names_approx(spark, folder).collect()}
    assert set(est) == set(names)
    for k, s in names.items():
        if len(s) <= 100:
            assert est[k] == len(s)
        else:
            assert abs(est[k] - len(s)) <= 0.05 * len(s)
    q = {x["key_text"]: x for x in reports.file_size_quantiles_approx(spark, folder).collect()}
    assert set(q) == set(sizes)
    for k, xs in sizes.items():
        xs.sort()
        m = len(xs)
        assert q[k]["records"] == m
        tol = max(1, 0.01 * m)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact = math.ceil(p * m)
            ranks = [i + 1 for i, v in enumerate(xs) if v == q[k][col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= tol


def test_rule_drift(spark, case):
    folder, rows, recs = case
    rules = brute.load(folder, "path_rules")
    files = Counter(k for _, _, _, k in recs)
    want = {}
    for k in {brute.key_text(r["key"]) for r in rows if r["key"] is not None}:
        m = sorted((r["priority"], r["code"]) for r in rules if r["pattern"] is not None and r["pattern"] in k)
        code = m[0][1] if m else "none"
        if code != brute.classify(k):
            want[k] = (brute.classify(k), code, files.get(k, 0))
    got = {r["key_text"]: (r["builtin_type"], r["table_code"], r["files"]) for r in reports.directory_rule_drift(spark, folder).collect()}
    assert got == want
