"""Plain-Python versions of the jobs, written for clarity, used as test oracles.

They read the Parquet tables with pyarrow and loop over rows; they are only
meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

FIELDS = ("directory", "filename", "lastModifiedTime", "creationTime", "size")
NO_RECORD = "no_record"
BAD = "bad"
MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1
MIN_INT, MAX_INT = -(2**31), 2**31 - 1
WS = " \t\r\n"


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_reject_constant)


def parse_object(text: str):
    """(pairs) of the first JSON object of text, or BAD."""
    st = text.strip(WS)
    if not st.startswith("{"):
        return BAD
    try:
        value, _ = _DECODER.raw_decode(st)
    except ValueError:
        return BAD
    return value[1]


def _number_text(v) -> str:
    return json.dumps(v)


def text_field(v):
    if v is None:
        return True, None
    if isinstance(v, tuple) or isinstance(v, list):
        return False, None
    if isinstance(v, bool):
        return True, "true" if v else "false"
    if isinstance(v, str):
        return True, v
    return True, _number_text(v)


def int_field(v, lo=MIN_LONG, hi=MAX_LONG):
    if v is None:
        return True, None
    if isinstance(v, bool) or isinstance(v, (tuple, list)):
        return False, None
    if isinstance(v, int):
        return (lo <= v <= hi), v if lo <= v <= hi else None
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return False, None
        t = int(v)
        return (lo <= t <= hi), t if lo <= t <= hi else None
    if isinstance(v, str):
        if re.fullmatch(r"[+-]?[0-9]+", v):
            t = int(v)
            return (lo <= t <= hi), t if lo <= t <= hi else None
        return False, None
    return False, None


def decode_file_pairs(pairs):
    rec = {f: None for f in FIELDS}
    for k, _ in pairs:
        if k not in FIELDS:
            return BAD
    last = dict(pairs)
    for f in FIELDS:
        v = last.get(f)
        ok, val = int_field(v) if f == "size" else text_field(v)
        if not ok:
            return BAD
        rec[f] = val
    return rec


def decode_file(value: bytes | None):
    """A dict record, NO_RECORD (null or the text null) or BAD."""
    if value is None:
        return NO_RECORD
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return BAD
    if text.strip(WS) == "null":
        return NO_RECORD
    pairs = parse_object(text)
    if pairs is BAD:
        return BAD
    return decode_file_pairs(pairs)


def decode_event(value: bytes | None):
    """(event dict, list_present) or NO_RECORD or BAD."""
    if value is None:
        return NO_RECORD
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return BAD
    if text.strip(WS) == "null":
        return NO_RECORD
    pairs = parse_object(text)
    if pairs is BAD:
        return BAD
    if any(k not in ("name", "eventType", "filelist") for k, _ in pairs):
        return BAD
    d = dict(pairs)
    ok1, name = text_field(d.get("name"))
    ok2, et = text_field(d.get("eventType"))
    if not (ok1 and ok2):
        return BAD
    fl = d.get("filelist")
    if fl is None:
        return {"name": name, "eventType": et, "size": None, "file": []}, False
    if not (isinstance(fl, tuple) and fl[0] == "obj"):
        return BAD
    fpairs = fl[1]
    if any(k not in ("size", "file") for k, _ in fpairs):
        return BAD
    fd = dict(fpairs)
    ok, size = int_field(fd.get("size"), MIN_INT, MAX_INT)
    if not ok:
        return BAD
    files = fd.get("file")
    if files is None:
        return {"name": name, "eventType": et, "size": size, "file": []}, False
    if not isinstance(files, list):
        return BAD
    out = []
    for e in files:
        if e is None:
            out.append(None)
            continue
        if not (isinstance(e, tuple) and e[0] == "obj"):
            return BAD
        r = decode_file_pairs(e[1])
        if r is BAD:
            return BAD
        out.append(r)
    return {"name": name, "eventType": et, "size": size, "file": out}, True


def key_text(key: bytes | None):
    return None if key is None else key.decode("utf-8", errors="replace")


def positions(rows: list[dict]) -> dict:
    out = {}
    for r in rows:
        out.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return out


def valid_records(rows: list[dict]) -> dict:
    """position -> (row, record) of valid records."""
    out = {}
    for pos, r in positions(rows).items():
        if r["key"] is None:
            continue
        rec = decode_file(r["value"])
        if isinstance(rec, dict):
            out[pos] = (r, rec)
    return out


def classify(key: str) -> str:
    if "uo1/bea1" in key:
        return "FIRST"
    if "uo1/bea2" in key:
        return "SECOND"
    return "none"


def minute_floor(ts: dt.datetime) -> dt.datetime:
    return ts.replace(second=0, microsecond=0)


MINUTE = dt.timedelta(minutes=1)


def groups(valid: dict) -> dict:
    """(key_text, window_start) -> records in (partition, offset) order."""
    g = defaultdict(list)
    for pos in sorted(valid, key=lambda p: (p[1], p[2], p[0])):
        r, rec = valid[pos]
        g[(key_text(r["key"]), minute_floor(r["timestamp"]))].append((pos, r, rec))
    return g


def stream_times(valid: dict) -> dict:
    """position -> stream time (largest timestamp of earlier offsets of its partition)."""
    by_part = defaultdict(list)
    for pos, (r, _) in valid.items():
        by_part[pos[1]].append((pos[2], pos, r["timestamp"]))
    out = {}
    for part, items in by_part.items():
        items.sort()
        running = None
        i = 0
        while i < len(items):
            j = i
            while j < len(items) and items[j][0] == items[i][0]:
                out[items[j][1]] = running
                j += 1
            for k in range(i, j):
                running = items[k][2] if running is None else max(running, items[k][2])
            i = j
    return out


def late_positions(valid: dict, grace=MINUTE, width=MINUTE) -> dict:
    st = stream_times(valid)
    out = {}
    for pos, (r, _) in valid.items():
        s = st[pos]
        end = minute_floor(r["timestamp"]) + width
        if s is not None and end + grace <= s:
            out[pos] = s
    return out
