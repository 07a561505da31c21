"""The JSON codec: round trips of generated records, and edge cases against the plain-Python decoder."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropwatch.functions import codec
from dropwatch.schemas import FILE_FIELDS

from . import brute

text = st.one_of(st.none(), st.text(max_size=40))
size = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
records = st.fixed_dictionaries(
    {"directory": text, "filename": text, "lastModifiedTime": text, "creationTime": text, "size": size}
)


def _decode_all(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    out = codec.with_decoded_file(df, "value", "d").orderBy("i").collect()
    return [None if r["d"] is None else (r["d"]["ok"], r["d"]["record"]) for r in out]


@settings(max_examples=4, deadline=None)
@given(st.lists(records, min_size=20, max_size=60))
def test_encode_then_decode_returns_the_record(spark, batch):
    rows = [tuple(r[f] for f in FILE_FIELDS) for r in batch]
    df = spark.createDataFrame(rows, ", ".join(f"{f} {'bigint' if f == 'size' else 'string'}" for f in FILE_FIELDS))
    encoded = df.select(codec.encode_file(F.struct(*FILE_FIELDS)).alias("json"))
    texts = [r["json"] for r in encoded.collect()]
    for t, r in zip(texts, batch):
        assert json.loads(t) == r
        assert list(json.loads(t)) == list(FILE_FIELDS)
    decoded = _decode_all(spark, [t.encode() for t in texts])
    for (ok, rec), r in zip(decoded, batch):
        assert ok and rec.asDict() == r


# Values below are made up for the test: they exercise every decoding rule.
EDGE_CASES = [
    b'{"filename":"a","size":1}',
    b"{}",
    b'{"size":',
    b'[{"size":1}]',
    b"{'size':1}",
    b'{"size":9223372036854775808}',
    b'{"size":-9223372036854775808}',
    b'{"filename":7}',
    b'{"filename":true}',
    b'{"size":1} x',
    b'{"size":1,"size":2}',
    b'{"filename":"a","x":1}',
    b'{"Filename":"a"}',
    b'{"filename":{"a":1}}',
    b'{"filename":[1]}',
    b'{"filename":"{not json"}',
    b'{"filename":"[1]"}',
    b"",
    b"   ",
    b"null",
    b" null ",
    b'{"size":"12"}',
    b'{"size":"+12"}',
    b'{"size":"1.5"}',
    b'{"size":" 12"}',
    b'{"size":1.9}',
    b'{"size":-1.9}',
    b'{"size":1e3}',
    b'{"size":1e30}',
    b'{"size":true}',
    b'{"size":null}',
    b'{"size":NaN}',
    b"\xff\xfe{",
    b'{\n "size": 5\n}',
    b'\t{"directory":"/d \xd0\xbe","size":0}',
    None,
]


def test_edge_cases_match_the_plain_python_decoder(spark):
    got = _decode_all(spark, EDGE_CASES)
    for value, result in zip(EDGE_CASES, got):
        want = brute.decode_file(value)
        if want is brute.NO_RECORD:
            assert result is None, value
        elif want is brute.BAD:
            assert result is not None and result[0] is False, value
        else:
            assert result is not None and result[0] is True, value
            assert result[1].asDict() == want, value


# Events made up for the test, one per decoding rule.
EVENT_CASES = [
    b'{"name":"d","eventType":"FIRST","filelist":{"size":1,"file":[{"filename":"a","size":1}]}}',
    b"{}",
    b'{"name":"d","filelist":{"size":5}}',
    b'{"name":"d","filelist":null}',
    b'{"name":"d","filelist":{"file":null}}',
    b'{"name":"d","filelist":{"size":0,"file":[]}}',
    b'{"name":"d","filelist":"{\\"size\\":1}"}',
    b'{"name":"d","filelist":{"size":1,"file":"[]"}}',
    b'{"name":"d","filelist":{"size":1,"file":["{\\"size\\":1}"]}}',
    b'{"name":"d","filelist":{"size":1,"file":[{"filename":"a","x":1}]}}',
    b'{"name":"d","filelist":{"size":2,"file":[null,{"filename":"a"}]}}',
    b'{"name":"d","filelist":{"size":1,"file":[{"filename":{"a":1}}]}}',
    b'{"name":{"a":1}}',
    b'{"name":7,"eventType":true}',
    b'{"name":"d","filelist":{"size":"12","file":[]}}',
    b'{"name":"d","filelist":{"size":1.5,"file":[]}}',
    b'{"name":"d","filelist":{"size":3000000000,"file":[]}}',
    b'{"name":"d","filelist":{"size":"x","file":[]}}',
    b'{"name":"d","filelist":{"size":1,"file":[],"extra":1}}',
    b'{"name":"d","other":1}',
    b'{"name":"d"} trailing',
    b'{"name":"d","filelist":{"size":1,"file":[{"size":"7"}]}}',
    b'{"name":"d","filelist":{"size":1,"file":[{"size":1.9}]}}',
    b"[]",
    b"null",
    b"",
    b"\xff",
    None,
]


def test_event_cases_match_the_plain_python_decoder(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(EVENT_CASES)], "i int, value binary")
    got = [r["e"] for r in codec.with_decoded_event(df, "value", "e").orderBy("i").collect()]
    for value, result in zip(EVENT_CASES, got):
        want = brute.decode_event(value)
        if want is brute.NO_RECORD:
            assert result is None, value
        elif want is brute.BAD:
            assert result is not None and result["ok"] is False, value
        else:
            event, present = want
            assert result is not None and result["ok"] is True, value
            e = result["event"]
            assert (e["name"], e["eventType"], e["filelist"]["size"]) == (event["name"], event["eventType"], event["size"]), value
            assert [None if f is None else f.asDict() for f in e["filelist"]["file"]] == event["file"], value
            assert result["list_present"] == present, value


def test_last_of_repeated_file_lists_counts(spark):
    value = '{"name":"a","filelist":{"size":1,"file":[{"filename":"x"}]},"filelist":{"size":2,"file":[{"filename":"y"},{"filename":"z"}]}}'
    df = codec.with_decoded_event(spark.createDataFrame([(value.encode(),)], "value binary"), "value", "d")
    found = df.select("d.event.filelist").first()["filelist"]
    assert found["size"] == 2
    assert [f["filename"] for f in found["file"]] == ["y", "z"]


def test_compact_values_need_no_checks(spark):
    """What the encoders write is decided by a plain parse; every other value goes to the strict checks."""
    file = '{"directory":"/d","filename":"{\\"a\\":1}","lastModifiedTime":null,"creationTime":"é","size":7}'
    others = [file.replace("7", "7.0"), file.replace("7", '"7"'), file.replace(",", ", "), file + "x", file.replace('"/d"', "{}"), file.replace("é", "\\u00e9")]
    event = f'{{"name":"n","eventType":"none","filelist":{{"size":1,"file":[{file},null]}}}}'
    for value, ddl, decode, checked in (
        (file, codec.FILE_DDL, codec.with_decoded_file, codec._with_checked_file),
        (event, codec.EVENT_DDL, codec.with_decoded_event, codec._with_checked_event),
    ):
        values = [value, *(value.replace(file, o) for o in others), "null", ""]
        df = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i int, value binary")
        rest = codec._with_plain_parse(df, "value", ddl, "read", "rest").where("rest IS NULL")
        assert [r["i"] for r in rest.collect()] == [0]
        assert decode(df, "value", "d").orderBy("i").collect() == checked(df, "value", "d").orderBy("i").collect()
