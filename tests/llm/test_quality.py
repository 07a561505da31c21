"""Document measures against a plain count, and host verdicts on made-up hosts."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dropwatch.llm.quality import judged, measure, measured


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated_lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="ab é日#|\n\t\x0b ", max_size=40), min_size=1, max_size=6))
def test_measures_match_plain_counts(texts):
    found = measure(pa.array(texts, pa.string()))
    assert [[int(v[i]) for v in found.values()] for i in range(len(texts))] == [plain(t) for t in texts]


def test_documents_of_a_failing_host_go(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "good", good) for i in range(40)] + [(100 + i, "bad", "too short" if i else good) for i in range(40)]
    rows += [(200, None, good), (201, None, None), (None, "tiny", "x"), (202, "tiny", good)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.id for r in judged(measured(docs)).where("kept").collect()}
    assert kept == {*range(40), 200, 202}
    assert judged(measured(docs.limit(0))).count() == 0
