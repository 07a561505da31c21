"""Source targets and rounded copies on made-up sources."""

import numpy as np
import pytest

from dropwatch.llm.mixing import mix, pivotal, source_targets, take_mixed


def test_targets_stop_at_three_times_the_source():
    got = source_targets({"b": 1000, "a": 10, None: 490, "c": 0})
    # weights: a 1, b 2, c 3, unnamed 1; a stops at 30 and c at 0, the rest is shared 2 to 1
    assert got == pytest.approx({"a": 30, "c": 0, "b": 980, None: 490})
    assert source_targets({}) == {}


def test_pivotal_keeps_the_sum_and_the_expectation():
    sizes = np.array([5.0, 1, 8, 3, 2, 9, 4, 4])
    chances = np.array([0.3, 0.9, 0.5, 0.2, 1.0, 0.7, 0.0, 0.4])
    total = np.zeros(8)
    for seed in range(4000):
        out = pivotal(chances, sizes, np.random.default_rng(seed))
        assert ((0 < out) & (out < 1)).sum() <= 1
        assert out @ sizes == pytest.approx(chances @ sizes)
        total += out
    assert total / 4000 == pytest.approx(chances, abs=0.04)


def test_copies_reach_the_targets_and_do_not_depend_on_partitions(spark):
    rows = [(i, f"s{i % 4 if i % 3 else 0}", i % 90 + 1) for i in range(9000)] + [(None, None, 5), (1, "s1", 2), (1, "s1", 2), (7, "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, copies long")
    first = [tuple(r) for r in mix(docs, "copies").collect()]
    again = [tuple(r) for r in mix(docs.repartition(7), "copies").collect()]
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == len(rows)
    for source in ("s0", "s1", "s2", "s3", None):
        mine = [r for r in first if r[1] == source]
        assert abs(sum(r[2] * r[5] for r in mine) - mine[0][4]) <= 90
        assert max(r[5] for r in mine) <= 3
    assert mix(docs.limit(0), "copies").count() == 0


def test_documents_are_repeated_as_often_as_taken(spark):
    docs = spark.createDataFrame([(i, "a b c d", "x" if i < 90 else "y", None) for i in range(100)] + [(200, None, "x", 1)], "doc_id long, text string, source string, n_words int")
    taken = take_mixed(docs)
    assert taken.columns == docs.columns
    # y weighs 2 of 3 but stops at three times its ten documents
    assert {r.source: r["count"] for r in taken.where("text IS NOT NULL").groupBy("source").count().collect()} == {"x": 70, "y": 30}


def test_clashing_column_names_stay(spark):
    docs = spark.createDataFrame([("x", 3, "kept", 1)], "source string, size long, mix_source string, target int")
    assert mix(docs, "size").select("mix_source", "target", "copies").first() == ("kept", 1, 1)
