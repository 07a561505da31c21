"""Near-duplicate groups against all pairs compared one by one, on made-up texts."""

import random
import re

import numpy as np
import pytest

from dropwatch.llm.components import connected_components
from dropwatch.llm.count_tree import CountTree, may_link
from dropwatch.llm.near_duplicates import drop_similar, similar_texts


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def groups_by_pairs(texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return [g if s else None for g, s in zip(group, sets, strict=True)], sets


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)] + ["Éa", "日本語", "X"]
    line = " ".join(rng.choices(words, k=12))
    out = ["", None, " \n\t", "one", "One", "one two three four", "a b c d e", "A B  C\nd e"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([6, 30, 120, 700]))
        for edits in (0, 1, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy) + (f"\n{line}" if rng.random() < 0.5 else ""))
    return out


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want, sets = groups_by_pairs(texts)
    got = {r.id: r for r in similar_texts(docs).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    least = {}
    for i in range(len(texts)):
        if got[i].component is not None:
            least.setdefault(got[i].component, i)
    assert [least.get(got[i].component) for i in range(len(texts))] == want


def test_one_of_each_group_stays(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b c d e", None), (None, None, None), (40, texts[40], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    want = {i for i, g in enumerate(groups_by_pairs(texts)[0]) if g in (None, i)} | {None}
    rows = kept.collect()
    assert {r.doc_id for r in rows} == want and len(rows) == len(want)
    assert drop_similar(docs.limit(0)).count() == 0


def test_tree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(5)
    counts = rng.poisson(3, (300, 16))
    counts[100:140] = counts[0] + rng.integers(0, 2, (40, 16))
    sizes = counts.sum(axis=1)
    bound = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    want = {(i, j) for i, j in zip(*np.nonzero(may_link(bound, sizes[:, None], sizes[None], 80)), strict=True) if i < j}
    tree = CountTree(counts, sizes)
    found = [tuple(sorted(p)) for i, j in tree.join(tree, 80) for p in zip(i.tolist(), j.tolist(), strict=True)]
    assert set(found) == want and len(found) == len(want)
    a, b = CountTree(counts[:120], sizes[:120]), CountTree(counts[120:], sizes[120:])
    across = {(i, j + 120) for x, y in a.join(b, 80) for i, j in zip(x.tolist(), y.tolist(), strict=True)}
    assert across == {(i, j) for i, j in want if i < 120 <= j}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    got = {r.node: r.component for r in connected_components(spark, links).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {60: 50}
