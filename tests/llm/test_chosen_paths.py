"""Near copies by chosen paths against all pairs compared one by one, on made-up texts."""

import random
import re

import numpy as np
import pytest

from dropwatch.llm import chosen_paths
from dropwatch.llm.chosen_paths import near_copies, near_copy_groups
from dropwatch.llm.joining import joining_links
from dropwatch.llm.set_parts import part_names


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 2]) for i in range(len(words) - 1)} if len(words) >= 2 else {tuple(words)} - {()}


def least_linked(texts):
    """For each text its number of shingles and the first text that it is linked with."""
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def edited(rng, base, words, edits):
    copy = list(base)
    for _ in range(edits):
        copy[rng.randrange(len(copy))] = rng.choice(words)
    return " ".join(copy)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(900)] + ["Éa", "日本語", "X"]
    out = ["", None, " \n\t", "one", "One", "two words", "Two\nWORDS", "x " * 5000]
    for _ in range(30):
        base = rng.choices(words, k=rng.choice([8, 40, 150, 900]))
        out += [edited(rng, base, words, len(base) * share // 100) for share in (0, 0, 1, 3, 5, 6, 9)]
    base = rng.choices(words, k=100)
    return out + [edited(rng, base, words, rng.randrange(9)) for _ in range(150)]


def _rows(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    return [(r["n_shingles"], r["least_id"]) for r in near_copies(docs).orderBy("id").collect()]


def test_groups_match_all_pairs(spark, texts):
    assert _rows(spark, texts) == least_linked(texts)


def test_large_nodes_are_branched_and_then_dealt_into_tied_parts(spark, texts, monkeypatch):
    monkeypatch.setattr(chosen_paths, "SMALL", 8)
    monkeypatch.setattr(chosen_paths, "PART", 20)
    assert _rows(spark, texts) == least_linked(texts)


def test_pairs_dealt_into_different_parts_of_a_node_are_linked(spark, monkeypatch):
    """All texts resemble each other, but each is similar enough to one other only."""
    monkeypatch.setattr(chosen_paths, "SMALL", 1)
    monkeypatch.setattr(chosen_paths, "PART", 2)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(900)]
    base, texts = rng.choices(words, k=100), []
    for _ in range(100):
        one = edited(rng, base, words, 15).split()
        texts += [" ".join(one), edited(rng, one, words, 4)]
    assert _rows(spark, texts) == least_linked(texts)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "some words here", 1), (3, "some words here", 2), (3, "other text", 3), (2, None, 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class int")
    got = sorted(((r["id"], r["n_shingles"], r["least_id"]) for r in near_copies(docs).collect()), key=repr)
    assert got == sorted([(None, 2, 3), (3, 2, 3), (3, 1, 3), (2, 0, 2), (None, 0, None)], key=repr)
    assert near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_similar_sets_share_the_name_of_a_part(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 200, 1111]:
        one = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
        for _ in range(8):
            lost = rng.integers(0, size * (100 - percent) // 100 + 1)
            kept = rng.permutation(one)[lost:]
            most = max(0, 100 * len(kept) // percent - size)
            other = np.unique(np.append(kept, rng.integers(0, 1 << 63, rng.integers(0, most + 1)).astype(np.uint64)))
            assert 100 * len(np.intersect1d(one, other)) >= percent * len(np.union1d(one, other))
            a, b = part_names([one, np.zeros(0, np.uint64), other], percent)[::2]
            assert len(np.intersect1d(a, b))


def test_joining_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 60)
    sets = [np.unique(np.where(rng.random(60) < 0.06, rng.integers(0, 1 << 62, 60), base)).astype(np.uint64) for _ in range(40)]
    sets += [rng.integers(0, 1 << 62, n).astype(np.uint64) for n in (1, 5, 60)]
    sets = [np.unique(s) for s in sets]
    links = list(joining_links(sets, 80))
    similar = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    assert len(links) < len(similar)

    def groups(pairs):
        group = list(range(len(sets)))
        for i, j in pairs:
            group = [group[i] if g == group[j] else g for g in group]
        return [group.index(g) for g in group]

    assert groups(links) == groups(similar)
    known = groups(similar[::2])
    assert groups([*similar[::2], *joining_links(sets, 80, np.array(known))]) == groups(similar)


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    got = near_copy_groups(spark, folder).orderBy("doc_id").collect()
    want = least_linked([r["text"] for r in docs])
    assert [tuple(r) for r in got] == [(r["doc_id"], n, docs[g]["doc_id"], g == i) for i, (r, (n, g)) in enumerate(zip(docs, want, strict=True))]
