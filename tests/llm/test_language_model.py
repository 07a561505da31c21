"""Backoff scores against a plain count of words and pairs."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from dropwatch.llm import language_model as lm


@pytest.mark.parametrize("partitions", [1, 12])
def test_scores_match_plain_counts(spark, partitions):
    rng = random.Random(4)
    words = [f"W{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, range(40, 0, -1), k=rng.choice([1, 2, 30, 300]))) for _ in range(60)]
    texts += ["", None, " \n", "same same same same", "w1 once w2 twice", "twice w1"]
    docs = spark.createDataFrame([(i % 50, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(partitions)
    got = sorted((r.id, r.n_words, round(r.score, 9)) for r in lm.score_documents(docs).collect() if r.n_words)

    split = [(t or "").lower().split() for t in texts]
    all_words, all_pairs = Counter(w for ws in split for w in ws), Counter(p for ws in split for p in zip(ws, ws[1:], strict=False))

    def score(ws):
        counts, pairs = all_words.copy(), all_pairs.copy()
        counts.subtract(ws)
        pairs.subtract(zip(ws, ws[1:], strict=False))
        share = lambda w: (counts[w] or 0.4) / sum(counts.values())
        parts = [math.log(share(ws[0]))]
        for a, b in zip(ws, ws[1:], strict=False):
            parts.append(math.log(pairs[a, b] / counts[a] if pairs[a, b] else 0.4 * share(b)))
        return sum(parts) / len(ws)

    assert got == sorted((i % 50, len(ws), round(score(ws), 9)) for i, ws in enumerate(split) if ws)


def test_rare_words_are_less_likely_than_prose_in_a_large_vocabulary(spark):
    # Made-up prose, and gibberish of words that each stand in one text only, more than 65,536 in all.
    rng = random.Random(7)
    prose = [" ".join(rng.choices(["the", "cat", "sat", "on", "a", "mat"], k=50)) for _ in range(50)]
    gibberish = [" ".join(f"q{i}x{k}" for k in range(2000)) for i in range(40)] + ["zq xv " * 30]
    docs = spark.createDataFrame(list(enumerate(prose + gibberish)), "doc_id long, text string")
    scores = {r.id: r.score for r in lm.score_documents(docs).collect()}
    assert min(scores[i] for i in range(50)) > max(scores[i] for i in range(50, 91)) + 5


def test_packed_numbers_come_back():
    for values in ([], [0], [2**64 - 1, 0, 5]):
        assert lm.unpack(lm.pack(np.array(values, np.uint64))).tolist() == values


def test_texts_without_words_have_no_score(spark):
    docs = spark.createDataFrame([(1, None), (1, " "), (None, "a")], "doc_id long, text string")
    assert sorted((r.n_words, r.score) for r in lm.score_documents(docs).collect() if not r.n_words) == [(0, None), (0, None)]
    assert lm.score_documents(docs.limit(0)).count() == 0
