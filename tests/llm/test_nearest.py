"""Nearest vectors against all inner products, on made-up vectors."""

import numpy as np

from dropwatch.llm.nearest import nearest


def test_best_scores_match_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (600, 40)).round(2)
    vectors[100:120] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist())]  # a repeated row
    rows += [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40), (904, [9.0, 9.0]), (905, [1.0, 1.0]), (None, vectors[0].tolist()), (906, [3e9] * 2)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = nearest(table, table.where("id % 50 = 0 OR id > 900"), 5)
    got = sorted((r.query_id, r["rank"], r.id, r.score) for r in found.collect())
    whole = np.floor(256 * vectors).astype(int)
    want = []
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    small = {904: [2304, 2304], 905: [256, 256], 906: [768 * 10**9] * 2}
    for q, v in small.items():
        best = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in small.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
    assert nearest(table.limit(0), table).count() == 0


def test_empty_vectors_score_zero_with_each_other(spark):
    table = spark.createDataFrame([(50, []), (2, []), (7, []), (100, [1.0]), (3, [2.0])], "id long, vector array<double>")
    found = nearest(table, table.where("id % 50 = 0"), 5).collect()
    assert sorted((r.query_id, r["rank"], r.id, r.score) for r in found) == [(50, 1, 2, 0), (50, 2, 7, 0), (100, 1, 3, 256 * 512)]
