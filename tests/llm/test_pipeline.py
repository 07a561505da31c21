"""The corpus pipeline on a small made-up corpus with odd rows."""

import random

import corpus_pipeline


def test_stages_in_a_row(spark, tmp_path):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["chü", "ßen", "öf", "gra"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randint(1, 5)))
    rows = []
    for i in range(240):
        lang = "aa" if i % 3 else "bb"
        rows.append((i, " ".join(word(lang) for _ in range(40)) + f"\nFollow us {lang}", lang, f"s{i % 7}", 0))
    rows += [(500 + i, rows[1][1] + " x", "aa", f"s{i % 7}", 0) for i in range(20)]
    rows += [(600, None, None, None, None), (None, "12 34", "aa", "s1", 5), rows[3], (601, "", "bb", "s2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids = {r.doc_id for r in docs.collect()}
        if name == "language identification":
            assert not ids & {600, 601, None} and len(ids) >= 255
        elif name == "line deduplication":
            assert docs.where("text LIKE '%Follow us%'").count() == 20  # the copies end in another word
        elif name == "near-duplicate removal":
            assert len([i for i in ids if i >= 500 or i == 1]) == 1 and docs.count() == len(ids)
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.count() > 0 and "token_ids" in final.columns
    assert final.where("size(token_ids) != n_tokens").count() == 0
