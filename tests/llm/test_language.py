"""Language identification on languages made up from different syllables."""

import random

from dropwatch.llm.language import fit, identify, keep_identified

SYLLABLES = {"aa": ["ka", "lo", "mi", "ter", "sun"], "bb": ["ée", "chü", "ßen", "öf", "gra"], "cc": ["日本", "語の", "文字", "です", "ます"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognized(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, lang, rng.randint(5, 60)), lang, 0.5) for i, lang in enumerate(list(SYLLABLES) * 80)]
    train = spark.createDataFrame(rows[:150], "doc_id long, text string, lang string, lang_score double")
    odd = [(900, None, "aa", None), (901, "12 ... 3", None, None), (None, text(rng, "bb", 20), "bb", None), (902, "", "aa", None)]
    found = identify(spark.createDataFrame(rows[150:] + odd, train.schema), fit(train))
    assert found.columns == ["doc_id", "text", "lang", "lang_score", "lang_pred", "_lang_score", "lang_rejected"]
    got = found.collect()
    known = [r for r in got if r.doc_id not in (900, 901, 902)]
    assert sum(r.lang_pred == r.lang for r in known) >= 0.98 * len(known)
    assert all(0 <= r._lang_score <= 1 for r in got)
    assert all((r.lang_pred, r._lang_score, r.lang_rejected) == ("und", 0, True) for r in got if r.doc_id in (900, 901, 902))
    kept = keep_identified(train)
    assert kept.columns == train.columns and kept.count() >= 149


def test_without_labels_nothing_is_recognized(spark):
    docs = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    assert fit(docs) is None
    assert identify(docs, None).first().lang_pred == "und"


def test_documents_stay_when_none_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 34", None), (3, None, None), (4, "été", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_identified(docs).collect()) == [1, 4]
