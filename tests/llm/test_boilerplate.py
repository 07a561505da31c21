"""Removal of lines that many made-up sites share."""

from dropwatch.llm.boilerplate import remove_shared_lines


def test_lines_of_many_sites_go_and_copied_documents_stay(spark):
    rows = [(i, f"site{i}", f"own text {i}\n Notice to all \nmore {i}\n\nAgain {i}") for i in range(6)]
    rows += [(10 + i, f"site{i}", "A document\nthat was copied\nto every site") for i in range(6)]
    rows += [(20 + i, "site1", f"start {i}\nOnly here\nend {i}") for i in range(9)]
    rows += [(30 + i, f"site{i}", f"b {i}\nFour sites\ne {i}") for i in range(4)] + [(34, None, "b\nFour sites\ne"), (40, "site1", None), (41, "site1", ""), (None, None, "Notice to all")]
    docs = spark.createDataFrame(rows, "lines_removed long, source string, text string")
    cleaned = remove_shared_lines(docs)
    assert cleaned.columns == ["lines_removed", "source", "text", "_lines_removed"]
    got = {r.lines_removed: (r.text, r._lines_removed) for r in cleaned.collect()}
    want = {r[0]: (r[2], 0) for r in rows} | {i: (f"own text {i}\nmore {i}\n\nAgain {i}", 1) for i in range(6)} | {None: ("", 1)}
    assert got == want
    assert remove_shared_lines(docs.limit(0)).count() == 0


def test_lines_between_the_same_neighbours_count_on_every_site(spark):
    footer = "\n\nFooter one\nFooter two\nFooter three\n\nAll rights kept\n"
    rows = [(i, f"site{i}", f"own text {i}{footer}") for i in range(5)]
    # Every text has a copy on the site whose name sorts first.
    rows += [(10 + i, site, f"start {i}\nTold twice\nend {i}") for i in range(5) for site in ("a", f"site{i}")]
    rows += [(20 + i, f"site{i % 4}", f"start {i}\nFour sites\nend {i}") for i in range(12)]
    cleaned = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    want = {i: f"own text {i}\n\n\n" for i in range(5)} | {10 + i: f"start {i}\nend {i}" for i in range(5)} | {r[0]: r[2] for r in rows[-12:]}
    assert {r.doc_id: r.text for r in cleaned.collect()} == want


def test_clashing_column_names_stay(spark):
    rows = [(f"site{i}", f"own {i}\nNotice", i, "a", "b") for i in range(5)]
    docs = spark.createDataFrame(rows, "source string, text string, text_key int, found_key string, found_lines string")
    cleaned = remove_shared_lines(docs).orderBy("text_key").collect()
    assert [tuple(r) for r in cleaned] == [(f"site{i}", f"own {i}", i, "a", "b", 1) for i in range(5)]
