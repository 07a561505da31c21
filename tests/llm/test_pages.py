"""Main texts of pages that are made up for the test."""

from dropwatch.llm.pages import main_texts, read_page


def texts_of(spark, rows):
    return {r.id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_article_without_its_surroundings(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- x --><div class="ad">Buy</div>
    <article><h1>Caf&eacute; &lt;b&gt;</h1><p><b>One<br>two <i>th</i>ree<br><p>Four&nbsp; five
     six</p><aside>Side</aside><ul><li>a<li>b</ul><form>Send <input name=x></form><p>a < b</p><div class='reader-comments'><p>First!</p></div></article>
    <div id="comments">Me too</div><footer>&copy; us</footer>"""
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "x", ""), (4, "http://a.example/4", "<p>No host text"), (None, "http://a.example/1", page)]
    want = "Café <b>\nOne two three\nFour five six\na\nb\na < b"
    assert texts_of(spark, rows) == {1: want, 2: "", 3: "", 4: "No host text", None: want}


def test_template_of_a_host_is_left_out_where_no_article_is_marked(spark):
    page = "<body><div>Welcome to our site</div><div><p>Text {0} of its own</p><p>More {0}</p></div><div>All prices in euros</div></body>"
    rows = [(i, f"https://shop.example:8080/{i}", page.format(i)) for i in range(6)] + [(10, "https://other.example/", page.format(10))]
    got = texts_of(spark, rows)
    assert [got[i] for i in range(6)] == [f"Text {i} of its own\nMore {i}" for i in range(6)]
    assert got[10] == "Welcome to our site\nText 10 of its own\nMore 10\nAll prices in euros"


def test_broken_markup_ends():
    for page in ("<" * 5000, "<p " * 5000, "<a b='" * 3000, "</div>" * 3000, "<div>" * 3000 + "x", "<script>" + "x<" * 3000):
        read_page(page)
    assert read_page("<div>" * 3000 + "x")[1][0].text == "x"


def test_texts_that_a_host_repeats_inside_its_articles_are_left_out(spark):
    page = "<body><article><h1>Title {0}</h1><p>Text {0}</p><div><p>Get our letter every week</p></div></article></body>"
    rows = [(i, f"https://news.example/{i}", page.format(i)) for i in range(6)]
    same = "<body><article><p>One article</p></article><footer>{0}</footer><div>{0}</div></body>"
    rows += [(10 + i, f"https://one.example/?{i}", same.format(i)) for i in range(4)]
    assert texts_of(spark, rows) == {i: f"Title {i}\nText {i}" for i in range(6)} | {10 + i: "One article" for i in range(4)}


def test_names_around_an_article_do_not_hide_it():
    article = "<article class='post comments-open'><p>Text</p><div class='entry has-sidebar'>More</div><div class='share'>Share</div></article>"
    for start in ("<div class='content-sidebar-wrap'>", "<div class='layout has-sidebar'>", "<div class=sidebar>", "<form id=page>", "<main class=widget>", "<main><div class=widget>"):
        assert [b.text for b in read_page(start + article)[1] if b.in_article] == ["Text", "More"], start
    comments = "<div id=comments><article class=comment-body>First!</article></div>"
    assert [b.text for b in read_page(f"<main>{article}{comments}</main>")[1]] == ["Text", "More"]
    assert read_page(f"<aside>{article}</aside>")[1] == []


def test_formulas_are_part_of_their_line():
    page = "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be prime</p></article>"
    assert [b.text for b in read_page(page)[1]] == ["Let x=2 be prime"]
