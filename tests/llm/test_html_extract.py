"""Main text of small made-up pages."""

import random

from cerrado.llm.html_extract import main_text


def page(body, menu="Home"):
    return (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>{menu}</a></ul></nav>"
        f"<!-- x --><div class=\"ad\">Buy</div><article>{body}</article><footer>&copy; me</footer></body></html>"
    )


CASES = {
    "<h1>A &amp;  B</h1>\n<p><b>one</b>two<br>three<p>four": "A & B onetwo three four",
    "<p>a<aside>side</aside>b<form>x<input></form><section id='comments'><p>no</p></section></p>c": "a b c",
    "x &lt;b&gt; 1 < 2 <a title='>'>link</a>&am": "x <b> 1 < 2 link&am",
    "": "",
    "<div><p>deep</div><div class='lead adverse'>kept</div><script>if (a<b) {}</script>": "deep kept",
}


def test_pages(spark):
    rows = [(i, f"http://h{i % 2}.org/{i}", page(body), "x") for i, body in enumerate(CASES)]
    rows += [(90, None, None, "x"), (91, "http://h0.org/", "", "x"), (92, "http://h0.org/", "just text", "x"), (93, "u://plain.org", "<div id=menu>m</div><div><p>long enough text</div>", "x")]
    out = {r.page_id: r.main_text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, slot string")).collect()}
    assert out == {**dict(enumerate(CASES.values())), 90: "", 91: "", 92: "just text", 93: "long enough text"}


def test_template_finds_the_slot_without_named_elements(spark):
    def plain(i):
        return f"<html><body><div><p>Top</div><div><div>Text {i} " + "word " * 30 + "</div></div></body></html>"

    pages = spark.createDataFrame([(i, "http://a.b/", plain(i)) for i in range(5)], "page_id long, url string, html string")
    assert {r.page_id: r.main_text for r in main_text(pages).collect()} == {i: f"Text {i} " + " ".join(["word"] * 30) for i in range(5)}
    assert main_text(pages.limit(0)).collect() == []


def test_names_of_wrappers_do_not_drop_the_article(spark):
    def wrapped(i):
        return (
            f'<html><body class="home has-sidebar"><div class="page no-sidebar"><div class="share">Send {i}</div>'
            f'<article class="post no-comments"><p>Text {i}</p></article></div></body></html>'
        )

    def plain(i):
        once = '<div class="notice">Mind the gap</div>' if i == 2 else ""
        return f'<html><body class="menu"><div class="has-sidebar"><div class="ad">Buy {i}</div><p>A longer text of page {i}</p>{once}</div></body></html>'

    rows = [(i, "http://a.b/", wrapped(i)) for i in range(4)] + [(10 + i, "http://c.d/", plain(i)) for i in range(8)]
    out = {r.page_id: r.main_text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    texts = {10 + i: f"A longer text of page {i}" for i in range(8)}
    assert out == {**{i: f"Text {i}" for i in range(4)}, **texts}


def test_headers_go_outside_the_article_only(spark):
    bare = "<body><header><p>Site {0}</p></header><div><p>Words of page {0}</p></div></body>"
    named = "<body><header>Site {0}</header><article><header><h1>Title {0}</h1></header><p>Words</p></article></body>"
    rows = [(i, "http://a.b/", bare.format(i)) for i in range(4)] + [(10 + i, "http://c.d/", named.format(i)) for i in range(4)]
    out = {r.page_id: r.main_text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {**{i: f"Words of page {i}" for i in range(4)}, **{10 + i: f"Title {i} Words" for i in range(4)}}


def test_comments_go_on_hosts_of_any_size(spark):
    def commented(i):
        # Made-up comments, longer than the article and marked up as articles themselves.
        return f"<body><article><p>Text {i}</p></article><div class='comments'><article>{'I agree. ' * 20}</article></div></body>"

    def plain(i):
        return f"<body><div><p>A longer text of page {i}</p><div class='comment'>I agree</div></div></body>"

    rows = [(100 * n + i, f"http://h{n}.org/", commented(i)) for n in (1, 2, 8) for i in range(n)]
    rows += [(1000 + 100 * n + i, f"http://p{n}.org/", plain(i) if i == 0 else plain(i).replace("I agree", "")) for n in (1, 2, 8) for i in range(n)]
    out = {r.page_id: r.main_text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {r[0]: f"Text {r[0] % 100}" if r[0] < 1000 else f"A longer text of page {r[0] % 100}" for r in rows}


def test_paragraph_that_all_articles_share_stays(spark):
    rows = [(i, "http://a.b/", f"<body><p>Top</p><article><p>Text {i}</p><p>Our motto</p></article></body>") for i in range(6)]
    out = {r.page_id: r.main_text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {i: f"Text {i} Our motto" for i in range(6)}


def test_template_texts_against_whole_vectors(spark):
    """Texts go if most pages share them and another text or container is on the same pages as often."""
    rng = random.Random(4)
    lines = [f"line {n}" for n in range(12)]
    often = [rng.choice([0.4, 0.7, 1.0]) for _ in lines]
    pages = [[line for line, share in zip(lines, often, strict=True) if rng.random() < share] + [f"own {i}"] for i in range(15)]
    vector = {line: tuple(line in page for page in pages) for line in lines}
    everywhere = (True,) * len(pages)
    shared = [v for v in vector.values() if 2 * sum(v) > len(pages)] + [everywhere]
    template = {line for line, v in vector.items() if 2 * sum(v) > len(pages) and shared.count(v) > 1}
    assert 0 < len(template) < len(lines)
    rows = [(i, "http://a.b/", "<body>" + "".join(f"<p>{line}</p>" for line in page) + "</body>") for i, page in enumerate(pages)]
    out = {r.page_id: r.main_text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {i: " ".join(line for line in page if line not in template) for i, page in enumerate(pages)}
