import re

import pytest

from skyledger.llm import html_text as h

# The pages below are made up for the tests.
ARTICLE = "<h1>Bridges &amp; tunnels</h1><p>The first bridge was built of wood, and it <b>burnt</b>\n twice.<br>Then came stone.<p>Nobody remembers&nbsp;the architect of the second one. <a href='/x'>More</a> was never written.</p>"
TEXT = "Bridges & tunnels\nThe first bridge was built of wood, and it burnt twice. Then came stone.\nNobody remembers the architect of the second one. More was never written."
MENU = "<ul><li><a href='/a'>News and reports</a><li><a href='/b'>Weather today</a></ul>"

LAYOUTS = {
    "article": f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav>{MENU}</nav><!-- <p>no</p> --><div class='ad'>Buy this now, it is cheap.</div><article>{ARTICLE}</article><footer>&copy; us</footer>",
    "classes": f"<body><div id=top-menu>{MENU}</div><div class='layout with-sidebar'><div class='post post-17'>{ARTICLE}</div><div class='sidebar'><p>Subscribe to our long and friendly letter, every week.</p></div></div>",
    "title apart": f"<div class=wrap>{ARTICLE.replace('<p>', '<div class=body><p>', 1)}</div></div><div class='cookie-notice'><p>We use cookies, as everybody does these days.</p></div>",
    "comments": f"<main><article>{ARTICLE}</article><section id='comments'><article class=comment><p>{'I do not agree with any of this at all. ' * 20}</p></article></section></main>",
    "form around all": f"<form action=/x><header><p>Our site, the best of all sites there are</p></header><article><header>{ARTICLE.replace('<p>', '</header><p>', 1)}</article><input value='p'></form>",
    "table": f"<table><tr><td class=nav>{MENU}<td class=text>{ARTICLE}</table>",
    "inline advert": f"<article>{ARTICLE.replace('Nobody', '<span class=ad>Buy!</span>Nobody')}<p hidden>secret</p><p><button>Send</button></p></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    assert h.main_text(LAYOUTS[layout], {}) == TEXT


def test_odd_markup():
    text = lambda source: h.main_text(source, {})
    assert [text(s) for s in ("", "<", "<p></p>", "<script>var x = 1;")] == ["", "<", "", ""]
    assert text("just text, 1 < 2 &lt; 3") == "just text, 1 < 2 < 3"
    assert text("<p title=\"a>b\">one</p></div></div><p>two</x>") == "one\ntwo"
    assert text("<div>" * 50_000 + "deep" + "</b></i></section>" * 50_000) == "deep"
    assert len(text("<article>" + "<p>word and word</p>" * 20_000)) == 20_000 * 14 - 1


def test_host_agrees_on_a_place(spark):
    story = lambda i: f"<div class='box story-{i}'><p>{'A sentence of the story that goes on. ' * 9}</p></div>"
    page = lambda i, other: f"<div class='page'>{story(i)}<div class='more'>{other}</div></div>"
    rows = [(i, f"http://a.example.org/{i}", page(i, "Short remark here.")) for i in range(9)]
    # On this page the other box is longer, yet the host keeps its stories elsewhere.
    rows += [(9, "http://A.example.org/9", page(9, "<p>Another remark that is much longer than it should be.</p>" * 12))]
    rows += [(10, "http://b.example.org/", LAYOUTS["classes"]), (11, None, LAYOUTS["article"]), (12, "http://a.example.org/z", None), (12, "http://a.example.org/z", None), (None, "nothing", "<p>x</p>")]
    pages = spark.createDataFrame([(*r, "t", 1) for r in rows], "page_id long, url string, html string, text string, host int")
    got = [(r.page_id, r.url, r.text) for r in h.extract(pages.repartition(4)).collect()]
    expected = ("A sentence of the story that goes on. " * 9).strip()
    assert sorted(got, key=str) == sorted([(i, u, expected if i is not None and i < 10 else {10: TEXT, 11: TEXT, 12: "", None: "x"}[i]) for i, u, _ in rows], key=str)
    assert h.extract(pages.limit(0)).count() == 0


def test_test_pages_lose_nothing_of_their_articles(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    got = {r.page_id: r for r in h.extracted_pages(spark, f"{data_root}/sf0.01").collect()}
    sources = pages.collect()
    assert len(got) == len(sources)
    for r in sources:
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(re.sub(r"</?(b|br)>", " ", b).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert got[r.page_id].text == "\n".join(h.html.unescape(b) for b in blocks if b)
        assert got[r.page_id].n_chars == len(got[r.page_id].text)
