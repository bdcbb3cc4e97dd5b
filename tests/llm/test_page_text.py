"""The main text of web pages.  All pages are made up."""

import re

import pytest

from cepdim.llm.markup import text_blocks_of
from cepdim.llm.page_text import PASSAGE, extract_text
from tests.llm.rows import passage

SCHEMA = "page_id long, url string, html string, page string, text long, places int"


def extracted(spark, pages):
    rows = [(i, url, html, "x", 1, 2) for i, (url, html) in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


ARTICLES = {
    '<html class="has-sidebar"><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>'
    '<body><nav><ul><li><a href="/a">A</a><li>B</ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>'
    '<article><h1>Tea &amp; caf&eacute;</h1><p><b>One\n two.<br><p>Three&nbsp;<i>f</i>our</p><aside>Side</aside>'
    '<div class="comment-list"><p>Nice</p></div></article><footer>&copy; us</footer></body></html>':
        "Tea & café\nOne two.\nThree four",
    '<form id="page"><header><h1>Site</h1></header><main><header><h1>Kept?</h1></header><article>'
    '<header><h1>Title</h1></header>Text</article></main></form>': "Title\nText",
    "<main><p>In main</p></main><div>after</div>": "In main\nafter",
    '<article><table><tr><td>1<td>2<tr><td>3</table><a title="1 > 0">x</a> < y</article>': "1 2\n3\nx < y",
    '<div class="related"><article>Other</article></div><p title="a>b": One <p>Two</p> <a href="': "Two",
    '<section id="comments"><article class="comment">Hi</article></section><article class="post comments-open">Yes</article>': "Yes",
    "<p>5 < 6 <article>": "5 < 6",
    "<script>never closed <p>text": "",
    "": "",
    None: "",
    "plain &lt;b&gt; text": "plain <b> text",
    "<div>" * 20_000 + "deep" + "</i></div>" * 20_000: "deep",
    "<article>" + "long word " * 100_000: ("long word " * 100_000).strip(),
    "<a <" * 100_000: "",
}


def test_articles_of_single_pages(spark):
    pages = [(f"https://h{i}.example/", html) for i, html in enumerate(ARTICLES)]
    got = extracted(spark, pages)
    for text, (html, expected) in zip(got, ARTICLES.items()):
        assert text == expected, (html or "")[:200]


def without_repeats(pages):
    """Per page of plain ``p`` blocks: those of which fewer than half the words are in a passage of another page."""
    words = [[word for block in blocks for word in block.split()] for blocks in pages]
    out = []
    for i, blocks in enumerate(pages):
        others = {tuple(w[k : k + PASSAGE]) for j, w in enumerate(words) if pages[j] != blocks for k in range(len(w))}
        covered = set()
        for k in range(len(words[i])):
            if tuple(words[i][k : k + PASSAGE]) in others:
                covered.update(range(k, k + PASSAGE))
        at, kept = 0, []
        for block in blocks:
            size = len(block.split())
            if 2 * len(covered & set(range(at, at + size))) < size:
                kept.append(block)
            at += size
        out.append("\n".join(kept or blocks))
    return out


@pytest.mark.parametrize("few", [True, False])
def test_what_a_host_repeats_goes_where_no_markup_names_it(spark, few, monkeypatch):
    if not few:
        monkeypatch.setattr("cepdim.llm.page_text.FEW_PAGES", 0)
    menu, notice = ["Home", "News of today", "About", "Jobs"], "We store small files to count you"
    pages = [[*menu, passage(i, 40), notice + f" {i}", f"Only here {i}", passage(i % 3, 3)] for i in range(12)]
    pages += [pages[0], [notice], ["Home", notice], menu + [passage(3, 39)]]
    html = ["".join(f"<p>{block}</p>" for block in blocks) for blocks in pages]
    same_host = [(f"http://a@Site.example:80/{i}", page) for i, page in enumerate(html)]
    got = extracted(spark, [*same_host, ("http://other.example", html[1])])
    assert got == without_repeats(pages) + ["\n".join(pages[1])]
    assert got[1] == f"{passage(1, 40)}\nOnly here 1"


def test_articles_stay_though_other_pages_copy_them(spark):
    page = f"<div>{passage(1, 20)}</div><article><p>{passage(2, 50)}</p></article>"
    got = extracted(spark, [("http://a.example/1", page), ("http://a.example/2", page + "<p>" + passage(3, 9))])
    assert got[1] == f"{passage(2, 50)}\n{passage(3, 9)}"


def test_no_pages(spark):
    assert extracted(spark, []) == []


def test_elements_never_closed_take_no_quadratic_time():
    assert text_blocks_of("<li><b>" * 50_000 + "x") == [(1, "x")]
    assert re.fullmatch("x*", text_blocks_of('<a b="' * 100_000 + ">" + "x")[0][1])
