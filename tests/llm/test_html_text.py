"""The article is kept whole, without its surroundings. All pages are made up for the test."""

from __future__ import annotations

import pytest

from orgspark.llm.html_text import extract_text, main_text

LONG = "This sentence, which has a few commas, is long enough to count as a part of the story, more or less."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""), ("", ""), ("<html><body></body></html>", ""), ("just text", "just text"),
        (f"<body><nav><a href=x>Home</a></nav><article><h1>T &amp; U</h1><p>{LONG}<p>Short.\n  <b>x</b></article><footer>c</footer>", f"T & U\n\n{LONG}\n\nShort. x"),
        (f"<div class='side-bar sidebar'>{LONG}{LONG}</div><div id=content><p>{LONG}</p><ul><li>one<li>two</ul></div>", f"{LONG}\n\none\n\ntwo"),
        (f"<main><p>{LONG}</p><section class=comments><p>{LONG}</p><p>{LONG}</p></section><form>mail<input></form></main>", LONG),
        (f"<article><p><b>Open bold.<br><p>{LONG}</p><script>var t='</p>';</script><!-- <p>no</p> --><p>a&nbsp;&lt;b</p></article>", f"Open bold.\n\n{LONG}\n\na <b"),
        ("<div class=ad>Buy, buy, buy, now</div><article><p>Tiny.</p></article>", "Tiny."),
        (f"<div><p>{LONG}</p></div><div class='cookie-notice'>We use cookies, lots, of, them</div>", LONG),
        (f"<article><h1>Title</h1><p>{LONG}</p><div class=body>{f'<p>{LONG}</p>' * 10}</div></article>", "\n\n".join(["Title", *[LONG] * 11])),
        (f"<div><h1>Title</h1><section><p>Short.</p></section><section>{f'<p>{LONG}</p>' * 10}</section><ul><li><a href=x>Next</a></ul></div>", "\n\n".join(["Title", "Short.", *[LONG] * 10])),
        (f"<div class='content has-sidebar'><article><p>{LONG}</p></article></div>", LONG),
        (f"<div class='page no-sidebar'><p>{LONG}</p></div><div class='post comments-open'><p>Short.</p></div>", LONG),
        (f"<div class='layout menu'><div class=sidebar><p>Buy</p></div><main class='with-menu'><p>{LONG}</p></main></div>", LONG),
        (f"<div id=social><div><p>{LONG}</p><p>{LONG}</p></div><div class=promo><p>Buy</p></div></div>", f"{LONG}\n\n{LONG}"),
        (f"<div><p>{LONG}</p></div><div class=comments><p>{LONG}</p><p>{LONG}</p></div>", LONG),
        (f"<article><p>{LONG}</p><script>for(i=0;i<n;i++){{if(a<b)c='<!--'}}</script><p>After.</p></article>", f"{LONG}\n\nAfter."),
        (f"<title>x <b</title><script>i<n</script><style>a<b{{}}</style><article><p>{LONG}</p></article><script>never <closed", LONG),
        (f"<article><h2 class=share-price>Price</h2><p class='related-work'>{LONG}</p><section id=social-history><p>Old.</p></section><div class='related-posts'><p>Buy</p></div></article>", f"Price\n\n{LONG}\n\nOld."),
        ("<article><p>If <math><mi>x</mi><mo>&lt;</mo></math> and <svg><text>no</text></svg> then, yes.</p></article>", "If and then, yes."),
        (f'<article><p title="a > b">{LONG}</p><p title="open>{LONG}</p></article>', f"{LONG}\n\n{LONG}"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_whole_table(spark):
    rows = [(1, "u", "<p>é, ü</p>", "x"), (1, "u", "<p>é, ü</p>", "x"), (None, None, None, None), (2, "v", "<p>" + "word " * 100000 + "</p>", "y")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.n_chars) for r in got] == [(1, 4), (1, 4), (None, 0), (2, 499999)]
