import time

import pytest

from stratum.llm.html_text import extract_pages, main_text

LONG = "Words of the article go on for a while, so that this block is dense enough to stand out from all menus."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no</p>";</script></head><body>
    <header><a href="/">Site</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><!-- <p>x</p> -->
    <div class="cookie-notice">We use cookies on this site, and tell you so at length before you can read on here.</div>
    <article><h1>Caf&eacute; &amp; co</h1><p><b>{LONG}<br>line two<p>{LONG}\n  a <i>b</i>c<form>Your name <input></form>
    <div class='ad top'>Buy now</div><p>x &lt; y&#x21;</p><style>p{{}}</style><section id="comments"><p>{LONG}</p></section></article>
    <aside>{LONG}</aside><footer>&copy; all</footer></body></html>"""
    assert main_text(page) == f"Café & co {LONG} line two {LONG} a bc x < y!"


def test_pages_without_semantic_elements():
    menu = "".join(f'<li><a href="/{i}">Entry {i} of a menu</a></li>' for i in range(20))
    page = f"<body><div><ul>{menu}</ul></div><div><div><p>{LONG}</p><p>{LONG}</p><p>short</p></div></div><div><a href=x>About us</a></div>"
    assert main_text(page) == f"{LONG} {LONG} short"


def test_article_in_sections():
    def section(size):
        return "<section>" + f"<p>{(LONG * 3)[:size]}</p>" * 3 + "</section>"

    menu = "".join(f'<li><a href="/{i}">Entry {i} of a menu</a></li>' for i in range(20))
    page = f"<body><ul>{menu}</ul><div>{section(300)}{section(280)}</div></body>"
    assert main_text(page) == " ".join([(LONG * 3)[:300]] * 3 + [(LONG * 3)[:280]] * 3)


@pytest.mark.parametrize("wrapper", ['class="content-sidebar-wrap"', 'class="overflow-hidden"', 'style="overflow: hidden"', 'data-id="menu"'])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_with_telling_names(wrapper, tag):
    page = f"""<body><div class="ad">{LONG} {LONG} {LONG}</div><div {wrapper}><{tag}><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></{tag}>
    <div class="sidebar">Other things</div></div><div hidden>{LONG}</div><div style="display: none">{LONG}</div></body>"""
    assert main_text(page) == " ".join([LONG] * 4)


def test_odd_pages(spark):
    pages = [None, "", "   ", "plain text", "<p>a<p>b", "</div></p><b>x", "<p class='a\" b>t</p>", "<!-- open <p>x", "<script>x"]
    pages += ["<p>a</p><!-- open", "<p>a</p> b <c", "<p>a</p><script>b</p> c", "a<!-- b --> c"]
    texts = ["", "", "", "plain text", "a b", "x", "t", "", "", "a", "a b <c", "a", "a c"]
    rows = [(i, None, h, "clash") for i, h in enumerate(pages)] + [(99, "u", "<div>" * 3000 + "deep", "")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert {r.page_id: (r.text, r.n_chars) for r in found} == {**{i: (t, len(t)) for i, t in enumerate(texts)}, 99: ("deep", 4)}


@pytest.mark.parametrize("part", ["<a ", "<b>", "<div>", "<b></i>", '<p class="ad">', "<a href='", "<!--", "<script>", "<li><b>"])
def test_time_grows_with_length(part):
    """A megabyte of made-up broken tags takes about twenty times as long as a twentieth of it."""
    short, long = (part * (n // len(part)) for n in (50_000, 1_000_000))
    started = time.process_time()
    main_text(short)
    middle = time.process_time()
    main_text(long)
    assert time.process_time() - middle < 60 * (middle - started) + 1
