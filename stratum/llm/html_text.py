"""Main text of web pages by composite text density.

Every element gets its characters per tag, less for text that mostly links elsewhere.  The
element whose children have the largest densities in sum is the article.  The least density
on its path from the page's body is the threshold for parts of the article beside it.
Elements that name themselves as menus, adverts and the like are left out before that, unless
they hold the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NOT_SHOWN = re.compile(r"\bdisplay\s*:\s*none\b", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that end when one of the named elements begins.
ENDED_BY = {
    "p": {
        "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3",
        "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
    },
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option", "optgroup"},
}
NEVER_TEXT = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
# Words in a class, id or role that mark an element as no part of the article.
NO_ARTICLE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "recommended", "related",
    "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "subscription",
    "toolbar", "widget",
}


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    children: list[Element] = field(default_factory=list)
    begin: int = 0
    end: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    named: bool = False
    plain: int = 0


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(text)} if text else {}


def _closed(token: re.Match) -> bool:
    """Whether a comment or an element of raw text has its end; other tokens are whole."""
    if token[1]:
        return token[0].rstrip(">").rstrip().lower().endswith("</" + token[1].lower())
    return not token[0].startswith("<!--") or token[0].endswith("-->")


def _left_out(tag: str, attributes: dict[str, str], article: bool) -> bool:
    if tag in NEVER_TEXT or (tag == "header" and not article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    hidden = attributes.get("hidden", "false").lower() != "false" or attributes.get("aria-hidden", "").lower() == "true"
    return hidden or NOT_SHOWN.search(attributes.get("style", "")) is not None


def _named(attributes: dict[str, str]) -> bool:
    """Whether class, id or role have a word that marks an element as no part of the article."""
    labels = " ".join(attributes.get(x, "") for x in ("class", "id", "role")).lower()
    return not NO_ARTICLE.isdisjoint(re.split(r"[^a-z]+", labels))


def parse_page(html: str) -> tuple[Element, list[str | None], list[Element]]:
    """Root, text pieces in page order (None between blocks), and elements with their range of pieces.

    Missing end tags are supplied; end tags without a start are ignored.  Every step looks at the
    nearest open elements only, so the time grows with the page's length, however broken it is.
    """
    root = Element("html", None)
    at, pieces, elements, skipped, position = root, [], [root], 0, 0
    stack: list[tuple[str, Element | None]] = [("html", root)]
    blocks, opened = [0], Counter(["html"])  # places of elements in the stack that aren't inline; open elements by tag

    def close(k: int) -> None:
        nonlocal at, skipped
        while len(stack) > k:
            tag, element = stack.pop()
            opened[tag] -= 1
            if blocks[-1] == len(stack):
                blocks.pop()
            if element is None:
                skipped -= 1
            else:
                element.end = len(pieces)
                at = element.parent or root
            if tag not in INLINE and not skipped:
                pieces.append(None)

    def add(text: str) -> None:
        if text and not skipped:
            pieces.append(text)
            size = len(text) if not text.isspace() else 0
            at.chars += size
            if any(t == "a" for t, _ in stack[-4:]):
                at.link_chars += size

    def push(tag: str, element: Element | None) -> None:
        if tag not in INLINE:
            blocks.append(len(stack))
        opened[tag] += 1
        stack.append((tag, element))

    last = html.rfind(">") + 1  # no tag ends behind it
    rest = html[last:].split("<!--")[0]
    for token in TOKEN.finditer(html, 0, last):
        if token.end() == last and not _closed(token):
            rest = ""
        add(unescape(html[position : token.start()]))
        position = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if token[2]:
            if opened[tag] and len(stack) > 1:
                close(next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), len(stack)))
            continue
        if blocks[-1] and tag in ENDED_BY.get(stack[blocks[-1]][0], ()):
            close(blocks[-1])
        if tag not in INLINE and not skipped:
            pieces.append(None)
        if tag in VOID:
            at.tags += 1
            continue
        attributes = _attributes(token[4])
        if skipped or _left_out(tag, attributes, opened["article"] + opened["main"] > 0):
            skipped += 1
            push(tag, None)
            continue
        element = Element(tag, at, begin=len(pieces), tags=1, link_tags=int(tag == "a"), named=_named(attributes))
        at.children.append(element)
        elements.append(element)
        push(tag, element)
        at = element
    add(unescape(html[position:last] + rest))
    close(0)
    return root, pieces, elements


def _drop_named(pieces: list[str | None], elements: list[Element]) -> list[Element]:
    """The elements without those that name themselves as no part of the article; their text is emptied.

    A name may also be that of a wrapper.  So an element stays if it holds the largest article
    or main element, or most of that element's text outside links.  A page with neither counts
    as one article.
    """
    for x in reversed(elements):
        x.plain += x.chars - x.link_chars
        if x.parent:
            x.parent.plain += x.plain
    holders, article = set(), elements[0]
    found = [max((x for x in elements if x.tag == tag and not x.named), key=lambda x: x.plain, default=None) for tag in ("article", "main")]
    for x in filter(None, found):
        article = x if article is elements[0] or x.plain >= article.plain else article
        while x:
            holders.add(id(x))
            x = x.parent
    left, dropped = [], set()
    for x in elements:
        if id(x.parent) in dropped:
            dropped.add(id(x))
        elif x.named and x.tag not in ("html", "body", "article", "main") and id(x) not in holders and not (
            article.begin <= x.begin and x.end <= article.end and 2 * x.plain > article.plain
        ):
            dropped.add(id(x))
            pieces[x.begin : x.end] = [""] * (x.end - x.begin)
        else:
            left.append(x)
    for x in left:
        x.children = [c for c in x.children if id(c) not in dropped]
    return left


def _weigh(elements: list[Element]) -> None:
    """Set each element's density: characters per tag, lowered by its share of link text and link tags."""
    for x in reversed(elements):
        if x.parent:
            x.parent.chars += x.chars
            x.parent.tags += x.tags
            x.parent.link_chars += x.link_chars
            x.parent.link_tags += x.link_tags
    root = elements[0]
    usual = root.link_chars / max(1, root.chars)
    for x in elements:
        if x.chars:
            plain = max(1, x.chars - x.link_chars)
            base = log(x.chars / plain * x.link_chars + usual * x.chars + e)
            ratio = x.chars / max(1, x.link_chars) * max(1, x.tags) / max(1, x.link_tags)
            x.density = x.chars / max(1, x.tags) * max(0.0, log(max(ratio, 1.0)) / max(base, 1e-9))


def main_text(html: str | None) -> str:
    """The article's text: white space inside a block becomes one space, and so do breaks between blocks."""
    if not html:
        return ""
    root, pieces, elements = parse_page(html)
    elements = _drop_named(pieces, elements)
    _weigh(elements)
    best = max(elements, key=lambda x: sum(c.density for c in x.children if c.tag not in INLINE) or x.density / 2)
    path = [best]
    while path[-1].parent and path[-1].tag != "body":
        path.append(path[-1].parent)
    threshold = min(x.density for x in path)
    beside = (x for below, above in zip(path, path[1:], strict=False) for x in above.children if x is not below)
    kept = [best, *(x for x in beside if x.chars and x.density >= threshold)]
    blocks: list[str] = []
    for x in sorted(kept, key=lambda x: x.begin):
        block: list[str] = []
        for piece in [*pieces[x.begin : x.end], None]:
            if piece is not None:
                block.append(piece)
            elif block:
                blocks.extend("".join(block).split())
                block = []
    return " ".join(blocks)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page; a page without html has an empty text.

    Pages are parsed one by one; repeated rows give equal rows and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                texts = [main_text(html.as_py()) for html in part["html"]]
                columns = [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, sf_dir, "pages"))
