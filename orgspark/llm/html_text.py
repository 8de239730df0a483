"""Main text of web pages by tree scoring.

Every paragraph gives points for its length and commas to the elements around it, the fewer the further out
they are. An element's points count only for the share of its text that is not in links. The best element, or the
article or main element around it, is the article; headings, paragraphs and sections with few links beside it belong
to it, and so do other siblings that score well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.llm import tables

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PART = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
# Elements whose content is not text of the page.
HIDDEN = frozenset("script style noscript template title textarea iframe object svg math canvas audio video select".split())
# Of these, the ones in which markup means nothing: only their own closing tag ends them.
RAW = frozenset("script style textarea title iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements, and words in the class, id or role of elements, that hold no part of an article.
ASIDE = frozenset("nav footer aside form button dialog menu fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice notices popup promo promotion related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, the ones for what readers write, which can be longer than the article.
REPLY_WORDS = frozenset("comment comments disqus replies reply respond".split())
# Words that say where such an element stands or what it is made of. Any other word in a name, as in related-work or
# share-price, speaks of the text itself.
PLAIN_WORDS = frozenset(
    "area article articles banner bar block body bottom box btn button buttons col column container content entry footer form head header icon icons inner item items "
    "left link links list main media message navigation outer overlay page panel panels post posts primary right secondary section side signup site slot sticky story "
    "stories thread top unit widget widgets wrap wrapper".split()
)
# Parts of a name such as no-sidebar or comments-open, which tells how a page is set up and not what an element holds.
_WITH, _STATE = frozenset("has no with without".split()), frozenset("open opened closed enabled disabled".split())
# Elements that an opening tag of the same kind closes, and how far out that reaches.
CLOSES = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
# Elements that belong to the article beside them unless more than this share of their text is in links.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote section ul ol dl table figure".split())
MOST_LINKED = 0.3


@dataclass
class Node:
    tag: str
    parent: int
    aside: bool
    words: frozenset[str] = frozenset()
    points: float = 0.0
    chars: int = 0
    linked: int = 0


@dataclass
class Page:
    """The elements of a page, each after its parent, and its blocks of text: (element, text)."""

    nodes: list[Node] = field(default_factory=lambda: [Node("", -1, False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    links: list[str] = field(default_factory=list)


def _aside_words(attributes: str) -> frozenset[str]:
    """The words in class, id and role that speak of an element outside the article."""
    found = set()
    for name in " ".join(x.strip("\"'") for x in _NAMED.findall(attributes)).split():
        parts = [w.lower() for w in _PART.split(name) if w]
        if not all(w in ASIDE_WORDS or w in PLAIN_WORDS or w in _WITH or w in _STATE or len(w) < 3 for w in parts):
            continue
        for word, after in zip(parts, [*parts[1:], ""]):
            if word in _WITH:
                break
            if word in ASIDE_WORDS and after not in _STATE:
                found.add(word)
    return frozenset(found)


def parse(source: str) -> Page:
    """Reads markup as browsers do in the main: unclosed and misplaced tags are tolerated."""
    page, open_, parts = Page(), [0], []
    linked, at, hidden, place = 0, 0, "", 0

    def text(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(piece)
            if any(page.nodes[i].tag == "a" for i in open_[-4:]):
                linked += len(piece)

    def close_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if joined:
            owner = next(i for i in reversed(open_) if page.nodes[i].tag not in INLINE)
            page.blocks.append((owner, joined))
            page.nodes[owner].chars += len(joined)
            page.nodes[owner].linked += min(linked, len(joined))
        parts.clear()
        linked = 0

    while m := _TOKEN.search(source, place):
        place = m.end()
        if not hidden:
            text(source[at : m.start()])
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name or (hidden and (name != hidden or not (m[1] or m[4]))):
            continue
        if hidden:
            hidden = ""
            continue
        if name == "br":
            text(" ")
        if name not in INLINE and name not in HIDDEN:
            close_block()
        if m[1] or m[4]:
            level = next((k for k in range(len(open_) - 1, 0, -1) if page.nodes[open_[k]].tag == name), 0)
            if level and (name not in INLINE or all(page.nodes[i].tag in INLINE for i in open_[level:])):
                del open_[level:]
            continue
        attributes = m[3] or m[6] or ""
        if name in HIDDEN:
            if name in RAW:
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(source, place)
                at = place = end.end() if end else len(source)
            else:
                hidden = "" if attributes.endswith("/") else name
            continue
        if name in VOID:
            continue
        if name == "a" and (link := re.search(r"""\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", attributes, re.I)):
            page.links.append(html.unescape(link[1].strip("\"'")))
        if name not in INLINE:  # a new block ends an open paragraph, and an item the one before it
            for k in range(len(open_) - 1, 0, -1):
                tag = page.nodes[open_[k]].tag
                if tag == "p" or tag == name and name in CLOSES:
                    del open_[k:]
                    break
                if tag not in INLINE and (name not in CLOSES or tag in CLOSES[name]):
                    break
        above = page.nodes[open_[-1]]
        inside = any(page.nodes[i].tag in ("article", "main") for i in open_)
        aside = above.aside or name in ASIDE or name == "header" and not inside
        page.nodes.append(Node(name, open_[-1], aside, _aside_words(attributes) if attributes else frozenset()))
        open_.append(len(page.nodes) - 1)
    if not hidden:
        text(source[at:])
    close_block()
    return page


def _mark_named(page: Page) -> None:
    """Sets aside what the words in class, id or role say, but no element around the article itself.

    That is one that holds the page's first article or main element or, on a page without any, most of the text in
    paragraphs.
    """
    nodes = page.nodes
    around, i = set(), next((i for i, n in enumerate(nodes) if n.tag in ("article", "main") and not n.aside and not n.words), 0)
    if i:
        while i >= 0:
            around.add(i)
            i = nodes[i].parent
    elif any(n.words for n in nodes):
        chars = [0] * len(nodes)
        for owner, block in page.blocks:
            if nodes[owner].tag == "p" and not nodes[owner].aside:
                chars[owner] += len(block)
        for i in range(len(nodes) - 1, 0, -1):
            chars[nodes[i].parent] += chars[i]
        around = {i for i, n in enumerate(nodes) if 2 * chars[i] > chars[0] and n.tag != "p" and not n.words & REPLY_WORDS}
    for i, n in enumerate(nodes[1:], 1):
        named = n.words and i not in around and n.tag not in ("html", "body", "article", "main")
        n.aside = n.aside or nodes[n.parent].aside or bool(named)


def _enclosing(nodes: list[Node], i: int, tag: str) -> int:
    """The outermost element ``tag`` that is ``i`` or holds it, or 0."""
    found = 0
    while i > 0:
        found, i = i if nodes[i].tag == tag else found, nodes[i].parent
    return found


def main_text(source: str | None) -> str:
    """The article of a page, blocks parted by an empty line; empty if the page holds no text outside its surroundings."""
    page = parse(source or "")
    _mark_named(page)
    nodes = page.nodes
    for owner, block in page.blocks:
        node = nodes[owner]
        if node.aside:
            continue
        points, share = 1 + block.count(",") + min(len(block) / 100, 3), 1.0
        # A paragraph's points start at the element around it; text that stands free in a container counts for that.
        up = node.parent if node.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "li", "blockquote", "td") and node.parent > 0 else owner
        for _ in range(4):
            if up < 0:
                break
            nodes[up].points += points * share
            share, up = share / 2, nodes[up].parent
    for node in reversed(nodes):  # children follow their parents
        if node.parent >= 0:
            nodes[node.parent].chars += node.chars
            nodes[node.parent].linked += node.linked
    scores = [0.0 if n.aside else n.points * (1 - n.linked / max(n.chars, 1)) for n in nodes]
    best = max(range(len(nodes)), key=lambda i: (scores[i], -i))
    if scores[best] <= 0:
        return ""
    top = _enclosing(nodes, best, "article") or _enclosing(nodes, best, "main") or best
    kept = {top}
    for i, n in enumerate(nodes):
        if i and n.parent == nodes[top].parent:
            written = n.tag in TEXTUAL and n.linked <= MOST_LINKED * n.chars
            if written or scores[i] >= max(10, scores[best] / 5):
                kept.add(i)
    for i, n in enumerate(nodes):
        if n.parent in kept and not n.aside:
            kept.add(i)
    return "\n\n".join(block for owner, block in page.blocks if owner in kept and not nodes[owner].aside)


def extract_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of ``pages`` with ``text``, the main text of the column html, and its length n_chars.

    NULL, empty and textless pages give an empty text. Repeated rows are extracted each.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names=[*keep, "text"])

    schema = pages.select(*keep).schema.add("text", "string")
    return pages.select("html", *keep).mapInArrow(work, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(tables.read(spark, folder, "pages"))
