"""Main text of web pages by scoring the page's tree.

Every paragraph gives points for its length and commas to the elements around it,
half as many with each level up. An element's points are discounted by the share
of its text that is links. The best container is kept with those siblings that
score close to it or read like prose; menus, adverts, forms and comments are left
out wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from doccorpus.llm.common import map_texts

# A tag ends at the next "<" at the latest, so that markup that is never closed is looked at once.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*)(?P<attrs>(?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^<>]*>""",
    re.DOTALL,
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

# Elements whose content is no page text at all; it is skipped without being parsed.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "xmp", "noembed", "noframes"}
# Elements that are never part of an article.
APART = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "object", "canvas", "fieldset"}
# Words in class, id or role that mark the same, if the rest of the name only says where or what kind of box it is.
# So "left-sidebar" is a sidebar, and "has-sidebar" is not.
APART_NAMES = set(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored sponsors promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs header masthead footer sidebar aside widget widgets comment comments commentlist disqus respond replies "
    "reply discussion cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login search share "
    "sharing social related recommended pagination pager toolbar complementary contentinfo dialog".split()
)
BOX_NAMES = set(
    "top bottom left right main site global page primary secondary inner outer wrapper wrap container box area list section block slot "
    "unit bar links buttons button item items posts articles content form body text thread".split()
)
BLOCKS = {
    "p", "div", "article", "section", "main", "body", "html", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt",
    "dd", "blockquote", "pre", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "figure", "figcaption", "address",
    "hr", "details", "summary", "center", "hgroup", *APART,
}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A start tag that ends an open element of the other kinds, as browsers do.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}


class Element:
    __slots__ = ("tag", "parent", "apart", "named", "order", "points", "length", "linked", "article", "kept")

    def __init__(self, tag: str, parent: Element | None, apart: bool, named: bool, order: int):
        self.tag, self.parent, self.apart, self.named, self.order = tag, parent, apart, named, order
        self.points, self.length, self.linked = 0.0, 0, 0
        self.article = tag in ("article", "main") and not named or bool(parent and parent.article)
        self.kept = False

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0


def _named_apart(attrs: str) -> bool:
    """Whether a whole class name, id or role says that the element is no part of the article."""
    for names in NAMED.findall(attrs):
        for name in "".join(names).lower().split():
            words = {w.rstrip("0123456789") for w in re.split(r"[-_]+", name)} - {""}
            if words & APART_NAMES and words <= APART_NAMES | BOX_NAMES:
                return True
    return False


class EndTags:
    """Where the end tags are that match the start tags of each kind; every kind is looked up once."""

    def __init__(self, page: str):
        self.page = page
        self.found: dict[str, dict[int, int]] = {}

    def after(self, tag: str, at: int) -> int:
        """Just past the end tag that matches a start tag of ``tag`` ending at ``at``; ``at`` if there is none."""
        if tag not in self.found:
            opened, ends = [], {}
            for m in re.compile(rf"<(/?){re.escape(tag)}(?![^\s/<>])[^<>]*>", re.IGNORECASE).finditer(self.page):
                if not m[1]:
                    opened.append(m.end())
                elif opened:
                    ends[opened.pop()] = m.end()
            self.found[tag] = ends
        return self.found[tag].get(at, at)


def _blocks(page: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """The page's elements, outer ones first, and its blocks in order: the element that holds each, its text, and how much of it is links."""
    top = Element("", None, False, False, 0)
    elements, opened, ends = [top], Counter(), EndTags(page)
    out: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    links = linked = 0  # open links; characters inside them in this block

    def close_block() -> None:
        nonlocal linked
        if parts:
            if not top.apart and (text := " ".join(html.unescape("".join(parts)).split())):
                out.append((top, text, min(linked, len(text))))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not top.apart:
            parts.append(text)
            linked += len(text) if links else 0

    def leave() -> None:
        nonlocal top
        opened[top.tag] -= 1
        top = top.parent

    at, end = 0, len(page)
    while at < end:
        m = MARKUP.search(page, at)
        if not m:
            add(page[at:])
            break
        add(page[at : m.start()])
        at = m.end()
        if m["data"]:
            add(html.escape(m["data"]))
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["end"]:
            if tag == "a":
                links = max(0, links - 1)
            if tag in BLOCKS:
                close_block()
                if opened[tag]:
                    while top.tag != tag:
                        leave()
                    leave()
            continue
        if tag in RAW:
            closing = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else end
            continue
        attrs = m["attrs"]
        if tag == "br":
            add(" ")
        elif tag == "a":
            links += 1
        if tag not in BLOCKS:
            if tag not in VOID and attrs and not top.apart and (HIDDEN.search(attrs) or _named_apart(attrs)):
                at = ends.after(tag, at)  # an inline element that is hidden or an advert
                if tag == "a":
                    links -= 1
            continue
        close_block()
        links = 0
        while top.tag == "p" or top.tag in HEADINGS:
            leave()
        if tag in ENDS and any(opened[t] for t in ENDS[tag]):
            element = top
            while element.parent and element.tag not in ENDS[tag] and element.tag not in SCOPES:
                element = element.parent
            if element.tag in ENDS[tag]:
                while top is not element:
                    leave()
                leave()
        if tag not in VOID:
            apart = top.apart or tag in APART and not (tag == "header" and top.article) or bool(HIDDEN.search(attrs))
            named = tag not in ("html", "body", "main") and _named_apart(attrs)
            top = Element(tag, top, apart, named, len(elements))
            elements.append(top)
            opened[tag] += 1
    close_block()
    return elements, out


def _without_apart(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """Leave out what lies in elements whose names set them apart.

    A name is not believed if the element holds an article, or nearly all of the page's text.
    """
    if not any(e.named for e in elements):
        return blocks
    lengths = [0] * len(elements)
    article = [e.tag in ("article", "main") and not e.named for e in elements]
    for holder, text, _ in blocks:
        lengths[holder.order] += len(text)
    for e in reversed(elements[1:]):
        lengths[e.parent.order] += lengths[e.order]
        article[e.parent.order] |= article[e.order]
    for e in elements[1:]:
        e.apart = e.parent.apart or e.apart or e.named and not article[e.order] and lengths[e.order] <= 0.9 * lengths[0]
    return [block for block in blocks if not block[0].apart]


def main_text(page: str) -> str:
    """The article of a page: its blocks in page order, parted by an empty line; empty if there is none."""
    elements, blocks = _blocks(page)
    blocks = _without_apart(elements, blocks)
    if not blocks:
        return ""
    for holder, text, linked in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3) if holder.tag not in HEADINGS else 0.5
        element = holder.parent if holder.tag in ("p", "pre", *HEADINGS) else holder
        element.points += points
        element.length += len(text)
        element.linked += linked
    for e in reversed(elements[1:]):  # inner elements first: each passes on what it has
        e.parent.points += e.points / 2
        e.parent.length += e.length
        e.parent.linked += e.linked
    found = [e for e in elements if e.length]
    articles = [e for e in found if e.tag in ("article", "main")]
    best = max(articles or found, key=lambda e: (e.score(), -e.order))
    for e in found:
        beside = e.parent is best.parent and e.tag == best.tag
        e.kept = e is best or beside and (e.linked < e.length / 4 if not articles else e.score() >= max(3.0, best.score() / 5))
    for e in elements[1:]:
        e.kept |= e.parent.kept
    near = best.parent if not articles else None
    lines = []
    for holder, text, linked in blocks:
        if holder.kept:
            lines.append(text)
        elif near and holder.parent is near and (holder.tag in HEADINGS or holder.tag == "p" and linked < len(text) / 4):
            lines.append(text)  # headings and paragraphs beside the container
    return "\n\n".join(lines)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", also: Sequence[str] = ()
) -> DataFrame:
    """Each page's id, the columns named in ``also``, and ``text``, its main text.

    White space inside a block becomes one space, character references are decoded,
    blocks are joined by two line feeds. A null, empty or textless page gives an empty
    text. Cut-off markup is read as far as it goes. Repeated rows are each answered.
    """

    def make() -> Callable[[str], tuple]:
        return lambda page: (main_text(page),)

    return map_texts(pages, make, [T.StructField("text", T.StringType())], [id_col, *also], html_col)

