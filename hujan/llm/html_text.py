"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters outside links for each
tag it holds. The element whose children's densities have the greatest sum
holds the article. The lowest density on the way from it up to ``body`` is the
threshold: other parts of the page at least as dense are kept as well. Text that
stands directly in an element on this way is such a part, too, from one block to
the next.

Forms, navigation, adverts and reader comments are side parts: they are left
out, however dense, as long as the article stands elsewhere. Themes also put such
names on elements around a whole page ("has-sidebar"), and some pages are one
form. So a side part whose text far exceeds all that stands outside side parts
counts as a part of the page like any other.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# These never hold text that a reader sees.
UNSEEN = frozenset("script style title template".split())
# How many times the text outside side parts a side part must hold to count as the article.
WRAPS = 2
# The same for parts that are often longer than the article (what readers write, lists to choose from), and for
# all parts when the page has an <article> or <main> with text elsewhere.
WRAPS_LONG = 50
_SIDE_TAGS = (dict.fromkeys("noscript nav footer aside form dialog menu".split(), WRAPS)
              | dict.fromkeys("iframe object svg canvas button select textarea".split(), WRAPS_LONG))
INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr").split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id and role that mark parts which are not the article.
_SIDE_PART = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
# Such names tell how a page is laid out around its article.
_LAYOUT = re.compile(r"(?:has|no|with|without)[_-]", re.I)
_READERS_PART = re.compile(r"(?:^|[_-])(?:comments?|disqus|replies|respond)(?:$|[_-])", re.I)
# An open <p> ends where one of these starts.
_ENDS_PARAGRAPH = frozenset(("address article aside blockquote details div dl fieldset figcaption figure footer form h1 "
                             "h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul").split())
# These end an open element of the same kind.
_ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_BORDERS = frozenset("ul ol dl table div article section body main aside blockquote".split())
# The end tags of these also end what is still open inside them.
_ENDS_INNER = _BORDERS | frozenset("nav footer header form dialog menu".split())
_WHITE = re.compile(r"\s+")
# A document type may hold declarations in brackets; what is never closed reaches to the end.
_DECLARATION = re.compile(r"<!\[CDATA\[.*?\]\]>|<!doctype[^>\[]*\[[^\]]*\]\s*>|<!.*?(?:>|\Z)", re.I | re.S)


class Node:
    """An element; ``side`` holds the names that make it a side part, ``wraps`` the factor for it and its inner parts."""

    __slots__ = ("tag", "parent", "children", "side", "wraps", "chars", "link_chars", "tags", "density", "spread", "peak")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent = tag, parent
        self.children: list[Node | str] = []
        self.side: set[str] = set()
        self.wraps = parent.wraps if parent else 0


class _Reader(HTMLParser):
    """Builds the element tree; unclosed elements end where browsers end them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("body", None)
        # Open elements, and for each tag where they stand among them.
        self.open = [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.unseen = ""

    def parse_html_declaration(self, i: int) -> int:
        """Pass over declarations, unknown and damaged ones too; only comments have rules of their own."""
        if self.rawdata.startswith("<!--", i):
            return self.parse_comment(i)
        return _DECLARATION.match(self.rawdata, i).end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen or tag in ("html", "head", "body"):
            return
        if tag in UNSEEN:
            self.unseen = tag
            return
        if tag == "br":
            self.open[-1].children.append(" ")
            return
        if tag in VOID:
            return
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, _BORDERS)
        if tag in _ENDS_SAME:
            self._close(_ENDS_SAME[tag], _BORDERS - {"div"})
        node = Node(tag, self.open[-1])
        if tag in _SIDE_TAGS or tag == "header" and not self.places["article"]:
            node.side.add(f"<{tag}>")
            node.wraps = max(node.wraps, _SIDE_TAGS.get(tag, WRAPS))
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if tag not in ("article", "main") and _SIDE_PART.search(marks):
            names = [name for name in marks.split() if _SIDE_PART.search(name) and not _LAYOUT.match(name)]
            if names:
                node.side.update(names)
                node.wraps = max(node.wraps, WRAPS_LONG if any(map(_READERS_PART.search, names)) else WRAPS)
        self.open[-1].children.append(node)
        self.places[tag].append(len(self.open))
        self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen:
                self.unseen = ""
            return
        self._close({tag}, frozenset() if tag in _ENDS_INNER else _BORDERS)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.open[-1].children.append(data)

    def _close(self, tags: set[str], borders: frozenset[str]) -> None:
        """End the innermost open element of ``tags`` with all inside it, unless one of ``borders`` stands in between."""
        place, border = (max((self.places[t][-1] for t in names if self.places[t]), default=0) for names in (tags, borders))
        if place and place >= border:
            for node in self.open[place:]:
                self.places[node.tag].pop()
            del self.open[place:]


def _measure(root: Node) -> list[Node]:
    """Set every element's measures, in which side parts inside it don't count; parents come first in the list."""
    order = [root]
    for node in order:
        order.extend(c for c in node.children if isinstance(c, Node))
    for node in reversed(order):
        own = sum(len(" ".join(c.split())) for c in node.children if isinstance(c, str))
        inner = [c for c in node.children if isinstance(c, Node) and not c.side]
        node.chars = own + sum(c.chars for c in inner)
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in inner)
        node.tags = sum(c.tags + (c.tag not in INLINE or c.tag == "a") for c in inner)
        node.density = (node.chars - node.link_chars) / max(node.tags, 1)
        node.spread = sum(c.density for c in inner if c.tag not in INLINE) + own
        node.peak = max([node.spread if node.chars > node.link_chars else 0, *(c.peak for c in inner)])
    return order


def _around(node: Node) -> list[Node]:
    """The element and all that hold it, from the inside out."""
    out = [node]
    while out[-1].parent:
        out.append(out[-1].parent)
    return out


def _without_side_parts(root: Node) -> list[Node]:
    """Measure the page, take side parts that hold the article for normal ones, and list what is not in a side part.

    A name that stands on the article says nothing on this page, so it marks no
    other element either. Each round at least doubles the text or the density
    outside side parts, so there are few.
    """
    order = _measure(root)
    while True:
        text = root.chars - root.link_chars

        def holds_article(node: Node, wraps: int) -> bool:
            return node.chars - node.link_chars > wraps * text or node.peak > wraps * root.peak

        wrappers = [n for n in order if n.side and n.chars > n.link_chars and holds_article(n, n.wraps)]
        if wrappers:
            named = [n for n in order if n.tag in ("article", "main") and n.chars > n.link_chars
                     and not any(a.side for a in _around(n))]
            wrappers = [n for n in wrappers if holds_article(n, WRAPS_LONG) or all(a in _around(n) for a in named)]
        if not wrappers:
            break
        node = max(wrappers, key=lambda n: (n.chars - n.link_chars) / n.wraps)
        names = {name for name in node.side if name[0] != "<"}
        for outer in _around(node):
            outer.side = set()
        for other in order:
            other.side -= names
        order = _measure(root)
    seen = [root]
    for node in seen:
        node.children = [c for c in node.children if isinstance(c, str) or not c.side]
        seen.extend(c for c in node.children if isinstance(c, Node))
    return seen


def _parts(node: Node, path: set[int]) -> list[Node]:
    """The element's children; text and inline elements between blocks (or elements of ``path``) make one part."""
    parts: list[Node] = []
    for bare, run in itertools.groupby(node.children, lambda c: isinstance(c, str) or c.tag in INLINE and id(c) not in path):
        if bare:
            part = Node("p", node)
            part.children = list(run)
            _measure(part)
            parts.append(part)
        else:
            parts.extend(run)
    return parts


def _blocks(nodes: list[Node]) -> str:
    """Text of the nodes in page order, one line for each block."""
    lines, words = [], []

    def end() -> None:
        line = _WHITE.sub(" ", "".join(words)).strip()
        if line:
            lines.append(line)
        words.clear()

    todo: list[Node | str | None] = list(reversed(nodes))
    while todo:
        item = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            words.append(item)
        else:
            block = item.tag not in INLINE
            if block:
                end()
                todo.append(None)
            todo.extend(reversed(item.children))
    end()
    return "\n".join(lines)


def main_text(html: str | None) -> str:
    """The article of one page; empty when the page is null or holds no text."""
    if not html:
        return ""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    order = _without_side_parts(reader.root)
    best = max(order, key=lambda n: n.spread)
    if not best.chars:
        return ""
    node = best
    while node:  # a marked-up article is kept with all its sections
        best = node if node.tag == "article" else best
        node = node.parent
    threshold, node = best.density, best
    while node.parent:
        node = node.parent
        threshold = min(threshold, node.density)
    kept, todo = [], [reader.root]
    path = {id(best)}
    node = best
    while node.parent:
        node = node.parent
        path.add(id(node))
    while todo:
        node = todo.pop()
        if node is best or id(node) not in path and (
                node.density >= threshold or node.tag in HEADINGS) and node.chars > node.link_chars:
            kept.append(node)
        elif id(node) in path:
            todo.extend(reversed(_parts(node, path)))
    return _blocks(kept)


def main_text_of(html: Column) -> Column:
    """The main text of each page."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extracted(html)
