"""The main text of web pages.

A page becomes a flat list of text blocks.  Each block is described by its
number of words and share of linked words, the same of its two neighbours,
where it stands to the page's article element, and whether something
around it is named as a menu, advert, footer or the like.  A decision tree
learned from the small labelled table below says which blocks are main text.
On pages without an article element, sizes and links decide.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Where a block stands: outside the page's article element, on a page that has none, or inside.
OUTSIDE, NO_ARTICLE, INSIDE = 0, 1, 2

#: Labelled blocks: sizes in words, links as the share of linked words.
FEATURES = ("place", "named_aside", "words", "links", "words_before", "links_before", "words_after", "links_after")
EXAMPLES = """
place named_aside words links words_before links_before words_after links_after main
2 0   7 0.0   9 0.0  60 0.0 1
2 0  60 0.0   7 0.0  85 0.1 1
2 0   3 0.0  60 0.0  70 0.0 1
2 0   1 0.0   0 0.0   0 0.0 1
2 0  90 0.1   3 0.0   9 0.4 1
2 0  12 0.5  40 0.0  35 0.0 1
2 0   5 1.0  60 0.0  50 0.0 1
2 0   9 0.0   6 1.0   8 0.2 1
2 0   2 0.0   1 1.0   1 1.0 1
2 0 150 0.0  12 0.0   0 0.0 1
2 0  70 0.0  20 0.0  15 0.0 1
2 1   9 0.0  60 0.0  70 0.0 0
2 1  40 0.0  60 0.0   9 0.0 0
2 1   4 1.0  90 0.0   4 1.0 0
2 1  25 0.2  80 0.0  30 0.1 0
2 1   6 0.0   7 0.0  60 0.0 0
0 0   9 0.0   1 1.0   7 0.0 0
0 0  30 0.0   1 1.0   7 0.0 0
0 0  70 0.1  60 0.0  12 0.0 0
0 0   2 1.0   2 1.0   2 1.0 0
0 0  14 0.1  60 0.0   0 0.0 0
0 0  40 0.0  35 0.0  50 0.0 0
0 0   3 0.0  90 0.0  20 0.0 0
0 0 120 0.0   8 0.0  60 0.0 0
0 1   1 1.0   0 0.0   1 1.0 0
0 1  12 0.0   1 1.0   7 0.0 0
0 1  45 0.0  60 0.0   0 0.0 0
1 1   1 1.0   0 0.0   1 1.0 0
1 1  10 0.0   1 1.0   8 0.0 0
1 1  50 0.0  40 0.0  14 0.1 0
1 1  30 0.1  80 0.0   0 0.0 0
1 0  60 0.0   7 0.0  85 0.1 1
1 0  85 0.1  60 0.0  40 0.0 1
1 0  35 0.0  85 0.1   9 0.3 1
1 0  20 0.0  60 0.0  50 0.0 1
1 0  16 0.2  40 0.0  60 0.0 1
1 0  30 0.0  60 0.0   0 0.0 1
1 0   7 0.0   1 1.0  60 0.0 1
1 0   4 0.0  60 0.0  45 0.0 1
1 0   9 0.0  30 0.0  70 0.1 1
1 0   3 0.0  70 0.0   2 1.0 1
1 0   3 0.0   2 1.0  60 0.0 1
1 0   2 0.0   0 0.0  15 0.0 1
1 0  60 0.0  20 0.0   2 1.0 1
1 0  12 0.0  15 0.0   3 1.0 1
1 0  30 0.0   5 0.0   1 1.0 1
1 0  90 0.0   1 1.0   1 1.0 1
1 0   2 0.0   1 1.0   1 1.0 0
1 0   3 0.0   2 1.0   2 1.0 0
1 0   2 1.0   2 1.0   2 1.0 0
1 0   3 1.0   0 0.0   2 1.0 0
1 0  25 0.9  60 0.0   3 1.0 0
1 0  18 0.8   4 1.0  20 0.9 0
1 0   6 0.7   9 1.0  60 0.0 0
1 0   8 1.0  50 0.0  40 0.0 0
"""

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:noscript|template|select|svg|iframe|object)\b[^>]*/>"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>"""
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[a-z]+")
#: Names that begin so say what an element has beside its text, not what it is.
_LAYOUT = re.compile(r"(?<!\S)(?:has|with|without|no)[-_]\S+")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_WHOLE_PAGE = frozenset("html body main article".split())
_ASIDE_TAGS = frozenset("nav footer aside form button menu dialog fieldset label".split())

#: Parts of class, id and role names that mark what is not main text.
_ASIDE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising adsense aside banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination popup promo promotion
    promoted related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

#: These end an element of the same name that was left open, up to the parent they belong to.
_SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}


@dataclass
class Block:
    """A piece of text between block-level tags."""

    text: str
    words: int
    linked: int
    in_article: bool
    aside: bool


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if tag in _WHOLE_PAGE:
        return False
    for match in _NAMES.finditer(attributes) if "=" in attributes else ():
        parts = set(_NAME_PART.findall(_LAYOUT.sub("", (match[1] or match[2] or match[3] or "").lower())))
        if parts & _ASIDE_NAMES or "header" in parts and not in_article:
            return True
    return False


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page that hold text, in order."""
    blocks: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    # Open elements: name, inside an article, inside an aside, inside a link.
    open_tags: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]

    def close_block() -> None:
        text = " ".join("".join(piece for piece, _ in pieces).split())
        if text:
            linked = sum(len(piece.split()) for piece, link in pieces if link)
            blocks.append(Block(text, text.count(" ") + 1, linked, open_tags[-1][1], open_tags[-1][2]))
        pieces.clear()

    def leave(tag: str, within: frozenset[str] | set[str] = frozenset()) -> None:
        for i in range(len(open_tags) - 1, 0, -1):
            if open_tags[i][0] == tag:
                del open_tags[i:]
                return
            if open_tags[i][0] in within:
                return

    at = 0
    for match in _TOKEN.finditer(html):
        if match.start() > at:
            pieces.append((unescape(html[at : match.start()]), open_tags[-1][3]))
        at = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if tag == "br":
            pieces.append((" ", False))
            continue
        aside = not match[2] and _is_aside(tag, match[4], open_tags[-1][1])
        if tag not in _INLINE or aside or match[2] and open_tags[-1][0] == tag and open_tags[-1][2] != open_tags[-2][2]:
            close_block()
        if match[2]:
            leave(tag)
        elif tag not in _VOID:
            if tag not in _INLINE:
                leave("p", {"article", "aside", "blockquote", "div", "li", "main", "section", "td"})
            if tag in _SIBLINGS:
                leave(tag, _SIBLINGS[tag])
            _, article, inside, link = open_tags[-1]
            open_tags.append((tag, article or tag in ("article", "main"), tag != "main" and (inside or aside), link or tag == "a"))
    if at < len(html):
        pieces.append((unescape(html[at:]), open_tags[-1][3]))
    close_block()
    return blocks


Tree = tuple[int, float, "Tree", "Tree"] | bool


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> Tree:
    """A decision tree that splits by Gini impurity until its leaves are pure."""
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            left = rows[:, feature] < cut
            impurity = sum(2 * part.mean() * (1 - part.mean()) * len(part) for part in (labels[left], labels[~left]))
            best = min(best, (impurity, feature, float(cut)))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    _, feature, cut = best
    left = rows[:, feature] < cut
    return feature, cut, grow_tree(rows[left], labels[left]), grow_tree(rows[~left], labels[~left])


@lru_cache(maxsize=1)
def block_tree() -> Tree:
    """The tree learned from the labelled blocks."""
    table = np.array([[float(x) for x in line.split()] for line in EXAMPLES.strip().splitlines()[1:]])
    return grow_tree(table[:, :-1], table[:, -1] > 0)


def _decide(tree: Tree, row: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, cut, low, high = tree
        tree = low if row[feature] < cut else high
    return tree


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by single spaces."""
    blocks = text_blocks(html or "")
    has_article = any(b.in_article for b in blocks)
    sizes = [(0, 0.0), *((b.words, b.linked / b.words) for b in blocks), (0, 0.0)]
    kept = []
    for i, block in enumerate(blocks):
        place = (INSIDE if block.in_article else OUTSIDE) if has_article else NO_ARTICLE
        if _decide(block_tree(), (place, int(block.aside), *sizes[i + 1], *sizes[i], *sizes[i + 2])):
            kept.append(block.text)
    return " ".join(kept)


@F.arrow_udf(StringType())
def _extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())


def extract_text(html: Column) -> Column:
    """The main text of each page; empty for a null page or one without any."""
    return _extract(html)
