"""The main text of web pages, separated from boilerplate by a minimum cut.

A page becomes blocks of text. A linear classifier gives each block a score; what it costs to go
against that score is the capacity to one of two terminals, article or boilerplate. Neighbouring
blocks are joined by edges that weigh more the closer they stand in the document tree. The cheapest
cut labels all blocks at once, so a short line between paragraphs stays with them.
"""

from __future__ import annotations

import html
import re
from collections import deque
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are shown as blocks of their own.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements whose text is no part of a page's running text.
HIDDEN = frozenset("head title button select option datalist label".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in class names and ids, that mark boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog header".split())
BOILERPLATE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus footer header login masthead menu modal nav navbar navigation newsletter notice
    notices pager pagination popup promo promoted related replies respond share sharing sidebar signup social sponsor
    sponsored subscribe subscription toolbar widget""".split())
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())
#: Words that make a name tell what a page has (``has-sidebar``), not what the element is.
STATES = frozenset("has no with without".split())
#: Parts of a page's frame, and words that, next to them, name a wrapper that may hold the article too (``content-sidebar-wrap``).
FRAME_NAMES = frozenset("banner footer header masthead menu nav navbar navigation sidebar toolbar".split())
WRAPPERS = ARTICLE_NAMES | frozenset("columns container grid layout wrap wrapper".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


#: Elements open at once; deeper ones are part of the one around them, as in browsers.
_MOST_OPEN = 512


class Place:
    """A block element's place in the document tree."""

    __slots__ = ("parent", "depth")

    def __init__(self, parent: Place | None = None):
        self.parent, self.depth = parent, parent.depth + 1 if parent else 0


class Element(NamedTuple):
    tag: str
    place: Place
    article: bool
    boilerplate: bool
    wrapped: bool
    hidden: bool
    link: bool


class Block(NamedTuple):
    text: str
    place: Place
    score: float


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    names = []
    if "=" in attributes and tag not in ("html", "body"):
        names = [{w.lower() for w in _WORDS.findall(name)} for m in _NAMES.findall(attributes) for name in "".join(m).split()]
    marks = [n for n in names if n & BOILERPLATE_NAMES and not n & STATES]
    wraps = [n for n in marks if n & BOILERPLATE_NAMES <= FRAME_NAMES and n & WRAPPERS]
    starts = tag in ARTICLE_TAGS and not marks
    heading = parent.article and tag == "header"
    # A page's main element never stands in boilerplate; an article may, as a teaser does.
    return Element(
        tag, Place(parent.place) if tag in BLOCKS else parent.place,
        parent.article or starts or (any(n & ARTICLE_NAMES for n in names) and not marks),
        (parent.boilerplate and not (starts and tag == "main")) or len(marks) > len(wraps) or (tag in BOILERPLATE_TAGS and not heading),
        (parent.wrapped and not starts) or bool(wraps),
        parent.hidden or tag in HIDDEN, parent.link or tag == "a")


def score(text: str, linked: int, element: Element) -> float:
    """How much a block looks like article text (above 0) or boilerplate (below 0)."""
    words = text.count(" ") + 1
    links = linked / max(1, len(text))
    return (8.0 * element.article - 30.0 * (element.boilerplate or element.wrapped) - 5.0 * links + min(words / 5, 6.0)
            + 0.5 * (text[-1] in ".!?:\"'") - 1.5 + 1.0 * (element.tag in ("h1", "h2", "h3", "blockquote", "pre")))


def blocks_of(page: str) -> list[Block]:
    """The blocks of text of a page, in order, with white space inside turned into single spaces."""
    stack, tags = [Element("", Place(), False, False, False, False, False)], [""]
    blocks, parts, linked, owner = [], [], 0, None

    def finish() -> None:
        nonlocal linked, owner
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, owner.place, score(text, linked, owner)))
        parts.clear()
        linked, owner = 0, None

    def add(text: str) -> None:
        nonlocal linked, owner
        top = stack[-1]
        if text and not top.hidden:
            if owner is None and not text.isspace():
                owner = top
            parts.append(text)
            linked += len(text) * top.link

    # Nothing after the last ">" can be a tag; looking for its end from every "<" there would take very long.
    at, tags_end = 0, page.rfind(">") + 1
    if page.find("<!--", tags_end) >= 0:
        tags_end = len(page)
    for found in _TOKEN.finditer(page, 0, tags_end):
        add(page[at : found.start()])
        at = found.end()
        closing, tag = found.group(2), (found.group(3) or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            finish()
        elif tag in ("br", "td", "th"):
            add(" ")
        if closing and tag in tags:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:], tags[depth:]
                    break
                if stack[depth].tag in BLOCKS and tag not in BLOCKS:
                    break
        elif not closing and tag not in VOID and len(stack) < _MOST_OPEN:
            if tag in BLOCKS:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag == "p" or stack[depth].tag == tag == "li":
                        del stack[depth:], tags[depth:]
                        break
                    if stack[depth].tag in BLOCKS:
                        break
            stack.append(_opened(tag, found.group(4) or "", stack[-1]))
            tags.append(tag)
    add(page[at:])
    finish()
    return blocks


#: Steps in the tree after which places count as equally far apart.
_FAR = 40


def _closeness(a: Place, b: Place) -> float:
    """1 for blocks of the same parent, less for every step over their common ancestor."""
    steps = 0
    while a is not b and steps < _FAR:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return 2.0 / max(2, steps)


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (True: article) that minimise the scores gone against plus the edges cut.

    Maximum flow by shortest augmenting levels: flow runs from blocks above 0 over edges to blocks
    below 0. What can still be reached from the source when no path is left is article.
    """
    left = [max(0.0, s) for s in scores]
    room = [max(0.0, -s) for s in scores]
    ends = [(a, b) for a, b, _ in edges]
    capacity = [[w, w] for _, _, w in edges]
    links: list[list[tuple[int, int, int]]] = [[] for _ in scores]
    for e, (a, b) in enumerate(ends):
        links[a].append((b, e, 0))
        links[b].append((a, e, 1))
    while True:
        level = [0 if x > 1e-9 else -1 for x in left]
        queue, reached = deque(i for i, x in enumerate(level) if x == 0), False
        while queue:
            i = queue.popleft()
            reached = reached or room[i] > 1e-9
            for j, e, way in links[i]:
                if level[j] < 0 and capacity[e][way] > 1e-9:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not reached:
            return [x >= 0 for x in level]
        following = [0] * len(scores)
        for source in range(len(scores)):
            while left[source] > 1e-9:
                path, i = [], source
                while room[i] <= 1e-9:
                    while following[i] < len(links[i]):
                        j, e, way = links[i][following[i]]
                        if level[j] == level[i] + 1 and capacity[e][way] > 1e-9:
                            break
                        following[i] += 1
                    if following[i] < len(links[i]):
                        path.append((i, e, way))
                        i = j
                    elif path:
                        i = path.pop()[0]
                        following[i] += 1
                    else:
                        break
                else:
                    flow = min([left[source], room[i], *(capacity[e][way] for _, e, way in path)])
                    left[source] -= flow
                    room[i] -= flow
                    for _, e, way in path:
                        capacity[e][way] -= flow
                        capacity[e][1 - way] += flow
                    continue
                break


def extract(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by blank lines; empty if there is none."""
    blocks = blocks_of(page or "")
    edges = [(i, i + 1, _closeness(a.place, b.place)) for i, (a, b) in enumerate(zip(blocks, blocks[1:]))]
    last: dict[Place | None, int] = {}
    for i, block in enumerate(blocks):
        before = last.get(block.place.parent)
        if before is not None and before < i - 1:
            edges.append((before, i, 0.5))
        last[block.place.parent] = i
    labels = minimum_cut([b.score for b in blocks], edges)
    return "\n\n".join(b.text for b, article in zip(blocks, labels) if article)


def main_text(page: Column) -> Column:
    """Column form of :func:`extract`; a null page gives an empty text."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pages.map(extract)

    return of(page)
