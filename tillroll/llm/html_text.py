"""Main text of web pages by minimum cut.

A page is read as blocks of text. A linear classifier says of each block how much more it
looks like the article than like what surrounds one. Alone it is often wrong: a one-word
paragraph looks like a menu entry. So blocks are labelled together. Each is tied to the
source or the sink of a flow network by its classifier cost, to the block after it, and to
the last block with the same container, more tightly the closer both lie in the page's tree.
The minimum cut is the cheapest labelling, where a label costs what speaks against it and
every tie between different labels its strength.
"""

from __future__ import annotations

import re
import sys
from collections import deque
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head title script style template noscript iframe object svg math canvas audio video select textarea button datalist".split())
#: Elements that run within a line of text; every other one starts a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
#: Elements that end an open one of the same group.
CLOSES = {t: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in group}

#: Elements around the article, and those that hold it.
AROUND, ARTICLE = frozenset("nav footer aside dialog menu".split()), frozenset("article main".split())
#: Words in class, id and role attributes that name what isn't the article.
AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promoted promotion banner nav navbar navigation menu breadcrumb breadcrumbs"
    " sidebar sidebars aside widget widgets cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login"
    " search share sharing social related recommended recommendations comment comments disqus reply replies respond pagination pager"
    " copyright disclaimer toolbar complementary contentinfo".split()
)
#: Words that name the top and bottom of a page, unless they name those of the article.
EDGE_WORDS = frozenset("header footer masthead topbar head foot".split())
ARTICLE_WORDS = frozenset("article content post entry story main body text maincontent".split())
#: Words that say what else a container has, as in "content with-sidebar".
WITH_WORDS = frozenset("has with no without".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Weights of the classifier, in the same unit as the ties below.
AROUND_COST, FORM_COST, ARTICLE_GAIN, LINK_COST, SHORT_COST = -12.0, -4.0, 3.0, -5.0, -1.5
#: Ties between neighbouring blocks, and between those with the same container.
NEIGHBOUR, SAME_CONTAINER = 0.5, 1.5


def named_words(attrs: list[tuple[str, str | None]]) -> set[str]:
    names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).split()
    words = [{w.lower() for w in WORD.findall(name)} for name in names]
    return set().union(*(w for w in words if not w & WITH_WORDS))


class Element:
    """An open element: its tag, its depth, and what its markup and that around it says of the text inside."""

    __slots__ = ("tag", "parent", "depth", "hint", "linked", "hidden")

    def __init__(self, tag: str, attrs, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.hint = parent.hint if parent else 0.0
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.hidden = tag in HIDDEN or any(k == "hidden" for k, _ in attrs) or bool(parent and parent.hidden)
        if self.hint == AROUND_COST or tag in ("html", "body"):
            return  # what is around an article stays so, whatever it holds
        words = named_words(attrs)
        own = tag in ARTICLE or bool(words & ARTICLE_WORDS)
        edge = tag == "header" or bool(words & EDGE_WORDS)
        if tag in AROUND or words & AROUND_WORDS or (edge and not own and self.hint <= 0):
            self.hint = AROUND_COST
        elif own:
            self.hint = ARTICLE_GAIN
        elif tag == "form":
            self.hint = min(self.hint, FORM_COST)


class BlockReader(HTMLParser):
    """Collects the text blocks of a page: text, characters of it in links, hint, and container."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, float, Element]] = []
        self.text, self.in_links, self.begun = [], 0, False
        self.top = self.holder = Element("", (), None)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            holder = self.holder
            self.blocks.append((text, self.in_links, holder.hint, holder.parent or holder))
        self.text, self.in_links, self.begun = [], 0, False

    def close_to(self, element: Element) -> None:
        self.top = element.parent

    def open_block(self, tags: tuple[str, ...], within: tuple[str, ...]) -> Element | None:
        """The innermost open element with one of ``tags`` that lies inside all of ``within``."""
        element = self.top
        while element and element.tag not in tags and element.tag not in within:
            element = element.parent
        return element if element and element.tag in tags else None

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
            for ended in filter(None, (("p",), CLOSES.get(tag))):
                if (open_one := self.open_block(ended, ("table", "ul", "ol", "dl") if ended != ("p",) else ("table", "td", "li", "div"))):
                    self.close_to(open_one)
        self.top = Element(tag, attrs, self.top)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash at the end of a tag closes nothing
        if tag not in VOID and tag not in INLINE and tag in HIDDEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        element = self.top
        while element.parent and element.tag != tag:
            element = element.parent
        if element.parent:
            self.close_to(element)

    def handle_data(self, data):
        if self.top.hidden:
            return
        if not self.begun and not data.isspace():
            self.begun, self.holder = True, self.top
            while self.holder.parent and self.holder.tag in INLINE:
                self.holder = self.holder.parent
        self.text.append(data)
        if self.top.linked:
            self.in_links += len(data.strip())


def article_score(text: str, in_links: int, hint: float) -> float:
    """How much speaks for a block being part of the article; negative if it speaks against it."""
    words = min(text.count(" ") + 1, 40)
    return hint + SHORT_COST + words / 8 + LINK_COST * in_links / len(text)


def tree_distance(a: Element, b: Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def ties(containers: list[Element]) -> list[tuple[int, int, float]]:
    """Smoothness edges between blocks, by their containers."""
    edges, last = [], {}
    for i, container in enumerate(containers):
        if i:
            edges.append((i - 1, i, NEIGHBOUR / (1 + min(tree_distance(containers[i - 1], container), 64))))
        if id(container) in last:
            edges.append((last[id(container)], i, SAME_CONTAINER))
        last[id(container)] = i
    return edges


def source_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    A node with a positive score is tied to the source by it, one with a negative score to
    the sink. Flow is sent along shortest paths, a whole layer of them at a time, until
    no path is left; what the source still reaches is its side.
    """
    n = len(scores)
    source, sink = n, n + 1
    links: list[list[int]] = [[] for _ in range(n + 2)]
    ends, room = [], []

    def connect(a: int, b: int, forth: float, back: float) -> None:
        links[a].append(len(ends))
        links[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((forth, back))

    for i, score in enumerate(scores):
        connect(*((source, i) if score > 0 else (i, sink)), abs(score), 0.0)
    for a, b, strength in edges:
        connect(a, b, strength, strength)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for e in links[a]:
                if room[e] > 1e-9 and ends[e] not in level:
                    level[ends[e]] = level[a] + 1
                    queue.append(ends[e])
        if sink not in level:
            return [i in level for i in range(n)]
        tried, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                at = ends[path[full] ^ 1]
                del path[full:]
            elif tried[at] < len(links[at]):
                e = links[at][tried[at]]
                if room[e] > 1e-9 and level.get(ends[e]) == level[at] + 1:
                    path.append(e)
                    at = ends[e]
                else:
                    tried[at] += 1
            elif path:
                at = ends[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by spaces; empty if there are none."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    if not reader.blocks:
        return ""
    texts, in_links, hints, containers = zip(*reader.blocks)
    kept = source_side(list(map(article_score, texts, in_links, hints)), ties(containers))
    return " ".join(t for t, k in zip(texts, kept) if k)


def main_text_column(html: Column | str) -> Column:
    """Column with the main text of an html column. A null or empty page has an empty text."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extracted(html)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every row of ``pages``.

    The whole page is read. Pages are independent, so nothing is shuffled; repeated rows
    give repeated rows.
    """
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
