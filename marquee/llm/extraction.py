"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node with one of three states: main text,
other text, or frame.  A node's tag, class words, text length and share of link
text speak for a state; potentials on the edges say which states follow each
other from parent to child.  Sum-product messages, first from the leaves to the
root and then back, give every node's exact marginals.  Both kinds of
potentials are smoothed frequencies of the labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.labelled_pages import LINE, LONG, PAGES
from marquee.llm.shipping import ship_package

STATES = ("main", "other", "frame")
# Elements without text of the page, elements that never have an end tag, and elements inside a line.
_SILENT = frozenset("script style head title noscript template svg math iframe object textarea select option button".split())
_IN_HEAD = frozenset("base link meta title style script noscript template".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var".split()
)
# Start tags that end an open element of the same group.
_ENDS = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th")) for name in group}
_WORDS = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The block elements of a page: parents, tags, class words, text and link lengths, and text by block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.words, self.labels = [-1], ["html"], [()], ["frame"]
        self.lengths, self.linked = [0], [0]
        self.blocks: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]  # open elements and the node each belongs to
        self.held = Counter()  # how many of each are open
        self.silent = self.links = 0
        self.new_block = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        # The end tag of a head may be left out: what can't stand in it ends it.
        if self.held["head"] and (tag == "body" or self.open[-1][0] == "head" and tag not in _IN_HEAD):
            self._end("head", ())
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.new_block = True
            return
        if tag not in _INLINE:
            self._end("p", ())
            if tag in _ENDS:
                for name in _ENDS[tag]:
                    self._end(name, ("ul", "ol", "dl", "table"))
        named = dict(attrs)
        node = self.open[-1][1]
        if tag not in _INLINE or "class" in named or "id" in named:
            text = " ".join(named.get(a) or "" for a in ("class", "id", "role")).lower()
            self.parents.append(node)
            self.labels.append(named.get("label") or self.labels[node])
            node = len(self.tags)
            self.tags.append(tag)
            self.words.append(tuple(sorted(set(_WORDS.findall(text)))))
            self.lengths.append(0)
            self.linked.append(0)
        if tag not in _INLINE:
            self.new_block = True
        self.open.append((tag, node))
        self.held[tag] += 1
        self.silent += tag in _SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, ())

    def _end(self, tag: str, walls: tuple) -> None:
        """Close the innermost open ``tag`` and what is open inside it, unless a wall comes first."""
        if not self.held[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name == tag:
                for name, _ in self.open[i:]:
                    self.held[name] -= 1
                    self.silent -= name in _SILENT
                    self.links -= name == "a"
                    self.new_block |= name not in _INLINE
                del self.open[i:]
                return
            if name in walls:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end("head", ())
        if self.silent:
            return
        node = self.open[-1][1]
        if self.new_block or not self.blocks or self.blocks[-1][0] != node:
            # Text of a named element inside a line continues that line.
            self.blocks.append((node, [] if self.new_block else [""]))
            self.new_block = False
        self.blocks[-1][1].append(data)
        size = len(data.strip())
        self.lengths[node] += size
        if self.links:
            self.linked[node] += size

    def features(self) -> list[tuple]:
        """Per node its tag, words, and classes of its text length and link share, below it included."""
        lengths, linked = self.lengths[:], self.linked[:]
        for node in range(len(lengths) - 1, 0, -1):
            lengths[self.parents[node]] += lengths[node]
            linked[self.parents[node]] += linked[node]
        return [
            (tag, words, (size > 0) + (size > 25) + (size > 120), 2 * links > size)
            for tag, words, size, links in zip(self.tags, self.words, lengths, linked, strict=True)
        ]


class Model:
    """Potentials of the labelled pages."""

    def __init__(self, pages: tuple[str, ...] = PAGES, smoothing: float = 0.05):
        states, edges, seen = Counter(), Counter(), Counter()
        for html in pages:
            page = Page(html.replace("LONG", LONG).replace("LINE", LINE))
            for node, found in enumerate(page.features()):
                label = page.labels[node]
                states[label] += 1
                seen.update((label, part) for part in self.parts(found))
                if node:
                    edges[page.labels[page.parents[node]], label] += 1
        self.known = {part for _, part in seen}
        self.weight = {
            (state, part): log((seen[state, part] + smoothing) / (states[state] + 2 * smoothing))
            for state in STATES for part in self.known
        }
        out = {s: sum(edges[s, t] for t in STATES) for s in STATES}
        self.edge = [[(edges[s, t] + 0.3) / (out[s] + 0.9) for t in STATES] for s in STATES]
        total = sum(states.values())
        self.bias = [log(states[s] / total) for s in STATES]
        self.evidence = lru_cache(100_000)(self._evidence)

    @staticmethod
    def parts(found: tuple) -> Iterator[tuple]:
        tag, words, size, links = found
        yield "tag", tag
        yield "text", size, links
        for word in words:
            yield "word", word

    def _evidence(self, found: tuple, child: bool) -> tuple[float, ...]:
        """What a node's features say for every state; edges carry the frequency of a child's state."""
        known = [part for part in self.parts(found) if part in self.known]
        logs = [
            (0.0 if child else self.bias[i]) + sum(self.weight[state, part] for part in known)
            for i, state in enumerate(STATES)
        ]
        most = max(logs)
        return tuple(exp(x - most) for x in logs)

    def marginals(self, page: Page) -> list[tuple[float, ...]]:
        """Each node's probabilities of ``STATES``; nodes come after their parents."""
        parents, edge = page.parents, self.edge
        belief = [list(self.evidence(f, node > 0)) for node, f in enumerate(page.features())]
        upward = [(1.0, 1.0, 1.0)] * len(belief)
        for node in range(len(belief) - 1, 0, -1):
            a, b, c = belief[node]
            message = [row[0] * a + row[1] * b + row[2] * c for row in edge]
            most = max(message)
            x, y, z = upward[node] = tuple(m / most for m in message)
            above = belief[parents[node]]
            above[0] *= x
            above[1] *= y
            above[2] *= z
            most = max(above)
            above[:] = [v / most for v in above]
        for node in range(len(belief)):
            own = belief[node]
            if node:
                rest = [v / m for v, m in zip(belief[parents[node]], upward[node], strict=True)]
                for i in range(3):
                    own[i] *= rest[0] * edge[0][i] + rest[1] * edge[1][i] + rest[2] * edge[2][i]
            total = sum(own)
            own[:] = [v / total for v in own]
        return [tuple(b) for b in belief]

    def main_text(self, html: str | None) -> str:
        """The page's main text: blocks in page order, white space as single spaces."""
        if not html:
            return ""
        page = Page(html)
        main = [m == max(m, o, f) for m, o, f in self.marginals(page)]
        text: list[str] = []
        for node, pieces in page.blocks:
            if main[node]:
                continued = pieces[0] == "" and text
                text.append(("" if continued else " ") + "".join(pieces))
        return " ".join("".join(text).split())


_MODEL: list[Model] = []


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of every whole page; empty if it has none or the page is null or empty."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from marquee.llm import extraction

        if not extraction._MODEL:
            extraction._MODEL.append(extraction.Model())
        for values in batches:
            yield values.map(extraction._MODEL[0].main_text)

    return pages.withColumn(text, extracted(pages[html]))
