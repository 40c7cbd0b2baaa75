"""Extracts the main text of web pages with a linear-chain conditional random field.

A page becomes a sequence of leaf blocks: runs of text between block-level tags, each
with the tags, classes and ids above it. The model labels each block as main text or
not, from those and from features of the text, and from the label of its neighbour.
Viterbi decoding finds the best labels of the whole page.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.labelled_pages import LABELLED_PAGES

HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "textarea", "select", "iframe", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Whatever else begins ends a head left open.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# An opening tag on the left ends open elements on the right, up to a container.
ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "table", "select", "div", "section", "article", "main", "aside", "body"}
NAME_PART = re.compile("[a-z]+")


@dataclass
class Block:
    """A leaf block: its text, the names above it, and whether a label marks it.

    Names are tags and the words of classes, ids and roles; <nav> and class="nav" are alike.
    """

    names: frozenset[str]
    kept: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


@dataclass(frozen=True)
class Element:
    """An open element, with what holds for all text in it."""

    tag: str = ""
    names: frozenset[str] = frozenset()
    kept: bool = False
    hidden: bool = False
    linked: bool = False


PAGE = Element()


class BlockReader(HTMLParser):
    """Cuts a page into leaf blocks, whatever tags are missing or left over."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        # Where in self.open the elements of each tag are.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[Block] = []
        self.current: Block | None = None

    @property
    def inner(self) -> Element:
        """The innermost open element."""
        return self.open[-1] if self.open else PAGE

    def _leave(self, depth: int) -> None:
        """End all elements but the outermost `depth`."""
        while len(self.open) > depth:
            self.places[self.open.pop().tag].pop()

    def _leave_head(self) -> None:
        """End the head if it is the innermost open element."""
        if self.inner.tag == "head":
            self._leave(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self._leave_head()
        if tag == "br" and self.current:
            self.current.parts.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.current = None
            self._close_open(ENDS.get(tag, set()) | {"p"})
        given = dict(attrs)
        words = NAME_PART.findall(f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
        above, names = self.inner, {tag, *words}
        self.places[tag].append(len(self.open))
        self.open.append(
            Element(
                tag,
                above.names if names <= above.names else above.names | names,
                above.kept or "keep" in given,
                above.hidden or tag in HIDDEN,
                above.linked or tag == "a",
            )
        )

    def _close_open(self, tags: Iterable[str]) -> None:
        """End elements that cannot hold the new one, up to the innermost container."""
        container = max((self.places[tag][-1] for tag in CONTAINERS if self.places[tag]), default=-1)
        for tag in tags:
            places = self.places[tag]
            first = bisect_right(places, container)
            if first < len(places):
                self._leave(places[first])

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.current = None
        if self.places[tag]:
            self._leave(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if self.inner.hidden:
            return
        if self.current is None:
            if not data.strip():
                return
            self.current = Block(self.inner.names, self.inner.kept)
            self.blocks.append(self.current)
        self.current.parts.append(data)
        if self.inner.linked:
            self.current.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    return [block for block in reader.blocks if block.text]


def features(blocks: Sequence[Block]) -> list[list[str]]:
    """Features of each block: the names above it, and how its text looks."""
    out = []
    for block in blocks:
        text = block.text
        words = text.count(" ") + 1
        linked = block.linked / max(1, len(text))
        found = ["any", f"words:{min(words.bit_length(), 6)}", *block.names]
        found.append("ends" if text[-1] in ".!?:\"”" else "open")
        if linked > 0.5:
            found.append("links")
        if "©" in text or "copyright" in text.lower():
            found.append("rights")
        out.append(found)
    return out


@dataclass(frozen=True)
class BlockModel:
    """Weights of a chain with the labels 0 (other) and 1 (main text)."""

    weights: dict[str, float]
    moves: np.ndarray

    @classmethod
    def fit(cls, pages: Sequence[str], rounds: int = 300, rate: float = 0.3, decay: float = 0.002) -> "BlockModel":
        """Maximise the likelihood of the labels by gradient ascent.

        Labelled pages are few, and their sum over all label sequences is exact.
        """
        read = [read_blocks(page) for page in pages]
        rows = [features(blocks) for blocks in read]
        names = sorted({name for page in rows for row in page for name in row})
        number = {name: i for i, name in enumerate(names)}
        seen = [np.array([[name in row for name in names] for row in map(set, page)], dtype=float) for page in rows]
        labels = [np.array([int(block.kept) for block in blocks]) for blocks in read]
        weights, moves = np.zeros(len(names)), np.zeros((2, 2))
        for _ in range(rounds):
            up, turn = -decay * weights * len(pages), -decay * moves * len(pages)
            for x, y in zip(seen, labels):
                scores = np.column_stack([np.zeros(len(x)), x @ weights])
                ahead, behind = scores.copy(), np.zeros_like(scores)
                for i in range(1, len(x)):
                    ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + moves, axis=0)
                for i in range(len(x) - 2, -1, -1):
                    behind[i] = np.logaddexp.reduce(moves + (scores[i + 1] + behind[i + 1])[None, :], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                up += x.T @ (y - np.exp(ahead[:, 1] + behind[:, 1] - total))
                for i in range(1, len(x)):
                    pair = ahead[i - 1][:, None] + moves + (scores[i] + behind[i])[None, :]
                    turn -= np.exp(pair - total)
                    turn[y[i - 1], y[i]] += 1
            weights, moves = weights + rate * up / len(pages), moves + rate * turn / len(pages)
        return cls({name: float(weights[i]) for name, i in number.items()}, moves)

    def decode(self, blocks: Sequence[Block]) -> list[int]:
        """The most likely labels of a page's blocks, by Viterbi."""
        stay, enter, leave, keep = (float(x) for x in (*self.moves[0], *self.moves[1]))
        other = main = 0.0
        back = []
        for i, row in enumerate(features(blocks)):
            score = sum(self.weights.get(name, 0.0) for name in row)
            if i:
                from_main = (main + leave > other + stay, main + keep > other + enter)
                other, main = max(other + stay, main + leave), max(other + enter, main + keep)
                back.append(from_main)
            main += score
        label = int(main > other)
        labels = [label]
        for from_main in reversed(back):
            label = int(from_main[label])
            labels.append(label)
        return labels[::-1]


def main_text(html: Column, training_pages: Sequence[str] = LABELLED_PAGES) -> Column:
    """Main text of a page: its blocks in order, one per line; empty if there is none.

    Character references are decoded, and white space within a block becomes one space.
    A null or empty page has no text.
    """
    model = BlockModel.fit(training_pages)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        def one(page: str | None) -> str:
            blocks = read_blocks(page or "")
            return "\n".join(block.text for block, kept in zip(blocks, model.decode(blocks)) if kept) if blocks else ""

        return pages.map(one)

    return extract(F.coalesce(html, F.lit("")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in code points, for each row of pages."""
    found = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
