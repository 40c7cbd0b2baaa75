"""Finds passages of benchmark items in documents, by Wu-Manber search over words.

A pattern is a run of `window` consecutive words of an item (the whole item if it
is shorter). The search looks at the last two words under a window: a shift table
says how far the window can move on without missing a pattern. Where it cannot
move, a bucket of patterns with the same two last words is compared word by word.
Many windows, spread over the texts of a batch, move at the same time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.rolling_hash import SubstringHashes

SHIFT_SLOTS = 1 << 20
# Words between the start places of windows that search side by side.
STRIDE = 256
# Benchmark words searched for in one pass, and text bytes cut into words at a time.
BLOCK_WORDS = 2_000_000
GROUP_BYTES = 1 << 22
SEPARATOR = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]")


def _byte_classes() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    in_word = np.zeros(256, dtype=bool)
    in_word[48:58] = in_word[97:123] = in_word[128:] = True
    return lower, in_word


LOWER, IN_WORD = _byte_classes()


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word: ASCII letters and digits, and all other characters.

    ASCII letters are lower-cased first; other ASCII characters separate words.
    """
    out = []
    start = 0
    while start < len(data):
        # Long texts are cut behind a word, at the first separator after a few MB.
        cut = SEPARATOR.search(data, start + GROUP_BYTES)
        end = cut.start() if cut else len(data)
        codes = LOWER[np.frombuffer(data, np.uint8, end - start, start)]
        edges = np.flatnonzero(np.diff(IN_WORD[codes], prepend=False, append=False))
        out.append(SubstringHashes(codes).of(edges[::2], edges[1::2]))
        start = end
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


@dataclass(frozen=True)
class Patterns:
    """Patterns of one length, with their shift table and suffix buckets."""

    length: int
    words: np.ndarray
    """One row of word numbers per distinct pattern, in order of their suffix slot."""
    shift: np.ndarray
    bucket: np.ndarray
    """Where each suffix slot's patterns start in words; one entry more than slots."""
    owners: list[tuple[int, ...]]
    """Numbers of the items that contain each pattern."""

    @classmethod
    def build(cls, owners: dict[tuple[int, ...], set[int]], length: int) -> "Patterns":
        patterns = np.array(list(owners), dtype=np.int64).reshape(len(owners), length)
        slots = cls.slot(patterns, length - 1)
        order = np.argsort(slots, kind="stable")
        patterns, slots = patterns[order], slots[order]
        block = min(2, length)
        shift = np.full(SHIFT_SLOTS, length - block + 1, dtype=np.int32)
        for end in range(block - 1, length):
            np.minimum.at(shift, cls.slot(patterns, end), length - 1 - end)
        every = list(owners.values())
        return cls(
            length,
            patterns,
            shift,
            np.searchsorted(slots, np.arange(SHIFT_SLOTS + 1)),
            [tuple(sorted(every[i])) for i in order],
        )

    @staticmethod
    def slot(rows: np.ndarray, end: int) -> np.ndarray:
        """Table slot of the block of (up to) two words that ends at column end."""
        return Patterns.slot_of(rows[:, end - 1] if rows.shape[1] > 1 else np.int64(0), rows[:, end])

    @staticmethod
    def slot_of(before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (before * 1_000_003 + last * 7_919) & (SHIFT_SLOTS - 1)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences in words, and the pattern at each."""
        first = np.arange(0, max(0, len(words) - self.length + 1), STRIDE)
        stop = np.minimum(first + STRIDE, len(words) - self.length + 1)
        place = first
        at, which = [], []
        while len(place):
            end = place + self.length - 1
            slot = self.slot_of(words[end - 1] if self.length > 1 else np.int64(0), words[end])
            step = self.shift[slot]
            held = np.flatnonzero(step == 0)
            if len(held):
                candidate, last = self.bucket[slot[held]], self.bucket[slot[held] + 1]
                start = place[held]
                while len(start):
                    same = np.arange(len(start))
                    for column in range(self.length):
                        same = same[words[start[same] + column] == self.words[candidate[same], column]]
                    at.append(start[same])
                    which.append(candidate[same])
                    more = candidate + 1 < last
                    start, candidate, last = start[more], candidate[more] + 1, last[more]
            place = place + np.maximum(step, 1)
            going = place < stop
            place, stop = place[going], stop[going]
        if not at:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(at), np.concatenate(which)


@dataclass(frozen=True)
class PatternSet:
    """All patterns of a block of items, and how their words are numbered."""

    hashes: np.ndarray
    numbers: np.ndarray
    by_length: list[Patterns]
    item_ids: list[str | None]

    @classmethod
    def build(cls, items: list[tuple[str | None, np.ndarray]], window: int) -> "PatternSet":
        hashes = np.unique(np.concatenate([words for _, words in items] or [np.zeros(0, np.uint64)]))
        owners: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for i, (_, words) in enumerate(items):
            # Word 0 is any word that no item has.
            numbers = (np.searchsorted(hashes, words) + 1).tolist()
            length = min(window, len(numbers))
            for start in range(len(numbers) - length + 1 if length else 0):
                run = tuple(numbers[start : start + length])
                owners.setdefault(length, {}).setdefault(run, set()).add(i)
        return cls(
            hashes,
            np.arange(1, len(hashes) + 1),
            [Patterns.build(found, length) for length, found in sorted(owners.items())],
            [item_id for item_id, _ in items],
        )

    def number(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at + 1, 0)

    def search(self, texts: list[np.ndarray]) -> list[tuple[np.ndarray, set[int]]]:
        """Per text (as word hashes): which words an occurrence covers, and items found."""
        # A word that no item has keeps windows from crossing into the next text.
        gap = np.zeros(1, dtype=np.int64)
        sizes = np.array([len(words) + 1 for words in texts])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        words = np.concatenate([part for text in texts for part in (self.number(text), gap)])
        cover = np.zeros(len(words) + 1, dtype=np.int64)
        items: list[set[int]] = [set() for _ in texts]
        for patterns in self.by_length:
            at, which = patterns.occurrences(words)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + patterns.length, -1)
            text = np.searchsorted(bounds, at, side="right") - 1
            pairs = np.unique(text * len(patterns.owners) + which)
            for i, pattern in zip(*(x.tolist() for x in np.divmod(pairs, len(patterns.owners)))):
                items[i].update(patterns.owners[pattern])
        covered = np.cumsum(cover) > 0
        return [(covered[a : b - 1], found) for a, b, found in zip(bounds, bounds[1:], items)]


def pattern_blocks(benchmark: DataFrame, window: int) -> Iterator[PatternSet]:
    """The benchmark's patterns, in blocks whose size is bounded."""
    held: list[tuple[str | None, np.ndarray]] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = word_hashes((row["text"] or "").encode("utf-8", "surrogatepass"))
        held.append((row["item_id"], words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield PatternSet.build(held, window)
            held, size = [], 0
    if held:
        yield PatternSet.build(held, window)


def runs_of(covered: np.ndarray) -> np.ndarray:
    """Start and end of each covered run, flattened."""
    return np.flatnonzero(np.diff(covered, prepend=False, append=False))


SHARED = "struct<n_words:bigint,runs:array<bigint>,items:array<string>>"


def passage_search(block: Broadcast) -> Callable[[Column, Column], Column]:
    """A column function that adds a block's findings for a text to earlier findings."""

    @F.pandas_udf(SHARED)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        patterns = block.value

        def settle(group: list[np.ndarray], before: list[tuple]) -> Iterator[tuple]:
            for (covered, items), (runs, names) in zip(patterns.search(group), before):
                for a, b in zip(runs[::2], runs[1::2]):
                    covered[a:b] = True
                names = {*names, *(patterns.item_ids[i] for i in items)} - {None}
                yield len(covered), runs_of(covered), sorted(names)

        for texts, earlier in batches:
            rows: list[tuple] = []
            group, before, size = [], [], 0
            for text, runs, names in zip(texts, earlier["runs"], earlier["items"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                group.append(word_hashes(data))
                before.append(((), ()) if runs is None else (runs, names))
                size += len(data)
                if size >= GROUP_BYTES:
                    rows += settle(group, before)
                    group, before, size = [], [], 0
            if group:
                rows += settle(group, before)
            yield pd.DataFrame(rows, columns=["n_words", "runs", "items"])

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Adds what each text shares with the benchmark's items to the rows of docs.

    New column `shared`: n_words; runs, the word positions covered by occurrences as
    start, end, start, end, …; and items, the distinct ids of the items found, sorted
    as strings. Null texts and texts without words have none of these. An item
    without words is never found; one without an id counts in runs but not in items.
    A column of docs that is called `shared` is replaced.
    The benchmark is searched for in blocks of bounded size, one pass over a text each.
    """
    share = docs.sparkSession.sparkContext.broadcast
    blocks = [share(block) for block in pattern_blocks(benchmark, window)]
    shared = F.lit(None).cast(SHARED)
    for block in blocks or [share(PatternSet.build([], window))]:
        shared = passage_search(block)(F.col("text"), shared)
    return docs.withColumn("shared", shared)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of docs: its words, those inside benchmark passages, and the items found.

    items_sha256 identifies the set of items: the SHA-256 of their ids, sorted as
    strings and joined by commas.
    """
    shared = find_benchmark_passages(docs.select("doc_id", "text"), benchmark, window).select("doc_id", "shared.*")
    signed = F.transform("runs", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at))
    n_hit = F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)
    return shared.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
    )
