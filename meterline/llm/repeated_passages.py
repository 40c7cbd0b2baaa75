"""Removes passages that occur more than once anywhere in a corpus, to the byte.

Strings are compared at growing lengths, and only those still shared go on. This is not
prefix doubling of a suffix array, which needs a row for every byte. Comparing starts at
chosen places: of all windows of the threshold length, each looks at its least-hashed seed, a
string of 32 bytes. Equal windows choose equal seeds, and neighbouring windows mostly
choose the same one, so there is about one seed for every 180 bytes.

Windows that chose the same seed form one stretch of text. In each round,

1. stretches whose key occurs once drop out, with all their windows. The key is the seed
   at first, and later the text that all windows of the stretch share;
2. stretches with equal text are repeated as a whole;
3. where a key stands in different stretches, these are cut into shorter ones, whose
   windows share longer texts, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.rolling_hash import SubstringHashes
from meterline.sources.workspace import stored

SEED_BYTES = 32
# Windows handled at a time; window numbers fit into the low bits of a packed hash.
CHUNK_BITS = 20
CHUNK = 1 << CHUNK_BITS
TEXT = ["text_a", "text_b"]
TABLE_ROWS = 200_000
# A key is dealt over several tasks if it holds more rows than this, and more than a thousandth of all.
COMMON_ROWS = 10_000
# Windows in a stretch, round by round after the first.
WIDTHS = (48, 8, 1)
ADDED = ("n_bytes", "kept", "n_removed", "n_spans")
PLACE = [*TEXT, "base", "first", "last"]
STRETCH = "text_a long, text_b long, base long, first long, last long, key long, whole long"


def text_identity(text: Column) -> list[Column]:
    """Two hashes that stand for a text; copies are treated alike."""
    return [F.xxhash64(F.lit(seed), text).alias(name) for seed, name in enumerate(TEXT)]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each width neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def stretches(data: bytes, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Place of each seed, first and last window that chose it, hashes of seed and stretch."""
    width = window - SEED_BYTES + 1
    for start in range(0, len(data) - window + 1, CHUNK):
        codes = np.frombuffer(data, np.uint8)[start : start + CHUNK + window - 1]
        hashes = SubstringHashes(codes)
        seeds = np.arange(len(codes) - SEED_BYTES + 1)
        seed_hashes = hashes.of(seeds, seeds + SEED_BYTES)
        # Among equal seeds in a window, the first is chosen.
        low = np.uint64((1 << (CHUNK_BITS + 1)) - 1)
        chosen = sliding_least((seed_hashes & ~low) | seeds.astype(np.uint64), width)
        first = np.flatnonzero(np.diff(chosen, prepend=~chosen[:1]))
        last = np.append(first[1:], len(chosen)) - 1
        seed = (chosen[first] & low).astype(np.int64)
        whole = hashes.of(first, last + window).view(np.int64)
        yield seed + start, first + start, last + start, seed_hashes[seed].view(np.int64), whole


class Rows:
    """Gathers columns found text by text into tables of a fair size."""

    def __init__(self, *names: str):
        self.names = [*TEXT, *names]
        self.clear()

    def clear(self) -> None:
        self.size = 0
        self.parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in self.names]

    def add(self, a: int, b: int, *columns: np.ndarray) -> None:
        count = len(columns[0])
        self.size += count
        for part, values in zip(self.parts, (np.full(count, a), np.full(count, b), *columns)):
            part.append(values)

    def take(self) -> pd.DataFrame:
        table = pd.DataFrame({name: np.concatenate(part) for name, part in zip(self.names, self.parts)})
        self.clear()
        return table


def find_stretches(texts: DataFrame, window: int) -> DataFrame:
    """All stretches of all texts (columns of TEXT and text)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = Rows("base", "first", "last", "key", "whole")
        for batch in batches:
            for a, b, text in zip(batch["text_a"], batch["text_b"], batch["text"]):
                for found in stretches(text.encode("utf-8", "surrogatepass"), window):
                    rows.add(a, b, *found)
                    if rows.size >= TABLE_ROWS:
                        yield rows.take()
            yield rows.take()

    long_enough = texts.where(F.octet_length("text") >= window)
    return long_enough.mapInPandas(scan, STRETCH)


def cut_out(texts: DataFrame, places: DataFrame, common: DataFrame, window: int) -> DataFrame:
    """The bytes of each place, once, however many copies its text has."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, b, text, ranges in zip(batch["text_a"], batch["text_b"], batch["text"], batch["ranges"]):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(a, b, r["base"], r["first"], data[r["first"] : r["last"] + window]) for r in ranges]
            yield pd.DataFrame(rows, columns=[*TEXT, "base", "start", "data"])

    ranges = places.groupBy(*TEXT).agg(F.collect_list(F.struct("base", "first", "last")).alias("ranges"))
    held = spread_join(texts, ranges, TEXT, common).select(*TEXT, "text", "ranges")
    found = held.mapInPandas(scan, "text_a long, text_b long, base long, start long, data binary")
    return found.dropDuplicates([*TEXT, "base", "start"])


def cut_stretches(places: DataFrame, pieces: DataFrame, width: int, window: int) -> DataFrame:
    """Stretches of at most width windows within the places, keyed by what their windows share.

    They are cut at fixed distances from the seed, so copies are cut alike.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = Rows("base", "first", "last", "key", "whole")
        for batch in batches:
            for a, b, base, first, last, start, data in batch.itertuples(index=False, name=None):
                hashes = SubstringHashes(np.frombuffer(data, np.uint8))
                # Cell c holds the windows that start c * width to (c + 1) * width - 1 bytes before the seed.
                cell = np.arange((base - last) // width, (base - first) // width + 1)
                low, high = base - (cell + 1) * width + 1, base - cell * width
                key = hashes.of(high - start, low + window - start).view(np.int64)
                low, high = np.maximum(low, first), np.minimum(high, last)
                whole = hashes.of(low - start, high + window - start).view(np.int64)
                rows.add(a, b, np.full(len(cell), base), low, high, key, whole)
                if rows.size >= TABLE_ROWS:
                    yield rows.take()
            yield rows.take()

    # A place lies within one piece: the seed tells the piece, but for texts cut into chunks.
    joined = places.join(pieces, [*TEXT, "base"]).where(
        (F.col("first") >= F.col("start")) & (F.col("last") + window <= F.col("start") + F.octet_length("data"))
    )
    return joined.select(*PLACE, "start", "data").mapInPandas(scan, STRETCH)


def common_keys(counts: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Keys that hold many of total rows, at most a thousand, and over how many tasks to deal each.

    counts has one row for each key, with its number of rows in n.
    """
    share = max(COMMON_ROWS, total // 1000)
    return counts.where(F.col("n") > share).select(*keys, F.ceil(F.col("n") / share).alias("parts"))


def spread_join(rows: DataFrame, found: DataFrame, keys: list[str], common: DataFrame, how: str = "inner") -> DataFrame:
    """rows joined with found, which has one row for each key; no task gets all rows of a common key."""
    common = F.broadcast(common)
    part = F.coalesce(F.monotonically_increasing_id() % F.col("parts"), F.lit(0))
    dealt = rows.join(common, keys, "left").withColumn("part", part).drop("parts")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    copied = found.join(common, keys, "left").withColumn("part", parts).drop("parts")
    return dealt.join(copied, [*keys, "part"], how).drop("part")


def settle(every: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Spans of stretches that are repeated as a whole, and places where keys stand in others."""
    keys = every.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")
    )
    keys = stored(keys.where("n > 1"), "shared-keys")
    common = common_keys(keys, ["key"], every.count())
    shared = stored(spread_join(every, keys.select("key", "mixed"), ["key"], common), "shared-stretches")
    wholes = shared.groupBy("whole").agg(
        F.count(F.lit(1)).alias("n"), F.first("mixed").alias("mixed"), F.min(F.struct(*PLACE)).alias("place")
    )
    wholes = stored(wholes, "stretch-counts")
    common = common_keys(wholes, ["whole"], shared.count())
    equal = spread_join(shared, wholes.where("n > 1").select("whole"), ["whole"], common)
    spans = equal.select(*TEXT, F.col("first").alias("start"), (F.col("last") + window).alias("end"))
    # One of several equal stretches stands for all of them.
    return spans, wholes.where("mixed").select("place.*")


def repeated_spans(texts: DataFrame, common: DataFrame, window: int) -> DataFrame:
    """Byte spans (start, end) of each distinct text that repeated windows cover.

    texts has the columns of TEXT and text, and common lists texts with very many copies.
    """
    spans, places = settle(stored(find_stretches(texts, window), "stretches"), window)
    pieces = stored(cut_out(texts, places, common, window), "pieces")
    for width in (width for width in WIDTHS if width <= window - SEED_BYTES):
        more, places = settle(stored(cut_stretches(places, pieces, width, window), "stretches"), window)
        spans = spans.union(more)
    return spans.distinct()


def without_repeats(docs: DataFrame, window: int = 400) -> DataFrame:
    """Adds `kept` (binary), n_bytes, n_removed and n_spans to the rows of docs.

    A byte goes if a string of `window` bytes that covers it also starts anywhere else in
    the corpus, in the same text or another; all copies go, and texts are judged as given.
    Null texts count as empty. Texts shorter than window stay whole. window must exceed 32.
    Columns of docs that have the names of new ones are replaced; all others stay.
    """
    text = F.coalesce("text", F.lit(""))
    own = [name for name in docs.columns if name not in ADDED]
    rows = docs.select(F.struct(*own).alias("row"), *text_identity(text), text.alias("text"))
    copies = rows.groupBy(*TEXT).agg(F.count(F.lit(1)).alias("n"))
    common = stored(common_keys(copies, TEXT, docs.count()), "common-texts")
    spans = repeated_spans(rows.drop("row"), common, window)
    spans = spans.groupBy(*TEXT).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    marked = spread_join(rows, spans, TEXT, common, "left")

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found):
            data = text.encode("utf-8", "surrogatepass")
            if spans is None:
                rows.append((data, 0, 0))
                continue
            depth = np.zeros(len(data) + 1, dtype=np.int64)
            for name, step in (("start", 1), ("end", -1)):
                np.add.at(depth, np.array([s[name] for s in spans], dtype=np.int64), step)
            gone = np.cumsum(depth[:-1]) > 0
            runs = np.count_nonzero(np.diff(gone, prepend=False) & gone)
            rows.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    done = marked.withColumn("cut", cut("text", "spans"))
    return done.select("row.*", F.octet_length("text").cast("long").alias("n_bytes"), "cut.*")


def repeat_report(docs: DataFrame, window: int = 400) -> DataFrame:
    """Per row of docs: its bytes, those removed and in how many runs, and a hash of the rest."""
    done = without_repeats(docs.select("doc_id", "text"), window)
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
