"""Token counts under a byte-fallback BPE vocabulary, without building tokens.

A text is cut into pre-tokens (a run of spaces and the word behind it), which no
piece of the vocabulary crosses. The distinct pre-tokens of a batch lie in one
ragged array of symbols. In each round, every sequence merges its lowest-ranked
pair at once, until no pair is left; the surviving symbols are the tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
PRE_TOKEN = re.compile(" *[^ ]+| +")
WORD_START = re.compile("(?<! ) ")
# Characters handled at a time, and words whose counts a task remembers.
CHUNK = 1 << 20
REMEMBERED = 600_000


class MergeTable:
    """The pairs that merge, by rank, of a sentencepiece BPE vocabulary."""

    def __init__(self, pieces: list[str], scores: list[float]):
        symbols = {piece: i for i, piece in enumerate(pieces)}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece continues after a space, so words cannot be merged apart")
        for piece in pieces:
            for char in piece:
                symbols.setdefault(char, len(symbols))
        ranks = np.unique(-np.asarray(scores, dtype=np.float64), return_inverse=True)[1]
        pairs = sorted(
            (symbols[piece[:cut]] * len(symbols) + symbols[piece[cut:]], symbols[piece])
            for piece in pieces
            for cut in range(1, len(piece))
            if piece[:cut] in symbols and piece[cut:] in symbols
        )
        self.size = len(symbols)
        self.known = len(pieces)
        self.char_ids = np.full(0x110000, -1, dtype=np.int32)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.char_ids[ord(symbol)] = i
        self.keys = np.array([k for k, _ in pairs] or [-1], dtype=np.int64)
        self.merged = np.array([m for _, m in pairs] or [0], dtype=np.int32)
        self.rank = np.append(ranks, 0).astype(np.int32)[self.merged]
        # A merge may be applied to all its places at once only if no pair with
        # the new symbol would have come first.
        next_rank = np.full(self.size, NO_PAIR, dtype=np.int32)
        if pairs:
            np.minimum.at(next_rank, self.keys // self.size, self.rank)
            np.minimum.at(next_rank, self.keys % self.size, self.rank)
        self.at_once = next_rank[self.merged] > self.rank

    @classmethod
    def load(cls, model_file: str) -> "MergeTable":
        """Read the normal pieces of a sentencepiece BPE model with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [
            i
            for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        ]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids])

    def pairs_at(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the table, or -1."""
        key = left.astype(np.int64) * self.size + right
        key[(left < 0) | (right < 0)] = -2
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at, -1)


def count_symbols(words: list[str], table: MergeTable) -> np.ndarray:
    """Tokens of each (non-empty) word after all merges."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    ids = table.char_ids[codes]
    # Symbols outside the vocabulary fall back to their UTF-8 bytes.
    width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    word = np.repeat(np.arange(len(words)), lengths)
    total = np.zeros(len(words), dtype=np.int64)

    def pair_index(place: np.ndarray) -> np.ndarray:
        after = np.minimum(place + 1, len(ids) - 1)
        found = table.pairs_at(ids[place], ids[after])
        found[(place + 1 > after) | (word[place] != word[after])] = -1
        return found

    pair = pair_index(np.arange(len(ids)))
    while len(ids):
        rank = np.where(pair >= 0, table.rank[pair], NO_PAIR)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.minimum.reduceat(rank, starts)
        done = lowest == NO_PAIR
        sizes = np.diff(starts, append=len(ids))
        if done.any():
            over = np.repeat(done, sizes)
            cost = np.where((ids[over] >= 0) & (ids[over] < table.known), 1, width[over])
            np.add.at(total, word[over], cost)
            ids, word, width, pair, rank = (x[~over] for x in (ids, word, width, pair, rank))
            lowest, sizes = lowest[~done], sizes[~done]
            if not len(ids):
                break
        place = np.flatnonzero(rank == np.repeat(lowest, sizes))
        # The first place of each word always merges; the others only where that is safe.
        first = np.diff(word[place], prepend=-1) != 0
        place = place[first | table.at_once[pair[place]]]
        # In a run of one repeated symbol, every other pair merges.
        run_start = np.diff(place, prepend=-2) != 1
        order = np.arange(len(place))
        place = place[(order - np.maximum.accumulate(np.where(run_start, order, 0))) % 2 == 0]
        ids[place] = table.merged[pair[place]]
        keep = np.ones(len(ids), dtype=bool)
        keep[place + 1] = False
        place = (np.cumsum(keep) - 1)[place]
        ids, word, width, pair = ids[keep], word[keep], width[keep], pair[keep]
        changed = np.zeros(len(ids), dtype=bool)
        changed[place] = changed[np.maximum(place - 1, 0)] = True
        changed = np.flatnonzero(changed)
        pair[changed] = pair_index(changed)
    return total


def chunks(text: str) -> Iterator[str]:
    """The text in slices that end where a word ends."""
    start = 0
    while start < len(text):
        cut = WORD_START.search(text, start + CHUNK)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


class WordCounter:
    """Counts the tokens of texts, remembering the counts of recent words."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.counts]
        if len(self.counts) + len(new) > REMEMBERED:
            self.counts, new = {}, list(words)
        if new:
            counts = count_symbols([w.replace(" ", SPACE) for w in new], self.table)
            self.counts.update(zip(new, counts.tolist()))

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of each text, a few texts at a time so that they share rounds."""
        out = [0] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        held = 0

        def settle() -> None:
            self.learn(set().union(*(words for _, words in waiting)))
            for i, words in waiting:
                out[i] += sum(map(self.counts.__getitem__, words))
            waiting.clear()

        for i, text in enumerate(texts):
            # A space stands before every text that is not empty.
            spaced = " " + text.replace(SPACE, " ") if text else ""
            for part in chunks(spaced):
                waiting.append((i, PRE_TOKEN.findall(part)))
                held += len(part)
                if held >= CHUNK:
                    settle()
                    held = 0
        settle()
        return out


def token_count(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Number of tokens of a text column under a sentencepiece BPE model.

    The vocabulary (a few MB at most) is read once and sent to the executors.
    A null or empty text has no tokens. Special strings inside a text are
    ordinary text, and no begin or end tokens are counted.
    """
    shared = spark.sparkContext.broadcast(MergeTable.load(model_file))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WordCounter(shared.value)
        for texts in batches:
            yield pd.Series(counter.totals(texts.tolist()), dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, model_file: str, limit: int) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether the text exceeds limit tokens, per row of docs.

    Rows are neither merged nor dropped: repeated rows and null ids stay.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, F.col("text"), model_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
