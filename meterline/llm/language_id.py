"""Language identification with a string kernel.

Two texts are alike by the character n-grams (lengths 1 to 3) that both contain:
the blended-spectrum presence kernel |A & B| / sqrt(|A| |B|). A bounded sample of
labelled texts gives the Nystroem landmarks and the training rows of one ridge
regression per language. Prediction is one matrix product per batch of texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# n-grams are hashed into this many features.
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS
CHUNK = 1 << 20
GROUP = 64


@dataclass(frozen=True)
class TrainingLimits:
    """Bounds of the training sample: rows in all, languages, landmarks."""

    rows: int = 2000
    languages: int = 200
    landmarks: int = 200
    ridge: float = 1.0


@functools.cache
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: is it a letter, and its symbol in n-grams.

    The symbol is the lower-case letter; all that is no letter is one space.
    """
    letter = np.zeros(0x110000, dtype=bool)
    lower = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            letter[code] = True
            if len(char.lower()) == 1:
                lower[code] = ord(char.lower())
    return letter, np.where(letter, lower, np.uint32(32)).astype(np.uint32)


class GramReader:
    """Turns texts into presence vectors of hashed n-grams."""

    def __init__(self) -> None:
        self.letter, self.symbol = letter_tables()

    def presence(self, text: str | None) -> np.ndarray | None:
        """One flag per feature; None if the text has no letter."""
        found = np.zeros(FEATURES, dtype=bool)
        any_letter = False
        text = text or ""
        for start in range(0, len(text), CHUNK):
            # Neighbouring chunks share two characters, so no n-gram is lost.
            part = text[start : start + CHUNK + 2]
            codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4")
            any_letter = any_letter or bool(self.letter[codes].any())
            grams = self.symbol[codes]
            for length in (1, 2, 3):
                if length > 1:
                    grams = grams[:-1] * np.uint32(0x01000193) + self.symbol[codes[length - 1 :]]
                mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1)
                found[mixed >> np.uint32(32 - FEATURE_BITS)] = True
        return found if any_letter else None


def kernel(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of each row of presence with each landmark (both float32)."""
    norms = np.sqrt(np.outer(presence.sum(axis=1), landmarks.sum(axis=1)))
    return (presence @ landmarks.T) / np.maximum(norms, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Landmark vectors and the regression weights of each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, presence: np.ndarray, labels: list[str], limits: TrainingLimits) -> "LanguageModel":
        """Ridge regression, one language against the rest, in the landmarks' Nystroem space."""
        languages = sorted(set(labels))
        if not languages:
            return cls([], np.zeros((0, FEATURES), np.float32), np.zeros((1, 0)))
        chosen = np.unique(np.linspace(0, len(labels) - 1, min(limits.landmarks, len(labels))).astype(int))
        landmarks = presence[chosen].astype(np.float32)
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
        kept = values > 1e-6 * values.max()
        to_space = vectors[:, kept] / np.sqrt(values[kept])
        space = kernel(presence.astype(np.float32), landmarks) @ to_space
        space = np.column_stack([space, np.ones(len(space))])
        target = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
        # Each language counts alike, however many rows it has.
        share = np.array([1 / labels.count(label) for label in labels]) * len(labels) / len(languages)
        weighted = space * share[:, None]
        gram = space.T @ weighted + limits.ridge * np.diag([1.0] * (space.shape[1] - 1) + [1e-6])
        solved = np.linalg.solve(gram, weighted.T @ target)
        return cls(languages, landmarks, np.vstack([to_space @ solved[:-1], solved[-1:]]))

    def predict(self, presence: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Best language and its score between 0 and 1 for each row of presence."""
        if not self.languages:
            return [UNDETERMINED] * len(presence), np.zeros(len(presence))
        values = kernel(presence.astype(np.float32), self.landmarks) @ self.weights[:-1] + self.weights[-1]
        best = values.argmax(axis=1)
        score = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
        return [self.languages[i] for i in best], score


def packed_presence(text: Column) -> Column:
    """The presence vector of a text as bits, null if it has no letter."""

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = GramReader()
        for texts in batches:
            flags = (reader.presence(text) for text in texts)
            yield pd.Series([None if f is None else np.packbits(f).tobytes() for f in flags], dtype=object)

    return pack(text)


def train(labelled: DataFrame, limits: TrainingLimits = TrainingLimits()) -> LanguageModel:
    """Fit a model on a bounded sample of labelled (columns doc_id, text, lang).

    About limits.rows rows are used, spread evenly over the most frequent
    limits.languages languages and chosen by a hash of doc_id, so that a rerun
    chooses the same. Rows without a language or a letter teach nothing.
    """
    known = labelled.where(F.col("lang").isNotNull())
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(limits.languages).collect()
    if not counts:
        return LanguageModel.fit(np.zeros((0, FEATURES), bool), [], limits)
    quota = limits.rows / len(counts)
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, quota / row["count"]))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(place < F.coalesce(F.try_element_at(share, F.col("lang")), F.lit(0.0)))
    rows = sample.select(F.xxhash64("doc_id").alias("place"), "lang", packed_presence(F.col("text")).alias("bits"))
    found = sorted((r["place"], r["lang"], bytes(r["bits"])) for r in rows.collect() if r["bits"] is not None)
    presence = np.array([np.unpackbits(np.frombuffer(bits, np.uint8)) for _, _, bits in found], dtype=bool)
    return LanguageModel.fit(presence.reshape(len(found), FEATURES), [lang for _, lang, _ in found], limits)


def predicted_language(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred and score for each text of docs.

    A null text, or one without any letter, is `und` with score 0. So is every
    text if the model has seen no labelled row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader, fitted = GramReader(), shared.value
        for texts in batches:
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for start in range(0, len(texts), GROUP):
                flags = [reader.presence(text) for text in texts.iloc[start : start + GROUP]]
                lettered = [i for i, f in enumerate(flags) if f is not None]
                if lettered:
                    found, sure = fitted.predict(np.array([flags[i] for i in lettered]))
                    for i, name, score in zip(lettered, found, sure):
                        names[start + i], scores[start + i] = name, score
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from training: a third of all, by CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame, limits: TrainingLimits = TrainingLimits()) -> DataFrame:
    """Train on the documents that are not held out, then predict every document.

    Returns doc_id, held_out, lang_pred and score, one row per row of docs. The
    label, source and id of a document never influence its own prediction.
    """
    apart = held_out(F.col("doc_id"))
    model = train(docs.where(~apart).select("doc_id", "text", "lang"), limits)
    return docs.select(
        "doc_id", apart.alias("held_out"), predicted_language(docs, F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")
