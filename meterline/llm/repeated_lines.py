"""Removal of lines that an earlier document already holds.

A line's key is the line without white space at its ends and with A-Z in lower case. Lines
found in several documents are indexed: a minimal perfect hash gives each of them a place
in three compact arrays, which hold a fingerprint, the number of documents and the first
document. The index is cut into shards of bounded size by hash.

Documents then probe these arrays. The commonest lines form a shard of their own that every
task holds, so no task meets all documents of a line. For the other lines each batch of
documents sends one block of digests to each shard, and the shard answers with the lines
that the documents have to drop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.perfect_hash import PerfectHash
from meterline.sources.workspace import stored

LEAST_CHARACTERS = 10
LEAST_DOCUMENTS = 2
# Keys in a shard: its arrays take about 5 MB.
SHARD_KEYS = 1 << 18
# Documents whose lines may probe one shard, on average.
SHARD_DOCUMENTS = 50_000
# A line is common if it makes up this share of all repeated lines. There are at most as
# many such lines as the inverse of the share.
COMMON_SHARE = 1e-5
# Documents without an id count as one document after all others.
NO_ID = 2**63 - 1

NO_DIGEST = bytes(16)

DIGEST = np.dtype([("high", "<u8"), ("low", "<u8")])


@dataclass(frozen=True)
class LineIndex:
    """Arrays over the places of a perfect hash: fingerprints, numbers of documents and first documents.

    All lines of an index are repeated ones.
    """

    places: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def build(cls, digests: np.ndarray, counts: np.ndarray, firsts: np.ndarray) -> "LineIndex":
        places = PerfectHash.build(digests["high"], digests["low"])
        order = np.argsort(places.places(digests["high"], digests["low"]))
        return cls(places, digests["low"][order], counts[order], firsts[order])

    def probe(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which lines the index holds, and the first document of each (of no meaning for others)."""
        if not len(self.firsts):
            return np.zeros(len(digests), dtype=bool), np.zeros(len(digests), dtype=np.int64)
        places = self.places.places(digests["high"], digests["low"])
        known = (places >= 0) & (self.fingerprints[places] == digests["low"]) & (self.counts[places] >= LEAST_DOCUMENTS)
        return known, self.firsts[places]

    def packed(self) -> bytes:
        arrays = (self.places.sizes, self.places.words, self.fingerprints, self.counts, self.firsts)
        lengths = np.array([len(array) for array in arrays], dtype=np.int64)
        return b"".join(array.tobytes() for array in (lengths, *arrays))

    @classmethod
    def unpacked(cls, packed: bytes) -> "LineIndex":
        ends = np.cumsum(np.frombuffer(packed, np.int64, 5)) + 5
        forms = (np.int64, np.uint64, np.uint64, np.int64, np.int64)
        starts = [5, *ends[:-1].tolist()]
        arrays = [np.frombuffer(packed, form, end - start, start * 8) for form, start, end in zip(forms, starts, ends.tolist())]
        return cls(PerfectHash(arrays[1], arrays[0]), *arrays[2:])


def line_digests(text: bytes) -> list[bytes]:
    """The digest of each line's key in a UTF-8 text, NO_DIGEST where the key is short."""
    digests = []
    for key in text.lower().split(b"\n"):
        key = key.strip(b"\t\n\x0b\x0c\r ")
        # A character takes at most four bytes.
        long = len(key) >= 4 * LEAST_CHARACTERS or (
            len(key) >= LEAST_CHARACTERS and len(key.decode(errors="replace")) >= LEAST_CHARACTERS
        )
        digests.append(xxhash.xxh3_128_digest(key) if long else NO_DIGEST)
    return digests


def _packed(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), DIGEST)


def _texts(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def _document_lines(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the long lines of a batch and the document of each, once for each document."""
    own = [set(line_digests(text)) - {NO_DIGEST} for text in _texts(batch.column(1))]
    owners = np.repeat(batch.column(0).to_numpy(), [len(digests) for digests in own])
    return _packed([digest for digests in own for digest in digests]), owners


def _starts(owners: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.append(True, owners[1:] != owners[:-1])) if len(owners) else np.empty(0, np.int64)


def _counted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of documents: each line with its number of documents, the first and the last one."""
    for batch in batches:
        digests, owners = _document_lines(batch)
        order = np.lexsort((owners, digests["high"], digests["low"]))
        digests, owners = digests[order], owners[order]
        starts = _starts(digests)
        ends = np.append(starts[1:], len(digests))[: len(starts)]
        found = digests[starts].view(np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (found[:, 0], found[:, 1], ends - starts, owners[starts], owners[ends - 1])],
            names=["high", "low", "documents", "first", "last"],
        )


def _index_of(lines: pd.DataFrame) -> LineIndex:
    digests = np.ascontiguousarray(lines[["high", "low"]].to_numpy(np.int64)).view(DIGEST).ravel()
    return LineIndex.build(digests, lines["documents"].to_numpy(np.int64), lines["first"].to_numpy(np.int64))


def _shard_index(lines: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"shard": lines["shard"][:1], "documents": [None], "data": [_index_of(lines).packed()]})


def _grouped(keys: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """The distinct keys, and for each the bytes of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = _starts(keys)
    pieces = [[part.tobytes() for part in np.split(value[order], starts[1:])][: len(starts)] for value in values]
    return [pa.array(keys[starts], pa.int64()), *[pa.array(parts, pa.binary()) for parts in pieces]]


def _blocks(common: LineIndex, shards: int):
    """A function that sends the lines of each batch of documents to their shards, as one block each."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, owners = _document_lines(batch)
            rare = ~common.probe(digests)[0]
            digests, owners = digests[rare], owners[rare]
            # The same as pmod in SQL, where the high half is signed.
            shard = digests["high"].astype(np.int64) % shards
            yield pa.RecordBatch.from_arrays(_grouped(shard, owners, digests), names=["shard", "documents", "data"])

    return blocks


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop by document. In each shard the index comes first, then the blocks that probe it."""
    shard, index = None, None
    for batch in batches:
        owners, dropped = [np.empty(0, np.int64)], [np.empty(0, DIGEST)]
        for number, documents, data in zip(*(column.to_pylist() for column in batch.columns)):
            if documents is None:
                shard, index = number, LineIndex.unpacked(data)
            elif number == shard:
                own, digests = np.frombuffer(documents, np.int64), np.frombuffer(data, DIGEST)
                known, firsts = index.probe(digests)
                repeated = known & (firsts != own)
                owners.append(own[repeated])
                dropped.append(digests[repeated])
        found = _grouped(np.concatenate(owners), np.concatenate(dropped))
        yield pa.RecordBatch.from_arrays(found, names=["probe_id", "dropped"])


def _cleaner(common: LineIndex):
    """A function from texts, document ids and lines to drop to what is left of the texts."""

    @F.arrow_udf("struct<text: binary, n_lines: bigint, n_dropped: bigint>")
    def clean(texts: pa.Array, owners: pa.Array, dropped: pa.Array) -> pa.Array:
        texts = _texts(texts)
        digests = [line_digests(text) for text in texts]
        lengths = np.array([len(own) for own in digests], dtype=np.int64)
        known, firsts = common.probe(_packed([digest for own in digests for digest in own]))
        repeated = (known & (firsts != np.repeat(owners.to_numpy(), lengths))).tolist()
        kept_texts, kept_lines, at = [], [], 0
        for text, own, parts in zip(texts, digests, dropped.to_pylist()):
            elsewhere = {part[start : start + 16] for part in parts or [] for start in range(0, len(part), 16)}
            kept = [
                line
                for line, digest, is_repeated in zip(text.split(b"\n"), own, repeated[at : at + len(own)])
                if not is_repeated and digest not in elsewhere
            ]
            at += len(own)
            kept_texts.append(b"\n".join(kept))
            kept_lines.append(len(kept))
        return pa.StructArray.from_arrays(
            [pa.array(kept_texts, pa.binary()), pa.array(lengths), pa.array(lengths - np.array(kept_lines, dtype=np.int64))],
            names=["text", "n_lines", "n_dropped"],
        )

    return clean


def without_repeated_lines(docs: DataFrame, common_share: float = COMMON_SHARE) -> DataFrame:
    """doc_id, text, n_lines and n_dropped of each document, without lines of earlier documents.

    Lines end at line feeds. A line whose key has at least 10 characters and occurs in
    several documents stays only in the one with the smallest doc_id, there as often as it
    occurs. n_lines counts the lines before any is dropped. A NULL or empty text is one
    empty line. Rows of equal doc_id count as one document, and so do rows without one,
    which come last. Other columns are not read.
    """
    known = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("probe_id"), "text")
    texts = known.select("probe_id", "text")
    counted = texts.mapInArrow(_counted_lines, "high bigint, low bigint, documents bigint, first bigint, last bigint")
    lines = counted.groupBy("high", "low").agg(
        F.sum("documents").alias("documents"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    # A document may come in several rows, which do not make its lines repeated ones.
    lines = stored(lines.where("first < last"), "repeated-lines")
    total, distinct = lines.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.count(F.lit(1))).first()
    is_common = F.col("documents") >= F.lit(total * common_share)
    common = _index_of(lines.where(is_common).toPandas())
    shards = 1 + distinct // SHARD_KEYS + texts.count() // SHARD_DOCUMENTS
    shard = F.pmod("high", F.lit(shards)).cast("long")
    index = lines.where(~is_common).withColumn("shard", shard).groupBy("shard").applyInPandas(
        _shard_index, "shard bigint, documents binary, data binary"
    )
    blocks = texts.mapInArrow(_blocks(common, shards), "shard bigint, documents binary, data binary")
    probes = index.union(blocks).repartition("shard")
    answers = probes.sortWithinPartitions("shard", F.col("documents").isNotNull()).mapInArrow(
        _answers, "probe_id bigint, dropped binary"
    )
    dropped = answers.groupBy("probe_id").agg(F.collect_list("dropped").alias("dropped"))
    cleaned = known.join(dropped, "probe_id", "left").select(
        "doc_id", _cleaner(common)("text", "probe_id", "dropped").alias("found")
    )
    return cleaned.select("doc_id", F.col("found.text").cast("string").alias("text"), "found.n_lines", "found.n_dropped")
