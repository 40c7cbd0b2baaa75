"""Near-duplicate texts by SimHash fingerprints, linked through vantage-point trees.

Each text gets a 64-bit SimHash of its word shingles. The distinct fingerprints are
dealt into shards by their Hamming distances to vantage points; one that lies close
enough outside a ball is also sent inside, so every pair within the allowed distance
meets in some shard. Shards give exact links, and components of links give groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.sources.workspace import stored

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
HASH_SEED = 42
CHUNK_WORDS = 1 << 16
# Fingerprints that one shard aims to hold, and the most that are sampled to plan shards.
SHARD_ROWS = 8192
SAMPLE_ROWS = 100_000


def simhash(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space and lower-cased in A-Z. A bit is 1 if
    it is set in over half the XXH64 hashes of the shingles, repeats included. A
    text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    count = len(words) - shingle + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, CHUNK_WORDS):
        part = words[start : min(start + CHUNK_WORDS, count) + shingle - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(word) + 1 for word in part])
        starts = np.concatenate([[0], ends[: len(part) - shingle]])
        cuts = zip(starts.tolist(), (ends[shingle - 1 :] - 1).tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in cuts], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    bits = np.packbits(ones * 2 > count, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column; a null text counts as empty."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle) for text in texts], dtype="int64")

    return compute(text)


@dataclass(frozen=True)
class VantageTree:
    """Divides fingerprints into shards such that pairs within `reach` bits meet in one."""

    reach: int
    point: np.uint64 | None = None
    radius: int = 0
    inside: "VantageTree | None" = None
    outside: "VantageTree | None" = None

    @classmethod
    def plan(cls, sample: np.ndarray, shards: float, reach: int, seed: int = 0) -> "VantageTree":
        """A tree that splits as the sample splits, into about as many shards as asked for."""
        if shards <= 1 or len(sample) < 4:
            return cls(reach)
        point = sample[np.random.default_rng(seed).integers(len(sample))]
        distance = np.bitwise_count(sample ^ point)
        radius = int(np.median(distance))
        near = distance <= radius
        if near.all():
            # Over half the points lie equally far off; leave the farthest distance outside.
            radius = int(distance.max()) - 1
            near = distance <= radius
        if not near.any():
            return cls(reach)
        share = near.mean()
        return cls(
            reach,
            point,
            radius,
            cls.plan(sample[near], shards * share, reach, 2 * seed + 1),
            cls.plan(sample[~near], shards * (1 - share), reach, 2 * seed + 2),
        )

    def shards(self, prints: np.ndarray, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
        """Shard numbers and the fingerprints that belong to each.

        A pair on both sides of a ball differs in distance by `reach` at most, so its
        outer member is sent inside too; by the triangle inequality no other need be.
        """
        if self.point is None:
            yield name, prints
            return
        distance = np.bitwise_count(prints ^ self.point).astype(np.int64)
        yield from self.inside.shards(prints[distance <= self.radius + self.reach], 2 * name)
        yield from self.outside.shards(prints[distance > self.radius], 2 * name + 1)


def linked(prints: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all distinct fingerprints within reach of each other, directly or not.

    A fingerprint is compared with those not yet reached, and leaves with its
    neighbours, so a dense group gives one link per member instead of all pairs.
    """
    rest = np.unique(prints)
    while len(rest):
        root, rest = rest[0], rest[1:]
        waiting = [root]
        members = []
        while waiting and len(rest):
            near = np.bitwise_count(rest ^ waiting.pop()) <= reach
            if near.any():
                found, rest = rest[near], rest[~near]
                waiting.extend(found)
                members.append(found)
        if members:
            group = np.concatenate(members)
            yield group, np.full(len(group), root)


def links_in_shard(prints: np.ndarray, reach: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """linked(), for shards that came out larger than planned by way of a tree of their own."""
    if len(prints) <= 2 * SHARD_ROWS:
        return list(linked(prints, reach))
    sample = np.random.default_rng(0).choice(prints, min(len(prints), SAMPLE_ROWS), replace=False)
    tree = VantageTree.plan(sample, len(prints) / SHARD_ROWS, reach)
    return [link for _, part in tree.shards(prints) for link in linked(part, reach)]


def link_fingerprints(prints: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints within reach bits of each other.

    prints has one column, fingerprint, of distinct signed 64-bit numbers. A hashed
    sample of at most about SAMPLE_ROWS of them plans the shards on the driver.
    """
    total = prints.count()
    share = SAMPLE_ROWS / max(total, 1)
    place = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) / float(1 << 30)
    sample = prints.where(place < share).toPandas()["fingerprint"].to_numpy(np.int64)
    tree = VantageTree.plan(np.sort(sample).view(np.uint64), total / SHARD_ROWS, reach)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, part in tree.shards(batch["fingerprint"].to_numpy(np.int64).view(np.uint64)):
                yield pd.DataFrame({"shard": np.full(len(part), shard), "fingerprint": part.view(np.int64)})

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        pairs = links_in_shard(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), reach)
        a, b = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.uint64)]) for k in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.mapInPandas(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int, reach: int) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each row of docs.

    Texts whose fingerprints differ in at most reach bits are linked; component_id is
    the least doc_id that links reach. Texts without words (null ones too) share
    fingerprint zero and are linked like any other. A null doc_id never names a group,
    unless no member has an id.
    """
    printed = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = link_fingerprints(distinct.select("fingerprint"), reach)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
