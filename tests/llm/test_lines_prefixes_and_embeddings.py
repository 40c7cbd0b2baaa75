"""Repeated lines, conversation prefixes and whitening against plain versions, on small invented rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import repeated_lines
from meterline.llm.leading_components import leading_components
from meterline.llm.perfect_hash import PerfectHash
from meterline.llm.prefix_trie import gathered_turns, prefix_trie
from meterline.llm.whitening import grid_codes, whiten

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def line_key(line):
    stripped = line.strip(" \t\n\x0b\x0c\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in stripped)


def plainly_without_repeated_lines(docs):
    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(line_key(line), set()).add(doc_id)
    kept = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        stay = [line for line in lines if len(line_key(line)) < 10 or min(holders[line_key(line)]) == doc_id]
        kept.append((doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(kept)


@pytest.mark.parametrize("common_share", [repeated_lines.COMMON_SHARE, 0.02, 2.0])
def test_repeated_lines_equal_a_plain_search(spark, common_share, monkeypatch):
    """Whether lines are looked up in the common index, in several shards, or in both."""
    monkeypatch.setattr(repeated_lines, "SHARD_KEYS", 7)
    draw = random.Random(4)
    lines = ["ten chars!", "nine char", "Ünïcödé 10", " \tA Line with Space\r", "a line with space", "", "éééééééééé", "ÀBCDEFGHIJ", "Àbcdefghij"]
    lines += [f"line number {n} of many" for n in range(40)]
    docs = [(n - 30, "\n".join(draw.choices(lines, k=draw.randint(0, 12)))) for n in range(80)]
    docs += [(100, None), (101, ""), (102, "one long line " * 20_000), (103, "once only here\nonce only here")]
    frame = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "doc_id long, text string, n_lines int, probe_id string")
    got = repeated_lines.without_repeated_lines(frame, common_share).collect()
    assert sorted(map(tuple, got)) == plainly_without_repeated_lines(docs)


def test_repeated_lines_of_repeated_and_missing_ids(spark):
    rows = [(1, "the same line"), (1, "the same line"), (None, "the same line"), (None, "another line of text")]
    kept = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((row.doc_id or 0, row.text) for row in kept.collect()) == [
        (0, ""), (0, "another line of text"), (1, "the same line"), (1, "the same line"),
    ]
    assert repeated_lines.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_each_key_has_its_own_place():
    draw = np.random.default_rng(2)
    for size in (0, 1, 2, 1000, 30_000):
        high, low = draw.integers(0, 2**64, (2, size), dtype=np.uint64)
        high[: size // 2] = 5
        places = PerfectHash.build(high, low).places(high, low)
        assert np.array_equal(np.sort(places), np.arange(size))


def plain_trie(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = []
    for prefix, ids in members.items():
        below = [node for node in members if node[: len(prefix)] == prefix]
        parents = {node[:-1] for node in below if node}
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(prefix))))
        nodes.append(
            (
                min(ids),
                len(prefix),
                min(members[prefix[:-1]]) if prefix else None,
                len(ids),
                sum(len(node) == len(prefix) + 1 for node in below),
                sum(node not in parents for node in below),
                sum((len(members[node]) - 1) * len(node[-1][1]) for node in below if node),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(nodes, key=lambda node: node[:2])


@pytest.mark.parametrize("width", [2, 8])
def test_prefix_trie_equals_a_plain_one(spark, width):
    """Conversations invented for the test: copies, beginnings of others, and very long ones."""
    draw = random.Random(width)
    turn = lambda: (draw.choice(["user", "tool"]), draw.choice(["", "yes", "né", "user:"]))
    conversations = {draw.randrange(-50, 10_000): [turn() for _ in range(draw.choice([0, 1, 2, 4, 9]))] for _ in range(90)}
    conversations |= {20_000 + n: [("user", "yes")] * 30 for n in range(5)}
    rows = [(conv_id, turns or None, "x", 1) for conv_id, turns in conversations.items()] + [(None, [("user", "lost")], "x", 1)]
    frame = spark.createDataFrame(rows, f"{TURNS}, node string, depth int")
    got = sorted((tuple(row) for row in prefix_trie(frame, width).collect()), key=lambda node: node[:2])
    assert got == plain_trie(conversations)


def test_turns_are_gathered_in_order(spark):
    # Turns made up for the test.
    rows = [(1, 2, "b", "last"), (1, None, None, "first"), (1, 0, "a", None), (1, 0, "a", None), (None, 1, "a", "x")]
    turns = gathered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(row.conv_id, [tuple(t) for t in row.turns]) for row in turns.collect()] == [
        (1, [("", "first"), ("a", ""), ("a", ""), ("b", "last")])
    ]
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_leading_components_with_equal_eigenvalues():
    draw = np.random.default_rng(1)
    turned, _ = np.linalg.qr(draw.standard_normal((40, 40)))
    for wanted in ([5.0] * 4 + [3.0] * 3 + [1.0] * 33, list(range(40, 0, -1)), [1.0] + [0.0] * 39):
        matrix = turned @ np.diag(wanted) @ turned.T
        values, vectors = leading_components(matrix, 16)
        assert np.allclose(values, wanted[:16], atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(16), atol=1e-13)


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(8)
    vectors = (draw.standard_normal((200, 6)) * [9, 5, 3, 2, 1, 0]).tolist()
    vectors += [vectors[0]] * 50
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(n, vector, "x") for n, vector in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, codes string")
    got = whiten(frame, "vec_id", grid_codes(F.col("embedding")), 4).orderBy("vec_id", "component").toPandas()

    codes = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    fit = np.unique(codes, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    order = np.argsort(-values)[:4]
    wanted = (codes - sums / n) @ axes[:, order] / np.sqrt(values[order])
    assert got["vec_id"].tolist() == np.repeat(np.arange(250), 4).tolist()
    assert got["component"].tolist() == [1, 2, 3, 4] * 250 and set(got["n"]) == {n}
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 4)), np.abs(wanted), atol=1e-9)
    assert got["deviation"].tolist() == np.repeat(np.sum((n * codes - sums) ** 2, axis=1), 4).tolist()
    assert np.allclose(got["explained"][:4], values[order] / values.sum()) and got["identity_error"].max() < 1e-10


def test_whitening_without_variance(spark):
    form = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, form), "vec_id", grid_codes(F.col("embedding"))).count() == 0
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [-1e300, 0.5])], form)
    assert whiten(huge, "vec_id", grid_codes(F.col("embedding"))).where("deviation IS NULL").count() > 0
