"""Operators that relate documents to each other, and the pipeline, on small invented rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import fingerprints, near_duplicates, source_mixing
from meterline.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)]
    random.Random(1).shuffle(edges)
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vantage_shards_lose_no_pair():
    draw = np.random.default_rng(2)
    prints = draw.integers(0, 2**63, 400, dtype=np.uint64)
    near = prints[:200] ^ (np.uint64(1) << draw.integers(0, 64, 200, dtype=np.uint64))
    every = np.unique(np.concatenate([prints, near, near ^ np.uint64(5)]))
    shards = [set(part.tolist()) for _, part in near_duplicates.VantageTree.plan(every, 16, 2).shards(every)]
    assert len(shards) > 8
    for a in every.tolist():
        for b in every[np.bitwise_count(every ^ np.uint64(a)) <= 2].tolist():
            assert any(a in shard and b in shard for shard in shards)


def test_near_duplicate_groups(spark):
    draw = random.Random(4)
    base = [" ".join(draw.choices("abcdefghijklmnop", k=300)) for _ in range(3)]
    rows = [(5, base[0]), (3, base[0].upper()), (8, base[1]), (9, base[2]), (2, None), (7, " \n"), (3, base[0])]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS)
    found = near_duplicates.near_duplicate_groups(docs, 3, 2).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(2, 2), (3, 3), (3, 3), (5, 3), (7, 2), (8, 8), (9, 9)]
    assert {r.fingerprint for r in found if r.component_id == 2} == {"0" * 16}


def plain_targets(sizes: dict, weights, most: int) -> dict:
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        open_weight = sum(weight[n] for n in names if n not in full)
        over = [n for n in names if n not in full and left * weight[n] / open_weight > most * sizes[n]]
        if not over:
            return {n: full.get(n, left * weight[n] / open_weight if open_weight else 0) for n in names}
        full |= {n: most * sizes[n] for n in over}


def test_targets_equal_a_plain_version(spark):
    draw = random.Random(6)
    for _ in range(5):
        sizes = {name: draw.choice([0, 1, 10, 500, 9000]) for name in ["a", "B", "é", "z", "c", None]}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_mixing.source_targets(table, (5, 2, 1), 3).collect()}
        want = plain_targets(sizes, (5, 2, 1), 3)
        assert all(abs(got[name] - want[name]) < 1e-6 for name in sizes)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    draw = random.Random(8)
    rows = [(i, "word " * draw.randint(1, 60), None, draw.choice(["a", "b", "c", None]), None) for i in range(3000)]
    rows += [(4000, None, None, "a", None), (4001, "", None, "d", None)]
    docs = spark.createDataFrame(rows, DOCS)
    first = source_mixing.mixture_report(docs).collect()
    again = source_mixing.mixture_report(docs.repartition(5)).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    source = {row[0]: row[3] for row in rows}
    for name in ["a", "b", "c", None, "d"]:
        own = [r for r in first if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        assert all(r.taken <= 3 * r.size for r in own)


def test_no_range_of_keys_is_crowded_at_any_weight(spark):
    texts = spark.range(100000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    for weight in (source_mixing.LEAST_WEIGHT, 1.0, 50.0):
        drawn = source_mixing.with_draws(texts, F.lit(weight))
        sizes = drawn.groupBy(source_mixing.key_range(F.lit(200).cast("long"))).count()
        assert sizes.agg(F.max("count")).first()[0] < 10000


def test_good_documents_come_first(spark):
    rows = [(i, "good words here" if i % 2 else "b%d $$ ##", None, "a" if i < 900 else "b", None) for i in range(1000)]
    report = source_mixing.mixed_documents(spark.createDataFrame(rows, DOCS).where("source = 'a'").union(
        spark.createDataFrame([(i, "word " * 3000, None, "b", None) for i in range(2000, 2001)], DOCS)
    ))
    taken = report.where("source = 'a'").groupBy((F.col("doc_id") % 2).alias("odd")).count().collect()
    counts = {r.odd: r["count"] for r in taken}
    assert counts[1] >= counts.get(0, 0)


def test_fingerprints_add_up_and_ignore_order(spark):
    texts = ["One. Two.\nThree four.", "Three four.\nOne. Two.", "One. Two.", "Three four.", None, ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    prints = [r.p for r in rows.select(fingerprints.fingerprint(F.col("text")).alias("p")).collect()]
    assert prints[0] == prints[1] != prints[2]
    assert [(a + b) & fingerprints.MASK for a, b in zip(prints[2], prints[3])] == prints[0]
    assert set(prints[4]) == set(prints[5]) == {0}


def test_likeness_without_whole_common_sentences(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    unspaced = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(n))
    pairs = []
    for make, gap in ((prose, " "), (unspaced, "")):
        half = make(400)
        pairs += [(half + gap + make(400), half + gap + make(400)), (make(800), make(800))]
    # One line repeated more often than 15 bits count, with and without a line more.
    pairs.append(("again\n" * 40000, "again\n" * 20000 + "more"))
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string")
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    found = [r.near for r in rows.select("i", near.alias("near")).orderBy("i").collect()]
    assert all(0.25 < found[i] < 0.75 for i in (0, 2)) and all(found[i] < 0.3 for i in (1, 3)) and found[4] > 0.99


def test_edits_take_the_next_document(spark):
    texts = {1: "First text. It is short.", 5: "Füße\nand more", 9: None, 12: "z" * 30, None: "without id"}
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], DOCS)
    order = [12, 9, 5, 1, None]
    found = {r.doc_id: r for r in fingerprints.edit_report(docs).collect()}
    assert len(found) == len(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        text, after = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        assert found[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1


def test_an_empty_table_gives_empty_results(spark):
    empty = spark.createDataFrame([], DOCS)
    assert fingerprints.edit_report(empty).count() == 0
    assert near_duplicates.near_duplicate_groups(empty, 3, 2).count() == 0
    assert source_mixing.mixture_report(empty).count() == 0


def test_one_row_of_each_group_stays_with_and_without_ids(spark):
    rng = random.Random(3)
    one, two, three, four = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(4))
    rows = [(None, one), (None, two), (None, two), (7, three), (7, four), (5, four), (None, four)]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, one), (0, two), (7, three), (5, four)])


def test_texts_without_letters_go_with_and_without_labels(spark):
    texts = ["some words", "12 + 3", None, "", "more words"]
    for lang in ("en", None):
        docs = spark.createDataFrame([(i, text, lang, None, None) for i, text in enumerate(texts)], DOCS)
        kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
        assert sorted(r.doc_id for r in kept) == [0, 4]
