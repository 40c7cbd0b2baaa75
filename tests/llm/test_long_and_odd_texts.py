"""Long texts, badly formed pages and clashing column names."""

from __future__ import annotations

import itertools
import random
import re


import corpus_pipeline
from meterline.llm import main_text, secret_scan, source_mixing
from meterline.llm.labelled_pages import LABELLED_PAGES

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_known_secrets(text: str) -> list[tuple[int, int, int]]:
    assigned = [m for m in re.finditer(secret_scan.ASSIGN, text) if len(m[1]) >= secret_scan.ASSIGN_LENGTH]
    found = [(m.start(), 0, m.end()) for m in assigned]
    for kind, pattern in ((1, secret_scan.ACCESS), (2, secret_scan.HEX)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text)]
    return sorted(found)


def plainly_masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, reach = "", 0
    for start, _, end in spans:
        if start >= reach:
            out += text[reach:start] + "[secret]"
        reach = max(reach, end)
    return out + text[reach:]


def test_secrets_equal_a_plain_search(spark):
    """All credentials here are drawn at random for the test."""
    draw = random.Random(5)
    key = lambda letters, n: "".join(draw.choices(letters, k=n))
    makers = [
        lambda: "password = " + key("abcXYZ019+/", draw.randint(8, 30)),
        lambda: 'api_key": "' + key("0123456789abcdef", 40),
        lambda: "AKIA" + key("ABCDEFGH0123", draw.randint(10, 20)),
        lambda: key("0123456789abcdef", draw.randint(10, 40)),
        lambda: key("ABCDEFGHIJKLMNabcdefghijklmn0123456789", 40),
        lambda: key("é😀 word\n", 9),
        lambda: "_internationalisation_helpers",
    ]
    texts = [key(" ,é😀", draw.randint(0, 2)).join(draw.choice(makers)() for _ in range(draw.choice([1, 5, 40]))) for _ in range(120)]
    # More matches than a block of totals holds, and one very long match.
    texts += [" ".join(key("0123456789abcdef", 32) for _ in range(n)) for n in (255, 256, 257, 3000)]
    texts += ["Ab3" * 100_000, "", None, "no secret"]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(texts)], DOCS)
    found = docs.select("doc_id", secret_scan.secret_spans(docs).alias("spans")).collect()
    masked = {row.doc_id: row.text for row in secret_scan.without_secrets(docs).collect()}
    guesses = 0
    for row in found:
        text, spans = texts[row.doc_id], list(map(tuple, row.spans))
        known = plain_known_secrets(text or "")
        assert [span for span in spans if span[1] < 3] == known and spans == sorted(spans)
        for start, _, end in (span for span in spans if span[1] == 3):
            guesses += 1
            assert re.fullmatch(secret_scan.CANDIDATE, text[start:end])
            assert not any(a < end and start < b for a, _, b in known)
        assert masked[row.doc_id] == (None if text is None else plainly_masked(text, spans))
    assert guesses > 50


def test_pages_of_unclosed_tags():
    for part in ("<b>x", "<div><b>y", "<i></u><h2>z", "<li><a>w"):
        blocks = main_text.read_blocks(part * 50_000)
        assert sum(len(block.text.replace(" ", "")) for block in blocks) == 50_000


def test_best_labels_equal_those_of_all_sequences():
    model = main_text.BlockModel.fit(LABELLED_PAGES)
    for page in LABELLED_PAGES:
        blocks = main_text.read_blocks(page)[:9]
        scores = [sum(model.weights.get(name, 0.0) for name in row) for row in main_text.features(blocks)]

        def total(labels):
            moves = sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))
            return moves + sum(score for score, label in zip(scores, labels) if label)

        best = max(itertools.product((0, 1), repeat=len(blocks)), key=total)
        assert model.decode(blocks) == list(best)


def test_the_mix_does_not_depend_on_wide_ranges(spark, monkeypatch):
    draw = random.Random(9)
    rows = [(i, "word " * draw.randint(1, 60), None, draw.choice("abc"), None) for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCS)
    monkeypatch.setattr(source_mixing, "RANGE_ROWS", 10)
    mixes = []
    for wide in (1, 7, 100_000):
        monkeypatch.setattr(source_mixing, "WIDE", wide)
        mixes.append(sorted(map(tuple, source_mixing.mixture_report(docs).collect())))
    assert mixes[0] == mixes[1] == mixes[2]


def test_columns_of_any_name_pass_through_the_pipeline(spark, tmp_path):
    """The texts and the password are made up for the test."""
    draw = random.Random(2)
    prose = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(80))
    names = ["shared", "secrets", "digest", "row", "row_digest", "filled", "copies", "target", "lang_pred"]
    texts = [prose() + f" number {i}" for i in range(30)]
    passage = prose()
    texts += [texts[0], texts[1] + " " + passage, "password = hunter2hunter2 " + prose(), None, "12 34"]
    rows = [(i, text, "en", "web", None, *[f"{name} {i}" for name in names]) for i, text in enumerate(texts)]
    schema = ", ".join([DOCS, *[f"{name} string" for name in names]])
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in mix} == set(range(33)) - {30, 31}
    for row in mix:
        assert [row[name] for name in names] == [f"{name} {row.doc_id}" for name in names]
        assert row.text == texts[row.doc_id].replace("password = hunter2hunter2", "[secret]")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert secret_scan.secret_report(docs).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_pages(pages).count() == 0
