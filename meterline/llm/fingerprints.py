"""Order-independent text fingerprints that can be updated paragraph by paragraph.

A fingerprint is a sum, word by word modulo 2**60, of vectors hashed from the
paragraphs of a text. Adding or removing a paragraph adds or subtracts its vector.
The first words identify the set of paragraphs (with repeats). The others hold 120
counters. Each run of three tokens within a paragraph adds 1 to or takes 1 from one of
them, both chosen by its hash; the angle between the counters of two texts tells how
much they share (a count sketch).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODULUS_BITS = 60
MASK = (1 << MODULUS_BITS) - 1
EXACT_WORDS = 4
COUNTERS = 120
# A word holds two signed counters. No array of tokens is long enough to overrun one.
COUNTER_BITS = 30
PARAGRAPH_END = r"\n+"
# Scripts without spaces give single characters, and long unbroken runs are cut.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
TOKEN = rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,16}}"


def _sum(values: Column, of: Callable[[Column], Column]) -> Column:
    """Sum of of(value) over an array, modulo 2**60."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + of(x)).bitwiseAND(F.lit(MASK)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use names it."""
    return F.transform(F.array(value), use)[0]


def shingles(paragraph: Column) -> Column:
    """Hashes of each token with the two after it; the last tokens have fewer after them."""
    tokens = F.transform(F.regexp_extract_all(paragraph, F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))
    return _once(tokens, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))


def counters(hashes: Column) -> Column:
    """For each counter, the hashes that add to it less those that take from it.

    Each hash falls in one of two slots per counter. Sorted together with a mark behind
    each slot, the places of the marks tell how many hashes the slots hold.
    """
    slots = F.transform(hashes, lambda h: (2 * F.pmod(h, F.lit(2 * COUNTERS))).cast("int"))
    marks = F.sequence(F.lit(1), F.lit(4 * COUNTERS - 1), F.lit(2))
    placed = F.transform(F.sort_array(F.concat(slots, marks)), lambda x, i: F.when(x % 2 == 1, i))
    behind = F.concat(F.array(F.lit(-1)), F.filter(placed, F.isnotnull))
    numbers = F.sequence(F.lit(0), F.lit(COUNTERS - 1))
    return _once(behind, lambda b: F.transform(numbers, lambda c: 2 * b[2 * c + 1] - b[2 * c] - b[2 * c + 2]))


def fingerprint(text: Column) -> Column:
    """Fingerprint words of a text: 4 exact sums and 60 words of counters.

    Paragraphs end at line breaks, and empty ones count for nothing. A text without
    paragraphs, such as a null one, has only zeros.
    """
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")

    def vector(parts: Column) -> Column:
        exact = [_sum(parts, lambda p, i=i: F.xxhash64(F.lit(i), p).bitwiseAND(F.lit(MASK))) for i in range(EXACT_WORDS)]
        pairs = F.sequence(F.lit(0), F.lit(COUNTERS // 2 - 1))
        packed = lambda c, i: (F.shiftleft(c[2 * i + 1].cast("long"), COUNTER_BITS) + c[2 * i]).bitwiseAND(F.lit(MASK))
        counts = _once(counters(F.flatten(F.transform(parts, shingles))), lambda c: F.transform(pairs, lambda i: packed(c, i)))
        return F.concat(F.array(*exact), counts)

    return _once(paragraphs, vector)


def as_text(words: Column) -> Column:
    """A fingerprint as hexadecimal digits, 15 for each word."""
    return F.lower(F.array_join(F.transform(words, lambda w: F.lpad(F.hex(w), 15, "0")), ""))


def counts_of(words: Column) -> Column:
    """The signed counters of a fingerprint."""
    half = 1 << (COUNTER_BITS - 1)
    signed = lambda value: F.pmod(value + half, F.lit(2 * half)) - half
    # A negative low counter has borrowed from the high one.
    split = lambda w: F.array(signed(w), signed(F.shiftright(w - signed(w), COUNTER_BITS)))
    return F.flatten(F.transform(F.slice(words, EXACT_WORDS + 1, COUNTERS // 2), split)).cast("array<double>")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common wording of two texts from their fingerprints, 0 to 1.

    It is the cosine of their counters, with an error of about 0.1, and 1 if the
    fingerprints are equal.
    """

    def cosine(pair: Column) -> Column:
        dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda t, v: t + v)
        x, y = pair["x"], pair["y"]
        return F.coalesce(F.try_divide(dot(x, y), F.sqrt(dot(x, x) * dot(y, y))), F.lit(0.0))

    pair = F.array(F.struct(counts_of(a).alias("x"), counts_of(b).alias("y")))
    near = F.transform(pair, cosine)[0]
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), near)))


def range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending bounds are at most value, found by bisection."""
    if not bounds:
        return F.lit(0)
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])

    def descend(found: Column, step: Column) -> Column:
        fits = (found + step <= len(bounds)) & (F.get(table, found + step - 1) <= value)
        return F.when(fits, found + step).otherwise(found)

    return F.aggregate(steps, F.lit(0), descend)


def with_next(rows: DataFrame, key: str, following: dict[str, str]) -> DataFrame:
    """Adds to each row columns of the next row in descending order of key, the first after the last.

    following maps columns of rows to their new names. Null keys come last, and rows with
    equal keys follow each other in order of their other columns. The rows are dealt into
    ranges of the key, several for each shuffle partition; the first row of a range is also
    sent to the range before, so no range needs to see another.
    """
    spark = rows.sparkSession
    order = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    keys = rows.select(order.alias("order"))
    bounds = keys.agg(F.percentile_approx("order", F.array(*map(F.lit, shares)), 10 * ranges).alias("bounds")).first()["bounds"]
    bounds = sorted(set(bounds or []))
    # One row per range: its greatest key.
    heads = keys.groupBy(range_number(F.col("order"), bounds).alias("range")).agg(F.max("order").alias("head"))
    heads = sorted((r["range"], r["head"]) for r in heads.collect())
    if not heads:
        return rows.select("*", *[F.col(old).alias(new) for old, new in following.items()])
    before = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    sent = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])

    dealt = rows.select("*", order.alias("order"), range_number(order, bounds).alias("range"), F.lit(False).alias("guest"))
    guests = dealt.where(F.col("order").isin(list(before))).withColumns(
        {"range": F.element_at(sent, F.col("order")), "guest": F.lit(True)}
    )
    ties = [name for name in rows.columns if name != key]
    line = Window.partitionBy("range").orderBy("guest", F.desc("order"), *ties)
    joined = dealt.unionByName(guests).select(
        "*", *[F.lead(old).over(line).alias(new) for old, new in following.items()]
    )
    return joined.where(~F.col("guest")).drop("order", "range", "guest")


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: per row of docs, its own and that of an edited text.

    The edited text keeps the first half of the text and replaces as many code points as
    follow by the beginning of the next document (in descending doc_id, the first after the
    last). near_edited and near_next are the likeness of the text's fingerprint to that of
    the edited text and of the next document. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("words", fingerprint(F.col("text")))
    paired = with_next(rows, "doc_id", {"text": "next_text", "words": "next_words"})
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half))
    done = paired.withColumn("edited", edited).withColumn("edited_words", fingerprint(F.col("edited")))
    return done.select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("words")).alias("fingerprint"),
        as_text(F.col("edited_words")).alias("edited_fingerprint"),
        likeness(F.col("words"), F.col("edited_words")).alias("near_edited"),
        likeness(F.col("words"), F.col("next_words")).alias("near_next"),
    )
