"""Finds secrets in texts: known forms by pattern, others by how random they look.

Every long run of key characters is a candidate. Two character Markov models, one of
random strings and one of ordinary identifiers, give the log-likelihood ratio of each
candidate. Both are fitted on strings labelled by where they stand: values in known
secret forms are random, and plain words are ordinary.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"
# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN_LENGTH = 12
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}+"
# Matches wherever a keyword of ASSIGN stands, and seldom elsewhere, but fails much sooner.
KEYWORD = r"[PpSsTtAa][AaEeOoPp][SsCcKkIi](?i:sw|re|en|_k|ke)"
ORDINARY = r"[A-Za-z][a-z]{7,}"
# Code points of the models' alphabet.
SYMBOLS = 128
SPAN = "array<struct<start:int,kind:int,end:int>>"
# Totals that are gathered into one array before the next begins.
BLOCK = 256
# Below and above all positions.
NOWHERE = -(1 << 31)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column], start: int) -> Column:
    """Running totals of an array of integers: combine (a sum, a maximum) applied from start on.

    Each total that joins an array copies it. So totals are found within blocks, and what
    comes before each block is added afterwards.
    """

    def totals(block: Column) -> Column:
        def add(state: Column, value: Column) -> Column:
            total = combine(state["last"], value)
            return F.struct(total.alias("last"), F.concat(state["all"], F.array(total)).alias("all"))

        nothing = F.struct(F.lit(start).alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(block, nothing, add, lambda state: state["all"])

    def joined(blocks: Column) -> Column:
        whole = totals(F.transform(blocks, lambda block: F.coalesce(F.try_element_at(block, F.lit(-1)), F.lit(start))))
        before = F.slice(F.concat(F.array(F.lit(start)), whole), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda block, b: F.transform(block, lambda total: combine(b, total))))

    def in_blocks(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
        return once(F.transform(numbers, lambda i: totals(F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))), joined)

    return once(values, in_blocks)


def plus(a: Column, b: Column) -> Column:
    return a + b


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost non-overlapping matches as structs of start, kind, end and match.

    Positions count code points; they follow from the lengths of the matches and of
    the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(both: Column) -> Column:
        # One gap more than matches: the text behind the last match gets a null match.
        length = lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0))
        ends = running(F.zip_with(both["gaps"], both["found"], length), plus, 0)
        span = lambda match, end: F.struct(
            (end - F.length(match)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match.alias("match")
        )
        return F.filter(F.zip_with(both["found"], ends, span), lambda span: span["match"].isNotNull())

    return once(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("gaps")), placed)


def may_hold_secrets(text: Column) -> Column:
    """A quick test that no text with a secret fails."""
    candidate = text.rlike("[0-9]") & text.rlike(CANDIDATE)
    return text.rlike(ACCESS) | text.rlike(HEX) | text.rlike(KEYWORD) | candidate


def known_secrets(text: Column) -> Column:
    """Spans of assigned values, access keys and hex strings."""
    value = lambda span: F.regexp_extract(span["match"], ASSIGN, 1)
    assigned = F.filter(matches(text, ASSIGN, 0), lambda span: F.length(value(span)) >= ASSIGN_LENGTH)
    return F.concat(assigned, matches(text, ACCESS, 1), matches(text, HEX, 2))


def labelled_strings(docs: DataFrame, rows: int) -> DataFrame:
    """Strings labelled random or not, from a hashed sample of about `rows` documents."""
    share = min(1.0, rows / max(docs.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    text = F.coalesce("text", F.lit(""))
    sample = docs.where(F.coalesce(place, F.lit(0.0)) < share).select(text.alias("text"))
    values = F.concat(
        F.filter(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1)), lambda v: v.rlike("[0-9]") & (F.length(v) >= ASSIGN_LENGTH)),
        F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)),
        F.regexp_extract_all("text", F.lit(HEX), F.lit(0)),
    )
    random = sample.select(F.explode(values).alias("string"), F.lit(True).alias("random"))
    ordinary = sample.select(
        F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("string"), F.lit(False).alias("random")
    )
    return random.union(ordinary)


def fit_ratio(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair (first * SYMBOLS + second), random to ordinary.

    labelled has string and random. The pair counts that reach the driver are bounded by
    the alphabet. Random strings lean on a uniform draw from all key characters, so that
    kinds of keys that no sample holds are still recognised.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("string") - 1))
    pairs = labelled.where(F.length("string") > 1).select("string", "random", at.alias("at"))
    code = lambda at: F.ascii(F.substring(F.col("string"), at, F.lit(1)))
    counted = pairs.groupBy("random", code(F.col("at")).alias("a"), code(F.col("at") + 1).alias("b")).count()
    upper, lower, digits = (list(range(ord(a), ord(b) + 1)) for a, b in ("AZ", "az", "09"))
    keys = upper + lower + digits + [ord(c) for c in "+/_-"]
    # Prior counts: in random strings any key character may follow; in identifiers a
    # lower-case letter mostly follows a letter, and a digit a digit.
    counts = {True: np.full((SYMBOLS, SYMBOLS), 1e-3), False: np.full((SYMBOLS, SYMBOLS), 2e-3)}
    counts[True][np.ix_(keys, keys)] = 5.0
    counts[False][np.ix_(upper + lower, lower)] = 1.0
    counts[False][np.ix_(digits, digits)] = 1.0
    for row in counted.collect():
        if row["a"] < SYMBOLS and row["b"] < SYMBOLS:
            counts[row["random"]][row["a"], row["b"]] += row["count"]
    random, ordinary = (np.log(c / c.sum(axis=1, keepdims=True)) for c in (counts[True], counts[False]))
    return [round(float(x), 4) for x in (random - ordinary).ravel()]


def ratio_of(string: Column, ratio: Column) -> Column:
    """Summed log-likelihood ratio of a string of key characters."""

    def summed(codes: Column) -> Column:
        following = F.slice(codes, F.lit(2), F.size(codes))
        # The last character has none behind it.
        pair = lambda a, b: F.coalesce(F.element_at(ratio, a * SYMBOLS + b + 1), F.lit(0.0))
        return F.aggregate(F.zip_with(codes, following, pair), F.lit(0.0), plus)

    return once(F.transform(F.split(string, ""), F.ascii), summed)


def without_overlaps(known: Column, guessed: Column) -> Column:
    """Known spans, and guessed ones that overlap none of them, in order of (start, kind)."""

    def clear(spans: Column) -> Column:
        of_known = lambda value: lambda span: F.when(span["kind"] < 3, value(span)).otherwise(F.lit(NOWHERE))
        # The furthest end of known spans so far, and the nearest start of those still to come (negated).
        reach = running(F.transform(spans, of_known(lambda span: span["end"])), F.greatest, NOWHERE)
        ahead = F.reverse(running(F.transform(F.reverse(spans), of_known(lambda span: -span["start"])), F.greatest, NOWHERE))
        around = F.zip_with(reach, ahead, lambda r, a: F.struct(r.alias("reach"), a.alias("ahead")))
        kept = lambda span, near: F.when(
            (span["kind"] < 3) | ((near["reach"] <= span["start"]) & (near["ahead"] <= -span["end"])),
            F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end")),
        )
        return F.filter(F.zip_with(spans, around, kept), lambda span: span.isNotNull())

    return once(F.array_sort(F.concat(known, guessed)), clear)


def secret_spans(docs: DataFrame, training_rows: int = 3_000, least_ratio: float = 1.0) -> Column:
    """Secrets in the column text of docs: an array of start, kind and end, sorted.

    kind numbers KINDS. Candidates count as secrets if their log-likelihood ratio is at
    least least_ratio per character, they mix digits and letters, and no known form
    overlaps them. The models learn from a sample of about training_rows documents of
    docs, which needs doc_id too. A null text has no secrets.
    """
    fitted = fit_ratio(labelled_strings(docs.select("doc_id", "text"), training_rows))
    ratio = F.split(F.lit(",".join(map(str, fitted))), ",").cast("array<double>")
    looks_random = lambda span: (
        span["match"].rlike("[0-9]")
        & span["match"].rlike("[A-Za-z]")
        & (ratio_of(span["match"], ratio) >= least_ratio * F.length(span["match"]))
    )
    guessed = F.filter(matches(F.col("text"), CANDIDATE, 3), looks_random)
    spans = without_overlaps(known_secrets(F.col("text")), guessed)
    return F.when(may_hold_secrets(F.col("text")), spans).otherwise(F.array().cast(SPAN))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    line = lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, line))


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of each row of docs: counts of the known forms, a hash of their spans, all spans."""
    found = docs.select("doc_id", secret_spans(docs).alias("secrets"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def masked(text: Column, spans: Column, mark: str) -> Column:
    """text with its spans (sorted by start) replaced by mark; overlapping ones by one mark."""

    def pieces(both: Column) -> Column:
        # Four bytes for each code point, so that pieces are cut without counting through the text.
        wide, spans = both["wide"], both["spans"]
        reach = running(F.transform(spans, lambda span: span["end"]), F.greatest, 0)

        def piece(before: Column, span: Column) -> Column:
            until = F.coalesce(span["start"], (F.octet_length(wide) / 4).cast("int"))
            between = F.decode(F.substring(wide, before * 4 + 1, F.greatest(until - before, F.lit(0)) * 4), "UTF-32")
            return F.when(span.isNull(), between).when(until >= before, F.concat(between, F.lit(mark))).otherwise("")

        # The text behind the last span has no span of its own.
        return F.array_join(F.zip_with(F.concat(F.array(F.lit(0)), reach), spans, piece), "")

    return once(F.struct(F.encode(text, "UTF-32").alias("wide"), spans.alias("spans")), pieces)


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """docs with each secret in text replaced by mark; overlapping ones by one mark.

    All other text and all columns stay as they are, whatever their names.
    """
    found = docs.select(F.struct(*docs.columns).alias("row"), "text", secret_spans(docs).alias("secrets"))
    clean = F.when(F.size("secrets") > 0, masked(F.col("text"), F.col("secrets"), mark)).otherwise(F.col("text"))
    return found.select(*[clean.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
