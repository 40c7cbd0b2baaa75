"""CSV splitting and strict conversions of raw delivery fields."""

from __future__ import annotations

import csv
import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from meterline.functions import conversions as conv
from meterline.functions.csv_text import csv_fields
from meterline.functions.fingerprint import timestamp_text


def python_fields(line: str) -> list[str]:
    if line == "":
        return []
    return next(csv.reader([line]))


def test_split_agrees_with_python_csv_on_random_lines(spark):
    rng = random.Random(7)
    alphabet = ['a', 'b', ',', '"', ' ', '""', ',"']
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    lines += ['a,"b""c",d', ",", '"a"b"c",d', '"abc,def', 'x"y,"z"', '﻿1,2', '"",""', '""""']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == python_fields(line), line


def test_a_long_quoted_field_is_split(spark):
    text = "a,b" * 100_000
    line = spark.createDataFrame([(f'1,"{text}","c""d"',)], "line string")
    assert line.select(csv_fields(F.col("line"))).first()[0] == ["1", text, 'c"d']


def test_the_text_of_a_time_takes_no_regular_expression(spark):
    times = spark.sql("SELECT timestamp_micros(m) AS t FROM VALUES (1725148800120000L), (-1L), (0L) AS v(m)")
    texts = times.select(timestamp_text(F.col("t")).alias("text"))
    assert [row[0] for row in texts.collect()] == ["2024-09-01 00:00:00.12+00", "1969-12-31 23:59:59.999999+00", "1970-01-01 00:00:00+00"]
    assert "regexp" not in times.select(timestamp_text(F.col("t")))._jdf.queryExecution().analyzed().toString()


def _convert(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    value, ok = fn(F.col("s"))
    return [(r["v"], r["ok"]) for r in df.select(value.alias("v"), ok.alias("ok")).collect()]


def test_integers(spark):
    got = _convert(spark, conv.to_int, ["12", "+5", "-7", "1.0", "abc", "2147483648", " 1", "", None])
    assert got == [(12, True), (5, True), (-7, True), (None, False), (None, False), (None, False),
                   (None, False), (None, True), (None, True)]


def test_charges_round_half_away_from_zero(spark):
    got = _convert(spark, conv.to_charge, ["0.000000015", "-0.000000015", "0.50", "1e3", "10000000000", "NaN", "1d"])
    assert got == [
        (Decimal("0.00000002"), True),
        (Decimal("-0.00000002"), True),
        (Decimal("0.50000000"), True),
        (Decimal("1000.00000000"), True),
        (None, False),
        (None, False),
        (None, False),
    ]


def test_durations(spark):
    got = _convert(spark, conv.to_double, ["60", "60.0", "1e400", "inf", "1d", ".5"])
    assert got == [(60.0, True), (60.0, True), (None, False), (None, False), (None, False), (0.5, True)]


def test_times_with_offsets_become_utc_instants(spark):
    values = [
        "2026-04-01T10:00:00Z",
        "2026-04-01 13:00:00+03:00",
        "2026-04-01 10:00:00+00",
        "2026-04-01T10:00:00.5-02:30",
        "2026-02-30T00:00:00Z",
        "2026-04-01",
        "2026-04-01T10:00:00",
        "2026-04-01T24:00:00Z",
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    value, ok = conv.to_instant(F.col("s"))
    got = df.select(F.unix_micros(value).alias("v"), ok.alias("ok")).collect()
    ten = int(dt.datetime(2026, 4, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert [(r["v"], r["ok"]) for r in got] == [
        (ten, True),
        (ten, True),
        (ten, True),
        (ten + (2 * 3600 + 30 * 60) * 1_000_000 + 500_000, True),
        (None, False),
        (None, False),
        (None, False),
        (None, False),
    ]


def test_a_final_line_break_does_not_convert(spark):
    assert _convert(spark, conv.to_int, ["5\r", "5\n", "5"]) == [(None, False), (None, False), (5, True)]
    assert _convert(spark, conv.to_double, ["5.0\n"]) == [(None, False)]
    assert _convert(spark, conv.to_charge, ["5.0\r"]) == [(None, False)]


def test_offsets(spark):
    at = "2026-04-01 10:00:00"
    zones = ["+19:00", "-23:30", "-05", "+24:00", "+00\n", "Z\r"]
    _, ok = conv.to_instant(F.col("s"))
    df = spark.createDataFrame([(at + zone,) for zone in zones], "s string")
    assert [r["ok"] for r in df.select(ok.alias("ok")).collect()] == [True, True, False, False, False, False]


def test_bounded_text(spark):
    assert _convert(spark, conv.to_month, ["2024-01", "2024-01-15", ""]) == [
        ("2024-01", True), (None, False), (None, True)
    ]
