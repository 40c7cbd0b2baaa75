"""The raw CSV load against a plain-Python version of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from meterline.jobs import loads

INT = re.compile(r"[+-]?[0-9]+")
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|([+-])([0-9]{2})(:([0-9]{2}))?)"
)


def _int(s):
    if not INT.fullmatch(s):
        raise ValueError
    v = int(s)
    if not -(2**31) <= v < 2**31:
        raise ValueError
    return v


def _double(s):
    if not NUM.fullmatch(s):
        raise ValueError
    v = float(s)
    if math.isinf(v) or math.isnan(v):
        raise ValueError
    return v


def _charge(s):
    if not NUM.fullmatch(s):
        raise ValueError
    try:
        v = Decimal(s).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        raise ValueError
    if abs(v) >= Decimal(10) ** 10:
        raise ValueError
    return v


def _time(s):
    m = TIME.fullmatch(s)
    if not m:
        raise ValueError
    y, mo, d, h, mi, sec = (int(m.group(i)) for i in range(1, 7))
    frac = int((m.group(7) or ".0")[1:].ljust(6, "0"))
    if h > 23 or mi > 59 or sec > 59:
        raise ValueError
    local = dt.datetime(y, mo, d, h, mi, sec, frac, tzinfo=dt.timezone.utc)
    offset = 0
    if m.group(8) != "Z":
        oh, om = int(m.group(10)), int(m.group(12) or 0)
        if oh > 23 or om > 59 or (m.group(9) == "-" and not m.group(11)):
            raise ValueError
        offset = (1 if m.group(9) == "+" else -1) * (oh * 3600 + om * 60)
    return local - dt.timedelta(seconds=offset)


def _text(limit):
    def convert(s):
        if len(s) > limit:
            raise ValueError
        return s
    return convert


CONVERTERS = [_int, _time, _text(50), _int, _int, _int, _double, _charge, _text(7)]
KEYS = (0, 1, 2, 3, 7)


def _fingerprint(v):
    t = v[1]
    frac = "" if t.microsecond == 0 else "." + f"{t.microsecond:06d}".rstrip("0")
    text = f"{v[0]}_{t:%Y-%m-%d %H:%M:%S}{frac}+00_{v[2]}_{v[3]}_{v[7]:.8f}"
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def brute_force(folder):
    batches = pq.read_table(f"{folder}/usage_batches.parquet").to_pylist()
    lines = pq.read_table(f"{folder}/usage_lines.parquet").to_pylist()
    by_batch = {}
    for row in lines:
        by_batch.setdefault(row["batch_id"], []).append(row)
    text = sorted((b for b in batches if b["delivered_as"] == "text"), key=lambda b: (b["delivered_at"], b["batch_id"]))
    stored = {}
    for b in text:
        rows = sorted(by_batch.get(b["batch_id"], []), key=lambda r: r["line_no"])
        fields = [(r["line_no"], next(csv.reader([r["line"]])) if r["line"] else []) for r in rows]
        if any(len(f) != 9 for _, f in fields[:5]):
            continue
        staged, ok = [], True
        for line_no, f in fields:
            if len(f) != 9:
                continue
            values = []
            for conv, s in zip(CONVERTERS, f):
                if s == "":
                    values.append(None)
                    continue
                try:
                    values.append(conv(s))
                except ValueError:
                    ok = False
                    values.append(None)
            if any(values[i] is None for i in KEYS):
                ok = False
            staged.append((line_no, values))
        if not ok:
            continue
        for line_no, values in staged:
            stored.setdefault(_fingerprint(values), (b["batch_id"], line_no, values))
    return stored


def test_text_load_matches_brute_force(spark, small):
    expected = brute_force(small)
    got = {r["event_uuid"]: r for r in loads.fact_table_from_files(spark, small).collect()}
    assert set(got) == set(expected)
    for uuid, (_, _, values) in expected.items():
        row = got[uuid]
        assert (row["customer_id"], row["event_type"], row["rate_plan_id"], row["charge"], row["month"]) == (
            values[0], values[2], values[3], values[7], values[8]
        )
        assert row["duration"] == values[6]
