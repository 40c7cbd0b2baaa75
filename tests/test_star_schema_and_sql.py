"""The star schema's keys and service types, and the fingerprint as a SQL function."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meterline.functions.fingerprint import fingerprint_of
from meterline.functions.sql_functions import register_functions
from meterline.jobs import versions
from meterline.operators.star_schema import build_star_schema, numbered, service_type
from meterline.plans.versions import load_new_deliveries
from meterline.schema import RECORD_SCHEMA
from meterline.sources.versioned_table import VersionedTable
from meterline.sources.workspace import new_location, new_name
from tests.builders import batch, deliveries, record


def test_numbers_have_no_gaps(spark):
    draw = random.Random(1)
    values = draw.sample(range(100_000), 5000)
    got = numbered(spark.createDataFrame([(v, "x") for v in values], "value int, name string").repartition(13), "value", "number")
    assert [tuple(row) for row in got.orderBy("value").collect()] == [(v, "x", n) for n, v in enumerate(sorted(values), 1)]
    assert numbered(spark.createDataFrame([], "value int"), "value", "number").count() == 0


def test_keys_stay_when_more_is_delivered(spark):
    # Made-up deliveries; the later one has smaller ids and arrives last.
    first = [record(2, n, 50 - n, "2024-07-01T23:59:59Z", " voice \u200bIntl\t", 9 - n % 2, "0.5") for n in range(1, 6)]
    later = [record(1, n, n, "2024-07-02T00:00:00Z", "VOICE_INTL", n, "1", duration=None) for n in range(1, 4)]
    days = [batch(2, "typed", "2024-08-01T00:00:00Z"), batch(1, "typed", "2024-08-02T00:00:00Z")]
    keys = []
    for count in (1, 2):
        d = deliveries(spark, days[:count], (first + later) if count == 2 else first)
        table = VersionedTable(spark, new_name("usage"))
        load_new_deliveries(table, d)
        star = build_star_schema(table.stored(), d.batches, new_location(spark, "star"))
        keys.append({row["customer_sk"]: row["customer_id"] for row in star.customers.collect()})
    assert keys[0] == {1: 49, 2: 48, 3: 47, 4: 46, 5: 45} and keys[1] == keys[0] | {6: 1, 7: 2, 8: 3}
    assert {tuple(row) for row in star.rate_plans.collect()} == {(1, 8), (2, 9), (3, 1), (4, 2), (5, 3)}
    assert {tuple(row) for row in star.dates.collect()} == {(20240701, dt.date(2024, 7, 1)), (20240702, dt.date(2024, 7, 2))}
    facts = star.events.collect()
    assert len(facts) == 8 and {row["service_type"] for row in facts} == {"VOICE_INTL"}


def test_service_types(spark):
    spellings = {"SMS": "SMS", "  sms ": "SMS", "\u200bda\u200bta  hd": "DATA_HD", "": "", " \t": "", "étranger": "ÉTRANGER"}
    rows = spark.createDataFrame(list(spellings.items()), "event_type string, wanted string")
    assert rows.where(service_type(F.col("event_type")) != F.col("wanted")).collect() == []


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_sql_function_equals_the_column(spark, zone):
    times = ["2024-11-03T05:30:00Z", "2024-11-03T06:30:00.120Z", "1969-12-31T23:59:59.999999Z", "1900-01-01T00:00:00Z", "2024-02-29T10:00:00Z"]
    charges = ["0", "-0.5", "1234567890.00000001", "0.00000001"]
    rows = [record(1, n, n - 3, times[n % 5], "é_VOICE", 3, charges[n % 4]) for n in range(20)]
    rows += [tuple(None if at == n else value for at, value in enumerate(rows[0])) for n in (2, 3, 4, 5, 9)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        register_functions(spark)
        call = "generate_event_uuid(customer_id, event_start_time, event_type, rate_plan_id, charge)"
        found = spark.sql(f"SELECT {call} AS by_sql, by_column FROM {{column}}", column=records.withColumn("by_column", fingerprint_of()))
        pairs = [(row["by_sql"], row["by_column"]) for row in found.collect()]
        assert all(a == b for a, b in pairs) and [a for a, _ in pairs].count(None) == 5
        short = "SELECT generate_event_uuid(1, timestamp_micros(0), 'SMS', 2, 0.5) = generate_event_uuid(1, timestamp_micros(0), 'SMS', 2, 0.50000000)"
        assert spark.sql(short).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_events_are_looked_up_by_packed_fingerprints(spark, monkeypatch):
    # Made-up records: the second repeats the first, the third has no fingerprint and fails its delivery.
    rows = [record(1, 1, 7, "2024-07-01T00:00:00Z", "SMS", 1, "1"), record(1, 2, 7, "2024-07-01T00:00:00Z", "SMS", 1, "1")]
    rows.append(record(2, 1, None, "2024-07-01T00:00:00Z", "SMS", 1, "1"))
    given = deliveries(spark, [batch(n, "typed", f"2024-08-0{n}T00:00:00Z") for n in (1, 2)], rows)
    monkeypatch.setattr(versions, "deliveries", lambda *_: given)
    found = versions.sql_event_lookup(spark, "")
    event = spark.createDataFrame(rows[:1], RECORD_SCHEMA).select(fingerprint_of()).first()[0]
    assert sorted(map(tuple, found.collect())) == [(1, 1, event, 1, 1), (1, 2, event, 1, 1), (2, 1, None, None, None)]
    assert "Join LeftOuter, (event#" in found._jdf.queryExecution().optimizedPlan().toString()
