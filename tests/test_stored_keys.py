"""Loads look only at stored events of the days that are delivered."""

from __future__ import annotations

import datetime as dt

from meterline.plans.loading import load, on_days, stored_keys, typed_input
from meterline.schema import FACT_COLUMNS
from meterline.sources.fact_table import FactTable
from tests.builders import batch, deliveries, record


def test_ranges_hold_all_days(spark):
    days = [dt.date(2024, 2, 28) + dt.timedelta(days=n) for n in (0, 1, 5, 30, 31, 60)]
    moments = spark.sql("SELECT explode(sequence(timestamp'2024-02-01 00:00:00', timestamp'2024-06-01', interval 6 hours)) AS at")
    found = {row["at"].date() for row in moments.where(on_days("at", days)).collect()}
    between = {dt.date(2024, 3, 1) + dt.timedelta(days=n) for n in range(3)}
    assert set(days) <= found <= set(days) | between
    assert moments.where(on_days("at", [])).count() == 0


def test_a_small_delivery_reads_few_stored_keys(spark):
    """Made-up deliveries: a month of events, then one with a new event and a copy with another duration."""
    month = [record(1, n, n, f"2024-07-{1 + n % 30:02d}T{n % 24:02d}:00:00Z", "SMS", 1, "1") for n in range(600)]
    copy = (2, *month[40][1:8], 7.0, *month[40][9:])
    small = [copy, record(2, 9999, 5, "2024-07-11T23:59:59.999999Z", "SMS", 1, "2")]
    days = [batch(1, "typed", "2024-08-01T00:00:00Z"), batch(2, "typed", "2024-08-02T00:00:00Z")]
    table = FactTable.create(spark)
    load(table, typed_input(deliveries(spark, days[:1], month)))
    keys = stored_keys(table, [dt.date(2024, 7, 11)])
    assert keys.count() == 20
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_start_time" in plan and "PartitionFilters: [isnotnull(event_month" in plan
    (report,) = load(table, typed_input(deliveries(spark, days[1:], small))).collect()
    assert (report["staged"], report["inserted"]) == (2, 1)
    assert table.rows().select(*FACT_COLUMNS).where("duration = 7").count() == 0
