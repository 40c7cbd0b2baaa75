"""Recalled deliveries and erased customers, on small deliveries made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from meterline.functions.calendar import instant_literal
from meterline.operators import trend_deltas
from meterline.plans import loading
from meterline.plans.loading import accepted_events, delivery_input
from meterline.plans.removal import blocked_rows, erase_customers, recall_deliveries
from meterline.plans.versions import load_new_deliveries, merge_small_files, version_history
from meterline.schema import FACT_COLUMNS
from meterline.sources.versioned_table import VersionedTable
from meterline.sources.workspace import new_name
from tests.builders import batch, deliveries, record


def values(df):
    return sorted(map(tuple, df.select(*FACT_COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def given(spark):
    """Six deliveries that share many events with other durations; the fifth fails."""
    draw = random.Random(4)
    records = [
        record(b, n, draw.randint(1, 5), f"2024-0{draw.randint(5, 6)}-1{draw.randint(1, 3)}T00:00:00Z", "VOICE", 1, "0.5", duration=float(10 * b + n))
        for b in range(1, 7)
        for n in range(1, 9)
    ]
    records += [record(5, 9, 2, None, "SMS", 1, "1"), record(5, 10, 3, None, "SMS", 1, "1")]
    return deliveries(spark, [batch(n, "typed", f"2024-08-0{n}T00:00:00Z") for n in range(1, 7)], records)


def loaded(spark, given) -> VersionedTable:
    table = VersionedTable(spark, new_name("usage"))
    load_new_deliveries(table, given)
    return table


def recall(table, given, *ids):
    recall_deliveries(table, given, given.batches.where(F.col("batch_id").isin(*ids)))


def check_analytics(table):
    """Trends from deltas equal those of all rows."""
    now = trend_deltas.monthly_trends(table.deltas()).collect()
    assert now == trend_deltas.monthly_trends(trend_deltas.trend_deltas(table.stored())).collect()


@pytest.mark.parametrize(("steps", "merged"), [([(1, 3)], False), ([(3,), (1, 5)], True)])
def test_recalled_deliveries_leave_no_trace(spark, given, steps, merged):
    table = loaded(spark, given)
    before = values(table.rows())
    last = table.last_version()
    if merged:
        merge_small_files(table)
    for ids in steps:
        recall(table, given, *ids)
    want = values(accepted_events(delivery_input(given, given.batches.where("batch_id NOT IN (1, 3)"))))
    assert values(table.rows()) == want != before
    check_analytics(table)
    # A replay does not bring them back, in this session or another.
    load_new_deliveries(VersionedTable(spark, table.name), given)
    assert values(VersionedTable(spark, table.name).rows()) == want
    if not merged:
        assert values(table.rows(last)) == before
    assert version_history(table).agg(F.max("rows")).first()[0] == len(want)


def test_erased_customers_stay_away(spark, given):
    table = VersionedTable(spark, new_name("usage"))
    early = given.batches.where("batch_id <= 3")
    load_new_deliveries(table, given, early)
    stored = table.rows().groupBy("customer_id").count().where("customer_id IN (2, 4)")
    want_erased = sorted(map(tuple, stored.collect()))
    recall(table, given, 2)
    recalled = values(table.rows())
    asked = spark.createDataFrame([(2,), (4,), (4,), (99,), (None,)], "customer_id int")
    erased = {row[0]: row[1] for row in erase_customers(table, asked).collect()}
    assert set(erased) <= {2, 4} and sum(erased.values()) == sum(row[0] in (2, 4) for row in recalled)
    assert want_erased
    check_analytics(table)
    with pytest.raises(ValueError, match="erased"):
        table.rows(1)

    load_new_deliveries(VersionedTable(spark, table.name), given)
    rest = accepted_events(delivery_input(given, given.batches.where("batch_id <> 2"))).where("customer_id NOT IN (2, 4)")
    assert values(table.rows()) == values(rest)
    check_analytics(table)
    since = instant_literal("2024-08-04T00:00:00Z")
    blocked = {row[0]: row[1] for row in blocked_rows(table, given, since).collect()}
    plain = given.records.where("batch_id IN (4, 6) AND customer_id IN (2, 4)").groupBy("customer_id").count().collect()
    assert blocked == {row[0]: row[1] for row in plain}

    # The failed delivery came later; the quarantined record of customer 3 stays when 2 is erased again.
    assert {row.customer_id for row in table.quarantined().collect()} == {2, 3}
    erase_customers(table, asked.where("customer_id = 2"))
    assert {row.customer_id for row in table.quarantined().collect()} == {3}
    assert {row.customer_id for row in table.erased().collect()} == {2, 4, 99}
    recall(table, given, 1)
    assert not {row.customer_id for row in table.rows().collect()} & {2, 4}


def test_blocked_rows_are_counted_without_a_copy_of_the_lines(spark, monkeypatch):
    lines = [(1, n, f"{n % 2},2024-08-31T08:00:00Z,VOICE,10,0,1,60,{n},2024-08") for n in range(1, 6)]
    given = deliveries(spark, [batch(1, "text", "2024-09-01T00:00:00Z")], lines=lines)
    table = VersionedTable(spark, new_name("usage"))
    erase_customers(table, spark.createDataFrame([(1,)], "customer_id int"))
    load_new_deliveries(table, given)
    monkeypatch.setattr(loading, "stored", None)
    assert [tuple(row) for row in blocked_rows(table, given, instant_literal("2024-09-01T00:00:00Z")).collect()] == [(1, 3)]
