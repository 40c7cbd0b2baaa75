"""Loads exchange and store little more than the delivered rows. All deliveries are made up."""

from __future__ import annotations

import pytest

from meterline.plans import loading
from meterline.plans.loading import accepted_events, check_input, events_in_ranges, load, new_events, typed_input
from meterline.plans.versions import load_new_deliveries
from meterline.schema import FACT_COLUMNS
from meterline.sources.fact_table import SORT_COLUMNS, FactTable
from meterline.sources.versioned_table import VersionedTable
from meterline.sources.workspace import new_name, scratch
from tests.builders import batch, deliveries, record


@pytest.fixture
def two_deliveries(spark):
    first = [record(1, n, n, f"2024-07-{1 + n % 5:02d}T00:00:00Z", "SMS", 1, "1") for n in range(1, 41)]
    # Half of the first delivery again with another duration, then new events, each of them twice.
    again = [(2, *row[1:8], 7.0, *row[9:]) for row in first[:20]]
    new = [record(2, 20 + n, 100 + n // 2, "2024-07-03T00:00:00Z", "SMS", 1, "2", duration=float(n)) for n in range(1, 21)]
    batches = [batch(1, "typed", "2024-08-01T00:00:00Z"), batch(2, "typed", "2024-08-02T00:00:00Z")]
    return deliveries(spark, batches, [*first, *again, *new])


@pytest.mark.parametrize("small_load_lines", [0, 100])
def test_stored_events_stay_and_new_ones_come_once(spark, two_deliveries, monkeypatch, small_load_lines):
    monkeypatch.setattr(loading, "SMALL_LOAD_LINES", small_load_lines)
    table = FactTable.create(spark)
    inserted = []
    for last in (1, 2, 2):
        chosen = two_deliveries.batches.where(f"batch_id <= {last}")
        report = load(table, typed_input(two_deliveries, chosen)).orderBy("batch_id").collect()
        inserted.append([row["inserted"] for row in report])
    assert inserted == [[40], [0, 11], [0, 0]]
    lines = [row[0] for row in table.stored().where("source_batch_id = 2").select("source_line_no").orderBy("source_line_no").collect()]
    assert lines == [21, *range(22, 41, 2)]
    assert table.rows().where("duration = 7 AND customer_id < 100").count() == 0
    assert table.rows().where("event_uuid = md5('1_2024-07-02 00:00:00+00_SMS_1_1.00000000')").count() == 1


def test_a_load_exchanges_its_rows_once_to_deduplicate_them(spark, two_deliveries):
    table = FactTable.create(spark)
    with scratch(spark, "test") as folder:
        checked = check_input(folder, typed_input(two_deliveries))
        plan = new_events(table, checked, "x")._jdf.queryExecution().executedPlan().toString()
        assert "event_month" not in plan and plan.count("hashpartitioning(event_uuid") == 1


def test_a_first_load_exchanges_its_rows_once_in_all(spark, two_deliveries):
    """The exchange that brings copies together also lays the rows out, and leaves the fingerprint behind."""
    with scratch(spark, "test") as folder:
        checked = check_input(folder, typed_input(two_deliveries))
        rows = events_in_ranges(checked, "x", *SORT_COLUMNS, "customer_id").sortWithinPartitions(*SORT_COLUMNS)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        after, before = plan.split("Exchange rangepartitioning(event_month")
        assert "Exchange" not in after and after.count("Sort [") == 1
        assert "md5" in after and "md5" not in before


def test_a_first_load_keeps_the_first_row_of_each_event(spark, two_deliveries):
    table, versioned = FactTable.create(spark), VersionedTable(spark, new_name("usage"))
    load(table, typed_input(two_deliveries))
    load_new_deliveries(versioned, two_deliveries)
    wanted = sorted(map(tuple, accepted_events(typed_input(two_deliveries)).select(*FACT_COLUMNS).collect()))
    assert len(wanted) == 51
    assert sorted(map(tuple, table.rows().collect())) == sorted(map(tuple, versioned.rows().collect())) == wanted


def test_customers_with_distant_numbers_share_a_delta(spark):
    rows = [record(1, n, n * 50_000_000, "2024-07-01T00:00:00Z", "SMS", 1, "1") for n in range(1, 41)]
    given = deliveries(spark, [batch(1, "typed", "2024-08-01T00:00:00Z")], rows)
    table = VersionedTable(spark, new_name("usage"))
    load_new_deliveries(table, given)
    assert sorted((row["by_plan"], row["events"], len(row["customers"])) for row in table.deltas().collect()) == [(False, 40, 40), (True, 40, 40)]
