"""Physical plans: pruning, pushdown and no Python in the load and analytics paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from meterline.operators.dedup import within_batch_survivors
from meterline.jobs.analytics import usage_distribution
from meterline.plans.loading import load, new_fact_rows, typed_input
from meterline.sources.fact_table import FactTable
from tests.builders import batch, deliveries, record


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def loaded_table(spark):
    rows = [record(1, i, 100 + i % 3, f"2024-08-{10 + i % 9:02d}T01:00:00Z", "VOICE", 1, "0.5") for i in range(1, 20)]
    d = deliveries(spark, batches=[batch(1, "typed", "2024-08-25T00:00:00Z")], records=rows)
    table = FactTable.create(spark)
    load(table, typed_input(d))
    return table, d


def test_customer_filter_reaches_parquet(spark):
    table, _ = loaded_table(spark)
    plan = plan_of(table.rows().where(F.col("customer_id") == 101))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,101)]" in plan


def test_load_reads_only_touched_months(spark):
    table, d = loaded_table(spark)
    winners = within_batch_survivors(typed_input(d).staged)
    plan = plan_of(new_fact_rows(table, winners, [dt.date(2024, 8, 1), dt.date(2024, 7, 1)], "x"))
    assert "event_month#" in plan and "IN (2024-07-01,2024-08-01)" in plan
    assert "GreaterThanOrEqual(event_start_time" in plan


def test_reports_store_no_table(spark, small):
    before = spark.catalog.listTables("meterline")
    usage_distribution(spark, small).collect()
    assert len(spark.catalog.listTables("meterline")) == len(before)


def test_rows_are_ordered_within_a_month(spark):
    table, _ = loaded_table(spark)
    for file in {f for f in table.stored().inputFiles()}:
        rows = [(r["event_type"], r["event_start_time"]) for r in spark.read.parquet(file).collect()]
        assert rows == sorted(rows)
