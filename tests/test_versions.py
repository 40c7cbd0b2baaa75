"""The versioned table: whole commits, stable versions, later sessions, and merged files."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from meterline.jobs.versions import DEFAULT_SWITCH
from meterline.functions.calendar import instant_literal
from meterline.plans import versions
from meterline.plans.loading import accepted_events, delivery_input
from meterline.plans.removal import recall_deliveries
from meterline.plans.versions import load_new_deliveries, merge_small_files, version_history
from meterline.schema import FACT_COLUMNS
from meterline.sources.deliveries import Deliveries
from meterline.sources.versioned_table import VersionedTable
from meterline.sources.workspace import new_name, shared_root
from tests.builders import batch, deliveries, record

EARLIER_SESSION = """
import sys
from pyspark.sql import SparkSession
from meterline.plans.versions import load_new_deliveries
from meterline.functions.calendar import instant_literal
from meterline.sources.deliveries import Deliveries
from meterline.sources.versioned_table import VersionedTable

root, name, folder, switch = sys.argv[1:]
builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
spark = builder.config("spark.checkpoint.dir", root).config("spark.sql.shuffle.partitions", "4").getOrCreate()
d = Deliveries.read(spark, folder)
load_new_deliveries(VersionedTable(spark, name), d, d.batches.where(d.batches.delivered_at < instant_literal(switch)))
"""


def values(df):
    return sorted(map(tuple, df.select(*FACT_COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def four_deliveries(spark):
    """Four small deliveries made up for the test: the second repeats events, the third fails, the last adds to old months."""
    records = [record(1, n, n % 3, f"2024-0{5 + n % 2}-1{n}T00:00:00Z", "VOICE", 1, "0.5") for n in range(1, 8)]
    records += [(2, *row[1:]) for row in records[:3]] + [record(2, 9, 8, "2024-05-01T00:00:00Z", "SMS", 1, "1")]
    records += [record(3, 1, None, "2024-05-01T00:00:00Z", "SMS", 1, "1"), record(3, 2, 5, "2024-05-02T00:00:00Z", "SMS", 1, "1")]
    records += [record(4, n, 1, f"2024-0{4 + n}-20T00:00:00Z", "DATA", 2, "-1") for n in range(1, 4)]
    return deliveries(spark, [batch(n, "typed", f"2024-08-0{n}T00:00:00Z") for n in range(1, 5)], records)


def first(d: Deliveries, count: int):
    return d.batches.where(F.col("batch_id") <= count)


def test_a_load_that_stops_shows_nothing(spark, four_deliveries, monkeypatch):
    table = VersionedTable(spark, new_name("usage"))
    load_new_deliveries(table, four_deliveries, first(four_deliveries, 1))
    before = values(table.rows())

    def stop(*args):
        raise KeyboardInterrupt

    for step in ("commit", "_append"):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, step, stop)
            with pytest.raises(KeyboardInterrupt):
                load_new_deliveries(table, four_deliveries)
        assert values(VersionedTable(spark, table.name).rows()) == before and table.last_version() == 1
    # A log file that was not finished.
    with open(f"{shared_root(spark).removeprefix('file:')}/meterline/tables/{table.name}/log/_unfinished", "w") as file:
        file.write('{"run": 2, "version": 9')
    for _ in range(2):
        load_new_deliveries(VersionedTable(spark, table.name), four_deliveries)
        assert values(table.rows()) == values(accepted_events(delivery_input(four_deliveries)))
        assert table.last_version() == 3


def test_versions_stay_as_they_were(spark, four_deliveries):
    table = VersionedTable(spark, new_name("usage"))
    load_new_deliveries(table, four_deliveries, first(four_deliveries, 2))
    reader = table.rows()
    seen = values(reader)
    load_new_deliveries(table, four_deliveries)
    assert values(reader) == seen == values(table.rows(2)) and len(values(table.rows())) > len(seen)
    assert table.rows(0).count() == 0
    history = version_history(table).orderBy("version").collect()
    assert [row["batch_id"] for row in history] == [1, 2, 4]
    for row in history:
        counts = table.rows(row["version"]).agg(F.count("*"), F.count_distinct("customer_id"), F.sum("charge")).first()
        assert tuple(counts) == tuple(row)[2:]


def test_many_deliveries_share_files(spark, four_deliveries, monkeypatch):
    monkeypatch.setattr(versions, "GROUPS", 1)
    table = VersionedTable(spark, new_name("usage"))
    load_new_deliveries(table, four_deliveries)
    pieces = table.pieces()
    assert len(pieces) == len({piece["event_month"] for piece in pieces})
    for version, last in enumerate((1, 2, 4), 1):
        assert values(table.rows(version)) == values(accepted_events(delivery_input(four_deliveries, first(four_deliveries, last))))
    recall_deliveries(table, four_deliveries, first(four_deliveries, 1))
    others = four_deliveries.batches.where("batch_id > 1")
    assert values(table.rows()) == values(accepted_events(delivery_input(four_deliveries, others)))


def test_another_load_in_between_is_noticed(spark, four_deliveries):
    table = VersionedTable(spark, new_name("usage"))
    load_new_deliveries(table, four_deliveries, first(four_deliveries, 1))
    with pytest.raises(RuntimeError, match="in between"):
        table._append(1, [])


def test_a_later_session_goes_on(spark, small):
    """The earlier session runs in a process of its own; only the storage is shared."""
    name, root = new_name("usage"), shared_root(spark)
    subprocess.run(
        [sys.executable, "-c", EARLIER_SESSION, root, name, small, DEFAULT_SWITCH], check=True, env=os.environ, timeout=600
    )
    d = Deliveries.read(spark, small)
    table = VersionedTable(spark, name)
    early = d.batches.where(F.col("delivered_at") < instant_literal(DEFAULT_SWITCH)).count()
    assert 0 < table.processed().count() == early < d.batches.count()
    for _ in range(2):
        load_new_deliveries(table, d)
        assert {row["run"]: row["count"] for row in table.processed().groupBy("run").count().collect()} == {
            1: early, 2: d.batches.count() - early,
        }
    assert values(table.rows()) == values(accepted_events(delivery_input(d).parsed()))


def test_merging_files_changes_no_row(spark, four_deliveries, monkeypatch):
    table = VersionedTable(spark, new_name("usage"))
    load_new_deliveries(table, four_deliveries)
    before = values(table.rows())

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_append", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_small_files(table)
    assert values(table.rows()) == before

    report = sorted(map(tuple, merge_small_files(table).collect()))
    assert values(table.rows()) == before and sum(row[1] for row in report) == len(before)
    assert [row[3] for row in report] == [1] * len(report) and max(row[2] for row in report) > 1
    again = merge_small_files(VersionedTable(spark, table.name))
    assert sorted(map(tuple, again.collect())) == [(month, rows, 1, 1) for month, rows, _, _ in report]
    assert table.log().where("removed IS NOT NULL").count() == 1
    with pytest.raises(ValueError, match="merged"):
        table.rows(1)


def test_large_files_stay_when_small_ones_merge(spark, four_deliveries):
    table = VersionedTable(spark, new_name("usage"))
    load_new_deliveries(table, four_deliveries)
    largest = max(piece["bytes"] for piece in table.pieces())
    before = values(table.rows())
    report = merge_small_files(table, target=largest // 2).collect()
    assert values(table.rows()) == before
    assert all(row["files_after"] == row["files_before"] for row in report)
