"""A twelve-line delivery file through split, conversion, load, views and retention."""

from __future__ import annotations

from decimal import Decimal
from meterline.operators.staging import stage_lines
from meterline.plans.loading import load, typed_input
from meterline.sources.fact_table import FactTable
from tests.builders import WORKED_FILE, batch, deliveries, record

EXPECTED_UUIDS = {
    1: "c879c969828337b51e68c0b78c464975",
    2: "aa8e48aed8b4b4dc5c636d13458422ba",
    3: "0abed29e618f3003bb22e4947decb553",
    4: "fb1395638a22e83d0244d1ef964b5df9",
    5: "c31e8ef430e0f298f80c6caeed4102a1",
    6: "d4300a8858bcea3ada464e3eee0149ae",
    12: "821f1d9565b23c0510be3d79d614ea87",
}


def worked(spark):
    lines = [(1, i + 1, text) for i, text in enumerate(WORKED_FILE)]
    return deliveries(spark, batches=[batch(1, "text", "2024-08-31T12:00:00Z")], lines=lines)


def test_fingerprints_and_malformed_lines(spark):
    staged = stage_lines(worked(spark).lines)
    got = {r["line_no"]: r["event_uuid"] for r in staged.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8, 12]
    for line_no, uuid in EXPECTED_UUIDS.items():
        assert got[line_no] == uuid


def test_rejected_batch_leaves_table_unchanged(spark):
    good = [record(1, 1, 1, "2024-08-01T00:00:00Z", "VOICE", 10, "1")]
    bad = [
        record(2, 1, 2, "2024-08-02T00:00:00Z", "VOICE", 10, "1"),
        record(2, 2, None, "2024-08-02T00:00:00Z", "VOICE", 10, "1"),
    ]
    long_type = [record(3, 1, 3, "2024-08-03T00:00:00Z", "V" * 51, 10, "1")]
    d = deliveries(
        spark,
        batches=[batch(1, "typed", "2024-08-05T00:00:00Z"), batch(2, "typed", "2024-08-06T00:00:00Z"),
                 batch(3, "typed", "2024-08-07T00:00:00Z"), batch(4, "typed", "2024-08-08T00:00:00Z")],
        records=good + bad + long_type,
    )
    table = FactTable.create(spark)
    report = {r["batch_id"]: r for r in load(table, typed_input(d)).collect()}
    assert [report[b]["status"] for b in (1, 2, 3, 4)] == ["loaded", "rejected", "rejected", "loaded"]
    assert report[2]["inserted"] == 0 and report[2]["duplicates"] is None
    assert (report[4]["staged"], report[4]["inserted"], report[4]["duplicates"]) == (0, 0, 0)
    assert table.rows().count() == 1


def test_first_occurrence_wins_across_batches_in_delivery_order(spark):
    late_first = [record(2, 5, 1, "2024-08-01T00:00:00Z", "VOICE", 10, "1", duration=1.0)]
    early = [
        record(1, 2, 1, "2024-08-01T00:00:00Z", "VOICE", 10, "1.0", duration=2.0),
        record(1, 1, 1, "2024-08-01T00:00:00Z", "VOICE", 10, "1", duration=3.0),
    ]
    d = deliveries(
        spark,
        batches=[batch(2, "typed", "2024-08-09T00:00:00Z"), batch(1, "typed", "2024-08-08T00:00:00Z")],
        records=late_first + early,
    )
    table = FactTable.create(spark)
    report = {r["batch_id"]: r["inserted"] for r in load(table, typed_input(d)).collect()}
    assert report == {1: 1, 2: 0}
    assert [r["duration"] for r in table.rows().collect()] == [3.0]
