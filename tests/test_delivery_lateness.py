"""Delivery lateness against values worked out by hand on invented rows."""

from __future__ import annotations

from decimal import Decimal

from meterline.jobs import inspection
from tests.builders import deliveries, record, ts


def test_lateness_and_off_week_events(spark, monkeypatch):
    week = ts("2024-08-05T00:00:00Z")
    batches = [
        (1, "a.csv", "typed", week, ts("2024-08-13T06:00:00Z"), None),
        (2, "b.csv", "typed", week, ts("2024-08-11T00:00:00Z"), None),
    ]
    records = [
        record(1, 1, 1, "2024-08-04T23:59:59Z", "VOICE", 1, "1"),  # before the week
        record(1, 2, 1, "2024-08-05T00:00:00Z", "VOICE", 1, "1"),
        record(1, 3, 1, "2024-08-12T00:00:00Z", "VOICE", 1, "1"),  # after the week
        record(1, 4, 1, None, "VOICE", 1, "1"),
    ]
    d = deliveries(spark, batches=batches, records=records)
    monkeypatch.setattr(inspection, "deliveries", lambda spark, folder: d)
    got = {r["batch_id"]: r for r in inspection.delivery_lateness(spark, "unused").collect()}
    assert got[1]["hours_after_week"] == Decimal("30.00")
    assert (got[1]["staged"], got[1]["early_events"], got[1]["future_events"]) == (4, 1, 1)
    assert got[2]["hours_after_week"] == Decimal("-24.00")
    assert (got[2]["staged"], got[2]["early_events"], got[2]["future_events"]) == (0, 0, 0)
