"""Reports over a history of three small deliveries, the last of which fails; worked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from meterline.operators import quality
from meterline.operators.staging import stage_records
from meterline.plans.loading import delivery_input
from tests.builders import batch, deliveries, record


@pytest.fixture(scope="module")
def inp(spark):
    records = [
        record(1, 1, 1, "2024-06-10T00:00:00Z", "VOICE", 1, "1"),
        record(1, 2, 2, "2024-06-11T00:00:00Z", "VOICE", 1, "1"),
        record(2, 1, 1, "2024-06-10T00:00:00Z", "VOICE", 1, "1", duration=2.0),
        record(2, 2, 1, "2024-08-01T00:00:00Z", "DATA", 1, "2"),
        record(2, 3, 1, "2024-12-01T00:00:00Z", "DATA", 1, "2"),
        record(3, 1, None, "2024-06-10T00:00:00Z", "VOICE", 1, "1"),
        record(3, 2, 2, "2024-06-11T00:00:00Z", "VOICE", 1, "1"),
        record(3, 3, 3, "2024-07-01T00:00:00Z", "VOICE", 1, "4"),
    ]
    arrivals = {1: "2024-08-05T00:00:00Z", 2: "2024-08-06T00:00:00Z", 3: "2024-08-20T00:00:00Z"}
    return delivery_input(deliveries(spark, [batch(i, "typed", at) for i, at in arrivals.items()], records))


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_values_that_make_no_sense_together(spark):
    # Made-up records; the second delivery is empty.
    records = [
        record(1, 1, 1, "2024-07-31T23:30:00Z", "SMS", 1, "1", duration=0.0, month="2024-08"),
        record(1, 2, 1, "2024-08-01T00:00:00Z", "sms", 1, "1", duration=-1.0, month="2024-08"),
        record(1, 3, 1, "2024-08-05T00:00:00.000001Z", "VOICE_HD", 1, "1", duration=None, month=None),
        record(1, 4, None, None, None, 1, "1", duration=3.0, month="2024-08"),
    ]
    d = deliveries(spark, [batch(n, "typed", "2024-08-05T00:00:00Z") for n in (1, 2)], records)
    found = quality.consistency_checks(stage_records(d.records), d.batches)
    assert rows(found, "batch_id", "check") == [
        (1, "duration", 3, 2, False), (1, "month", 2, 1, False), (1, "service_type", 3, 1, False), (1, "start_time", 3, 1, False),
        *[(2, check, 0, 0, True) for check in ("duration", "month", "service_type", "start_time")],
    ]
