"""Small delivery tables built in the tests themselves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from meterline.schema import BATCH_SCHEMA, LINE_SCHEMA, RECORD_SCHEMA, RUN_SCHEMA
from meterline.sources.deliveries import Deliveries

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def deliveries(
    spark: SparkSession,
    batches: list[tuple] = (),
    records: list[tuple] = (),
    lines: list[tuple] = (),
    runs: list[tuple] = (),
) -> Deliveries:
    return Deliveries(
        batches=spark.createDataFrame(list(batches), BATCH_SCHEMA),
        records=spark.createDataFrame(list(records), RECORD_SCHEMA),
        lines=spark.createDataFrame(list(lines), LINE_SCHEMA),
        runs=spark.createDataFrame(list(runs), RUN_SCHEMA),
    )


def batch(batch_id: int, kind: str, delivered_at: str) -> tuple:
    return (batch_id, f"file_{batch_id}.csv", kind, ts("2024-01-01T00:00:00Z"), ts(delivered_at), None)


def record(batch_id, line_no, customer, start, kind, plan, charge, duration=1.0, month="2024-08", flags=(0, 0)):
    return (
        batch_id,
        line_no,
        customer,
        ts(start) if start else None,
        kind,
        plan,
        flags[0],
        flags[1],
        duration,
        Decimal(charge) if charge is not None else None,
        month,
    )


# A made-up delivery file covering duplicates, time boundaries, rounding,
# malformed lines and NULL groups. Line 11 is blank.
WORKED_FILE = [
    "1,2024-08-31T08:00:00Z,VOICE,10,0,1,60,0.5,2024-08",
    "2,2024-08-30T12:00:00Z,VOICE,10,0,0,30.5,0.25,2024-08",
    "1,2024-08-31T12:00:00Z,DATA,10,1,0,1024,0,2024-08",
    "3,2024-09-01T00:00:00.120Z,SMS,20,0,0,,0.000000015,2024-09",
    "3,2024-02-29T12:00:00Z,VOICE,20,,,15,-1.5,2024-02",
    "4,2024-02-29T11:59:59.999999Z,VOICE,20,0,0,45,2,2024-02",
    "1,2024-08-31T08:00:00Z,VOICE,10,0,1,60,0.5,2024-08",
    "1,2024-08-31T11:00:00+03:00,VOICE,10,1,1,999,0.50,2024-07",
    "5,2024-08-01T00:00:00Z,VOICE,10,0,0,10",
    "5,2024-08-01T00:00:00Z,VOICE,10,0,0,10,1,2024-08,x",
    "",
    '"1","2024-01-15T00:00:00Z","VOICE",10,0,0,5,1,""',
]
