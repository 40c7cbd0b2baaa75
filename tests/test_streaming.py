"""Streaming ingestion: restarts neither lose nor duplicate anything."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from meterline.plans.loading import delivery_input, load
from meterline.schema import FACT_COLUMNS
from meterline.sources.fact_table import FactTable
from meterline.streaming.file_arrival import ALERT_SCHEMA, REPORT_SCHEMA, StreamOutputs, run_delivery_stream
from tests.builders import batch, deliveries, record, ts

MANIFEST = pa.schema([
    ("batch_id", pa.int64()), ("file_name", pa.string()), ("delivered_as", pa.string()),
    ("period_start", pa.timestamp("us", tz="UTC")), ("delivered_at", pa.timestamp("us", tz="UTC")),
    ("resend_of", pa.int64()),
])


def land(folder: str, rank: int, row: tuple) -> None:
    names = MANIFEST.names
    path = os.path.join(folder, f"delivery-{rank:04d}.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(names, row))], schema=MANIFEST), path)
    os.utime(path, (1_700_000_000 + rank, 1_700_000_000 + rank))


def test_restarted_stream_equals_batch_load(spark):
    batches = [batch(i, "typed", f"2024-08-0{i}T00:00:00Z") for i in range(1, 6)]
    records = []
    for b in range(1, 6):
        for i in range(1, 8):
            # Events repeat across consecutive batches with other durations.
            records.append(record(b, i, 10 * ((b + i) % 4), f"2024-07-1{(b + i) % 5}T0{i}:00:00Z", "VOICE", 1, "0.5", duration=float(b)))
    records.append(record(4, 99, None, "2024-07-20T00:00:00Z", "SMS", 1, "0.5"))  # batch 4 is rejected
    d = deliveries(spark, batches=batches, records=records)

    landing = tempfile.mkdtemp(prefix="landing-")
    outputs = StreamOutputs.create(spark)
    for rank in range(3):
        land(landing, rank, batches[rank])
    run_delivery_stream(spark, landing, d, outputs)
    for rank in range(3, 5):
        land(landing, rank, batches[rank])
    run_delivery_stream(spark, landing, d, outputs)  # restart from the checkpoint

    reference = FactTable.create(spark)
    expected = {r["batch_id"]: r for r in load(reference, delivery_input(d)).collect()}
    report = {r["batch_id"]: r for r in outputs.read(spark, "reports", REPORT_SCHEMA).collect()}
    assert sorted(report) == [1, 2, 3, 4, 5]
    for b, row in report.items():
        assert (row["status"], row["staged"], row["inserted"]) == (
            expected[b]["status"], expected[b]["staged"], expected[b]["inserted"]
        )
    cols = list(FACT_COLUMNS)
    assert sorted(map(tuple, outputs.table.rows().select(*cols).collect())) == sorted(
        map(tuple, reference.rows().select(*cols).collect())
    )
    assert sum(r["inserted"] for r in report.values()) == outputs.table.rows().count()


def test_a_backlog_is_taken_whole(spark):
    """Each delivery is still checked on the table as it stood right after it."""
    arrived = [ts("2024-08-01T00:00:00Z") + dt.timedelta(hours=7 * n) for n in range(40)]
    batches = [(*batch(n, "typed", "2024-08-01T00:00:00Z")[:4], at, None) for n, at in enumerate(arrived)]
    # Made-up events from a day and a half before their delivery to six days after it, some exactly at its time.
    events = [(n, at + dt.timedelta(hours=7 * (n % 5) * (n % 7) - 35 + n % 2)) for n, at in enumerate(arrived)]
    records = [record(n, 1, n, at.isoformat(), "VOICE", 1, "0.5") for n, at in events]
    landing = tempfile.mkdtemp(prefix="landing-")
    for rank, row in enumerate(batches):
        land(landing, rank, row)
    outputs = run_delivery_stream(spark, landing, deliveries(spark, batches, records), StreamOutputs.create(spark))
    assert outputs.table.processed().select("run").distinct().count() == 1
    wanted = []
    for n, clock in enumerate(arrived):
        there = [at for _, at in events[: n + 1]]
        future = sum(at > clock for at in there)
        wanted.append((n, sum(clock - dt.timedelta(days=1) <= at < clock for at in there), future, future == 0))
    assert sorted(map(tuple, outputs.read(spark, "alerts", ALERT_SCHEMA).collect())) == wanted
