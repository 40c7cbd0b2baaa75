"""Loading deliveries as a stream of arriving files.

The stream's source is a landing folder that receives one manifest file per
delivered usage file (rows shaped like usage_batches). Each micro-batch loads
its deliveries in (delivered_at, batch_id) order with the same validation and
deduplication as the batch load, and commits each as a version of the fact table.
What a delivery adds to the analytics is committed with it, so they are current
without reading the table, and so are the records that made it fail. There is no watermark: a file weeks late, or an event
months old, is loaded like any other, and a repeat is dropped however late it comes.

The table remembers processed deliveries, and every side output is keyed by the
micro-batch's epoch and written with dynamic partition overwrite. So a micro-batch
that is re-run after a restart rewrites the same rows instead of adding more.
Progress lives in the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.calendar import MICROS_PER_DAY, instant_literal
from meterline.operators import quality
from meterline.operators.timeline import check_counts
from meterline.plans.versions import load_new_deliveries
from meterline.plans.views import publish_version_views
from meterline.schema import BATCH_SCHEMA, LOADED
from meterline.sources.deliveries import Deliveries
from meterline.sources.versioned_table import VersionedTable
from meterline.sources.workspace import new_location, new_name, stored


@dataclass(frozen=True)
class StreamOutputs:
    """Where a delivery stream keeps its table, side outputs and progress."""

    table: VersionedTable
    reports: str
    alerts: str
    checkpoint: str

    @classmethod
    def create(cls, spark: SparkSession) -> "StreamOutputs":
        root = new_location(spark, "delivery-stream")
        return cls(
            table=VersionedTable(spark, new_name("usage_stream")),
            reports=f"{root}/load_reports",
            alerts=f"{root}/quality_alerts",
            checkpoint=f"{root}/checkpoint",
        )

    def read(self, spark: SparkSession, which: str, schema: str) -> DataFrame:
        """A side output; empty when the stream has not written it yet."""
        path = getattr(self, which)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
            return spark.createDataFrame([], schema)
        return spark.read.parquet(path).drop("epoch")


REPORT_SCHEMA = "batch_id bigint, status string, staged bigint, inserted bigint"
ALERT_SCHEMA = "batch_id bigint, total_rows_checked bigint, future_date_count bigint, passed boolean"


def _write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    (
        df.withColumn("epoch", F.lit(epoch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def _quality_alerts(table: VersionedTable, arrivals: list, loaded: set) -> DataFrame | None:
    """Both checks right after each loaded delivery, clocked by its arrival.

    The table grows only by appends in delivery order, so the table right after
    delivery i holds every row except those appended by later deliveries of
    this micro-batch. All deliveries are checked in one pass over the rows.
    """
    checked = [a for a in arrivals if a["batch_id"] in loaded]
    if not checked:
        return None
    spark = table.spark
    clocks = [a["delivered_micros"] for a in checked]
    start = _instant(clocks[0]) - dt.timedelta(microseconds=MICROS_PER_DAY)
    relevant = table.stored().where(
        (F.col("event_month") >= F.lit(start.date().replace(day=1))) & (F.col("event_start_time") >= instant_literal(start))
    )
    places = spark.createDataFrame([(a["batch_id"], place) for place, a in enumerate(checked)], "source_batch_id bigint, place int")
    seen = relevant.join(F.broadcast(places), "source_batch_id", "left").withColumns(
        {"since": F.coalesce("place", F.lit(0)), "until": F.lit(len(checked))}
    )
    rows = []
    for delivery, counts in zip(checked, check_counts(seen, clocks)):
        passed = all(ok for _, _, ok, _ in quality.report_rows(counts))
        rows.append((delivery["batch_id"], counts["total_rows_checked"], counts["future_date_count"], passed))
    return spark.createDataFrame(rows, ALERT_SCHEMA)


def _instant(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def process_arrivals(
    arrived: DataFrame, epoch_id: int, deliveries: Deliveries, outputs: StreamOutputs
) -> None:
    """Load one micro-batch of arrived deliveries and write its side outputs."""
    # Manifests are many small files, so they are opened once.
    batches = stored(arrived.select(*BATCH_SCHEMA.fieldNames()), "arrivals")
    # One small control record for each delivery of this micro-batch.
    arrivals = (
        batches.select("batch_id", F.unix_micros("delivered_at").alias("delivered_micros"))
        .orderBy("delivered_micros", "batch_id")
        .collect()
    )
    if not arrivals:
        return
    # Literal ids reach both scans, so a micro-batch reads only the rows between its deliveries.
    ids = [a["batch_id"] for a in arrivals]
    near = F.col("batch_id").between(min(ids), max(ids))
    arrived_only = replace(deliveries, records=deliveries.records.where(near), lines=deliveries.lines.where(near))
    load_new_deliveries(outputs.table, arrived_only, batches)
    report = outputs.table.processed().join(batches.select("batch_id"), "batch_id", "left_semi")
    _write_epoch(report.select("batch_id", "status", "staged", "inserted"), outputs.reports, epoch_id)
    loaded = {r["batch_id"] for r in report.where(F.col("status") == LOADED).select("batch_id").collect()}
    alerts = _quality_alerts(outputs.table, arrivals, loaded)
    if alerts is not None:
        _write_epoch(alerts, outputs.alerts, epoch_id)
    publish_version_views(outputs.table)


def start_delivery_stream(
    spark: SparkSession,
    landing: str,
    deliveries: Deliveries,
    outputs: StreamOutputs,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading manifests as they land; returns the running query.

    A micro-batch takes all that has arrived, unless files_per_trigger limits it. It costs
    the same few Spark jobs however many deliveries it holds, so a backlog is best taken whole.
    """
    reader = spark.readStream.schema(BATCH_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    arrivals = reader.parquet(landing)
    writer = arrivals.writeStream.foreachBatch(
        lambda df, epoch: process_arrivals(df, epoch, deliveries, outputs)
    ).option("checkpointLocation", outputs.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_delivery_stream(
    spark: SparkSession, landing: str, deliveries: Deliveries, outputs: StreamOutputs
) -> StreamOutputs:
    """Process everything that has landed, then stop."""
    query = start_delivery_stream(spark, landing, deliveries, outputs)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return outputs
