"""Quality and retention jobs over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.calendar import as_instant
from meterline.jobs.common import DEFAULT_AS_OF, DEFAULT_RETENTION_MONTHS, deliveries, typed_events, typed_fact
from meterline.operators import quality
from meterline.operators.retention import cutoff_column, cutoff_instant, expired_rows as expired, purge
from meterline.plans.schedule import check_quality


def recent_window_rows(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored events of the last day before the clock."""
    return quality.recent_rows(typed_events(spark, folder), as_of).select("event_uuid", "event_start_time")


def future_dated_rows(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored events that start after the clock."""
    return quality.future_rows(typed_events(spark, folder), as_of).select("event_uuid", "event_start_time")


def expired_rows(
    spark: SparkSession,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_RETENTION_MONTHS,
) -> DataFrame:
    """Stored events older than the retention period: what a retention run deletes."""
    return expired(typed_events(spark, folder), cutoff_instant(as_of, months)).select("event_uuid", "event_start_time")


def retention_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's cutoff: its start minus its retention period in calendar months."""
    runs = deliveries(spark, folder).runs.where(F.col("retention_months").isNotNull())
    return runs.select(
        "run_id",
        "started_at",
        "retention_months",
        cutoff_column(F.col("started_at"), F.col("retention_months")).alias("cutoff"),
    )


def dq_missing_values(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Missing customer, time and type values among stored events of the last day."""
    return quality.missing_values(typed_events(spark, folder), as_of)


def dq_future_dates(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Number of stored events that start after the clock."""
    return quality.future_dates(typed_events(spark, folder), as_of)


def data_quality_report(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pass or fail per check with the issue messages; issues warn, never block."""
    table, _ = typed_fact(spark, folder)
    rows = check_quality(table, as_instant(as_of))
    return spark.createDataFrame(
        [(r["check_no"], r["check"], r["passed"], r["message"]) for r in rows],
        "check_no int, check string, passed boolean, message string",
    )


def retention_purge(
    spark: SparkSession,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_RETENTION_MONTHS,
) -> DataFrame:
    """Delete stored events older than the retention period and report the counts."""
    table, _ = typed_fact(spark, folder)
    result = purge(table, cutoff_instant(as_of, months))
    return spark.createDataFrame(
        [(result.cutoff, result.rows_before, result.rows_deleted, result.rows_after)],
        "cutoff timestamp, rows_before bigint, rows_deleted bigint, rows_after bigint",
    )
