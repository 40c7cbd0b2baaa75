"""Data-quality checks: missing values in the last day and future-dated events.

The clock is an explicit as_of instant. The recent window is
as_of - 1 day <= event_start_time < as_of; future means strictly after as_of.
Checks only warn: they report, they never block a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.calendar import instant_literal, one_day_before, utc_month_label
from meterline.operators.star_schema import service_type

MISSING_VALUES = "missing_values"
FUTURE_DATES = "future_dates"


def in_recent_window(ts: Column, as_of: Column) -> Column:
    return (ts >= one_day_before(as_of)) & (ts < as_of)


def is_future(ts: Column, as_of: Column) -> Column:
    return ts > as_of


def recent_rows(fact: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    return fact.where(in_recent_window(F.col("event_start_time"), instant_literal(as_of)))


def future_rows(fact: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    return fact.where(is_future(F.col("event_start_time"), instant_literal(as_of)))


def missing_value_aggs(as_of: Column) -> list[Column]:
    recent = in_recent_window(F.col("event_start_time"), as_of)
    return [
        F.count_if(recent & F.col("customer_id").isNull()).alias("missing_customer_id"),
        F.count_if(recent & F.col("event_start_time").isNull()).alias("missing_time"),
        F.count_if(recent & F.col("event_type").isNull()).alias("missing_event_type"),
        F.count_if(recent).alias("total_rows_checked"),
    ]


def missing_values(df: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row of missing-value counts among rows of the recent window."""
    return df.agg(*missing_value_aggs(instant_literal(as_of)))


def missing_values_per_batch(df: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The missing-value counts for each batch_id of staged rows."""
    return df.groupBy("batch_id").agg(*missing_value_aggs(instant_literal(as_of)))


def future_dates(fact: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row: future_date_count."""
    lit = instant_literal(as_of)
    return fact.agg(F.count_if(is_future(F.col("event_start_time"), lit)).alias("future_date_count"))


MISSING_VALUES_MESSAGE = "Missing values (cust/time/type): %d/%d/%d in %d recent rows."
FUTURE_DATES_MESSAGE = "Future-dated events: %d."


def report_rows(counts: dict) -> list[tuple[int, str, bool, str | None]]:
    """The two check rows from already computed counts."""
    missing = (counts["missing_customer_id"], counts["missing_time"], counts["missing_event_type"])
    total = counts["total_rows_checked"]
    missing_failed = total > 0 and any(n > 0 for n in missing)
    future = counts["future_date_count"]
    return [
        (1, MISSING_VALUES, not missing_failed, (MISSING_VALUES_MESSAGE % (*missing, total)) if missing_failed else None),
        (2, FUTURE_DATES, future == 0, (FUTURE_DATES_MESSAGE % future) if future > 0 else None),
    ]


def report_from_counts(counts: DataFrame) -> DataFrame:
    """Two check rows from one row of missing-value and future-date counts."""
    missing_failed = (F.col("total_rows_checked") > 0) & (
        (F.col("missing_customer_id") > 0)
        | (F.col("missing_time") > 0)
        | (F.col("missing_event_type") > 0)
    )
    missing_message = F.format_string(
        MISSING_VALUES_MESSAGE,
        "missing_customer_id",
        "missing_time",
        "missing_event_type",
        "total_rows_checked",
    )
    future_failed = F.col("future_date_count") > 0
    future_message = F.format_string(FUTURE_DATES_MESSAGE, "future_date_count")
    checks = F.array(
        F.struct(
            F.lit(1).alias("check_no"),
            F.lit(MISSING_VALUES).alias("check"),
            (~missing_failed).alias("passed"),
            F.when(missing_failed, missing_message).alias("message"),
        ),
        F.struct(
            F.lit(2).alias("check_no"),
            F.lit(FUTURE_DATES).alias("check"),
            (~future_failed).alias("passed"),
            F.when(future_failed, future_message).alias("message"),
        ),
    )
    return counts.select(F.inline(checks))


def quality_aggs(as_of: str | dt.datetime) -> list[Column]:
    """Aggregates of both checks, for one pass over the table."""
    lit = instant_literal(as_of)
    return missing_value_aggs(lit) + [
        F.count_if(is_future(F.col("event_start_time"), lit)).alias("future_date_count")
    ]


def quality_counts(fact: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Both checks' counts in one pass over the table."""
    return fact.agg(*quality_aggs(as_of))


def quality_report(fact: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """check_no, check, passed, message for the two checks."""
    return report_from_counts(quality_counts(fact, as_of))


def exception_report(error: BaseException) -> list[tuple[int, str, bool, str]]:
    """Rows reporting checks that could not run."""
    message = f"DQ Exception: {error}"
    return [(1, MISSING_VALUES, False, message), (2, FUTURE_DATES, False, message)]


def consistency_checks(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """Per delivery, rows whose values load but make no sense together; four checks each.

    duration: not positive; month: not that of the start time in UTC; service_type: not in
    its standard spelling; start_time: after the delivery arrived. A check skips rows in
    which a value that it compares is NULL. Failures only warn.
    """
    start, label, kind = F.col("event_start_time"), F.col("month"), F.col("event_type")
    failures = {
        "duration": F.col("duration") <= 0,
        "month": label != utc_month_label(start),
        "service_type": kind != service_type(kind),
        "start_time": start > F.col("delivered_at"),
    }
    judged = staged.join(batches.select("batch_id", "delivered_at"), "batch_id").select(
        "batch_id", *[failed.alias(f"{name}_failed") for name, failed in failures.items()]
    )
    counts = judged.groupBy("batch_id").agg(
        *[F.count(f"{name}_failed").alias(f"{name}_checked") for name in failures],
        *[F.count_if(f"{name}_failed").alias(f"{name}_failed") for name in failures],
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    checks = [
        F.struct(
            F.lit(name).alias("check"),
            count(f"{name}_checked").alias("rows_checked"),
            count(f"{name}_failed").alias("rows_failed"),
            (count(f"{name}_failed") == 0).alias("passed"),
        )
        for name in failures
    ]
    return batches.select("batch_id").join(counts, "batch_id", "left").select("batch_id", F.inline(F.array(*checks)))
