"""The stored usage table as a star schema: dimensions with stable keys, and a fact table.

Customers and rate plans are numbered 1, 2, 3, … in the order in which their first event
was delivered, so later deliveries only add keys. Ranges of that order are numbered in
parallel: each range starts after the rows of the ranges before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.calendar import utc_date
from meterline.sources.workspace import stored, written

ZERO_WIDTH_SPACE = "\u200b"
# White space as Unicode defines it.
WHITE_SPACE = r"(?U)\s+"


@dataclass(frozen=True)
class StarSchema:
    """The written tables."""

    customers: DataFrame
    rate_plans: DataFrame
    dates: DataFrame
    events: DataFrame


def service_type(event_type: Column) -> Column:
    """The standard spelling of a service type: upper case, words joined by '_'."""
    visible = F.replace(event_type, F.lit(ZERO_WIDTH_SPACE), F.lit(""))
    trimmed = F.regexp_replace(visible, rf"^{WHITE_SPACE}|{WHITE_SPACE}$", "")
    return F.upper(F.regexp_replace(trimmed, WHITE_SPACE, "_"))


def numbered(rows: DataFrame, order: str, name: str) -> DataFrame:
    """Rows with a gap-free number from 1 in a new column, in the given order of distinct values."""
    place = F.monotonically_increasing_id()
    ranges = rows.repartitionByRange(order).sortWithinPartitions(order).withColumns(
        {"_range": F.spark_partition_id(), "_place": place}
    )
    # Stored, because the ranges are drawn anew when they are computed again.
    ranges = stored(ranges, "numbered-ranges")
    sizes = ranges.groupBy("_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return ranges.join(starts, "_range").select(*rows.columns, number.cast("long").alias(name))


def _dimension(events: DataFrame, id_column: str, key: str) -> DataFrame:
    """One row for each id, numbered by its first stored row."""
    first = events.groupBy(id_column).agg(F.min(F.struct("delivered_at", "source_batch_id", "source_line_no")).alias("first"))
    return numbered(first, "first", key).select(key, id_column)


def build_star_schema(events: DataFrame, batches: DataFrame, folder: str) -> StarSchema:
    """Write the star schema of stored events (with lineage) to a folder and read it back."""
    placed = events.join(batches.select(F.col("batch_id").alias("source_batch_id"), "delivered_at"), "source_batch_id")
    customers = written(f"{folder}/dim_customer", _dimension(placed, "customer_id", "customer_sk"))
    rate_plans = written(f"{folder}/dim_rate_plan", _dimension(placed, "rate_plan_id", "rate_plan_sk"))
    date = utc_date(F.col("event_start_time"))
    date_key = F.date_format(date, "yyyyMMdd").cast("int").alias("date_sk")
    dates = written(f"{folder}/dim_date", events.select(date_key, date.alias("date")).distinct())
    facts = events.join(customers, "customer_id").join(rate_plans, "rate_plan_id").select(
        "event_uuid",
        "customer_sk",
        "rate_plan_sk",
        date_key,
        service_type(F.col("event_type")).alias("service_type"),
        "duration",
        "charge",
    )
    return StarSchema(customers, rate_plans, dates, written(f"{folder}/fact_usage", facts))
