"""Analytics kept up to date by what each delivery adds, without reading stored events again.

A delta holds, for one delivery and group, the added events, duration and charge, and the ids
of the customers. Distinct customers stay exact however often a customer comes back, and all
deltas together hold no more ids than two for each event, however many deliveries there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The groups of the two published analytics.
DISTRIBUTION = ("event_type", "rate_plan_id")
TRENDS = ("month", "event_type")
GROUP_COLUMNS = ("month", "event_type", "rate_plan_id")
# Lines of a delivery that share a delta, which bounds the customers that one holds.
DELTA_LINES = 1_000_000
SUMS = ("events", "duration", "charge")


def trend_deltas(added: DataFrame) -> DataFrame:
    """What deliveries add to each group of both analytics; added holds their stored rows."""
    rows = added.select(
        F.col("source_batch_id").alias("batch_id"),
        *GROUP_COLUMNS,
        "duration",
        "charge",
        F.floor(F.col("source_line_no") / DELTA_LINES).alias("part"),
        "customer_id",
    )
    keys = ["batch_id", "part", "event_type"]
    sets = [[*keys, "rate_plan_id"], [*keys, "month"]]
    return rows.groupingSets(sets, *keys, "month", "rate_plan_id").agg(
        F.grouping("month").cast("boolean").alias("by_plan"),
        F.count(F.lit(1)).alias("events"),
        F.sum("duration").alias("duration"),
        F.sum("charge").cast("decimal(28,8)").alias("charge"),
        F.collect_set("customer_id").alias("customers"),
    )


def _by_customer(deltas: DataFrame, *columns: str) -> DataFrame:
    """One row for each customer of a delta; the delta's sums stand in the first of them only."""
    once = lambda name: F.when(F.col("place") == 0, F.col(name)).alias(name)
    rows = deltas.select(*columns, *SUMS, F.posexplode("customers").alias("place", "customer_id"))
    return rows.select(*columns, "customer_id", *[once(name) for name in SUMS])


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in SUMS]


def _current(deltas: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """Totals of each group over all deltas; each customer of a group is combined first."""
    own = deltas.where(F.col("by_plan") == F.lit(groups == DISTRIBUTION))
    customers = _by_customer(own, *groups).groupBy(*groups, "customer_id").agg(*_sums())
    return customers.groupBy(*groups).agg(*_sums(), F.count(F.lit(1)).alias("customers"))


def usage_distribution(deltas: DataFrame) -> DataFrame:
    """Usage and distinct customers per service type and rate plan, from deltas alone."""
    return (
        _current(deltas, DISTRIBUTION)
        .select(
            F.col("event_type").alias("service_type"),
            "rate_plan_id",
            F.col("events").alias("event_count"),
            F.col("duration").alias("total_duration"),
            F.col("charge").cast("decimal(28,8)").alias("total_charge"),
            F.col("customers").alias("customer_count"),
        )
        .orderBy(F.asc_nulls_last("service_type"), F.asc_nulls_last("rate_plan_id"))
    )


def monthly_trends(deltas: DataFrame) -> DataFrame:
    """Usage and distinct customers per billing month and service type, from deltas alone."""
    return (
        _current(deltas, TRENDS)
        .select(
            "month",
            F.col("event_type").alias("service_type"),
            F.col("events").alias("event_count"),
            F.col("customers").alias("customer_count"),
            F.col("duration").alias("total_duration"),
            F.col("charge").cast("decimal(28,8)").alias("total_charge"),
        )
        .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("service_type"))
    )


def trend_revisions(deltas: DataFrame, versions: DataFrame) -> DataFrame:
    """How each delivery changed the monthly trends; versions gives their order by batch_id.

    A delivery's new customers are those whose first version in the group is its own.
    """
    own = deltas.where("NOT by_plan").join(versions.select("batch_id", "version"), "batch_id")
    place = F.struct("version", "batch_id").alias("place")
    changes = own.select(place, "month", "event_type", *SUMS, F.lit(0).alias("gained"))
    customers = own.select(place, "month", "event_type", F.explode("customers").alias("customer_id"))
    first = customers.groupBy("month", "event_type", "customer_id").agg(F.min("place").alias("place"))
    nothing = [F.lit(None).cast(own.schema[name].dataType).alias(name) for name in SUMS]
    gained = first.select("place", "month", "event_type", *nothing, F.lit(1).alias("gained"))
    revised = changes.unionByName(gained).groupBy("place.batch_id", "place.version", "month", "event_type").agg(
        F.sum("events").alias("events_added"),
        F.sum("gained").alias("customers_added"),
        F.coalesce(F.sum("duration"), F.lit(0.0)).alias("duration_added"),
        F.sum("charge").cast("decimal(28,8)").alias("charge_added"),
    )
    group = Window.partitionBy("month", "event_type")
    return revised.select(
        "batch_id",
        "month",
        F.col("event_type").alias("service_type"),
        (F.col("version") == F.min("version").over(group)).alias("new_group"),
        "events_added",
        "customers_added",
        "duration_added",
        "charge_added",
    )
