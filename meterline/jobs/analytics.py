"""Analytics jobs: the published views and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs.common import DEFAULT_AS_OF, DEFAULT_RETENTION_MONTHS, text_events, typed_events, typed_fact
from meterline.operators import analytics
from meterline.operators.retention import cutoff_instant, purge
from meterline.plans.views import USAGE_DISTRIBUTION_VIEW, publish_views


def usage_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Usage and distinct customers per service type and rate plan over the fact table."""
    return analytics.usage_distribution(typed_events(spark, folder))


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Usage and distinct customers per supplied billing month and service type."""
    return analytics.monthly_trends(typed_events(spark, folder))


def monthly_trends_by_event_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly usage by the UTC month of the event time, to expose label drift."""
    return analytics.monthly_trends_by_event_month(typed_events(spark, folder))


def approx_usage_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Usage distribution with HyperLogLog++ estimates of distinct customers."""
    return analytics.usage_distribution(typed_events(spark, folder), approximate=True)


def approx_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trends with HyperLogLog++ estimates of distinct customers."""
    return analytics.monthly_trends(typed_events(spark, folder), approximate=True)


def publish_analytics_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both views over the fact table and read the usage view back."""
    table, _ = typed_fact(spark, folder)
    publish_views(spark, table.name)
    return spark.table(USAGE_DISTRIBUTION_VIEW)


def _after_retention(spark: SparkSession, folder: str, as_of: str, months: int):
    table, _ = typed_fact(spark, folder)
    purge(table, cutoff_instant(as_of, months))
    return table


def usage_distribution_after_retention(
    spark: SparkSession,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_RETENTION_MONTHS,
) -> DataFrame:
    """Usage distribution as a reader sees it after retention."""
    table = _after_retention(spark, folder, as_of, months)
    return analytics.usage_distribution(table.rows())


def monthly_trends_after_retention(
    spark: SparkSession,
    folder: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_RETENTION_MONTHS,
) -> DataFrame:
    """Monthly trends as a reader sees them after retention."""
    table = _after_retention(spark, folder, as_of, months)
    return analytics.monthly_trends(table.rows())


def usage_distribution_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Usage distribution over the table loaded from the raw CSV deliveries alone."""
    return analytics.usage_distribution(text_events(spark, folder))
