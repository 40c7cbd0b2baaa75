"""Shared setup of the jobs: reading deliveries and building fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.loading import accepted_events, load, text_input, typed_input
from meterline.sources.deliveries import Deliveries
from meterline.sources.fact_table import FactTable

# The clock and retention period the reports use unless told otherwise.
DEFAULT_AS_OF = "2026-03-25T00:00:00Z"
DEFAULT_RETENTION_MONTHS = 6


def deliveries(spark: SparkSession, folder: str) -> Deliveries:
    return Deliveries.read(spark, folder)


def new_fact_table(spark: SparkSession) -> FactTable:
    """A new, empty fact table with a unique name."""
    return FactTable.create(spark)


def typed_fact(spark: SparkSession, folder: str) -> tuple[FactTable, DataFrame]:
    """A fresh fact table loaded with every typed delivery, and the load report."""
    table = new_fact_table(spark)
    report = load(table, typed_input(deliveries(spark, folder)))
    return table, report


def typed_events(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a fact table holds after every typed delivery is loaded, without storing it."""
    return accepted_events(typed_input(deliveries(spark, folder)))


def text_events(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a fact table holds after every raw CSV delivery is loaded, without storing it."""
    return accepted_events(text_input(deliveries(spark, folder)).parsed())


def text_fact(spark: SparkSession, folder: str) -> tuple[FactTable, DataFrame]:
    """A fresh fact table loaded with every raw CSV delivery, and the load report."""
    table = new_fact_table(spark)
    report = load(table, text_input(deliveries(spark, folder)))
    return table, report
