"""Readers of the delivery manifest, typed records, raw lines and run schedule.

Every table is read with an explicit schema, so a file with drifted types fails
loudly instead of being reinterpreted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterline.schema import BATCH_SCHEMA, LINE_SCHEMA, RECORD_SCHEMA, RUN_SCHEMA

BATCHES = "usage_batches"
RECORDS = "usage_records"
LINES = "usage_lines"
RUNS = "load_runs"

_SCHEMAS = {BATCHES: BATCH_SCHEMA, RECORDS: RECORD_SCHEMA, LINES: LINE_SCHEMA, RUNS: RUN_SCHEMA}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, '<folder>/<name>.parquet', with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Deliveries:
    """The delivery tables of one folder, read lazily."""

    batches: DataFrame
    records: DataFrame
    lines: DataFrame
    runs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Deliveries":
        return cls(
            batches=read_table(spark, folder, BATCHES),
            records=read_table(spark, folder, RECORDS),
            lines=read_table(spark, folder, LINES),
            runs=read_table(spark, folder, RUNS),
        )

    def typed_batches(self) -> DataFrame:
        return self.batches.where("delivered_as = 'typed'")

    def text_batches(self) -> DataFrame:
        return self.batches.where("delivered_as = 'text'")
