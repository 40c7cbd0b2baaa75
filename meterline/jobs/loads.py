"""Load jobs: typed and CSV deliveries into the fact table, replays and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.jobs.common import deliveries, text_fact, typed_fact
from meterline.plans.loading import load, typed_input
from meterline.operators.staging import stage_records
from meterline.schema import NON_KEY_COLUMNS, USAGE_COLUMNS


def typed_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every typed delivery in delivery order; one report row per batch."""
    _, report = typed_fact(spark, folder)
    return report.select("batch_id", "status", "staged", "inserted", "duplicates")


def fact_table_after_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table after all typed deliveries are loaded."""
    table, _ = typed_fact(spark, folder)
    return table.rows()


def csv_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw CSV delivery in delivery order; one report row per file."""
    _, report = text_fact(spark, folder)
    return report.select("batch_id", "status", "lines", "malformed", "staged", "inserted")


def fact_table_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table after all raw CSV deliveries are loaded."""
    table, _ = text_fact(spark, folder)
    return table.rows()


def replay_load_idempotence(spark: SparkSession, folder: str) -> DataFrame:
    """Load every typed delivery twice; the second pass must insert nothing."""
    table, _ = typed_fact(spark, folder)
    second = load(table, typed_input(deliveries(spark, folder)))
    return second.select("batch_id", "status", "staged", "inserted")


def dedup_against_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rows each typed delivery appended: survivors whose fingerprint was new."""
    table, _ = typed_fact(spark, folder)
    return table.stored().select(
        F.col("source_batch_id").alias("batch_id"),
        F.col("source_line_no").alias("line_no"),
        "event_uuid",
    )


def discarded_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dropped as duplicates although duration, flags or month differ from the stored row."""
    table, report = typed_fact(spark, folder)
    loaded = report.where("status = 'loaded'").select("batch_id")
    candidates = stage_records(deliveries(spark, folder).records.join(loaded, "batch_id", "left_semi"))
    kept = table.stored().select(
        "event_uuid",
        F.col("source_batch_id").alias("kept_batch_id"),
        F.col("source_line_no").alias("kept_line_no"),
        *[F.col(c).alias(f"kept_{c}") for c in NON_KEY_COLUMNS],
    )
    joined = candidates.join(kept, "event_uuid").where(
        (F.col("batch_id") != F.col("kept_batch_id")) | (F.col("line_no") != F.col("kept_line_no"))
    )
    in_table_order = [c for c in USAGE_COLUMNS if c in NON_KEY_COLUMNS]
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"kept_{c}")), F.lit(c)) for c in in_table_order])
    )
    return (
        joined.withColumn("changed", changed)
        .where(F.size("changed") > 0)
        .select("batch_id", "line_no", "event_uuid", "kept_batch_id", "kept_line_no", "changed")
    )


def clustered_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per event month of the month-partitioned, clustered fact table."""
    table, _ = typed_fact(spark, folder)
    return table.stored().groupBy("event_month").agg(F.count(F.lit(1)).alias("rows"))
