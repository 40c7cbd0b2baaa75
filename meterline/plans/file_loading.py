"""Loading CSV files by path: files that are missing or unreadable are reported, the others load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.staging import check_lines
from meterline.plans.loading import LoadInput, load
from meterline.schema import MISSING, NOT_UTF8
from meterline.sources.csv_files import DeliveryFile, find_files, numbered_lines
from meterline.sources.fact_table import FactTable
from meterline.sources.workspace import stored

COUNTS = ("lines", "malformed", "staged", "inserted")


def load_files(table: FactTable, files: Sequence[DeliveryFile]) -> DataFrame:
    """Load files in the given order; one report row for each.

    A file with invalid UTF-8 anywhere is rejected as a whole before anything else is
    judged. Each number may occur once.
    """
    spark = table.spark
    found, missing = find_files(spark, files)
    # The place in the list stands for the time of arrival.
    order = [(file.batch_id, place) for place, file in enumerate(files)]
    batches = spark.createDataFrame(order, "batch_id long, place long").select(
        "batch_id", F.lit("text").alias("delivered_as"), F.timestamp_micros("place").alias("delivered_at")
    )
    lines = numbered_lines(spark, found)
    unreadable = stored(lines.where(~F.is_valid_utf8("line")).select("batch_id").distinct(), "unreadable-files")
    absent = spark.createDataFrame([(file.batch_id,) for file in missing], "batch_id long")
    failed = unreadable.withColumn("status", F.lit(NOT_UTF8)).union(absent.withColumn("status", F.lit(MISSING)))
    readable = lines.join(unreadable, "batch_id", "left_anti")
    sound = batches.join(failed, "batch_id", "left_anti")
    report = load(table, LoadInput(sound, text=check_lines(readable)))
    nothing = [F.lit(0).cast("long").alias(name) for name in COUNTS]
    return report.select("batch_id", "status", *COUNTS).union(failed.select("batch_id", "status", *nothing))
