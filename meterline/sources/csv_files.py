"""Delivery files read by path, with line numbers that do not depend on how files are split.

Spark reads large files in splits, in parallel. Each split's lines are counted, and the
counts of the splits before it give the number of its first line. Lines may end in a line
feed or in carriage return and line feed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.sources.workspace import file_system, stored

BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class DeliveryFile:
    """One file of a delivery: its number and its path in any storage that Spark reads."""

    batch_id: int
    path: str


@dataclass(frozen=True)
class FoundFile:
    """A file that exists: its path as Spark reports it, and whether it starts with a byte-order mark."""

    batch_id: int
    path: str
    marked: bool


def find_files(spark: SparkSession, files: Iterable[DeliveryFile]) -> tuple[list[FoundFile], list[DeliveryFile]]:
    """The files that exist, and those that are missing.

    Spark's line reader drops a byte-order mark, so the first bytes are looked at here.
    """
    found, missing = [], []
    for file in files:
        fs, path = file_system(spark, file.path)
        if not fs.exists(path) or not fs.getFileStatus(path).isFile():
            missing.append(file)
            continue
        stream = fs.open(path)
        try:
            marked = [stream.read() for _ in range(3)] == list(BYTE_ORDER_MARK.encode())
        finally:
            stream.close()
        address = fs.getFileStatus(path).getPath().toUri().toString()
        # Spark writes the address of a file without a host with a single slash.
        found.append(FoundFile(file.batch_id, re.sub("^([^:/]+):///", r"\1:/", address), marked))
    return found, missing


def read_lines(spark: SparkSession, files: Iterable[DeliveryFile]) -> DataFrame:
    """batch_id, line_no and line of all files; a missing file raises FileNotFoundError."""
    found, missing = find_files(spark, files)
    if missing:
        raise FileNotFoundError(", ".join(file.path for file in missing))
    return numbered_lines(spark, found)


def numbered_lines(spark: SparkSession, files: list[FoundFile]) -> DataFrame:
    """batch_id, line_no (from 1) and line of files that exist, a byte-order mark included."""
    if not files:
        return spark.createDataFrame([], "batch_id bigint, line_no bigint, line string")
    known = spark.createDataFrame([(f.batch_id, f.path, f.marked) for f in files], "batch_id long, path string, marked boolean")
    scan = spark.read.text(sorted({file_path(spark, f.path) for f in files})).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
    # Stored, because places may differ when a scan runs again.
    lines = stored(scan, "file-lines")
    splits = lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    mark = F.when(F.col("marked") & (F.col("line_no") == 1), F.lit(BYTE_ORDER_MARK)).otherwise(F.lit(""))
    return (
        lines.join(starts, ["path", "split"])
        .join(known, "path")
        .select("batch_id", line_no.alias("line_no"), "line", "marked")
        .select("batch_id", "line_no", F.concat(mark, "line").alias("line"))
    )


def file_path(spark: SparkSession, uri: str) -> str:
    """The path that a file's address stands for, with characters escaped that would match other names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
