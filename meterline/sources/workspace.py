"""Scratch and table locations under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Fingerprints are hexadecimal digits, which this codec halves and Parquet's usual one leaves as they are.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Only a local session without that setting gets a private temporary folder;
    a cluster session without it is an error, because executors could not see a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="meterline-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path for one run's tables."""
    return f"{shared_root(spark)}/meterline/{purpose}-{uuid.uuid4().hex[:12]}"


def new_name(prefix: str) -> str:
    """A unique catalog name for one run's table or view."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds path, and path as it names it."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(spark._jsc.hadoopConfiguration()), named


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new shared folder for intermediate copies, removed when the block ends."""
    path = new_location(spark, purpose)
    try:
        yield path
    finally:
        fs, folder = file_system(spark, path)
        fs.delete(folder, True)


def written(path: str, *parts: DataFrame) -> DataFrame:
    """Write parts of the same columns to path, one after the other, and read them back as one."""
    for part in parts:
        part.write.mode("append").option("compression", COMPRESSION).parquet(path)
    return parts[0].sparkSession.read.schema(parts[0].schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df to a new folder under the shared root and read it back.

    Cuts lineage at a copy that every executor can read, so a lost executor
    costs no recomputation. The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = new_location(spark, purpose)
    df.write.option("compression", COMPRESSION).parquet(path)
    fs, folder = file_system(spark, path)
    fs.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
