"""The usage fact table: Parquet, partitioned by the UTC month of the event.

Rows are the nine usage columns plus the event fingerprint. Lineage columns say
which delivery line and which load wrote each row. Within a month, rows are
sorted by event type and start time and carry a Parquet bloom filter on
customer_id, so filters on time, type, month or customer skip data.

The table is a managed catalog table in a database whose location is the
shared folder, so appends, partition overwrites, partition drops and the
analytics views all go through Spark SQL, and dropping a partition removes its
files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.calendar import utc_month_start
from meterline.functions.fingerprint import packed, unpacked
from meterline.schema import (
    FACT_COLUMNS,
    LINEAGE_COLUMNS,
    PARTITION_COLUMN,
    USAGE_FIELDS,
)
from meterline.sources.workspace import COMPRESSION, new_name, shared_root

DATABASE = "meterline"
DATA_COLUMNS: tuple[str, ...] = FACT_COLUMNS + LINEAGE_COLUMNS
STORED_COLUMNS: tuple[str, ...] = DATA_COLUMNS + (PARTITION_COLUMN,)
SORT_COLUMNS: tuple[str, ...] = (PARTITION_COLUMN, "event_type", "event_start_time")


# A bloom filter on customer_id, sized by Parquet to the distinct values each
# row group actually holds (adaptive), so small files stay small.
BLOOM_OPTIONS = (
    "'parquet.bloom.filter.enabled#customer_id' 'true', "
    "'parquet.bloom.filter.adaptive.enabled' 'true', "
    "'parquet.bloom.filter.candidates.number' '8'"
)


def _ddl_columns() -> str:
    cols = [f"{f.name} {f.dataType.simpleString()}" for f in USAGE_FIELDS]
    cols += [
        "event_uuid string",
        "source_batch_id bigint",
        "source_line_no bigint",
        "load_id string",
        f"{PARTITION_COLUMN} date",
    ]
    return ", ".join(cols)


def prepare_session(spark: SparkSession) -> None:
    """Writer settings: Parquet timestamps as INT64 micros so min/max statistics work."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def ensure_database(spark: SparkSession, database: str = DATABASE) -> str:
    """The database of fact tables, located in the shared folder."""
    location = f"{shared_root(spark)}/meterline/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return database


def quarantined(rows: DataFrame, name: str) -> DataFrame:
    """Write rejected rows to a new table beside the fact tables and read it."""
    table = f"{ensure_database(rows.sparkSession)}.{new_name(name)}"
    rows.write.saveAsTable(table)
    return rows.sparkSession.table(table)


class FactTable:
    """A handle on one stored fact table."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @classmethod
    def create(cls, spark: SparkSession, name: str | None = None, database: str = DATABASE) -> "FactTable":
        """Create the table if absent and return a handle on it."""
        prepare_session(spark)
        qualified = f"{ensure_database(spark, database)}.{name or new_name('usage_fact')}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl_columns()}) USING parquet "
            f"PARTITIONED BY ({PARTITION_COLUMN}) OPTIONS ({BLOOM_OPTIONS}, 'compression' '{COMPRESSION}')"
        )
        return cls(spark, qualified)

    def stored(self) -> DataFrame:
        """All stored columns, lineage and partition columns included."""
        return self.spark.table(self.name)

    def rows(self) -> DataFrame:
        """The fact rows as readers see them."""
        return self.stored().select(*FACT_COLUMNS)

    def months(self) -> list[dt.date]:
        """Months that hold data, from the catalog; no data is read."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(dt.date.fromisoformat(row[0].split("=", 1)[1]) for row in partitions)

    def append(self, rows: DataFrame, bulk: bool = True) -> None:
        """Append rows that carry the fact and lineage columns.

        A bulk append is split by ranges of month, event type and start time, so
        a large month spreads over many tasks and each file holds one range of it.
        The rows of a single delivery are only gathered by month, which leaves one
        file a month unless there are many.
        """
        month = utc_month_start(F.col("event_start_time"))
        out = rows.withColumn(PARTITION_COLUMN, month).select(*STORED_COLUMNS)
        if bulk:
            out = unpacked(packed(out).repartitionByRange(*SORT_COLUMNS))
        else:
            out = out.hint("rebalance", PARTITION_COLUMN)
        self._insert(out)

    def append_ranges(self, rows: DataFrame) -> None:
        """Append rows (all stored columns) whose tasks hold ranges of SORT_COLUMNS already."""
        self._insert(rows.select(*STORED_COLUMNS))

    def _insert(self, rows: DataFrame) -> None:
        rows.sortWithinPartitions(*SORT_COLUMNS).write.insertInto(self.name)

    def replace_months(self, rows: DataFrame) -> None:
        """Overwrite the months that rows (all stored columns) fall in; others stay.

        Rows may come from the table itself: old files go only once the new ones
        are complete, so a failed write loses nothing.
        """
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode, "static")
        self.spark.conf.set(mode, "dynamic")
        try:
            out = rows.select(*STORED_COLUMNS).repartitionByRange(*SORT_COLUMNS)
            out.sortWithinPartitions(*SORT_COLUMNS).write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.conf.set(mode, before)

    def drop_months(self, months: list[dt.date]) -> None:
        """Remove whole months, files included, in one catalog command."""
        if not months:
            return
        specs = ", ".join(f"PARTITION ({PARTITION_COLUMN} = DATE '{month.isoformat()}')" for month in months)
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")
