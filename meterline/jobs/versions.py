"""Jobs over a fact table that commits each delivery as a version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.calendar import instant_literal
from meterline.functions.sql_functions import register_functions
from meterline.jobs.common import deliveries
from meterline.operators import trend_deltas
from meterline.operators.star_schema import build_star_schema
from meterline.plans import versions
from meterline.plans.loading import delivery_input
from meterline.sources.versioned_table import VersionedTable
from meterline.sources.workspace import new_location, new_name

DEFAULT_SWITCH = "2026-03-25T00:00:00Z"


def loaded_table(spark: SparkSession, folder: str) -> VersionedTable:
    """A new versioned table with every delivery of the folder, typed and text."""
    table = VersionedTable(spark, new_name("usage"))
    versions.load_new_deliveries(table, deliveries(spark, folder))
    return table


def fact_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table as it stood after each delivery that added rows."""
    return versions.version_history(loaded_table(spark, folder))


def compact_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the small files that deliveries leave; files per event month before and after."""
    return versions.merge_small_files(loaded_table(spark, folder))


def load_across_sessions(
    spark: SparkSession, folder: str, name: str | None = None, switch: str = DEFAULT_SWITCH
) -> DataFrame:
    """Load the deliveries that arrived before switch, and the others in a later session.

    The later session is given only the table's name. It finds what is stored and what was
    processed, and loads the rest. One row for each delivery tells which session processed it.
    """
    name = name or new_name("usage")
    first = deliveries(spark.newSession(), folder)
    early = first.batches.where(F.col("delivered_at") < instant_literal(switch))
    versions.load_new_deliveries(VersionedTable(early.sparkSession, name), first, early)
    later = spark.newSession()
    versions.load_new_deliveries(VersionedTable(later, name), deliveries(later, folder))
    processed = VersionedTable(spark, name).processed()
    return processed.select("batch_id", F.col("run").cast("int").alias("session"), "status", "staged", "inserted")


def trend_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Which monthly trend figures each delivery changed, and by how much."""
    table = loaded_table(spark, folder)
    return trend_deltas.trend_revisions(table.deltas(), table.processed())


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """The stored usage table as a star schema; returns its fact table."""
    batches = deliveries(spark, folder).batches
    return build_star_schema(loaded_table(spark, folder).stored(), batches, new_location(spark, "star-schema")).events


def sql_event_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For every delivered record, the record from which the fact table took its event."""
    register_functions(spark)
    # Fingerprints are joined as the 16 bytes that their text stands for.
    stored = loaded_table(spark, folder).stored().select(
        F.unhex("event_uuid").alias("event"),
        F.col("source_batch_id").alias("stored_batch_id"),
        F.col("source_line_no").alias("stored_line_no"),
    )
    return spark.sql(
        """
        WITH named AS (
            SELECT batch_id, line_no,
                   unhex(generate_event_uuid(customer_id, event_start_time, event_type, rate_plan_id, charge)) AS event
            FROM {records}
        )
        SELECT batch_id, line_no, lower(hex(event)) AS event_uuid, stored_batch_id, stored_line_no
        FROM named LEFT JOIN {stored} USING (event)
        """,
        records=delivery_input(deliveries(spark, folder)).staged,
        stored=stored,
    )
