"""Loads into a versioned table, what each version holds, and merging of small files."""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from meterline.functions.calendar import utc_month_start
from meterline.functions.fingerprint import packed, unpacked
from meterline.operators.staging import quarantine
from meterline.plans.loading import check_input, delivery_input, events_in_ranges, holds_months_of, new_events
from meterline.schema import LOADED, PARTITION_COLUMN
from meterline.sources.deliveries import Deliveries
from meterline.sources.versioned_table import MERGED, QUARANTINE, Processed, VersionedTable
from meterline.sources.workspace import scratch

TARGET_FILE_BYTES = 128 << 20
# Lines of one delivery that a task writes, so that a huge delivery is spread over many.
TASK_LINES = 1_000_000
# Deliveries of one load keep files of their own up to this number. More are dealt to so many groups of
# neighbours, or to more if a group would hold over GROUP_LINES lines: files grow with the events, not in number.
GROUPS = 32
GROUP_LINES = 10_000_000

MERGE_REPORT = "event_month date, rows bigint, files_before bigint, files_after bigint"


def load_new_deliveries(table: VersionedTable, deliveries: Deliveries, batches: DataFrame | None = None) -> None:
    """Load the deliveries (all, or those of batches) that the table has not processed yet.

    They are checked and deduplicated together, as in one pass over all of them in order
    of arrival, and then committed together, each as a version of its own. Failed
    deliveries are recorded too and not tried again, and their bad records quarantined.
    Deliveries are checked with the rows of erased customers, which are not stored. Reading and writing grow with the
    events; the driver handles one record for each delivery and month.
    """
    chosen = deliveries.batches if batches is None else batches
    new = chosen.join(table.processed().select("batch_id"), "batch_id", "left_anti")
    with scratch(table.spark, "versioned-load") as folder:
        checked = check_input(folder, delivery_input(deliveries, new))
        processed = checked.status.orderBy("delivered_at", "batch_id").select("batch_id", "status", "staged").collect()
        if not processed:
            return
        pieces, load_id = {}, f"load-{uuid.uuid4().hex}"
        if any(row["status"] != LOADED for row in processed):
            table.write_side(QUARANTINE, load_id, quarantine(checked.staged, "customer_id"))
        if checked.events is not None:
            units = grouped([row["batch_id"] for row in processed], sum(row["staged"] for row in processed))
            tasks = len(set(units.values())) + sum(row["staged"] for row in processed) // TASK_LINES
            if holds_months_of(table, checked):
                rows = new_events(table, checked, load_id).join(table.erased(), "customer_id", "left_anti")
                rows = by_delivery(rows, units, tasks)
            else:
                # Neighbouring deliveries bring neighbouring times, so a range of times has rows of few groups.
                rows = events_in_ranges(checked, load_id, "event_start_time", "customer_id")
                rows = with_units(rows.join(table.erased(), "customer_id", "left_anti"), units)
            pieces = table.write(rows, load_id)
            if pieces:
                table.write_deltas(load_id)
        inserted = table.rows_by_delivery(load_id) if pieces else {}
        first = {}
        for row in processed:
            if row["batch_id"] in inserted:
                first.setdefault(units[row["batch_id"]], row["batch_id"])
        added = {first[unit]: found for unit, found in pieces.items()}
        table.commit([Processed(*row, inserted.get(row["batch_id"], 0)) for row in processed], added, load_id)


def grouped(batch_ids: list[int], lines: int) -> dict[int, str]:
    """The group of deliveries that each delivery shares files with, named by its first one."""
    groups = min(len(batch_ids), max(GROUPS, lines // GROUP_LINES))
    size = -(-len(batch_ids) // max(1, groups))
    return {batch_id: str(batch_ids[place - place % size]) for place, batch_id in enumerate(batch_ids)}


def with_units(rows: DataFrame, units: dict[int, str]) -> DataFrame:
    """Rows to store with their month and the group of their delivery."""
    named = rows.sparkSession.createDataFrame(list(units.items()), "source_batch_id bigint, unit string")
    month = utc_month_start(F.col("event_start_time"))
    return rows.join(F.broadcast(named), "source_batch_id").withColumn(PARTITION_COLUMN, month)


def by_delivery(rows: DataFrame, units: dict[int, str], tasks: int) -> DataFrame:
    """Rows to store, dealt so that the rows of one month from one group of deliveries mostly share a file."""
    rows = with_units(rows, units)
    part = F.floor(F.col("source_line_no") / TASK_LINES)
    return unpacked(packed(rows).repartition(tasks, F.col("unit"), F.col(PARTITION_COLUMN), part))


def version_history(table: VersionedTable) -> DataFrame:
    """For each version: the delivery that made it, and rows, customers and charge of the whole table then.

    Versions only add rows, so one pass over the latest tells them all: a row shows from
    the version of its delivery on, and a customer from the first of their rows on. Withdrawn
    deliveries and erased customers are left out, as if they had never been there.
    """
    versions = table.processed().where("version IS NOT NULL").select("version", "batch_id")
    rows = table.stored().join(versions, F.col("source_batch_id") == F.col("batch_id"))
    added = rows.groupBy("version").agg(F.count(F.lit(1)).alias("rows"), F.sum("charge").alias("total_charge"))
    first = rows.groupBy("customer_id").agg(F.min("version").alias("version"))
    customers = first.groupBy("version").agg(F.count(F.lit(1)).alias("customers"))
    so_far = Window.orderBy("version")
    total = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(so_far)
    return (
        versions.join(added, "version")
        .join(customers, "version", "left")
        .select(
            "version",
            "batch_id",
            total("rows").alias("rows"),
            total("customers").alias("customers"),
            total("total_charge").cast("decimal(28,8)").alias("total_charge"),
        )
    )


def _files_needed(pieces: list[Row], target: int) -> int:
    return max(1, -(-sum(piece["bytes"] for piece in pieces) // target))


def _mergeable(pieces: list[Row], target: int) -> list[Row]:
    """Pieces of one month whose files are small and become fewer when merged; files near the target stay."""
    small = [piece for piece in pieces if piece["bytes"] < piece["files"] * target / 2]
    merged_before = len(small) == 1 and small[0]["unit"] == MERGED
    fewer = sum(piece["files"] for piece in small) > _files_needed(small, target)
    return small if fewer and not merged_before else []


def merge_small_files(table: VersionedTable, target: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merge small files within each event month; one row for each month, merged or not.

    All months are rewritten in one job and swapped in by one commit, so a run that stops
    changes nothing. A second run finds nothing to merge. Earlier versions can't be read
    afterwards.
    """
    months = defaultdict(list)
    for piece in table.pieces():
        months[piece[PARTITION_COLUMN]].append(piece)
    chosen = {month: _mergeable(pieces, target) for month, pieces in months.items()}
    old = [piece for pieces in chosen.values() for piece in pieces]
    new = []
    if old:
        needed = {month: _files_needed(pieces, target) for month, pieces in chosen.items() if pieces}
        files = table.spark.createDataFrame(list(needed.items()), f"{PARTITION_COLUMN} date, wanted int")
        rows = table.read(old).join(F.broadcast(files), PARTITION_COLUMN)
        rows = rows.withColumns({"unit": F.lit(MERGED), "file": F.pmod(F.xxhash64("event_uuid"), F.col("wanted"))})
        dealt = rows.repartition(sum(needed.values()), PARTITION_COLUMN, "file")
        new = table.write(dealt, f"merge-{uuid.uuid4().hex}")[MERGED]
        table.replace(old, new)
    after = defaultdict(int)
    for piece in new:
        after[piece[PARTITION_COLUMN]] += piece["files"]
    report = []
    for month, pieces in months.items():
        before = sum(piece["files"] for piece in pieces)
        gone = sum(piece["files"] for piece in chosen[month])
        report.append((month, sum(piece["rows"] for piece in pieces), before, before - gone + after[month]))
    return table.spark.createDataFrame(report, MERGE_REPORT)
