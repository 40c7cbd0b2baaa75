"""Idempotent loads of delivery batches into the fact table.

A load takes any number of batches at once. Each batch is validated as a whole
first; a batch with a bad row is rejected and writes nothing. Among the rows of
accepted batches, the first occurrence of each fingerprint in delivery order
(delivered_at, batch_id, line_no) is kept, fingerprints already stored are
dropped, and the rest is appended in one write. Because validity depends only
on the batch itself and stored rows never change, this gives exactly the table
that loading the batches one by one in delivery order gives.

Raw lines are parsed once, into the shared folder for the length of the load. Typed
records are read where they lie. If the table holds none of the months of the accepted rows,
these are exchanged once, by ranges of the order they are stored in, where copies of an event
meet too. Otherwise stored fingerprints are dropped and the others deduplicated in one
exchange, and another lays them out; only the days the rows fall on are read from the table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.calendar import MICROS_PER_DAY, utc_date, utc_month_start
from meterline.functions.fingerprint import fingerprint_of, packed, unpacked
from meterline.operators.dedup import first_in_ranges, first_occurrences, not_stored
from meterline.operators.staging import check_lines, preflight, stage_records, staged_rows
from meterline.schema import CSV_FIELD_COUNT, FACT_COLUMNS, LOADED, PARTITION_COLUMN, PREFLIGHT_FAILED, REJECTED
from meterline.sources.deliveries import Deliveries
from meterline.sources.fact_table import SORT_COLUMNS, FactTable
from meterline.sources.versioned_table import VersionedTable
from meterline.sources.workspace import scratch, stored, written

# Days without events that a range may contain, which keeps the number of ranges small.
BRIDGED_DAYS = 3
# Loads of up to so many lines send their fingerprints to the stored ones, rather than the other way round.
SMALL_LOAD_LINES = 100_000


@dataclass(frozen=True)
class LoadInput:
    """Manifest rows of the batches to load, and their checked lines by form of delivery."""

    batches: DataFrame
    typed: DataFrame | None = None
    text: DataFrame | None = None

    @property
    def parts(self) -> list[DataFrame]:
        return [part for part in (self.typed, self.text) if part is not None]

    @property
    def staged(self) -> DataFrame:
        """Staged rows of all batches."""
        return staged_rows(reduce(DataFrame.unionByName, self.parts))

    def parsed(self) -> "LoadInput":
        """The same input with its raw lines parsed and stored, for plans that read them repeatedly."""
        return self if self.text is None else LoadInput(self.batches, self.typed, stored(self.text, "parsed-lines"))


def typed_input(deliveries: Deliveries, batches: DataFrame | None = None) -> LoadInput:
    """Typed deliveries: their records are the staged rows."""
    chosen = deliveries.typed_batches() if batches is None else batches
    records = deliveries.records.join(chosen.select("batch_id"), "batch_id", "left_semi")
    return LoadInput(chosen, typed=stage_records(records))


def text_input(deliveries: Deliveries, batches: DataFrame | None = None) -> LoadInput:
    """Raw CSV deliveries: every line split, converted and checked."""
    chosen = deliveries.text_batches() if batches is None else batches
    lines = deliveries.lines.join(chosen.select("batch_id"), "batch_id", "left_semi")
    return LoadInput(chosen, text=check_lines(lines))


def delivery_input(deliveries: Deliveries, batches: DataFrame | None = None) -> LoadInput:
    """Typed and text deliveries together."""
    chosen = deliveries.batches if batches is None else batches
    typed = typed_input(deliveries, chosen.where("delivered_as = 'typed'"))
    text = text_input(deliveries, chosen.where("delivered_as = 'text'"))
    return LoadInput(chosen, typed.typed, text.text)


def batch_status(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per batch: status, lines, malformed, staged and the days of its events.

    Status depends on the batch alone: preflight_failed, rejected (any staged
    row not ok) or loaded.
    """
    whole = F.col("field_count") == CSV_FIELD_COUNT
    counts = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~whole).alias("malformed"),
        F.count_if(whole & ~F.col("row_ok")).alias("bad_rows"),
        # Distinct UTC days of the batch's events: bounded by the calendar, not by rows.
        F.array_sort(F.collect_set(F.when(whole, utc_date(F.col("event_start_time"))))).alias("days"),
    )
    text = batches.where("delivered_as = 'text'").select("batch_id")
    checks = preflight(lines.join(text, "batch_id", "left_semi"))
    passed = F.coalesce("passed", F.lit(True))
    zero = F.lit(0).cast("long")
    status = (
        F.when(~passed, F.lit(PREFLIGHT_FAILED))
        .when(F.coalesce("bad_rows", zero) > 0, F.lit(REJECTED))
        .otherwise(F.lit(LOADED))
    )
    return batches.join(counts, "batch_id", "left").join(checks, "batch_id", "left").select(
        "batch_id",
        "delivered_as",
        "delivered_at",
        status.alias("status"),
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("malformed", zero).alias("malformed"),
        F.when(passed, F.coalesce(F.col("lines") - F.col("malformed"), zero)).otherwise(zero).alias("staged"),
        "days",
    )


def failing_batches(inp: LoadInput) -> DataFrame:
    """batch_id of every batch that is rejected or fails preflight."""
    failing = inp.staged.where(~F.col("row_ok")).select("batch_id")
    if inp.text is not None:
        failing = failing.union(preflight(inp.text).where(~F.col("passed")).select("batch_id"))
    return failing.distinct()


def accepted_rows(inp: LoadInput) -> DataFrame:
    """Staged rows of the batches that load, with delivered_at."""
    arrivals = inp.batches.select("batch_id", "delivered_at")
    return inp.staged.join(failing_batches(inp), "batch_id", "left_anti").join(arrivals, "batch_id")


def accepted_events(inp: LoadInput) -> DataFrame:
    """The rows that loading inp leaves in an empty table, computed without storing a table."""
    return first_occurrences(accepted_rows(inp))


def months_of(days: list[dt.date]) -> list[dt.date]:
    """The distinct months of some days, each as its first day."""
    return sorted({day.replace(day=1) for day in days})


def on_days(name: str, days: list[dt.date]) -> Column:
    """Whether a column of instants falls on one of some UTC days, or in a short gap between them.

    Written as few ranges of the plain column, so that Parquet skips what lies outside.
    """
    ranges: list[list[dt.date]] = []
    for day in sorted(days):
        if ranges and (day - ranges[-1][1]).days <= BRIDGED_DAYS:
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    start = lambda day: f"timestamp_micros({(day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY})"
    after = lambda day: start(day + dt.timedelta(days=1))
    within = [f"{name} >= {start(first)} AND {name} < {after(last)}" for first, last in ranges]
    return F.expr(" OR ".join(within) or "false")


def stored_keys(table: FactTable | VersionedTable, days: list[dt.date]) -> DataFrame:
    """Fingerprints of stored events that can equal those of events on the given days.

    The start time is part of the fingerprint, so no event of another day can match.
    """
    relevant = F.col("event_month").isin(months_of(days)) & on_days("event_start_time", days)
    return table.stored().where(relevant).select("event_uuid")


def new_fact_rows(
    table: FactTable | VersionedTable, winners: DataFrame, days: list[dt.date], load_id: str
) -> DataFrame:
    """Those of winners (one row per fingerprint) that the table does not hold yet.

    Only stored events of the given days are read.
    """
    return _as_stored(not_stored(winners, stored_keys(table, days)), load_id)


def holds_months_of(table: FactTable | VersionedTable, checked: CheckedInput) -> bool:
    """Whether the table can hold events of checked: whether it has any of their months."""
    return bool(set(months_of(checked.days)) & set(table.months()))


def events_in_ranges(checked: CheckedInput, load_id: str, *order: str) -> DataFrame:
    """The first row of each event of checked with its month, for tables that hold none of them.

    Tasks hold ranges of order, columns that follow from the event's identity.
    """
    rows = checked.events.drop("event_uuid").withColumn(PARTITION_COLUMN, utc_month_start(F.col("event_start_time")))
    events = first_in_ranges(rows, *order).withColumn("event_uuid", fingerprint_of())
    return _as_stored(events, load_id, PARTITION_COLUMN)


def new_events(table: FactTable | VersionedTable, checked: CheckedInput, load_id: str) -> DataFrame:
    """The first row of each event of checked that the table does not hold yet.

    The fingerprints of a small load are broadcast, so that few stored ones leave their tasks.
    """
    events = packed(checked.events)
    if holds_months_of(table, checked):
        keys = packed(stored_keys(table, checked.days))
        if checked.lines <= SMALL_LOAD_LINES:
            keys = keys.join(F.broadcast(events.select("event_uuid")), "event_uuid", "left_semi")
        events = not_stored(events, keys)
    return _as_stored(unpacked(first_occurrences(events)), load_id)


def _as_stored(rows: DataFrame, load_id: str, *more: str) -> DataFrame:
    """Delivered rows with the columns that a fact table stores."""
    return rows.select(
        *FACT_COLUMNS,
        F.col("batch_id").alias("source_batch_id"),
        F.col("line_no").alias("source_line_no"),
        F.lit(load_id).alias("load_id"),
        *more,
    )


def appended_per_batch(table: FactTable, load_id: str, months: list[dt.date]) -> DataFrame:
    """Rows that a load wrote per batch, found by its load_id within the months it touched."""
    mine = table.stored().where(F.col("event_month").isin(months) & (F.col("load_id") == load_id))
    return mine.groupBy(F.col("source_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("appended"))


def touched_days(status: DataFrame) -> list[dt.date]:
    """Distinct days of the accepted batches' events (a calendar-bounded list)."""
    rows = status.where(F.col("status") == LOADED).select(F.explode("days").alias("day")).distinct().collect()
    return sorted(r["day"] for r in rows)


@dataclass(frozen=True)
class CheckedInput:
    """A load's input, checked: one row for each delivery, and the rows of those that load, with their number and days."""

    staged: DataFrame
    status: DataFrame
    days: list[dt.date]
    lines: int
    events: DataFrame | None


def checked_lines(folder: str, inp: LoadInput) -> DataFrame:
    """All checked lines of inp. Raw lines are parsed once, into folder."""
    text = [] if inp.text is None else [written(f"{folder}/lines", inp.text)]
    return reduce(DataFrame.unionByName, text if inp.typed is None else [inp.typed, *text])


def check_input(folder: str, inp: LoadInput) -> CheckedInput:
    """Parse and check each line once; the results are stored in folder."""
    lines = checked_lines(folder, inp)
    status = written(f"{folder}/status", batch_status(lines, inp.batches))
    days = touched_days(status)
    if not days:
        return CheckedInput(staged_rows(lines), status, days, 0, None)
    accepted = status.where(F.col("status") == LOADED)
    count = accepted.agg(F.sum("staged")).first()[0]
    events = staged_rows(lines).select("batch_id", "line_no", *FACT_COLUMNS)
    return CheckedInput(
        staged_rows(lines), status, days, count, events.join(accepted.select("batch_id", "delivered_at"), "batch_id")
    )


def load(table: FactTable, inp: LoadInput, load_id: str | None = None) -> DataFrame:
    """Load the batches of inp into table; returns the per-batch load report.

    The report is written before the method returns, so later loads or retention
    do not change it. A repeated load under the same load_id counts what all its
    attempts appended.
    """
    load_id = load_id or uuid.uuid4().hex
    with scratch(table.spark, "load") as folder:
        checked = check_input(folder, inp)
        if checked.events is not None and holds_months_of(table, checked):
            table.append(new_events(table, checked, load_id))
        elif checked.events is not None:
            # The customer splits a moment at which very many events start.
            table.append_ranges(events_in_ranges(checked, load_id, *SORT_COLUMNS, "customer_id"))
        loaded = F.col("status") == LOADED
        inserted = F.when(loaded, F.coalesce("appended", F.lit(0))).otherwise(F.lit(0)).cast("long")
        appended = appended_per_batch(table, load_id, months_of(checked.days))
        report = checked.status.join(appended, "batch_id", "left").select(
            "batch_id",
            "delivered_as",
            "delivered_at",
            "status",
            "lines",
            "malformed",
            "staged",
            inserted.alias("inserted"),
            F.when(loaded, F.col("staged") - inserted).alias("duplicates"),
        )
        return stored(report, "load-report")
