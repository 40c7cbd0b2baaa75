"""Taking usage out of a versioned table again: deliveries that are recalled, customers who ask to be erased."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterline.operators.dedup import first_occurrences
from meterline.operators.trend_deltas import trend_deltas
from meterline.plans.loading import delivery_input
from meterline.plans.versions import by_delivery, grouped
from meterline.schema import FACT_COLUMNS, PARTITION_COLUMN
from meterline.sources.deliveries import Deliveries
from meterline.sources.versioned_table import DELTAS, ERASED, FOLDER_COLUMNS, QUARANTINE, VersionedTable
from meterline.sources.workspace import stored


def _place(piece: Row) -> tuple:
    return tuple(piece[name] for name in FOLDER_COLUMNS)


def spread(rows: DataFrame, pieces: list[Row]) -> DataFrame:
    """What stays of some pieces, dealt so that each is written as about as many files as before."""
    most = max((piece["files"] for piece in pieces), default=1)
    part = F.pmod(F.xxhash64("event_uuid"), F.lit(most))
    return rows.repartition(max(1, sum(piece["files"] for piece in pieces)), "unit", PARTITION_COLUMN, part)


def recall_deliveries(table: VersionedTable, deliveries: Deliveries, recalled: DataFrame) -> None:
    """Withdraw loaded deliveries (batch_id of recalled), as if they had never been loaded.

    An event that another standing delivery carries too is taken from the first of those;
    other events of the recalled deliveries go. Deliveries that failed, were recalled before
    or are not loaded yet change nothing, and a recalled one is never loaded again.

    Only files that hold rows of recalled deliveries are rewritten, and those that hold nothing
    else just leave the table. Versions from before the recall stay readable.
    """
    ids = sorted(row["batch_id"] for row in table.standing().join(recalled.select("batch_id").distinct(), "batch_id").collect())
    if not ids:
        return
    load_id = f"recall-{uuid.uuid4().hex}"
    theirs = F.col("source_batch_id").isin(ids)
    held = table.read(table.pieces()).groupBy(*FOLDER_COLUMNS).agg(F.count_if(theirs).alias("theirs"), F.count_if(~theirs).alias("others"))
    others = {tuple(row)[:3]: row["others"] for row in held.where("theirs > 0").collect()}
    old = [piece for piece in table.pieces() if _place(piece) in others]
    mixed = [piece for piece in old if others[_place(piece)]]

    gone = stored(table.read(old).where(theirs).select("event_uuid"), "withdrawn-events")
    standing = deliveries.batches.join(table.standing().where(~F.col("batch_id").isin(ids)), "batch_id", "left_semi")
    copies = delivery_input(deliveries, standing).parsed().staged.join(gone, "event_uuid", "left_semi")
    firsts = first_occurrences(copies.join(standing.select("batch_id", "delivered_at"), "batch_id")).select(
        *FACT_COLUMNS, F.col("batch_id").alias("source_batch_id"), F.col("line_no").alias("source_line_no")
    )
    restored = stored(firsts.join(table.erased(), "customer_id", "left_anti"), "restored-events")
    order = [row["batch_id"] for row in standing.orderBy("delivered_at", "batch_id").select("batch_id").collect()]
    units = grouped(order, sum(piece["rows"] for piece in old))
    parts = by_delivery(restored, units, max(1, len(set(units.values()))))
    kept = table.read(mixed).where(~theirs).drop("load_id")
    pieces = table.write(parts.unionByName(spread(kept, mixed)), load_id)
    if pieces:
        table.write_side(DELTAS, load_id, trend_deltas(restored))
    table.withdraw(ids, old, [piece for unit in pieces.values() for piece in unit], load_id)


def erase_customers(table: VersionedTable, customers: DataFrame) -> DataFrame:
    """Erase customers (customer_id) from the facts, the quarantine and the analytics; later loads leave them out.

    Returns customer_id and erased_rows for each customer who had rows. Only files that hold
    such rows are rewritten. Everything changes in one commit, so a run that stops changes
    nothing, and versions from before can't be read afterwards. Files that an earlier session
    wrote are no longer read, but have to be removed by whoever manages the storage.
    """
    load_id = f"erasure-{uuid.uuid4().hex}"
    asked = stored(customers.select(F.col("customer_id").cast("int")).dropna().distinct(), "erased-customers")
    pieces = table.pieces()
    theirs = table.read(pieces).join(asked, "customer_id", "left_semi")
    erased = stored(
        theirs.groupBy("customer_id", "load_id", "unit", PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows")), "erased-rows"
    )
    touched = {tuple(row) for row in erased.select(*FOLDER_COLUMNS).distinct().collect()}
    old = [piece for piece in pieces if _place(piece) in touched]
    untouched = [piece for piece in pieces if _place(piece) not in touched]

    kept = table.read(old).join(asked, "customer_id", "left_anti").drop("load_id")
    written = table.write(spread(kept, old), load_id)
    new = [piece for unit in written.values() for piece in unit]
    table.write_side(DELTAS, load_id, trend_deltas(table.read(untouched + new)))
    table.write_side(QUARANTINE, load_id, table.quarantined().join(asked, "customer_id", "left_anti"))
    table.write_side(ERASED, load_id, table.erased().union(asked).distinct())
    table.replace(old, new, load_id)
    return erased.groupBy("customer_id").agg(F.sum("rows").alias("erased_rows"))


def blocked_rows(table: VersionedTable, deliveries: Deliveries, since: Column) -> DataFrame:
    """customer_id and blocked_rows: what deliveries that arrived from `since` on held of erased customers.

    Only deliveries that loaded count; repeated rows count each time.
    """
    later = deliveries.batches.where(F.col("delivered_at") >= since).join(table.standing(), "batch_id", "left_semi")
    # Read once, and of a raw line only the customer is converted, so nothing is stored on the way.
    staged = delivery_input(deliveries, later).staged.select("customer_id")
    return staged.join(table.erased(), "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias("blocked_rows"))
