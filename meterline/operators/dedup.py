"""Deduplication by event fingerprint.

Delivery order is (delivered_at, batch_id), then line_no inside a file. The
first occurrence of a fingerprint wins; later repeats and corrections are
dropped. Rows are partitioned by fingerprint, so a skewed customer or plan never
concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.schema import KEY_COLUMNS

DELIVERY_ORDER = ("delivered_at", "batch_id", "line_no")


def within_batch_survivors(staged: DataFrame) -> DataFrame:
    """Per batch, the lowest line_no of every non-NULL fingerprint."""
    first = Window.partitionBy("batch_id", "event_uuid").orderBy("line_no")
    return (
        staged.where(F.col("event_uuid").isNotNull())
        .withColumn("_rank", F.row_number().over(first))
        .where("_rank = 1")
        .drop("_rank")
    )


def first_occurrences(rows: DataFrame) -> DataFrame:
    """The earliest row of each fingerprint in delivery order.

    Needs delivered_at, batch_id, line_no and event_uuid columns; NULL
    fingerprints never reach here.
    """
    first = Window.partitionBy("event_uuid").orderBy(*DELIVERY_ORDER)
    return rows.withColumn("_rank", F.row_number().over(first)).where("_rank = 1").drop("_rank")


def first_in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """The earliest row of each event in delivery order, dealt to tasks by ranges of some columns.

    The columns have to follow from the event's identity, so that its copies meet in one task
    and the rows need no other exchange before they are written in that order. Events are told
    apart by the fields that the fingerprint hashes, so event_uuid need not travel.
    """
    same = [*order, *[name for name in KEY_COLUMNS if name not in order]]
    first = Window.partitionBy(*same).orderBy(*DELIVERY_ORDER)
    dealt = rows.repartitionByRange(*order)
    return dealt.withColumn("_rank", F.row_number().over(first)).where("_rank = 1").drop("_rank")


def not_stored(candidates: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Candidates whose fingerprint is not among the stored keys."""
    return candidates.join(stored_keys.select("event_uuid"), "event_uuid", "left_anti")
