"""The event fingerprint: an MD5 over the five fields that identify an event.

The hashed text joins customer, start time, type, plan and charge with '_'.
The start time is written in UTC as 'yyyy-MM-dd HH:mm:ss', a fraction without
trailing zeros when it is not zero, then '+00'; the charge always has eight
decimal places. Any NULL input makes the text, and so the fingerprint, NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def timestamp_text(ts: Column) -> Column:
    """UTC text of an instant: '2024-09-01 00:00:00.12+00'."""
    # A timestamp without a zone is written as it is, whatever the session's zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
    return F.concat(utc.cast("string"), F.lit("+00"))


def charge_text(charge: Column) -> Column:
    """A decimal(18,8) charge with exactly eight decimals: '-1.50000000'."""
    return F.call_function("format_number", charge.cast("decimal(18,8)"), F.lit("0.00000000"))


def fingerprint_text(
    customer_id: Column,
    event_start_time: Column,
    event_type: Column,
    rate_plan_id: Column,
    charge: Column,
) -> Column:
    """The exact text the fingerprint hashes; NULL if any part is NULL."""
    sep = F.lit("_")
    return F.concat(
        customer_id.cast("string"),
        sep,
        timestamp_text(event_start_time),
        sep,
        event_type,
        sep,
        rate_plan_id.cast("string"),
        sep,
        charge_text(charge),
    )


def event_fingerprint(
    customer_id: Column,
    event_start_time: Column,
    event_type: Column,
    rate_plan_id: Column,
    charge: Column,
) -> Column:
    """Lower-case hex MD5 of the fingerprint text (UTF-8); NULL if any input is NULL."""
    return F.md5(fingerprint_text(customer_id, event_start_time, event_type, rate_plan_id, charge))


def _key_columns(prefix: str) -> list[Column]:
    names = ("customer_id", "event_start_time", "event_type", "rate_plan_id", "charge")
    return [F.col(prefix + name) for name in names]


def fingerprint_of(prefix: str = "") -> Column:
    """The fingerprint over the standard usage columns of a DataFrame."""
    return event_fingerprint(*_key_columns(prefix))


def fingerprint_text_of(prefix: str = "") -> Column:
    """The fingerprint text over the standard usage columns of a DataFrame."""
    return fingerprint_text(*_key_columns(prefix))


def packed(rows: DataFrame) -> DataFrame:
    """Rows with event_uuid as the 16 bytes that its text stands for, which halves it where rows are exchanged."""
    return rows.withColumn("event_uuid", F.unhex("event_uuid"))


def unpacked(rows: DataFrame) -> DataFrame:
    """Packed rows with event_uuid as text again."""
    return rows.withColumn("event_uuid", F.lower(F.hex("event_uuid")))
