"""Time arithmetic on UTC instants that does not depend on the session time zone.

Instants are split into a UTC day number and microseconds of that day, so month
arithmetic and formatting use date functions, which carry no zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the instant's UTC date (floor, also before 1970)."""
    m = _micros(ts)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_micros_of_day(ts: Column) -> Column:
    return F.pmod(_micros(ts), F.lit(MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day(ts))


def utc_month_start(ts: Column) -> Column:
    """First day of the instant's month in UTC, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_month_label(ts: Column) -> Column:
    """'yyyy-MM' of the instant in UTC."""
    return F.substring(utc_date(ts).cast("string"), 1, 7)


def months_before(ts: Column, months: Column) -> Column:
    """The instant moved back a number of calendar months in UTC.

    Keeps the time of day to the microsecond and clamps the day to the end of a
    shorter target month (2024-08-31 minus 6 months is 2024-02-29).
    """
    day = F.add_months(utc_date(ts), -months)
    return F.timestamp_micros(
        F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY) + utc_micros_of_day(ts)
    )


def one_day_before(ts: Column) -> Column:
    return F.timestamp_micros(_micros(ts) - F.lit(MICROS_PER_DAY))


def as_instant(value: str | datetime) -> datetime:
    """Parse an ISO instant ('2026-03-25T00:00:00Z') into an aware UTC datetime."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def instant_literal(value: str | datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    dt = as_instant(value)
    micros = int(dt.timestamp()) * MICROS_PER_SECOND + dt.microsecond
    return F.timestamp_micros(F.lit(micros))
