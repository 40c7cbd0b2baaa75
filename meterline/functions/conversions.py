"""Strict text-to-type conversions of delivery fields.

Each converter returns (value, ok) columns. An empty field is NULL and counts
as converted; any other text must match the column's format exactly, or the
value is NULL and ok is false. Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.calendar import MICROS_PER_SECOND
from meterline.schema import MAX_EVENT_TYPE_CHARS, MAX_MONTH_CHARS

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Date, 'T' or space, time, optional 1-6 fraction digits, then Z, +HH, +HH:MM or -HH:MM.
# \z, unlike $, does not match before a final line break.
_HOUR_MINUTE = r"([01][0-9]|2[0-3]):[0-5][0-9]"
TIMESTAMP_PATTERN = (
    rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]{_HOUR_MINUTE}:[0-5][0-9]"
    rf"(\.[0-9]{{1,6}})?(Z|\+([01][0-9]|2[0-3])|[+-]{_HOUR_MINUTE})\z"
)
OFFSET_PATTERN = r"[+-][0-9]{2}(:[0-9]{2})?\z"


def _present(text: Column) -> Column:
    return text.isNotNull() & (text != "")


def _result(text: Column, value: Column) -> tuple[Column, Column]:
    """A value that is NULL for an empty field or one that breaks the format, and whether it is right."""
    return value, ~_present(text) | value.isNotNull()


def to_int(text: Column) -> tuple[Column, Column]:
    return _result(text, F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int")))


def to_double(text: Column) -> tuple[Column, Column]:
    value = text.try_cast("double")
    return _result(text, F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value))


def to_charge(text: Column) -> tuple[Column, Column]:
    """decimal(18,8), rounded half away from zero; at most 10 integer digits."""
    return _result(text, F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(18,8)")))


def to_bounded_text(text: Column, max_chars: int) -> tuple[Column, Column]:
    return _result(text, F.when(_present(text) & (F.length(text) <= max_chars), text))


def to_event_type(text: Column) -> tuple[Column, Column]:
    return to_bounded_text(text, MAX_EVENT_TYPE_CHARS)


def to_month(text: Column) -> tuple[Column, Column]:
    return to_bounded_text(text, MAX_MONTH_CHARS)


def to_instant(text: Column) -> tuple[Column, Column]:
    """An ISO-style time with a UTC offset, kept as the UTC instant.

    One regular expression validates the shape and the range of each part but the date. The
    local time is read as if it were in UTC, then moved by the offset, if there is one.
    """
    local = F.unix_micros(F.regexp_replace(text, OFFSET_PATTERN, "Z").try_cast("timestamp"))
    # The offset ends the text: +HH, or a sign, HH:MM.
    zone = F.regexp_extract(text, OFFSET_PATTERN, 0)
    minutes = F.substring(zone, 2, 2).cast("int") * 60 + F.when(F.length(zone) == 6, F.substring(zone, 5, 2).cast("int")).otherwise(0)
    ahead = F.when(zone.startswith("-"), -minutes).otherwise(minutes)
    moved = F.timestamp_micros(local - ahead.cast("long") * F.lit(60 * MICROS_PER_SECOND))
    instant = F.when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(moved)
    return _result(text, F.when(text.rlike(TIMESTAMP_PATTERN), instant))
