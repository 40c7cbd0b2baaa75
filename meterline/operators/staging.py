"""Staging: deliveries turned into typed rows with their faults marked.

Both delivery forms end in the same staged shape: batch_id, line_no, the nine
usage columns, field_count, invalid_fields (values that broke a type or length rule),
missing_fields (fingerprint inputs that are NULL), event_uuid and row_ok. A
batch loads only when all of its staged rows are ok.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import conversions as conv
from meterline.functions.csv_text import csv_fields
from meterline.functions.fingerprint import fingerprint_of
from meterline.schema import (
    CSV_FIELD_COUNT,
    KEY_COLUMNS,
    MAX_EVENT_TYPE_CHARS,
    MAX_MONTH_CHARS,
    PREFLIGHT_RECORDS,
    USAGE_COLUMNS,
)

STAGED_COLUMNS: tuple[str, ...] = (
    ("batch_id", "line_no") + USAGE_COLUMNS + ("field_count", "invalid_fields", "missing_fields", "event_uuid", "row_ok")
)

_CONVERTERS = {
    "customer_id": conv.to_int,
    "event_start_time": conv.to_instant,
    "event_type": conv.to_event_type,
    "rate_plan_id": conv.to_int,
    "billing_flag_one": conv.to_int,
    "billing_flag_two": conv.to_int,
    "duration": conv.to_double,
    "charge": conv.to_charge,
    "month": conv.to_month,
}


def _names_where(flags: dict[str, Column]) -> Column:
    """array<string> of the names whose flag is true, in the given order."""
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]))


KEY_COLUMNS_IN_TABLE_ORDER = tuple(c for c in USAGE_COLUMNS if c in KEY_COLUMNS)


def _finish(df: DataFrame, missing: dict[str, Column]) -> DataFrame:
    """Add missing_fields, event_uuid and row_ok to rows that carry invalid_fields.

    missing gives, per fingerprint input, when it is NULL without being invalid.
    """
    return (
        df.withColumn("missing_fields", _names_where(missing))
        .withColumn("event_uuid", fingerprint_of())
        .withColumn("row_ok", (F.size("invalid_fields") == 0) & (F.size("missing_fields") == 0))
        .select(*STAGED_COLUMNS)
    )


def stage_records(records: DataFrame) -> DataFrame:
    """Typed records as staged rows; over-long type or month values are invalid."""
    invalid = _names_where(
        {
            "event_type": F.length("event_type") > MAX_EVENT_TYPE_CHARS,
            "month": F.length("month") > MAX_MONTH_CHARS,
        }
    )
    # Over-long values are not NULL, so a NULL key is always a missing one.
    missing = {c: F.col(c).isNull() for c in KEY_COLUMNS_IN_TABLE_ORDER}
    whole = records.withColumn("field_count", F.lit(CSV_FIELD_COUNT))
    return _finish(whole.withColumn("invalid_fields", invalid), missing)


def split_lines(lines: DataFrame) -> DataFrame:
    """batch_id, line_no, field_count, fields of every raw line.

    The split is produced by a generator (explode of a one-element array), so
    it runs once per line: later projections and pushed-down filters refer to
    the generated column instead of repeating the regular expressions.
    """
    return (
        lines.select("batch_id", "line_no", "line", F.explode(F.array(csv_fields(F.col("line")))).alias("fields"))
        .withColumn("field_count", F.size("fields"))
        .select("batch_id", "line_no", "field_count", "fields", "line")
    )


def convert_fields(split: DataFrame) -> DataFrame:
    """Nine-field lines converted to the usage types, with invalid_fields."""
    return _converted(split.where(F.col("field_count") == CSV_FIELD_COUNT))


def _converted(split: DataFrame) -> DataFrame:
    values, oks = {}, {}
    for i, name in enumerate(USAGE_COLUMNS):
        values[name], oks[name] = _CONVERTERS[name](F.get(F.col("fields"), i))
    invalid = _names_where({name: ~ok for name, ok in oks.items()})
    return split.select(
        "batch_id",
        "line_no",
        *[values[name].alias(name) for name in USAGE_COLUMNS],
        invalid.alias("invalid_fields"),
        "fields",
        "field_count",
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Every raw line in the staged shape; only those of nine fields are staged rows.

    A converted value is NULL exactly when its field is empty or invalid, so a
    fingerprint input is missing exactly when its field is empty.
    """
    positions = {name: i for i, name in enumerate(USAGE_COLUMNS)}
    missing = {c: F.get(F.col("fields"), positions[c]) == "" for c in KEY_COLUMNS_IN_TABLE_ORDER}
    return _finish(_converted(split_lines(lines)), missing)


def staged_rows(checked: DataFrame) -> DataFrame:
    """Checked lines without the malformed ones."""
    return checked.where(F.col("field_count") == CSV_FIELD_COUNT)


def stage_lines(lines: DataFrame) -> DataFrame:
    """Raw lines as staged rows: nine-field records, converted and checked."""
    return staged_rows(check_lines(lines))


def line_profile(split: DataFrame) -> DataFrame:
    """Per text batch: lines, malformed lines, preflight verdict and first bad line.

    The preflight looks at the first five lines by line_no; a partial top-5 per
    map task keeps the shuffle to a few rows per batch.
    """
    counts = split.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("field_count") != CSV_FIELD_COUNT).alias("malformed"),
    )
    return counts.join(preflight(split), "batch_id", "left")


def preflight(split: DataFrame) -> DataFrame:
    """batch_id, passed, first_bad_line over the first five lines of each batch."""
    order = Window.partitionBy("batch_id").orderBy("line_no")
    head = (
        split.select("batch_id", "line_no", "field_count")
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= PREFLIGHT_RECORDS)
    )
    bad = F.col("field_count") != CSV_FIELD_COUNT
    return head.groupBy("batch_id").agg(
        (F.count_if(bad) == 0).alias("passed"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    )


def conversion_failures(converted: DataFrame) -> DataFrame:
    """One row per (line, column) whose text failed to convert, with the raw text."""
    positions = {name: i for i, name in enumerate(USAGE_COLUMNS)}
    index = F.element_at(
        F.create_map(*[x for name, i in positions.items() for x in (F.lit(name), F.lit(i + 1))]),
        F.col("field"),
    )
    return (
        converted.where(F.size("invalid_fields") > 0)
        .select("batch_id", "line_no", "fields", F.explode("invalid_fields").alias("field"))
        .select("batch_id", "line_no", "field", F.try_element_at(F.col("fields"), index).alias("raw_value"))
    )


def quarantine(staged: DataFrame, *more: str) -> DataFrame:
    """Staged rows that would make their delivery fail, with the columns at fault and any more asked for."""
    return staged.where(~F.col("row_ok")).select(
        "batch_id", "line_no", *more, "invalid_fields", "missing_fields"
    )
