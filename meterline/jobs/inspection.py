"""Jobs that inspect deliveries before or without loading them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.calendar import MICROS_PER_DAY
from meterline.functions.fingerprint import fingerprint_of, fingerprint_text_of
from meterline.jobs.common import DEFAULT_AS_OF, deliveries
from meterline.operators import quality, staging
from meterline.operators.analytics import APPROX_RSD
from meterline.operators.dedup import within_batch_survivors
from meterline.schema import CSV_FIELD_COUNT, KEY_COLUMNS, USAGE_COLUMNS
from meterline.sources.deliveries import Deliveries
from meterline.sources.fact_table import quarantined


def event_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every typed record."""
    records = deliveries(spark, folder).records
    return records.select("batch_id", "line_no", fingerprint_of().alias("event_uuid"))


def fingerprint_text(spark: SparkSession, folder: str) -> DataFrame:
    """The exact text the fingerprint of every typed record hashes."""
    records = deliveries(spark, folder).records
    return records.select("batch_id", "line_no", fingerprint_text_of().alias("key_text"))


def dedup_within_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed batch, the first line of every fingerprint."""
    d = deliveries(spark, folder)
    records = d.records.join(d.typed_batches().select("batch_id"), "batch_id", "left_semi")
    staged = staging.stage_records(records)
    return within_batch_survivors(staged).select("batch_id", "line_no", "event_uuid")


def duplicate_fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events delivered more than once across typed deliveries, with their first place."""
    d = deliveries(spark, folder)
    rows = (
        d.records.join(d.batches.select("batch_id", "delivered_at"), "batch_id", "left")
        .withColumn("event_uuid", fingerprint_of())
        .where(F.col("event_uuid").isNotNull())
    )
    place = F.struct("delivered_at", "batch_id", "line_no")
    values = F.struct("duration", "billing_flag_one", "billing_flag_two", "month")
    grouped = rows.groupBy("event_uuid").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("batch_id").alias("batches"),
        F.min(place).alias("first"),
        F.min(values).alias("low"),
        F.max(values).alias("high"),
    )
    return grouped.where(F.col("occurrences") > 1).select(
        "event_uuid",
        "occurrences",
        "batches",
        F.col("first.batch_id").alias("first_batch_id"),
        F.col("first.line_no").alias("first_line_no"),
        (~F.col("low").eqNullSafe(F.col("high"))).alias("differing"),
    )


def csv_field_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line split into CSV fields, with the field count."""
    split = staging.split_lines(deliveries(spark, folder).lines)
    return split.select("batch_id", "line_no", "field_count", "fields")


def csv_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Per text delivery: do its first five lines each have nine fields?"""
    d = deliveries(spark, folder)
    checks = staging.preflight(staging.split_lines(d.lines))
    return (
        d.text_batches()
        .select("batch_id")
        .join(checks, "batch_id", "left")
        .select("batch_id", F.coalesce("passed", F.lit(True)).alias("passed"), "first_bad_line")
    )


def malformed_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line that does not have exactly nine fields."""
    split = staging.split_lines(deliveries(spark, folder).lines)
    return split.where(F.col("field_count") != CSV_FIELD_COUNT).select(
        "batch_id", "line_no", "field_count", "line"
    )


def typed_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Nine-field raw records converted to the usage types, faults listed."""
    converted = staging.convert_fields(staging.split_lines(deliveries(spark, folder).lines))
    return converted.select("batch_id", "line_no", *USAGE_COLUMNS, "invalid_fields")


def conversion_failure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw field value that failed conversion, from the quarantine table it is written to."""
    converted = staging.convert_fields(staging.split_lines(deliveries(spark, folder).lines))
    return quarantined(staging.conversion_failures(converted), "rejected_values")


def empty_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per text delivery and column, the number of empty fields among nine-field records."""
    d = deliveries(spark, folder)
    nine = staging.split_lines(d.lines).where(F.col("field_count") == CSV_FIELD_COUNT)
    counts = nine.groupBy("batch_id").agg(
        *[F.count_if(F.get(F.col("fields"), i) == "").alias(name) for i, name in enumerate(USAGE_COLUMNS)]
    )
    per_batch = d.text_batches().select("batch_id").join(counts, "batch_id", "left")
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("empty_fields"))
            for name in USAGE_COLUMNS
        ]
    )
    return per_batch.select("batch_id", F.inline(pairs))


def _all_staged(d: Deliveries) -> DataFrame:
    """Staged rows of every delivery: typed records and converted nine-field lines."""
    typed = staging.stage_records(d.records.join(d.typed_batches().select("batch_id"), "batch_id", "left_semi"))
    text = staging.stage_lines(d.lines.join(d.text_batches().select("batch_id"), "batch_id", "left_semi"))
    return typed.unionByName(text)


def fingerprint_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, staged rows with a NULL fingerprint input."""
    d = deliveries(spark, folder)
    in_table_order = [c for c in USAGE_COLUMNS if c in KEY_COLUMNS]
    counts = _all_staged(d).groupBy("batch_id").agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in in_table_order],
        F.count_if(F.col("event_uuid").isNull()).alias("null_fingerprints"),
    )
    names = [f"null_{c}" for c in in_table_order] + ["null_fingerprints"]
    return (
        d.batches.select("batch_id")
        .join(counts, "batch_id", "left")
        .select("batch_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
    )


def record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged record that would make its delivery fail, from the quarantine table it is written to."""
    return quarantined(staging.quarantine(_all_staged(deliveries(spark, folder))), "rejected_records")


def failed_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery the load rejects or stops at preflight, with all reasons."""
    d = deliveries(spark, folder)
    bad = staging.quarantine(_all_staged(d)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("bad_rows"),
        F.count_if(F.size("invalid_fields") > 0).alias("invalid_rows"),
        F.count_if(F.size("missing_fields") > 0).alias("missing_rows"),
    )
    checks = staging.preflight(staging.split_lines(d.lines))
    joined = (
        d.batches.select("batch_id", "delivered_as")
        .join(bad, "batch_id", "left")
        .join(checks, "batch_id", "left")
    )
    preflight_failed = (F.col("delivered_as") == "text") & (F.col("passed") == F.lit(False))
    reasons = F.array_compact(
        F.array(
            F.when(preflight_failed, F.lit("preflight")),
            F.when(F.col("invalid_rows") > 0, F.lit("invalid_value")),
            F.when(F.col("missing_rows") > 0, F.lit("missing_key")),
        )
    )
    return (
        joined.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select(
            "batch_id",
            "delivered_as",
            "reasons",
            F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
        )
    )


def _staged_counts(d: Deliveries, distinct: Column) -> DataFrame:
    return _all_staged(d).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("event_uuid").isNull()).alias("null_fingerprints"),
        distinct.alias("distinct_fingerprints"),
    )


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, counted on its own: lines, malformed, staged, NULL and distinct fingerprints."""
    d = deliveries(spark, folder)
    staged = _staged_counts(d, F.count_distinct("event_uuid"))
    lines = staging.split_lines(d.lines).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("text_lines"),
        F.count_if(F.col("field_count") != CSV_FIELD_COUNT).alias("text_malformed"),
    )
    joined = d.batches.select("batch_id", "delivered_as").join(staged, "batch_id", "left").join(lines, "batch_id", "left")
    is_text = F.col("delivered_as") == "text"
    zero = F.lit(0).cast("long")
    staged_n = F.coalesce("staged", zero)
    nulls = F.coalesce("null_fingerprints", zero)
    distinct_n = F.coalesce("distinct_fingerprints", zero)
    return joined.select(
        "batch_id",
        F.when(is_text, F.coalesce("text_lines", zero)).otherwise(staged_n).cast("long").alias("lines"),
        F.when(is_text, F.coalesce("text_malformed", zero)).otherwise(zero).cast("long").alias("malformed"),
        staged_n.cast("long").alias("staged"),
        nulls.cast("long").alias("null_fingerprints"),
        distinct_n.cast("long").alias("distinct_fingerprints"),
        (staged_n - nulls - distinct_n).cast("long").alias("duplicates"),
    )


def approx_batch_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery present in the data, staged rows and an estimate of distinct events."""
    d = deliveries(spark, folder)
    present = d.records.select("batch_id").union(d.lines.select("batch_id")).distinct()
    rows = _all_staged(d).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("event_uuid", APPROX_RSD).alias("distinct_events"),
    )
    zero = F.lit(0).cast("long")
    return present.join(rows, "batch_id", "left").select(
        "batch_id",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_events", zero).alias("distinct_events"),
    )


def consistency_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, values that load but make no sense together, to report to the provider."""
    d = deliveries(spark, folder)
    return quality.consistency_checks(_all_staged(d), d.batches)


def dq_missing_values_staged(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The missing-value check on each typed delivery's records, before loading."""
    d = deliveries(spark, folder)
    records = d.records.join(d.typed_batches().select("batch_id"), "batch_id", "left_semi")
    return quality.missing_values_per_batch(records, as_of)


# A delivery covers the week starting at its period_start.
DELIVERY_PERIOD_DAYS = 7


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: hours it arrived after its week ended, and its off-week events.

    early_events start before the file's week (late-arriving usage), future_events
    start after the week ends; staged rows without a start time count in neither.
    Typed and raw deliveries alike, whatever their validity.
    """
    d = deliveries(spark, folder)
    staged = _all_staged(d).join(d.batches.select("batch_id", "period_start"), "batch_id")
    week_end = F.timestamp_micros(
        F.unix_micros("period_start") + F.lit(DELIVERY_PERIOD_DAYS * MICROS_PER_DAY)
    )
    counts = staged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("event_start_time") < F.col("period_start")).alias("early_events"),
        F.count_if(F.col("event_start_time") >= week_end).alias("future_events"),
    )
    micros_late = F.unix_micros("delivered_at") - F.unix_micros(week_end)
    zero = F.lit(0).cast("long")
    return d.batches.join(counts, "batch_id", "left").select(
        "batch_id",
        "delivered_as",
        "period_start",
        "delivered_at",
        (micros_late / F.lit(3_600_000_000)).cast("decimal(12,2)").alias("hours_after_week"),
        F.coalesce("staged", zero).alias("staged"),
        F.coalesce("early_events", zero).alias("early_events"),
        F.coalesce("future_events", zero).alias("future_events"),
    )
