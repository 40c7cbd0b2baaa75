"""Column names, types and limits of the usage data model."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine usage fields, in the order a delivery file carries them.
USAGE_FIELDS: tuple[StructField, ...] = (
    StructField("customer_id", IntegerType()),
    StructField("event_start_time", TimestampType()),
    StructField("event_type", StringType()),
    StructField("rate_plan_id", IntegerType()),
    StructField("billing_flag_one", IntegerType()),
    StructField("billing_flag_two", IntegerType()),
    StructField("duration", DoubleType()),
    StructField("charge", DecimalType(18, 8)),
    StructField("month", StringType()),
)
USAGE_COLUMNS: tuple[str, ...] = tuple(f.name for f in USAGE_FIELDS)
USAGE_TYPES = {f.name: f.dataType for f in USAGE_FIELDS}

# The five fields that identify an event; the fingerprint hashes these.
KEY_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "event_start_time",
    "event_type",
    "rate_plan_id",
    "charge",
)
# Fields that a later copy of an event may change without changing its identity.
NON_KEY_COLUMNS: tuple[str, ...] = ("duration", "billing_flag_one", "billing_flag_two", "month")

# Length limits of the bounded text columns, counted in code points.
MAX_EVENT_TYPE_CHARS = 50
MAX_MONTH_CHARS = 7
# Fields per CSV record.
CSV_FIELD_COUNT = len(USAGE_FIELDS)
# Records of a file the preflight inspects.
PREFLIGHT_RECORDS = 5

# Columns of a fact row as readers see it.
FACT_COLUMNS: tuple[str, ...] = USAGE_COLUMNS + ("event_uuid",)
FACT_SCHEMA = StructType(list(USAGE_FIELDS) + [StructField("event_uuid", StringType())])

# Columns of the stored table: fact columns, lineage, then the partition columns.
LINEAGE_COLUMNS: tuple[str, ...] = ("source_batch_id", "source_line_no", "load_id")
# The table is partitioned by the UTC month of the event time.
PARTITION_COLUMN = "event_month"

# Input tables, read with these schemas and never inferred.
BATCH_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("file_name", StringType()),
        StructField("delivered_as", StringType()),
        StructField("period_start", TimestampType()),
        StructField("delivered_at", TimestampType()),
        StructField("resend_of", LongType()),
    ]
)
RECORD_SCHEMA = StructType(
    [StructField("batch_id", LongType(), False), StructField("line_no", LongType(), False)]
    + list(USAGE_FIELDS)
)
LINE_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType()),
    ]
)
RUN_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("batch_id", LongType(), False),
        StructField("started_at", TimestampType()),
        StructField("retention_months", IntegerType()),
    ]
)

# Load outcomes.
LOADED = "loaded"
REJECTED = "rejected"
PREFLIGHT_FAILED = "preflight_failed"
MISSING = "missing"
NOT_UTF8 = "not_utf8"
