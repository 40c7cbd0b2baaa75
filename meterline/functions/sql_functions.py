"""The event fingerprint as a function for SQL users."""

from __future__ import annotations

from pyspark.sql import SparkSession

# UTC text of an instant, whatever the session's time zone: '2024-09-01 00:00:00.12+00'.
UTC_TEXT = """
CREATE OR REPLACE TEMPORARY FUNCTION utc_timestamp_text(moment TIMESTAMP) RETURNS STRING
RETURN concat(cast(timestampadd(MICROSECOND, unix_micros(moment), TIMESTAMP_NTZ '1970-01-01 00:00:00') AS STRING), '+00')
"""

EVENT_UUID = """
CREATE OR REPLACE TEMPORARY FUNCTION generate_event_uuid(
    customer_id INT, event_start_time TIMESTAMP, event_type STRING, rate_plan_id INT, charge DECIMAL(18, 8)
) RETURNS STRING
COMMENT 'MD5 that identifies an event; NULL if any argument is NULL'
RETURN md5(concat(
    cast(customer_id AS STRING), '_', utc_timestamp_text(event_start_time), '_', event_type, '_',
    cast(rate_plan_id AS STRING), '_', format_number(charge, '0.00000000')))
"""


def register_functions(spark: SparkSession) -> None:
    """Make generate_event_uuid callable from SQL in this session.

    It gives the same value as functions.fingerprint.event_fingerprint.
    """
    spark.sql(UTC_TEXT)
    spark.sql(EVENT_UUID)
