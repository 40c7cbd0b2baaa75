"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant computes, over views named like the input tables, what the job
of the same name returns. The tests run them on the test folders and compare
the jobs' results with them.
"""

from __future__ import annotations

# Fingerprint text of a usage row: customer, UTC time with trimmed fraction and
# '+00', type, plan and charge with eight decimals, joined by '_'.
_TS = "(event_start_time AT TIME ZONE 'UTC')"
FINGERPRINT_TEXT_EXPR = f"""(
  customer_id::VARCHAR || '_' || strftime({_TS}, '%Y-%m-%d %H:%M:%S')
  || CASE WHEN microsecond({_TS}) % 1000000 = 0 THEN ''
          ELSE '.' || rtrim(lpad((microsecond({_TS}) % 1000000)::VARCHAR, 6, '0'), '0') END
  || '+00_' || event_type || '_' || rate_plan_id::VARCHAR || '_' || charge::VARCHAR
)"""

FINGERPRINT_TEXT_SQL = f"""
SELECT batch_id, line_no, {FINGERPRINT_TEXT_EXPR} AS key_text FROM usage_records
"""

EVENT_FINGERPRINT_SQL = f"""
SELECT batch_id, line_no, md5({FINGERPRINT_TEXT_EXPR}) AS event_uuid FROM usage_records
"""

# Typed batches in delivery order with their verdict.
_TYPED_STATUS = """
typed AS (SELECT batch_id, delivered_at FROM usage_batches WHERE delivered_as = 'typed'),
staged AS (
  SELECT r.*, t.delivered_at, md5({fp}) AS event_uuid,
         (customer_id IS NULL OR event_start_time IS NULL OR event_type IS NULL
          OR rate_plan_id IS NULL OR charge IS NULL
          OR length(event_type) > 50 OR length(month) > 7) AS bad
  FROM usage_records r JOIN typed t USING (batch_id)
),
verdict AS (
  SELECT t.batch_id, count(s.batch_id) AS staged, count(*) FILTER (WHERE s.bad) AS bad_rows
  FROM typed t LEFT JOIN staged s USING (batch_id) GROUP BY t.batch_id
),
first_seen AS (
  SELECT s.*, row_number() OVER (PARTITION BY event_uuid ORDER BY delivered_at, batch_id, line_no) AS rn
  FROM staged s JOIN verdict v USING (batch_id) WHERE v.bad_rows = 0
),
fact AS (
  SELECT customer_id, event_start_time, event_type, rate_plan_id, billing_flag_one,
         billing_flag_two, duration, charge, month, event_uuid, batch_id, line_no
  FROM first_seen WHERE rn = 1
)
""".format(fp=FINGERPRINT_TEXT_EXPR)

FACT_TABLE_AFTER_LOADS_SQL = f"""
WITH {_TYPED_STATUS}
SELECT customer_id, event_start_time, event_type, rate_plan_id, billing_flag_one,
       billing_flag_two, duration, charge, month, event_uuid
FROM fact
"""

TYPED_BATCH_LOAD_SQL = f"""
WITH {_TYPED_STATUS},
appended AS (SELECT batch_id, count(*) AS n FROM fact GROUP BY batch_id)
SELECT v.batch_id,
       CASE WHEN v.bad_rows > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       v.staged::BIGINT AS staged,
       CASE WHEN v.bad_rows > 0 THEN 0 ELSE coalesce(a.n, 0) END::BIGINT AS inserted,
       CASE WHEN v.bad_rows > 0 THEN NULL ELSE v.staged - coalesce(a.n, 0) END::BIGINT AS duplicates
FROM verdict v LEFT JOIN appended a USING (batch_id)
"""

REPLAY_LOAD_IDEMPOTENCE_SQL = f"""
WITH {_TYPED_STATUS}
SELECT batch_id, CASE WHEN bad_rows > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       staged::BIGINT AS staged, 0::BIGINT AS inserted
FROM verdict
"""

DEDUP_AGAINST_TABLE_SQL = f"""
WITH {_TYPED_STATUS}
SELECT batch_id, line_no, event_uuid FROM fact
"""

DEDUP_WITHIN_BATCH_SQL = f"""
WITH fp AS (
  SELECT r.batch_id, r.line_no, md5({FINGERPRINT_TEXT_EXPR}) AS event_uuid
  FROM usage_records r WHERE r.batch_id IN (SELECT batch_id FROM usage_batches WHERE delivered_as = 'typed')
)
SELECT batch_id, line_no, event_uuid FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, event_uuid ORDER BY line_no) AS rn
  FROM fp WHERE event_uuid IS NOT NULL
) WHERE rn = 1
"""


def _usage_distribution(source: str) -> str:
    return f"""
SELECT event_type AS service_type, rate_plan_id, count(*)::BIGINT AS event_count,
       sum(duration) AS total_duration, sum(charge)::DECIMAL(28, 8) AS total_charge,
       count(DISTINCT customer_id)::BIGINT AS customer_count
FROM {source} GROUP BY event_type, rate_plan_id
"""


def _monthly(source: str, month: str, name: str) -> str:
    return f"""
SELECT {month} AS {name}, event_type AS service_type, count(*)::BIGINT AS event_count,
       count(DISTINCT customer_id)::BIGINT AS customer_count,
       sum(duration) AS total_duration, sum(charge)::DECIMAL(28, 8) AS total_charge
FROM {source} GROUP BY {month}, event_type
"""


USAGE_DISTRIBUTION_SQL = f"WITH {_TYPED_STATUS} {_usage_distribution('fact')}"
MONTHLY_TRENDS_SQL = f"WITH {_TYPED_STATUS} {_monthly('fact', 'month', 'month')}"
_EVENT_MONTH = f"strftime({_TS}, '%Y-%m')"
MONTHLY_TRENDS_BY_EVENT_MONTH_SQL = f"WITH {_TYPED_STATUS} {_monthly('fact', _EVENT_MONTH, 'event_month')}"

# Retention clock and period of the reports.
AS_OF = "TIMESTAMPTZ '2026-03-25 00:00:00+00'"
CUTOFF = "TIMESTAMPTZ '2025-09-25 00:00:00+00'"

_KEPT = f"(SELECT * FROM fact WHERE event_start_time >= {CUTOFF})"
USAGE_DISTRIBUTION_AFTER_RETENTION_SQL = f"WITH {_TYPED_STATUS} {_usage_distribution(_KEPT)}"
MONTHLY_TRENDS_AFTER_RETENTION_SQL = f"WITH {_TYPED_STATUS} {_monthly(_KEPT, 'month', 'month')}"

RECENT_WINDOW_ROWS_SQL = f"""
WITH {_TYPED_STATUS}
SELECT event_uuid, event_start_time FROM fact
WHERE event_start_time >= {AS_OF} - INTERVAL 1 DAY AND event_start_time < {AS_OF}
"""

FUTURE_DATED_ROWS_SQL = f"""
WITH {_TYPED_STATUS}
SELECT event_uuid, event_start_time FROM fact WHERE event_start_time > {AS_OF}
"""

EXPIRED_ROWS_SQL = f"""
WITH {_TYPED_STATUS}
SELECT event_uuid, event_start_time FROM fact WHERE event_start_time < {CUTOFF}
"""

DQ_MISSING_VALUES_SQL = f"""
WITH {_TYPED_STATUS}
SELECT count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS missing_customer_id,
       count(*) FILTER (WHERE event_start_time IS NULL)::BIGINT AS missing_time,
       count(*) FILTER (WHERE event_type IS NULL)::BIGINT AS missing_event_type,
       count(*)::BIGINT AS total_rows_checked
FROM fact WHERE event_start_time >= {AS_OF} - INTERVAL 1 DAY AND event_start_time < {AS_OF}
"""

DQ_FUTURE_DATES_SQL = f"""
WITH {_TYPED_STATUS}
SELECT count(*)::BIGINT AS future_date_count FROM fact WHERE event_start_time > {AS_OF}
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH {_TYPED_STATUS},
m AS (SELECT count(*) AS n FROM fact
      WHERE event_start_time >= {AS_OF} - INTERVAL 1 DAY AND event_start_time < {AS_OF}),
f AS (SELECT count(*) AS n FROM fact WHERE event_start_time > {AS_OF})
SELECT 1 AS check_no, 'missing_values' AS "check", true AS passed, NULL::VARCHAR AS message
UNION ALL
SELECT 2, 'future_dates', f.n = 0,
       CASE WHEN f.n > 0 THEN 'Future-dated events: ' || f.n || '.' END FROM f
"""

RETENTION_PURGE_SQL = f"""
WITH {_TYPED_STATUS}
SELECT {CUTOFF} AS cutoff, count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE event_start_time < {CUTOFF})::BIGINT AS rows_deleted,
       count(*) FILTER (WHERE event_start_time >= {CUTOFF})::BIGINT AS rows_after
FROM fact
"""

CLUSTERED_LAYOUT_SQL = f"""
WITH {_TYPED_STATUS}
SELECT date_trunc('month', {_TS})::DATE AS event_month, count(*)::BIGINT AS rows
FROM fact GROUP BY 1
"""

RETENTION_CUTOFF_SQL = """
SELECT run_id, started_at, retention_months,
       ((started_at AT TIME ZONE 'UTC') - to_months(retention_months)) AT TIME ZONE 'UTC' AS cutoff
FROM load_runs WHERE retention_months IS NOT NULL
"""

DQ_MISSING_VALUES_STAGED_SQL = f"""
SELECT batch_id,
       count(*) FILTER (WHERE w AND customer_id IS NULL)::BIGINT AS missing_customer_id,
       count(*) FILTER (WHERE w AND event_start_time IS NULL)::BIGINT AS missing_time,
       count(*) FILTER (WHERE w AND event_type IS NULL)::BIGINT AS missing_event_type,
       count(*) FILTER (WHERE w)::BIGINT AS total_rows_checked
FROM (
  SELECT r.*, coalesce(event_start_time >= {AS_OF} - INTERVAL 1 DAY AND event_start_time < {AS_OF}, false) AS w
  FROM usage_records r
  WHERE batch_id IN (SELECT batch_id FROM usage_batches WHERE delivered_as = 'typed')
) GROUP BY batch_id
"""

DUPLICATE_FINGERPRINT_REPORT_SQL = f"""
WITH fp AS (
  SELECT r.*, b.delivered_at, md5({FINGERPRINT_TEXT_EXPR}) AS event_uuid
  FROM usage_records r LEFT JOIN usage_batches b USING (batch_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_uuid ORDER BY delivered_at, batch_id, line_no) AS rn
  FROM fp WHERE event_uuid IS NOT NULL
)
SELECT event_uuid, count(*)::BIGINT AS occurrences, count(DISTINCT batch_id)::BIGINT AS batches,
       max(CASE WHEN rn = 1 THEN batch_id END) AS first_batch_id,
       max(CASE WHEN rn = 1 THEN line_no END) AS first_line_no,
       count(DISTINCT (duration, billing_flag_one, billing_flag_two, month)) > 1 AS differing
FROM ranked GROUP BY event_uuid HAVING count(*) > 1
"""

DISCARDED_CORRECTIONS_SQL = f"""
WITH {_TYPED_STATUS}
SELECT s.batch_id, s.line_no, s.event_uuid, f.batch_id AS kept_batch_id, f.line_no AS kept_line_no,
       list_filter([
         CASE WHEN s.billing_flag_one IS DISTINCT FROM f.billing_flag_one THEN 'billing_flag_one' END,
         CASE WHEN s.billing_flag_two IS DISTINCT FROM f.billing_flag_two THEN 'billing_flag_two' END,
         CASE WHEN s.duration IS DISTINCT FROM f.duration THEN 'duration' END,
         CASE WHEN s.month IS DISTINCT FROM f.month THEN 'month' END
       ], lambda x: x IS NOT NULL) AS changed
FROM staged s JOIN verdict v USING (batch_id) JOIN fact f USING (event_uuid)
WHERE v.bad_rows = 0 AND (s.batch_id <> f.batch_id OR s.line_no <> f.line_no)
  AND (s.billing_flag_one IS DISTINCT FROM f.billing_flag_one
       OR s.billing_flag_two IS DISTINCT FROM f.billing_flag_two
       OR s.duration IS DISTINCT FROM f.duration OR s.month IS DISTINCT FROM f.month)
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "event_fingerprint": EVENT_FINGERPRINT_SQL,
    "fingerprint_text": FINGERPRINT_TEXT_SQL,
    "fact_table_after_loads": FACT_TABLE_AFTER_LOADS_SQL,
    "typed_batch_load": TYPED_BATCH_LOAD_SQL,
    "replay_load_idempotence": REPLAY_LOAD_IDEMPOTENCE_SQL,
    "resume_interrupted_load": FACT_TABLE_AFTER_LOADS_SQL,
    "dedup_within_batch": DEDUP_WITHIN_BATCH_SQL,
    "dedup_against_table": DEDUP_AGAINST_TABLE_SQL,
    "usage_distribution": USAGE_DISTRIBUTION_SQL,
    "publish_analytics_views": USAGE_DISTRIBUTION_SQL,
    "monthly_trends": MONTHLY_TRENDS_SQL,
    "monthly_trends_by_event_month": MONTHLY_TRENDS_BY_EVENT_MONTH_SQL,
    "usage_distribution_after_retention": USAGE_DISTRIBUTION_AFTER_RETENTION_SQL,
    "monthly_trends_after_retention": MONTHLY_TRENDS_AFTER_RETENTION_SQL,
    "recent_window_rows": RECENT_WINDOW_ROWS_SQL,
    "future_dated_rows": FUTURE_DATED_ROWS_SQL,
    "expired_rows": EXPIRED_ROWS_SQL,
    "dq_missing_values": DQ_MISSING_VALUES_SQL,
    "dq_future_dates": DQ_FUTURE_DATES_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "retention_purge": RETENTION_PURGE_SQL,
    "clustered_layout": CLUSTERED_LAYOUT_SQL,
    "retention_cutoff": RETENTION_CUTOFF_SQL,
    "dq_missing_values_staged": DQ_MISSING_VALUES_STAGED_SQL,
    "duplicate_fingerprint_report": DUPLICATE_FINGERPRINT_REPORT_SQL,
    "discarded_corrections": DISCARDED_CORRECTIONS_SQL,
}
