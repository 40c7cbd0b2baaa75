"""Jobs agree with their reference SQL on the smallest test folder."""

from __future__ import annotations

import pytest

from meterline.jobs import analytics, inspection, loads, quality
from meterline.jobs.reference_sql import REFERENCE_SQL
from tests.compare import assert_same

JOBS = {
    "event_fingerprint": inspection.event_fingerprint,
    "fingerprint_text": inspection.fingerprint_text,
    "fact_table_after_loads": loads.fact_table_after_loads,
    "typed_batch_load": loads.typed_batch_load,
    "replay_load_idempotence": loads.replay_load_idempotence,
    "dedup_within_batch": inspection.dedup_within_batch,
    "dedup_against_table": loads.dedup_against_table,
    "usage_distribution": analytics.usage_distribution,
    "publish_analytics_views": analytics.publish_analytics_views,
    "monthly_trends": analytics.monthly_trends,
    "monthly_trends_by_event_month": analytics.monthly_trends_by_event_month,
    "usage_distribution_after_retention": analytics.usage_distribution_after_retention,
    "monthly_trends_after_retention": analytics.monthly_trends_after_retention,
    "recent_window_rows": quality.recent_window_rows,
    "future_dated_rows": quality.future_dated_rows,
    "expired_rows": quality.expired_rows,
    "dq_missing_values": quality.dq_missing_values,
    "dq_future_dates": quality.dq_future_dates,
    "data_quality_report": quality.data_quality_report,
    "retention_purge": quality.retention_purge,
    "clustered_layout": loads.clustered_layout,
    "retention_cutoff": quality.retention_cutoff,
    "dq_missing_values_staged": inspection.dq_missing_values_staged,
    "duplicate_fingerprint_report": inspection.duplicate_fingerprint_report,
    "discarded_corrections": loads.discarded_corrections,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, small, name):
    assert_same(JOBS[name](spark, small), small, REFERENCE_SQL[name])
