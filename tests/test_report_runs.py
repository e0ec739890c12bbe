"""Report runs write every report once and return what they promise.

A run's summary names each report with the rows it wrote, which must equal
the row count of the same report computed on its own; the runs that return
a report return exactly that report's rows.
"""

from __future__ import annotations

import pytest

from churnlens import jobs
from frames import assert_same_rows

RUNS = {
    "revenue_report_run": ("plan_health", "ltv_rank", "downgrades_after_tickets", "growth_and_churn",
                           "duplicate_accounts"),
    "usage_report_run": ("weekly_sessions", "session_percentiles", "feature_retention", "feature_dau",
                         "onboarding_funnel", "funnel_step_times", "top_engaged_users", "free_tier_upsell"),
}


@pytest.mark.parametrize("run", sorted(RUNS))
def test_run_summary_counts_each_report(spark, small_dir, run):
    summary = {r["report"]: r["rows"] for r in getattr(jobs, run)(spark, small_dir).collect()}
    assert sorted(summary) == sorted(RUNS[run])
    for report in RUNS[run]:
        assert summary[report] == getattr(jobs, report)(spark, small_dir).count(), report


@pytest.mark.parametrize("run, report", [("churn_analysis_run", "segment_distribution"),
                                         ("dashboard_refresh", "kpi_cube")])
def test_run_returns_its_report(spark, small_dir, run, report):
    got = getattr(jobs, run)(spark, small_dir).toPandas()
    expected = getattr(jobs, report)(spark, small_dir).toPandas()
    assert_same_rows(got, expected)
