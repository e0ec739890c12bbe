"""Report runs: compute a set of reports over the whole tables and write each as a table.

Each run writes under one output folder (``<out_dir>/<report name>``) with
``mode("overwrite")``, so a rerun replaces its reports.  Inputs that several
reports share (typed documents, merged events, rule segments) are written
once and read back, so the raw JSON is parsed once per run and the cleaning
chain runs once, however many reports use it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators import churn, cleaning, engagement, funnel, matching, revenue, segments
from churnlens.plans.output import read_written, write_table, written_rows
from churnlens.sources import documents
from churnlens.sources.tables import Tables

#: Reports of a run that are computed side by side.
AT_ONCE = 4

_SUMMARY = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


def _summary(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, _SUMMARY)


def write_reports(spark: SparkSession, out_dir: str, reports: dict[str, Callable[[], DataFrame]]) -> list[tuple[str, int]]:
    """Write each report to ``out_dir/<name>``; return ``(name, rows written)`` pairs in order.

    The reports are independent, so some are submitted together: short stages
    of one fill the task slots that another leaves idle.
    """

    def write(name: str) -> tuple[str, int]:
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(reports[name](), path)
        return name, written_rows(spark, path)

    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:
        return list(pool.map(write, reports))


def stage_documents(spark: SparkSession, typed: DataFrame, columns: tuple[str, ...], path: str) -> DataFrame:
    """Write typed documents once, partitioned by status, and return the readable rows read back.

    ``status`` is ``ok`` for usable rows and otherwise the quarantine reason,
    so usable and quarantined rows come out of one pass over the raw JSON and
    readers of either kind prune to their own partitions.
    """
    status = F.coalesce(documents.quarantine_reason(), F.lit("ok"))
    staged = typed.select(*columns, status.alias("status"))
    write_table(staged, path, partition_by=("status",))
    return read_written(spark, path, staged.schema).where(F.col("status") == "ok").select(*columns)


def quarantined(spark: SparkSession, staged_path: str, schema: T.StructType) -> DataFrame:
    """Rows of a staged document table that could not be used, with their reason as ``status``."""
    return read_written(spark, staged_path, schema).where(F.col("status") != "ok")


def revenue_report_run(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Plan health, LTV ranking, downgrades after tickets, growth and churn, duplicate accounts."""
    t = tables
    counts = write_reports(spark, out_dir, {
        "plan_health": lambda: revenue.plan_health(t.plans, t.subscriptions, t.support_tickets),
        "ltv_rank": lambda: revenue.ltv_rank(t.billing_invoices, t.subscriptions, t.plans),
        "downgrades_after_tickets": lambda: revenue.downgrades_after_tickets(
            t.subscriptions, t.support_tickets, t.accounts, t.plans),
        "growth_and_churn": lambda: revenue.growth_and_churn(t.subscriptions, t.plans),
        "duplicate_accounts": lambda: matching.duplicate_accounts(t.accounts, t.team_members),
    })
    return _summary(spark, counts)


def usage_report_run(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Weekly sessions, duration quartiles, feature retention and DAU, funnel, step times, top lists."""
    base = out_dir.rstrip("/")
    activity = stage_documents(spark, documents.type_activity(tables.activity_logs),
                               documents.ACTIVITY_COLUMNS, f"{base}/_staged/activity")
    onboarding = stage_documents(spark, documents.type_onboarding(tables.onboarding_logs),
                                 documents.ONBOARDING_COLUMNS, f"{base}/_staged/onboarding")
    counts = write_reports(spark, base, {
        "weekly_sessions": lambda: engagement.weekly_sessions(activity),
        "session_percentiles": lambda: engagement.session_percentiles(activity),
        "feature_retention": lambda: engagement.feature_retention(activity),
        "feature_dau": lambda: engagement.feature_dau(activity),
        "onboarding_funnel": lambda: funnel.onboarding_funnel(onboarding),
        "funnel_step_times": lambda: funnel.funnel_step_times(onboarding),
        "top_engaged_users": lambda: engagement.top_engaged_users(activity),
        "free_tier_upsell": lambda: engagement.free_tier_upsell(activity, tables.accounts),
    })
    return _summary(spark, counts)


def churn_analysis_run(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Clean and merge events, audit the cleaning, test SSO use against churn, segment customers.

    Writes ``merged_events``, ``cleaning_audit``, ``feature_churn_test`` and
    ``customer_segments``; returns the segment distribution of the written
    segments.
    """
    base = out_dir.rstrip("/")
    accounts = tables.accounts
    typed = stage_documents(spark, documents.type_activity(tables.activity_logs),
                            documents.ACTIVITY_COLUMNS, f"{base}/_staged/activity")
    write_table(cleaning.clean_and_merge(typed, accounts), f"{base}/merged_events")
    merged = read_written(spark, f"{base}/merged_events")
    staged_all = read_written(spark, f"{base}/_staged/activity").select(
        *documents.ACTIVITY_COLUMNS, (F.col("status") == "ok").alias("parse_ok"))
    write_table(cleaning.cleaning_audit(staged_all, accounts), f"{base}/cleaning_audit")
    write_table(churn.feature_churn_test(accounts, merged, "sso_integration"), f"{base}/feature_churn_test")
    write_table(segments.rule_segments(accounts, merged), f"{base}/customer_segments")
    return segments.segment_distribution(read_written(spark, f"{base}/customer_segments"))


def dashboard_refresh(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Rebuild the dashboard tables and return the KPI cards as written."""
    base = out_dir.rstrip("/")
    t = tables
    typed = stage_documents(spark, documents.type_activity(t.activity_logs),
                            documents.ACTIVITY_COLUMNS, f"{base}/_staged/activity")
    onboarding = stage_documents(spark, documents.type_onboarding(t.onboarding_logs),
                                 documents.ONBOARDING_COLUMNS, f"{base}/_staged/onboarding")
    write_table(cleaning.clean_and_merge(typed, t.accounts), f"{base}/_staged/merged_events")
    merged = read_written(spark, f"{base}/_staged/merged_events")
    write_reports(spark, base, {
        "mrr_trend": lambda: revenue.mrr_trend(t.subscriptions, t.plans),
        "churn_by_source": lambda: churn.churn_by_source(t.accounts),
        "churn_by_industry": lambda: churn.churn_by_industry(t.accounts),
        "segment_distribution": lambda: segments.segment_distribution(segments.rule_segments(t.accounts, merged)),
        "onboarding_funnel": lambda: funnel.onboarding_funnel(onboarding),
        "kpi_cube": lambda: churn.kpi_cube(t.accounts, t.subscriptions),
    })
    return read_written(spark, f"{base}/kpi_cube")
