"""One function per report, each taking ``(spark, data_dir)``.

``data_dir`` holds the tables as ``<name>.parquet``.  Each function reads
the whole tables it needs with declared schemas, pins the session to UTC and
returns the report DataFrame without running it.  Reports that write tables
put them under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import changes, churn, cleaning, decisions, engagement, funnel, history, matching, recommendations, revenue, risk, segments
from churnlens.plans import consolidation, loading, reports, upsert, validation
from churnlens.plans.output import job_root, write_table
from churnlens.session import use_utc
from churnlens.sources import csv_export, documents
from churnlens.sources.tables import CORE_TABLES, Tables, table_path
from churnlens.streaming import activity as activity_stream
from churnlens.streaming import alerts as alert_stream
from churnlens.streaming import dormancy as dormancy_stream
from churnlens.streaming import usage as usage_stream


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


def typed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.ingest_activity(_tables(spark, data_dir).activity_logs)


def typed_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.ingest_onboarding(_tables(spark, data_dir).onboarding_logs)


def merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cleaning.clean_and_merge(documents.ingest_activity(t.activity_logs), t.accounts)


def customer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.usage_per_event(typed_activity(spark, data_dir))


# ------------------------------------------------------------------ documents


def activity_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.document_scan(_tables(spark, data_dir).activity_logs)


def unify_member_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.unify_member_id(_tables(spark, data_dir).activity_logs)


def unify_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.unify_customer_id(_tables(spark, data_dir).activity_logs)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.normalize_timestamps(_tables(spark, data_dir).activity_logs)


def ingest_activity_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed and unreadable documents as one table, partitioned by status; return the typed ones."""
    typed = documents.type_activity(_tables(spark, data_dir).activity_logs)
    path = job_root(spark, data_dir, "ingest_activity_logs")
    return reports.stage_documents(spark, typed, documents.ACTIVITY_COLUMNS, path)


def ingest_onboarding_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`ingest_activity_logs`, for onboarding documents."""
    typed = documents.type_onboarding(_tables(spark, data_dir).onboarding_logs)
    path = job_root(spark, data_dir, "ingest_onboarding_logs")
    return reports.stage_documents(spark, typed, documents.ONBOARDING_COLUMNS, path)


# ------------------------------------------------------------------- cleaning


def drop_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = typed_activity(spark, data_dir).select(*cleaning.EVENT_COLUMNS)
    return cleaning.drop_orphan_events(ev)


def fill_event_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = cleaning.fill_event_defaults(typed_activity(spark, data_dir))
    return ev.select("log_seq", "feature", "subscription_tier")


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = typed_activity(spark, data_dir).select(*cleaning.EVENT_COLUMNS)
    return cleaning.dedupe_events(cleaning.drop_orphan_events(ev))


def dedupe_events_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = typed_activity(spark, data_dir).select(*cleaning.EVENT_COLUMNS)
    return cleaning.dedupe_events(ev, ("member_id", "ts", "event_type"))


def attach_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    ev = documents.ingest_activity(t.activity_logs).select(*cleaning.EVENT_COLUMNS)
    deduped = cleaning.dedupe_events(cleaning.drop_orphan_events(ev))
    return cleaning.attach_customers(deduped, t.accounts).select(
        "log_seq", "customer_id", *cleaning.ACCOUNT_COLUMNS
    )


def clean_and_merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged events and, beside them, the audit of what was dropped; return the events."""
    root, t = job_root(spark, data_dir, "clean_and_merge_events"), _tables(spark, data_dir)
    write_table(documents.type_activity(t.activity_logs), f"{root}/typed_documents")  # both results read these
    typed = spark.read.parquet(f"{root}/typed_documents")
    write_table(cleaning.clean_and_merge(documents.readable(typed, documents.ACTIVITY_COLUMNS), t.accounts), f"{root}/merged_events")
    write_table(cleaning.cleaning_audit(typed, t.accounts), f"{root}/cleaning_audit")
    return spark.read.parquet(f"{root}/merged_events")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cleaning.cleaning_audit(documents.type_activity(t.activity_logs), t.accounts)


def null_out_of_range_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = _tables(spark, data_dir).accounts
    return cleaning.null_out_of_range(acc, "nps_score").select("customer_id", "nps_score")


def impute_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cleaning.impute_mrr(t.subscriptions, t.plans).select("subscription_id", "mrr_usd", "mrr_imputed")


# -------------------------------------------------------------------- revenue


def plan_health(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.plan_health(t.plans, t.subscriptions, t.support_tickets)


def ltv_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.ltv_rank(t.billing_invoices, t.subscriptions, t.plans)


def plan_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.plan_change_history(_tables(spark, data_dir).subscriptions)


def downgrades_after_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.downgrades_after_tickets(t.subscriptions, t.support_tickets, t.accounts, t.plans)


def growth_and_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.growth_and_churn(t.subscriptions, t.plans)


def active_base_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.active_base_churn(t.subscriptions, t.plans)


def mrr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.mrr_trend(t.subscriptions, t.plans)


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.mrr_movements(t.subscriptions, t.plans)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.signup_cohort_retention(t.accounts, t.subscriptions)


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.net_revenue_retention(t.accounts, t.subscriptions, t.plans)


def invoice_collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.invoice_collection_health(t.billing_invoices, t.subscriptions, t.plans)


def active_mrr_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.active_mrr_snapshot(_tables(spark, data_dir).subscriptions)


def high_ticket_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.high_ticket_accounts(t.support_tickets, t.subscriptions)


def at_risk_arr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.at_risk_arr_summary(high_ticket_accounts(spark, data_dir))


def ticket_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.ticket_volume_trend(_tables(spark, data_dir).support_tickets)


# ----------------------------------------------------------------- engagement


def weekly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.weekly_sessions(typed_activity(spark, data_dir))


def weekly_sessions_iso_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.weekly_sessions(typed_activity(spark, data_dir), iso_year=True)


def session_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.session_percentiles(typed_activity(spark, data_dir))


def session_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.session_percentiles(typed_activity(spark, data_dir), exact=False)


def feature_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.feature_retention(typed_activity(spark, data_dir))


def feature_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.feature_dau(typed_activity(spark, data_dir))


def feature_dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.feature_dau(typed_activity(spark, data_dir), approx=True)


def top_engaged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.top_engaged_users(typed_activity(spark, data_dir))


def free_tier_upsell(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return engagement.free_tier_upsell(documents.ingest_activity(t.activity_logs), t.accounts)


# --------------------------------------------------------------------- funnel


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.onboarding_funnel(typed_onboarding(spark, data_dir))


def funnel_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_step_times(typed_onboarding(spark, data_dir))


def ordered_onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.ordered_onboarding_funnel(typed_onboarding(spark, data_dir))


# ------------------------------------------------------------------- matching


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return matching.duplicate_accounts(t.accounts, t.team_members)


def same_contact_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.same_contact_accounts(_tables(spark, data_dir).accounts)


def similar_name_accounts(spark: SparkSession, data_dir: str, max_edits: int = 1) -> DataFrame:
    return matching.similar_name_accounts(_tables(spark, data_dir).accounts, max_edits)


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return matching.duplicate_account_clusters(t.accounts, t.team_members)


# ---------------------------------------------------------------------- churn


def churn_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_source(_tables(spark, data_dir).accounts)


def churn_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_industry(_tables(spark, data_dir).accounts)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.kpi_cube(t.accounts, t.subscriptions)


def ticket_burst_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.ticket_burst_before_churn(t.accounts, t.subscriptions, t.support_tickets)


def solo_vs_team_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.solo_vs_team_churn(t.accounts, t.team_members)


def feature_churn_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.feature_churn_test(_tables(spark, data_dir).accounts, customer_usage(spark, data_dir))


def adoption_churn_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.adoption_churn_test(_tables(spark, data_dir).accounts, customer_usage(spark, data_dir))


def feature_churn_test_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.feature_churn_test_by_feature(_tables(spark, data_dir).accounts, customer_usage(spark, data_dir))


# ------------------------------------------------------------------- segments


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rule_segments(_tables(spark, data_dir).accounts, customer_usage(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_distribution(rule_segments(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return segments.customer_features(t.accounts, t.subscriptions, t.billing_invoices, customer_usage(spark, data_dir))


def _features_and_segments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both from the same counts per customer, for which the documents are typed once."""
    t, activity = _tables(spark, data_dir), segments.activity_per_customer(customer_usage(spark, data_dir)).checkpoint()
    features = segments.features_with_activity(t.accounts, t.subscriptions, t.billing_invoices, activity)
    return features, segments.segments_by_activity(t.accounts, activity)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_profile(*_features_and_segments(spark, data_dir))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.kmeans_segments(customer_features(spark, data_dir))


def kmeans_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    features = customer_features(spark, data_dir)
    return segments.segment_profile(features, segments.kmeans_segments(features))


def account_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.account_health_report(*_features_and_segments(spark, data_dir), _tables(spark, data_dir).support_tickets)


def nps_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.nps_by_segment(_tables(spark, data_dir).accounts, rule_segments(spark, data_dir))


# ------------------------------------------------------------------ decisions


def recover_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean events, orphans placed through their member, and return them."""
    t = _tables(spark, data_dir)
    path = f"{job_root(spark, data_dir, 'recover_orphan_events')}/events"
    write_table(cleaning.recover_orphans(documents.ingest_activity(t.activity_logs), t.accounts, t.team_members), path)
    return spark.read.parquet(path)


def events_on_running_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    usage = cleaning.usage_per_event(typed_activity(spark, data_dir), "member_id")
    return engagement.events_on_running_plan(usage, t.accounts, t.subscriptions, t.plans)


def account_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidation.consolidate_accounts(spark, _tables(spark, data_dir), job_root(spark, data_dir, "account_consolidation"))


def channel_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return decisions.channel_value(t.accounts, t.subscriptions, t.billing_invoices)


def churn_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return decisions.churn_drivers(t.accounts, t.team_members, t.support_tickets, customer_usage(spark, data_dir))


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return risk.churn_risk(t.accounts, t.subscriptions, t.support_tickets, customer_usage(spark, data_dir))


def feature_investment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return decisions.feature_investment(t.accounts, t.subscriptions, customer_usage(spark, data_dir), feature_retention(spark, data_dir))


def feature_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.feature_recommendations(_tables(spark, data_dir).accounts, customer_usage(spark, data_dir))


def ticket_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return changes.ticket_growth(t.support_tickets, t.accounts)


def churn_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return changes.churn_change(t.accounts, t.subscriptions)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.revenue_forecast(t.subscriptions, t.plans)


def upsell_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return engagement.upsell_backtest(documents.ingest_activity(t.activity_logs), t.subscriptions, t.plans)


def account_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every account's months as a table, replacing that of an earlier run, and return it."""
    t, path = _tables(spark, data_dir), f"{job_root(spark, data_dir, 'account_monthly_history')}/history"
    usage = cleaning.usage_per_event(documents.ingest_activity(t.activity_logs), "member_id")
    write_table(history.monthly_history(t.accounts, t.subscriptions, t.plans, t.billing_invoices, t.support_tickets, t.team_members, usage), path)
    return spark.read.parquet(path)


def onboarding_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return decisions.onboarding_outcomes(t.accounts, t.team_members, t.subscriptions, typed_onboarding(spark, data_dir))


# ------------------------------------------------------- loading and checking


def load_core_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return loading.load_core_tables(spark, data_dir, job_root(spark, data_dir, "load_core_tables"))


def core_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    tables = {name: getattr(t, name) for name in CORE_TABLES}
    out = job_root(spark, data_dir, "core_table_validation")
    return validation.validate_core_tables(spark, tables, f"{out}/quarantine")


def results_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the segment distribution as CSV (share with two decimals) and return the rows read back."""
    dist = segment_distribution(spark, data_dir)
    dist = dist.select("segment", "customers", F.col("share_pct").cast("decimal(5,2)").alias("share_pct"))
    path = f"{job_root(spark, data_dir, 'results_csv_export')}/segment_distribution_csv"
    return csv_export.export_and_verify(spark, dist, path)


# ---------------------------------------------------------------- report runs


def revenue_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.revenue_report_run(spark, t, job_root(spark, data_dir, "revenue_report_run"))


def usage_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.usage_report_run(spark, t, job_root(spark, data_dir, "usage_report_run"))


def churn_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.churn_analysis_run(spark, t, job_root(spark, data_dir, "churn_analysis_run"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.dashboard_refresh(spark, t, job_root(spark, data_dir, "dashboard_refresh"))


# -------------------------------------------------------- incremental tables


def activity_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    table = upsert.MergedEventTable(spark, job_root(spark, data_dir, "activity_upsert_merge"))
    table.apply_all(t.activity_logs, t.accounts)
    return table.read()


def customer_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    table = upsert.CustomerFeatureTable(spark, job_root(spark, data_dir, "customer_features_upsert"))
    table.run(t.accounts, t.subscriptions, t.billing_invoices, t.activity_logs)
    return table.read()


# ------------------------------------------------------------------ streaming


def streaming_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return activity_stream.ingest_activity_stream(
        spark, table_path(data_dir, "activity_logs"), job_root(spark, data_dir, "streaming_activity_ingest"))


def streaming_feature_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return usage_stream.feature_dau_stream(
        spark, table_path(data_dir, "activity_logs"), job_root(spark, data_dir, "streaming_feature_dau"))


def streaming_onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return usage_stream.onboarding_funnel_stream(
        spark, table_path(data_dir, "onboarding_logs"), job_root(spark, data_dir, "streaming_onboarding_funnel"))


def streaming_ticket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return alert_stream.ticket_alert_stream(
        spark, table_path(data_dir, "support_tickets"), job_root(spark, data_dir, "streaming_ticket_alerts"))


def streaming_invite_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return alert_stream.invite_prompt_stream(
        spark, table_path(data_dir, "onboarding_logs"), t.team_members, job_root(spark, data_dir, "streaming_invite_prompts"))


def streaming_dormancy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return dormancy_stream.dormancy_alert_stream(
        spark, table_path(data_dir, "activity_logs"), t.accounts, job_root(spark, data_dir, "streaming_dormancy_alerts"))
