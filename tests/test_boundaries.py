"""Rules at their edges, on small tables built here: ranks with ties, pair reasons, the retention
window ends, negative drop-off, the explicit-null feature in the engagement score, growth over
empty months with the churn spike flag, week keys at the turn of the year, the ticket window
before a downgrade, plan health for an idle plan and repeated subscriptions, and a ticket burst
before churn."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from churnlens import jobs
from churnlens.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def write(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")


def docs(spark, folder, table, documents):
    received = dt.datetime(2025, 6, 30, tzinfo=UTC)
    if table == "activity_logs":
        rows = [(i + 1, received, "web", json.dumps(d)) for i, d in enumerate(documents)]
    else:
        rows = [(i + 1, received, json.dumps(d)) for i, d in enumerate(documents)]
    write(spark, folder, table, rows)


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.000Z")


def test_ltv_ranks_share_ties_and_leave_gaps(spark, tmp_path):
    write(spark, tmp_path, "plans", [(1, "Starter", "starter", Decimal("29.00"))])
    write(spark, tmp_path, "subscriptions", [
        (s, s, 1, "active", Decimal("29.00"), dt.date(2024, 1, 1), None) for s in (1, 2, 3)])
    issued = dt.datetime(2024, 2, 1, tzinfo=UTC)
    write(spark, tmp_path, "billing_invoices", [
        (1, 1, issued, Decimal("100.00"), "paid"), (2, 2, issued, Decimal("100.00"), "paid"),
        (3, 3, issued, Decimal("40.00"), "paid"), (4, 3, issued, Decimal("500.00"), "failed"),
    ])
    rows = {r["customer_id"]: r for r in jobs.ltv_rank(spark, str(tmp_path)).collect()}
    assert [rows[c]["ltv_rank"] for c in (1, 2, 3)] == [1, 1, 3]
    assert [rows[c]["pct_diff_from_tier_avg"] for c in (1, 2, 3)] == [25.0, 25.0, -50.0]
    assert rows[1]["tier_avg_ltv"] == 80.0


def test_duplicate_pair_reasons(spark, tmp_path):
    def account(cid, email):
        return (cid, f"Company {cid}", f"Person {cid}", email, "software", "organic", dt.date(2023, 1, 1),
                "free", False, 5)

    write(spark, tmp_path, "accounts", [
        account(1, "a@shared.example"), account(2, "b@shared.example"),
        account(3, "no-at-sign"), account(4, "also-no-at-sign"),
        account(5, None), account(6, None),
    ])
    joined = dt.datetime(2023, 1, 1, tzinfo=UTC)
    # Made-up team e-mails: accounts 1 and 2 share two people.
    write(spark, tmp_path, "team_members", [
        (10, 1, "x@consult.example", "admin", joined), (11, 2, "x@consult.example", "admin", joined),
        (12, 1, "y@consult.example", "member", joined), (13, 2, "y@consult.example", "member", joined),
    ])
    got = sorted((r["id_1"], r["id_2"], r["match_reason"])
                 for r in jobs.duplicate_accounts(spark, str(tmp_path)).collect())
    assert got == [
        (1, 2, "Matching Email Domain: shared.example"),
        (1, 2, "Overlapping Team Member Email: x@consult.example"),
        (1, 2, "Overlapping Team Member Email: y@consult.example"),
        (3, 4, "Matching Email Domain: "),
    ]


def test_retention_window_ends(spark, tmp_path):
    first = dt.datetime(2025, 3, 1, 12, 0, 0, tzinfo=UTC)
    returns = {1: dt.timedelta(hours=24), 2: dt.timedelta(hours=24, seconds=1),
               3: dt.timedelta(days=7), 4: dt.timedelta(days=7, seconds=1)}
    documents = []
    for member, after in returns.items():
        for t in (first, first + after):
            documents.append({"member_id": member, "customer_id": 1, "timestamp": iso(t),
                              "event_type": "feature_click", "feature": "reports"})
    docs(spark, tmp_path, "activity_logs", documents)
    row = jobs.feature_retention(spark, str(tmp_path)).first()
    assert (row["total_unique_users"], row["retained_users"]) == (4, 2)
    assert row["retention_rate_7d_pct"] == 50.0


def test_drop_off_can_be_negative(spark, tmp_path):
    t = iso(dt.datetime(2025, 1, 1, tzinfo=UTC))
    docs(spark, tmp_path, "onboarding_logs", [
        {"member_id": 1, "timestamp": t, "event_type": "first_login"},
        {"member_id": 2, "timestamp": t, "event_type": "first_login"},
    ])
    row = jobs.onboarding_funnel(spark, str(tmp_path)).first()
    assert (row["stage_1_signup"], row["stage_2_login"]) == (0, 2)
    assert row["drop_1_to_2_pct"] == -200.0


@pytest.mark.parametrize("explicit_null, score", [(False, 2.0), (True, 12.0)])
def test_explicit_null_feature_counts_as_a_feature(spark, tmp_path, explicit_null, score):
    doc = {"member_id": 7, "customer_id": 1, "timestamp": iso(dt.datetime(2024, 1, 5, tzinfo=UTC)),
           "event_type": "login", "session_duration_sec": 150}
    if explicit_null:
        doc["feature"] = None
    docs(spark, tmp_path, "activity_logs", [doc])
    row = jobs.top_engaged_users(spark, str(tmp_path)).first()
    assert row["engagement_score"] == score
    assert row["features_used"] == (1 if explicit_null else 0)


def test_growth_skips_empty_months_and_flags_spikes(spark, tmp_path):
    write(spark, tmp_path, "plans", [(1, "Starter", "starter", Decimal("29.00")),
                                     (2, "Team", "professional", Decimal("99.00")),
                                     (3, "Scale", "enterprise", Decimal("499.00"))])
    subs = []

    def add(plan, month, n, churned):
        for i in range(n):
            start = dt.date(2024, month, 2)
            cancelled = i < churned
            subs.append((len(subs) + 1, len(subs) + 1, plan, "cancelled" if cancelled else "active",
                         Decimal("10.00"), start, dt.date(2024, month, 20) if cancelled else None))

    for month, churned in ((1, 0), (2, 0), (3, 1)):
        add(1, month, 2, churned)          # churn rates 0, 0, 0.5
    for month, churned in ((1, 1), (2, 1), (3, 4)):
        add(3, month, 10, churned)         # churn rates 0.1, 0.1, 0.4
    add(2, 1, 2, 0)
    add(2, 3, 3, 0)                        # no starts in February
    write(spark, tmp_path, "subscriptions", subs)
    rows = {(r["plan_tier"], r["month"]): r for r in jobs.growth_and_churn(spark, str(tmp_path)).collect()}
    assert rows[("starter", "2024-03")]["churn_flag"] == "FLAG: Exceeds 2x Avg"
    assert rows[("enterprise", "2024-03")]["churn_flag"] == "Normal"
    assert rows[("professional", "2024-03")]["mom_growth_rate_pct"] == 50.0
    assert ("professional", "2024-02") not in rows


@pytest.mark.parametrize("iso_year, mean", [(False, 2.0), (True, 1.0)])
def test_week_key_at_the_year_boundary(spark, tmp_path, iso_year, mean):
    docs(spark, tmp_path, "activity_logs", [
        {"member_id": 5, "customer_id": 1, "timestamp": iso(dt.datetime(2024, 1, 1, 9, tzinfo=UTC)),
         "event_type": "login"},
        {"member_id": 5, "customer_id": 1, "timestamp": iso(dt.datetime(2024, 12, 30, 9, tzinfo=UTC)),
         "event_type": "login"},
    ])
    report = jobs.weekly_sessions_iso_year if iso_year else jobs.weekly_sessions
    row = report(spark, str(tmp_path)).first()
    assert row["avg_sessions_per_user_week"] == mean


def _accounts(*ids):
    return [(c, f"Company {c}", f"Person {c}", f"p{c}@c{c}.example", "software", "organic", dt.date(2023, 1, 1),
             "starter", False, 5) for c in ids]


def test_ticket_window_before_a_downgrade(spark, tmp_path):
    write(spark, tmp_path, "plans", [(1, "Basic", "starter", Decimal("50.00")),
                                     (2, "Plus", "professional", Decimal("100.00"))])
    write(spark, tmp_path, "accounts", _accounts(1, 2))
    subs = []
    for c in (1, 2):
        subs.append((len(subs) + 1, c, 2, "expired", Decimal("100.00"), dt.date(2025, 1, 1), dt.date(2025, 5, 1)))
        subs.append((len(subs) + 1, c, 1, "active", Decimal("50.00"), dt.date(2025, 5, 1), None))
    write(spark, tmp_path, "subscriptions", subs)
    # Customer 1's first ticket is exactly 30 days before the downgrade (counted);
    # customer 2's fourth ticket is exactly at the downgrade (not counted).
    at = [dt.datetime(2025, 4, 1, tzinfo=UTC)] + [dt.datetime(2025, 4, d, tzinfo=UTC) for d in (10, 20, 25)]
    late = [dt.datetime(2025, 4, d, tzinfo=UTC) for d in (10, 20, 25)] + [dt.datetime(2025, 5, 1, tzinfo=UTC)]
    tickets = [(i + 1, 1, t, "normal", "email", "help") for i, t in enumerate(at)]
    tickets += [(i + 11, 2, t, "normal", "email", "help") for i, t in enumerate(late)]
    write(spark, tmp_path, "support_tickets", tickets)
    got = [(r["customer_id"], r["previous_plan"], r["current_plan"], r["downgrade_date"])
           for r in jobs.downgrades_after_tickets(spark, str(tmp_path)).collect()]
    assert got == [(1, "Plus", "Basic", dt.date(2025, 5, 1))]


def test_plan_health_empty_plan_and_repeated_subscriptions(spark, tmp_path):
    write(spark, tmp_path, "plans", [(1, "Idle", "starter", Decimal("10.00")),
                                     (2, "Busy", "professional", Decimal("20.00"))])
    write(spark, tmp_path, "subscriptions", [
        (1, 7, 2, "active", Decimal("20.00"), dt.date(2024, 1, 1), None),
        (2, 7, 2, "active", Decimal("20.00"), dt.date(2024, 6, 1), None),
    ])
    write(spark, tmp_path, "support_tickets", [
        (i, 7, dt.datetime(2025, 3, i, tzinfo=UTC), "low", "chat", "question") for i in (1, 2, 3)])
    rows = {r["plan_name"]: r for r in jobs.plan_health(spark, str(tmp_path)).collect()}
    idle, busy = rows["Idle"], rows["Busy"]
    assert (idle["active_customers"], idle["avg_monthly_revenue"], idle["support_ticket_rate_per_month"]) == \
        (0, 0.0, None)
    # Each ticket counts once per active subscription of its customer: 6 / 6 months / 1 customer.
    assert (busy["active_customers"], busy["avg_monthly_revenue"], busy["support_ticket_rate_per_month"]) == \
        (1, 20.0, 1.0)


def test_ticket_burst_before_churn(spark, tmp_path):
    write(spark, tmp_path, "accounts", [
        (1, "Company 1", "Person 1", "p1@c1.example", "software", "organic", dt.date(2024, 1, 1), "starter", True, 5),
        (2, "Company 2", "Person 2", "p2@c2.example", "software", "organic", dt.date(2024, 1, 1), "starter", True, 5),
    ])
    # Account 2 still has a running subscription, so it has no churn date.
    write(spark, tmp_path, "subscriptions", [
        (1, 1, 1, "cancelled", Decimal("10.00"), dt.date(2024, 1, 1), dt.date(2025, 3, 1)),
        (2, 2, 1, "active", Decimal("10.00"), dt.date(2024, 1, 1), None),
    ])
    times = [dt.datetime(2024, 5, 1, tzinfo=UTC), dt.datetime(2024, 9, 1, tzinfo=UTC),
             dt.datetime(2025, 1, 30, tzinfo=UTC), dt.datetime(2025, 2, 10, tzinfo=UTC),
             dt.datetime(2025, 2, 20, tzinfo=UTC), dt.datetime(2025, 2, 28, 23, 59, tzinfo=UTC),
             dt.datetime(2025, 3, 1, tzinfo=UTC)]
    write(spark, tmp_path, "support_tickets", [(i + 1, 1, t, "high", "email", "help") for i, t in enumerate(times)])
    rows = jobs.ticket_burst_before_churn(spark, str(tmp_path)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["customer_id"], r["churn_date"], r["recent_tickets"], r["earlier_tickets"]) == (1, dt.date(2025, 3, 1), 4, 2)
    # Two tickets over 395 days before the window: 0.15 per 30 days; 4 recent tickets are 26.33 times that.
    assert (r["earlier_monthly_rate"], r["burst_ratio"], r["burst"]) == (0.15, 26.33, True)
