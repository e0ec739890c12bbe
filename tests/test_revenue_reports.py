"""Revenue reports over subscription chains and invoices: hand-worked cases of the MRR bridge, cohort
retention, net revenue retention and invoice collection, and the bridge's identity with the MRR trend."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnlens import jobs
from churnlens.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def test_hand_worked_bridge(spark, tmp_path):
    d = dt.date
    plans = [(1, "Pro", "professional", Decimal("99.00"))]
    # (subscription, customer, mrr, start, end): customer 1 moves to a dearer plan in March;
    # customer 2 leaves in February and comes back in April.
    subs = [
        (1, 1, Decimal("100.00"), d(2025, 1, 10), d(2025, 3, 15)),
        (2, 1, Decimal("150.00"), d(2025, 3, 15), None),
        (3, 2, Decimal("80.00"), d(2025, 1, 5), d(2025, 2, 10)),
        (4, 2, Decimal("60.00"), d(2025, 4, 1), None),
    ]
    spark.createDataFrame(plans, SCHEMAS["plans"]).write.parquet(f"{tmp_path}/plans.parquet")
    rows = [(s, c, 1, "active", m, start, end) for s, c, m, start, end in subs]
    spark.createDataFrame(rows, SCHEMAS["subscriptions"]).write.parquet(f"{tmp_path}/subscriptions.parquet")
    got = {r["month"]: r.asDict() for r in jobs.mrr_movements(spark, str(tmp_path)).collect()}
    assert sorted(got) == ["2025-01", "2025-02", "2025-03", "2025-04", "2025-05", "2025-06"]

    def cell(month, col):
        return float(got[month][col])

    assert cell("2025-01", "new_mrr_usd") == 180
    assert cell("2025-02", "churned_mrr_usd") == 80
    assert cell("2025-03", "expansion_mrr_usd") == 50
    assert cell("2025-04", "reactivation_mrr_usd") == 60
    assert [cell(m, "month_end_mrr_usd") for m in sorted(got)] == [180, 100, 150, 210, 210, 210]
    assert [got[m]["paying_customers"] for m in sorted(got)] == [2, 1, 1, 2, 2, 2]
    assert cell("2025-05", "net_mrr_change_usd") == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_bridge_adds_up_to_the_trend(spark, request, which):
    data_dir = request.getfixturevalue(which)
    trend = {r["month"]: r for r in jobs.mrr_trend(spark, data_dir).collect()}
    bridge = {r["month"]: r for r in jobs.mrr_movements(spark, data_dir).collect()}
    assert sorted(trend) == sorted(bridge)
    for month in sorted(trend):
        assert bridge[month]["month_end_mrr_usd"] == trend[month]["month_end_mrr_usd"]
        change = trend[month]["mrr_change_usd"]
        expected = trend[month]["month_end_mrr_usd"] if change is None else change
        assert bridge[month]["net_mrr_change_usd"] == expected


def test_hand_worked_net_retention(spark, tmp_path):
    d = dt.date
    spark.createDataFrame([(1, "Pro", "professional", Decimal("99.00"))], SCHEMAS["plans"]).write.parquet(
        f"{tmp_path}/plans.parquet")
    accounts = [(c, f"Company {c}", f"Person {c}", f"p{c}@c{c}.example", "software", "organic", d(2024, 1, c),
                 "professional", False, 5) for c in (1, 2)]
    spark.createDataFrame(accounts, SCHEMAS["accounts"]).write.parquet(f"{tmp_path}/accounts.parquet")
    # Customer 1 upgrades from 100 to 150 in June; customer 2 pays 80 and leaves in March.
    subs = [(1, 1, 1, "expired", Decimal("100.00"), d(2024, 1, 10), d(2024, 6, 15)),
            (2, 1, 1, "active", Decimal("150.00"), d(2024, 6, 15), None),
            (3, 2, 1, "cancelled", Decimal("80.00"), d(2024, 1, 5), d(2024, 3, 1))]
    spark.createDataFrame(subs, SCHEMAS["subscriptions"]).write.parquet(f"{tmp_path}/subscriptions.parquet")
    rows = jobs.net_revenue_retention(spark, str(tmp_path)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["cohort_month"], r["accounts"]) == ("2024-01", 2)
    assert (float(r["start_mrr_usd"]), float(r["mrr_after_usd"])) == (180.0, 150.0)
    assert (r["net_retention_pct"], r["gross_retention_pct"]) == (83.33, 55.56)


def test_hand_worked_cohort_retention(spark, tmp_path):
    d = dt.date
    accounts = [(c, f"Company {c}", f"Person {c}", f"p{c}@c{c}.example", "software", "organic", signup,
                 "starter", False, 5) for c, signup in ((1, d(2025, 1, 15)), (2, d(2025, 1, 20)), (3, d(2025, 3, 3)))]
    spark.createDataFrame(accounts, SCHEMAS["accounts"]).write.parquet(f"{tmp_path}/accounts.parquet")
    subs = [(1, 1, 1, "cancelled", Decimal("10.00"), d(2025, 1, 15), d(2025, 3, 10)),
            (2, 2, 1, "active", Decimal("10.00"), d(2025, 2, 1), None),
            (3, 3, 1, "active", Decimal("10.00"), d(2025, 3, 3), None)]
    spark.createDataFrame(subs, SCHEMAS["subscriptions"]).write.parquet(f"{tmp_path}/subscriptions.parquet")
    got = {(r["cohort_month"], r["months_since_signup"]): (r["cohort_size"], r["active_accounts"], r["retention_pct"])
           for r in jobs.signup_cohort_retention(spark, str(tmp_path)).collect()}
    january = [got[("2025-01", k)] for k in range(6)]
    assert january == [(2, 1, 50.0), (2, 2, 100.0), (2, 1, 50.0), (2, 1, 50.0), (2, 1, 50.0), (2, 1, 50.0)]
    assert [got[("2025-03", k)] for k in range(4)] == [(1, 1, 100.0)] * 4
    assert len(got) == 10


def test_hand_worked_invoice_collection(spark, tmp_path):
    d = dt.datetime
    spark.createDataFrame([(1, "Basic", "starter", Decimal("10.00"))], SCHEMAS["plans"]).write.parquet(
        f"{tmp_path}/plans.parquet")
    subs = [(1, 1, 1, "active", Decimal("10.00"), dt.date(2024, 1, 1), None),
            (2, 2, 99, "active", Decimal("10.00"), dt.date(2024, 1, 1), None)]
    spark.createDataFrame(subs, SCHEMAS["subscriptions"]).write.parquet(f"{tmp_path}/subscriptions.parquet")
    t = d(2025, 1, 10, tzinfo=UTC)
    invoices = [(1, 1, t, Decimal("100.00"), "paid"), (2, 1, t, Decimal("50.00"), "failed"),
                (3, 1, t, Decimal("30.00"), "void"), (4, 1, t, Decimal("-20.00"), "paid"),
                (5, 2, t, Decimal("40.00"), "pending"), (6, 1, t, None, "refunded")]
    spark.createDataFrame(invoices, SCHEMAS["billing_invoices"]).write.parquet(f"{tmp_path}/billing_invoices.parquet")
    rows = {r["plan_tier"]: r for r in jobs.invoice_collection_health(spark, str(tmp_path)).collect()}
    starter, unknown = rows["starter"], rows["unknown"]
    assert (starter["month"], starter["invoices"], starter["failed_invoices"]) == ("2025-01", 5, 1)
    assert [float(starter[c]) for c in ("billed_usd", "paid_usd", "failed_usd", "refunded_usd", "pending_usd")] == \
        [130.0, 80.0, 50.0, 0.0, 0.0]
    assert starter["collection_rate_pct"] == 61.54
    assert (unknown["invoices"], float(unknown["pending_usd"]), unknown["collection_rate_pct"]) == (1, 40.0, 0.0)
