"""Reports on a company of four accounts; all expected values were worked out by hand.

The tables are invented for the tests.  They hold an unknown customer (9), plan (99) and
subscription (77), a repeated and a missing member id, and an account without anything.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from churnlens import jobs
from churnlens.sources.tables import SCHEMAS

PLANS = [(1, "Free", "free", "0.00"), (2, "Starter", "starter", "50.00"), (3, "Professional", "professional", "100.00")]
ACCOUNTS = [
    (1, "One", "A", "a@one.test", "software", "organic", "2025-01-01", "starter", False, 9),
    (2, "Two", "B", "b@two.test", "software", "partner", "2025-03-03", "free", True, 12),
    (3, "Three", "C", "c@three.test", "retail", "organic", "2024-07-01", "professional", False, 4),
    (4, "Four", "D", "d@four.test", None, "organic", "2025-06-30", None, True, None),
]
SUBSCRIPTIONS = [
    (11, 1, 1, "expired", "0.00", "2025-01-01", "2025-02-10"),
    (12, 1, 2, "active", "50.00", "2025-02-10", None),
    (13, 1, 2, "active", None, "2025-02-10", None),
    (14, 2, 2, "cancelled", "60.00", "2025-03-03", "2025-05-20"),
    (15, 2, 2, "cancelled", "40.00", "2025-05-20", "2025-05-25"),
    (16, 3, 3, "active", "100.00", "2025-04-01", None),
    (17, 9, 99, "active", None, "2025-05-05", "2025-08-01"),
]
INVOICES = [(1, 12, "50.00", "paid"), (2, 12, "50.00", "failed"), (3, 13, None, "paid"), (4, 14, "60.00", "paid"), (5, 14, "-10.00", "paid"), (6, 77, "99.00", "paid"), (7, 17, "5.00", "paid")]
TICKETS = [
    *((1, at) for at in ("2025-06-01 00:00:00", "2025-06-10 08:00:00", "2025-06-20 08:00:00", "2025-06-30 23:59:59", "2025-07-01 00:00:00")),
    *((9, f"2025-06-0{day} 08:00:00") for day in (2, 3, 4, 5)),
    *((2, at) for at in ("2025-04-01 08:00:00", "2025-04-02 08:00:00", "2025-04-02 08:00:00", "2025-06-15 08:00:00")),
]
MEMBERS = [(101, 1), (102, 1), (103, 3), (103, 3), (None, 3), (104, 9), (105, 2)]
# Customer, minute, type, feature, seconds, tier.
EVENTS = [
    (1, 1, "feature_click", "a", 10, "pro"), (1, 2, "feature_click", "b", 20, "pro"), (1, 3, "feature_click", "c", 40, "pro"),
    (1, 4, "login", None, 80, "pro"), (1, 5, "login", None, -1, None), (1, 6, "login", None, None, None),
    (1, 6, "login", None, None, None),  # sent again
    (3, 1, "login", None, None, None), (9, 1, "login", None, None, None),
]
# Member, seconds, step.
STEPS = [
    (1, 0, "signup"), (1, 60, "first_login"), (1, 30, "workspace_created"), (1, 100, "first_project"), (1, 400, "invited_teammate"),
    (2, 0, "signup"), (2, 120, "first_login"), (2, 500, "signup"),
    (3, 10, "signup"), (3, 310, "first_login"), (3, 1310, "workspace_created"),
    (None, 0, "signup"),
]

EXPECTED = {
    "impute_mrr": [(11, 0, False), (12, 50, False), (13, 50, True), (14, 60, False), (15, 40, False), (16, 100, False), (17, None, False)],
    "plan_change_history": [
        (12, 1, 11, 1, 2, "2025-02-10", 0, 50, "upgrade"), (13, 1, 12, 2, 2, "2025-02-10", 50, None, "unknown"), (15, 2, 14, 2, 2, "2025-05-20", 60, 40, "downgrade"),
    ],
    "active_mrr_snapshot": [(1, 2, 50, 600), (3, 1, 100, 1200), (9, 1, 0, 0)],
    "active_base_churn": [
        ("2025-01", "free", 0, 1, 0, 0), ("2025-02", "free", 1, 0, 0, 0), *((f"2025-0{m}", "free", 0, 0, 0, None) for m in (3, 4, 5, 6)),
        ("2025-01", "starter", 0, 0, 0, None), ("2025-02", "starter", 0, 2, 0, 0), ("2025-03", "starter", 2, 1, 0, 0),
        ("2025-04", "starter", 3, 0, 0, 0), ("2025-05", "starter", 3, 1, 2, 50), ("2025-06", "starter", 2, 0, 0, 0),
        *((f"2025-0{m}", "professional", 0, 0, 0, None) for m in (1, 2, 3)), ("2025-04", "professional", 0, 1, 0, 0),
        ("2025-05", "professional", 1, 0, 0, 0), ("2025-06", "professional", 1, 0, 0, 0),
    ],
    "high_ticket_accounts": [(1, 4, 50, 600), (9, 4, 0, 0)],
    "at_risk_arr_summary": [(2, 1, 600)],
    "ticket_volume_trend": [("2025-04", 3, 1, None), ("2025-06", 9, 3, None), ("2025-07", 1, 1, -88.89)],
    "churn_by_source": [("organic", 3, 1, 33.33, 0), ("partner", 1, 1, 100, 66.67)],
    "churn_by_industry": [("software", 2, 1, 50, 50), ("retail", 1, 0, 0, 0), (None, 1, 1, 100, 100)],
    "solo_vs_team_churn": [("solo", 3, 2, 66.67), ("team", 1, 0, 0)],
    "kpi_cube": [
        ("software", "organic", 0, 1, 0, 0, 50, 9), ("software", "partner", 0, 1, 1, 100, 0, None), ("retail", "organic", 0, 1, 0, 0, 100, 4), (None, "organic", 0, 1, 1, 100, 0, None),
        ("software", None, 1, 2, 1, 50, 50, 9), ("retail", None, 1, 1, 0, 0, 100, 4), (None, None, 1, 1, 1, 100, 0, None),
        (None, "organic", 2, 3, 1, 33.33, 150, 6.5), (None, "partner", 2, 1, 1, 100, 0, None), (None, None, 3, 4, 2, 50, 150, 6.5),
    ],
    "customer_features": [
        (1, "One", "software", "organic", "starter", False, 9, 50, 181, 6, 3, 50), (2, "Two", "software", "partner", "free", True, None, 50, 120, 0, 0, 0),
        (3, "Three", "retail", "organic", "professional", False, 4, 0, 365, 1, 0, 100), (4, "Four", None, "organic", None, True, None, 0, 1, 0, 0, 0),
    ],
    "segment_profile": [("Power Users", 1, 50, 0, 181), ("Churned", 2, 25, 100, 60.5), ("Casual Users", 1, 0, 0, 365)],
    "nps_by_segment": [("Power Users", 1, 1, 9), ("Churned", 2, 0, None), ("Casual Users", 1, 1, 4)],
    "account_health_report": [
        (1, "Power Users", 50, 181, 6, 50, 600, 9, 4, True), (2, "Churned", 50, 120, 0, 0, 0, None, 1, False),
        (3, "Casual Users", 0, 365, 1, 100, 1200, 4, 0, False), (4, "Churned", 0, 1, 0, 0, 0, None, 0, False),
    ],
    "session_percentiles": [("pro", 4, 17.5, 30, 50), ("unknown", 1, -1, -1, -1)],
    "funnel_step_times": [
        ("signup", "first_login", 3, 120, 160), ("first_login", "workspace_created", 1, 1000, 1000),
        ("workspace_created", "first_project", 1, 70, 70), ("first_project", "invited_teammate", 1, 300, 300),
    ],
    "ordered_onboarding_funnel": [(1, "signup", 3, None), (2, "first_login", 3, 100), (3, "workspace_created", 1, 33.3), (4, "first_project", 0, 0), (5, "invited_teammate", 0, None)],
    "load_core_tables": [("accounts", 4, 4, 0), ("plans", 3, 3, 0), ("subscriptions", 7, 7, 0), ("billing_invoices", 7, 7, 0), ("support_tickets", 13, 13, 0), ("team_members", 7, 5, 2)],
    "core_table_validation": [
        ("accounts", "duplicate_key", 4, 0), ("accounts", "nps_out_of_range", 4, 1),
        ("subscriptions", "unknown_customer", 7, 1), ("subscriptions", "unknown_plan", 7, 1), ("subscriptions", "null_mrr", 7, 2),
        ("billing_invoices", "unknown_subscription", 7, 1), ("billing_invoices", "null_total", 7, 1),
        ("support_tickets", "unknown_customer", 13, 4), ("team_members", "unknown_customer", 7, 1),
    ],
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory) -> str:
    money = lambda value: None if value is None else Decimal(value)
    day = lambda value: None if value is None else dt.date.fromisoformat(value)
    time, start = dt.datetime.fromisoformat, dt.datetime(2025, 6, 2, 9)
    document = lambda **fields: json.dumps({name: value for name, value in fields.items() if value is not None})
    event = lambda customer, minute, kind, feature, seconds, tier: document(
        customer_id=customer, member_id=7, timestamp=str(start + dt.timedelta(minutes=minute)), event_type=kind, feature=feature, session_duration_sec=seconds, subscription_tier=tier)
    step = lambda member, seconds, kind: document(member_id=member, timestamp=str(start + dt.timedelta(seconds=seconds)), event_type=kind)
    tables = {
        "plans": [(*row[:3], money(row[3])) for row in PLANS],
        "accounts": [(*row[:6], day(row[6]), *row[7:]) for row in ACCOUNTS],
        "subscriptions": [(*row[:4], money(row[4]), day(row[5]), day(row[6])) for row in SUBSCRIPTIONS],
        "billing_invoices": [(number, subscription, start, money(total), status) for number, subscription, total, status in INVOICES],
        "support_tickets": [(number, customer, time(at), "low", "email", "Help") for number, (customer, at) in enumerate(TICKETS)],
        "team_members": [(member, customer, f"m{member}@team.test", "member", start) for member, customer in MEMBERS],
        "activity_logs": [(number, start, "web", event(*row)) for number, row in enumerate(EVENTS)],
        "onboarding_logs": [(number, start, step(*row)) for number, row in enumerate(STEPS)],
    }
    folder = str(tmp_path_factory.mktemp("company"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plain(value):
    return float(value) if isinstance(value, Decimal) else str(value) if isinstance(value, dt.date) else value


@pytest.mark.parametrize("report", sorted(EXPECTED))
def test_report(spark, company, report):
    found = [tuple(map(plain, row)) for row in getattr(jobs, report)(spark, company).collect()]
    assert len(found) == len(EXPECTED[report])
    assert set(found) == set(EXPECTED[report])
