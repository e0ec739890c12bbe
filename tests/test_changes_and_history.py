"""Reports on changes and monthly history against plain computations over the same tables, dirty rows included."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
import regex

from churnlens import jobs
from churnlens.operators import history
from churnlens.sources.tables import SCHEMAS, Tables

DAYS = dt.date(2024, 7, 1), dt.date(2025, 1, 1), dt.date(2025, 7, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, small_dir):
    return small_dir.replace("sf0.001", request.param)


def plain(value) -> str | None:
    return None if value is None else str(value).strip(" ").lower()


def runs(s, day: dt.date) -> bool:
    return s.start_date <= day and (s.end_date is None or s.end_date > day)


def months(first: dt.date, last: str = "2025-06") -> list[str]:
    every = [f"{year}-{month:02}" for year in range(first.year, 2026) for month in range(1, 13)]
    return [m for m in every if f"{first:%Y-%m}" <= m <= last]


def half_up(value: float, places: int) -> float:
    return math.copysign(math.floor(abs(value) * 10**places + 0.5 + 1e-7) / 10**places, value)


def test_ticket_growth(spark, data_dir):
    t = Tables(spark, data_dir)
    accounts, rows = {a.customer_id: a for a in t.accounts.collect()}, defaultdict(lambda: ([], []))
    for ticket in t.support_tickets.selectExpr("*", "date_format(created_at, 'yyyy-MM') as month").collect():
        if "2025-01" <= ticket.month <= "2025-06":
            a = accounts.get(ticket.customer_id)
            own = {("channel", plain(ticket.channel)), ("priority", plain(ticket.priority)), ("plan_tier", plain(a and a.plan_tier)), ("industry", plain(a and a.industry)), ("signup_year", plain(a and a.signup_date.year))}
            own |= {("subject_word", word.lower()) for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", ticket.subject or "")}
            for key in own:
                rows[key][ticket.month >= "2025-04"].append(ticket.customer_id)
    found = jobs.ticket_growth_drivers(spark, data_dir).collect()
    assert len(found) == len(rows)
    assert {tuple(r)[:6] for r in found} == {(*key, len(old), len(new), len(set(old) - {None}), len(set(new) - {None})) for key, (old, new) in rows.items()}
    for r in found:
        assert r.change == r.tickets - r.previous_tickets
        assert r.change_pct == (half_up(100 * r.change / r.previous_tickets, 2) if r.previous_tickets else None)


def test_churn_change(spark, data_dir):
    t = Tables(spark, data_dir)
    subs, bases = defaultdict(list), (defaultdict(Counter), defaultdict(Counter))
    for s in t.subscriptions.collect():
        subs[s.customer_id].append(s)
    for a in t.accounts.collect():
        on = [any(runs(s, day) for s in subs[a.customer_id]) for day in DAYS]
        own = {"signup_source": a.signup_source, "industry": a.industry, "plan_tier": a.plan_tier, "signup_year": a.signup_date.year}
        for base, here, stays in zip(bases, on, on[1:]):
            for factor, value in own.items() if here else ():
                base[factor][plain(value), not stays] += 1
    found = jobs.churn_change_drivers(spark, data_dir).collect()
    assert found and len(found) == sum(len({value for base in bases for value, _ in base[factor]}) for factor in bases[0] | bases[1])
    for r in found:
        (p, q), (n, m) = ((base[r.factor][r.value, False], base[r.factor][r.value, True]) for base in bases)
        assert (r.previous_accounts, r.previous_lost, r.accounts, r.lost) == (p + q, q, n + m, m)
    for factor in bases[0]:
        own, all_of = [r for r in found if r.factor == factor], [sum(base[factor].values()) for base in bases]
        rates = [100 * sum(n for (_, lost), n in base[factor].items() if lost) / whole for base, whole in zip(bases, all_of)]
        assert sum(r.rate_effect_pct + r.mix_effect_pct for r in own) == pytest.approx(rates[1] - rates[0], abs=2e-4 * len(own))
        for r in own:  # half the sum of the shares, times the change of the rate
            if r.previous_accounts and r.accounts:
                share = r.previous_accounts / all_of[0] + r.accounts / all_of[1]
                assert r.rate_effect_pct == pytest.approx(50 * share * (r.lost / r.accounts - r.previous_lost / r.previous_accounts), abs=6e-5)


def test_upsell_backtest(spark, data_dir):
    t = Tables(spark, data_dir)
    tiers, subs = {p.plan_id: p.plan_tier for p in t.plans.collect()}, defaultdict(list)
    for s in t.subscriptions.collect():
        subs[s.customer_id].append(s)
    seen = defaultdict(list)
    for e in jobs.typed_activity(spark, data_dir).where("ts < '2025-01-01'").selectExpr("*", "ts >= '2024-12-02' as recent").collect():
        seen[e.member_id, e.customer_id].append(e)
    users = []
    for (_, customer), rows in seen.items():
        now = max((s for s in subs[customer] if runs(s, DAYS[1])), key=lambda s: (s.start_date, s.subscription_id), default=None)
        if customer is not None and now and tiers.get(now.plan_id) == "free":
            features = len({e.feature for e in rows if e.feature is not None}) + any(e.feature_is_explicit_null for e in rows)
            score = 10 * features + sum(Decimal(str(e.session_duration_sec or 0)) for e in rows) / 60 + 50 * any(e.recent for e in rows)
            users.append((round(score), any(DAYS[1] < s.start_date <= DAYS[2] and tiers.get(s.plan_id, "free") != "free" for s in subs[customer])))
    bands = defaultdict(list)
    for score, moved in users:
        bands[-(-10 * (1 + sum(other > score for other, _ in users)) // len(users))].append((score, moved))
    expected = {(band, len(own), min(own)[0], max(own)[0], sum(m for _, m in own), half_up(100 * sum(m for _, m in own) / len(own), 2)) for band, own in bands.items()}
    found = jobs.upsell_score_backtest(spark, data_dir).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_monthly_history(spark, data_dir):
    t = Tables(spark, data_dir)
    plans, expected = {p.plan_id: p for p in t.plans.collect()}, {}
    for a in t.accounts.collect():
        for m in months(a.signup_date):
            expected[a.customer_id, m] = [0, None, 0, 0, 0, 0, set()]
    owner, newest = {}, {}
    for s in t.subscriptions.collect():
        owner[s.subscription_id], plan = s.customer_id, plans.get(s.plan_id)
        for m in months(s.start_date):
            row, end = expected.get((s.customer_id, m)), (dt.date.fromisoformat(f"{m}-28") + dt.timedelta(4)).replace(day=1) - dt.timedelta(1)
            if row and runs(s, end):
                row[0] += (s.mrr_usd if s.mrr_usd is not None else plan and plan.monthly_price_usd) or 0
                if newest.get((s.customer_id, m), (dt.date.min, 0)) < (s.start_date, s.subscription_id):
                    newest[s.customer_id, m], row[1] = (s.start_date, s.subscription_id), plan and plan.plan_tier
    month = lambda df, time: df.selectExpr("*", f"date_format({time}, 'yyyy-MM') as month").collect()
    ignored = [0, None, 0, 0, 0, 0, set()]
    for i in month(t.billing_invoices.where("status = 'paid' and total_usd is not null"), "issued_at"):
        expected.get((owner.get(i.subscription_id), i.month), ignored)[2] += i.total_usd
    for ticket in month(t.support_tickets, "created_at"):
        expected.get((ticket.customer_id, ticket.month), ignored)[3] += 1
    for member in month(t.team_members, "joined_at"):
        for m in months(dt.date.fromisoformat(f"{member.month}-01")):
            expected.get((member.customer_id, m), ignored)[4] += 1
    for e in month(jobs.merged_events(spark, data_dir), "ts"):
        row = expected.get((e.customer_id, e.month), ignored)
        row[5] += 1
        row[6] |= {e.member_id} - {None}
    for _ in range(2):  # a rerun replaces the table
        found = jobs.account_monthly_history(spark, data_dir).collect()
        assert len(found) == len(expected)
        assert {tuple(r) for r in found} == {(*key, *row[:6], len(row[6])) for key, row in expected.items()}


def test_steady_growth_is_forecast_to_go_on(spark):
    """Invented subscriptions: ten dollars more each month on one plan, one subscription on another, none before 2025."""
    plans = [(1, "Starter", "starter", Decimal(10)), (2, "Free", "free", Decimal(0))]
    rows = [(i, i, 1, "active", None, dt.date(2023 + i // 12, i % 12 + 1, 5), None) for i in range(30)] + [(99, 99, 2, "active", Decimal(7), dt.date(2025, 6, 1), None)]
    tables = (spark.createDataFrame(values, SCHEMAS[name]) for name, values in (("subscriptions", rows), ("plans", plans)))
    found = [tuple(r) for r in history.revenue_forecast(*tables).orderBy("plan_tier", "quarter").collect()]
    quarters = ["2025-Q3", "2025-Q4", "2026-Q1", "2026-Q2"]
    assert found[:4] == [("free", q, 7, 7, None, None) for q in quarters]
    assert [r[:4] for r in found[4:]] == [("starter", q, 300, 330 + 30 * i) for i, q in enumerate(quarters)]
    assert all(low <= expected <= high and expected - low < 1 for *_, expected, low, high in found[4:])


def test_earlier_forecasts_mostly_held(spark, small_dir):
    t = Tables(spark, small_dir)
    quarters = [dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1), dt.datetime(2024, 10, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 1), dt.datetime(2025, 7, 1)]
    made, actual = {}, {}
    for at in quarters:
        for r in history.revenue_forecast(t.subscriptions, t.plans, at).collect():
            actual[r.plan_tier, at] = r.current_mrr_usd
            ahead = (int(r.quarter[:4]) - at.year) * 4 + int(r.quarter[-1]) - (at.month - 1) // 3
            if quarters.index(at) + ahead < len(quarters) and r.plan_tier != "free":
                made[r.plan_tier, at, quarters[quarters.index(at) + ahead]] = r
    held = [r.low_mrr_usd <= actual[tier, end] <= r.high_mrr_usd for (tier, _, end), r in made.items()]
    assert len(held) > 40 and sum(held) / len(held) > 0.6
