"""Decision reports against plain computations over the same tables, dirty rows included."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnlens import jobs
from churnlens.functions.clock import DEFAULT_AS_OF, minus_months
from churnlens.operators import matching, risk
from churnlens.plans.output import job_root
from churnlens.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, small_dir):
    return small_dir.replace("sf0.001", request.param)


def half_up(value: float) -> float:
    return math.copysign(math.floor(abs(value) * 100 + 0.5 + 1e-9) / 100, value)


def test_first_year_of_each_channel(spark, small_dir):
    t = Tables(spark, small_dir)
    accounts = {a.customer_id: a for a in t.accounts.collect() if a.signup_date + dt.timedelta(365) <= dt.date(2025, 7, 1)}
    subs = {s.subscription_id: s for s in t.subscriptions.collect() if s.customer_id in accounts}
    count, usd, stayed = Counter(a.signup_source for a in accounts.values()), Counter(), defaultdict(set)
    for s in subs.values():
        a = accounts[s.customer_id]
        end = a.signup_date + dt.timedelta(365)
        if s.start_date <= end and (s.end_date is None or s.end_date > end):
            stayed[a.signup_source].add(s.customer_id)
    for i in t.billing_invoices.where("status = 'paid' and total_usd is not null").selectExpr("subscription_id", "total_usd", "to_date(issued_at) as day").collect():
        if i.subscription_id in subs:
            a = accounts[subs[i.subscription_id].customer_id]
            if a.signup_date <= i.day < a.signup_date + dt.timedelta(365):
                usd[a.signup_source] += i.total_usd
    found = {r.signup_source: r for r in jobs.channel_value_report(spark, small_dir).collect()}
    assert {s: (r.accounts, r.first_year_revenue_usd, r.retained_accounts) for s, r in found.items()} == {s: (n, usd[s], len(stayed[s])) for s, n in count.items()}
    assert all(r.retention_pct == half_up(100 * r.retained_accounts / r.accounts) for r in found.values())


def test_events_keep_their_number_and_get_the_plan_of_their_day(spark, data_dir):
    t = Tables(spark, data_dir)
    subs, tiers = defaultdict(list), {p.plan_id: p.plan_tier for p in t.plans.collect()}
    for s in t.subscriptions.collect():
        subs[s.customer_id].append(s)
    rows = jobs.events_on_running_plan(spark, data_dir).selectExpr("*", "to_date(ts) as day").collect()
    assert len(rows) == jobs.merged_events(spark, data_dir).count()
    for r in rows:
        fits = [s for s in subs[r.customer_id] if s.start_date <= r.day and (s.end_date is None or s.end_date > r.day)]
        best = max(fits, key=lambda s: (s.start_date, s.subscription_id), default=None)
        assert (r.subscription_id, r.plan_id, r.running_tier) == ((best.subscription_id, best.plan_id, tiers.get(best.plan_id)) if best else (None, None, None))


def test_orphans_find_their_account_and_no_clean_event_is_lost(spark, data_dir):
    t = Tables(spark, data_dir)
    known = {a.customer_id for a in t.accounts.select("customer_id").collect()}
    owner = {m.member_id: m.customer_id for m in t.team_members.collect() if m.customer_id in known}
    first = {}
    for e in sorted(jobs.typed_activity(spark, data_dir).collect(), key=lambda e: e.log_seq):
        own = e.customer_id in known
        customer = e.customer_id if own else owner.get(e.member_id)
        if customer is not None:
            first.setdefault((customer, e.ts, e.event_type), (e.log_seq, "event" if own else "member", e.feature or "general"))
    found = {(r.customer_id, r.ts, r.event_type): (r.log_seq, r.account_source, r.feature) for r in jobs.recover_orphan_events(spark, data_dir).collect()}
    assert found == first
    assert {(r.customer_id, r.ts, r.event_type) for r in jobs.merged_events(spark, data_dir).collect()} <= set(found)


def test_accounts_that_agree_twice_become_one(spark, data_dir):
    t = Tables(spark, data_dir)
    signals = [matching.duplicate_accounts(t.accounts, t.team_members), matching.same_contact_accounts(t.accounts), matching.similar_name_accounts(t.accounts)]
    votes = Counter(pair for s in signals for pair in {(r.id_1, r.id_2) for r in s.select("id_1", "id_2").collect()})
    accounts = [a.customer_id for a in t.accounts.collect()]
    root = {a: a for a in accounts}
    for (a, b), n in votes.items():
        if n > 1 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    found = jobs.account_consolidation(spark, data_dir).collect()
    assert {r.customer_id: r.merged_accounts for r in found} == Counter(root[a] for a in accounts)
    features = jobs.customer_features(spark, data_dir).collect()
    assert sum(r.ltv_usd for r in found) == sum(f.ltv_usd for f in features)
    for table, column in (("subscriptions", "subscriptions"), ("support_tickets", "tickets"), ("team_members", "members")):
        rows = getattr(t, table)
        assert sum(r[column] for r in found) == rows.where(rows.customer_id.isin(list(root))).count()
        assert spark.read.parquet(f"{job_root(spark, data_dir, 'account_consolidation')}/{table}").count() == rows.count()


def test_driver_tests_match_a_contingency_table(spark, small_dir):
    accounts = Tables(spark, small_dir).accounts.collect()
    found = {r.factor: r for r in jobs.churn_driver_ranking(spark, small_dir).collect()}
    assert len(found) == 6
    for name in ("signup_source", "industry", "plan_tier"):
        groups = Counter((None if a[name] is None else a[name].strip(" ").lower(), a.churned) for a in accounts)
        table = np.array([[groups[g, True], groups[g, False]] for g in {g for g, _ in groups}], float)
        expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
        r = found[name]
        assert (r.groups, r.dof) == (len(table), len(table) - 1)
        assert r.chi2 == pytest.approx(((table - expected) ** 2 / expected).sum()) and r.expected_cells_ok == (expected.min() >= 5)
        assert r.cramers_v == pytest.approx(math.sqrt(r.chi2 / len(accounts)))
    # Factors that the tests of single reports share.
    adoption = jobs.adoption_churn_test(spark, small_dir).first()
    assert (found["feature_adoption"].chi2, found["feature_adoption"].p_value) == pytest.approx((adoption.chi2, adoption.p_value))
    assert [r.driver_rank for r in sorted(found.values(), key=lambda r: -r.cramers_v)][0] == 1


def test_risk_is_the_penalized_optimum(spark, small_dir):
    """Newton's method in numpy reaches the same probabilities."""
    t, usage = Tables(spark, small_dir), jobs.customer_usage(spark, small_dir)
    at = lambda day: {r.customer_id: [float(r[m]) for m in risk.MEASURES] for r in risk.measures(t.accounts, t.subscriptions, t.support_tickets, usage, day).collect()}
    then, now = at(minus_months(DEFAULT_AS_OF, 6)), at(DEFAULT_AS_OF)
    x, y = np.array(list(then.values())), np.array([float(c not in now) for c in then])
    mean, spread = x.mean(0), x.std(0, ddof=1)
    design = lambda rows: np.hstack([(np.array(rows) - mean) / spread, np.ones((len(rows), 1))])
    a, w, penalty = design(x), np.zeros(5), np.diag([0.02] * 4 + [0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) / len(a) + penalty, a.T @ (p - y) / len(a) + penalty @ w)
    expected = dict(zip(now, 1 / (1 + np.exp(-design(list(now.values())) @ w))))
    found = {r.customer_id: r.churn_probability for r in jobs.churn_risk_scores(spark, small_dir).collect()}
    assert found == pytest.approx(expected, abs=1e-6)


def test_features_and_onboarding_count_each_account_once(spark, small_dir):
    t = Tables(spark, small_dir)
    accounts = {a.customer_id: a for a in t.accounts.collect()}
    users = defaultdict(set)
    for e in jobs.merged_events(spark, small_dir).collect():
        users[e.feature].add(e.customer_id)
    users.pop("general")
    found = {r.feature: r for r in jobs.feature_investment_report(spark, small_dir).collect()}
    assert {f: r.accounts for f, r in found.items()} == {f: len(u) for f, u in users.items()}
    assert all(r.churn_rate_pct == half_up(100 * sum(accounts[c].churned for c in users[f]) / len(users[f])) for f, r in found.items())

    steps = ("signup", "first_login", "workspace_created", "first_project", "invited_teammate")
    owner, stage = {m.member_id: m.customer_id for m in t.team_members.collect()}, Counter()
    for e in jobs.typed_onboarding(spark, small_dir).collect():
        if e.event_type in steps and e.member_id in owner:
            stage[owner[e.member_id]] = max(stage[owner[e.member_id]], steps.index(e.event_type) + 1)
    expected = Counter((a.signup_date.year, stage[c]) for c, a in accounts.items())
    assert {(r.signup_year, r.stage): r.accounts for r in jobs.onboarding_outcomes(spark, small_dir).collect()} == expected
