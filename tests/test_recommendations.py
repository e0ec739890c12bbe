"""Recommended features, against comparing every two accounts."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from churnlens import jobs
from churnlens.operators.recommendations import feature_recommendations
from churnlens.sources.tables import Tables


def expected(accounts: list, events: list, chosen: set) -> set[tuple]:
    used = defaultdict(set)
    for r in events:
        if r.feature != "general":
            used[r.customer_id].add(r.feature)
    out = set()
    for i, account in enumerate(accounts):
        if account.customer_id not in chosen:
            continue
        own, counts, peers = used[account.customer_id], defaultdict(int), 0
        for j, other in enumerate(accounts):
            if i != j and used[other.customer_id] >= own:
                peers += 1
                for feature in used[other.customer_id] - own:
                    counts[feature] += 1
        for rank, (feature, n) in enumerate(sorted(counts.items(), key=lambda item: (-item[1], item[0])), 1):
            share = (Decimal(100 * n) / peers).quantize(Decimal("0.01"), ROUND_HALF_UP)
            out.add((account.customer_id, account.contact_email, feature, peers, n, float(share), rank))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_recommendations_equal_comparing_all_accounts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    chosen = {r.customer_id for r in jobs.rule_segments(spark, data_dir).where("segment = 'Core Users'").collect()}
    accounts = Tables(spark, data_dir).accounts.select("customer_id", "contact_email").collect()
    events = jobs.customer_usage(spark, data_dir).collect()
    found = [tuple(r) for r in jobs.feature_recommendations(spark, data_dir).collect()]
    assert found and len(set(found)) == len(found)
    assert set(found) == expected(accounts, events, chosen)


def test_an_account_without_features_has_all_others_as_peers(spark):
    # Invented: account 1 only logged in; 2 and 3 use features, one of them with an empty name.
    accounts = spark.createDataFrame([(i, None, "free", False) for i in (1, 2, 3, 4)], "customer_id int, contact_email string, plan_tier string, churned boolean")
    events = spark.createDataFrame([(1, "general"), (1, "general"), (2, ""), (2, "a"), (3, "a")], "customer_id int, feature string")
    found = {tuple(r) for r in feature_recommendations(accounts, events).collect()}
    assert found == {(1, None, "a", 3, 2, 66.67, 1), (1, None, "", 3, 1, 33.33, 2)}
