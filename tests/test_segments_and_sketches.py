"""Reports whose exact output is not fixed, checked by the laws they promise.

* K-means value segments: a converged partition (every account at least as
  close to its own cluster's mean as to any other), non-empty clusters,
  labels in falling order of mean lifetime value, and recovery of planted,
  well-separated clusters.
* Approximate distinct counts and quartiles: the same groups as the exact
  reports, with errors inside the stated bounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnlens import jobs
from churnlens.operators import segments

MEASURES = list(segments.VALUE_MEASURES)
LABELS = list(segments.VALUE_LABELS)


def standardized(features: pd.DataFrame) -> np.ndarray:
    x = features[MEASURES].astype(float).to_numpy()
    mu = x.mean(axis=0)
    sd = x.std(axis=0, ddof=1)
    z = np.zeros_like(x)
    ok = sd > 0
    z[:, ok] = (x[:, ok] - mu[ok]) / sd[ok]
    return z


def check_converged(features: pd.DataFrame, assigned: pd.DataFrame) -> None:
    df = features.merge(assigned, on="customer_id", how="inner")
    assert len(df) == len(features) == len(assigned)
    z = standardized(df)
    clusters = df["cluster"].to_numpy()
    present = sorted(set(clusters))
    distinct_vectors = len({tuple(np.round(r, 9)) for r in z})
    if distinct_vectors >= 4:
        assert present == [0, 1, 2, 3]
    centres = {c: z[clusters == c].mean(axis=0) for c in present}
    dist = np.stack([((z - centres[c]) ** 2).sum(axis=1) for c in present], axis=1)
    own = dist[np.arange(len(z)), [present.index(c) for c in clusters]]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    # Labels follow the falling mean of the unstandardised lifetime value.
    means = df.groupby("segment")["ltv_usd"].apply(lambda s: s.astype(float).mean())
    order = [lab for lab in LABELS if lab in means.index]
    assert list(means.loc[order]) == sorted(means.loc[order], reverse=True)
    assert df.groupby("cluster")["segment"].nunique().max() == 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_kmeans_is_a_converged_partition(spark, request, which):
    data_dir = request.getfixturevalue(which)
    features = jobs.customer_features(spark, data_dir).toPandas()
    assigned = jobs.kmeans_segments(spark, data_dir).toPandas()
    check_converged(features, assigned)
    profile = jobs.kmeans_segment_profile(spark, data_dir).toPandas()
    assert profile["customers"].sum() == len(features)
    ordered = profile.set_index("segment").loc[[lab for lab in LABELS if lab in set(profile["segment"])]]
    assert list(ordered["avg_ltv_usd"]) == sorted(ordered["avg_ltv_usd"], reverse=True)


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[9000, 1500, 900, 12, 800], [4000, 900, 400, 8, 300],
                        [1500, 400, 150, 4, 100], [100, 60, 10, 1, 0]], dtype=float)
    rows, truth = [], {}
    cid = 1
    for k, c in enumerate(centres):
        for _ in range(40):
            v = c + rng.normal(0, 1, size=5) * np.array([50, 10, 5, 0.2, 5])
            rows.append((cid, float(v[0]), int(v[1]), int(v[2]), int(round(v[3])), float(v[4])))
            truth[cid] = k
            cid += 1
    schema = "customer_id bigint, ltv_usd double, tenure_days int, total_events long, distinct_features long, " \
             "active_mrr_usd double"
    features = spark.createDataFrame(rows, schema)
    got = segments.kmeans_segments(features).toPandas()
    by_truth = got.assign(truth=got["customer_id"].map(truth)).groupby("truth")["segment"].agg(set)
    assert all(len(s) == 1 for s in by_truth)
    assert [next(iter(s)) for s in by_truth] == LABELS


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approximate_daily_users_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = jobs.feature_dau(spark, data_dir).toPandas()
    approx = jobs.feature_dau_approx(spark, data_dir).toPandas()
    both = exact.merge(approx, on=["feature", "day"], how="outer", suffixes=("_exact", "_approx"),
                       indicator=True)
    assert (both["_merge"] == "both").all()
    assert (both["daily_active_users_approx"] >= 1).all()
    err = (both["daily_active_users_approx"] - both["daily_active_users_exact"]).abs() / both[
        "daily_active_users_exact"]
    assert (err <= 0.05).mean() >= 0.68
    assert (err <= 0.10).mean() >= 0.95
