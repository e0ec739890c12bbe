"""Customer segmentation and per-account feature tables.

* Rule segments: first matching rule on churn status and merged activity.
* Customer features: one row per account from invoices, subscriptions and
  merged events, each aggregated per customer before the joins.
* K-means value segments: MLlib ``KMeans`` on five standardised measures,
  followed by Lloyd refinement steps until the assignment is stable, so
  every account is at least as close to its own cluster's mean as to any
  other cluster's.  Only the k cluster means (k x 5 numbers) and one row of
  column statistics ever reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.clock import DEFAULT_AS_OF, as_instant, date_lit, ts_lit
from churnlens.functions.rounding import pct_half_up, round_ratio
from churnlens.operators.cleaning import DEFAULT_FEATURE, valid_between
from churnlens.operators.revenue import active_mrr_snapshot

CHURNED = "Churned"
POWER = "Power Users"
CORE = "Core Users"
CASUAL = "Casual Users"
DORMANT = "Dormant / At Risk"

#: Value-segment labels in falling order of mean lifetime value.
VALUE_LABELS = ("Champions", "Engaged", "At-Risk", "New/Low")
#: Measures clustered by the value segmentation.
VALUE_MEASURES = ("ltv_usd", "tenure_days", "total_events", "distinct_features", "active_mrr_usd")


def activity_per_customer(merged: DataFrame, filler: str = DEFAULT_FEATURE) -> DataFrame:
    """``customer_id, total_events, unique_features, distinct_features`` over clean events.

    The accounts need not be joined yet: callers join these counts to them.
    ``unique_features`` counts the filler feature, ``distinct_features`` does not.
    """
    return merged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("feature").alias("unique_features"),
        F.count_distinct(F.when(F.col("feature") != filler, F.col("feature"))).alias("distinct_features"),
    )


def segment_rule(churned: Column, events: Column, features: Column) -> Column:
    return (
        F.when(churned, F.lit(CHURNED))
        .when((events > 5) & (features >= 3), F.lit(POWER))
        .when(events >= 2, F.lit(CORE))
        .when(events == 1, F.lit(CASUAL))
        .otherwise(F.lit(DORMANT))
    )


def rule_segments(accounts: DataFrame, merged: DataFrame) -> DataFrame:
    """One behavioural segment per account; accounts without events have zero counts."""
    return segments_by_activity(accounts, activity_per_customer(merged))


def segments_by_activity(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """:func:`rule_segments` from the output of :func:`activity_per_customer`."""
    act = activity.select("customer_id", "total_events", "unique_features")
    acc = accounts.select("customer_id", "plan_tier", "churned").join(act, "customer_id", "left")
    events = F.coalesce(F.col("total_events"), F.lit(0)).cast("long")
    features = F.coalesce(F.col("unique_features"), F.lit(0)).cast("long")
    return acc.select(
        "customer_id", "plan_tier", events.alias("total_events"), features.alias("unique_features"),
        segment_rule(F.col("churned"), events, features).alias("segment"),
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers per segment present and their share of all accounts, largest first."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.withColumn("_total", total).orderBy(F.col("customers").desc(), "segment").select(
        "segment", F.col("customers").cast("long"), pct_half_up("customers", "_total", 2).alias("share_pct")
    )


def paid_ltv_per_customer(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Sum of non-null paid invoice totals per customer, over every plan, known or not."""
    per_sub = invoices.where(F.col("status") == "paid").groupBy("subscription_id").agg(
        F.sum("total_usd").alias("paid")
    )
    return per_sub.join(subscriptions.select("subscription_id", "customer_id"), "subscription_id").groupBy(
        "customer_id"
    ).agg(F.sum("paid").alias("ltv_usd"))


def customer_features(accounts: DataFrame, subscriptions: DataFrame, invoices: DataFrame, merged: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One feature row per account: value, tenure, activity and current MRR; absent measures are 0."""
    return features_with_activity(accounts, subscriptions, invoices, activity_per_customer(merged), as_of)


def features_with_activity(accounts: DataFrame, subscriptions: DataFrame, invoices: DataFrame, activity: DataFrame,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """:func:`customer_features` from the output of :func:`activity_per_customer`."""
    ltv = paid_ltv_per_customer(invoices, subscriptions)
    act = activity.select("customer_id", "total_events", "distinct_features")
    mrr = active_mrr_snapshot(subscriptions).select("customer_id", "active_mrr_usd")
    acc = accounts.select(
        "customer_id", "company_name", "industry", "signup_source", "plan_tier", "churned", "nps_score", "signup_date"
    )
    joined = acc.join(ltv, "customer_id", "left").join(act, "customer_id", "left").join(mrr, "customer_id", "left")
    zero = F.lit(0).cast("decimal(22,2)")
    return joined.select(
        "customer_id", "company_name", "industry", "signup_source", "plan_tier", "churned",
        valid_between(F.col("nps_score")).alias("nps_score"),
        F.coalesce(F.col("ltv_usd"), zero).cast("decimal(22,2)").alias("ltv_usd"),
        F.datediff(date_lit(as_instant(as_of)), F.col("signup_date")).cast("int").alias("tenure_days"),
        F.coalesce(F.col("total_events"), F.lit(0)).cast("long").alias("total_events"),
        F.coalesce(F.col("distinct_features"), F.lit(0)).cast("long").alias("distinct_features"),
        F.coalesce(F.col("active_mrr_usd"), zero).cast("decimal(22,2)").alias("active_mrr_usd"),
    )


def segment_profile(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: customers, mean LTV (2 places), churn rate (2 places), mean tenure (1 place)."""
    joined = features.select("customer_id", "ltv_usd", "churned", "tenure_days").join(
        segments.select("customer_id", "segment"), "customer_id"
    )
    g = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("ltv_usd").alias("_ltv"),
        F.count_if(F.col("churned")).alias("_churned"),
        F.sum("tenure_days").alias("_tenure"),
    )
    return g.select(
        "segment", F.col("customers").cast("long"),
        round_ratio("_ltv", "customers", 1, 2).alias("avg_ltv_usd"),
        pct_half_up("_churned", "customers", 2).alias("churn_rate_pct"),
        round_ratio("_tenure", "customers", 1, 1).alias("avg_tenure_days"),
    )


def nps_by_segment(accounts: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: customers, valid NPS responses (0-10) and their mean (2 places, null if none)."""
    nps = valid_between(F.col("nps_score"))
    g = accounts.select("customer_id", "nps_score").join(segments.select("customer_id", "segment"), "customer_id")
    agg = g.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count(nps).alias("responses"), F.sum(nps).alias("_sum")
    )
    return agg.select(
        "segment", F.col("customers").cast("long"), F.col("responses").cast("long"),
        round_ratio("_sum", "responses", 1, 2).alias("avg_nps"),
    )


def account_health_report(features: DataFrame, segments: DataFrame, tickets: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30, min_tickets: int = 4) -> DataFrame:
    """Per account: value measures, rule segment, tickets in the last ``days`` and an outreach flag."""
    a = as_instant(as_of)
    recent = tickets.where(
        (F.col("created_at") >= ts_lit(a - dt.timedelta(days=days))) & (F.col("created_at") < ts_lit(a))
    ).groupBy("customer_id").agg(F.count(F.lit(1)).alias("recent_tickets"))
    joined = features.join(segments.select("customer_id", "segment"), "customer_id", "left").join(
        recent, "customer_id", "left"
    )
    recent_n = F.coalesce(F.col("recent_tickets"), F.lit(0)).cast("long")
    return joined.select(
        "customer_id", "segment", "ltv_usd", "tenure_days", "total_events", "active_mrr_usd",
        (F.col("active_mrr_usd") * 12).cast("decimal(24,2)").alias("arr_usd"),
        "nps_score", recent_n.alias("recent_tickets"),
        ((~F.col("churned")) & (recent_n >= min_tickets)).alias("needs_outreach"),
    )


# ---------------------------------------------------------------- k-means


def standardized_measures(features: DataFrame, measures=VALUE_MEASURES) -> DataFrame:
    """``customer_id, ltv_usd, z_<measure>...``: (x - mean) / sample stddev, 0 where the stddev is 0."""
    stats = features.agg(
        *[F.avg(F.col(m).cast("double")).alias(f"mu_{m}") for m in measures],
        *[F.stddev_samp(F.col(m).cast("double")).alias(f"sd_{m}") for m in measures],
    ).first()
    cols = []
    for m in measures:
        mu, sd = stats[f"mu_{m}"], stats[f"sd_{m}"]
        if sd is None or sd == 0 or mu is None:
            cols.append(F.lit(0.0).alias(f"z_{m}"))
        else:
            cols.append(((F.col(m).cast("double") - F.lit(mu)) / F.lit(sd)).alias(f"z_{m}"))
    return features.select("customer_id", F.col("ltv_usd").cast("double").alias("_ltv"), *cols)


def _nearest(centers: list[list[float]], zcols: list[str]) -> Column:
    """Index of the nearest centre by squared Euclidean distance (ties to the lowest index)."""
    dists = []
    for i, c in enumerate(centers):
        d = sum(((F.col(z) - F.lit(float(v))) * (F.col(z) - F.lit(float(v))) for z, v in zip(zcols, c)), F.lit(0.0))
        dists.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    return F.least(*dists).getField("i") if len(dists) > 1 else F.lit(0)


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 50,
                    labels=VALUE_LABELS) -> DataFrame:
    """Cluster accounts on the standardised value measures and label clusters by falling mean LTV.

    ``max_iter`` bounds the model that gives the starting centres.  From there,
    rounds go on until no account changes its cluster; a cluster left empty
    moves to the account farthest from its own centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # The column statistics, the model fit and every refinement round read the measures;
    # checkpointing them into the shared checkpoint folder runs the feature pipeline once
    # and survives executor loss.  The standardised columns are a cheap projection of it.
    measures = features.select("customer_id", *VALUE_MEASURES).checkpoint()
    if measures.isEmpty():
        return measures.select("customer_id", F.lit(0).alias("cluster"), F.lit("").alias("segment"))
    z = standardized_measures(measures)
    zcols = [f"z_{m}" for m in VALUE_MEASURES]
    vec = VectorAssembler(inputCols=zcols, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    before = None
    while True:
        # Both assignments are functions of the same row, so one aggregation gives the new means and how many accounts moved.
        assigned = z.withColumn("cluster", _nearest(centers, zcols))
        moved = F.lit(1) if before is None else F.count_if(F.col("cluster") != _nearest(before, zcols))
        means = assigned.groupBy("cluster").agg(moved.alias("moved"), *[F.avg(c).alias(c) for c in zcols]).collect()
        if not sum(r["moved"] for r in means):
            break
        by_id = {r["cluster"]: [r[c] for c in zcols] for r in means}
        before, centers = centers, [by_id.get(i, centers[i]) for i in range(len(centers))]
        empty = [i for i in range(len(centers)) if i not in by_id]
        if empty:
            own = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])[F.col("cluster")]
            away = sum(((F.col(c) - own[i]) ** 2 for i, c in enumerate(zcols)), F.lit(0.0))
            far = assigned.groupBy(*zcols).agg(F.max(away).alias("away")).where("away > 0").orderBy(F.desc("away"), *zcols).limit(len(empty)).collect()
            for i, row in zip(empty, far):
                centers[i] = [row[c] for c in zcols]
    order = assigned.groupBy("cluster").agg(F.avg("_ltv").alias("_mean_ltv"))
    ranked = order.withColumn(
        "_pos", F.row_number().over(Window.orderBy(
            F.col("_mean_ltv").desc(), "cluster"))
    )
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("_pos").cast("int"))
    return assigned.join(F.broadcast(ranked.select("cluster", label.alias("segment"))), "cluster").select(
        "customer_id", F.col("cluster").cast("int"), "segment"
    )
