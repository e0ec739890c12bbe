"""Reports that weigh where to invest: acquisition channels, product features, onboarding and churn drivers.

Events, invoices and tickets are summed per account where they lie; only such
sums, one row per account or smaller, are joined to the accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.clock import DEFAULT_AS_OF, date_lit, minus_months, ts_lit
from churnlens.functions.rounding import pct_half_up, round_ratio
from churnlens.functions.stats import chi_square_tail
from churnlens.operators.cleaning import DEFAULT_FEATURE
from churnlens.operators.funnel import STEPS
from churnlens.operators.revenue import active_mrr_snapshot


def channel_value(accounts: DataFrame, subscriptions: DataFrame, invoices: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Per signup source: revenue of the accounts' first ``days`` days, and how many stayed beyond them.

    Only accounts at least that old count, so channels are compared at equal
    age.  Revenue is what paid invoices total, credit notes included.  Invoices
    are summed per subscription and day before they meet the accounts.
    """
    old = accounts.where(F.date_add("signup_date", days) <= date_lit(as_of)).select("customer_id", "signup_source", "signup_date")
    owned = subscriptions.select("subscription_id", "customer_id", "start_date", "end_date").join(old, "customer_id")
    last = F.date_add("signup_date", days)
    stayed = owned.groupBy("customer_id").agg(
        F.bool_or((F.col("start_date") <= last) & (F.col("end_date").isNull() | (F.col("end_date") > last))).alias("stayed")
    )
    paid = invoices.where(F.col("status") == "paid").groupBy("subscription_id", F.to_date("issued_at").alias("day")).agg(F.sum("total_usd").alias("usd"))
    revenue = paid.join(owned, "subscription_id").where((F.col("day") >= F.col("signup_date")) & (F.col("day") < last)).groupBy("customer_id").agg(F.sum("usd").alias("usd"))
    per_source = old.join(stayed, "customer_id", "left").join(revenue, "customer_id", "left").groupBy("signup_source").agg(
        F.count("*").alias("accounts"),
        F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(28,2)").alias("first_year_revenue_usd"),
        F.count_if("stayed").alias("retained_accounts"),
    )
    return per_source.select(
        "signup_source", "accounts", "first_year_revenue_usd",
        round_ratio("first_year_revenue_usd", "accounts", 1, 2).alias("revenue_per_account_usd"),
        "retained_accounts", pct_half_up("retained_accounts", "accounts", 2).alias("retention_pct"),
    )


def feature_investment(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, retention: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF, filler: str = DEFAULT_FEATURE) -> DataFrame:
    """Per feature: accounts using it, in the last and the previous quarter too, their churn, revenue and users' return.

    ``usage`` holds clean events of any customer id, ``retention`` the rates of
    :func:`churnlens.operators.engagement.feature_retention`.  An account counts
    in full for each feature that it uses.
    """
    quarter, before = ts_lit(minus_months(as_of, 3)), ts_lit(minus_months(as_of, 6))
    ts = F.col("ts")
    used = usage.where(F.col("feature") != filler).groupBy("customer_id", "feature").agg(
        F.bool_or((ts >= quarter) & (ts < ts_lit(as_of))).alias("now"), F.bool_or((ts >= before) & (ts < quarter)).alias("earlier")
    )
    mrr = active_mrr_snapshot(subscriptions).select("customer_id", "active_mrr_usd")
    known = accounts.select("customer_id", "churned").join(mrr, "customer_id", "left")
    per_feature = used.join(known, "customer_id").groupBy("feature").agg(
        F.count("*").alias("accounts"), F.count_if("now").alias("quarter_accounts"), F.count_if("earlier").alias("previous_quarter_accounts"),
        F.count_if("churned").alias("churned"), F.coalesce(F.sum("active_mrr_usd"), F.lit(0)).cast("decimal(28,2)").alias("active_mrr_usd"),
    )
    everyone = accounts.agg(F.count("*")).scalar()
    return per_feature.join(retention.select("feature", "retention_rate_7d_pct"), "feature", "left").select(
        "feature", "accounts", pct_half_up(F.col("accounts"), everyone, 2).alias("adoption_pct"),
        "quarter_accounts", "previous_quarter_accounts",
        pct_half_up(F.col("quarter_accounts") - F.col("previous_quarter_accounts"), F.col("previous_quarter_accounts"), 2).alias("growth_pct"),
        "retention_rate_7d_pct", pct_half_up("churned", "accounts", 2).alias("churn_rate_pct"), "active_mrr_usd",
    )


def onboarding_outcomes(accounts: DataFrame, team_members: DataFrame, subscriptions: DataFrame, steps: DataFrame) -> DataFrame:
    """Churn and revenue per signup year and furthest onboarding step that anyone of the account reached.

    Stages run from 1, signing up, to 5, inviting a teammate; 0 is none of them.
    An account's people are those that ``team_members`` names.
    """
    position = F.array_position(F.array(*map(F.lit, STEPS)), F.col("event_type")).cast("int")
    reached = steps.select("member_id", position.alias("stage")).where("stage > 0").groupBy("member_id").agg(F.max("stage").alias("stage"))
    furthest = team_members.select("member_id", "customer_id").join(reached, "member_id").groupBy("customer_id").agg(F.max("stage").alias("stage"))
    mrr = active_mrr_snapshot(subscriptions).select("customer_id", "active_mrr_usd")
    rows = accounts.select("customer_id", F.year("signup_date").alias("signup_year"), "churned").join(furthest, "customer_id", "left").join(mrr, "customer_id", "left")
    return rows.groupBy("signup_year", F.coalesce("stage", F.lit(0)).alias("stage")).agg(
        F.count("*").alias("accounts"), F.count_if("churned").alias("churned_accounts"),
        F.coalesce(F.sum("active_mrr_usd"), F.lit(0)).cast("decimal(28,2)").alias("active_mrr_usd"),
    ).select("signup_year", "stage", "accounts", "churned_accounts", pct_half_up("churned_accounts", "accounts", 2).alias("churn_rate_pct"), "active_mrr_usd")


FACTORS = ("signup_source", "industry", "plan_tier", "team_type", "feature_adoption", "has_tickets")


def churn_drivers(accounts: DataFrame, team_members: DataFrame, tickets: DataFrame, usage: DataFrame) -> DataFrame:
    """Per factor: how strongly its groups of accounts differ in churn, by a chi-square test and Cramer's V.

    Texts are trimmed and lower-cased first, and null is a group.  As in the
    tests of single features, Yates' correction applies with one degree of
    freedom.  A factor that cannot be tested, for want of a second group or
    outcome, has a statistic of 0.
    """
    teams = team_members.groupBy("customer_id").agg((F.count_distinct("member_id") > 1).alias("team"))
    adopters = usage.where(F.col("feature") != DEFAULT_FEATURE).select("customer_id", F.lit(True).alias("adopter")).distinct()
    asked = tickets.select("customer_id", F.lit(True).alias("asked")).distinct()
    rows = accounts
    for found in (teams, adopters, asked):
        rows = rows.join(found, "customer_id", "left")
    texts = [F.lower(F.trim(F.col(c))) for c in FACTORS[:3]] + [F.coalesce(c, F.lit(False)).cast("string") for c in ("team", "adopter", "asked")]
    groups = rows.select("churned", F.explode(F.array(*(F.struct(F.lit(name).alias("factor"), text.alias("value")) for name, text in zip(FACTORS, texts)))).alias("f"))
    counts = groups.groupBy("f.factor", "f.value").agg(F.count("*").alias("n"), F.count_if("churned").alias("churned"))
    # The totals are a second, small aggregation: every expected count needs them.
    total, left = accounts.agg(F.count("*")).scalar(), accounts.agg(F.count_if("churned")).scalar()
    expected = [F.col("n") * share / F.col("total") for share in (F.col("left"), F.col("total") - F.col("left"))]
    apart = F.abs(F.col("churned") - expected[0])
    weight = F.when((F.col("left") > 0) & (F.col("left") < F.col("total")), 1 / F.nullif(expected[0], F.lit(0.0)) + 1 / F.nullif(expected[1], F.lit(0.0))).otherwise(0.0)
    yates = F.greatest(apart - 0.5, F.lit(0.0))
    tested = counts.withColumn("total", total).withColumn("left", left).groupBy("factor").agg(
        F.count("*").alias("groups"), F.sum(apart * apart * weight).alias("plain"), F.sum(yates * yates * weight).alias("corrected"),
        F.min(F.least(*expected)).alias("least"), F.max("total").alias("total"), F.max((F.col("left") > 0) & (F.col("left") < F.col("total"))).alias("both"),
    )
    all_factors = accounts.sparkSession.createDataFrame([(name,) for name in FACTORS], "factor string")
    dof = F.when(F.col("both"), F.col("groups") - 1).otherwise(0).cast("int")
    chi2 = F.when(F.col("dof") == 0, 0.0).when(F.col("dof") == 1, F.col("corrected")).otherwise(F.col("plain"))
    out = all_factors.join(tested, "factor", "left").withColumn("dof", dof).withColumn("chi2", chi2)
    strength = F.coalesce(F.sqrt(F.col("chi2") / F.col("total")), F.lit(0.0))
    return out.select(
        "factor", F.coalesce("groups", F.lit(0)).alias("groups"), "chi2", "dof", chi_square_tail(F.col("chi2"), F.col("dof")).alias("p_value"),
        F.coalesce(F.col("least") >= 5, F.lit(False)).alias("expected_cells_ok"), strength.alias("cramers_v"),
    ).withColumn("driver_rank", F.rank().over(Window.orderBy(F.desc("cramers_v"))))
