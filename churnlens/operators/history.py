"""Accounts month by month, and what their revenue is heading for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.clock import DEFAULT_AS_OF, date_lit, minus_months, month_text
from churnlens.operators.cleaning import impute_mrr

_MONEY = "decimal(22,2)"


def _month(time: str) -> Column:
    return F.trunc(time, "month").alias("month")


def _each_month(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")


def month_ends(subscriptions: DataFrame, plans: DataFrame, last: dt.datetime) -> DataFrame:
    """Each subscription at every month end that it ran on, up to the month of ``last``, with its MRR and tier.

    A missing MRR is the plan's price.  A subscription of an unknown plan has no tier.
    """
    priced = impute_mrr(subscriptions, plans).join(plans.select("plan_id", "plan_tier"), "plan_id", "left")
    first = F.trunc("start_date", "month")
    until = F.least(F.add_months(F.trunc("end_date", "month"), -1), F.trunc(date_lit(last), "month"))
    ran = priced.withColumn("first", first).withColumn("until", until).where("first <= until")
    return ran.select("customer_id", "subscription_id", "start_date", "mrr_usd", "plan_tier", _each_month(F.col("first"), F.col("until")))


def monthly_history(accounts: DataFrame, subscriptions: DataFrame, plans: DataFrame, invoices: DataFrame, tickets: DataFrame,
                    team_members: DataFrame, usage: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A row for every account and month from its signup to the last full month before ``as_of``, quiet months included.

    Revenue and tier are those of the month's end, invoices, tickets and events those of the
    month, and members those who had joined by its end.  Everything is summed per
    account and month first, so a busy account is one row a month in each join.  ``usage`` holds clean
    events with their ``member_id``.
    """
    last, month = minus_months(as_of, 1), ["customer_id", "month"]
    newest = F.max(F.struct("start_date", "subscription_id", "plan_tier"))
    revenue = month_ends(subscriptions, plans, last).groupBy(*month).agg(F.sum("mrr_usd").alias("month_end_mrr_usd"), newest["plan_tier"].alias("running_tier"))
    billed = invoices.where("status = 'paid'").groupBy("subscription_id", _month("issued_at")).agg(F.sum("total_usd").alias("usd"))
    paid = billed.join(subscriptions.select("subscription_id", "customer_id"), "subscription_id").groupBy(*month).agg(F.sum("usd").alias("paid_usd"))
    asked = tickets.groupBy("customer_id", _month("created_at")).agg(F.count("*").alias("tickets"))
    by_member = usage.groupBy("customer_id", _month("ts"), "member_id").agg(F.count("*").alias("n"))
    active = by_member.groupBy(*month).agg(F.sum("n").alias("events"), F.count("member_id").alias("active_members"))

    joined = team_members.groupBy("customer_id", _month("joined_at")).agg(F.count("*").alias("n"))
    team = joined.groupBy("customer_id").agg(F.collect_list(F.struct("month", "n")).alias("joined"))  # an entry for each month at most
    members = F.aggregate(F.filter("joined", lambda j: j["month"] <= F.col("month")), F.lit(0).cast("long"), lambda total, j: total + j["n"])
    since = F.trunc("signup_date", "month")
    rows = accounts.where(since <= date_lit(last)).join(team, "customer_id", "left").select("customer_id", "joined", _each_month(since, F.trunc(date_lit(last), "month")))
    rows = rows.select("customer_id", "month", F.coalesce(members, F.lit(0)).alias("members"))
    for part in (revenue, paid, asked, active):
        rows = rows.join(part, month, "left")
    count, money = (lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)), (lambda name: F.coalesce(name, F.lit(0)).cast(_MONEY).alias(name))
    return rows.select(
        "customer_id", month_text(F.col("month")).alias("month"), money("month_end_mrr_usd"), "running_tier", money("paid_usd"),
        count("tickets"), count("members"), count("events"), count("active_members"))


def revenue_forecast(subscriptions: DataFrame, plans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 6, within: float = 0.8) -> DataFrame:
    """Per tier and each of the next four quarters: MRR expected at its end, with a low and a high estimate.

    MRR is taken to go on growing as it did in the last ``months`` months.  The range comes from how
    far such forecasts were off before: for every earlier month the same forecast is made
    and compared with what came, relative to the MRR of that month, and the range is as wide as ``within``
    of these errors.  It is null where none can be compared yet.  No estimate is below zero.
    Subscriptions of unknown plans are the null tier.
    """
    last = minus_months(as_of, 1)
    sums = month_ends(subscriptions, plans, last).groupBy("plan_tier", "month").agg(F.sum("mrr_usd").alias("mrr"))
    calendar = sums.groupBy("plan_tier").agg(F.min("month").alias("first")).select(F.col("plan_tier").alias("tier"), _each_month(F.col("first"), F.trunc(date_lit(last), "month")).alias("at"))
    series = calendar.join(sums, F.col("tier").eqNullSafe(F.col("plan_tier")) & (F.col("at") == F.col("month")), "left")
    series = series.select("tier", "at", F.coalesce("mrr", F.lit(0)).cast("double").alias("mrr"))

    to_end = 3 - last.month % 3 if last.month % 3 else 3  # months to the end of the first quarter that is not over
    in_order = Window.partitionBy("tier").orderBy("at")  # a row for each month
    growth = (F.col("mrr") - F.lag("mrr", months).over(in_order)) / months
    forecasts = []
    for ahead in range(to_end, to_end + 12, 3):
        end, expected = minus_months(last, -ahead), F.col("mrr") + ahead * growth
        error = F.abs(F.lead("mrr", ahead).over(in_order) - expected) / F.nullif("mrr", F.lit(0.0))
        forecasts.append(F.struct(F.lit(f"{end.year}-Q{end.month // 3}").alias("quarter"), F.coalesce(expected, "mrr").alias("expected"), error.alias("error")))
    found = series.select("tier", "at", "mrr", F.array(*forecasts).alias("all")).withColumn("f", F.explode("all")).groupBy("tier", "f.quarter").agg(
        F.max_by("mrr", "at").alias("now"), F.max_by("f.expected", "at").alias("expected"), F.percentile("f.error", within).alias("error"))
    margin = F.col("error") * F.col("now")
    usd = lambda value, name: F.when(value.isNotNull(), F.greatest(value, F.lit(0.0))).cast(_MONEY).alias(name)
    return found.select(
        F.col("tier").alias("plan_tier"), "quarter", usd(F.col("now"), "current_mrr_usd"), usd(F.col("expected"), "expected_mrr_usd"),
        usd(F.col("expected") - margin, "low_mrr_usd"), usd(F.col("expected") + margin, "high_mrr_usd"))
