"""What lies behind a change: which groups of accounts or tickets a rising figure comes from.

A factor is something that accounts or tickets have, such as an industry or a
channel; its values are compared without case and outer spaces, and null is a value.
Rows are counted per account or value where they lie; only such counts are joined
and spread over the factors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.clock import DEFAULT_AS_OF, date_lit, minus_months, ts_lit
from churnlens.functions.rounding import pct_half_up

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _factors(**columns: Column | str) -> Column:
    """An array with ``(factor, value)`` for each column."""
    return F.array(*(F.struct(F.lit(name).alias("factor"), F.lower(F.trim(column)).alias("value")) for name, column in columns.items()))


def ticket_growth(tickets: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Per factor and value: tickets of the last ``months`` months and of those before, their accounts, and the change.

    A ticket counts once for each distinct word of its subject.  Tickets of unknown
    accounts have the account factors' null value.
    """
    since, before = ts_lit(minus_months(as_of, months)), ts_lit(minus_months(as_of, 2 * months))
    at = F.col("created_at")
    recent = tickets.where((at >= before) & (at < ts_lit(as_of))).withColumn("now", at >= since)
    counts = F.count_if(~F.col("now")).alias("previous"), F.count_if("now").alias("current")

    words = F.array_distinct(F.transform(F.regexp_extract_all("subject", F.lit(WORD), F.lit(0)), F.lower))
    by_word = F.transform(words, lambda word: F.struct(F.lit("subject_word").alias("factor"), word.alias("value")))
    own = F.concat(_factors(channel="channel", priority="priority"), F.coalesce(by_word, F.array()))
    of_tickets = recent.select("customer_id", "now", F.explode(own).alias("f")).groupBy("customer_id", "f").agg(*counts)

    known = accounts.select("customer_id", _factors(plan_tier="plan_tier", industry="industry", signup_year=F.year("signup_date").cast("string")).alias("own"))
    unknown = _factors(**dict.fromkeys(("plan_tier", "industry", "signup_year"), F.lit(None).cast("string")))
    per_account = recent.groupBy("customer_id").agg(*counts).join(known, "customer_id", "left")
    of_accounts = per_account.select("customer_id", F.explode(F.coalesce("own", unknown)).alias("f"), "previous", "current")

    having = lambda count: F.count_if(F.col("customer_id").isNotNull() & (F.col(count) > 0))
    found = of_tickets.unionByName(of_accounts).groupBy("f").agg(
        F.sum("previous").alias("previous_tickets"), F.sum("current").alias("tickets"),
        having("previous").alias("previous_accounts"), having("current").alias("accounts"),
    ).withColumn("change", F.col("tickets") - F.col("previous_tickets"))
    return found.select("f.*", "previous_tickets", "tickets", "previous_accounts", "accounts", "change", pct_half_up("change", "previous_tickets", 2).alias("change_pct"))


def churn_change(accounts: DataFrame, subscriptions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Per factor and value: how much of the change in churn comes from its own rate, and how much from its share of accounts.

    Churn is the part of the accounts with a running subscription at the start of
    ``months`` months that have none at their end; the last such period is compared with the
    one before.  The effects of a factor's values add up to the whole change, in
    percentage points; they are null if nobody was there at one of the starts.
    """
    days = [date_lit(minus_months(as_of, back)) for back in (2 * months, months, 0)]
    runs = [F.bool_or((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day))).alias(f"on_{i}") for i, day in enumerate(days)]
    present = accounts.join(subscriptions.groupBy("customer_id").agg(*runs), "customer_id").where("on_0 or on_1")
    own = _factors(signup_source="signup_source", industry="industry", plan_tier="plan_tier", signup_year=F.year("signup_date").cast("string"))
    groups = present.select("on_0", "on_1", "on_2", F.explode(own).alias("f")).groupBy("f.factor", "f.value").agg(
        F.count_if("on_0").alias("previous_accounts"), F.count_if(F.expr("on_0 and not on_1")).alias("previous_lost"),
        F.count_if("on_1").alias("accounts"), F.count_if(F.expr("on_1 and not on_2")).alias("lost"),
    )
    share = lambda part, whole: part / F.nullif(whole, F.lit(0))
    total = lambda count: F.sum(count).over(Window.partitionBy("factor"))  # a row for each value
    w0, w1 = share(F.col("previous_accounts"), total("previous_accounts")), share(F.col("accounts"), total("accounts"))
    r0, r1 = share(F.col("previous_lost"), F.col("previous_accounts")), share(F.col("lost"), F.col("accounts"))
    r0, r1 = F.coalesce(r0, r1), F.coalesce(r1, r0)
    overall = (share(total("previous_lost"), total("previous_accounts")) + share(total("lost"), total("accounts"))) / 2
    rounded = lambda effect: F.round(F.round(effect, 10), 4)  # first without the noise of binary fractions
    return groups.select(
        *groups.columns, rounded(50 * (w0 + w1) * (r1 - r0)).alias("rate_effect_pct"), rounded(100 * (w1 - w0) * ((r0 + r1) / 2 - overall)).alias("mix_effect_pct"))
