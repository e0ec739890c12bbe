"""Revenue and subscription reports: plan health, lifetime value, plan changes, growth, churn, MRR.

Conventions shared by the reports:

* Spark chooses every join by the size that it measures; ``plans`` is a price
  list of a handful of rows.
* Facts are aggregated before they are joined (invoices per subscription,
  tickets per customer), so a join never multiplies raw rows.
* Ratios are rounded from exact counts and sums (``functions.rounding``).
* Month series are built from per-month deltas and a running sum over the
  small ``(tier, month)`` table, not by testing every subscription against
  every month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.clock import DEFAULT_AS_OF, as_instant, date_lit, minus_months, month_text, ts_lit
from churnlens.functions.rounding import pct_half_up, round_ratio
from churnlens.operators.ranking import rank_desc_nulls_first

ACTIVE = "active"
CANCELLED = "cancelled"


def _plans(plans: DataFrame, *cols: str) -> DataFrame:
    return plans.select(*cols)


# ---------------------------------------------------------------- plan health


def plan_health(plans: DataFrame, subscriptions: DataFrame, tickets: DataFrame,
                as_of: dt.datetime = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Per plan: active customers, mean MRR of active subscriptions, monthly ticket rate.

    A ticket created on or after ``as_of - months`` counts once for each active
    subscription of its customer on the plan.  The rate is
    ``tickets / months / active_customers`` to 4 places (null without active
    customers); the mean MRR is to 2 places (0 without active subscriptions).
    """
    since = minus_months(as_instant(as_of), months)
    active = subscriptions.where(F.col("status") == ACTIVE).select("plan_id", "customer_id", "mrr_usd")
    per_plan = active.groupBy("plan_id").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("mrr_usd").alias("mrr_sum"),
        F.count("mrr_usd").alias("mrr_n"),
    )
    recent = (
        tickets.where(F.col("created_at") >= ts_lit(since))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    ticket_load = active.join(recent, "customer_id").groupBy("plan_id").agg(F.sum("tickets").alias("tickets"))
    out = (
        plans.select("plan_id", "plan_name", "monthly_price_usd")
        .join(per_plan, "plan_id", "left")
        .join(ticket_load, "plan_id", "left")
    )
    customers = F.coalesce(F.col("active_customers"), F.lit(0)).cast("long")
    return out.orderBy("monthly_price_usd", "plan_id").select(
        "plan_name",
        customers.alias("active_customers"),
        F.coalesce(round_ratio("mrr_sum", "mrr_n", 1, 2), F.lit(0.0)).alias("avg_monthly_revenue"),
        round_ratio(F.coalesce(F.col("tickets"), F.lit(0)), customers * months, 1, 4).alias(
            "support_ticket_rate_per_month"
        ),
    )


# ------------------------------------------------------------- lifetime value


def paid_ltv(invoices: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """``customer_id, plan_tier, ltv``: sum of paid invoice totals per customer and tier.

    Invoices are summed per subscription first (map-side combine), so the
    join with subscriptions moves one row per subscription.
    """
    per_sub = (
        invoices.where(F.col("status") == "paid")
        .groupBy("subscription_id")
        .agg(F.sum("total_usd").alias("paid"))
    )
    return (
        per_sub.join(subscriptions.select("subscription_id", "customer_id", "plan_id"), "subscription_id")
        .join(_plans(plans, "plan_id", "plan_tier"), "plan_id")
        .groupBy("customer_id", "plan_tier")
        .agg(F.sum("paid").cast("decimal(22,2)").alias("ltv"))
    )


def ltv_rank(invoices: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Paid lifetime value per (customer, tier), its rank in the tier and its gap to the tier mean.

    Ranks: descending, null first, ties share a rank and leave gaps.  The tier
    mean is over non-null values; the gap is ``(ltv - mean) / mean * 100``
    from the unrounded mean, i.e. ``(n * ltv - sum) / sum * 100``, null when
    the mean is 0.
    """
    ltv = paid_ltv(invoices, subscriptions, plans)
    tier = ltv.groupBy("plan_tier").agg(F.sum("ltv").alias("tier_sum"), F.count("ltv").alias("tier_n"))
    ranked = rank_desc_nulls_first(ltv, "plan_tier", "ltv", "ltv_rank")
    out = ranked.join(tier, "plan_tier")
    gap_num = F.col("tier_n").cast("decimal(20,0)") * F.col("ltv") - F.col("tier_sum")
    return out.select(
        "customer_id",
        "plan_tier",
        "ltv",
        F.col("ltv_rank").cast("long"),
        round_ratio("tier_sum", "tier_n", 1, 2).alias("tier_avg_ltv"),
        round_ratio(gap_num, "tier_sum", 100, 2).alias("pct_diff_from_tier_avg"),
    )


# ------------------------------------------------------------- plan changes


def plan_change_history(subscriptions: DataFrame) -> DataFrame:
    """Every subscription with a predecessor in its customer's history, with the MRR direction.

    History order is ``start_date`` then ``subscription_id``, over all statuses.
    A customer's chain is short, so a window per customer is cheap.
    """
    w = Window.partitionBy("customer_id").orderBy("start_date", "subscription_id")
    prev = subscriptions.select(
        "subscription_id", "customer_id", "plan_id", "mrr_usd", "start_date",
        F.lag("subscription_id").over(w).alias("previous_subscription_id"),
        F.lag("plan_id").over(w).alias("previous_plan_id"),
        F.lag("mrr_usd").over(w).alias("previous_mrr_usd"),
    ).where(F.col("previous_subscription_id").isNotNull())
    change = (
        F.when(F.col("mrr_usd").isNull() | F.col("previous_mrr_usd").isNull(), "unknown")
        .when(F.col("mrr_usd") > F.col("previous_mrr_usd"), "upgrade")
        .when(F.col("mrr_usd") < F.col("previous_mrr_usd"), "downgrade")
        .otherwise("same")
    )
    return prev.select(
        "subscription_id", "customer_id", "previous_subscription_id", "previous_plan_id", "plan_id",
        F.col("start_date").alias("change_date"), "previous_mrr_usd", "mrr_usd", change.alias("change_type"),
    )


def downgrades_after_tickets(subscriptions: DataFrame, tickets: DataFrame, accounts: DataFrame,
                             plans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                             recent_days: int = 90, lookback_days: int = 30,
                             min_tickets: int = 4) -> DataFrame:
    """Recent downgrades whose customer opened at least ``min_tickets`` tickets just before.

    A downgrade is a strict fall in MRR from the previous subscription (any
    status, even on the same plan) starting on or after ``as_of - recent_days``.
    Tickets count in ``[start - lookback_days, start)`` with the start date read
    as midnight UTC, counted per downgrade so same-day downgrades stay apart.
    The ticket count is an equi-join on the customer with a range condition,
    followed by a count, never a correlated nested loop.
    """
    cut = as_instant(as_of) - dt.timedelta(days=recent_days)
    changes = plan_change_history(subscriptions)
    downs = changes.where(
        (F.col("change_date") >= date_lit(cut)) & (F.col("change_type") == "downgrade")
    ).select("subscription_id", "customer_id", "previous_plan_id", "plan_id", "change_date")
    window_start = cut - dt.timedelta(days=lookback_days)
    recent_tickets = tickets.where(F.col("created_at") >= ts_lit(window_start)).select("customer_id", "created_at")
    start_ts = F.col("change_date").cast("timestamp")
    joined = downs.join(recent_tickets, "customer_id").where(
        (F.col("created_at") >= start_ts - F.make_dt_interval(F.lit(lookback_days)))
        & (F.col("created_at") < start_ts)
    )
    counts = joined.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("n"))
    kept = downs.join(counts.where(F.col("n") >= min_tickets), "subscription_id")
    prev_p = _plans(plans, F.col("plan_id").alias("previous_plan_id"), F.col("plan_name").alias("previous_plan"))
    cur_p = _plans(plans, "plan_id", F.col("plan_name").alias("current_plan"))
    return (
        kept.join(accounts.select("customer_id", "company_name"), "customer_id")
        .join(prev_p, "previous_plan_id")
        .join(cur_p, "plan_id")
        .select("customer_id", "company_name", "previous_plan", "current_plan",
                F.col("change_date").alias("downgrade_date"))
    )


# ------------------------------------------------------------ growth and churn


def growth_and_churn(subscriptions: DataFrame, plans: DataFrame, periods: int = 3, factor: int = 2) -> DataFrame:
    """Monthly new subscriptions per tier, growth, same-month churn, its rolling mean and a spike flag.

    Only months with starts appear; "previous" is the previous row of the
    tier.  The churn rate of a month is ``churned / new`` where churned means
    cancelled and ended in the month it started.  The rolling mean averages
    the rates of this and up to ``periods - 1`` earlier rows and is evaluated
    as an exact rational, so the flag ``rate > factor * rolling`` has no
    rounding noise (equality is ``Normal``).
    """
    month = F.trunc("start_date", "month")
    churned = (F.col("status") == CANCELLED) & (F.trunc("end_date", "month") == month)
    monthly = (
        subscriptions.join(_plans(plans, "plan_id", "plan_tier"), "plan_id")
        .groupBy(month.alias("m"), "plan_tier")
        .agg(F.count(F.lit(1)).alias("new"), F.count_if(churned).alias("churned"))
    )
    w = Window.partitionBy("plan_tier").orderBy("m")
    cols = {"prev_new": F.lag("new").over(w)}
    for i in range(periods):
        cols[f"a{i}"] = F.lag("churned", i).over(w).cast("decimal(38,0)")
        cols[f"b{i}"] = F.lag("new", i).over(w).cast("decimal(38,0)")
    monthly = monthly.withColumns(cols)
    # rolling = sum_i(a_i / b_i) / k  ==  (sum_i a_i * prod_{j != i} b_j) / (k * prod_j b_j), over present rows
    present = [F.col(f"b{i}").isNotNull() for i in range(periods)]
    b_or_1 = [F.coalesce(F.col(f"b{i}"), F.lit(1).cast("decimal(38,0)")) for i in range(periods)]
    prod_b = b_or_1[0]
    for b in b_or_1[1:]:
        prod_b = prod_b * b
    num = F.lit(0).cast("decimal(38,0)")
    for i in range(periods):
        others = F.lit(1).cast("decimal(38,0)")
        for j in range(periods):
            if j != i:
                others = others * b_or_1[j]
        num = num + F.when(present[i], F.col(f"a{i}") * others).otherwise(F.lit(0).cast("decimal(38,0)"))
    k = sum((F.when(p, 1).otherwise(0) for p in present), F.lit(0))
    den = prod_b * k
    flag = (num > 0) & (F.col("a0") * den > F.lit(factor) * num * F.col("b0"))
    return monthly.orderBy("plan_tier", "m").select(
        month_text(F.col("m")).alias("month"),
        "plan_tier",
        F.col("new").cast("long").alias("new_subscriptions"),
        round_ratio(F.col("new") - F.col("prev_new"), "prev_new", 100, 2).alias("mom_growth_rate_pct"),
        round_ratio("churned", "new", 100, 2).alias("current_churn_rate_pct"),
        round_ratio(num, den, 100, 2).alias("rolling_3mo_churn_rate_pct"),
        F.when(flag, F.lit(f"FLAG: Exceeds {factor}x Avg")).otherwise(F.lit("Normal")).alias("churn_flag"),
    )


def _month_calendar(keys: DataFrame, first_month: Column, last_month: dt.date) -> DataFrame:
    """Rows ``(keys..., m)`` for every month from ``first_month`` to ``last_month`` per key row."""
    seq = F.sequence(first_month, date_lit(last_month), F.expr("INTERVAL 1 MONTH"))
    return keys.withColumn("m", F.explode(seq))


def _last_report_month(as_of: dt.datetime) -> dt.date:
    """Month before the one containing ``as_of`` when ``as_of`` is a month start, else that month."""
    a = as_instant(as_of)
    first = dt.date(a.year, a.month, 1)
    if a == dt.datetime(a.year, a.month, 1, tzinfo=dt.timezone.utc):
        return minus_months(dt.datetime(a.year, a.month, 1), 1).date()
    return first


def _delta(month: Column, active: int, new: int, cancel: int) -> Column:
    return F.struct(month.alias("m"), F.lit(active).alias("d_active"), F.lit(new).alias("d_new"),
                    F.lit(cancel).alias("d_cancel"))


def active_base_churn(subscriptions: DataFrame, plans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Conventional monthly churn per tier: cancellations / (active at month start + new).

    Every month from the earliest start month to the last full month before
    ``as_of`` is present for every tier.  End dates after ``as_of`` count as
    not ended.  A subscription is active at the start of month ``m`` when it
    started before ``m`` and had not ended before ``m``: it adds +1 from the
    month after its start month and -1 from the month after its end month.
    """
    last = _last_report_month(as_of)
    asof_d = date_lit(as_of)
    subs = subscriptions.join(_plans(plans, "plan_id", "plan_tier"), "plan_id").select(
        "plan_tier", "status", "start_date",
        F.when(F.col("end_date") <= asof_d, F.col("end_date")).alias("end_date"),
    )
    sm = F.trunc("start_date", "month")
    em = F.trunc("end_date", "month")
    starts_active = F.add_months(sm, 1)
    stops_active = F.add_months(em, 1)
    ever_active = F.col("end_date").isNull() | (em > sm)
    deltas = (
        subs.select(
            "plan_tier",
            F.explode(
                F.array(
                    _delta(sm, 0, 1, 0),
                    _delta(F.when(ever_active, starts_active), 1, 0, 0),
                    _delta(F.when(ever_active, stops_active), -1, 0, 0),
                    _delta(F.when(F.col("status") == CANCELLED, em), 0, 0, 1),
                )
            ).alias("e"),
        )
        .where(F.col("e.m").isNotNull())
        .groupBy("plan_tier", F.col("e.m").alias("m"))
        .agg(F.sum("e.d_active").alias("d_active"), F.sum("e.d_new").alias("new"), F.sum("e.d_cancel").alias("cancel"))
    )
    tiers = subs.groupBy("plan_tier").agg(F.min(sm).alias("tier_first"))
    tiers = tiers.withColumn("first", F.min("tier_first").over(Window.partitionBy()))
    calendar = _month_calendar(tiers.select("plan_tier", "first"), F.col("first"), last).select("plan_tier", "m")
    # Deltas before the first month cannot exist: every start month is >= first.
    series = calendar.join(deltas, ["plan_tier", "m"], "full").where(F.col("m") <= date_lit(last))
    run = Window.partitionBy("plan_tier").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    series = series.withColumn("active", F.sum(F.coalesce(F.col("d_active"), F.lit(0))).over(run))
    new = F.coalesce(F.col("new"), F.lit(0)).cast("long")
    cancel = F.coalesce(F.col("cancel"), F.lit(0)).cast("long")
    return series.orderBy("plan_tier", "m").select(
        month_text(F.col("m")).alias("month"),
        "plan_tier",
        F.col("active").cast("long").alias("active_at_start"),
        new.alias("new_subscriptions"),
        cancel.alias("cancellations"),
        round_ratio(cancel, F.col("active") + new, 100, 2).alias("churn_rate_pct"),
    )


def _counted_months(as_of: dt.datetime) -> tuple[Column, Column, Column]:
    """``(begin, stop, valid)`` month columns of a subscription's month-end counting.

    A subscription counts at the end of month ``m`` (cut: the month's last
    day, or ``as_of`` if earlier) when ``start_date <= cut`` and ``end_date``
    is null or after the cut.  It counts from ``begin`` (the first month
    whose cut is on or after the start) up to, not including, ``stop`` (the
    first month whose cut is on or after the end); ``valid`` is false when it
    never counts at any month end.
    """
    cut_d = date_lit(as_of)

    def cut_of(m: Column) -> Column:
        return F.least(F.last_day(m), cut_d)

    sm = F.trunc("start_date", "month")
    em = F.trunc("end_date", "month")
    stop = F.when(cut_of(em) >= F.col("end_date"), em).otherwise(F.add_months(em, 1))
    begin = F.when(cut_of(sm) >= F.col("start_date"), sm).otherwise(F.add_months(sm, 1))
    valid = F.col("end_date").isNull() | (stop > begin)
    return begin, stop, valid


def mrr_trend(subscriptions: DataFrame, plans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per month: new subscriptions, month-end MRR (plan price when MRR is missing) and its change.

    A subscription counts at month end ``cut`` (the month's last day, or
    ``as_of`` if earlier) when it started on or before ``cut`` and had not
    ended by then.  MRR is added in the start month and removed in the month
    in which ``end_date > cut`` stops holding, then summed cumulatively.
    """
    from churnlens.operators.cleaning import impute_mrr

    a = as_instant(as_of)
    last = _last_report_month(a)
    subs = impute_mrr(subscriptions, plans).select("start_date", "end_date", "mrr_usd")
    sm = F.trunc("start_date", "month")
    begin, stop, valid = _counted_months(a)
    mrr = F.coalesce(F.col("mrr_usd"), F.lit(0).cast("decimal(12,2)"))
    zero = F.lit(0).cast("decimal(12,2)")
    deltas = (
        subs.select(
            F.explode(
                F.array(
                    F.struct(sm.alias("m"), zero.alias("d_mrr"), F.lit(1).alias("d_new")),
                    F.struct(F.when(valid, begin).alias("m"), mrr.alias("d_mrr"), F.lit(0).alias("d_new")),
                    F.struct(F.when(valid & F.col("end_date").isNotNull(), stop).alias("m"), (-mrr).alias("d_mrr"),
                             F.lit(0).alias("d_new")),
                )
            ).alias("e")
        )
        .where(F.col("e.m").isNotNull())
        .groupBy(F.col("e.m").alias("m"))
        .agg(F.sum("e.d_mrr").alias("d_mrr"), F.sum("e.d_new").alias("new"))
    )
    first = subs.agg(F.min(sm).alias("first"))
    calendar = _month_calendar(first, F.col("first"), last).select("m")
    series = calendar.join(deltas, "m", "full").where(F.col("m") <= date_lit(last))
    run = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    series = series.withColumn("mrr", F.sum(F.coalesce(F.col("d_mrr"), zero)).over(run).cast("decimal(22,2)"))
    return series.orderBy("m").select(
        month_text(F.col("m")).alias("month"),
        F.coalesce(F.col("new"), F.lit(0)).cast("long").alias("new_subscriptions"),
        F.col("mrr").alias("month_end_mrr_usd"),
        (F.col("mrr") - F.lag("mrr").over(Window.orderBy("m"))).cast("decimal(22,2)").alias("mrr_change_usd"),
    )


def mrr_movements(subscriptions: DataFrame, plans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monthly recurring-revenue bridge: how month-end MRR moved, by kind of movement.

    Each customer's MRR at a month end is the sum of the MRR of its counted
    subscriptions (counting and MRR as in :func:`mrr_trend`).  Between two
    consecutive month ends a customer's change is one movement:

    * ``new``: from zero to positive, never positive at an earlier month end;
    * ``reactivation``: from zero to positive after an earlier positive month end;
    * ``expansion`` / ``contraction``: positive to a higher / lower positive value;
    * ``churned``: positive to zero (the previous MRR is lost).

    Per month from the earliest start month to the last full month before
    ``as_of``: the five movement totals, ``net_mrr_change_usd`` (new +
    reactivation + expansion - contraction - churned, which equals the
    change of ``month_end_mrr_usd``), ``month_end_mrr_usd`` and
    ``paying_customers`` (customers with positive MRR at the month end).
    MRR values are assumed non-negative.

    A customer's MRR changes only in months where one of its subscriptions
    starts or stops counting, so the work is per (customer, change month):
    subscription deltas are summed per customer and month (a partial
    aggregation), and a running sum over each customer's handful of change
    months gives its MRR before and after every change.  Only the small
    per-month totals are laid over the calendar.
    """
    from churnlens.operators.cleaning import impute_mrr

    a = as_instant(as_of)
    last = _last_report_month(a)
    subs = impute_mrr(subscriptions, plans).select("customer_id", "start_date", "end_date", "mrr_usd")
    begin, stop, valid = _counted_months(a)
    money = "decimal(22,2)"
    zero = F.lit(0).cast(money)
    mrr = F.coalesce(F.col("mrr_usd"), F.lit(0)).cast(money)
    changes = (
        subs.select(
            "customer_id",
            F.explode(F.array(
                F.struct(F.when(valid, begin).alias("m"), mrr.alias("d")),
                F.struct(F.when(valid & F.col("end_date").isNotNull(), stop).alias("m"), (-mrr).alias("d")),
            )).alias("e"),
        )
        .where(F.col("e.m").isNotNull())
        .groupBy("customer_id", F.col("e.m").alias("m"))
        .agg(F.sum("e.d").cast(money).alias("d"))
    )
    per_customer = Window.partitionBy("customer_id").orderBy("m")
    steps = (
        changes.withColumn("cur", F.sum("d").over(per_customer.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("prev", F.coalesce(F.lag("cur").over(per_customer), zero))
        .withColumn("was_paying", F.coalesce(
            F.max((F.col("cur") > 0).cast("int")).over(per_customer.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)) == 1)
        .where(F.col("m") <= date_lit(last))
    )
    cur, prev = F.col("cur"), F.col("prev")
    starts_paying = (prev <= 0) & (cur > 0)
    stops_paying = (prev > 0) & (cur <= 0)
    monthly = steps.groupBy("m").agg(
        F.sum(F.when(starts_paying & ~F.col("was_paying"), cur)).alias("new"),
        F.sum(F.when(starts_paying & F.col("was_paying"), cur)).alias("reactivation"),
        F.sum(F.when((prev > 0) & (cur > prev), cur - prev)).alias("expansion"),
        F.sum(F.when((prev > 0) & (cur > 0) & (cur < prev), prev - cur)).alias("contraction"),
        F.sum(F.when(stops_paying, prev)).alias("churned"),
        F.sum(F.when(starts_paying, 1).when(stops_paying, -1).otherwise(0)).alias("d_paying"),
    )
    first = subs.agg(F.min(F.trunc("start_date", "month")).alias("first"))
    calendar = _month_calendar(first, F.col("first"), last).select("m")
    kinds = ("new", "reactivation", "expansion", "contraction", "churned")
    series = calendar.join(monthly, "m", "left").select(
        "m", *[F.coalesce(F.col(k), zero).cast(money).alias(k) for k in kinds],
        F.coalesce(F.col("d_paying"), F.lit(0)).alias("d_paying"),
    )
    net = F.col("new") + F.col("reactivation") + F.col("expansion") - F.col("contraction") - F.col("churned")
    # The calendar holds one row per month, so these running sums see only a few hundred rows.
    run = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    series = series.withColumn("net", net.cast(money))
    return series.orderBy("m").select(
        month_text(F.col("m")).alias("month"),
        *[F.col(k).alias(f"{k}_mrr_usd") for k in kinds],
        F.col("net").alias("net_mrr_change_usd"),
        F.sum("net").over(run).cast(money).alias("month_end_mrr_usd"),
        F.sum("d_paying").over(run).cast("long").alias("paying_customers"),
    )


def signup_cohort_retention(accounts: DataFrame, subscriptions: DataFrame,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of each signup-month cohort that holds a running subscription at each later month end.

    A cohort is the accounts whose ``signup_date`` falls in one calendar
    month.  An account is active at a month end when one of its
    subscriptions counts there (started on or before the cut and not ended
    by it, as in :func:`mrr_trend`; any status).  One row per cohort and
    month from the signup month to the last full month before ``as_of``:
    ``months_since_signup`` (0 for the signup month), ``cohort_size``,
    ``active_accounts`` and ``retention_pct`` (half away from zero, 2
    places).  Subscriptions of unknown accounts are ignored.

    Each subscription becomes +1 at the month it starts counting and -1 at
    the month it stops; a running sum over each account's few change months
    says when the account turns active or inactive, and only those turns are
    summed per (cohort, month) and laid over the small cohort calendar.
    """
    a = as_instant(as_of)
    last = _last_report_month(a)
    begin, stop, valid = _counted_months(a)
    cohort = accounts.select("customer_id", F.trunc("signup_date", "month").alias("cohort"))
    subs = subscriptions.join(cohort, "customer_id").select("customer_id", "cohort", "start_date", "end_date")
    changes = (
        subs.select(
            "customer_id", "cohort",
            F.explode(F.array(
                F.struct(F.when(valid, begin).alias("m"), F.lit(1).alias("d")),
                F.struct(F.when(valid & F.col("end_date").isNotNull(), stop).alias("m"), F.lit(-1).alias("d")),
            )).alias("e"),
        )
        .where(F.col("e.m").isNotNull())
        .groupBy("customer_id", "cohort", F.col("e.m").alias("m"))
        .agg(F.sum("e.d").alias("d"))
    )
    per_account = Window.partitionBy("customer_id", "cohort").orderBy("m")
    running = changes.withColumn("cur", F.sum("d").over(per_account.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn("prev", F.coalesce(F.lag("cur").over(per_account), F.lit(0)))
    turns = (
        running.where(F.col("m") <= date_lit(last))
        .select("cohort", "m", F.when((F.col("prev") <= 0) & (F.col("cur") > 0), 1)
                .when((F.col("prev") > 0) & (F.col("cur") <= 0), -1).otherwise(0).alias("turn"))
        .groupBy("cohort", "m").agg(F.sum("turn").alias("turn"))
    )
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    calendar = _month_calendar(sizes.where(F.col("cohort") <= date_lit(last)), F.col("cohort"), last)
    # Turns before the signup month carry into it: the running sum starts from the earliest turn.
    early = (
        turns.join(sizes.select("cohort"), "cohort").where(F.col("m") < F.col("cohort"))
        .groupBy("cohort").agg(F.sum("turn").alias("carried"))
    )
    series = (
        calendar.join(turns, ["cohort", "m"], "left").join(early, "cohort", "left")
        .select("cohort", "m", "cohort_size",
                F.coalesce(F.col("turn"), F.lit(0)).alias("turn"), F.coalesce(F.col("carried"), F.lit(0)).alias("carried"))
    )
    run = Window.partitionBy("cohort").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    active = (F.sum("turn").over(run) + F.col("carried")).cast("long")
    series = series.withColumn("active_accounts", active)
    return series.orderBy("cohort", "m").select(
        month_text(F.col("cohort")).alias("cohort_month"),
        F.months_between(F.col("m"), F.col("cohort")).cast("int").alias("months_since_signup"),
        F.col("cohort_size").cast("long"),
        "active_accounts",
        pct_half_up("active_accounts", "cohort_size", 2).alias("retention_pct"),
    )


def net_revenue_retention(accounts: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Per signup-month cohort: recurring revenue kept ``months`` later, with and without expansion.

    A customer's MRR at a month end is counted as in :func:`mrr_movements`.
    ``start_mrr_usd`` sums the cohort's MRR at the end of its signup month
    and ``mrr_after_usd`` the same accounts' MRR ``months`` month ends later.
    ``net_retention_pct`` is their ratio x 100; ``gross_retention_pct``
    caps each account at its starting MRR, so it shows losses only (both
    half away from zero to 2 places, null without starting MRR).  Cohorts
    whose later month end is after the last full month before ``as_of`` are
    not reported yet.

    Each subscription adds its MRR to the two probe month ends it counts at,
    so the work is one pass over the subscriptions, a per-account and a
    per-cohort aggregation; no account-by-month grid is built.
    """
    from churnlens.operators.cleaning import impute_mrr

    a = as_instant(as_of)
    last = _last_report_month(a)
    money = "decimal(22,2)"
    begin, stop, valid = _counted_months(a)
    cohort = accounts.select("customer_id", F.trunc("signup_date", "month").alias("cohort"))
    subs = impute_mrr(subscriptions, plans).join(cohort, "customer_id")
    mrr = F.coalesce(F.col("mrr_usd"), F.lit(0)).cast(money)

    def counted_at(m: Column) -> Column:
        return valid & (begin <= m) & (F.col("end_date").isNull() | (stop > m))

    later = F.add_months(F.col("cohort"), months)
    per_account = subs.groupBy("customer_id", "cohort").agg(
        F.sum(F.when(counted_at(F.col("cohort")), mrr).otherwise(F.lit(0).cast(money))).alias("m0"),
        F.sum(F.when(counted_at(later), mrr).otherwise(F.lit(0).cast(money))).alias("m1"),
    )
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts"))
    per_cohort = per_account.groupBy("cohort").agg(
        F.sum("m0").alias("m0"), F.sum("m1").alias("m1"), F.sum(F.least("m0", "m1")).alias("kept"),
    )
    out = sizes.where(F.add_months(F.col("cohort"), months) <= date_lit(last)).join(per_cohort, "cohort", "left")
    zero = F.lit(0).cast(money)
    m0 = F.coalesce(F.col("m0"), zero).cast(money)
    m1 = F.coalesce(F.col("m1"), zero).cast(money)
    kept = F.coalesce(F.col("kept"), zero).cast(money)
    return out.orderBy("cohort").select(
        month_text(F.col("cohort")).alias("cohort_month"),
        F.col("accounts").cast("long"),
        m0.alias("start_mrr_usd"),
        m1.alias("mrr_after_usd"),
        round_ratio(m1, m0, 100, 2).alias("net_retention_pct"),
        round_ratio(kept, m0, 100, 2).alias("gross_retention_pct"),
    )


#: Invoice statuses whose value is reported separately, in output order.
INVOICE_STATUSES = ("paid", "failed", "refunded", "pending")


def invoice_collection_health(invoices: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Per calendar month of issue and plan tier: invoice value billed, paid, failed, refunded, pending.

    An invoice's tier is the tier of its subscription's plan (the smallest
    plan id when a subscription id repeats); invoices of unknown
    subscriptions or plans fall under ``unknown``.  ``billed_usd`` sums the
    non-null totals of every invoice that is not ``void`` (credit notes
    included); each status column sums the totals of that status.
    ``collection_rate_pct`` is paid over billed x 100, half away from zero
    to 2 places, null when nothing was billed.  Months and tiers without
    invoices are absent.

    Subscriptions are reduced to one plan per id before the join, so the
    join never multiplies invoices; the output is one small aggregate.
    """
    money = "decimal(22,2)"
    plan_of = subscriptions.groupBy("subscription_id").agg(F.min("plan_id").alias("plan_id"))
    tiers = invoices.join(plan_of, "subscription_id", "left").join(_plans(plans, "plan_id", "plan_tier"), "plan_id", "left")
    total, status = F.col("total_usd"), F.col("status")
    agg = tiers.groupBy(
        F.date_format("issued_at", "yyyy-MM").alias("month"),
        F.coalesce(F.col("plan_tier"), F.lit("unknown")).alias("plan_tier"),
    ).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(F.when(~status.eqNullSafe("void"), total)).alias("billed_usd"),
        *[F.sum(F.when(status == st, total)).alias(f"{st}_usd") for st in INVOICE_STATUSES],
        F.count_if(status == "failed").alias("failed_invoices"),
    )
    amounts = ["billed_usd", *[f"{st}_usd" for st in INVOICE_STATUSES]]
    return agg.select(
        "month", "plan_tier", F.col("invoices").cast("long"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(money).alias(c) for c in amounts],
        F.col("failed_invoices").cast("long"),
        round_ratio(F.coalesce(F.col("paid_usd"), F.lit(0)), "billed_usd", 100, 2).alias("collection_rate_pct"),
    )


# ------------------------------------------------------------ current revenue


def active_mrr_snapshot(subscriptions: DataFrame) -> DataFrame:
    """Per customer with an active subscription: their count, summed stored MRR and ARR (12 x MRR)."""
    agg = (
        subscriptions.where(F.col("status") == ACTIVE)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("active_subscriptions"), F.sum("mrr_usd").alias("mrr"))
    )
    mrr = F.coalesce(F.col("mrr"), F.lit(0)).cast("decimal(22,2)")
    return agg.select(
        "customer_id",
        F.col("active_subscriptions").cast("long"),
        mrr.alias("active_mrr_usd"),
        (mrr * 12).cast("decimal(24,2)").alias("arr_usd"),
    )


def high_ticket_accounts(tickets: DataFrame, subscriptions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                         days: int = 30, min_tickets: int = 4) -> DataFrame:
    """Customers with at least ``min_tickets`` tickets in ``[as_of - days, as_of)`` and their ARR at risk."""
    a = as_instant(as_of)
    recent = (
        tickets.where((F.col("created_at") >= ts_lit(a - dt.timedelta(days=days))) & (F.col("created_at") < ts_lit(a)))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("recent_tickets"))
        .where(F.col("recent_tickets") >= min_tickets)
    )
    snap = active_mrr_snapshot(subscriptions).select("customer_id", "active_mrr_usd", "arr_usd")
    zero = F.lit(0).cast("decimal(22,2)")
    return recent.join(snap, "customer_id", "left").select(
        "customer_id",
        F.col("recent_tickets").cast("long"),
        F.coalesce("active_mrr_usd", zero).cast("decimal(22,2)").alias("active_mrr_usd"),
        F.coalesce("arr_usd", zero).cast("decimal(24,2)").alias("arr_usd"),
    )


def at_risk_arr_summary(high_ticket: DataFrame) -> DataFrame:
    """One row: high-ticket accounts, those with revenue, and their total ARR."""
    return high_ticket.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("arr_usd") > 0).alias("accounts_with_revenue"),
        F.coalesce(F.sum("arr_usd"), F.lit(0)).cast("decimal(28,2)").alias("total_arr_usd"),
    )


def ticket_volume_trend(tickets: DataFrame) -> DataFrame:
    """Monthly ticket count and raising accounts, with change against the preceding calendar month.

    The comparison joins each month to the month before it, so a gap month
    gives a null change rather than comparing with an older month.
    """
    monthly = tickets.groupBy(F.trunc(F.col("created_at").cast("date"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("customer_id").alias("accounts")
    )
    prev = monthly.select(F.add_months("m", 1).alias("m"), F.col("tickets").alias("prev_tickets"))
    return monthly.join(prev, "m", "left").orderBy("m").select(
        month_text(F.col("m")).alias("month"),
        F.col("tickets").cast("long"),
        F.col("accounts").cast("long"),
        round_ratio(F.col("tickets") - F.col("prev_tickets"), "prev_tickets", 100, 2).alias("mom_change_pct"),
    )
