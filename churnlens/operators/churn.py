"""Churn breakdowns and significance tests over the account table.

Account-level reports aggregate once per group with map-side partial
aggregation; the per-group results are small (one row per source, industry
or feature) and are finished with windows or one-row joins over those small
tables only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.rounding import pct_half_up, round_ratio
from churnlens.functions.stats import ALPHA, chi_square_columns, expected_cells_ok
from churnlens.operators.cleaning import DEFAULT_FEATURE, valid_between
from churnlens.operators.revenue import active_mrr_snapshot


def churn_by(accounts: DataFrame, column: str) -> DataFrame:
    """Per distinct ``column`` value as stored (null is a group): customers, churned, rate, gap to the best.

    ``gap_to_best_pts`` is the unrounded rate minus the lowest unrounded
    group rate, evaluated exactly as ``(c_i n_b - c_b n_i) / (n_i n_b) * 100``.
    """
    g = accounts.groupBy(column).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churned")).alias("churned_customers")
    )
    best = F.min_by(F.struct("churned_customers", "customers"),
                    F.col("churned_customers") / F.col("customers")).over(Window.partitionBy())
    g = g.withColumn("_best", best)
    cb, nb = F.col("_best.churned_customers"), F.col("_best.customers")
    ci, ni = F.col("churned_customers"), F.col("customers")
    gap_num = ci.cast("decimal(38,0)") * nb - cb.cast("decimal(38,0)") * ni
    gap_den = ni.cast("decimal(38,0)") * nb
    return g.select(
        column,
        F.col("customers").cast("long"),
        F.col("churned_customers").cast("long"),
        pct_half_up("churned_customers", "customers", 2).alias("churn_rate_pct"),
        round_ratio(gap_num, gap_den, 100, 2).alias("gap_to_best_pts"),
    )


def churn_by_source(accounts: DataFrame) -> DataFrame:
    return churn_by(accounts, "signup_source")


def churn_by_industry(accounts: DataFrame) -> DataFrame:
    return churn_by(accounts, "industry")


def kpi_cube(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """KPI cards for every industry x signup-source filter, with subtotals and the grand total.

    ``grouping_level`` is Spark's ``grouping_id()``: 0 for a pair, 1 for an
    industry over all sources, 2 for a source over all industries, 3 for the
    total; a null at level 0 is a real null group.
    """
    mrr = active_mrr_snapshot(subscriptions).select("customer_id", "active_mrr_usd")
    acc = accounts.select("customer_id", "industry", "signup_source", "churned", "nps_score").join(
        mrr, "customer_id", "left"
    )
    nps = valid_between(F.col("nps_score"))
    cube = acc.cube("industry", "signup_source").agg(
        F.grouping_id().alias("grouping_level"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churned")).alias("churned_customers"),
        F.sum("active_mrr_usd").alias("_mrr"),
        F.sum(nps).alias("_nps_sum"),
        F.count(nps).alias("_nps_n"),
    )
    return cube.select(
        "industry", "signup_source", F.col("grouping_level").cast("int"),
        F.col("customers").cast("long"), F.col("churned_customers").cast("long"),
        pct_half_up("churned_customers", "customers", 2).alias("churn_rate_pct"),
        F.coalesce(F.col("_mrr"), F.lit(0)).cast("decimal(18,2)").alias("active_mrr_usd"),
        round_ratio("_nps_sum", "_nps_n", 1, 2).alias("avg_nps"),
    )


def solo_vs_team_churn(accounts: DataFrame, team_members: DataFrame) -> DataFrame:
    """Churn of accounts with at most one distinct team member ('solo') against the rest ('team')."""
    sizes = team_members.groupBy("customer_id").agg(F.count_distinct("member_id").alias("_members"))
    acc = accounts.select("customer_id", "churned").join(sizes, "customer_id", "left")
    solo = F.coalesce(F.col("_members"), F.lit(0)) <= 1
    row = acc.agg(
        F.count_if(solo).alias("s_n"), F.count_if(solo & F.col("churned")).alias("s_c"),
        F.count_if(~solo).alias("t_n"), F.count_if(~solo & F.col("churned")).alias("t_c"),
    )
    groups = F.array(
        F.struct(F.lit("solo").alias("team_type"), F.col("s_n").alias("customers"), F.col("s_c").alias("churned_customers")),
        F.struct(F.lit("team").alias("team_type"), F.col("t_n").alias("customers"), F.col("t_c").alias("churned_customers")),
    )
    return row.select(F.explode(groups).alias("g")).select(
        "g.team_type", F.col("g.customers").cast("long").alias("customers"),
        F.col("g.churned_customers").cast("long").alias("churned_customers"),
        pct_half_up("g.churned_customers", "g.customers", 2).alias("churn_rate_pct"),
    )


COUNT_COLUMNS = ("n_used_churned", "n_used_retained", "n_unused_churned", "n_unused_retained")
TEST_COLUMNS = ("chi2", "dof", "p_value", "min_expected", "reject_null")


def _test_select(alpha: float) -> list:
    a, b, c, d = (F.col(x) for x in COUNT_COLUMNS)
    cols = chi_square_columns(a, b, c, d, alpha)
    return [F.col(x).cast("long").alias(x) for x in COUNT_COLUMNS] + [cols[k].alias(k) for k in TEST_COLUMNS]


def _usage_counts(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """One row of the four cell counts; ``users`` holds distinct ``customer_id`` of users."""
    flagged = accounts.select("customer_id", "churned").join(
        users.withColumn("_used", F.lit(True)), "customer_id", "left"
    )
    used = F.coalesce(F.col("_used"), F.lit(False))
    return flagged.agg(
        F.count_if(used & F.col("churned")).alias("n_used_churned"),
        F.count_if(used & ~F.col("churned")).alias("n_used_retained"),
        F.count_if(~used & F.col("churned")).alias("n_unused_churned"),
        F.count_if(~used & ~F.col("churned")).alias("n_unused_retained"),
    )


def feature_churn_test(accounts: DataFrame, merged: DataFrame, feature: str = "sso_integration",
                       alpha: float = ALPHA) -> DataFrame:
    """Chi-square test of using ``feature`` (any merged event with it) against churn, over all accounts."""
    users = merged.where(F.col("feature") == feature).select("customer_id").distinct()
    return _usage_counts(accounts, users).select(*_test_select(alpha))


def adoption_churn_test(accounts: DataFrame, merged: DataFrame, alpha: float = ALPHA,
                        filler: str = DEFAULT_FEATURE) -> DataFrame:
    """As :func:`feature_churn_test` for use of any feature other than the filler, plus both churn rates."""
    users = merged.where(F.col("feature") != filler).select("customer_id").distinct()
    counts = _usage_counts(accounts, users)
    a, b, c, d = (F.col(x) for x in COUNT_COLUMNS)
    return counts.select(
        *_test_select(alpha),
        pct_half_up(a, a + b, 2).alias("churn_rate_users_pct"),
        pct_half_up(c, c + d, 2).alias("churn_rate_nonusers_pct"),
        expected_cells_ok(a, b, c, d).alias("expected_cells_ok"),
    )


def feature_churn_test_by_feature(accounts: DataFrame, merged: DataFrame, alpha: float = ALPHA,
                                  filler: str = DEFAULT_FEATURE) -> DataFrame:
    """One chi-square test row per distinct real feature, each over all accounts.

    Users per feature come from distinct ``(customer, feature)`` pairs; the
    unused cells are the account totals minus the used cells, so the
    accounts table is scanned once for all features.
    """
    acc = accounts.select("customer_id", "churned")
    pairs = merged.where(F.col("feature") != filler).select("customer_id", "feature").distinct()
    used = pairs.join(acc, "customer_id").groupBy("feature").agg(
        F.count_if(F.col("churned")).alias("n_used_churned"),
        F.count_if(~F.col("churned")).alias("n_used_retained"),
    )
    totals = acc.agg(F.count_if(F.col("churned")).alias("_c"), F.count_if(~F.col("churned")).alias("_r"))
    # The account totals ride along as one extra row of the small per-feature table and are
    # spread to every feature row by a window over that table (one row per feature).
    stacked = used.unionByName(totals, allowMissingColumns=True)
    everything = Window.partitionBy()
    spread = stacked.select(
        "feature", "n_used_churned", "n_used_retained",
        F.max("_c").over(everything).alias("_c"), F.max("_r").over(everything).alias("_r"),
        F.col("_c").isNotNull().alias("_totals_row"),
    ).where(~F.col("_totals_row"))
    counts = spread.select(
        "feature", "n_used_churned", "n_used_retained",
        (F.col("_c") - F.col("n_used_churned")).alias("n_unused_churned"),
        (F.col("_r") - F.col("n_used_retained")).alias("n_unused_retained"),
    )
    return counts.select("feature", *_test_select(alpha))


def ticket_burst_before_churn(accounts: DataFrame, subscriptions: DataFrame, tickets: DataFrame,
                              window_days: int = 30, more_than: int = 3, factor: int = 2) -> DataFrame:
    """Per churned account: support tickets just before it left, against its earlier ticket rate.

    An account's churn date is the latest ``end_date`` of its subscriptions,
    for accounts flagged ``churned`` none of whose subscriptions is still
    running (accounts without one are skipped).  ``recent_tickets`` counts
    tickets created in ``[churn date - window_days, churn date)``, the churn
    date read as midnight UTC; ``earlier_tickets`` those from the signup date
    up to that window.  ``earlier_monthly_rate`` is ``earlier_tickets`` per
    ``window_days`` days of the time between signup and the window (null when
    that time is not positive) and ``burst_ratio`` is ``recent_tickets`` over
    that rate (null when the rate is null or 0), both half away from zero to
    2 places.  ``burst`` is true when there are more than ``more_than``
    recent tickets and they are at least ``factor`` times the earlier rate
    (or there was no earlier time to compare with).

    Subscriptions are reduced to one row per customer before they meet the
    accounts, and tickets to one row per customer and day.
    """
    ends = subscriptions.groupBy("customer_id").agg(
        F.max("end_date").alias("churn_date"), F.count_if(F.col("end_date").isNull()).alias("_running"),
    ).where((F.col("_running") == 0) & F.col("churn_date").isNotNull())
    churned = (
        accounts.where(F.col("churned")).select("customer_id", "company_name", "signup_date")
        .join(ends.select("customer_id", "churn_date"), "customer_id")
    )
    window_start = F.date_sub(F.col("churn_date"), window_days)
    keys = ["customer_id", "signup_date", "churn_date"]
    day = F.col("day")
    per_day = tickets.groupBy("customer_id", F.to_date("created_at").alias("day")).agg(F.count("*").alias("tickets"))
    counts = per_day.join(churned.select(*keys).distinct(), "customer_id").groupBy(*keys).agg(
        F.sum(F.when((day >= window_start) & (day < F.col("churn_date")), F.col("tickets"))).alias("recent"),
        F.sum(F.when((day >= F.col("signup_date")) & (day < window_start), F.col("tickets"))).alias("earlier"),
    )
    out = churned.join(counts, keys, "left")
    recent = F.coalesce(F.col("recent"), F.lit(0)).cast("long")
    earlier = F.coalesce(F.col("earlier"), F.lit(0)).cast("long")
    span = F.datediff(window_start, F.col("signup_date"))
    rate = F.when(span > 0, round_ratio(earlier * window_days, span, 1, 2))
    ratio = F.when((span > 0) & (earlier > 0), round_ratio(recent * span, earlier * window_days, 1, 2))
    burst = (recent > more_than) & (
        (span <= 0) | (recent * span >= F.lit(factor) * earlier * window_days)
    )
    return out.select(
        "customer_id", "company_name", "churn_date", recent.alias("recent_tickets"),
        earlier.alias("earlier_tickets"), rate.alias("earlier_monthly_rate"), ratio.alias("burst_ratio"),
        burst.alias("burst"),
    )
