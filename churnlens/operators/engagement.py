"""Product-usage reports over typed activity events.

Inputs are typed events (``sources.documents.ingest_activity``); repeats are
kept unless a report says otherwise.  A "session" is one event document.  A
null member id is a real group value ("unknown user"), never dropped.

Scale notes: every report is a hash aggregation with map-side partial
aggregation, so a hot member or customer (one account can hold a tenth of all
events) is collapsed before the shuffle.  Feature retention joins each event
to its (user, feature) first-use row; adaptive execution splits the hot
partitions of that join.  Exact quartiles use the bounded order-statistic
helper in ``operators.ranking`` instead of one in-memory map per tier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.clock import DEFAULT_AS_OF, as_instant, date_lit, minus_months, ts_lit
from churnlens.functions.rounding import pct_half_even, pct_half_up
from churnlens.operators.ranking import exact_percentiles, positions_of_counts

UNKNOWN_TIER = "unknown"
FEATURE_CLICK = "feature_click"


def _tier() -> F.Column:
    return F.coalesce(F.col("subscription_tier"), F.lit(UNKNOWN_TIER))


def weekly_sessions(events: DataFrame, iso_year: bool = False) -> DataFrame:
    """Mean events per active user-week, per tier (unrounded).

    The week key is the calendar year of ``ts`` with its ISO week number
    (2024-12-30 falls in (2024, 1)); ``iso_year=True`` uses the ISO
    week-numbering year instead.  The mean is ``sum / count`` of exact
    integers, divided once.
    """
    year = F.extract(F.lit("YEAROFWEEK"), F.col("ts")) if iso_year else F.year("ts")
    per_week = events.groupBy(
        _tier().alias("tier"), "member_id", year.alias("y"), F.weekofyear("ts").alias("w")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_week.groupBy("tier").agg(
        (F.sum("n").cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_sessions_per_user_week")
    )


def session_percentiles(events: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of non-null session duration per tier, with the count of durations used.

    ``exact=True`` interpolates linearly between order statistics;
    ``exact=False`` returns values from the data within ``1 / accuracy`` of
    the exact rank (``percentile_approx``), in one pass with bounded memory.
    """
    rows = events.where(F.col("session_duration_sec").isNotNull()).select(
        _tier().alias("tier"), F.col("session_duration_sec").alias("d")
    )
    if exact:
        out = exact_percentiles(rows, "tier", "d", (0.25, 0.5, 0.75), ("p25", "p50", "p75"))
        return out.select("tier", F.col("n").alias("durations"), "p25", "p50", "p75")
    agg = rows.groupBy("tier").agg(
        F.count(F.lit(1)).alias("durations"),
        F.percentile_approx("d", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select("tier", "durations", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def feature_clicks(events: DataFrame) -> DataFrame:
    """``feature_click`` events with a feature (no default applied)."""
    return events.where((F.col("event_type") == FEATURE_CLICK) & F.col("feature").isNotNull())


def feature_retention(events: DataFrame, after_hours: int = 24, within_days: int = 7) -> DataFrame:
    """Per feature: users, users who used it again in ``(first + after_hours, first + within_days]``, rate.

    ``first`` is the user's earliest use of that feature; users observed for
    less than ``within_days`` stay in the denominator.  The rate is rounded
    half to even to 2 places.
    """
    if 24 * within_days - after_hours < 24:
        raise ValueError("the time to come back in must be a day at least")
    # A day holds at most one end of that time, which a user's first and last use of the day decide.
    days = feature_clicks(events).groupBy("member_id", "feature", F.to_date("ts").alias("day")).agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    users = days.groupBy("member_id", "feature").agg(F.min("start").alias("first"), F.collect_list(F.struct("start", "end")).alias("days"))
    after = F.col("first") + F.make_dt_interval(F.lit(0), F.lit(after_hours))
    until = F.col("first") + F.make_dt_interval(F.lit(within_days))
    flags = users.select("feature", F.exists("days", lambda day: (day["end"] > after) & (day["start"] <= until)).alias("retained"))
    agg = flags.groupBy("feature").agg(
        F.count(F.lit(1)).alias("total_unique_users"), F.count_if("retained").alias("retained_users")
    )
    return agg.select(
        "feature",
        F.col("total_unique_users").cast("long"),
        F.col("retained_users").cast("long"),
        pct_half_even("retained_users", "total_unique_users", 2).alias("retention_rate_7d_pct"),
    )


def feature_dau(events: DataFrame, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct users per feature and UTC day; a null member counts as one more user.

    ``approx=True`` uses HyperLogLog++ (``approx_count_distinct`` with
    relative standard deviation ``rsd``), whose state per group is a few
    kilobytes whatever the number of users.
    """
    clicks = feature_clicks(events)
    distinct = (
        F.approx_count_distinct("member_id", rsd) if approx else F.count_distinct("member_id")
    )
    agg = clicks.groupBy("feature", F.to_date("ts").alias("day")).agg(
        distinct.alias("_members"), F.max(F.col("member_id").isNull().cast("int")).alias("_null_user")
    )
    users = F.col("_members") + F.col("_null_user")
    if approx:
        users = F.greatest(users, F.lit(1))
    return agg.select("feature", "day", users.cast("long").alias("daily_active_users"))


def engagement_scores(events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      weights: tuple[int, int, int] = (10, 1, 50), recent_days: int = 30) -> DataFrame:
    """Per (member, customer) group, nulls included: features used, sessions, seconds, last activity, score.

    ``score = w_feature * features_used + w_minute * seconds / 60 + (w_recent
    if last_active >= as_of - recent_days)``.  ``features_used`` counts
    distinct non-null features plus one when some event held an explicit
    JSON null feature.  Seconds are summed as exact decimals;
    a duration too large for one is no duration and adds nothing.
    """
    w_feat, w_min, w_recent = weights
    cutoff = ts_lit(as_instant(as_of) - dt.timedelta(days=recent_days))
    g = events.groupBy("member_id", "customer_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("feature").alias("_features"),
        F.max(F.coalesce(F.col("feature_is_explicit_null"), F.lit(False)).cast("int")).alias("_null_feature"),
        F.sum(F.col("session_duration_sec").try_cast("decimal(24,6)")).alias("_seconds"),
        F.max("ts").alias("last_active"),
    )
    features = (F.col("_features") + F.col("_null_feature")).cast("long")
    seconds = F.coalesce(F.col("_seconds"), F.lit(0).cast("decimal(34,6)"))
    score = (
        features.cast("decimal(20,0)") * w_feat
        + seconds.cast("decimal(30,6)") * w_min / F.lit(60).cast("decimal(2,0)")
        + F.when(F.col("last_active") >= cutoff, F.lit(w_recent)).otherwise(F.lit(0)).cast("decimal(10,0)")
    )
    return g.select(
        F.col("member_id").alias("user_id"), "customer_id", F.col("total_sessions").cast("long"),
        features.alias("features_used"), "last_active", score.alias("score"),
    )


def top_engaged_users(events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, k: int = 20,
                      weights: tuple[int, int, int] = (10, 1, 50), recent_days: int = 30) -> DataFrame:
    """The ``k`` groups with the highest unrounded score; ties by member, then customer, nulls last.

    ``orderBy(...).limit(k)`` plans as a top-k (each partition keeps its best
    ``k`` rows), so only ``k`` rows per partition reach the final task.
    """
    scores = engagement_scores(events, as_of, weights, recent_days)
    top = scores.orderBy(F.col("score").desc(), F.col("user_id").asc_nulls_last(),
                         F.col("customer_id").asc_nulls_last()).limit(k)
    return top.select(
        "user_id", "customer_id", F.bround("score", 0).cast("double").alias("engagement_score"),
        "total_sessions", "features_used", "last_active",
    )


def free_tier_upsell(events: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     tier: str = "free", k: int = 20) -> DataFrame:
    """:func:`top_engaged_users` over events of accounts whose ``plan_tier`` is exactly ``tier``."""
    free = accounts.where(F.col("plan_tier") == tier).select("customer_id")
    return top_engaged_users(events.join(free, "customer_id", "left_semi"), as_of, k)


def events_on_running_plan(usage: DataFrame, accounts: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Clean events of known accounts with the subscription that ran on their UTC day, and its tier.

    Of several the latest start counts, then the highest id; without any, the
    three columns are null.  An account's few subscriptions travel as one array
    in the join with its events, so no event is multiplied.
    """
    tiers = plans.select("plan_id", F.col("plan_tier").alias("running_tier"))
    history = subscriptions.join(tiers, "plan_id", "left").groupBy("customer_id").agg(
        F.collect_list(F.struct("start_date", "subscription_id", "plan_id", "running_tier", "end_date")).alias("history")
    )
    day = F.to_date("ts")
    runs = F.filter("history", lambda s: (s["start_date"] <= day) & (s["end_date"].isNull() | (s["end_date"] > day)))
    events = usage.select("log_seq", "customer_id", "member_id", "ts", "event_type", "feature")
    placed = events.join(accounts.select("customer_id").join(history, "customer_id", "left"), "customer_id").withColumn("running", F.array_max(runs))
    return placed.select(*events.columns, "running.subscription_id", "running.plan_id", "running.running_tier")


def upsell_backtest(events: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    months: int = 6, tier: str = "free", bands: int = 10) -> DataFrame:
    """Per band of engagement score ``months`` ago: users whose account was on ``tier`` then, and how many have since moved to another.

    Band 1 holds the highest scores; users with equal (rounded) scores share a band, so a
    band can be missing.  Ranks come from counts per distinct score.
    """
    then = minus_months(as_instant(as_of), months)
    day = date_lit(then)
    running = (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day))
    moved = (F.col("start_date") > day) & (F.col("start_date") <= date_lit(as_of)) & (F.col("plan_tier") != tier)
    history = subscriptions.join(plans.select("plan_id", "plan_tier"), "plan_id", "left").groupBy("customer_id").agg(
        F.max(F.when(running, F.struct("start_date", "subscription_id", "plan_tier"))).alias("running"), F.coalesce(F.bool_or(moved), F.lit(False)).alias("converted"))
    free = history.where(F.col("running.plan_tier") == tier).select("customer_id", "converted")
    scores = engagement_scores(events.where(F.col("ts") < ts_lit(then)), then).select("customer_id", F.bround("score", 0).alias("score"))
    counts = scores.join(free, "customer_id").groupBy(F.lit(0).alias("everyone"), "score").agg(F.count("*").alias("_rows"), F.count_if("converted").alias("converted"))
    placed = positions_of_counts(counts.select("everyone", "score", "_rows"), "everyone", "score", descending=True).join(counts.select("score", "converted"), "score")
    band = F.expr(f"cast(((ahead + 1) * {bands} + n - 1) div n as int)")
    found = placed.withColumn("n", counts.agg(F.sum("_rows")).scalar()).groupBy(band.alias("score_band")).agg(
        F.sum("rows").alias("users"), F.min("score").cast("double").alias("min_score"), F.max("score").cast("double").alias("max_score"), F.sum("converted").alias("converted_users"))
    return found.withColumn("conversion_pct", pct_half_up("converted_users", "users", 2))
