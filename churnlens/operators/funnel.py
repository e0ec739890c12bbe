"""Onboarding funnel reports over typed onboarding steps.

Each member's steps are reduced to one row (a flag or first time per step) by
a hash aggregation on the member, then folded into a handful of output rows.
A null member id is one "unknown user" in the independent-membership funnel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.rounding import round_ratio
from churnlens.operators.ranking import exact_percentiles

#: Onboarding steps in their intended order.
STEPS = ("signup", "first_login", "workspace_created", "first_project", "invited_teammate")
#: Output names of the five stage counts.
STAGE_NAMES = ("stage_1_signup", "stage_2_login", "stage_3_workspace", "stage_4_project", "stage_5_invite")


def funnel_from_counts(counts: DataFrame, step_names: Sequence[str] = STEPS) -> DataFrame:
    """One-row funnel from ``event_type, users`` counts (one row per step; absent steps are 0).

    When ``counts`` also has a ``_rows`` column (input rows behind each
    count), the row is produced only if some input row exists.
    """
    present = [F.sum("_rows").alias("_rows")] if "_rows" in counts.columns else []
    row = counts.agg(
        *[F.coalesce(F.max(F.when(F.col("event_type") == s, F.col("users"))), F.lit(0)).cast("long").alias(n)
          for s, n in zip(step_names, STAGE_NAMES)],
        *present,
    )
    if present:
        row = row.where(F.col("_rows") > 0)
    cols = [F.col(STAGE_NAMES[0])]
    for i in range(1, len(STAGE_NAMES)):
        a, b = F.col(STAGE_NAMES[i - 1]), F.col(STAGE_NAMES[i])
        cols.append(b)
        cols.append(round_ratio(a - b, F.greatest(a, F.lit(1)), 100, 1, "half_even").alias(f"drop_{i}_to_{i + 1}_pct"))
    ordered = [cols[0]]
    # stage_1, stage_2, drop_1_to_2, stage_3, drop_2_to_3, ...
    for i in range(1, len(STAGE_NAMES)):
        ordered.extend([cols[2 * i - 1], cols[2 * i]])
    return row.select(*ordered)


def onboarding_funnel(steps: DataFrame, step_names: Sequence[str] = STEPS) -> DataFrame:
    """Users reaching each step (independent membership tests) and drop-off between adjacent steps.

    Drop = ``(stage_i - stage_j) / max(stage_i, 1) * 100`` rounded half to
    even to 1 place; it can be negative.  One row, none when there are no
    input rows.
    """
    # One pass: (member, type) pairs with their row counts, then users and rows per type, so the
    # "any input row" test rides along in the same aggregation instead of a join.
    pairs = steps.groupBy("member_id", "event_type").agg(F.count(F.lit(1)).alias("_rows"))
    counts = pairs.groupBy("event_type").agg(F.count(F.lit(1)).alias("users"), F.sum("_rows").alias("_rows"))
    return funnel_from_counts(counts, step_names)


def member_first_times(steps: DataFrame, step_names: Sequence[str] = STEPS) -> DataFrame:
    """One row per non-null member: the earliest time of each step (null when never seen)."""
    return steps.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        *[F.min(F.when(F.col("event_type") == s, F.col("ts"))).alias(s) for s in step_names]
    )


def funnel_step_times(steps: DataFrame, step_names: Sequence[str] = STEPS) -> DataFrame:
    """Per adjacent step pair: members with both steps in order, median and mean gap in seconds.

    A member counts when both first times exist and the later step's first
    time is not before the earlier one's.  All pairs are present; median and
    mean are null for a pair without members.
    """
    firsts = member_first_times(steps, step_names)
    gaps = []
    for a, b in zip(step_names, step_names[1:]):
        gap = (F.unix_micros(F.col(b)) - F.unix_micros(F.col(a))).cast("double") / 1e6
        gaps.append(F.struct(F.lit(f"{a}>{b}").alias("pair"), F.when(F.col(b) >= F.col(a), gap).alias("gap")))
    long = firsts.select(F.explode(F.array(*gaps)).alias("g")).select("g.pair", "g.gap").where(F.col("gap").isNotNull())
    stats = long.groupBy("pair").agg(F.sum("gap").alias("_sum"))
    med = exact_percentiles(long, "pair", "gap", (0.5,), ("median_seconds",))
    spark = steps.sparkSession
    pairs = spark.createDataFrame([(f"{a}>{b}", a, b) for a, b in zip(step_names, step_names[1:])],
                                  "pair string, from_step string, to_step string")
    out = F.broadcast(pairs).join(med, "pair", "left").join(stats, "pair", "left")
    users = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "from_step", "to_step", users.alias("users"), "median_seconds",
        F.when(users > 0, F.col("_sum") / users.cast("double")).alias("mean_seconds"),
    )


def ordered_onboarding_funnel(steps: DataFrame, step_names: Sequence[str] = STEPS) -> DataFrame:
    """Users completing steps in order: stage ``i+1`` needs stage ``i`` and ``first(i+1) >= first(i)``.

    One row per stage with its users and conversion from the previous stage
    (half to even, 1 place; null at stage 1 or after an empty stage).
    """
    firsts = member_first_times(steps, step_names)
    reached = [F.col(step_names[0]).isNotNull()]
    for a, b in zip(step_names, step_names[1:]):
        reached.append(reached[-1] & F.col(b).isNotNull() & (F.col(b) >= F.col(a)))
    counts = firsts.agg(*[F.count_if(r).alias(f"s{i}") for i, r in enumerate(reached)])
    rows = []
    for i, name in enumerate(step_names):
        users = F.col(f"s{i}").cast("long")
        conv = F.lit(None).cast("double") if i == 0 else round_ratio(
            F.col(f"s{i}"), F.col(f"s{i - 1}"), 100, 1, "half_even")
        rows.append(F.struct(F.lit(i + 1).alias("stage"), F.lit(name).alias("step"), users.alias("users"),
                             conv.alias("conversion_pct")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
