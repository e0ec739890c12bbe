"""Ranks and exact order statistics without sending a whole group to one task.

``rank() OVER (PARTITION BY g ORDER BY v)`` and exact percentiles put every
row of a group into one task, and a group here can be a whole subscription
tier.  This module computes the same results with a bounded largest task:

1. equal values are collapsed to ``(g, v, rows)`` by a partial aggregation,
   so a value shared by millions of rows is a single row;
2. each distinct value gets a monotone bucket key (digit count and leading
   three digits of its exact integer form), so buckets cut the value range
   into thousands of narrow slices;
3. within a ``(g, bucket)`` slice a running sum over the sorted values gives
   the rows strictly ahead inside the slice; a second running sum over the
   small per-bucket totals gives the rows in earlier slices.

The result, one row per distinct value with the number of rows ranked ahead
of it, yields ranks (join back on ``(g, v)``) and order statistics (join on
the wanted positions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_key(v: Column) -> Column:
    """Monotone non-decreasing integer key of a numeric value (exact for scale <= 4).

    Values beyond 29 digits share the outermost keys.
    """
    largest = F.lit("9" * 29).cast("decimal(38,4)")
    bounded = F.coalesce(v.try_cast("decimal(33,4)"), F.when(v > 0, largest).otherwise(-largest)).cast("decimal(33,4)")
    units = (bounded * F.lit(10_000)).cast("decimal(38,0)")
    digits = F.abs(units).cast("string")
    n = F.length(digits).cast("long")
    lead = F.substring(digits, 1, 3).cast("long")
    magnitude = n * F.lit(1000) + lead
    return (
        F.when(units > 0, magnitude)
        .when(units < 0, -magnitude)
        .otherwise(F.lit(0).cast("long"))
    )


def value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, value, _rows)``: rows per distinct non-null value, a partial (map-side) aggregation."""
    return df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))


def positions_of_counts(distinct: DataFrame, group: str, value: str, descending: bool = False) -> DataFrame:
    """:func:`value_positions` from the output of :func:`value_counts`."""
    distinct = distinct.withColumn("_bucket", _bucket_key(F.col(value)))
    order_v = F.col(value).desc() if descending else F.col(value).asc()
    order_b = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    earlier = Window.unboundedPreceding
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(order_v).rowsBetween(earlier, -1)
    distinct = distinct.withColumn("_in", F.coalesce(F.sum("_rows").over(in_bucket), F.lit(0)))
    totals = distinct.groupBy(group, "_bucket").agg(F.sum("_rows").alias("_bucket_rows"))
    by_bucket = Window.partitionBy(group).orderBy(order_b).rowsBetween(earlier, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_bucket_rows").over(by_bucket), F.lit(0)))
    return distinct.join(totals, [group, "_bucket"]).select(
        group, value, F.col("_rows").alias("rows"), (F.col("_before") + F.col("_in")).cast("long").alias("ahead")
    )


def value_positions(df: DataFrame, group: str, value: str, descending: bool = False) -> DataFrame:
    """``(group, value, rows, ahead)`` per distinct non-null value.

    ``rows`` is how many rows hold the value; ``ahead`` how many non-null rows
    of the group come strictly before it in the chosen order.
    """
    return positions_of_counts(value_counts(df, group, value), group, value, descending)


def rank_desc_nulls_first(df: DataFrame, group: str, value: str, out: str = "rank") -> DataFrame:
    """Add ``out``: rank of ``value`` within ``group``, descending, nulls first, gaps after ties."""
    nulls = df.where(F.col(value).isNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_nulls"))
    pos = value_positions(df, group, value, descending=True).join(nulls, group, "left")
    ranks = pos.select(
        group, value, (F.coalesce(F.col("_nulls"), F.lit(0)) + F.col("ahead") + 1).cast("long").alias(out)
    )
    null_ranks = nulls.select(group, F.lit(None).cast(df.schema[value].dataType).alias(value),
                              F.lit(1).cast("long").alias(out))
    all_ranks = ranks.unionByName(null_ranks)
    cond = [df[group].eqNullSafe(all_ranks[group]), df[value].eqNullSafe(all_ranks[value])]
    return df.join(all_ranks, cond, "inner").select(df["*"], all_ranks[out])


def exact_percentiles(df: DataFrame, group: str, value: str, ps: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Per group: ``n`` and the ``ps`` quantiles of non-null ``value`` by linear interpolation.

    For ``n`` sorted values the quantile ``p`` sits at 0-based position
    ``(n - 1) * p`` and interpolates between its two neighbouring order
    statistics.  Only the rows at the wanted positions are looked up.
    """
    # Group sizes and positions both come from one aggregate of distinct values, so the
    # input is scanned once and Spark reuses that aggregate's shuffle for every branch.
    distinct = value_counts(df, group, value)
    counts = distinct.groupBy(group).agg(F.sum("_rows").alias("n"))
    def position(p: float) -> Column:
        return (F.col("n") - 1).cast("double") * F.lit(float(p))

    # Every quantile needs the order statistics just below and above its position:
    # one row (group, quantile index, end, position) per needed statistic.
    ends = []
    for i, p in enumerate(ps):
        ends.append(F.struct(F.lit(i).alias("qi"), F.lit(0).alias("end"), F.floor(position(p)).cast("long").alias("pos")))
        ends.append(F.struct(F.lit(i).alias("qi"), F.lit(1).alias("end"), F.ceil(position(p)).cast("long").alias("pos")))
    wanted = counts.select(group, F.explode(F.array(*ends)).alias("w")).select(group, "w.qi", "w.end", "w.pos")
    positions = positions_of_counts(distinct, group, value).select(
        group, F.col(value).cast("double").alias("v"), "ahead", (F.col("ahead") + F.col("rows") - 1).alias("last")
    )
    # Each wanted position matches the one distinct value whose run of positions covers it; the
    # wanted table is groups x quantiles x 2 rows, which adaptive execution broadcasts once measured.
    hits = positions.join(wanted, [group]).where(F.col("pos").between(F.col("ahead"), F.col("last")))
    stats = hits.groupBy(group).agg(*[
        F.max(F.when((F.col("qi") == i) & (F.col("end") == e), F.col("v"))).alias(f"_v{i}_{e}")
        for i in range(len(ps)) for e in (0, 1)
    ])
    out = []
    for i, (p, name) in enumerate(zip(ps, names)):
        frac = position(p) - F.floor(position(p))
        lo_v, hi_v = F.col(f"_v{i}_0"), F.col(f"_v{i}_1")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(name))
    return counts.join(stats, group, "left").select(group, F.col("n").cast("long").alias("n"), *out)
