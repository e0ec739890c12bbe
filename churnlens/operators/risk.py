"""Risk of leaving: a logistic regression on who left in the last months, applied to who is here now."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.clock import DEFAULT_AS_OF, date_lit, minus_months, ts_lit

MEASURES = ("tenure_days", "mrr_usd", "recent_tickets", "recent_events")
#: Weight of the sum of squared coefficients beside the mean log loss.
PENALTY = 0.01


def measures(accounts: DataFrame, subscriptions: DataFrame, tickets: DataFrame, usage: DataFrame, day: dt.datetime, days: int = 90) -> DataFrame:
    """:data:`MEASURES` of every account with a subscription running on ``day``.

    Tickets and events of the ``days`` days before are counted per account before they are joined.
    """
    on, since = date_lit(day), ts_lit(day - dt.timedelta(days=days))
    running = subscriptions.where((F.col("start_date") <= on) & (F.col("end_date").isNull() | (F.col("end_date") > on)))
    mrr = running.groupBy("customer_id").agg(F.coalesce(F.sum("mrr_usd"), F.lit(0)).cast("decimal(22,2)").alias("mrr_usd"))
    count = lambda rows, time, name: rows.where((F.col(time) >= since) & (F.col(time) < ts_lit(day))).groupBy("customer_id").agg(F.count("*").alias(name))
    out = accounts.select("customer_id", F.datediff(on, "signup_date").alias("tenure_days")).join(mrr, "customer_id")
    out = out.join(count(tickets, "created_at", "recent_tickets"), "customer_id", "left").join(count(usage, "ts", "recent_events"), "customer_id", "left")
    return out.select("customer_id", "tenure_days", "mrr_usd", *(F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES[2:]))


def churn_risk(accounts: DataFrame, subscriptions: DataFrame, tickets: DataFrame, usage: DataFrame,
               as_of: dt.datetime = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Every current customer's measures and ``churn_probability`` within the next ``months`` months.

    Learnt from the customers of ``months`` ago: those without a running
    subscription by now have left.  Measures are standardized by their figures
    then.  If all of them left, or none, that is the probability; if there were
    none, it is null.
    """
    usage = usage.select("customer_id", "ts").checkpoint()
    now = measures(accounts, subscriptions, tickets, usage, as_of)
    then = measures(accounts, subscriptions, tickets, usage, minus_months(as_of, months))
    stays = now.select("customer_id", F.lit(0.0).alias("stays"))
    train = then.join(stays, "customer_id", "left").select(*MEASURES, F.coalesce("stays", F.lit(1.0)).alias("left")).checkpoint()
    # One row of figures comes to the driver, as does the fitted model.
    figures = train.agg(
        F.min("left").alias("low"), F.max("left").alias("high"),
        *(F.avg(F.col(m).cast("double")).alias(f"mean_{m}") for m in MEASURES), *(F.stddev_samp(F.col(m).cast("double")).alias(f"spread_{m}") for m in MEASURES),
    ).first()

    def standard(m: str) -> Column:
        spread = figures[f"spread_{m}"]
        return (F.col(m).cast("double") - figures[f"mean_{m}"]) / spread if spread else F.lit(0.0)

    if figures.low is None or figures.low == figures.high:
        chance = F.lit(figures.low).cast("double")
    else:
        points = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(train.select("left", *(standard(m).alias(m) for m in MEASURES)))
        model = LogisticRegression(labelCol="left", regParam=2 * PENALTY, standardization=False, maxIter=1000, tol=1e-12).fit(points)
        chance = 1 / (1 + F.exp(-sum((float(w) * standard(m) for w, m in zip(model.coefficients, MEASURES)), F.lit(float(model.intercept)))))
    return now.withColumn("churn_probability", chance)
