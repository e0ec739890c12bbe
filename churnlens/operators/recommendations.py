"""Features to recommend to an account: what others use that use everything it uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.rounding import pct_half_up
from churnlens.operators.cleaning import DEFAULT_FEATURE
from churnlens.operators.segments import CORE, segments_by_activity


def feature_recommendations(accounts: DataFrame, events: DataFrame, segment: str = CORE) -> DataFrame:
    """Per account of ``segment`` and feature that it lacks but a peer uses: how many peers use it, and its rank.

    An account's peers are all others that use at least its own features.  Accounts with
    the same features have the same peers but for themselves, so whole sets of features
    are compared, each with the number of its accounts; there are few of them, as a
    product has few features.  An account without any has all others as peers.
    """
    # One row per customer and feature serves both the segments and the sets.
    used = events.groupBy("customer_id", "feature").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    activity = used.groupBy("customer_id").agg(F.sum("n").alias("total_events"), F.count("feature").alias("unique_features"))
    own = used.where(F.col("feature") != DEFAULT_FEATURE).groupBy("customer_id").agg(F.sort_array(F.collect_set("feature")).alias("own"))
    chosen = segments_by_activity(accounts, activity).where(F.col("segment") == segment).select("customer_id").distinct()
    features = F.coalesce("own", F.array().cast("array<string>")).alias("own")
    having = accounts.select("customer_id", "contact_email").join(own, "customer_id", "left").select("customer_id", "contact_email", features)
    targets = having.join(chosen, "customer_id", "left_semi")

    # A set is looked up by its first feature among the features of all sets; null stands for none.
    sets = having.groupBy("own").agg(F.count(F.lit(1)).alias("accounts"))
    others = sets.select(F.col("own").alias("theirs"), "accounts", F.explode(F.concat(F.array(F.lit(None).cast("string")), "own")).alias("key"))
    wanted = targets.select("own").distinct().withColumn("first", F.get("own", F.lit(0)))
    peers = wanted.join(others, F.col("first").eqNullSafe(F.col("key"))).where(F.size(F.array_except("own", "theirs")) == 0)
    numbers = peers.groupBy("own").agg((F.sum("accounts") - 1).alias("peers"))
    new = peers.select("own", "accounts", F.explode(F.array_except("theirs", "own")).alias("feature"))
    using = new.groupBy("own", "feature").agg(F.sum("accounts").alias("peers_using")).join(numbers, "own")
    ranked = using.withColumn("feature_rank", F.row_number().over(Window.partitionBy("own").orderBy(F.desc("peers_using"), "feature")))
    return targets.join(ranked, "own").select(
        "customer_id", "contact_email", "feature", "peers", "peers_using", pct_half_up("peers_using", "peers", 2).alias("peers_using_pct"), "feature_rank")
