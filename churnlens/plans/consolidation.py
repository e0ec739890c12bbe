"""Merging duplicate accounts into one customer each, with everything that names them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.matching import consolidation_links
from churnlens.operators.graph import connected_components
from churnlens.operators.pairs import shuffled
from churnlens.operators.revenue import active_mrr_snapshot
from churnlens.operators.segments import paid_ltv_per_customer
from churnlens.plans.output import write_table
from churnlens.sources.tables import Tables

#: Tables that follow their account to the customer that it becomes, and the report's name for their number.
MOVED = {"subscriptions": "subscriptions", "support_tickets": "tickets", "team_members": "members"}


def consolidate_accounts(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """One row per merged customer; writes ``customer_map`` and the moved tables under ``root``.

    The surviving id is the smallest of the linked accounts.  Rows that name an
    unknown account keep its id and are in no customer's count.
    """
    survivors = connected_components(consolidation_links(t.accounts, t.team_members))
    everyone = t.accounts.join(shuffled(survivors), F.col("customer_id") == F.col("node"), "left")
    write_table(everyone.select("customer_id", F.coalesce("label", "customer_id").alias("surviving_id")), f"{root}/customer_map")
    mapped = spark.read.parquet(f"{root}/customer_map")

    counts = []
    for name, label in MOVED.items():
        rows = getattr(t, name)
        moved = rows.join(shuffled(mapped), "customer_id", "left").withColumn("customer_id", F.coalesce("surviving_id", "customer_id"))
        write_table(moved.select(rows.columns), f"{root}/{name}")
        counts.append(spark.read.parquet(f"{root}/{name}").groupBy("customer_id").agg(F.count("*").alias(label)))

    money = [paid_ltv_per_customer(t.billing_invoices, t.subscriptions), active_mrr_snapshot(t.subscriptions).select("customer_id", "active_mrr_usd")]
    accounts = t.accounts.select("customer_id", "company_name", "churned").join(shuffled(mapped), "customer_id")
    accounts = reduce(lambda rows, more: rows.join(shuffled(more), "customer_id", "left"), money, accounts)
    merged = accounts.groupBy(F.col("surviving_id").alias("customer_id")).agg(
        F.min_by("company_name", "customer_id").alias("company_name"), F.count("*").alias("merged_accounts"), F.bool_and("churned").alias("churned"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("ltv_usd", "active_mrr_usd")),
    )
    merged = reduce(lambda rows, more: rows.join(shuffled(more), "customer_id", "left"), counts, merged)
    return merged.select(
        "customer_id", "company_name", "merged_accounts", "churned", *(F.coalesce(c, F.lit(0)).alias(c) for c in MOVED.values()), "ltv_usd", "active_mrr_usd"
    )
