"""Reference and value checks over the six relational tables.

Each table is scanned once: every check becomes a boolean column (reference
checks through a left join against the distinct keys of the referenced
table), failing rows are written to a quarantine folder partitioned by check
name, and the report counts the quarantined rows per check.  Checks that no
row fails still get a row with ``rows_failed = 0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.plans.output import write_table

#: (table, check) pairs in report order.
CHECKS = (
    ("accounts", "duplicate_key"),
    ("accounts", "nps_out_of_range"),
    ("subscriptions", "unknown_customer"),
    ("subscriptions", "unknown_plan"),
    ("subscriptions", "null_mrr"),
    ("billing_invoices", "unknown_subscription"),
    ("billing_invoices", "null_total"),
    ("support_tickets", "unknown_customer"),
    ("team_members", "unknown_customer"),
)


def _known(rows: DataFrame, key: str, ref: DataFrame, flag: str) -> DataFrame:
    """Add ``flag`` = whether ``rows.key`` occurs in ``ref.key``.

    ``ref`` is reduced to its distinct keys first, so the join never
    multiplies rows even when the referenced table repeats a key.
    """
    keys = ref.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return rows.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _flagged(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    acc, plans = tables["accounts"], tables["plans"]
    subs, inv = tables["subscriptions"], tables["billing_invoices"]

    # Key counts through an aggregation (partial aggregation absorbs a hot key),
    # joined back only for keys that repeat.
    dup_keys = (
        acc.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
        .where(F.col("count") > 1).select("customer_id", F.lit(True).alias("_dup"))
    )
    acc_f = acc.join(dup_keys, "customer_id", "left")
    subs_f = _known(_known(subs, "customer_id", acc, "_cust_ok"), "plan_id", plans, "_plan_ok")
    inv_f = _known(inv, "subscription_id", subs, "_sub_ok")
    tick_f = _known(tables["support_tickets"], "customer_id", acc, "_cust_ok")
    team_f = _known(tables["team_members"], "customer_id", acc, "_cust_ok")
    nps = F.col("nps_score")
    return {
        "accounts": (acc_f, {
            "duplicate_key": F.coalesce(F.col("_dup"), F.lit(False)),
            "nps_out_of_range": nps.isNotNull() & ~nps.between(0, 10),
        }),
        "subscriptions": (subs_f, {
            "unknown_customer": ~F.col("_cust_ok"),
            "unknown_plan": ~F.col("_plan_ok"),
            "null_mrr": F.col("mrr_usd").isNull(),
        }),
        "billing_invoices": (inv_f, {
            "unknown_subscription": ~F.col("_sub_ok"),
            "null_total": F.col("total_usd").isNull(),
        }),
        "support_tickets": (tick_f, {"unknown_customer": ~F.col("_cust_ok")}),
        "team_members": (team_f, {"unknown_customer": ~F.col("_cust_ok")}),
    }


def failing_rows(flagged: DataFrame, checks: dict[str, Column], columns: list[str]) -> DataFrame:
    """One row per (source row, failed check): the source columns plus ``check_name``.

    A row failing two checks appears once per check.
    """
    failed = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]), lambda x: x.isNotNull()
    )
    return (
        flagged.select(*columns, failed.alias("_failed"))
        .where(F.size("_failed") > 0)
        .select(*columns, F.explode("_failed").alias("check_name"))
    )


def validate_core_tables(spark: SparkSession, tables: dict[str, DataFrame], quarantine_dir: str) -> DataFrame:
    """Write failing rows under ``quarantine_dir/<table>/check_name=<check>`` and count them.

    Returns ``table_name, check_name, rows_checked, rows_failed`` for every
    check in :data:`CHECKS`.
    """
    found, checked = None, None
    for table, (flagged, checks) in _flagged(tables).items():
        path = f"{quarantine_dir.rstrip('/')}/{table}"
        write_table(failing_rows(flagged, checks, tables[table].columns), path, partition_by=("check_name",))
        schema = T.StructType(tables[table].schema.fields + [T.StructField("check_name", T.StringType())])
        failed = spark.read.schema(schema).parquet(path).groupBy("check_name").agg(F.count(F.lit(1)).alias("rows_failed"))
        failed = failed.select(F.lit(table).alias("table_name"), "check_name", "rows_failed")
        n = tables[table].agg(F.count(F.lit(1)).alias("rows_checked")).select(
            F.lit(table).alias("table_name"), "rows_checked")
        found = failed if found is None else found.unionByName(failed)
        checked = n if checked is None else checked.unionByName(n)
    expected = spark.createDataFrame(
        [(t, c, i) for i, (t, c) in enumerate(CHECKS)],
        T.StructType([T.StructField("table_name", T.StringType()), T.StructField("check_name", T.StringType()),
                      T.StructField("_order", T.IntegerType())]),
    )
    return (
        expected.join(checked, "table_name", "left")
        .join(found, ["table_name", "check_name"], "left")
        .orderBy("_order")
        .select("table_name", "check_name", F.col("rows_checked").cast("long"),
                F.coalesce(F.col("rows_failed"), F.lit(0)).cast("long").alias("rows_failed"))
    )
