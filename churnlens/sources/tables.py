"""Declared schemas of the relational tables and the raw document tables.

Tables are stored as Parquet, one folder or file per table under a data
directory (``<data_dir>/<name>.parquet``).  Reading with a declared schema
avoids schema inference, lets Catalyst prune columns and push filters into the
scan, and fails fast when a column changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "plans": T.StructType([
        T.StructField("plan_id", T.LongType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("plan_tier", T.StringType()),
        T.StructField("monthly_price_usd", MONEY),
    ]),
    "accounts": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("contact_email", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("signup_source", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("plan_tier", T.StringType()),
        T.StructField("churned", T.BooleanType()),
        T.StructField("nps_score", T.IntegerType()),
    ]),
    "subscriptions": T.StructType([
        T.StructField("subscription_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("mrr_usd", MONEY),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    "billing_invoices": T.StructType([
        T.StructField("invoice_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("total_usd", MONEY),
        T.StructField("status", T.StringType()),
    ]),
    "support_tickets": T.StructType([
        T.StructField("ticket_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("priority", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("subject", T.StringType()),
    ]),
    "team_members": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("joined_at", T.TimestampType()),
    ]),
    "activity_logs": T.StructType([
        T.StructField("log_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("doc", T.StringType()),
    ]),
    "onboarding_logs": T.StructType([
        T.StructField("log_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("doc", T.StringType()),
    ]),
}

#: The six relational tables, in load order.
CORE_TABLES = ("accounts", "plans", "subscriptions", "billing_invoices", "support_tickets", "team_members")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: Raw JSON document tables: every row is parsed, so parsing is the costly step of their scans.
DOCUMENT_TABLES = ("activity_logs", "onboarding_logs")


def spread_for_parsing(df: DataFrame, key: str = "log_seq") -> DataFrame:
    """Spread a scan with fewer splits than the cluster has task slots over all slots.

    A Parquet row group is the smallest unit a scan can split, so a small
    table written as one row group is read by one task, and the JSON and
    time parsing that follows runs on one core.  Such a scan is hash
    partitioned on ``key`` (a unique arrival number, so no partition is
    hot and a retried task gets the same rows) into one partition per slot.
    A large table already has more splits than slots and is left as it is,
    so at scale this adds no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, key)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Document tables are spread over the cluster's task slots when their scan
    has too few splits (see :func:`spread_for_parsing`).
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread_for_parsing(df) if name in DOCUMENT_TABLES else df


class Tables:
    """Lazy accessor for the tables of one data directory.

    ``Tables(spark, data_dir).accounts`` reads ``accounts`` with its schema.
    Each attribute builds a new scan, so unused tables are never read.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
