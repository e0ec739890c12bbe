"""Restartable incremental tables: merged activity events and per-account features.

Both tables are plain Parquet folders plus a small commit log (one Parquet
row per applied step).  A step writes its data first, into a folder named
after the step, and appends its commit row last; readers only see data
folders listed in the commit log.  A step that died before its commit row
is simply redone (its folder is overwritten), and a step whose commit row
exists is skipped, so stops, restarts and repeated steps leave the table as
if every step had run once.

Merged activity events are upserted in batches of any size: a batch of
documents (a ``log_seq`` range, in arrival order) is typed and cleaned, and
only keys ``(customer_id, ts, event_type)`` not already in the table are
added, so the first arrival of a key always wins.  Stored events are partitioned
by week, and a batch is compared with the weeks that its own events fall into.
Per-account features are cut into buckets of accounts.  A run recomputes the
accounts that new input rows touch and rewrites their buckets only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.clock import DEFAULT_AS_OF, week_number
from churnlens.operators import cleaning, segments
from churnlens.plans.output import try_read
from churnlens.sources import documents

EVENT_KEY = ("customer_id", "ts", "event_type")

_EVENT_COMMITS = T.StructType([
    T.StructField("batch_lo", T.LongType()), T.StructField("batch_hi", T.LongType()),
    T.StructField("rows_added", T.LongType()), T.StructField("committed_at", T.TimestampType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class MergedEventTable:
    """Clean merged activity events, keyed by customer, instant and type, filled batch by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.commit_path = f"{self.path}/_commits"

    def commits(self) -> DataFrame | None:
        return try_read(self.spark, self.commit_path)

    def last_applied(self) -> int | None:
        """Highest ``log_seq`` whose batch is committed, or None before the first batch."""
        c = self.commits()
        if c is None:
            return None
        return c.agg(F.max("batch_hi")).first()[0]

    def _stored(self) -> DataFrame | None:
        """Events of committed batches with their ``week``."""
        c = self.commits()
        data = try_read(self.spark, self.data_path)
        if c is None or data is None:
            return None
        # The commit log has one row per batch, a small table next to the data.
        return data.join(c.select(F.col("batch_hi").alias("upto")), "upto", "left_semi")

    def read(self) -> DataFrame:
        """The table: committed batches only, in the merged-event column order."""
        stored = self._stored()
        return self.spark.createDataFrame([], _merged_schema()) if stored is None else stored.select(*cleaning.MERGED_COLUMNS)

    def apply_batch(self, raw_logs: DataFrame, accounts: DataFrame, lo: int, hi: int) -> int:
        """Upsert documents with ``lo <= log_seq <= hi``; returns rows added.

        The part of the range already committed is skipped, so repeating a
        batch, or overlapping an earlier one, changes nothing.  A range that
        leaves out documents after the last committed one is refused, as they
        would never be applied.
        """
        last = self.last_applied()
        if last is not None:
            if lo > last + 1 and not raw_logs.where(F.col("log_seq").between(last + 1, lo - 1)).isEmpty():
                raise ValueError(f"documents {last + 1} to {lo - 1} have not been applied yet")
            lo = max(lo, last + 1)
        if lo > hi:
            return 0
        batch = raw_logs.where(F.col("log_seq").between(lo, hi))
        cleaned = cleaning.clean_and_merge(documents.ingest_activity(batch), accounts).checkpoint()
        new_rows = cleaned = cleaned.withColumn("week", week_number(F.col("ts")))
        stored = self._stored()
        if last is not None and stored is not None:
            weeks = [row.week for row in cleaned.select("week").distinct().collect()]
            new_rows = cleaned.join(stored.where(F.col("week").isin(weeks)).select(*EVENT_KEY), list(EVENT_KEY), "left_anti")
        out = f"{self.data_path}/upto={hi}"
        # Few files for each week, and several for one with very many events.
        new_rows.hint("rebalance", "week").write.mode("overwrite").partitionBy("week").parquet(out)
        written = try_read(self.spark, out)
        added = 0 if written is None else written.count()
        self.spark.createDataFrame([(lo, hi, added, _now())], _EVENT_COMMITS).coalesce(1).write.mode(
            "append").parquet(self.commit_path)
        return added

    def apply_all(self, raw_logs: DataFrame, accounts: DataFrame, batch_size: int | None = None) -> None:
        """Apply every document after the last committed one: all together, or in ``log_seq`` ranges of ``batch_size``."""
        top = raw_logs.agg(F.min("log_seq"), F.max("log_seq")).first()
        if top[1] is None:
            return
        last = self.last_applied()
        start = top[0] if last is None else max(top[0], last + 1)
        while start <= top[1]:
            end = top[1] if batch_size is None else min(start + batch_size - 1, top[1])
            self.apply_batch(raw_logs, accounts, start, end)
            start = end + 1


def _merged_schema() -> T.StructType:
    return T.StructType([
        T.StructField("log_seq", T.LongType()), T.StructField("customer_id", T.LongType()),
        T.StructField("member_id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("event_type", T.StringType()), T.StructField("feature", T.StringType()),
        T.StructField("session_duration_sec", T.DoubleType()), T.StructField("subscription_tier", T.StringType()),
        T.StructField("company_name", T.StringType()), T.StructField("signup_date", T.DateType()),
        T.StructField("plan_tier", T.StringType()), T.StructField("churned", T.BooleanType()),
    ])


# ------------------------------------------------------------ account features

#: Parts that the accounts are dealt out to by a hash of their id.  Tables written with another number can't be continued.
BUCKETS = 64

_FEATURE_RUNS = T.StructType([
    T.StructField("run", T.LongType()), T.StructField("activity_logs_upto", T.LongType()),
    T.StructField("accounts_recomputed", T.LongType()), T.StructField("committed_at", T.TimestampType()),
    T.StructField("digests", T.MapType(T.IntegerType(), T.StringType())),
])
FEATURES = (
    "customer_id bigint, company_name string, industry string, signup_source string, plan_tier string, churned boolean, nps_score int, "
    "ltv_usd decimal(22,2), tenure_days int, total_events bigint, distinct_features bigint, active_mrr_usd decimal(22,2)"
)


def with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int"))


def input_marks(accounts: DataFrame, subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """``(customer_id, input, rows, mark)``: how many rows of each input an account has, and a hash sum of them.

    Invoices are summed per subscription before they are joined to their account.
    """
    def marked(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                                   F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("mark"))

    owners = subscriptions.select("subscription_id", "customer_id").distinct()
    invoiced = marked(invoices, "subscription_id").join(owners, "subscription_id").groupBy("customer_id").agg(
        F.sum("rows").alias("rows"), F.sum("mark").alias("mark"))
    parts = {"accounts": marked(accounts, "customer_id"), "subscriptions": marked(subscriptions, "customer_id"),
             "billing_invoices": invoiced}
    columns = [df.select("customer_id", F.lit(name).alias("input"), F.col("rows").cast("bigint").alias("rows"),
                         F.col("mark").cast("decimal(38,0)").alias("mark")) for name, df in parts.items()]
    return columns[0].unionByName(columns[1]).unionByName(columns[2]).where(F.col("customer_id").isNotNull())


class CustomerFeatureTable:
    """Per-account features, refreshed for the accounts that new input rows touch.

    Relational rows arrive in any order of their ids, so each run sums up what an
    account has in each input (:func:`input_marks`) and compares it with the run before:
    first one digest per bucket, from the run log, then the accounts of the buckets that
    differ.  Activity documents are numbered as they arrive; the run log records the
    highest number read.  They are typed once, when first seen, and kept by bucket.

    Features and marks are rewritten bucket by bucket, features first.  A run that dies
    leaves marks that differ from the run log, or older than the inputs, so the next run
    does what is missing.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.path = path.rstrip("/")
        self.as_of = as_of
        self.runs_path = f"{self.path}/_runs"
        self.typed_path = f"{self.path}/_typed_activity"
        self.features_path = f"{self.path}/features"
        self.marks_path = f"{self.path}/_marks"

    def last_run(self):
        runs = try_read(self.spark, self.runs_path)
        return None if runs is None else runs.orderBy(F.col("run").desc()).first()

    def read(self) -> DataFrame:
        """The features; no rows before the first run."""
        stored = try_read(self.spark, self.features_path)
        return self.spark.createDataFrame([], FEATURES) if stored is None else stored.drop("bucket")

    def _rewrite(self, df: DataFrame, path: str) -> None:
        """Replace the buckets that occur in ``df``."""
        df = df.checkpoint()  # it may read what is about to be replaced
        df.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)

    def _typed_events(self, buckets: list[int]) -> DataFrame:
        """Staged events of some buckets."""
        staged = try_read(self.spark, self.typed_path)
        if staged is None:
            return self.spark.createDataFrame([], _merged_schema()).select(*cleaning.EVENT_COLUMNS)
        return staged.where(F.col("bucket").isin(buckets)).select(*cleaning.EVENT_COLUMNS)

    def run(self, accounts: DataFrame, subscriptions: DataFrame, invoices: DataFrame,
            activity_logs: DataFrame) -> int:
        """One incremental run; returns the number of accounts recomputed (0 when nothing changed)."""
        last = self.last_run()
        before = last["activity_logs_upto"] if last is not None else None
        top = activity_logs.agg(F.max("log_seq")).first()[0]
        upto = before if top is None else top if before is None else max(top, before)

        # The staging folder is named after the number it follows, so another attempt replaces it, even if it reads further.
        staging = f"{self.typed_path}/after={-1 if before is None else before}"
        if upto is not None and upto != before:
            fresh = activity_logs.where(F.col("log_seq") <= upto)
            if before is not None:
                fresh = fresh.where(F.col("log_seq") > before)
            typed = documents.ingest_activity(fresh).select(*cleaning.EVENT_COLUMNS).where("customer_id is not null")
            with_bucket(typed).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(staging)

        marks = with_bucket(input_marks(accounts, subscriptions, invoices)).checkpoint()
        sums = marks.groupBy("bucket").agg(F.sum(F.xxhash64("customer_id", "input", "rows", "mark").cast("decimal(38,0)")).cast("string").alias("digest"))
        digests = {row.bucket: row.digest for row in sums.collect()}
        known = last["digests"] if last is not None else {}
        differ = [bucket for bucket, digest in digests.items() if known.get(bucket) != digest]
        marks = changed = marks.where(F.col("bucket").isin(differ))
        stored = try_read(self.spark, self.marks_path)
        if stored is not None:
            same = ["customer_id", "input", "rows", "mark"]
            changed = marks.join(stored.where(F.col("bucket").isin(differ)).select(*same), same, "left_anti")
        touched = changed.select("customer_id", "bucket")
        new_events = try_read(self.spark, staging) if upto != before else None
        if new_events is not None:
            touched = touched.unionByName(new_events.select("customer_id", "bucket"))
        touched = touched.distinct().checkpoint()
        per_bucket = {row.bucket: row["count"] for row in touched.groupBy("bucket").count().collect()}
        if last is not None and upto == before and not differ:
            return 0

        def only_touched(df: DataFrame) -> DataFrame:
            return df.join(touched.select("customer_id"), "customer_id", "left_semi")

        buckets = list(per_bucket)
        if buckets:
            acc_t, subs_t = only_touched(accounts), only_touched(subscriptions)
            inv_t = invoices.join(subs_t.select("subscription_id"), "subscription_id", "left_semi")
            events = only_touched(self._typed_events(buckets))
            table = with_bucket(segments.customer_features(acc_t, subs_t, inv_t, cleaning.clean_and_merge(events, acc_t), self.as_of))
            current = try_read(self.spark, self.features_path)
            if current is not None:
                others = current.where(F.col("bucket").isin(buckets)).join(touched.select("customer_id"), "customer_id", "left_anti")
                table = table.unionByName(others)
            self._rewrite(table, self.features_path)
        if differ:
            self._rewrite(marks, self.marks_path)
        recomputed = sum(per_bucket.values())
        row = (1 if last is None else last["run"] + 1, upto, recomputed, _now(), digests)
        self.spark.createDataFrame([row], _FEATURE_RUNS).coalesce(1).write.mode("append").parquet(self.runs_path)
        return recomputed
