"""Event cleaning: orphans, defaults, duplicates, account attachment, audit.

The chain mirrors how product events are prepared for churn analysis:

1. type the raw documents (``sources.documents.ingest_activity``),
2. drop events with no usable customer id,
3. default a missing feature to ``general``,
4. keep the first event (lowest ``log_seq``) per customer, instant and type,
5. keep events of known customers and attach their account columns.

Duplicates are removed with one hash aggregation keyed on the duplicate key
that carries ``min(struct(log_seq, ...))``: map-side partial aggregation
collapses repeats before the shuffle and no window is needed.  The key
includes the event instant, so no single key can hold a large share of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


EVENT_COLUMNS = (
    "log_seq", "member_id", "customer_id", "ts", "event_type",
    "feature", "session_duration_sec", "subscription_tier",
)
MERGED_COLUMNS = (
    "log_seq", "customer_id", "member_id", "ts", "event_type", "feature",
    "session_duration_sec", "subscription_tier", "company_name", "signup_date", "plan_tier", "churned",
)
ACCOUNT_COLUMNS = ("company_name", "signup_date", "plan_tier", "churned")

DEFAULT_FEATURE = "general"
DEFAULT_TIER = "unknown"


def drop_orphan_events(events: DataFrame) -> DataFrame:
    """Events that carry a customer id; repeats are kept."""
    return events.where(F.col("customer_id").isNotNull())


def fill_event_defaults(events: DataFrame, feature: str = DEFAULT_FEATURE,
                        tier: str | None = DEFAULT_TIER) -> DataFrame:
    """Replace a null feature with ``feature`` and, unless ``tier`` is None, a null tier with ``tier``."""
    out = events.withColumn("feature", F.coalesce(F.col("feature"), F.lit(feature)))
    if tier is not None:
        out = out.withColumn("subscription_tier", F.coalesce(F.col("subscription_tier"), F.lit(tier)))
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "log_seq") -> DataFrame:
    """Keep the row with the lowest ``order_col`` among rows equal in ``keys`` (nulls equal).

    ``order_col`` must be unique.  Implemented as one aggregation of
    ``min(struct(order_col, other columns))`` per key.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_first")
    agg = df.groupBy(*keys).agg(packed)
    return agg.select(*[F.col(f"_first.{c}").alias(c) for c in [order_col, *others]], *keys).select(*df.columns)


def dedupe_events(events: DataFrame, keys: Sequence[str] = ("customer_id", "ts", "event_type")) -> DataFrame:
    """First event (lowest ``log_seq``) per ``keys``; instants compare as UTC instants."""
    return first_per_key(events, keys)


def attach_customers(events: DataFrame, accounts: DataFrame,
                     columns: Sequence[str] = ACCOUNT_COLUMNS) -> DataFrame:
    """Add account columns to events of known customers; events of unknown customers drop out.

    A plain inner equi-join: Spark broadcasts the account side when its
    measured size is under the broadcast threshold and otherwise shuffles
    both sides, with adaptive execution splitting a hot customer's partition.
    """
    acc = accounts.select("customer_id", *columns)
    return events.join(acc, "customer_id", "inner")


def usage_per_event(typed_events: DataFrame, *more: str) -> DataFrame:
    """``log_seq, customer_id, ts, event_type, feature``, and the columns ``more``, of the clean events of every customer id, known or not.

    These are the merged events before accounts are added.  Reports that end
    in one row per account count these first and join the counts, so a very
    active customer is summed where its events lie.
    """
    events = typed_events.select("log_seq", "customer_id", "ts", "event_type", "feature", *more)
    return dedupe_events(fill_event_defaults(drop_orphan_events(events), tier=None))


def clean_and_merge(typed_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """The whole cleaning chain from typed events to merged events (see module docstring)."""
    events = typed_events.select(*EVENT_COLUMNS)
    merged = attach_customers(dedupe_events(fill_event_defaults(drop_orphan_events(events), tier=None)), accounts)
    return merged.select(*MERGED_COLUMNS)


def recover_orphans(typed_events: DataFrame, accounts: DataFrame, team_members: DataFrame) -> DataFrame:
    """Clean events, with those that lack a known customer given to the account of their member.

    ``account_source`` tells where the account came from: ``event`` or
    ``member``.  Repeats are removed afterwards, so a copy that was sent again
    without its customer id counts as one.
    """
    known = accounts.select(F.col("customer_id").alias("known_id")).distinct()
    people = team_members.join(known, F.col("customer_id") == F.col("known_id")).groupBy("member_id").agg(F.min("customer_id").alias("member_account"))
    events = typed_events.select("log_seq", "customer_id", "member_id", "ts", "event_type", "feature")
    # Events without a customer id get a key of their own each, so the join spreads them.
    found = events.join(known, F.coalesce("customer_id", -F.col("log_seq") - 1) == F.col("known_id"), "left")
    found = found.join(people, "member_id", "left").where("known_id is not null or member_account is not null")
    placed = found.select(
        "log_seq", F.coalesce("known_id", "member_account").alias("customer_id"), "member_id", "ts", "event_type", "feature",
        F.when(F.col("known_id").isNotNull(), "event").otherwise("member").alias("account_source"),
    )
    return fill_event_defaults(dedupe_events(placed), tier=None)


def cleaning_audit(typed_documents: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row reconciling raw documents to merged events.

    ``typed_documents`` holds one typed row per raw document, readable or not
    (``sources.documents.type_activity``).  The counts satisfy
    ``input_events = unreadable_events + orphan_events + duplicate_events +
    unknown_customer_events + merged_events``.

    The documents are read once.  Each row gets a status (unreadable, orphan,
    usable); usable rows are grouped by the duplicate key, where unusable rows
    share one null key per status, so map-side partial aggregation collapses
    them.  The key groups are then counted per customer, and only those
    per-customer totals, one row per customer, are joined to the accounts.
    Account rows join the same aggregation as their own status, so the whole
    audit is one job with no cross join.
    """
    readable = F.col("parse_ok") & F.col("ts").isNotNull()
    status = F.when(~readable, F.lit(0)).when(F.col("customer_id").isNull(), F.lit(1)).otherwise(F.lit(2))
    usable = status == 2
    docs = typed_documents.select(
        status.alias("_status"),
        *[F.when(usable, F.col(c)).alias(c) for c in ("customer_id", "ts", "event_type")],
    )
    keys = docs.groupBy("_status", "customer_id", "ts", "event_type").agg(F.count(F.lit(1)).alias("_rows"))
    per_customer = keys.groupBy("_status", "customer_id").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_keys")
    )
    known = accounts.select("customer_id", F.lit(True).alias("_known"))
    events = per_customer.join(known, "customer_id", "left")
    customers = accounts.select(F.lit(3).alias("_status"), F.lit(1).cast("long").alias("_rows"))
    both = events.select("_status", "_rows", "_keys", "_known").unionByName(customers, allowMissingColumns=True)

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_rows"))), F.lit(0)).cast("long")

    def keys_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_keys"))), F.lit(0)).cast("long")

    st = F.col("_status")
    known_flag = F.coalesce(F.col("_known"), F.lit(False))
    counts = both.agg(
        rows_where(st == 3).alias("input_customers"),
        rows_where(st < 3).alias("input_events"),
        rows_where(st == 0).alias("unreadable_events"),
        rows_where(st == 1).alias("orphan_events"),
        rows_where(st == 2).alias("_with_customer"),
        keys_where(st == 2).alias("_deduped"),
        keys_where((st == 2) & known_flag).alias("merged_events"),
    )
    return counts.select(
        "input_customers",
        "input_events",
        "unreadable_events",
        "orphan_events",
        (F.col("_with_customer") - F.col("_deduped")).alias("duplicate_events"),
        (F.col("_deduped") - F.col("merged_events")).alias("unknown_customer_events"),
        "merged_events",
    )


def null_out_of_range(df: DataFrame, column: str, lo: int = 0, hi: int = 10) -> DataFrame:
    """Set ``column`` to null where it lies outside ``[lo, hi]``; every row is kept."""
    return df.withColumn(column, valid_between(F.col(column), lo, hi))


def valid_between(c: Column, lo: int = 0, hi: int = 10) -> Column:
    return F.when(c.between(lo, hi), c)


def impute_mrr(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Fill a null ``mrr_usd`` from the plan's monthly price; adds ``mrr_imputed``.

    ``plans`` is a price list of a handful of rows; whether to broadcast it is left to Spark.
    Zero MRR is a value, not a gap.  An unknown plan leaves the MRR null.
    """
    prices = plans.select("plan_id", "monthly_price_usd")
    joined = subscriptions.join(prices, "plan_id", "left")
    return joined.select(
        *[c for c in subscriptions.columns if c != "mrr_usd"],
        F.coalesce(F.col("mrr_usd"), F.col("monthly_price_usd")).cast("decimal(12,2)").alias("mrr_usd"),
        (F.col("mrr_usd").isNull() & F.col("monthly_price_usd").isNotNull()).alias("mrr_imputed"),
    )
