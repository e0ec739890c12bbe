"""Alerts on current accounts that have not been heard from for a while, from the stream of activity.

Time is told by the stream: once any document has arrived after an account's
silence is over, the alert is due, whether or not that account is heard from
again.  Of an account's signs of life, the first and last of each day are kept,
in partitions by period.  A micro-batch moves the clock on, and reads only the
periods in which silences that end meanwhile can have begun.

Documents must arrive in order of ``received_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.clock import DEFAULT_AS_OF, minus_months, ts_lit
from churnlens.plans.output import try_read, write_table
from churnlens.sources import documents
from churnlens.sources.tables import spread_for_parsing
from churnlens.streaming.common import document_stream, read_batches, run_until_caught_up, write_batch

SILENT_DAYS = 30
_ALERT = "customer_id bigint, silent_since timestamp, alert_at timestamp"


def _period(time: Column) -> Column:
    return F.floor(F.unix_date(F.to_date(time)) / SILENT_DAYS).cast("int")


def due_alerts(accounts: DataFrame, sink: str, since: Column, until: Column, watch_from: dt.datetime) -> DataFrame:
    """Alerts that fall due after ``since`` and up to ``until``, by the signs kept in ``sink``.

    Accounts that have left are not watched, others from ``watch_from`` or their signup; that start is a sign, too.
    """
    silence = F.expr(f"interval {24 * SILENT_DAYS} hours")
    watched = accounts.where("not churned").select("customer_id", F.greatest(F.col("signup_date").cast("timestamp"), ts_lit(watch_from)).alias("start"))
    rows = watched.where((F.col("start") > since - silence) & (F.col("start") <= until)).select("customer_id", F.col("start").alias("first"), F.col("start").alias("last"))
    signs = try_read(accounts.sparkSession, f"{sink}/signs")
    if signs is not None:
        near = signs.where(F.col("period").between(_period(since) - 1, _period(until))).join(watched, "customer_id").where("last >= start")
        rows = rows.unionByName(near.select("customer_id", F.greatest("first", "start").alias("first"), "last"))
    days = rows.groupBy("customer_id", F.to_date("last").alias("day")).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    following = F.lead("first").over(Window.partitionBy("customer_id").orderBy("day"))
    ended = days.select("customer_id", F.col("last").alias("silent_since"), (F.col("last") + silence).alias("alert_at"), following.alias("next"))
    return ended.where((F.col("alert_at") > since) & (F.col("alert_at") <= until) & (F.col("next").isNull() | (F.col("next") >= F.col("alert_at")))).drop("next")


def _clock(spark: SparkSession, path: str, start: dt.datetime) -> Column:
    """How far the alerts of the batches at ``path`` go."""
    told = try_read(spark, path)
    micros = told.agg(F.max("micros")).first()[0] if told is not None else None
    return ts_lit(start) if micros is None else F.timestamp_micros(F.lit(micros))


def follow(arrived: DataFrame, accounts: DataFrame, sink: str, batch_id: int, watch_from: dt.datetime, stop: dt.datetime) -> None:
    """Keep a batch's signs of life, and write the alerts that fell due by its last document."""
    spark = arrived.sparkSession
    at = F.col("received_at")
    heard = documents.ingest_activity(spread_for_parsing(arrived)).where((at >= ts_lit(watch_from)) & (at < ts_lit(stop)) & F.col("customer_id").isNotNull())
    days = heard.groupBy("customer_id", F.to_date(at).alias("day")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    signs = days.select("customer_id", "first", "last", _period(F.col("last")).alias("period"), F.lit(batch_id).cast("long").alias("batch_id"))
    # A replayed batch replaces its own part.
    signs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period", "batch_id").parquet(f"{sink}/signs")
    since = _clock(spark, f"{sink}/clock/batch_id={batch_id - 1}", watch_from)
    last = arrived.agg(F.unix_micros(F.greatest(F.least(F.max(at), ts_lit(stop)), since)).alias("micros")).first().micros
    write_batch(due_alerts(accounts, sink, since, F.timestamp_micros(F.lit(last)), watch_from), f"{sink}/alerts", batch_id)
    write_batch(spark.range(1).select(F.lit(last).alias("micros")), f"{sink}/clock", batch_id)


def start_dormancy_alerts(spark: SparkSession, source_path: str, accounts: DataFrame, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True, watch_from: dt.datetime = minus_months(DEFAULT_AS_OF, 12), stop: dt.datetime = DEFAULT_AS_OF):
    logs = document_stream(spark, source_path, "activity_logs", max_files_per_trigger)
    writer = logs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, bid: follow(df, accounts, sink, bid, watch_from, stop))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def dormancy_alerts(spark: SparkSession, accounts: DataFrame, sink: str, watch_from: dt.datetime = minus_months(DEFAULT_AS_OF, 12), now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All alerts up to ``now``.

    Those due since the last document are written anew by each call, as if nothing
    more arrived before ``now``.
    """
    rest = f"{sink}/alerts_since_last_document"
    write_table(due_alerts(accounts, sink, _clock(spark, f"{sink}/clock", watch_from), ts_lit(now), watch_from), rest)
    found, raised = spark.read.schema(_ALERT).parquet(rest), read_batches(spark, f"{sink}/alerts")
    return found if raised is None else found.unionByName(raised.select(*found.columns))


def dormancy_alert_stream(spark: SparkSession, source_path: str, accounts: DataFrame, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alerts until caught up; return them all."""
    run_until_caught_up(start_dormancy_alerts(spark, source_path, accounts, f"{out_dir}/table", f"{out_dir}/_checkpoint", max_files_per_trigger))
    return dormancy_alerts(spark, accounts, f"{out_dir}/table")
