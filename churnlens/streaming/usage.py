"""Streaming usage counts: daily active users per feature and the onboarding funnel.

Who was counted for what is kept as bitmaps, one bit for each member id, so exact
counts can be brought up to date without the documents that they came from.  A
batch of clicks adds its bitmaps and recounts the days that it has clicks for,
reading only their weeks; a batch of onboarding steps adds its bitmaps to the
newest ones, which hold everybody so far.  Each batch writes folders of its own,
so a replayed one replaces them, and a document may be as late, or as far in the
future, as it likes without shutting others out.  Readers take the newest count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.clock import week_number
from churnlens.operators.funnel import STEPS, funnel_from_counts, onboarding_funnel
from churnlens.plans.output import try_read
from churnlens.sources import documents
from churnlens.streaming.common import (
    document_stream, latest_per_key, read_batches, run_until_caught_up, write_batch,
)

def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def member_bits(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key, the set of its members: one bitmap for every 32,768 ids, and one without a ``part`` for a null member."""
    part, bit = F.bitmap_bucket_number("member_id").alias("part"), F.coalesce(F.bitmap_bit_position("member_id"), F.lit(0))
    return rows.groupBy(*keys, part).agg(F.bitmap_construct_agg(bit).alias("members"))


def united(bits: DataFrame, *keys: str) -> DataFrame:
    """Bitmaps of the same key and part as one."""
    return bits.groupBy(*keys, "part").agg(F.bitmap_or_agg("members").alias("members"))


def count_days(clicks: DataFrame, sink: str, batch_id: int) -> None:
    """Add a batch's members per feature and day, and recount the days among them."""
    spark = clicks.sparkSession
    members, day = f"{sink}/members", ["feature", "day_start"]
    write_batch(member_bits(clicks, *day).withColumn("week", week_number(F.col("day_start"))), members, batch_id, partition_by="week")
    added = try_read(spark, f"{members}/batch_id={batch_id}")
    if added is None:  # no clicks in this batch
        return
    weeks = [row.week for row in added.select("week").distinct().collect()]
    known = read_batches(spark, members).where((F.col("batch_id") <= batch_id) & F.col("week").isin(weeks))
    known = united(known.join(added.select(*day).distinct(), day, "left_semi"), *day)
    write_batch(known.groupBy(*day).agg(F.sum(F.bitmap_count("members")).alias("count")), f"{sink}/counts", batch_id)


def start_feature_dau(spark: SparkSession, source_path: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    typed = documents.ingest_activity(document_stream(spark, source_path, "activity_logs", max_files_per_trigger))
    clicks = typed.where((F.col("event_type") == "feature_click") & F.col("feature").isNotNull()).select(
        "feature", F.date_trunc("day", "ts").alias("day_start"), "member_id")
    writer = clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: count_days(df, sink, bid))
    return _trigger(writer, available_now).start()


def feature_dau_table(spark: SparkSession, sink: str) -> DataFrame:
    """``feature, day, daily_active_users`` from the newest count of each (feature, day)."""
    batches = read_batches(spark, f"{sink}/counts")
    if batches is None:
        return spark.createDataFrame([], "feature string, day date, daily_active_users bigint")
    latest = latest_per_key(batches, ["feature", "day_start"], ["count"])
    return latest.select("feature", F.to_date("day_start").alias("day"),
                         F.col("count").cast("long").alias("daily_active_users"))


def feature_dau_stream(spark: SparkSession, source_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily-active-users query until caught up; return the current table."""
    base = out_dir.rstrip("/")
    run_until_caught_up(start_feature_dau(spark, source_path, f"{base}/table", f"{base}/_checkpoint",
                                          max_files_per_trigger))
    return feature_dau_table(spark, f"{base}/table")


def count_funnel(steps: DataFrame, sink: str, batch_id: int) -> None:
    """Add a batch's members per step to those so far, and write the funnel."""
    spark = steps.sparkSession
    # Other event types only tell that there are documents at all.
    known = F.when(F.col("event_type").isin(list(STEPS)), F.col("event_type"))
    members = F.when(known.isNotNull(), F.col("member_id"))
    bits = member_bits(steps.select(members.alias("member_id"), known.alias("event_type")), "event_type")
    earlier = read_batches(spark, f"{sink}/members")
    if earlier is not None:
        last = earlier.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if last is not None:
            bits = united(bits.unionByName(earlier.where(F.col("batch_id") == last).drop("batch_id")), "event_type")
    write_batch(bits, f"{sink}/members", batch_id)
    counts = spark.read.parquet(f"{sink}/members/batch_id={batch_id}").groupBy("event_type").agg(
        F.sum(F.bitmap_count("members")).alias("users"), F.count(F.lit(1)).alias("_rows"))
    write_batch(funnel_from_counts(counts), f"{sink}/funnel", batch_id)


def start_onboarding_funnel(spark: SparkSession, source_path: str, sink: str, quarantine_sink: str,
                            checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Two queries on one source: the funnel, and the quarantine of unreadable documents."""
    raw = document_stream(spark, source_path, "onboarding_logs", max_files_per_trigger)
    typed = documents.type_onboarding(raw)
    steps = documents.readable(typed, documents.ONBOARDING_COLUMNS).select("member_id", "event_type")
    counting = _trigger(
        steps.writeStream.option("checkpointLocation", f"{checkpoint}/counts")
        .foreachBatch(lambda df, bid: count_funnel(df, sink, bid)),
        available_now,
    ).start()
    quarantine = _trigger(
        documents.unreadable(typed).writeStream.format("parquet").option("path", quarantine_sink)
        .option("checkpointLocation", f"{checkpoint}/quarantine"),
        available_now,
    ).start()
    return counting, quarantine


def onboarding_funnel_table(spark: SparkSession, sink: str) -> DataFrame:
    """The one-row funnel of the newest batch; no row before the first document arrives."""
    batches = read_batches(spark, f"{sink}/funnel")
    if batches is None:
        return onboarding_funnel(spark.createDataFrame([], "member_id bigint, event_type string"))
    newest = batches.agg(F.max("batch_id").alias("batch_id"))
    return batches.join(newest, "batch_id").drop("batch_id")


def onboarding_funnel_stream(spark: SparkSession, source_path: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    base = out_dir.rstrip("/")
    run_until_caught_up(*start_onboarding_funnel(spark, source_path, f"{base}/table", f"{base}/quarantine",
                                                 f"{base}/_checkpoint", max_files_per_trigger))
    return onboarding_funnel_table(spark, f"{base}/table")
