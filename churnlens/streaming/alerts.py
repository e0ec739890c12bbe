"""Alerts and prompts on arriving rows.

Ticket alerts can be withdrawn: a late ticket may move a surge's alert to an
earlier ticket.  Tickets are kept by the 30-day period that they were created in,
and one can change alerts of its own and the next two periods only.  So a
micro-batch reads the periods around its own tickets, works out the alerts of the
customers concerned anew, and writes them as the newest word on each customer
and period.

Invite prompts are final.  What a member did first, starting a project or inviting
someone, decides; a member once decided is remembered in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.alerts import ticket_surges
from churnlens.sources import documents
from churnlens.streaming.common import document_stream, latest_per_key, read_batches, run_until_caught_up, write_batch

PERIOD_DAYS = 30
#: An alert depends on tickets of up to twice 30 days before it.
PERIODS_BACK = 2


def _period(time: Column) -> Column:
    return F.floor(F.unix_date(F.to_date(time)) / PERIOD_DAYS).cast("int")


def revise_alerts(arrived: DataFrame, sink: str, batch_id: int) -> None:
    """Keep a batch's tickets, and write the alerts of every customer and period that they can change."""
    spark = arrived.sparkSession
    kept = arrived.where("ticket_id is not null and customer_id is not null and created_at is not null")
    kept = kept.select("ticket_id", "customer_id", "created_at", _period(F.col("created_at")).alias("period"))
    if kept.isEmpty():
        return
    tickets = f"{sink}/tickets"
    # Partitioned by period first, so that a reader opens no others; a replayed batch replaces its own part.
    by_batch = kept.withColumn("batch_id", F.lit(batch_id).cast("long"))
    by_batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period", "batch_id").parquet(tickets)
    ahead = F.explode(F.sequence("period", F.col("period") + PERIODS_BACK))
    touched = kept.select("customer_id", ahead.alias("period")).distinct().checkpoint()
    periods = [row.period for row in touched.select("period").distinct().collect()]  # one number for each 30 days
    read = sorted({period - back for period in periods for back in range(PERIODS_BACK + 1)})
    known = spark.read.parquet(tickets).where(F.col("period").isin(read) & (F.col("batch_id") <= batch_id))
    known = known.join(touched.select("customer_id").distinct(), "customer_id", "left_semi").dropDuplicates(["ticket_id"])
    found = ticket_surges(known).withColumn("period", _period(F.col("alert_at")))
    alerts = found.groupBy("customer_id", "period").agg(F.collect_list(F.struct("ticket_id", "alert_at", "tickets_30d")).alias("alerts"))
    write_batch(touched.join(alerts, ["customer_id", "period"], "left"), f"{sink}/alerts", batch_id)


def ticket_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts as they stand after the last batch."""
    batches = read_batches(spark, f"{sink}/alerts")
    if batches is None:
        return spark.createDataFrame([], "ticket_id bigint, customer_id bigint, alert_at timestamp, tickets_30d bigint")
    newest = latest_per_key(batches, ["customer_id", "period"], ["alerts"]).select("customer_id", F.explode("alerts").alias("a"))
    return newest.select("a.ticket_id", "customer_id", "a.alert_at", "a.tickets_30d")


def start_ticket_alerts(spark: SparkSession, source_path: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    tickets = document_stream(spark, source_path, "support_tickets", max_files_per_trigger)
    writer = tickets.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, bid: revise_alerts(df, sink, bid))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def ticket_alert_stream(spark: SparkSession, source_path: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alerts until caught up; return them all."""
    run_until_caught_up(start_ticket_alerts(spark, source_path, f"{out_dir}/table", f"{out_dir}/_checkpoint", max_files_per_trigger))
    return ticket_alerts(spark, f"{out_dir}/table")


STARTED, INVITED = "first_project", "invited_teammate"
_STEP = "member_id bigint, log_seq bigint, received_at timestamp, ts timestamp, event_type string"


def _first_rows(rows: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Each member's row with the lowest ``log_seq``."""
    table = pa.Table.from_batches(rows).sort_by([("member_id", "ascending"), ("log_seq", "ascending")])
    members = table["member_id"].to_numpy()
    return table.take(np.flatnonzero(np.diff(members, prepend=members[:1] - 1))).to_batches()


def first_steps(batches: Iterator[pa.RecordBatch], least: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Each member's first row of a task; rows are thinned out whenever ``least`` have come and their number has doubled."""
    held, size, full = [], 0, least
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= full:
            held = _first_rows(held)
            size = sum(map(len, held))
            full = max(least, 2 * size)
    if size:
        yield from _first_rows(held)


def start_invite_prompts(spark: SparkSession, source_path: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append a row to ``sink`` for each member to prompt.

    Files must arrive in order of ``log_seq``.  Of each micro-batch, one row of a member
    reaches the state, which holds the members decided so far; for very many members, let
    the session keep it in RocksDB.
    """
    steps = documents.ingest_onboarding(document_stream(spark, source_path, "onboarding_logs", max_files_per_trigger))
    steps = steps.where(F.col("member_id").isNotNull() & F.col("event_type").isin(STARTED, INVITED))
    steps = steps.select("member_id", "log_seq", "received_at", "ts", "event_type").mapInArrow(first_steps, _STEP)
    decided = steps.repartition("member_id").mapInArrow(first_steps, _STEP).dropDuplicates(["member_id"])
    prompts = decided.where(F.col("event_type") == STARTED).select("member_id", "log_seq", F.col("received_at").alias("prompted_at"), F.col("ts").alias("project_ts"))
    writer = prompts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def invite_prompts(spark: SparkSession, sink: str, team_members: DataFrame) -> DataFrame:
    """All prompts so far with the members' account, null for a member that ``team_members`` lacks."""
    prompts = spark.read.schema("member_id bigint, log_seq bigint, prompted_at timestamp, project_ts timestamp").parquet(sink)
    accounts = team_members.groupBy("member_id").agg(F.min("customer_id").alias("customer_id"))
    return prompts.join(accounts, "member_id", "left").select("member_id", "customer_id", "log_seq", "prompted_at", "project_ts")


def invite_prompt_stream(spark: SparkSession, source_path: str, team_members: DataFrame, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the prompts until caught up; return them all."""
    run_until_caught_up(start_invite_prompts(spark, source_path, f"{out_dir}/prompts", f"{out_dir}/_checkpoint", max_files_per_trigger))
    return invite_prompts(spark, f"{out_dir}/prompts", team_members)
