"""Streaming ingest of activity documents into typed, de-duplicated events.

Each micro-batch is typed with the same column expressions as the batch
ingest, after a micro-batch with fewer partitions than task slots is spread
over the slots.  Rows without a usable time or customer id go to a quarantine sink.
The rest keep the first arrival (lowest ``log_seq``) of each key
``(customer_id, ts, event_type)``: within the batch by one aggregation, and
against earlier batches by an anti join with the events already emitted.
Emitted events are partitioned by week, and the lookup opens only the weeks that
the batch's own events fall into, so one stray date costs one more week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.clock import week_number
from churnlens.operators.cleaning import first_per_key
from churnlens.sources import documents
from churnlens.sources.tables import spread_for_parsing
from churnlens.streaming.common import document_stream, read_batches, run_until_caught_up, write_batch

#: Columns of an emitted event.
STREAM_EVENT_COLUMNS = (
    "log_seq", "received_at", "member_id", "customer_id", "ts", "event_type",
    "feature", "session_duration_sec", "subscription_tier",
)
EVENT_KEY = ["customer_id", "ts", "event_type"]


def _reason() -> F.Column:
    return F.coalesce(
        documents.quarantine_reason(),
        F.when(F.col("customer_id").isNull(), F.lit("no_customer_id")),
    )


def process_batch(spark: SparkSession, raw: DataFrame, batch_id: int, events_sink: str, quarantine_sink: str) -> None:
    """Type one micro-batch of raw documents, quarantine unusable rows and emit first arrivals."""
    typed = documents.type_activity(spread_for_parsing(raw)).withColumn("reason", _reason()).persist()
    try:
        write_batch(typed.where(F.col("reason").isNotNull()).select("log_seq", "received_at", "reason"),
                    quarantine_sink, batch_id)
        usable = typed.where(F.col("reason").isNull()).select(*STREAM_EVENT_COLUMNS)
        firsts = first_per_key(usable, EVENT_KEY).withColumn("week", week_number(F.col("ts")))
        emitted = read_batches(spark, events_sink)
        if emitted is not None:
            weeks = [row.week for row in usable.select(week_number(F.col("ts")).alias("week")).distinct().collect()]
            seen = emitted.where((F.col("batch_id") < batch_id) & F.col("week").isin(weeks)).select(*EVENT_KEY)
            firsts = firsts.join(seen, EVENT_KEY, "left_anti")
        write_batch(firsts.select(*STREAM_EVENT_COLUMNS, "week"), events_sink, batch_id, partition_by="week")
    finally:
        typed.unpersist()


def start_activity_ingest(spark: SparkSession, source_path: str, events_sink: str, quarantine_sink: str,
                          checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest query; with ``available_now`` it stops once the source is caught up."""
    raw = document_stream(spark, source_path, "activity_logs", max_files_per_trigger)
    writer = (
        raw.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: process_batch(spark, df, bid, events_sink, quarantine_sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_activity_stream(spark: SparkSession, source_path: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest until caught up and return every emitted event."""
    base = out_dir.rstrip("/")
    q = start_activity_ingest(spark, source_path, f"{base}/events", f"{base}/quarantine", f"{base}/_checkpoint",
                              max_files_per_trigger)
    run_until_caught_up(q)
    emitted = read_batches(spark, f"{base}/events")
    if emitted is None:
        return spark.createDataFrame([], documents.type_activity(
            spark.createDataFrame([], "log_seq bigint, received_at timestamp, source string, doc string")
        ).select(*STREAM_EVENT_COLUMNS).schema)
    return emitted.select(*STREAM_EVENT_COLUMNS)
