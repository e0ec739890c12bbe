"""Shared pieces of the streaming jobs: sources, per-batch table folders, run helpers.

Streaming jobs read raw document tables as a Parquet file stream (new files
are picked up in arrival order) and keep their progress in a checkpoint
folder, so a restarted query resumes after the last committed micro-batch.
Sinks written from ``foreachBatch`` put each micro-batch in its own folder
``batch_id=<n>`` written with ``mode("overwrite")``: when Spark replays a
batch after a failure it rewrites the same folder with the same rows, which
makes the sink exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.plans.output import try_read
from churnlens.sources.tables import SCHEMAS


def _stream_location(spark: SparkSession, path: str, table: str) -> tuple[str, str | None]:
    """``(folder, file name filter)`` to stream ``path`` from.

    A file stream watches a folder.  A table stored as a single Parquet file
    is streamed from its parent folder, restricted to that file name.
    """
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return path.rstrip("/").rsplit("/", 1)[0], name
    return path, None


def document_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw document table at ``path`` (a Parquet file or a folder of files) with its schema."""
    folder, name = _stream_location(spark, path, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, sink: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch to ``sink/batch_id=<batch_id>``, replacing a partial earlier attempt."""
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else df.write
    writer.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str) -> DataFrame | None:
    """All micro-batch folders of a sink, with their ``batch_id`` column; None before the first batch."""
    return try_read(spark, sink)


def latest_per_key(batches: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` per key, for sinks that receive updated values."""
    last = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    return batches.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
