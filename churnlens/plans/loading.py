"""Load the relational tables into typed tables, rejecting rows with a bad key.

Each table is read with its declared schema.  A row is rejected when its key
(first column) is null or repeats a key seen at an earlier position of the
source; the position is (file path, row index in the file), taken from the
Parquet reader's hidden ``_metadata`` columns, so it is stable across task
retries and executor loss.  The first row of each key is chosen with one
aggregation of ``min(struct(position, row))`` per key, whose map-side partial
aggregation absorbs a heavily repeated key, and the rejected rows are the
rest, found with an anti join on (key, position).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.plans.output import write_table, written_rows
from churnlens.sources.tables import CORE_TABLES, SCHEMAS, table_path


def with_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (row index within the file) from the Parquet scan metadata."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def split_by_key(positioned: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejected)``: first row per non-null key, and every other row with a ``reason``."""
    key = columns[0]
    keyed = positioned.where(F.col(key).isNotNull())
    first = keyed.groupBy(key).agg(F.min(F.struct("_file", "_row", *columns[1:])).alias("_first"))
    loaded = first.select(key, *[F.col(f"_first.{c}").alias(c) for c in ["_file", "_row", *columns[1:]]])
    repeats = keyed.join(loaded.select(key, "_file", "_row"), [key, "_file", "_row"], "left_anti")
    rejected = (
        positioned.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
        .unionByName(repeats.withColumn("reason", F.lit("repeated_key")))
    )
    return loaded.select(*columns), rejected.select(*columns, "reason", "_file", "_row")


def load_core_tables(spark: SparkSession, data_dir: str, out_dir: str,
                     tables: tuple[str, ...] = CORE_TABLES) -> DataFrame:
    """Write ``out_dir/tables/<name>`` and ``out_dir/quarantine/<name>``; report the counts.

    Returns ``table_name, rows_read, rows_loaded, rows_rejected``, one row
    per table, counted from the written tables.
    """
    def load(name: str) -> tuple[str, int, int, int]:
        source = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
        loaded, rejected = split_by_key(with_position(source), source.columns)
        loaded_path = f"{out_dir.rstrip('/')}/tables/{name}"
        rejected_path = f"{out_dir.rstrip('/')}/quarantine/{name}"
        write_table(loaded, loaded_path)
        write_table(rejected, rejected_path)
        return name, source.count(), written_rows(spark, loaded_path), written_rows(spark, rejected_path)

    # The tables are independent, so their jobs are submitted together and share the
    # cluster's task slots instead of running one small table after another.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        rows = list(pool.map(load, tables))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
        T.StructField("rows_loaded", T.LongType()), T.StructField("rows_rejected", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)
