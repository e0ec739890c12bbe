"""Where jobs put the tables they write, and how they write them.

Every written table lives under the shared folder the cluster names in
``spark.checkpoint.dir``, in a sub-folder per input data set and job, so
reports built from different inputs never mix.  Tables are Parquet folders
written with ``mode("overwrite")``: a rerun replaces a table instead of
appending to it, and Spark's output committer makes each write all-or-nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnlens.session import shared_dir


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, used to keep outputs of different inputs apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """``<shared folder>/churnlens/<input tag>/<job>``."""
    return f"{shared_dir(spark)}/churnlens/{dataset_tag(data_dir)}/{job}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`.

    Pass ``schema`` for partitioned tables: a partitioned write of no rows
    leaves no data files to infer a schema from.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    Any other reason for not reading it, such as a damaged file, is raised: a job that
    took its log for missing would start again from nothing.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without rows
            return None
        raise


def written_rows(spark: SparkSession, path: str) -> int:
    """Row count of a written table; Parquet answers it from file footers."""
    return spark.read.parquet(path).count()
