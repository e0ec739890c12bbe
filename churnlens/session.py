"""Session helpers: the time zone the reports assume and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Every report works on UTC instants and UTC calendar days.
TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Day, week and month boundaries of the reports are UTC boundaries; Spark
    resolves time-zone-aware expressions with the session zone when a
    DataFrame is analysed, so this must run before the plan is built.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or final tables put them under this folder,
    which the cluster shares between executors.  Raises if it is unset: a
    machine-local folder would not survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        value = opt.get() if opt.isDefined() else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs that write tables"
        )
    return value.rstrip("/")
