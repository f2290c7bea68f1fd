"""Idempotent sinks: replacing report months, and the run log."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN_FILES, OPEN_PERIODS = "spark.sql.maxConcurrentOutputFileWriters", 60

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("job", T.StringType(), False),
    T.StructField("parameter", T.StringType(), True),
    T.StructField("start_at", T.TimestampType(), False),
    T.StructField("end_at", T.TimestampType(), True),
    T.StructField("is_successful", T.BooleanType(), False),
    T.StructField("error_message", T.StringType(), True),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Spark so that shared and remote folders count."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_periods(df: DataFrame, folder: str, period_col: str, mode: str = "errorifexists") -> None:
    """Write ``df`` to a folder of its own by period, straight from the tasks that hold its rows.

    A task keeps one file open for each period that it meets, so the rows are neither shuffled nor
    sorted. Only a task with more periods than ``OPEN_PERIODS`` sorts what is left.
    """
    spark = df.sparkSession
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(OPEN_PERIODS))
    try:
        df.write.mode(mode).partitionBy(period_col).parquet(folder)
    finally:
        spark.conf.set(OPEN_FILES, before)


def replace_partitions(df: DataFrame, table_dir: str, period_col: str, in_order: bool = False) -> None:
    """Overwrite exactly the periods present in ``df``; other periods stay.

    A large period is written by several tasks, as Spark splits what is rebalanced. Rows that
    are ``in_order`` of their periods already are written as they lie.
    """
    ((df if in_order else df.hint("rebalance", period_col)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(period_col).parquet(table_dir))


def append_run_log(spark: SparkSession, log_dir: str, job: str, parameter: str,
                   start_at: dt.datetime, end_at: dt.datetime, ok: bool,
                   error: str | None = None) -> None:
    """Append one run record (job, parameter, start, end, success, error text)."""
    append_run_logs(spark, log_dir, job, [parameter], start_at, end_at, ok, error)


def append_run_logs(spark: SparkSession, log_dir: str, job: str, parameters: list[str], start_at: dt.datetime,
                    end_at: dt.datetime, ok: bool, error: str | None = None) -> None:
    """Append one run record for each of ``parameters``."""
    rows = [(uuid.uuid4().hex, job, parameter, start_at, end_at, ok, error) for parameter in parameters]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_dir)


def read_run_log(spark: SparkSession, log_dir: str) -> DataFrame:
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_dir)


def successful_parameters(spark: SparkSession, log_dir: str, job: str) -> set[str]:
    """Parameters of runs of ``job`` logged as successful."""
    rows = (read_run_log(spark, log_dir).where((F.col("job") == job) & F.col("is_successful"))
            .select("parameter").distinct().collect())
    return {r.parameter for r in rows}
