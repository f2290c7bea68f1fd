"""Streaming ledger jobs: running YTD totals and late-posting alerts.

Ledger files are read as a stream, and any file may arrive late. All lines seen so far are
kept in a table partitioned by posting month, with the few columns that the job needs. Each batch is
compared with the keys of its own months and files only, and its new lines are added. What was added
is then read back to be counted or checked, so the lines are shuffled and compared once. Every batch
writes to folders of its own, which a replay after a restart overwrites, so no line is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import as_money
from ..functions.periods import month_key, year_of
from ..operators.accounts import load_rules, metric_of
from ..operators.ledger_metrics import area_char
from ..operators.quality import late_postings
from ..sources.ledger import LINE_KEY
from ..sources.sinks import path_exists, write_periods
from ..sources.tables import SCHEMAS, Inputs

POSTED = ["transaction_date", "account_code", "amount", "loaded_at"]
SEEN_SCHEMA = "source_file string, line_no bigint, batch bigint, month bigint"
TOTALS_SCHEMA = "year int, area_id string, metric_id bigint, amount decimal(38,0), lines bigint, batch bigint"


def _each_new_line(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int, result: str,
                   taken: Callable[[DataFrame], DataFrame], work: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``work(new lines)`` of every batch below the folder ``result``; stop when caught up.

    ``taken`` picks the lines that count and, beside their key and ``month``, the columns that ``work`` needs.
    These hold numbers and times only, so that repeats are found by hashing instead of sorting.
    """
    seen_dir = os.path.join(work_dir, "seen")

    def consume(batch: DataFrame, batch_id: int) -> None:
        session, own_dir = batch.sparkSession, os.path.join(seen_dir, f"batch={batch_id}")
        dated = batch.withColumn("month", month_key(F.col("transaction_date")))
        lines = taken(dated)
        new = lines.repartition(*LINE_KEY).dropDuplicates(LINE_KEY)
        if path_exists(session, seen_dir):
            found = dated.select("month", "source_file").distinct().collect()
            months, files = ({r[c] for r in found} for c in ("month", "source_file"))
            seen = (session.read.schema(SEEN_SCHEMA).parquet(seen_dir)
                    .where(F.col("month").isin(months) & F.col("source_file").isin(files) & (F.col("batch") < batch_id)))
            new = new.join(seen, LINE_KEY, "left_anti").select(*lines.columns)
        # no more tasks than can run at once, as each writes a file for every month that it meets
        write_periods(new.coalesce(session.sparkContext.defaultParallelism), own_dir, "month", "overwrite")
        work(session.read.schema(lines.schema).parquet(own_dir)).write.mode("overwrite").parquet(
            os.path.join(work_dir, result, f"batch={batch_id}"))

    stream = (spark.readStream.schema(SCHEMAS["ledger_entries"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(consume)
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_ytd_totals_stream(inputs: Inputs, source_dir: str, work_dir: str, files_per_batch: int = 8) -> None:
    """Maintain (year, area, metric) YTD totals of kept ledger lines; stop when caught up."""
    rules = load_rules(inputs.account_rules)
    areas = F.array(*[F.lit(r.area_id) for r in inputs.area_ids.collect()]).cast("array<string>")

    def kept(lines: DataFrame) -> DataFrame:
        return (lines.select(*LINE_KEY, "month", F.array_position(areas, area_char()).alias("area"), "account_code", "amount")
                .where("area > 0"))

    def totals(lines: DataFrame) -> DataFrame:
        # accounts are few, so the rules are tried on their totals instead of on every line
        accounts = lines.groupBy(year_of(F.col("month")).cast("int").alias("year"), "area", "account_code").agg(
            F.sum(as_money(F.col("amount"))).alias("amount"), F.count(F.lit(1)).alias("lines"))
        return (accounts.withColumn("metric_id", metric_of(F.col("account_code"), rules).cast("long")).where("metric_id is not null")
                .groupBy("year", F.element_at(areas, F.col("area").cast("int")).alias("area_id"), "metric_id")
                .agg(F.sum("amount").cast("decimal(38,0)").alias("amount"), F.sum("lines").alias("lines")))

    _each_new_line(inputs.spark, source_dir, work_dir, files_per_batch, "totals", kept, totals)


def streamed_ytd_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The totals as they stand, added up over the batches."""
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(os.path.join(work_dir, "totals"))
    return totals.groupBy("year", "area_id", "metric_id").agg(
        (F.sum("amount").cast("double") / F.lit(1_000_000.0)).alias("value"), F.sum("lines").alias("lines"))


def run_late_postings_stream(spark: SparkSession, source_dir: str, work_dir: str, grace_days: int = 7,
                             files_per_batch: int = 8) -> None:
    """Append one alert per distinct ledger line posted after its month closed."""
    _each_new_line(spark, source_dir, work_dir, files_per_batch, "alerts",
                   lambda lines: lines.select(*LINE_KEY, "month", *POSTED), lambda lines: late_postings(lines, grace_days))


def streamed_late_postings(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(work_dir, "alerts")).drop("batch")
