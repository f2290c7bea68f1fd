"""Keeping the loan fact current while snapshot files keep arriving.

The state table holds, for each month, merged rows (the latest version of every application) and
the rows that arrived since. A micro-batch is only added to its months, so it costs as much
as its own rows. Once a month's later rows outgrow its merged ones, the month is merged and
written anew. Readers get the latest version of every (kpi_month, application_id): the latest
``loaded_at`` wins, so an older re-delivery never replaces a newer row.

New rows and merged months become visible with one small record, so a stop at any moment loses
nothing, and replaying a batch after a restart only adds copies, which count once. The fact is the
state's rows with a known POS; the others form the quarantine.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..sources.commits import Commits
from ..sources.loans import FACT_COLUMNS, add_city, latest_versions
from ..sources.tables import SCHEMAS, Inputs


ADDED = "added"


class LoanState:
    """The latest version of every key, from the merged rows of each month and those added since."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark, self.folder = spark, os.path.join(work_dir, "state")
        self.commits = Commits(spark, os.path.join(work_dir, "commits"))

    def parts(self) -> dict[int, list[str]]:
        """For each month the versions that hold its rows: the merged one, then those added since."""
        found: dict[int, list[str]] = {}
        for r in self.commits.records("state"):
            for m in r.months:
                found[m] = [*(found.get(m, []) if r.label == ADDED else []), r.version]
        return found

    def stored(self, parts: dict[int, list[str]]) -> DataFrame:
        """All rows in these parts of the months, with their ``version``."""
        folders = [os.path.join(self.folder, f"version={v}", f"kpi_month={m}") for m, versions in parts.items() for v in versions]
        schema = StructType([*SCHEMAS["loan_snapshots"].fields, StructField("version", StringType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.folder).parquet(*folders).select(*schema.fieldNames())

    def rows(self, months: list[int] | None = None) -> DataFrame:
        return latest_versions(self.stored({m: v for m, v in self.parts().items() if months is None or m in months}).drop("version"))

    def _write(self, rows: DataFrame, months: list[int], batch_id: int, seen: int, label: str) -> int:
        version = f"{batch_id}-{uuid.uuid4().hex}"
        rows.hint("rebalance", "kpi_month").write.partitionBy("kpi_month").parquet(os.path.join(self.folder, f"version={version}"))
        return self.commits.add("state", version, months, seen, label)

    def outgrown(self, months: list[int]) -> list[int]:
        """Those of ``months`` with more rows added since their last merge than merged ones."""
        parts = {m: v for m, v in self.parts().items() if m in months and len(v) > 1}
        merged, added = Counter(), Counter()
        for r in self.stored(parts).groupBy("kpi_month", "version").count().collect():
            (merged if r.version == parts[r.kpi_month][0] else added)[r.kpi_month] += r["count"]
        return sorted(m for m in parts if added[m] > merged[m])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch to its months, then merge the months that have outgrown their merged rows."""
        seen = self.commits.last()
        months = [r.kpi_month for r in batch.select("kpi_month").distinct().collect()]
        if months:
            seen = self._write(batch, months, batch_id, seen, ADDED)
            if large := self.outgrown(months):
                self._write(self.rows(large), large, batch_id, seen, "")


def run_loan_stream(spark: SparkSession, source_dir: str, work_dir: str,
                    files_per_batch: int = 8) -> None:
    """Consume every file now in ``source_dir`` (oldest first) and stop.

    ``work_dir`` holds the state table, its commits and the stream checkpoint;
    rerunning with the same folder resumes where the last run stopped.
    """
    stream = (spark.readStream.schema(SCHEMAS["loan_snapshots"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(lambda batch, number: LoanState(batch.sparkSession, work_dir).merge(batch, number))
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def streamed_loan_fact(inputs: Inputs, work_dir: str) -> DataFrame:
    """The current loan fact from the stream's state: known POS, area and province."""
    state = LoanState(inputs.spark, work_dir)
    pos = inputs.small("pos_outlets").select("pos_code", "area_id")
    loans = state.rows().join(pos, F.col("pos_cde") == F.col("pos_code"), "inner")
    # Spellings of replaced versions do no harm, so they are read without looking for the latest ones.
    return add_city(loans, inputs, state.stored(state.parts())).select(*FACT_COLUMNS)


def streamed_quarantine(inputs: Inputs, work_dir: str) -> DataFrame:
    state = LoanState(inputs.spark, work_dir).rows()
    pos = inputs.small("pos_outlets").select("pos_code")
    return (state.join(pos, F.col("pos_cde") == F.col("pos_code"), "left_anti")
            .withColumn("reason", F.lit("unknown_pos")))
