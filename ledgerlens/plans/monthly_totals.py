"""Loan and ledger totals per month, kept beside the stored facts.

A report needs only these totals, and a delivery changes those of few months. So each month is
counted once, and again when a later delivery brings rows of it, when a workbook that held rows of
it is delivered anew, or when the outlets, areas or account rules change. Everything else is read back.
Both tables of a month are counted together and become visible with one record (see ``sources.commits``).
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..operators.ledger_metrics import ledger_month_totals
from ..operators.loan_totals import loan_month_area_totals, with_month_windows
from ..sources.commits import Commits
from ..sources.fact_store import WORKBOOK, FactStore
from ..sources.loans import current_loans
from ..sources.tables import SCHEMAS, Inputs
from .monthly import MonthlyReport

FACT_TABLES = ["loan_snapshots", "ledger_entries"]
RULE_TABLES = ["pos_outlets", "sales_areas", "account_rules"]


class MonthlyTotals:
    """The totals of the facts below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, f"{root}/totals"
        self.facts, self.commits = FactStore(spark, f"{root}/facts"), Commits(spark, f"{root}/totals/commits")

    def changed(self) -> dict[int, int]:
        """For each month the number of the last load that changed its facts."""
        loads = [(r.version, r.number, r.label == WORKBOOK) for r in self.facts.commits.records("facts")]
        if not loads:
            return {}
        numbers = F.broadcast(self.spark.createDataFrame(loads, "version string, number long, book boolean"))
        # A workbook takes the place of its earlier deliveries, also in months that it no longer has.
        redelivered = F.max("number").over(Window.partitionBy("table_name", "source_file", "book"))
        loaded = (self.facts.register().where(F.col("table_name").isin(FACT_TABLES)).join(numbers, "version")
                  .withColumn("changed", F.when(F.col("book"), redelivered).otherwise(F.col("number"))))
        return {r.month: r.changed for r in loaded.where("month is not null").groupBy("month").agg(F.max("changed").alias("changed")).collect()}

    def counted(self) -> dict[int, tuple[str, int, str]]:
        """For each month the version with its totals, the last load that they include, and the digest of the rules."""
        return {m: (r.version, int(r.label.split()[0]), r.label.split()[1]) for r in self.commits.records("totals") for m in r.months}

    def rules_digest(self, inputs: Inputs) -> str:
        """A number that changes with the rows of the rule tables, whatever their order."""
        return "/".join(str(inputs.table(t).agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]) for t in RULE_TABLES)

    def refresh(self, inputs: Inputs, first_month: int, last_month: int) -> list[int]:
        """Count the months of a span whose totals are missing or out of date; return these months."""
        seen, changed, known, rules = self.commits.last(), self.changed(), self.counted(), self.rules_digest(inputs)
        stale = sorted(m for m, number in changed.items() if first_month <= m <= last_month
                       and (m not in known or known[m][1] < number or known[m][2] != rules))
        if not stale and seen:
            return []
        rows = {t: self.facts.rows(t).where(F.col("month").isin(stale)).select(*SCHEMAS[t].fieldNames()) for t in FACT_TABLES}
        part, version = inputs.replaced(**rows), uuid.uuid4().hex
        for table, totals in (("loans", loan_month_area_totals(current_loans(part)).withColumnRenamed("kpi_month", "month")),
                              ("ledger", ledger_month_totals(part))):
            totals.withColumn("version", F.lit(version)).write.parquet(f"{self.folder}/{table}/{version}")
        self.commits.add("totals", version, stale, seen, f"{max(changed.values(), default=0)} {rules}")
        return stale

    def read(self, table: str, first_month: int, last_month: int) -> DataFrame:
        """The stored totals of a span of months, each month from its latest count."""
        chosen = {m: version for m, (version, *_) in self.counted().items() if first_month <= m <= last_month}
        versions = sorted(set(chosen.values())) or [self.commits.records("totals")[-1].version]
        latest = F.broadcast(self.spark.createDataFrame(list(chosen.items()), "month long, version string"))
        stored = self.spark.read.parquet(*[f"{self.folder}/{table}/{v}" for v in versions])
        return stored.join(latest, ["month", "version"], "left_semi").drop("version")


class IncrementalReport(MonthlyReport):
    """A monthly report from stored totals, of which it first brings those up to date that it needs."""

    def __init__(self, inputs: Inputs, months: list[int], totals: MonthlyTotals):
        super().__init__(inputs, months)
        self.totals = totals

    @cached_property
    def current_totals(self) -> MonthlyTotals:
        self.totals.refresh(self.inputs, *self.span)
        return self.totals

    @cached_property
    def loan_totals(self) -> DataFrame:
        totals = self.current_totals.read("loans", *self.span).withColumnRenamed("month", "kpi_month")
        return materialize(with_month_windows(totals), partitions=1)

    @cached_property
    def ledger_totals(self) -> DataFrame:
        return materialize(self.current_totals.read("ledger", *self.span), partitions=1)
