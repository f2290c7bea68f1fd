"""The monthly report for any set of report months in one plan.

Each fact is scanned once and reduced to small per-month tables: loans to
(month, area), the ledger to (month, area, metric), manager KPIs to (month,
manager, metric) and (month, area) headcount. Report months are then joined to
those tables on "same year, month <= p", so building one month or a backfill
of many runs the same plan, and nothing after the first aggregation grows with
the number of loans or ledger lines.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.periods import report_months, validate_months
from ..operators.allocation import allocate
from ..operators.drivers import driver_shares, monthly_headcount
from ..operators.ledger_metrics import direct_amounts, ledger_month_totals
from ..operators.loan_totals import loan_month_area_totals, with_month_windows
from ..operators.manager_metrics import manager_averages, manager_month_totals, manager_scores
from ..operators.risk import npl_metrics
from ..operators.statement import financial_ratios, profit_and_loss
from ..functions.joins import sized
from ..functions.materialize import materialize
from ..sources.loans import current_loans
from ..sources.managers import manager_dim, manager_kpis
from ..sources.tables import Inputs

AREA_COLUMNS = ["area_id", "metric_id", "value", "yearmonth"]
MANAGER_COLUMNS = ["sales_email", "sales_id", "metric_id", "value", "month_end"]


class MonthlyReport:
    """Builds area and manager metrics for a list of report months."""

    def __init__(self, inputs: Inputs, months: list[int]):
        self.inputs = inputs
        self.spark = inputs.spark
        self.month_list = validate_months(months)
        self.months = report_months(self.spark, self.month_list)
        # every fact row any requested month needs: January of the first year to the last month
        first = min(self.month_list)
        self.span = (first - first % 100 + 1, max(self.month_list))

    # -- reduced inputs -------------------------------------------------------
    @cached_property
    def loans(self) -> DataFrame:
        return current_loans(self.inputs, months=self.span)

    @cached_property
    def loan_totals(self) -> DataFrame:
        # months x areas: a handful of rows per month whatever the number of loans
        return materialize(with_month_windows(loan_month_area_totals(self.loans)), partitions=1)

    @cached_property
    def kpis(self) -> DataFrame:
        return materialize(manager_kpis(self.inputs, with_ids=False))

    @cached_property
    def headcount(self) -> DataFrame:
        return materialize(monthly_headcount(self.kpis), partitions=1)

    @cached_property
    def ledger_totals(self) -> DataFrame:
        # months x areas x metrics: bounded by the calendar and the rule set
        return materialize(ledger_month_totals(self.inputs, self.span), partitions=1)

    @cached_property
    def area_ids(self) -> DataFrame:
        return self.inputs.area_ids

    @cached_property
    def managers(self) -> DataFrame:
        return materialize(manager_dim(self.inputs).select("sales_email", F.col("id").alias("sales_id"),
                                                           "sales_name"))

    # -- area metrics -----------------------------------------------------------
    @cached_property
    def direct(self) -> DataFrame:
        return materialize(direct_amounts(self.ledger_totals, self.months), partitions=1)

    @cached_property
    def shares(self) -> DataFrame:
        return materialize(driver_shares(self.loan_totals, self.headcount, self.months), partitions=1)

    @cached_property
    def leaves(self) -> DataFrame:
        return allocate(self.direct, self.shares, self.area_ids, self.month_list)

    @cached_property
    def pnl(self) -> DataFrame:
        return materialize(profit_and_loss(self.leaves, self.headcount, self.area_ids, self.month_list),
                           partitions=1)

    @cached_property
    def ratios(self) -> DataFrame:
        return financial_ratios(self.pnl)

    @cached_property
    def npl(self) -> DataFrame:
        return materialize(npl_metrics(self.loan_totals, self.months), partitions=1)

    @staticmethod
    def _area_frame(df: DataFrame) -> DataFrame:
        return df.select("area_id", F.col("metric_id").cast("long").alias("metric_id"),
                         F.col("value").cast("double").alias("value"), F.col("p").alias("yearmonth"))

    def area_metrics(self) -> DataFrame:
        """Metrics 1-32 and 48-50 per area and report month."""
        return self._area_metrics

    @cached_property
    def _area_metrics(self) -> DataFrame:
        return materialize(self._area_frame(self.pnl).unionByName(self._area_frame(self.ratios))
                           .unionByName(self._area_frame(self.npl)), partitions=1)

    # -- manager metrics ---------------------------------------------------------
    @cached_property
    def averages(self) -> DataFrame:
        return materialize(manager_averages(manager_month_totals(self.kpis), self.months))

    @cached_property
    def scores(self) -> DataFrame:
        return manager_scores(self.averages)

    def _manager_frame(self, df: DataFrame) -> DataFrame:
        return (df.join(sized(self.managers.select("sales_email", "sales_id")), "sales_email", "left")
                .select("sales_email", "sales_id", F.col("metric_id").cast("long").alias("metric_id"),
                        F.col("value").cast("double").alias("value"), F.col("p").alias("month_end")))

    def manager_metrics(self) -> DataFrame:
        """Metrics 33-35, 44, 45 and scores 41-43, 46, 47 per manager and report month."""
        return self._manager_frame(self.averages.unionByName(self.scores))

    def report_rows(self) -> DataFrame:
        """Both metric tables in one long frame keyed by entity kind and id."""
        areas = self.area_metrics().select(
            F.lit("area").alias("entity_kind"), F.col("area_id").alias("entity_id"),
            F.lit(None).cast("long").alias("sales_id"), "metric_id", "value", "yearmonth")
        managers = self.manager_metrics().select(
            F.lit("manager").alias("entity_kind"), F.col("sales_email").alias("entity_id"),
            "sales_id", "metric_id", "value", F.col("month_end").alias("yearmonth"))
        return areas.unionByName(managers)


def build(inputs: Inputs, months: list[int] | None = None) -> MonthlyReport:
    return MonthlyReport(inputs, months or config.DEFAULT_YEAR_MONTHS)
