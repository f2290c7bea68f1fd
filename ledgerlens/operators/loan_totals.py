"""Loans reduced to one row per (month, area).

Everything the drivers, the NPL metrics and the write-off reports need from the
loan fact is computed in this one conditional aggregate, so the (largest) loan
table is scanned and shuffled once. Partial aggregation before the exchange
absorbs the skew of a few hot points of sale: each task sends at most one row
per (month, area).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import as_money
from ..functions.periods import year_of
from ..sources.loans import bucket, current_loans
from ..sources.tables import Inputs

def zero():
    """Decimal zero for money sums."""
    return F.lit(0).cast("decimal(38,0)")


def loan_month_area_totals(loans: DataFrame, *also: str) -> DataFrame:
    """Per (kpi_month, area_id) and the columns ``also``: counts and sums by debt group and write-off.

    Sums use SQL semantics (NULL when nothing was added) so that a month in
    which an area has no qualifying loans stays out of a driver's mean.
    """
    op = as_money(F.col("outstanding_principal"))
    b = bucket()
    is_wo = F.col("kpi_month") == F.col("write_off_month")
    wo = as_money(F.col("write_off_balance_principal"))
    return loans.groupBy("kpi_month", "area_id", *also).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(op).alias("balance"),
        F.sum(F.when(b == 1, op)).alias("bucket1_balance"),
        F.sum(F.when(b == 2, op)).alias("bucket2_balance"),
        F.sum(F.when(b.isin(2, 3, 4, 5), op)).alias("overdue_balance"),
        F.sum(F.when(b.isin(3, 4, 5), op)).alias("bad_balance"),
        F.count(F.when(b == 1, 1)).alias("bucket1_loans"),
        F.count(F.when(b == 2, 1)).alias("bucket2_loans"),
        F.count(F.when(b.isin(2, 3, 4, 5), 1)).alias("overdue_loans"),
        F.count(F.when(b.isin(3, 4, 5), 1)).alias("bad_loans"),
        F.sum("psdn").alias("new_customers"),
        F.sum(F.when(is_wo, wo)).alias("write_off_principal"),
        F.count(F.when(is_wo, 1)).alias("write_off_events"),
        # the D7 driver adds zero for non-qualifying rows instead of skipping them
        F.sum(F.when(b.isin(2, 3, 4, 5), op).otherwise(zero())).alias("d7_overdue"),
        F.sum(F.when(is_wo, wo).otherwise(zero())).alias("d7_write_off"),
    )


def with_month_windows(totals: DataFrame) -> DataFrame:
    """Add all-area month totals and running YTD sums per area (tiny table)."""
    month = Window.partitionBy("kpi_month")
    running = (Window.partitionBy(year_of(F.col("kpi_month")), "area_id").orderBy("kpi_month")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = (totals
           .withColumn("month_balance", F.sum("balance").over(month))
           .withColumn("month_d7_overdue", F.sum("d7_overdue").over(month))
           .withColumn("month_d7_write_off", F.sum("d7_write_off").over(month)))
    return (out
            .withColumn("cum_write_off", F.sum("d7_write_off").over(running))
            .withColumn("cum_month_write_off", F.sum("month_d7_write_off").over(running))
            .withColumn("ytd_write_off_principal", F.sum("write_off_principal").over(running)))


def monthly_area_loan_totals(inputs: Inputs) -> DataFrame:
    t = loan_month_area_totals(current_loans(inputs))
    return t.select(
        "kpi_month", "area_id", "loans",
        *[F.coalesce(c, zero()).alias(c) for c in
          ["balance", "bucket1_balance", "bucket2_balance", "overdue_balance", "bad_balance"]],
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
        F.coalesce("write_off_principal", zero()).alias("write_off_principal"))
