"""The eight head-office allocation drivers.

D1-D6 share an area's mean monthly total out of the sum of all areas' means;
the mean runs over the months in which the area has qualifying rows. D7 and D8
divide the area's summed monthly totals by the all-area totals of the area's
own months, so they need not sum to one. All drivers are computed for every
requested report month at once from the small (month, area) tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import ytd_join
from .loan_totals import zero

# Loan drivers that share means: driver -> columns of the monthly table with its total
# and with the number of rows behind it.
MEAN_DRIVERS = {
    "D1": ("bucket1_balance", "bucket1_loans"),
    "D2": ("bucket2_balance", "bucket2_loans"),
    "D3": ("new_customers", "loans"),
    "D4": ("overdue_balance", "overdue_loans"),
    "D5": ("balance", "loans"),
}


def monthly_headcount(kpis: DataFrame) -> DataFrame:
    """Distinct managers per (year_month, area_id) with a KPI row."""
    return kpis.groupBy("year_month", "area_id").agg(F.countDistinct("sales_email").alias("managers"))


def driver_shares(loan_totals: DataFrame, headcount: DataFrame, months: DataFrame) -> DataFrame:
    """(p, area_id, driver, share) for every report month p of ``months``."""
    # a month whose qualifying rows hold only NULLs counts as 0; one without such rows doesn't count
    loan_long = loan_totals.select(
        F.col("kpi_month").alias("month"), "area_id",
        F.inline(F.array(*[
            F.struct(F.lit(d).alias("driver"),
                     F.when(F.col(rows) > 0, F.coalesce(F.col(total).cast("decimal(38,0)"), zero())).alias("x"))
            for d, (total, rows) in MEAN_DRIVERS.items()])))
    head_long = headcount.select(F.col("year_month").alias("month"), "area_id",
                                 F.lit("D6").alias("driver"), F.col("managers").cast("decimal(38,0)").alias("x"))
    monthly = loan_long.unionByName(head_long)
    means = (ytd_join(monthly, months, "month")
             .groupBy("p", "area_id", "driver")
             .agg((F.sum("x").cast("double") / F.count("x")).alias("mean"))
             .where(F.col("mean").isNotNull()))
    per_driver = Window.partitionBy("p", "driver")
    mean_shares = means.select("p", "area_id", "driver",
                               (F.col("mean") / F.sum("mean").over(per_driver)).alias("share"))

    windowed = ytd_join(loan_totals, months, "kpi_month")
    cumulative = windowed.groupBy("p", "area_id").agg(
        (F.sum(F.col("d7_overdue") + F.col("cum_write_off")).cast("double")
         / F.sum(F.col("month_d7_overdue") + F.col("cum_month_write_off")).cast("double")).alias("D7"),
        (F.sum("balance").cast("double") / F.sum("month_balance").cast("double")).alias("D8"))
    cumulative_shares = cumulative.select(
        "p", "area_id", F.inline(F.array(F.struct(F.lit("D7").alias("driver"), F.col("D7").alias("share")),
                                         F.struct(F.lit("D8").alias("driver"), F.col("D8").alias("share")))))
    return mean_shares.unionByName(cumulative_shares)
