"""Credit-risk metrics per area: bad debt, total debt, write-offs and NPL ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import checked_ratio
from ..functions.periods import year_of, ytd_join
from .loan_totals import zero


def npl_metrics(loan_totals: DataFrame, months: DataFrame) -> DataFrame:
    """m48, m49, m50 and m32 per report month p and area: (p, area_id, metric_id, value).

    m48 and m49 come from month p, m50 from write-offs of January..p; m32 uses
    all three with missing parts as 0 for each area with any loan in the window.
    """
    at_p = F.col("kpi_month") == F.col("p")
    parts = (ytd_join(loan_totals, months, "kpi_month")
             .groupBy("p", "area_id")
             .agg(F.sum(F.when(at_p, F.col("bad_loans"))).alias("n_bad"),
                  F.sum(F.when(at_p, F.col("bad_balance"))).alias("bad"),
                  F.sum(F.when(at_p, F.col("loans"))).alias("n_total"),
                  F.sum(F.when(at_p, F.col("balance"))).alias("total"),
                  F.sum("write_off_events").alias("n_wo"),
                  F.sum("write_off_principal").alias("wo")))
    bad, total, wo = (F.coalesce(F.col(c), zero()) for c in ("bad", "total", "wo"))
    message = F.concat(F.lit("NPL ratio has a zero denominator for area "), F.col("area_id"),
                       F.lit(" in month "), F.col("p").cast("string"))
    metrics = F.array(
        F.struct(F.lit(config.BAD_DEBT).alias("metric_id"), F.col("bad").cast("double").alias("value"),
                 (F.col("n_bad") > 0).alias("present")),
        F.struct(F.lit(config.TOTAL_DEBT).alias("metric_id"), F.col("total").cast("double").alias("value"),
                 (F.col("n_total") > 0).alias("present")),
        F.struct(F.lit(config.YTD_WRITE_OFFS).alias("metric_id"), F.col("wo").cast("double").alias("value"),
                 (F.col("n_wo") > 0).alias("present")),
        F.struct(F.lit(config.NPL_RATIO).alias("metric_id"),
                 checked_ratio(bad + wo, total + wo, 100.0, message).alias("value"),
                 F.lit(True).alias("present")))
    return (parts.select("p", "area_id", F.inline(metrics))
            .where(F.coalesce(F.col("present"), F.lit(False))).drop("present"))


def write_off_events(loans: DataFrame) -> DataFrame:
    """One row per current snapshot taken in its own write-off month."""
    return (loans.where(F.col("kpi_month") == F.col("write_off_month"))
            .select("application_id", "area_id", "write_off_month", "write_off_balance_principal"))


def running_write_offs(loan_totals: DataFrame) -> DataFrame:
    """Per (kpi_month, area): the month's write-offs and their running YTD total."""
    running = (Window.partitionBy(year_of(F.col("kpi_month")), "area_id").orderBy("kpi_month")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    month = F.coalesce(F.col("write_off_principal"), zero())
    return loan_totals.select("kpi_month", "area_id", month.alias("month_write_offs"),
                              F.sum(month).over(running).cast("decimal(38,0)").alias("ytd_write_offs"))
