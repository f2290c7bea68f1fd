"""Ledger amounts per area and report metric.

The lines the report keeps have a known area in character 9 of their analysis
code and an account that some rule maps. Classification and the area check
run before the deduplicating shuffle, so only narrow kept rows are shuffled.
Repeats are dropped after it, as few lines repeat, and the rest is reduced
straight away to (month, area, metric) totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.joins import dealt
from ..functions.numeric import as_money
from ..functions.periods import month_key, report_months, ytd_join
from ..sources.ledger import LINE_KEY, distinct_lines
from ..sources.tables import Inputs
from .accounts import load_rules, metric_of

AREA_POS = config.ANALYSIS_AREA_POSITION


def area_char(code_col: str = "analysis_code"):
    """Character 9 of the analysis code, NULL when the code is shorter."""
    c = F.col(code_col)
    return F.when(F.length(c) >= AREA_POS, F.substring(c, AREA_POS, 1))


def report_lines(inputs: Inputs, months: tuple[int, int] | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Distinct kept ledger lines: (source_file, line_no, transaction_date,
    transaction_month, account_code, area_id, metric_id, amount).

    ``months`` (first, last) keeps lines dated in those months, as a date
    range the Parquet scan can use. ``also`` names further ledger columns to keep.
    """
    rules = load_rules(inputs.account_rules)
    ledger = inputs.ledger_entries
    if months:
        first = dt.date(months[0] // 100, months[0] % 100, 1)
        last = months[1] + (89 if months[1] % 100 == 12 else 1)
        after = dt.date(last // 100, last % 100, 1)
        ledger = ledger.where((F.col("transaction_date") >= F.lit(first)) & (F.col("transaction_date") < F.lit(after)))
    ledger = ledger.select(
        "source_file", "line_no", "transaction_date", "account_code", "amount", *also,
        area_char().alias("area_id"), metric_of(F.col("account_code"), rules).alias("metric_id"))
    kept = (ledger.where(F.col("metric_id").isNotNull())
            .join(inputs.area_ids, "area_id", "left_semi"))
    return (distinct_lines(dealt(kept, *LINE_KEY))
            .withColumn("transaction_month", month_key(F.col("transaction_date"))))


def ledger_month_totals(inputs: Inputs, months: tuple[int, int] | None = None) -> DataFrame:
    """(month, area_id, metric_id, amount, lines) over kept distinct lines."""
    return (report_lines(inputs, months)
            .groupBy(F.col("transaction_month").alias("month"), "area_id", "metric_id")
            .agg(F.sum(as_money(F.col("amount"))).alias("amount"), F.count(F.lit(1)).alias("lines")))


def direct_amounts(ledger_totals: DataFrame, months: DataFrame) -> DataFrame:
    """YTD amount in millions per report month p, area and metric: (p, area_id, metric_id, value)."""
    ytd = ytd_join(ledger_totals, months, "month")
    return (ytd.groupBy("p", "area_id", "metric_id")
            .agg((F.sum("amount").cast("double") / F.lit(1_000_000.0)).alias("value")))


def area_direct_amounts(inputs: Inputs, p: int) -> DataFrame:
    months = report_months(inputs.spark, [p])
    return (direct_amounts(ledger_month_totals(inputs, (p - p % 100 + 1, p)), months)
            .select("area_id", F.col("metric_id").cast("long"), "value", F.col("p").alias("yearmonth")))


def ledger_daily_area_totals(inputs: Inputs) -> DataFrame:
    return (report_lines(inputs).groupBy("transaction_date", "area_id", "metric_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(as_money(F.col("amount"))).alias("amount")))
