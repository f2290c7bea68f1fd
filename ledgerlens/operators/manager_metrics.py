"""Year-to-date manager KPI averages, approval rate and log min-max scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.periods import ytd_join


def manager_month_totals(kpis: DataFrame) -> DataFrame:
    """(sales_email, year_month, metric_id, total, n) over all the manager's areas."""
    return (kpis.groupBy("sales_email", "year_month", "metric_id")
            .agg(F.sum("value").alias("total"), F.count("value").alias("n")))


def manager_averages(month_totals: DataFrame, months: DataFrame) -> DataFrame:
    """Metrics 33, 34, 44, 45 (means) and 35 (approval rate) per (p, sales_email)."""
    wanted = sorted(set(config.MANAGER_AVERAGES.values()) | {config.APPROVED_RAW, config.SUBMITTED_RAW})
    per = (ytd_join(month_totals.where(F.col("metric_id").isin(wanted)), months, "year_month")
           .groupBy("p", "sales_email")
           .agg(*[F.sum(F.when(F.col("metric_id") == m, F.col("total"))).alias(f"s{m}") for m in wanted],
                *[F.sum(F.when(F.col("metric_id") == m, F.col("n"))).alias(f"n{m}") for m in wanted]))
    items = []
    for avg_metric, raw in sorted(config.MANAGER_AVERAGES.items()):
        n = F.coalesce(F.col(f"n{raw}"), F.lit(0))
        items.append(F.struct(F.lit(avg_metric).alias("metric_id"),
                              (F.col(f"s{raw}").cast("double") / n).alias("value"),
                              (n > 0).alias("present")))
    approved, submitted = config.APPROVED_RAW, config.SUBMITTED_RAW
    sub = F.coalesce(F.col(f"s{submitted}"), F.lit(0)).cast("double")
    app = F.coalesce(F.col(f"s{approved}"), F.lit(0)).cast("double")
    rate = F.when(sub == 0, F.lit(None).cast("double")).otherwise(app / sub)
    any_rows = (F.coalesce(F.col(f"n{submitted}"), F.lit(0)) + F.coalesce(F.col(f"n{approved}"), F.lit(0))) > 0
    items.append(F.struct(F.lit(config.APPROVAL_RATE).alias("metric_id"), rate.alias("value"),
                          any_rows.alias("present")))
    return (per.select("p", "sales_email", F.inline(F.array(*items)))
            .where(F.col("present")).drop("present"))


def manager_scores(averages: DataFrame) -> DataFrame:
    """Log min-max scores 41-43, 46, 47 per (p, sales_email).

    min and max come from a grouped aggregate joined back (one small row per
    month and metric), not from a window holding every manager in one task.
    Fails on a value at or below 0 or when min equals max.
    """
    source = {src: score for score, src in config.MANAGER_SCORES.items()}
    scored = (averages.where(F.col("metric_id").isin(list(source)))
              .withColumn("score_id", F.element_at(F.create_map(
                  *[x for s, t in sorted(source.items()) for x in (F.lit(s), F.lit(t))]), F.col("metric_id"))))
    bounds = (scored.groupBy("p", "metric_id")
              .agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    v, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    where = F.concat(F.lit(" for metric "), F.col("metric_id").cast("string"),
                     F.lit(" in month "), F.col("p").cast("string"))
    checked = (F.when(v <= 0, F.raise_error(F.concat(F.lit("log of a value at or below 0"), where)))
               .when(lo == hi, F.raise_error(F.concat(F.lit("min equals max"), where)))
               .otherwise((F.ln(v) - F.ln(lo)) / (F.ln(hi) - F.ln(lo))))
    return (scored.join(F.broadcast(bounds), ["p", "metric_id"], "inner")
            .select("p", "sales_email", F.col("score_id").alias("metric_id"),
                    F.when(v.isNull(), F.lit(None).cast("double")).otherwise(checked.cast("double")).alias("value")))
