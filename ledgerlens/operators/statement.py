"""Profit-and-loss rollup, totals, headcount and financial ratios per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import safe_ratio
from .allocation import month_area_grid

# Subtotals add decimals so the result does not depend on the order rows arrive in.
EXACT = "decimal(38,12)"


def rollup(leaves: DataFrame) -> DataFrame:
    """Leaves plus every subtotal above them: (p, area_id, metric_id, value)."""
    ancestors = config.leaf_ancestors()
    tree = F.create_map(*[x for leaf, ups in sorted(ancestors.items())
                          for x in (F.lit(leaf), F.array(*[F.lit(u) for u in ups]))])
    exploded = leaves.select("p", "area_id", F.explode(tree[F.col("metric_id")]).alias("metric_id"),
                             F.col("value").cast(EXACT).alias("value"))
    return (exploded.groupBy("p", "area_id", "metric_id")
            .agg(F.sum("value").cast("double").alias("value")))


def headcount_metric(headcount: DataFrame, area_ids: DataFrame, months: list[int]) -> DataFrame:
    """m27: distinct managers in the report month itself, 0 where there are none."""
    grid = month_area_grid(area_ids, months)
    hc = headcount.select(F.col("year_month").alias("p"), "area_id", "managers")
    return (grid.join(hc, ["p", "area_id"], "left")
            .select("p", "area_id", F.lit(config.HEADCOUNT_METRIC).alias("metric_id"),
                    F.coalesce(F.col("managers"), F.lit(0)).cast("double").alias("value")))


def add_totals(pnl: DataFrame) -> DataFrame:
    """Add 'All' (sum of the network areas) and 'TPB' (the pool, with All's headcount)."""
    network = (pnl.where(F.col("area_id").isin(config.NETWORK_AREAS))
               .groupBy("p", "metric_id")
               .agg(F.sum(F.col("value").cast(EXACT)).cast("double").alias("value"))
               .withColumn("area_id", F.lit(config.NETWORK_TOTAL)))
    pool = (pnl.where((F.col("area_id") == config.POOL_AREA)
                      & (F.col("metric_id") != config.HEADCOUNT_METRIC))
            .select("p", "metric_id", "value").withColumn("area_id", F.lit(config.POOL_TOTAL)))
    pool_headcount = (network.where(F.col("metric_id") == config.HEADCOUNT_METRIC)
                      .withColumn("area_id", F.lit(config.POOL_TOTAL)))
    cols = ["p", "area_id", "metric_id", "value"]
    return (pnl.select(*cols).unionByName(network.select(*cols))
            .unionByName(pool.select(*cols)).unionByName(pool_headcount.select(*cols)))


def profit_and_loss(leaves: DataFrame, headcount: DataFrame, area_ids: DataFrame,
                    months: list[int]) -> DataFrame:
    """Metrics 1-27 for every area, 'All' and 'TPB'."""
    pnl = rollup(leaves).unionByName(headcount_metric(headcount, area_ids, months))
    return add_totals(pnl)


def financial_ratios(pnl: DataFrame) -> DataFrame:
    """Metrics 28-31 for every area except the pool; NULL on a zero denominator."""
    needed = sorted({m for _, num, den in config.RATIOS.values() for m in num + den})
    wide = (pnl.where((F.col("area_id") != config.POOL_AREA) & F.col("metric_id").isin(needed))
            .groupBy("p", "area_id")
            .agg(*[F.sum(F.when(F.col("metric_id") == m, F.col("value")).otherwise(0.0)).alias(f"m{m}")
                   for m in needed]))

    def total(ids):
        expr = None
        for m in ids:
            expr = F.col(f"m{m}") if expr is None else expr + F.col(f"m{m}")
        return expr

    ratios = F.array(*[F.struct(F.lit(metric).alias("metric_id"),
                                safe_ratio(total(num), total(den), scale).alias("value"))
                       for metric, (scale, num, den) in sorted(config.RATIOS.items())])
    return wide.select("p", "area_id", F.inline(ratios))
