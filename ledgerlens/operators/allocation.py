"""Spreading the head-office pool over the areas.

value(area, metric) = direct(area, metric) + share(area, driver(metric)) * direct(pool, metric),
each missing term read as 0. The pool keeps its own amount. The (month, area,
metric) grid is generated from the area list with array explodes of the
configured months and leaf metrics, so no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config


def leaf_config(spark) -> DataFrame:
    rows = [(m, config.LEAF_DRIVER.get(m), m in config.ZERO_LEAVES) for m in config.LEAF_METRICS]
    schema = T.StructType([T.StructField("metric_id", T.IntegerType(), False),
                           T.StructField("driver", T.StringType(), True),
                           T.StructField("is_zero", T.BooleanType(), False)])
    return spark.createDataFrame(rows, schema)


def month_area_grid(area_ids: DataFrame, months: list[int]) -> DataFrame:
    """Every (p, area_id) of the given report months."""
    return area_ids.select(F.explode(F.array(*[F.lit(m).cast("long") for m in months])).alias("p"), "area_id")


def allocate(direct: DataFrame, shares: DataFrame, area_ids: DataFrame, months: list[int]) -> DataFrame:
    """Leaf metrics after allocation: (p, area_id, metric_id, value)."""
    spark = direct.sparkSession
    grid = (month_area_grid(area_ids, months)
            .select("p", "area_id", F.explode(F.array(*[F.lit(m) for m in config.LEAF_METRICS])).alias("metric_id")))
    leaves = F.broadcast(leaf_config(spark))
    pool = (direct.where(F.col("area_id") == config.POOL_AREA)
            .select("p", "metric_id", F.col("value").alias("pool_value")))
    cells = (grid.join(leaves, "metric_id")
             .join(direct, ["p", "area_id", "metric_id"], "left")
             .join(shares, ["p", "area_id", "driver"], "left")
             .join(pool, ["p", "metric_id"], "left"))
    value = (F.coalesce("value", F.lit(0.0))
             + F.coalesce("share", F.lit(0.0)) * F.coalesce("pool_value", F.lit(0.0)))
    return cells.select("p", "area_id", F.col("metric_id").cast("int"),
                        F.when(F.col("is_zero"), F.lit(0.0)).otherwise(value).alias("value"))
