"""Exact nearest-rank percentiles without gathering a group into one task.

A plain per-group sort (or Spark's exact ``percentile``) needs every value of a
group in one task; with one area holding a third of all loans that does not
scale. Here the values are range-partitioned and sorted on (group, value), so a
large group spreads over many partitions. Each row's rank within its group is
its position inside its partition plus the number of the group's rows in
earlier partitions, computed from a small (partition, group) count table. The
sorted frame is checkpointed first, so the partition layout used for the
offsets is exactly the one the ranks are read from.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize


def nearest_rank_percentiles(df: DataFrame, groups: list[str], value: str,
                             quantiles: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and, for each named q, the value at position ceil(q * n)."""
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_rows = (df.select(*groups, value).repartitionByRange(parts, *groups, value)
                   .sortWithinPartitions(*groups, value)
                   .withColumn("_id", F.monotonically_increasing_id()))
    ranked = materialize(sorted_rows.withColumn("_part", F.shiftright("_id", 33)))
    stats = ranked.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_id").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = (stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
             .withColumn("n", F.sum("_cnt").over(Window.partitionBy(*groups))))
    targets = F.array(*[F.struct(F.lit(name).alias("_q"),
                                 F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("n") - F.lit(1e-9))).alias("_pos"))
                        for name, q in quantiles.items()])
    wanted = stats.select("_part", *groups, "_offset", "_first", "n", F.inline(targets))
    hits = (ranked.join(F.broadcast(wanted) if _small(quantiles, stats) else wanted, ["_part", *groups], "inner")
            .where(F.col("_offset") + (F.col("_id") - F.col("_first")) + 1 == F.col("_pos")))
    return (hits.groupBy(*groups).agg(F.first("n").alias("n"),
                                      *[F.max(F.when(F.col("_q") == name, F.col(value))).alias(name)
                                        for name in quantiles]))


def _small(quantiles: dict[str, float], stats: DataFrame) -> bool:
    # (partition, group) rows times quantiles; broadcast only while clearly small
    return stats.limit(100_001).count() * max(1, len(quantiles)) <= 1_000_000


def ceil_rank(q: float, n: int) -> int:
    """Position of the nearest-rank q-quantile among n sorted values (1-based)."""
    return max(1, math.ceil(q * n - 1e-9))
