"""Joins against small dimensions, broadcast only behind a size check, and grouping by keys that hardly repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped to every executor; beyond it the
# join falls back to a shuffle join planned by Spark.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def sized(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven small."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def dealt(df: DataFrame, *key: str) -> DataFrame:
    """``df`` shuffled by ``key``, to be grouped, sorted or made distinct by it (and more columns) afterwards.

    Where keys hardly repeat, doing that before the shuffle as well saves no rows but holds all
    rows of an input split in memory. After it, a task only has its own share of the keys.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)
