"""Materialising small reduced tables.

The monthly totals that every report metric reads are tiny (months x areas or
months x managers) but each stands for a full scan of a fact. They are written
once as Parquet under the session's checkpoint folder (``spark.checkpoint.dir``,
a shared folder on a cluster) and read back: later stages read the small files
with exact size statistics (so joins against them are planned as broadcasts),
lineage is cut, and a lost executor does not send Spark back to the raw facts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from ..session import ensure_checkpoint_dir


def materialize(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back."""
    spark = df.sparkSession
    folder = os.path.join(ensure_checkpoint_dir(spark), "ledgerlens", uuid.uuid4().hex)
    out = df.coalesce(partitions) if partitions else df
    out.write.parquet(folder)
    return spark.read.parquet(folder)
