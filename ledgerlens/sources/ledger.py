"""The ledger fact.

A ledger line is identified by (source_file, line_no); repeated deliveries of a
line are identical, so every ledger query works on distinct lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import month_key
from .sinks import replace_partitions
from .tables import Inputs

LINE_KEY = ["source_file", "line_no"]


def distinct_lines(ledger: DataFrame) -> DataFrame:
    """One row per (source_file, line_no).

    Repeated deliveries of a line are identical in every column, so a plain
    ``distinct`` over the selected columns removes them; unlike
    ``dropDuplicates`` on the key it plans as a hash aggregate (no sort of the
    ledger), and partial aggregation drops repeats before the shuffle.
    Callers select the columns they need first, keeping the shuffle narrow.
    """
    return ledger.distinct()


def direction(col_name: str = "d_c"):
    """Debit/credit flag, trimmed and upper-cased."""
    return F.upper(F.trim(F.col(col_name)))


def ingest_ledger_feed(inputs: Inputs) -> DataFrame:
    """Ledger lines summed to the fact's key (analysis code, account, date, direction).

    One shuffle serves all: repeats of a line and lines of a key meet in one task, and tasks follow the dates.
    """
    parts = int(inputs.spark.conf.get("spark.sql.shuffle.partitions"))
    by_date = inputs.ledger_entries.repartitionByRange(parts, "transaction_date", "account_code", "analysis_code")
    lines = distinct_lines(by_date).withColumn("d_c", direction())
    return (lines.groupBy("analysis_code", "account_code", "transaction_date", "d_c")
            .agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount"),
                 F.max("account_description").alias("account_description"))
            .select("transaction_date", month_key(F.col("transaction_date")).alias("transaction_month"),
                    "account_code", "account_description", "analysis_code", "amount", "d_c"))


def write_ledger_fact(inputs: Inputs, fact_dir: str) -> None:
    """Write the ledger fact partitioned by transaction_month, replacing partitions."""
    replace_partitions(ingest_ledger_feed(inputs), fact_dir, "transaction_month", in_order=True)
