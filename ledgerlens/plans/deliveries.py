"""Adding delivered workbooks, or their CSV exports, to the stored facts.

Both come as sheet rows (see ``sources.workbook_files``). Readable rows join the facts, all others are
kept with the cell that is at fault. The register of the facts knows each delivery, so one that
was loaded before adds nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.workbook_trace import kpi_cells
from ..sources import workbook_files as books
from ..sources.fact_store import WORKBOOK, FactStore
from ..sources.workbooks import read_exports

TABLES = {"loan": "loan_snapshots", "ledger": "ledger_entries", "manager": "manager_kpi_sheet"}
AMOUNTS = {"loan": "outstanding_principal", "ledger": "amount"}


def store_deliveries(facts: FactStore, rows: DataFrame, root: str) -> int:
    """Add the sheet rows of new deliveries to the facts and keep their rejects below ``root``; return how many were new."""
    added = facts.load({"loan_snapshots": books.loan_rows(rows), "ledger_entries": books.ledger_rows(rows),
                        "manager_kpi_sheet": books.manager_rows(rows, "loaded_at")}, WORKBOOK,
                       delivered={table: rows.where(F.col("feed") == feed) for feed, table in TABLES.items()})
    if added:
        books.rejected_cells(rows).write.parquet(f"{root}/workbook_rejects/{uuid.uuid4().hex}")
    return added


def load_results(files: DataFrame, rows: DataFrame) -> DataFrame:
    """(feed, source_file, loaded_rows, rejected_rows, total) of every file, also of one without rows.

    Loan and ledger rows count whole, manager workbooks by KPI cell. ``total`` adds up the balances,
    amounts or KPI values of what was accepted.
    """
    known = rows.where("sheet_row is not null")
    parts = [known.where(F.col("feed") == feed).select(
        "feed", "source_file", books.readable(feed).alias("good"), books.cell_value(amount, "whole").cast("decimal(28,8)").alias("value"))
        for feed, amount in AMOUNTS.items()]
    parts.append(kpi_cells(rows).select("feed", "source_file", F.col("value").isNotNull().alias("good"), "value"))
    found = reduce(DataFrame.unionByName, parts).groupBy("feed", "source_file").agg(
        F.count_if("good").alias("loaded_rows"), F.count_if(~F.col("good")).alias("rejected_rows"),
        F.sum(F.when(F.col("good"), F.col("value"))).alias("total"))
    names = files.select("feed", F.col("file_name").alias("source_file")).distinct()
    return names.join(found, ["feed", "source_file"], "left").select(
        "feed", "source_file", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded_rows", "rejected_rows")],
        F.coalesce("total", F.lit(0)).cast("decimal(38,8)").alias("total"))


def load_csv_exports(files: DataFrame, root: str) -> DataFrame:
    """Load CSV exports (feed, file_name, received_at, content) into the facts below ``root``; return the result per file."""
    rows = read_exports(files)
    store_deliveries(FactStore(files.sparkSession, f"{root}/facts"), rows, root)
    return load_results(files, rows)
