"""Checks loaded facts against the workbooks that they came from, row by row.

Every delivery is read again, also those that a later one replaced. A loan row and a KPI cell is
looked up by its key in the stored fact, whichever file brought it there. A ledger line has no
such key, so it must be there with its file and line number, with all its values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.text import email_key
from ..sources import workbook_files as books
from ..sources.loans import current_loans
from ..sources.managers import manager_kpis, with_area
from ..sources.tables import SCHEMAS, Inputs

PLACE = ["feed", "source_file", "loaded_at", "sheet_row", "column_name"]


def same(columns: list[str]) -> Column:
    """Whether a fact's columns (with a leading ``f_``) equal the delivered ones; NULL equals NULL."""
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"f_{c}")) for c in columns])


def looked_up(rows: DataFrame, fact: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Delivered rows with the outcome of finding them in a fact by key."""
    held = fact.select(*key, *[F.col(c).alias(f"f_{c}") for c in values], F.lit(True).alias("held"))
    outcome = F.when(F.col("held").isNull(), "missing").when(same(values), "stored").otherwise("replaced")
    return rows.join(held, key, "left").select(*PLACE, outcome.alias("outcome"))


def ledger_outcomes(lines: DataFrame, latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Ledger lines: replaced if their file was delivered again, else stored if the fact has them unchanged."""
    columns = [c for c in SCHEMAS["ledger_entries"].fieldNames() if c not in ("source_file", "loaded_at", "line_no")]
    held = stored.select("source_file", "loaded_at", "line_no", *[F.col(c).alias(f"f_{c}") for c in columns], F.lit(True).alias("held"))
    lines = lines.join(latest, "source_file").join(held, ["source_file", "loaded_at", "line_no"], "left")
    outcome = (F.when(F.col("loaded_at") != F.col("latest"), "replaced")
               .when(F.col("held") & same(columns), "stored").otherwise("missing"))
    return lines.withColumn("sheet_row", F.col("line_no")).select(*PLACE, outcome.alias("outcome"))


def kpi_cells(rows: DataFrame) -> DataFrame:
    """Every filled KPI cell of manager workbooks with its typed value, key and place."""
    cells = [F.struct(F.lit(f"{kpi}_m{month:02d}").alias("column_name"), F.lit(metric).alias("metric_id"), F.lit(month).alias("month"),
                      F.col("cells")[f"{kpi}_m{month:02d}"].isNotNull().alias("filled"),
                      books.cell_value(f"{kpi}_m{month:02d}", "number").cast("decimal(28,8)").alias("value"))
             for kpi, metric in config.SHEET_KPIS.items() for month in range(1, 13)]
    year = F.floor(books.cell_value("month_key", "whole") / 100) * 100
    return (rows.where("feed = 'manager' and sheet_row is not null")
            .select("feed", "source_file", "loaded_at", "sheet_row", F.col("cells")["area_name"].alias("area_name"),
                    email_key(F.col("cells")["email"]).alias("sales_email"), year.alias("year"), F.inline(F.array(*cells)))
            .where("filled").withColumn("year_month", (F.col("year") + F.col("month")).cast("long")))


def trace_workbook_rows(files: DataFrame, stored: Inputs) -> DataFrame:
    """(workbook_id, feed, source_file, sheet_row, column_name, outcome) for every delivered row or KPI cell.

    Outcomes: rejected (unreadable when loaded), stored, replaced (the fact has other values), missing, and
    unreadable for a workbook that can't be opened.
    """
    rows = books.read_workbooks(files, *books.FEEDS, latest_only=False).withColumn("column_name", F.lit(None).cast("string"))
    known = rows.where("sheet_row is not null")
    parts = [rows.where("sheet_row is null").select(*PLACE, F.lit("unreadable").alias("outcome"))]
    for feed in ("loan", "ledger"):
        parts.append(known.where((F.col("feed") == feed) & ~books.readable(feed)).select(*PLACE, F.lit("rejected").alias("outcome")))

    loan_values = ["pos_cde", "outstanding_principal", "write_off_month", "write_off_balance_principal", "psdn", "max_bucket"]
    loans = books.typed_rows(rows, "loan", "loan_snapshots", also=("feed", "sheet_row", "column_name"))
    parts.append(looked_up(loans, current_loans(stored), ["kpi_month", "application_id"], loan_values))

    latest = files.groupBy(F.col("file_name").alias("source_file")).agg(F.max("received_at").alias("latest"))
    lines = books.typed_rows(rows, "ledger", "ledger_entries", also=("feed", "column_name"))
    parts.append(ledger_outcomes(lines, latest, stored.ledger_entries.distinct()))

    cells = kpi_cells(rows)
    parts.append(cells.where("value is null").select(*PLACE, F.lit("rejected").alias("outcome")))
    placed = with_area(cells.where("value is not null"), stored.replaced(manager_kpi_sheet=cells))
    parts.append(looked_up(placed, manager_kpis(stored, with_ids=False), ["sales_email", "year_month", "metric_id"], ["area_id", "value"]))

    ids = files.select("workbook_id", F.col("file_name").alias("source_file"), F.col("received_at").alias("loaded_at"))
    return (reduce(DataFrame.unionByName, parts).join(ids, ["source_file", "loaded_at"])
            .select("workbook_id", "feed", "source_file", "sheet_row", "column_name", "outcome"))
