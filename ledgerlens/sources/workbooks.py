"""Reading CSV exports of the loan, ledger and manager workbooks.

An export is one UTF-8 file with all rows of a workbook's sheet, so it has the workbook's
headings and is loaded by the workbook's rules. Two things are lost on the way: every cell is
text, and a merged heading stands in its first cell only. A KPI name therefore also covers the
columns to its right that have a month but no name of their own. Quoted cells may hold
commas, quotes and line breaks. A file that isn't UTF-8, or ends inside a quoted cell, can't be read.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import chain, islice, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .workbook_files import FEEDS, letters_of, manager_rows, read_workbooks

LONGEST_CELL = 2 ** 31 - 1


def covered_columns(top: list[str], below: list[str]) -> dict[int, int]:
    """Last column that each heading covers, by the heading's own column."""
    last, heading = {}, 0
    for at, (name, month) in enumerate(zip_longest(top, below, fillvalue=""), 1):
        if name.strip():
            heading = last[at] = at
        elif month.strip() and last.get(heading) == at - 1:
            last[heading] = at
    return last


def export_sheet(content: bytes, feed: str) -> tuple[dict[int, int], Iterator[tuple[int, dict[str, tuple[str, bool]]]]]:
    """The columns under each heading of an export, and its rows of cells."""
    csv.field_size_limit(LONGEST_CELL)
    lines = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True)
    head = list(islice(lines, 2))
    rows = ((number, {letters_of(at): (text, False) for at, text in enumerate(line, 1) if text.strip()})
            for number, line in enumerate(chain(head, lines), 1))
    return covered_columns(*(head + [[], []])[:2]) if feed == "manager" else {}, rows


def export_files(spark: SparkSession, pattern: str, feed: str) -> DataFrame:
    """The files matching ``pattern`` as deliveries of ``feed``, with the columns that ``read_exports`` takes."""
    return spark.read.format("binaryFile").load(pattern).select(
        F.lit(feed).alias("feed"), F.regexp_extract("path", "([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").alias("received_at"), "content")


def read_exports(files: DataFrame) -> DataFrame:
    """Sheet rows of the latest export of each name, from (feed, file_name, received_at, content)."""
    return read_workbooks(files, *FEEDS, opened=export_sheet)


def read_sheet_exports(spark: SparkSession, pattern: str) -> DataFrame:
    """Manager exports matching ``pattern`` as rows of the wide manager KPI sheet, their texts trimmed."""
    rows = manager_rows(read_exports(export_files(spark, pattern, "manager")))
    return rows.withColumns({c: F.trim(c) for c in ("area_name", "sale_name", "email")})
