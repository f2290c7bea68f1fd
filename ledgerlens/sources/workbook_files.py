"""Loading delivered Excel workbooks (.xlsx) into the raw feeds.

``workbook_files`` holds one workbook per row: its feed, file name, time of delivery
and bytes. Of several deliveries of a name the latest counts. Each task opens its
workbooks one after the other and gives every sheet row as a map from column name to
the cell's text; all typing, checking and rejecting is done on those rows by Spark.

Loan and ledger sheets have one heading row. Manager sheets have two: the KPI names,
each merged over its months, and the month names below them. A loan or ledger row with
an unreadable cell is rejected whole, a manager KPI cell alone. ``rejected_cells`` lists
both, and the workbooks that can't be opened.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial, reduce
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import dealt, sized
from ..functions.materialize import materialize
from .tables import SCHEMAS, SHEET_KPI_NAMES

XML = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
ROW, VALUE = f"{XML}row", f"{XML}v"
BROKEN = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, IndexError, ValueError, EOFError, csv.Error)

# Rows of a sheet that are packed together.
PACKED_ROWS = 5_000
ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Column -> (kind, whether it must be filled).
LOAN_CELLS = {
    "kpi_month": ("whole", True), "pos_cde": ("text", False), "pos_city": ("text", False),
    "application_id": ("whole", True), "outstanding_principal": ("whole", False), "write_off_month": ("whole", False),
    "write_off_balance_principal": ("whole", False), "psdn": ("whole", False), "max_bucket": ("whole", False)}
LEDGER_CELLS = {
    "transaction_date": ("date", True), "account_code": ("whole", True), "account_description": ("text", False),
    "analysis_code": ("text", True), "amount": ("whole", True), "d_c": ("text", True)}
MANAGER_CELLS = {"month_key": ("whole", False), "area_name": ("text", False), "sale_name": ("text", False), "email": ("text", False)}
KPI_CELLS = {f"{kpi}_m{month:02d}": ("number", False) for kpi in SHEET_KPI_NAMES for month in range(1, 13)}
FEEDS = {"loan": LOAN_CELLS, "ledger": LEDGER_CELLS, "manager": MANAGER_CELLS | KPI_CELLS}


def sheet_cells(content: bytes) -> Iterator[tuple[int, dict[str, tuple[str, bool]]]]:
    """(row number, {column letters: (text, whether it is a number cell)}) of the first sheet, without blank cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = book.namelist()
        strings = []
        if "xl/sharedStrings.xml" in names:
            for _, item in ElementTree.iterparse(book.open("xl/sharedStrings.xml")):
                if item.tag == f"{XML}si":
                    strings.append("".join(t.text or "" for t in item.iter(f"{XML}t")))
                    item.clear()
        sheet = min(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
        number = 0
        for _, row in ElementTree.iterparse(book.open(sheet)):
            if row.tag != ROW:
                continue
            number = int(row.get("r", number + 1))
            cells = {}
            for cell in row:
                kind, text = cell.get("t", "n"), cell.findtext(VALUE)
                if kind == "s" and text is not None:
                    text = strings[int(text)]
                elif kind == "inlineStr":
                    text = "".join(t.text or "" for t in cell.iter(f"{XML}t"))
                if text and not text.isspace():
                    cells[cell.get("r").rstrip("0123456789")] = (text, kind == "n")
            yield number, cells
            row.clear()


@cache
def letters_of(at: int) -> str:
    """Letters of the column at a position, counted from 1."""
    before, last = divmod(at - 1, 26)
    return (letters_of(before) if before else "") + chr(65 + last)


def place(letters: str) -> int:
    """Position of a column from its letters: A is 1, AA is 27."""
    at = 0
    for letter in letters:
        at = at * 26 + ord(letter) - 64
    return at


def merged_headings(content: bytes) -> dict[int, int]:
    """Last column of each range of merged cells in the first row, by its first column."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheet = min(n for n in book.namelist() if n.startswith("xl/worksheets/") and n.endswith(".xml"))
        found = re.findall(rb'<(?:\w+:)?mergeCell\s[^>]*?ref="([A-Z]+)1:([A-Z]+)\d+"', book.read(sheet))
    return {place(first.decode()): place(last.decode()) for first, last in found}


def column_names(top: dict, below: dict, merged: dict[int, int]) -> dict[str, str]:
    """Name of each column. A KPI name counts for the months below its merged cell, a column beside it stays unnamed."""
    names, kpi, last = {}, "", 0
    for letters in sorted(top.keys() | below.keys(), key=place):
        if letters in top:
            kpi, last = top[letters][0].strip().lower(), merged.get(place(letters), place(letters))
        month = re.search(r"(\d+)\s*$", below[letters][0]) if letters in below else None
        if place(letters) <= last:
            names[letters] = f"{kpi}_m{int(month[1]):02d}" if month else kpi
    return names


def workbook_sheet(content: bytes, feed: str) -> tuple[dict[int, int], Iterator[tuple[int, dict[str, tuple[str, bool]]]]]:
    """The merged headings of a workbook's sheet, which only manager workbooks have, and its rows of cells."""
    return merged_headings(content) if feed == "manager" else {}, sheet_cells(content)


def packed(rows: list[tuple[int | None, dict[str, str], list[str]]]) -> list[pa.Array]:
    """Row numbers, cells and names of number cells as Arrow columns, which take far less memory than Python's objects."""
    numbers, cells, numeric = zip(*rows)
    return [pa.array(numbers, pa.int64()), pa.array([list(c.items()) for c in cells], pa.map_(pa.string(), pa.string())),
            pa.array(numeric, pa.list_(pa.string()))]


def named_rows(batches: Iterator[pa.RecordBatch], opened: Callable = workbook_sheet) -> Iterator[pa.RecordBatch]:
    """Rows below the headings that have any cell of the feed; one with a null number for a file that ``opened`` can't read.

    Whether a file can be read is only known at its end, so its rows are kept until then, packed.
    """
    for batch in batches:
        for at in range(batch.num_rows):
            place_of_rows = [batch.column(name)[at] for name in ("feed", "file_name", "received_at")]
            feed, content = place_of_rows[0].as_py(), batch.column("content")[at].as_py()
            rows, parts, headings = [], [], 2 if feed == "manager" else 1
            try:
                top, names = {}, {}
                merged, sheet = opened(content, feed)
                for number, cells in sheet:
                    if number == 1:
                        top = cells
                    if number <= headings:
                        names = column_names(top, cells if number == 2 else {}, merged)
                        continue
                    known = {names[at]: cell for at, cell in cells.items() if names.get(at) in FEEDS[feed]}
                    if known:
                        rows.append((number, {n: text for n, (text, _) in known.items()},
                                     [n for n, (_, is_number) in known.items() if is_number]))
                    if len(rows) == PACKED_ROWS:
                        parts.append(packed(rows))
                        rows = []
            except BROKEN:
                rows, parts = [(None, {}, [])], []
            if rows:
                parts.append(packed(rows))
            for part in parts:
                yield pa.RecordBatch.from_arrays([*[pa.repeat(value, len(part[0])) for value in place_of_rows], *part],
                                                 ["feed", "source_file", "loaded_at", "sheet_row", "cells", "numbers"])


@contextmanager
def one_at_a_time(spark: SparkSession) -> Iterator[None]:
    """While this lasts, Python functions get rows one by one, as a row holds a whole file and a task has many."""
    before = spark.conf.get(ROWS_AT_ONCE)
    spark.conf.set(ROWS_AT_ONCE, "1")
    try:
        yield
    finally:
        spark.conf.set(ROWS_AT_ONCE, before)


def read_workbooks(files: DataFrame, *feeds: str, latest_only: bool = True, opened: Callable = workbook_sheet) -> DataFrame:
    """Sheet rows of the latest delivery (or all) of each file name of ``feeds``: (feed, source_file, loaded_at, sheet_row, cells, numbers).

    ``opened`` gives the merged headings and rows of a file's sheet. The files are dealt over all
    tasks first, as a table of few large files is often stored in one piece.
    """
    files = files.where(F.col("feed").isin(*feeds))
    if latest_only:
        latest = files.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
        files = files.join(sized(latest), ["file_name", "received_at"], "left_semi")
    files = dealt(files.select("feed", "file_name", "received_at", "content"), "file_name", "received_at")
    with one_at_a_time(files.sparkSession):
        return materialize(files.mapInArrow(
            partial(named_rows, opened=opened),
            "feed string, source_file string, loaded_at timestamp, sheet_row long, cells map<string,string>, numbers array<string>"))


def cell_value(name: str, kind: str) -> Column:
    """The typed value of a cell; NULL if it is empty or can't be read."""
    text = F.col("cells")[name]
    if kind == "text":
        return text
    is_number = F.array_contains("numbers", name)
    if kind == "number":
        number = F.regexp_extract(text, r"(?U)^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$", 1)
        return number.try_cast("double")
    exact = text.try_cast("decimal(38,10)")
    whole = F.when(exact == F.floor(exact), exact.try_cast("long"))
    if kind == "whole":
        return F.when(is_number, whole).otherwise(F.regexp_extract(text, r"(?U)^\s*([+-]?\d+)\s*$", 1).try_cast("long"))
    # Day 1 is 1899-12-31; the last day that workbooks know is 9999-12-31.
    day = F.when(whole.between(1, 2_958_465), F.date_add(F.lit("1899-12-30").cast("date"), whole.cast("int")))
    typed = F.regexp_extract(text, r"(?U)^\s*(\d{2}/\d{2}/\d{4})\s*$", 1)
    return F.when(is_number, day).otherwise(F.try_to_timestamp(typed, F.lit("dd/MM/yyyy")).cast("date"))


def unreadable(name: str, kind: str, must: bool) -> Column:
    """Whether a cell holds something else than its column takes, or nothing where it must be filled."""
    missing = F.col("cells")[name].isNull()
    return F.when(missing, F.lit(must)).otherwise(cell_value(name, kind).isNull())


def readable(feed: str) -> Column:
    """Whether every cell of a sheet row can be read."""
    return reduce(Column.__and__, [~unreadable(name, kind, must) for name, (kind, must) in FEEDS[feed].items()])


def typed_rows(rows: DataFrame, feed: str, table: str, also: tuple[str, ...] = ()) -> DataFrame:
    """Readable sheet rows of a loan or ledger feed, with the columns of ``table`` and ``also``."""
    good = rows.where((F.col("feed") == feed) & F.col("sheet_row").isNotNull()).where(readable(feed))
    good = good.withColumn("line_no", F.col("sheet_row"))
    return good.select(*[cell_value(c, FEEDS[feed][c][0]).alias(c) if c in FEEDS[feed] else F.col(c)
                         for c in SCHEMAS[table].fieldNames()], *also)


def loan_rows(rows: DataFrame) -> DataFrame:
    """Loan workbooks as rows of ``loan_snapshots``."""
    return typed_rows(rows, "loan", "loan_snapshots")


def ledger_rows(rows: DataFrame) -> DataFrame:
    """Ledger workbooks as rows of ``ledger_entries``; equal sheet rows are different lines."""
    return typed_rows(rows, "ledger", "ledger_entries")


def manager_rows(rows: DataFrame, *also: str) -> DataFrame:
    """Manager workbooks as rows of ``manager_kpi_sheet`` and the columns ``also``; unreadable KPI cells are NULL."""
    cells = FEEDS["manager"]
    good = rows.where((F.col("feed") == "manager") & F.col("sheet_row").isNotNull())
    return good.select(*[cell_value(c, cells[c][0]).alias(c) if c in cells else F.col(c)
                         for c in SCHEMAS["manager_kpi_sheet"].fieldNames()], *also)


def rejected_cells(rows: DataFrame) -> DataFrame:
    """Every unreadable cell and workbook: (feed, source_file, sheet_row, column_name, cell_text)."""
    def bad(feed: str, cells: dict) -> DataFrame:
        marks = [F.when(unreadable(n, kind, must), F.struct(F.lit(n).alias("column_name"), F.col("cells")[n].alias("cell_text")))
                 for n, (kind, must) in cells.items()]
        return (rows.where((F.col("feed") == feed) & F.col("sheet_row").isNotNull())
                .select("feed", "source_file", "sheet_row", F.inline(F.array_compact(F.array(*marks)))))

    broken = rows.where("sheet_row is null").select("feed", "source_file", "sheet_row", F.lit(None).cast("string").alias("column_name"),
                                                    F.lit(None).cast("string").alias("cell_text"))
    return (bad("loan", LOAN_CELLS).unionByName(bad("ledger", LEDGER_CELLS)).unionByName(bad("manager", KPI_CELLS))
            .unionByName(broken))
