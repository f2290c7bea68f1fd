"""Reading Excel workbooks. All workbooks here are made up for the tests."""

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

import pytest

from ledgerlens.sources import workbook_files as wf
from ledgerlens.sources.managers import manager_kpis
from ledgerlens.sources.tables import SCHEMAS, Inputs

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def letters(at):
    return (letters(at // 26 - 1) if at >= 26 else "") + chr(65 + at % 26)


def workbook(rows, merged=()):
    """An .xlsx file: texts as shared strings, numbers as numbers, '#REF!' as an error, None as no cell."""
    strings, lines = [], []
    for r, row in enumerate(rows, 1):
        cells = ""
        for c, value in enumerate(row):
            if value is None:
                continue
            at = f'r="{letters(c)}{r}"'
            if value == "#REF!":
                cells += f'<c {at} t="e"><v>#REF!</v></c>'
            elif isinstance(value, str):
                strings.append(value)
                cells += f'<c {at} t="s"><v>{len(strings) - 1}</v></c>'
            else:
                cells += f"<c {at}><v>{value}</v></c>"
        lines.append(f'<row r="{r}">{cells}</row>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{''.join(lines)}</sheetData>"
                      + "".join(f'<mergeCells><mergeCell ref="{m}"/></mergeCells>' for m in merged) + "</worksheet>")
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>" + "".join(
            f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>")
    return out.getvalue()


@pytest.fixture(scope="module")
def rows(spark):
    loans = workbook([
        ["APPLICATION_ID ", "notes", "kpi_month", "pos_cde", "pos_city", "outstanding_principal", "write_off_month",
         "write_off_balance_principal", "psdn", "max_bucket"],
        [1, "x", 202407, " p1 ", "Huế", " 500 ", None, None, "1", 2],
        [None, "only a note"],
        [2, None, 202407, "p1", None, "#REF!", None, None, "-", 1],
        [3.5, None, 202407, "p1", None, 1, None, None, 0, 1],
        [None, None, "total", None, None, 501]])
    ledger = workbook([
        ["transaction_date", "account_code", "analysis_code", "amount", "d_c", "account_description"],
        [45474, 700, "U.01.X.B", -5, "D", None],
        [" 02/07/2024 ", " 701 ", "U.01.X.B", "7", "c ", "fee"],
        ["31/02/2024", 700, "U.01.X.B", 1, "D", None],
        [1, 700, "U.01.X.B", 1, None, None]])
    managers = workbook([
        ["month_key", "area_name", "email", "sale_name", "psdn", None, "app_in", None],
        [None, None, None, None, "Tháng 2", "Tháng 1", "Tháng 1", "Tháng 12"],
        [202407, " north ", "A@x.test", "An", 5, " 6.5 ", "away", 0]], ["E1:F1", "G1:H1"])
    day = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
    files = [(1, "loan", "l.xlsx", day, workbook([["kpi_month", "application_id"], [202407, 99]])),
             (2, "loan", "l.xlsx", day + dt.timedelta(hours=1), loans), (3, "ledger", "g.xlsx", day, ledger),
             (4, "manager", "m.xlsx", day, managers), (5, "ledger", "cut.xlsx", day, ledger[:200])]
    return wf.read_workbooks(spark.createDataFrame(files, SCHEMAS["workbook_files"]), *wf.FEEDS)


def test_loan_rows_come_from_the_latest_delivery(rows):
    got = wf.loan_rows(rows).drop("loaded_at", "source_file").collect()
    assert [tuple(r) for r in got] == [(202407, " p1 ", "Huế", 1, 500, None, None, 1, 2)]


def test_ledger_dates_and_line_numbers(rows):
    got = wf.ledger_rows(rows).orderBy("line_no").select("line_no", "transaction_date", "account_code", "amount", "d_c").collect()
    assert [tuple(r) for r in got] == [(2, dt.date(2024, 7, 1), 700, -5, "D"), (3, dt.date(2024, 7, 2), 701, 7, "c ")]


def test_merged_manager_headings(spark, rows):
    inputs = Inputs.of(spark, manager_kpi_sheet=wf.manager_rows(rows),
                       sales_areas=spark.createDataFrame([("B", "North")], SCHEMAS["sales_areas"]),
                       manager_registry=spark.createDataFrame([(7, "An", "a@x.test")], SCHEMAS["manager_registry"]))
    got = manager_kpis(inputs).orderBy("metric_id", "year_month").collect()
    assert [(r.area_id, r.sales_id, r.year_month, r.metric_id, float(r.value)) for r in got] == [
        ("B", 7, 202412, 38, 0.0), ("B", 7, 202401, 39, 6.5), ("B", 7, 202402, 39, 5.0)]


def test_rejects_name_every_unreadable_cell(rows):
    got = {tuple(r)[1:] for r in wf.rejected_cells(rows).collect()}
    assert got == {("l.xlsx", 4, "outstanding_principal", "#REF!"), ("l.xlsx", 4, "psdn", "-"),
                   ("l.xlsx", 5, "application_id", "3.5"), ("l.xlsx", 6, "kpi_month", "total"),
                   ("l.xlsx", 6, "application_id", None), ("g.xlsx", 4, "transaction_date", "31/02/2024"),
                   ("g.xlsx", 5, "d_c", None), ("m.xlsx", 3, "app_in_m01", "away"), ("cut.xlsx", None, None, None)}
