"""Workbook exports with merged KPI headers load into the wide sheet schema."""

import datetime as dt

import pyarrow as pa
from ledgerlens.sources import workbook_files
from ledgerlens.sources.workbook_files import PACKED_ROWS, ROWS_AT_ONCE, named_rows, read_workbooks
from ledgerlens.sources.workbooks import read_sheet_exports


def test_two_row_headers_flatten_into_month_columns(spark, tmp_path):
    kpis = ["LOAN_TO_NEW", "PSDN", "APP_APPROVED", "APP_IN", "APPROVAL_RATE"]
    top = ["month_key", "area_name", "sale_name", "email"]
    sub = ["", "", "", ""]
    for k in kpis:
        top += [k] + [""] * 11
        sub += [str(m) for m in range(1, 13)]
    # made-up workbook rows for the test
    body = ["202312", " Vùng A ", "Nguyễn Văn Test", "TEST.USER@example.com"]
    values = {k: [""] * 12 for k in kpis}
    values["PSDN"][0], values["APP_IN"][4], values["APPROVAL_RATE"][11] = "7", "12", "0.5"
    for k in kpis:
        body += values[k]
    text = "\n".join(",".join(r) for r in (top, sub, body)) + "\n"
    (tmp_path / "kpi_asm_202312.csv").write_text(text, encoding="utf-8")
    rows = read_sheet_exports(spark, str(tmp_path / "*.csv")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.month_key == 202312 and r.email == "TEST.USER@example.com" and r.area_name == "Vùng A"
    assert r.psdn_m01 == 7.0 and r.app_in_m05 == 12.0 and r.approval_rate_m12 == 0.5
    assert r.loan_to_new_m01 is None and r.source_file == "kpi_asm_202312.csv"


def test_quoted_commas_stay_in_their_cell(spark, tmp_path):
    # made-up export
    (tmp_path / "book.csv").write_text('month_key,area_name,sale_name,email,psdn,\n,,,,1,2\n202312,North,"An, ""Bo""",a@x.test,"5",6\n')
    row = read_sheet_exports(spark, str(tmp_path / "*.csv")).first()
    assert (row.sale_name, row.email, row.psdn_m01, row.psdn_m02) == ('An, "Bo"', "a@x.test", 5.0, 6.0)


def test_rows_of_a_large_sheet_are_packed_in_parts_and_kept_only_if_all_can_be_read():
    # made-up sheets for the test
    def opened(content, feed):
        def sheet():
            yield 1, {"A": ("application_id", False)}
            for number in range(2, PACKED_ROWS + 12):
                yield number, {"A": (str(number), True)}
            if content == b"broken":
                raise ValueError("cut off")
        return {}, sheet()

    files = pa.RecordBatch.from_pydict({"feed": ["loan", "loan"], "file_name": ["good", "bad"], "content": [b"whole", b"broken"],
                                        "received_at": [dt.datetime(2024, 8, 1)] * 2})
    parts = [part.select(["source_file", "sheet_row"]).to_pylist() for part in named_rows([files], opened)]
    assert [len(part) for part in parts] == [PACKED_ROWS, 10, 1]
    assert [r["sheet_row"] for part in parts[:2] for r in part] == list(range(2, PACKED_ROWS + 12))
    assert parts[2] == [{"source_file": "bad", "sheet_row": None}]


def test_a_task_holds_one_workbook_at_a_time(spark, monkeypatch):
    def held(batches, opened):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "feed": ["loan"], "source_file": ["x"], "loaded_at": pa.array([0], pa.timestamp("us", "UTC")), "sheet_row": [batch.num_rows],
                "cells": pa.array([[]], pa.map_(pa.string(), pa.string())), "numbers": pa.array([[]], pa.list_(pa.string()))})

    monkeypatch.setattr(workbook_files, "named_rows", held)
    before = spark.conf.get(ROWS_AT_ONCE)
    # made-up deliveries for the test
    files = spark.createDataFrame([("loan", f"f{i}", dt.datetime(2024, 1, 1), b"x") for i in range(40)],
                                  "feed string, file_name string, received_at timestamp, content binary")
    assert [r.sheet_row for r in read_workbooks(files, "loan").collect()] == [1] * 40
    assert spark.conf.get(ROWS_AT_ONCE) == before
