"""Streaming jobs restart on their checkpoint without loss or double counting."""

import datetime as dt
import os

import pytest
from ledgerlens.sources.tables import SCHEMAS, Inputs
from ledgerlens.streaming.ledger import run_late_postings_stream, run_ytd_totals_stream, streamed_late_postings, streamed_ytd_totals
from ledgerlens.streaming.loans import LoanState, run_loan_stream, streamed_loan_fact


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_loan_stream_upserts_and_resumes(spark, small_dir, tmp_path):
    schema = SCHEMAS["loan_snapshots"]
    pos = spark.read.parquet(os.path.join(small_dir, "pos_outlets.parquet")).first().pos_code
    t1, t2, t0 = dt.datetime(2023, 2, 3), dt.datetime(2023, 3, 1), dt.datetime(2023, 1, 15)
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    # made-up snapshot rows for the test
    _write(spark, [(202301, pos, "x", 1, 100, None, None, 1, 1, "f1", t1),
                   (202301, pos, "x", 1, 100, None, None, 1, 1, "f1", t1),
                   (202301, "UNKNOWN", "x", 2, 50, None, None, 0, 1, "f1", t1)], schema, f"{source}/a")
    inputs = Inputs(spark, small_dir)
    run_loan_stream(spark, f"{source}/*", work, files_per_batch=1)
    first = {r.application_id: r.outstanding_principal for r in streamed_loan_fact(inputs, work).collect()}
    assert first == {1: 100}
    # a correction, and an older re-delivery that must not win
    _write(spark, [(202301, pos, "x", 1, 80, None, None, 1, 2, "f1_fix", t2)], schema, f"{source}/b")
    _write(spark, [(202301, pos, "x", 1, 999, None, None, 1, 1, "f1_old", t0),
                   (202301, pos, "x", 2, 60, None, None, 0, 1, "f1_fix", t2)], schema, f"{source}/c")
    run_loan_stream(spark, f"{source}/*", work, files_per_batch=1)
    rows = streamed_loan_fact(inputs, work).collect()
    assert sorted((r.application_id, r.outstanding_principal, r.max_bucket) for r in rows) == [(1, 80, 2), (2, 60, 1)]
    run_loan_stream(spark, f"{source}/*", work, files_per_batch=1)
    assert streamed_loan_fact(inputs, work).count() == 2


def test_ledger_totals_stream_counts_each_line_once(spark, small_dir, tmp_path):
    schema = SCHEMAS["ledger_entries"]
    rules = spark.read.parquet(os.path.join(small_dir, "account_rules.parquet"))
    exact = rules.where("match_kind = 'exact'").orderBy("rule_order").first()
    account = int(exact.account_pattern)
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    d, t1, t2 = dt.date(2023, 1, 10), dt.datetime(2023, 1, 11), dt.datetime(2023, 2, 20)
    # made-up ledger lines for the test
    _write(spark, [(d, account, None, "UNIT.01.B.POS", 3_000_000, "C", "gl_1", 1, t1),
                   (d, account, None, "UNIT.01.B.POS", 1_000_000, "C", "gl_1", 2, t1)], schema, f"{source}/a")
    inputs = Inputs(spark, small_dir)
    run_ytd_totals_stream(inputs, f"{source}/*", work, files_per_batch=1)
    # a repeated line in a later file, and a late posting to January
    _write(spark, [(d, account, None, "UNIT.01.B.POS", 1_000_000, "C", "gl_1", 2, t1),
                   (d, account, None, "UNIT.01.B.POS", 500_000, "C", "gl_1_late", 1, t2)], schema, f"{source}/b")
    run_ytd_totals_stream(inputs, f"{source}/*", work, files_per_batch=1)
    rows = streamed_ytd_totals(spark, work).collect()
    assert [(r.year, r.area_id, r.metric_id, r.value, r.lines) for r in rows] == \
        [(2023, "B", exact.metric_id, 4.5, 3)]
    # a file far older than everything seen still counts, once
    old = dt.datetime(2021, 5, 1)
    for folder in "cd":
        _write(spark, [(d, account, None, "UNIT.01.B.POS", 2_000_000, "C", "gl_0", 1, old)], schema, f"{source}/{folder}")
        run_ytd_totals_stream(inputs, f"{source}/*", work, files_per_batch=1)
    assert [(r.value, r.lines) for r in streamed_ytd_totals(spark, work).collect()] == [(6.5, 4)]


def test_unreadable_loan_state_stops_the_stream(spark, tmp_path):
    t = dt.datetime(2023, 2, 3)
    source, work = str(tmp_path / "in"), tmp_path / "work"
    _write(spark, [(202301, "P", "x", 1, 100, None, None, 1, 1, "f1", t)], SCHEMAS["loan_snapshots"], f"{source}/a")
    run_loan_stream(spark, f"{source}/*", str(work))
    stored, = (work / "state").glob("version=*/kpi_month=202301")
    (stored / "part-0.parquet").write_text("not a table, made up for the test")
    _write(spark, [(202301, "P", "x", 2, 100, None, None, 1, 1, "f2", t)], SCHEMAS["loan_snapshots"], f"{source}/b")
    with pytest.raises(Exception):
        run_loan_stream(spark, f"{source}/*", str(work))


def test_late_loans_are_added_without_writing_their_month_anew(spark, tmp_path):
    t = dt.datetime(2023, 2, 3)
    source, work = str(tmp_path / "in"), tmp_path / "work"
    # made-up snapshot rows for the test
    for folder, ids in (("a", range(5)), ("b", [9]), ("c", range(10, 16))):
        _write(spark, [(202301, "P", "x", i, 100, None, None, 1, 1, folder, t) for i in ids], SCHEMAS["loan_snapshots"], f"{source}/{folder}")
        run_loan_stream(spark, f"{source}/*", str(work))
        state = LoanState(spark, str(work))
        if folder == "b":
            late = state.parts()[202301][-1]
            assert spark.read.parquet(str(work / "state" / f"version={late}")).count() == 1
    # by now more rows came later than at first, so the month has been merged
    assert len(state.parts()[202301]) == 1
    assert sorted(r.application_id for r in state.rows().collect()) == [*range(5), *range(9, 16)]


def test_a_small_ledger_batch_leaves_few_files(spark, tmp_path):
    # made-up ledger lines for the test
    day, source, work = dt.date(2023, 1, 5), str(tmp_path / "in"), tmp_path / "work"
    _write(spark, [(day, 1, "x", "A", 5, "D", "gl.csv", i, dt.datetime(2023, 3, 1)) for i in range(2000)], SCHEMAS["ledger_entries"], f"{source}/a")
    tasks = 2 * spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
    try:
        run_late_postings_stream(spark, f"{source}/*", str(work))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert streamed_late_postings(spark, str(work)).count() == 2000
    assert len(list(work.glob("seen/batch=*/month=*/*.parquet"))) <= tasks // 2


def test_ledger_totals_keep_numbers_of_known_areas_only(spark, small_dir, tmp_path):
    rules = spark.read.parquet(os.path.join(small_dir, "account_rules.parquet"))
    account = int(rules.where("match_kind = 'exact'").orderBy("rule_order").first().account_pattern)
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    day, loaded = dt.date(2023, 1, 10), dt.datetime(2023, 1, 11)
    # made-up ledger lines for the test; the second comes twice in one batch, and the last three have no area or no metric
    _write(spark, [(day, code, None, unit, 1_000_000, "C", "gl_1", line, loaded) for code, unit, line in (
        (account, "UNIT.01.B.POS", 1), (account, "UNIT.01.C.POS", 2), (account, "UNIT.01.C.POS", 2),
        (account, "UNIT.01.b.POS", 3), (account, "UNIT", 4), (1, "UNIT.01.B.POS", 5))], SCHEMAS["ledger_entries"], f"{source}/a")
    run_ytd_totals_stream(Inputs(spark, small_dir), f"{source}/*", work)
    assert sorted((r.area_id, r.value, r.lines) for r in streamed_ytd_totals(spark, work).collect()) == [("B", 1.0, 1), ("C", 1.0, 1)]
    stored = spark.read.parquet(os.path.join(work, "seen"))
    assert sorted(r.line_no for r in stored.collect()) == [1, 2, 5]
    assert [name for name, kind in stored.dtypes if kind == "string"] == ["source_file"]
