"""Physical plans of the heavy reductions have the intended shape."""

import re

from ledgerlens import config
from ledgerlens.operators import quality
from ledgerlens.operators.ledger_metrics import ledger_month_totals
from ledgerlens.operators.loan_totals import loan_month_area_totals
from ledgerlens.plans import reports
from ledgerlens.sources.loans import current_loans
from ledgerlens.sources.tables import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_loan_reduction_pushes_months_and_broadcasts_outlets(spark, small_dir):
    plan = _plan(loan_month_area_totals(current_loans(Inputs(spark, small_dir), months=(202301, 202305))))
    assert "GreaterThanOrEqual(kpi_month,202301)" in plan and "LessThanOrEqual(kpi_month,202305)" in plan
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert plan.count("loan_snapshots.parquet") == 1
    assert "pos_city" not in plan and "source_file" not in plan
    assert "EvalPython" not in plan


def test_ledger_reduction_uses_hash_aggregates_without_python(spark, small_dir):
    plan = _plan(ledger_month_totals(Inputs(spark, small_dir), (202301, 202305)))
    assert "SortAggregate" not in plan
    assert "EvalPython" not in plan
    assert "transaction_date" in plan and "GreaterThanOrEqual(transaction_date" in plan
    assert plan.count("ledger_entries.parquet") == 1


def _below_shuffles(df, table: str) -> list[str]:
    """For each scan of a table, the plan from the shuffle above it down to the scan."""
    return [p for p in re.findall(r"Exchange (?:(?!Exchange ).)*?FileScan[^\n]*", _plan(df), re.S) if f"{table}.parquet" in p]


def test_late_arrivals_make_rows_distinct_after_the_shuffle(spark, small_dir):
    rows = quality.late_arrivals(Inputs(spark, small_dir))
    for table in ("loan_snapshots", "ledger_entries"):
        part, = _below_shuffles(rows, table)
        assert "Aggregate" not in part


def test_report_lines_are_made_distinct_after_the_shuffle(spark, small_dir):
    part, = _below_shuffles(ledger_month_totals(Inputs(spark, small_dir)), "ledger_entries")
    assert "Aggregate" not in part


def test_duplicate_snapshots_are_found_without_copying_all_rows(spark, small_dir):
    rows = quality.duplicate_loan_snapshots(Inputs(spark, small_dir).loan_snapshots)
    part, = _below_shuffles(rows, "loan_snapshots")
    assert "Aggregate" not in part and "Expand" not in part


def test_input_checks_group_and_sort_after_the_shuffle(spark, small_dir):
    parts = _below_shuffles(quality.validate_inputs(Inputs(spark, small_dir)), "loan_snapshots")
    assert len(parts) == 2 and not any("Aggregate" in p or "Sort" in p for p in parts)


def test_scheme_study_sorts_rows_once_and_without_their_texts(spark):
    ranks = [f"rank_{name}" for name in config.SCALE_KPIS + config.FINANCIAL_KPIS]
    # made-up managers for the test
    board = spark.createDataFrame([(202301, "B", f"m{i}@example.test", *[i] * 8) for i in range(1, 4)],
                                  "year_month long, area_id string, sales_email string, " + ", ".join(f"{r} int" for r in ranks))
    study = reports.incentive_scheme_study(board)
    assert [(r.best_place, r.worst_place) for r in study.orderBy("sales_email").collect()] == [(1, 1), (2, 2), (3, 3)]
    sorts = [line for line in _plan(study).splitlines() if "Sort [" in line and "scheme" in line]
    assert sorts and len(set(s.split("Sort [")[1] for s in sorts)) == 1
