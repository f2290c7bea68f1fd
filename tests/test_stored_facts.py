"""Numbered commits, facts stored by delivery, and manager ids. All rows here are made up for the tests."""

import datetime as dt

import pytest

from ledgerlens.operators.portfolio import bad_debt_movements
from ledgerlens.sources.ledger import ingest_ledger_feed
from ledgerlens.sources.loans import in_month_order, ingest_loan_feed, quarantined_loans
from ledgerlens.sources.managers import stored_managers
from ledgerlens.sources.tables import SCHEMAS, Inputs
from ledgerlens.sources.workbook_files import column_names

DAY = dt.datetime(2023, 2, 3, tzinfo=dt.timezone.utc)


def test_a_new_manager_never_changes_another_id(spark, tmp_path):
    def inputs(*emails):
        width = len(SCHEMAS["manager_kpi_sheet"].fields) - 5
        return Inputs.of(spark, manager_registry=spark.createDataFrame([(7, "Known", "m@x")], SCHEMAS["manager_registry"]),
                         manager_kpi_sheet=spark.createDataFrame([(202301, "A", f"Name {e}", e, *[None] * width, "f") for e in emails],
                                                                 SCHEMAS["manager_kpi_sheet"]))

    ids = lambda *emails: {r.sales_email: r.id for r in stored_managers(inputs(*emails), str(tmp_path)).collect()}
    assert ids("n@x", " M@x", "p@x") == {"m@x": 7, "n@x": 8, "p@x": 9}
    assert ids("a@x", "n@x", "p@x") == {"m@x": 7, "n@x": 8, "p@x": 9, "a@x": 10}


def test_a_heading_counts_only_below_its_merged_cell():
    top, below = {"A": ("email", False), "B": ("PSDN", False)}, {c: (f"Month {k}", False) for k, c in enumerate("BCD", 1)}
    assert column_names(top, below, {2: 3}) == {"A": "email", "B": "psdn_m01", "C": "psdn_m02"}


def test_bad_debt_moves_by_cause(spark):
    rows = [(202301, 1, "B", 100, 3, None), (202302, 1, "B", 80, 4, None), (202301, 2, "B", 50, 1, None), (202302, 2, "B", 40, 3, None),
            (202301, 3, "B", 30, 5, None), (202301, 4, "B", 20, 3, None), (202302, 4, "C", 0, 5, 202302), (202301, 5, "C", 9, 3, None),
            (202302, 5, "C", 9, None, None)]
    loans = spark.createDataFrame(rows, "kpi_month long, application_id long, area_id string, outstanding_principal long, max_bucket long, write_off_month long")
    got = {r.area_id: tuple(map(int, r[2:])) for r in bad_debt_movements(loans, 202302, 202302).collect()}
    assert got == {"B": (150, 40, 0, -20, -30, -20, 120), "C": (9, 0, -9, 0, 0, 0, 0)}


def test_facts_are_shuffled_once_before_they_are_stored(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    for fact in (ingest_loan_feed(inputs, in_month_order), ingest_ledger_feed(inputs)):
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_only_latest_versions_with_an_unknown_outlet_are_quarantined(spark):
    later = DAY + dt.timedelta(days=9)
    loans = [(1, "?", DAY), (1, "P", later), (2, "P", DAY), (2, "?", later), (2, "?", later), (3, "P", DAY), (4, "?", DAY)]
    inputs = Inputs.of(
        spark, pos_outlets=spark.createDataFrame([("A", "P")], SCHEMAS["pos_outlets"]),
        loan_snapshots=spark.createDataFrame([(202301, pos, "x", i, 5, None, None, 0, 1, "f", at) for i, pos, at in loans], SCHEMAS["loan_snapshots"]))
    assert sorted(r.application_id for r in quarantined_loans(inputs).collect()) == [2, 4]
