"""Name matching and allocation drivers on hand-made rows with known answers."""

import pytest

from ledgerlens.functions.periods import report_months
from ledgerlens.functions.text import name_lookup
from ledgerlens.operators.drivers import driver_shares
from ledgerlens.operators.loan_totals import loan_month_area_totals, with_month_windows
from ledgerlens.operators.portfolio import bucket_roll_rates

LOANS = ("kpi_month long, area_id string, application_id long, outstanding_principal long, write_off_month long, "
         "write_off_balance_principal long, psdn long, max_bucket long")


def test_names_match_after_nfc_trimming_and_case_folding(spark):
    names = spark.createDataFrame([("Hà Nội", "1"), ("Strasse", "2"), ("Huế", "4"), ("HUẾ", "3")], "name string, id string")
    typed = ["Hà Nội", " HÀ NỘI ", "Ha\u0300 No\u0323\u0302i", "Straße", "Hà\u200b Nội", "Ｈà Nội", "Ha Noi", "huế", None]
    rows = spark.createDataFrame([(t,) for t in typed], "typed string")
    found = {r["typed"]: r["id"] for r in name_lookup(rows, "typed", names, "name", "id").collect()}
    assert found == {typed[0]: "1", typed[1]: "1", typed[2]: "1", typed[3]: "2", "huế": "3"}


def test_each_driver_on_two_areas(spark):
    loans = spark.createDataFrame([
        (202301, "B", 1, 100, None, None, 1, 1), (202302, "B", 1, None, None, None, None, 1),
        (202301, "C", 2, 100, None, None, 1, None), (202302, "C", 2, 100, None, None, 1, 1),
        (202301, "B", 3, 30, None, None, 0, 2), (202301, "C", 4, 10, None, None, 0, 4),
        (202302, "C", 4, 0, 202302, 10, 0, 5)], LOANS)
    heads = spark.createDataFrame([(202301, "B", 1), (202301, "C", 3)], "year_month long, area_id string, managers long")
    totals = with_month_windows(loan_month_area_totals(loans))
    got = {(r["driver"], r["area_id"]): r["share"] for r in driver_shares(totals, heads, report_months(spark, [202302])).collect()}
    expected = {
        "D1": (50 / 150, 100 / 150), "D2": (1.0, None), "D3": (0.5 / 1.5, 1 / 1.5), "D4": (30 / 35, 5 / 35),
        "D5": (65 / 170, 105 / 170), "D6": (0.25, 0.75), "D7": (30 / 50, 20 / 50), "D8": (None, 210 / 340)}
    for driver, (b, c) in expected.items():
        for area, share in (("B", b), ("C", c)):
            if share is not None:
                assert got[driver, area] == pytest.approx(share), (driver, area)


def test_roll_rates_follow_the_next_month_only(spark):
    loans = spark.createDataFrame([
        (202312, "B", 1, 10, None, None, 0, None), (202401, "B", 1, 9, None, None, 0, 2),
        (202312, "B", 2, 20, None, None, 0, 1), (202401, "B", 2, 0, 202401, 20, 0, 1), (202402, "B", 2, 0, 202401, 20, 0, 1),
        (202311, "B", 3, 5, None, None, 0, 1), (202401, "B", 3, 5, None, None, 0, 1)], LOANS)
    got = {(r.kpi_month, r.from_bucket, r.to_state): (r.loans, int(r.balance), r.rate) for r in bucket_roll_rates(loans).collect()}
    assert got == {(202312, 1, "2"): (1, 10, 0.5), (202312, 1, "WO"): (1, 20, 0.5)}
