"""Operators on small hand-made rows, including odd ones (NULLs, repeats, ties)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.accounts import load_rules, rule_match
from ledgerlens.operators.loan_totals import loan_month_area_totals, with_month_windows
from ledgerlens.operators.quantiles import ceil_rank, nearest_rank_percentiles
from ledgerlens.operators.drivers import driver_shares
from ledgerlens.functions.periods import report_months
from ledgerlens.sources.loans import latest_versions

LOAN_SCHEMA = ("kpi_month bigint, pos_cde string, pos_city string, application_id bigint, "
               "outstanding_principal bigint, write_off_month bigint, write_off_balance_principal bigint, "
               "psdn bigint, max_bucket bigint, source_file string, loaded_at timestamp")


def test_first_matching_rule_wins(spark):
    rules = spark.createDataFrame(
        [(1, 4, "exact", "700"), (2, 19, "exact", "800"), (3, 26, "exact", "800"), (4, 23, "prefix", "85"),
         (5, 24, "prefix", "851")],
        "rule_order int, metric_id int, match_kind string, account_pattern string")
    parsed = load_rules(rules)
    codes = spark.createDataFrame([(700,), (800,), (851999,), (859,), (999,), (None,)], "code bigint")
    got = {r.code: (r.m.metric_id if r.m else None)
           for r in codes.select("code", rule_match(F.col("code"), parsed).alias("m")).collect()}
    assert got == {700: 4, 800: 19, 851999: 23, 859: 23, 999: None, None: None}


def test_latest_version_wins_and_repeats_collapse(spark):
    t1, t2 = dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 1)
    rows = [(202301, "P1", "x", 1, 100, None, None, 1, None, "f", t1),
            (202301, "P1", "x", 1, 100, None, None, 1, None, "f", t1),   # exact repeat
            (202301, "P1", "x", 1, 90, None, None, 1, 2, "f_fix", t2),   # later correction
            (202301, "P1", "x", 2, None, None, None, None, None, "f", t1)]
    df = spark.createDataFrame(rows, LOAN_SCHEMA)
    got = {r.application_id: (r.outstanding_principal, r.max_bucket) for r in latest_versions(df).collect()}
    assert got == {1: (90, 2), 2: (None, None)}


def test_nearest_rank_percentiles_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    data = [("a", rnd.randint(1, 50)) for _ in range(997)] + [("b", 5)] + [("c", v) for v in (3, 1, 2, 2)]
    df = spark.createDataFrame(data, "g string, v bigint")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v", qs).collect()}
    for g in ("a", "b", "c"):
        values = sorted(v for k, v in data if k == g)
        assert got[g].n == len(values)
        for name, q in qs.items():
            assert getattr(got[g], name) == values[ceil_rank(q, len(values)) - 1]


def test_mean_driver_skips_months_without_qualifying_rows(spark):
    # made-up loans: area B has bucket-1 balance in two months, area C only in one
    rows = [(202301, "B", 1, 100, None, None, 0, 1), (202302, "B", 2, 300, None, None, 0, 1),
            (202301, "C", 3, 50, None, None, 0, 2), (202302, "C", 4, 200, None, None, 1, 1)]
    loans = spark.createDataFrame(rows, "kpi_month bigint, area_id string, application_id bigint, "
                                        "outstanding_principal bigint, write_off_month bigint, "
                                        "write_off_balance_principal bigint, psdn bigint, max_bucket bigint")
    totals = with_month_windows(loan_month_area_totals(loans))
    heads = spark.createDataFrame([], "year_month bigint, area_id string, managers bigint")
    shares = {(r.area_id, r.driver): r.share
              for r in driver_shares(totals, heads, report_months(spark, [202302])).collect()}
    # D1 means: B = (100 + 300) / 2 = 200, C = 200 / 1 (January has no bucket-1 row)
    assert shares[("B", "D1")] == pytest.approx(0.5)
    assert shares[("C", "D1")] == pytest.approx(0.5)
    # D8: B = 400 / (150 + 500), C = 250 / (150 + 500)
    assert shares[("B", "D8")] == pytest.approx(400 / 650)
    assert shares[("C", "D8")] == pytest.approx(250 / 650)


def test_constraint_check_counts_each_rule(spark):
    from ledgerlens.operators.quality import check_constraints
    # made-up rows: a NULL key part, one repeated key, a repeated unique value and an over-long name
    df = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (None, "b", "x"), (2, "c", "toolong")],
                               "id int, code string, name string")
    got = {(r.rule, r.column): r.violations
           for r in check_constraints(df, ["id", "code"], unique=["name"], max_lengths={"name": 3}).collect()}
    assert got == {("null_key", "id,code"): 1, ("duplicate_key", "id,code"): 1,
                   ("duplicate_unique", "name"): 1, ("too_long", "name"): 1}
