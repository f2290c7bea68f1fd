"""Manager KPIs, ratios, dimensions and reports on small made-up rows with answers worked out by hand."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ledgerlens import jobs
from ledgerlens.functions.periods import report_months
from ledgerlens.operators import drivers, manager_metrics, statement
from ledgerlens.plans import reports
from ledgerlens.sources.tables import SCHEMAS, Inputs

KPIS = "sales_email string, area_id string, year_month long, metric_id int, value double"
PER_AREA = "p long, area_id string, metric_id int, value double"
PER_MANAGER = "p long, sales_email string, metric_id int, value double"


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_manager_averages_and_approval_rate(spark):
    kpis = spark.createDataFrame([
        ("a", "B", 202301, 36, 2.0), ("a", "B", 202302, 36, 4.0), ("a", "C", 202302, 36, 6.0), ("a", "B", 202302, 39, None),
        ("a", "B", 202301, 38, 10.0), ("a", "B", 202302, 38, 30.0), ("a", "B", 202301, 40, 5.0), ("a", "B", 202302, 40, 5.0),
        ("a", "B", 202212, 36, 99.0), ("a", "B", 202303, 36, 99.0), ("b", "B", 202301, 38, 0.0)], KPIS)
    got = manager_metrics.manager_averages(manager_metrics.manager_month_totals(kpis), report_months(spark, [202302]))
    assert rows(got, "p", "sales_email", "metric_id", "value") == {
        (202302, "a", 33, 4.0), (202302, "a", 44, 20.0), (202302, "a", 45, 5.0), (202302, "a", 35, 0.25),
        (202302, "b", 44, 0.0), (202302, "b", 35, None)}


def test_scores_place_logarithms_between_the_extremes(spark):
    averages = spark.createDataFrame([(202301, "a", 33, 1.0), (202301, "b", 33, 10.0), (202301, "c", 33, 100.0),
                                      (202301, "d", 33, None), (202302, "a", 33, 2.0), (202302, "b", 33, 8.0)], PER_MANAGER)
    got = {(r.p, r.sales_email, r.metric_id): r.value for r in manager_metrics.manager_scores(averages).collect()}
    assert got == {(202301, "a", 41): 0.0, (202301, "b", 41): pytest.approx(0.5), (202301, "c", 41): 1.0,
                   (202301, "d", 41): None, (202302, "a", 41): 0.0, (202302, "b", 41): 1.0}


@pytest.mark.parametrize("values", [(0.0, 5.0), (-1.0, 5.0), (3.0, 3.0)])
def test_scores_refuse_values_without_a_logarithm_or_a_range(spark, values):
    averages = spark.createDataFrame([(202301, f"m{i}", 34, v) for i, v in enumerate(values)], PER_MANAGER)
    with pytest.raises(PySparkException):
        manager_metrics.manager_scores(averages).collect()


def test_financial_ratios(spark):
    amounts = {1: 10.0, 2: 50.0, 3: 40.0, 9: -20.0, 17: 10.0, 21: -25.0, 27: 5.0}
    pnl = spark.createDataFrame([(202301, a, m, v if a != "C" else 0.0) for a in "0BC" for m, v in amounts.items()], PER_AREA)
    assert rows(statement.financial_ratios(pnl), "area_id", "metric_id", "value") == {
        ("B", 28, 50.0), ("B", 29, 20.0), ("B", 30, 50.0), ("B", 31, 2.0), *(("C", m, None) for m in range(28, 32))}


def test_headcount_counts_each_manager_once_in_each_area(spark):
    kpis = spark.createDataFrame([("a", "B", 202301, 36, 1.0), ("a", "B", 202301, 38, 1.0), ("b", "B", 202301, 36, 1.0),
                                  ("a", "C", 202301, 36, 1.0), ("a", "B", 202302, 36, 1.0)], KPIS)
    heads = drivers.monthly_headcount(kpis)
    assert rows(heads, "year_month", "area_id", "managers") == {(202301, "B", 2), (202301, "C", 1), (202302, "B", 1)}
    areas = spark.createDataFrame([("B",), ("C",)], "area_id string")
    assert rows(statement.headcount_metric(heads, areas, [202302]), "p", "area_id", "metric_id", "value") == {
        (202302, "B", 27, 1.0), (202302, "C", 27, 0.0)}


def test_roster_labels_and_scorecard(spark):
    kpis = spark.createDataFrame([("a", "B", 202301, 36, 1.0), ("a", "B", 202301, 38, 1.0), ("new", "Z", 202301, 36, 1.0)], KPIS)
    inputs = Inputs.of(spark, sales_areas=spark.createDataFrame([("B", "North")], SCHEMAS["sales_areas"]))
    managers = spark.createDataFrame([("a", 7, "Ann")], "sales_email string, sales_id long, sales_name string")
    roster = reports.manager_roster(inputs, kpis, managers)
    assert rows(roster, *roster.columns) == {(202301, "B", "North", "a", 7, "Ann", 2), (202301, "Z", None, "new", None, None, 1)}
    areas = spark.createDataFrame([("B", 28, 50.0, 202301), ("B", 32, 3.0, 202301), ("B", 28, 9.0, 202302)],
                                  "area_id string, metric_id int, value double, yearmonth long")
    report = SimpleNamespace(area_metrics=lambda: areas,
                             averages=spark.createDataFrame([(202301, "a", 33, 4.0), (202301, "a", 44, 6.0)], PER_MANAGER))
    assert rows(reports.scorecard(report, roster), "sales_email", "ltn_avg", "app_in_avg", "cir", "npl_truoc_wo_luy_ke", "margin") == {
        ("a", 4.0, 6.0, 50.0, 3.0, None), ("new", None, None, None, None, None)}


def loans(spark, found):
    """Snapshots of (month, outlet, province, application, balance, write-off month, write-off, group)."""
    return spark.createDataFrame([(m, pos, city, app, bal, wom, wo, 0, group, "f", dt.datetime(2023, 3, 1))
                                  for m, pos, city, app, bal, wom, wo, group in found], SCHEMAS["loan_snapshots"])


def test_company_npl_is_a_ratio_of_sums(spark, tmp_path):
    found = [(202301, "P1", "x", 1, 100, None, None, 3), (202301, "P2", "x", 2, 300, None, None, 1),
             (202302, "P1", "x", 1, 0, 202302, 80, 5), (202302, "P2", "x", 2, 300, None, None, None)]
    loans(spark, found).write.parquet(str(tmp_path / "loan_snapshots.parquet"))
    spark.createDataFrame([("B", "P1"), ("C", "P2")], SCHEMAS["pos_outlets"]).write.parquet(str(tmp_path / "pos_outlets.parquet"))
    got = {r.yearmonth: tuple(r)[1:] for r in jobs.company_npl(spark, str(tmp_path), [202301, 202302, 202303]).collect()}
    assert got == {202301: (100, 400, 0, 25.0), 202302: (0, 300, 80, pytest.approx(8000 / 380)), 202303: (0, 0, 80, 100.0)}


def test_area_comparisons_and_monthly_amounts(spark):
    pnl = spark.createDataFrame([(202301, "All", 1, 100.0), (202301, "B", 1, 60.0), (202301, "C", 1, 60.0), (202301, "D", 1, -20.0),
                                 (202302, "B", 1, 75.0), (202304, "B", 1, 90.0), (202301, "B", 26, -4.0)], PER_AREA)
    npl = spark.createDataFrame([(202301, "B", 48, 8_000_000.0)], PER_AREA)
    report = SimpleNamespace(pnl=pnl, npl=npl)
    first = reports.compare_areas(report).where("yearmonth = 202301")
    assert rows(first, "area_id", "profit_rank", "is_loss", "share_of_network") == {
        ("B", 1, False, 60.0), ("C", 1, False, 60.0), ("D", 3, True, -20.0)}
    increments = reports.area_monthly_increments(report).where("area_id = 'B' and metric_id = 1")
    assert rows(increments, "yearmonth", "month_value") == {(202301, 60.0), (202302, 15.0), (202304, 90.0)}
    assert rows(reports.provision_coverage(report), "area_id", "bad_debt", "coverage_pct") == {("B", 8_000_000.0, 50.0)}


def test_trend_and_change_on_the_year_before(spark):
    metrics = spark.createDataFrame([("B", 1, -50.0, 202308), ("B", 1, 50.0, 202408), ("C", 1, 0.0, 202308), ("C", 1, 5.0, 202408),
                                     ("0", 1, 7.0, 202408), ("B", 9, 7.0, 202308)], "area_id string, metric_id int, value double, yearmonth long")
    report = SimpleNamespace(area_metrics=lambda: metrics)
    assert rows(reports.area_metric_yoy(report, [202408]), "area_id", "value", "prior_value", "change_pct") == {
        ("B", 50.0, -50.0, 200.0), ("C", 5.0, 0.0, None), ("0", 7.0, None, None)}
    assert rows(reports.kpi_trend(report, [1]).where("yearmonth = 202308"), "year_nbr", "quarter_nbr", "month_short_name", "area_id", "value") == {
        (2023, 3, "Aug", "B", -50.0), (2023, 3, "Aug", "C", 0.0)}


def test_tiers_gaps_and_streaks(spark):
    averages = spark.createDataFrame([(202301, "a", 33, 8.0), (202301, "b", 33, 4.0), (202301, "c", 33, 1.0)], PER_MANAGER)
    scores = spark.createDataFrame([(202301, "a", 41, 1.0)], PER_MANAGER)
    ranking = spark.createDataFrame([(202301, "a", "good", "top"), (202301, "b", "good", None), (202301, "c", "bad", "bot")],
                                    "year_month long, sales_email string, performance_tier string, top_bot_asm string")
    report = SimpleNamespace(averages=averages, scores=scores)
    profile = reports.tier_profile(report, ranking).where("metric_id in (33, 41)")
    assert rows(profile, "performance_tier", "metric_id", "mean_value", "managers") == {
        ("good", 33, 6.0, 2), ("good", 41, 1.0, 2), ("bad", 33, 1.0, 1), ("bad", 41, None, 1)}
    gaps = reports.top_bottom_gap(report, ranking).where("metric_id in (33, 34)")
    assert rows(gaps, "metric_id", "top_value", "bot_value", "gap") == {(33, 8.0, 1.0, 7.0), (34, None, None, None)}
    tiers = [(202211, "a", "good"), (202212, "a", "good"), (202301, "a", "good"), (202302, "a", "mid"), (202303, "a", "good"), (202301, "b", "bad")]
    streaks = reports.top_tier_streaks(spark.createDataFrame(tiers, "year_month long, sales_email string, performance_tier string"))
    assert rows(streaks, *streaks.columns) == {("a", 4, 3, 202211, 202301), ("b", 0, 0, None, None)}
