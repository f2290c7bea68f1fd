"""Properties of the monthly build on the small tables and on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import config, jobs
from ledgerlens.plans.monthly import MonthlyReport
from ledgerlens.sources.tables import Inputs


@pytest.fixture(scope="module")
def report(spark, small_dir):
    return MonthlyReport(Inputs(spark, small_dir), [202303, 202305])


def test_mean_driver_shares_sum_to_one(report):
    sums = (report.shares.where(F.col("driver").isin("D1", "D2", "D3", "D4", "D5", "D6"))
            .groupBy("p", "driver").agg(F.sum("share").alias("s")).collect())
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_subtotals_add_up(report):
    pnl = {(r.p, r.area_id, r.metric_id): r.value for r in report.pnl.collect()}
    for (p, area, metric), value in pnl.items():
        if metric in config.SUBTOTALS:
            parts = sum(pnl[(p, area, m)] for m in config.SUBTOTALS[metric])
            assert value == pytest.approx(parts, rel=1e-9, abs=1e-6)


def test_network_total_and_pool_total(report):
    pnl = {(r.p, r.area_id, r.metric_id): r.value for r in report.pnl.collect()}
    for p in (202303, 202305):
        for metric in range(1, 28):
            network = sum(pnl[(p, a, metric)] for a in config.NETWORK_AREAS)
            assert pnl[(p, "All", metric)] == pytest.approx(network, rel=1e-9, abs=1e-6)
            expected_pool = pnl[(p, "All", 27)] if metric == 27 else pnl[(p, "0", metric)]
            assert pnl[(p, "TPB", metric)] == pytest.approx(expected_pool, rel=1e-9, abs=1e-6)


def test_zero_leaves_are_zero(report):
    rows = report.pnl.where(F.col("metric_id").isin(config.ZERO_LEAVES)).collect()
    assert rows and all(r.value == 0.0 for r in rows)


def test_allocation_formula(report):
    direct = {(r.p, r.area_id, r.metric_id): r.value for r in report.direct.collect()}
    shares = {(r.p, r.area_id, r.driver): r.share for r in report.shares.collect()}
    for r in report.leaves.collect():
        if r.metric_id in config.ZERO_LEAVES:
            continue
        driver = config.LEAF_DRIVER[r.metric_id]
        expected = (direct.get((r.p, r.area_id, r.metric_id), 0.0)
                    + shares.get((r.p, r.area_id, driver), 0.0) * direct.get((r.p, "0", r.metric_id), 0.0))
        assert r.value == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_multi_month_build_equals_single_month_builds(spark, small_dir, report):
    both = {(r.entity_kind, r.entity_id, r.metric_id, r.yearmonth): r.value
            for r in report.report_rows().collect()}
    single = MonthlyReport(Inputs(spark, small_dir), [202305]).report_rows().collect()
    assert single
    for r in single:
        other = both[(r.entity_kind, r.entity_id, r.metric_id, r.yearmonth)]
        assert (r.value is None and other is None) or r.value == pytest.approx(other, rel=1e-12, abs=1e-9)


def test_scores_lie_in_unit_interval(report):
    values = [r.value for r in report.scores.collect() if r.value is not None]
    assert values and all(-1e-12 <= v <= 1 + 1e-12 for v in values)


def test_report_date_today_is_rejected_and_logged(spark, small_dir, tmp_path):
    today = dt.date(2023, 6, 15)
    with pytest.raises(ValueError):
        jobs.build_monthly_report(spark, small_dir, as_of=today, today=today, warehouse_dir=str(tmp_path))
    log = spark.read.parquet(str(tmp_path / "run_log")).collect()
    assert len(log) == 1 and log[0].is_successful is False


def test_backfill_resumes_without_rebuilding(spark, small_dir, tmp_path):
    wh = str(tmp_path)
    rows = jobs.backfill_monthly_reports(spark, small_dir, 202304, 202305, warehouse_dir=wh)
    assert rows.select("yearmonth").distinct().count() == 2
    jobs.backfill_monthly_reports(spark, small_dir, 202304, 202306, warehouse_dir=wh)
    log = spark.read.parquet(f"{wh}/run_log").where("is_successful").collect()
    assert sorted(r.parameter for r in log) == ["2023-04-30", "2023-05-31", "2023-06-30"]
