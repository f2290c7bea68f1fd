"""Restatements against a build over the rows of the time, stored facts against raw feeds, and alerts."""

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans.reports import manager_alerts


def values(df, *key):
    return {tuple(r[k] for k in key): r["value"] for r in df.collect()}


def test_refresh_builds_from_facts_what_the_feeds_give(spark, small_dir, tmp_path):
    months = [202303, 202304]
    got = {(r.table_name, r.yearmonth): r for r in
           jobs.refresh_warehouse(spark, small_dir, months, str(tmp_path)).collect()}
    rows = jobs.monthly_report_rows(spark, small_dir, months)
    for kind, table in (("area", "area_metrics"), ("manager", "manager_metrics")):
        for r in (rows.where(F.col("entity_kind") == kind).groupBy("yearmonth")
                  .agg(F.count("*").alias("n"), F.sum("value").alias("total")).collect()):
            stored = got[table, r.yearmonth]
            assert (stored.row_count, stored.total) == (r.n, pytest.approx(r.total))
    statement = jobs.general_report(spark, small_dir, months).groupBy("yearmonth").agg(F.sum("total_network").alias("total"))
    for r in statement.collect():
        assert got["general_report", r.yearmonth].total == pytest.approx(float(r.total))
    board = jobs.manager_ranking(spark, small_dir, months).groupBy("year_month").agg(F.sum("total_score").alias("total"))
    assert {r.year_month: r.total for r in board.collect()} == {m: r.total for (t, m), r in got.items() if t == "manager_ranking"}


def test_alerts_take_the_worst_row_and_need_the_month_before(spark):
    ranking = spark.createDataFrame(
        [("a", 202212, "good", 1), ("a", 202301, "good", 2), ("a", 202301, "bad", 9), ("b", 202301, "good", 3),
         ("b", 202303, "bad", 9), ("c", 202301, "mid", 6), ("c", 202302, "good", 1)],
        "sales_email string, year_month bigint, performance_tier string, rank_final bigint")
    assert [tuple(r) for r in manager_alerts(ranking).collect()] == [(202301, "a", "good", "bad", 1, 9)]


def test_causes_add_up_to_the_change(spark, small_dir):
    rows = jobs.profit_change_causes(spark, small_dir).collect()
    assert len(rows) == 7 * 17
    for r in rows:
        assert r.value - r.base_value == pytest.approx(r.own_change + r.pool_change + r.share_change, abs=1e-6)
