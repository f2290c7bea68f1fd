"""Stored monthly totals: what a load changes is counted again, and reports equal full builds."""

import datetime as dt

from ledgerlens.plans.monthly import MonthlyReport
from ledgerlens.plans.monthly_totals import FACT_TABLES, IncrementalReport, MonthlyTotals
from ledgerlens.sources.tables import Inputs

DAY = dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc)


def areas(report):
    return {(r.area_id, r.metric_id, r.yearmonth): r.value and round(r.value, 6) for r in report.area_metrics().collect()}


def test_late_rows_recount_their_months_only(spark, small_dir, tmp_path):
    inputs, totals = Inputs(spark, small_dir), MonthlyTotals(spark, str(tmp_path))
    feeds = {t: inputs.table(t) for t in FACT_TABLES}
    totals.facts.load(feeds, until=DAY)
    assert totals.refresh(inputs, 202301, 202306) == [202301, 202302, 202303, 202304, 202305, 202306]
    assert totals.refresh(inputs, 202301, 202306) == []

    totals.facts.load(feeds)
    late = {r[0] for t, month in (("loan_snapshots", "kpi_month"), ("ledger_entries", "year(transaction_date) * 100 + month(transaction_date)"))
            for r in feeds[t].where(feeds[t].loaded_at > DAY).selectExpr(month).distinct().collect()}
    again = totals.refresh(inputs, 202301, 202306)
    assert again == sorted(m for m in late if 202301 <= m <= 202306) and 0 < len(again) < 6
    assert areas(IncrementalReport(inputs, [202306], totals)) == areas(MonthlyReport(inputs, [202306]))
