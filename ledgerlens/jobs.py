"""Job entry points: each takes a Spark session and the folder holding the input
tables, plus its own parameters with defaults, and returns a DataFrame.

Report months default to the year 2023 (or 202305 for single-month metrics);
year-to-date windows always start in January of the report month's year.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import config
from .functions.periods import month_range, report_months
from .operators import portfolio, quality
from .operators.accounts import classify_ledger_accounts as _classify
from .operators.ledger_metrics import area_direct_amounts as _direct
from .operators.ledger_metrics import ledger_daily_area_totals as _daily
from .operators.loan_totals import monthly_area_loan_totals as _loan_totals
from .operators.risk import running_write_offs as _running
from .operators.risk import write_off_events as _events
from .operators.loan_totals import loan_month_area_totals, zero
from .plans import month_ends, reports
from .plans.deliveries import store_deliveries
from .plans.month_ends import MonthEnds
from .plans.monthly import MonthlyReport
from .plans.monthly_totals import IncrementalReport, MonthlyTotals
from .plans.publish import Warehouse, default_warehouse, report_month_of, run_backfill, run_monthly_report
from .plans.refresh import refresh_warehouse as _refresh
from .plans.restatements import report_restatements as _restatements
from .session import ensure_checkpoint_dir
from .sources import dims, workbook_files
from .sources.fact_store import FactStore
from .sources.ledger import ingest_ledger_feed as _ingest_ledger
from .sources.loans import by_application, current_loans, ingest_loan_feed as _ingest_loans
from .sources.managers import manager_kpis, stored_managers
from .sources.tables import Inputs

P = config.DEFAULT_REPORT_MONTH
YEAR = config.DEFAULT_YEAR_MONTHS


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def _area_rows(df: DataFrame) -> DataFrame:
    return df.select("area_id", F.col("metric_id").cast("long").alias("metric_id"),
                     F.col("value").cast("double").alias("value"), F.col("p").cast("long").alias("yearmonth"))


# -- loading --------------------------------------------------------------------------
def ingest_loan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loan fact: latest version per (month, application), known POS, province id."""
    return _ingest_loans(_inputs(spark, data_dir))


def ingest_ledger_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger fact at (analysis code, account, date, direction) over distinct lines."""
    return _ingest_ledger(_inputs(spark, data_dir))


def ingest_manager_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manager KPI workbooks unpivoted to one row per manager, month and KPI."""
    return manager_kpis(_inputs(spark, data_dir))


def build_manager_dim(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The stored manager dimension, after adding the managers that it lacks; ids once given never change."""
    wh = Warehouse(warehouse_dir) if warehouse_dir else default_warehouse(spark)
    return stored_managers(_inputs(spark, data_dir), wh.root)


def build_month_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of the months spanned by the loan snapshots."""
    return dims.build_month_dim(_inputs(spark, data_dir))


def build_geo_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each POS's most common typed province, checked against the POS list."""
    return dims.build_geo_dims(_inputs(spark, data_dir))


def load_metric_catalog(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Metric catalogue with audit times filled, after checking unique columns."""
    run_time = run_time or dt.datetime(2024, 1, 1)
    metrics, _ = dims.load_metric_catalog(_inputs(spark, data_dir), run_time)
    return metrics


# -- monthly build parts --------------------------------------------------------------
def classify_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger account's report metric by the ordered account rules."""
    return _classify(_inputs(spark, data_dir))


def area_direct_amounts(spark: SparkSession, data_dir: str, p: int = P) -> DataFrame:
    """YTD ledger amount per area and metric, in millions, before allocation."""
    return _direct(_inputs(spark, data_dir), p)


def monthly_area_loan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan balances by debt group, new customers and write-offs per month and area."""
    return _loan_totals(_inputs(spark, data_dir))


def monthly_area_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct managers per month and area."""
    kpis = manager_kpis(_inputs(spark, data_dir), with_ids=False)
    return kpis.groupBy("year_month", "area_id").agg(F.count_distinct("sales_email").alias("managers"))


def allocation_shares(spark: SparkSession, data_dir: str, p: int = P) -> DataFrame:
    """The eight allocation drivers' shares per area for report month p."""
    r = MonthlyReport(_inputs(spark, data_dir), [p])
    return r.shares.select("area_id", "driver", "share", F.col("p").alias("yearmonth"))


def allocated_leaf_metrics(spark: SparkSession, data_dir: str, p: int = P) -> DataFrame:
    """Leaf statement lines after spreading the head-office pool over the areas."""
    return _area_rows(MonthlyReport(_inputs(spark, data_dir), [p]).leaves)


def area_profit_and_loss(spark: SparkSession, data_dir: str, p: int = P) -> DataFrame:
    """Metrics 1-27 per area with subtotals, 'All' and 'TPB'."""
    return _area_rows(MonthlyReport(_inputs(spark, data_dir), [p]).pnl)


def area_financial_ratios(spark: SparkSession, data_dir: str, p: int = P) -> DataFrame:
    """Metrics 28-31 per area and total."""
    return _area_rows(MonthlyReport(_inputs(spark, data_dir), [p]).ratios)


def area_npl_metrics(spark: SparkSession, data_dir: str, p: int = P) -> DataFrame:
    """Bad debt, total debt, YTD write-offs and NPL ratio per area."""
    return _area_rows(MonthlyReport(_inputs(spark, data_dir), [p]).npl)


def allocation_reconciliation(spark: SparkSession, data_dir: str, p: int = P) -> DataFrame:
    """How much of each allocated pool amount the areas received."""
    inputs = _inputs(spark, data_dir)
    r = MonthlyReport(inputs, [p])
    drivers = spark.createDataFrame(sorted(config.LEAF_DRIVER.items()), "metric_id int, driver string")
    pool = (r.direct.where(F.col("area_id") == config.POOL_AREA)
            .select("metric_id", F.col("value").alias("pool")))
    shares = (r.shares.join(r.area_ids, "area_id", "left_semi")
              .where(F.col("area_id") != config.POOL_AREA)
              .groupBy("driver").agg(F.sum("share").alias("share_sum")))
    out = (drivers.join(pool, "metric_id", "left").join(shares, "driver", "left")
           .select(F.col("metric_id").cast("long"), "driver",
                   F.coalesce("pool", F.lit(0.0)).alias("pool_amount"),
                   F.coalesce("share_sum", F.lit(0.0)).alias("share_sum")))
    return (out.withColumn("allocated", F.col("pool_amount") * F.col("share_sum"))
            .withColumn("remainder", F.col("pool_amount") - F.col("allocated"))
            .withColumn("yearmonth", F.lit(p).cast("long")))


def manager_kpi_averages(spark: SparkSession, data_dir: str, p: int = P) -> DataFrame:
    """YTD manager KPI means (33, 34, 44, 45) and approval rate (35)."""
    r = MonthlyReport(_inputs(spark, data_dir), [p])
    return r._manager_frame(r.averages)


def manager_log_scores(spark: SparkSession, data_dir: str, p: int = P) -> DataFrame:
    """Log min-max scores 41-43, 46, 47 of the manager averages."""
    r = MonthlyReport(_inputs(spark, data_dir), [p])
    return r._manager_frame(r.scores)


def write_off_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loan write-off, from the snapshot of its write-off month."""
    return _events(current_loans(_inputs(spark, data_dir)))


def running_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write-offs per area and month with their running YTD total."""
    return _running(loan_month_area_totals(current_loans(_inputs(spark, data_dir))))


# -- the monthly build and its jobs -------------------------------------------------------------
def build_monthly_report(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                         today: dt.date | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Build, publish and log the month of ``as_of`` (default: yesterday)."""
    from .plans.publish import Warehouse
    wh = Warehouse(warehouse_dir) if warehouse_dir else default_warehouse(spark)
    return run_monthly_report(_inputs(spark, data_dir), as_of, today, wh)


def backfill_monthly_reports(spark: SparkSession, data_dir: str, first_month: int = 202301,
                             last_month: int = 202406, warehouse_dir: str | None = None) -> DataFrame:
    """Build every month of a range, skipping months already built."""
    from .plans.publish import Warehouse
    wh = Warehouse(warehouse_dir) if warehouse_dir else default_warehouse(spark)
    return run_backfill(_inputs(spark, data_dir), month_range(first_month, last_month), wh)


def monthly_report_rows(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """The rows a build of each given month publishes, without publishing them."""
    return MonthlyReport(_inputs(spark, data_dir), months or YEAR).report_rows()


def refresh_warehouse(spark: SparkSession, data_dir: str, months: list[int] | None = None,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Store all facts and dimensions, build the months from them, and make both reports from the published metrics."""
    from .plans.publish import Warehouse
    wh = Warehouse(warehouse_dir) if warehouse_dir else default_warehouse(spark)
    return _refresh(_inputs(spark, data_dir), months or YEAR, wh)


# -- month-end closes ---------------------------------------------------------------------------
def _month_ends(spark: SparkSession, data_dir: str, warehouse_dir: str | None) -> MonthEnds:
    """The closes of the named or configured warehouse, else of one that this application keeps for ``data_dir``."""
    root = warehouse_dir or spark.conf.get("ledgerlens.warehouse.dir", None)
    if not root:
        name = f"{spark.sparkContext.applicationId}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
        root = os.path.join(ensure_checkpoint_dir(spark), "ledgerlens-warehouse", name)
    return MonthEnds(spark, root)


def _published_closes(spark: SparkSession, data_dir: str, warehouse_dir: str | None) -> MonthEnds:
    ends = _month_ends(spark, data_dir, warehouse_dir)
    if not ends.versions():
        ends.publish(_inputs(spark, data_dir), YEAR[0], YEAR[-1])
    return ends


def publish_month_ends(spark: SparkSession, data_dir: str, first_close: int = 202301, last_close: int = 202312,
                       grace_days: int = 7, warehouse_dir: str | None = None) -> DataFrame:
    """Run the closes of a period that aren't published yet; return what each close published."""
    ends = _month_ends(spark, data_dir, warehouse_dir)
    ends.publish(_inputs(spark, data_dir), first_close, last_close, grace_days)
    return ends.rows(first_close, last_close)


def statement_as_published(spark: SparkSession, data_dir: str, seen_at: dt.datetime = dt.datetime(2023, 9, 15, tzinfo=dt.timezone.utc),
                           warehouse_dir: str | None = None) -> DataFrame:
    """The profit-and-loss statement as its readers saw it at ``seen_at``, from stored metrics."""
    ends = _published_closes(spark, data_dir, warehouse_dir)
    return month_ends.statement(_inputs(spark, data_dir), ends, ends.visible(seen_at))


def bonus_corrections(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Managers whose leaderboard place or tier changed after the first publication of a month."""
    return month_ends.bonus_corrections(_inputs(spark, data_dir), _published_closes(spark, data_dir, warehouse_dir))


def register_views(spark: SparkSession, data_dir: str, seen_at: dt.datetime | None = None, warehouse_dir: str | None = None) -> list[str]:
    """Temporary SQL views over the published metrics and both reports; return their names."""
    return month_ends.register_views(_inputs(spark, data_dir), _published_closes(spark, data_dir, warehouse_dir), seen_at)


# -- delivered workbooks ----------------------------------------------------------------------
def loan_feed_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan snapshots from the delivered Excel workbooks."""
    return workbook_files.loan_rows(workbook_files.read_workbooks(_inputs(spark, data_dir).workbook_files, "loan"))


def ledger_feed_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines from the delivered Excel workbooks."""
    return workbook_files.ledger_rows(workbook_files.read_workbooks(_inputs(spark, data_dir).workbook_files, "ledger"))


def manager_kpis_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per manager, month and KPI of the delivered Excel workbooks."""
    inputs = _inputs(spark, data_dir)
    sheet = workbook_files.manager_rows(workbook_files.read_workbooks(inputs.workbook_files, "manager"))
    return manager_kpis(Inputs(spark, data_dir, {"manager_kpi_sheet": sheet}))


def workbook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and workbooks that could not be read, for their senders to correct."""
    return workbook_files.rejected_cells(
        workbook_files.read_workbooks(_inputs(spark, data_dir).workbook_files, *workbook_files.FEEDS))


def _load_workbooks(inputs: Inputs, root: str) -> Inputs:
    """The raw tables as stored below ``root``, after adding the deliveries that they lack."""
    facts = FactStore(inputs.spark, f"{root}/facts")
    facts.load({t: inputs.table(t) for t in ("loan_snapshots", "ledger_entries", "manager_kpi_sheet")})
    rows = workbook_files.read_workbooks(inputs.workbook_files, *workbook_files.FEEDS)
    store_deliveries(facts, rows, root)
    return facts.inputs(inputs)


def trace_workbook_rows(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Whether the stored facts hold every delivered workbook row and KPI cell unchanged."""
    from .operators.workbook_trace import trace_workbook_rows as _trace
    wh = Warehouse(warehouse_dir) if warehouse_dir else default_warehouse(spark)
    inputs = _inputs(spark, data_dir)
    return _trace(inputs.workbook_files, _load_workbooks(inputs, wh.root))


def close_month_from_workbooks(spark: SparkSession, data_dir: str, p: int = 202407,
                               warehouse_dir: str | None = None) -> DataFrame:
    """Load what the stored facts lack of the feeds and workbooks, then build, publish and log month ``p`` from them.

    Of the year so far, only months with new rows are added up again.
    What could not be read is kept in the warehouse's ``workbook_rejects``, in a folder for each run.
    """
    from .plans.publish import month_parameter
    wh = Warehouse(warehouse_dir) if warehouse_dir else default_warehouse(spark)
    stored = _load_workbooks(_inputs(spark, data_dir), wh.root)
    last_day = dt.date.fromisoformat(month_parameter(p))
    report = IncrementalReport(stored, [p], MonthlyTotals(spark, wh.root))
    return run_monthly_report(stored, last_day, last_day + dt.timedelta(days=1), wh, report)


# -- reports ----------------------------------------------------------------------------------
def general_report(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """The pivoted profit-and-loss statement per line and month."""
    inputs = _inputs(spark, data_dir)
    return reports.general_report(MonthlyReport(inputs, months or YEAR), inputs.report_layout)


def _ranking(inputs: Inputs, months: list[int]) -> tuple[MonthlyReport, DataFrame]:
    r = MonthlyReport(inputs, months)
    roster = reports.manager_roster(inputs, r.kpis, r.managers)
    return r, reports.manager_ranking(r, roster)


def manager_ranking(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """The sales-manager leaderboard over every workbook month."""
    return _ranking(_inputs(spark, data_dir), months or YEAR)[1]


def manager_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month, area and manager in the workbooks."""
    inputs = _inputs(spark, data_dir)
    return reports.manager_roster(inputs, manager_kpis(inputs, with_ids=False))


def manager_scorecard(spark: SparkSession, data_dir: str, p: int = P) -> DataFrame:
    """Rostered managers of month p with their KPIs and their area's ratios and NPL."""
    inputs = _inputs(spark, data_dir)
    r = MonthlyReport(inputs, [p])
    roster = reports.manager_roster(inputs, r.kpis, r.managers).where(F.col("year_month") == p)
    card = reports.scorecard(r, roster)
    return card.select("year_month", "area_id", "sales_email", "ltn_avg", "psdn_avg", "approval_rate_avg",
                       "app_in_avg", "app_approved_avg", "cir", "margin", "hs_von", "hsbq_nhan_su",
                       "npl_truoc_wo_luy_ke")


# -- analyses ---------------------------------------------------------------------------------
def company_npl(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """Company-wide NPL ratio before write-off per month (ratio of sums)."""
    r = MonthlyReport(_inputs(spark, data_dir), months or YEAR)
    from .functions.periods import ytd_join
    at_p = F.col("kpi_month") == F.col("p")
    sums = (ytd_join(r.loan_totals, r.months, "kpi_month").groupBy("p")
            .agg(F.coalesce(F.sum(F.when(at_p, F.col("bad_balance"))), zero()).alias("bad_debt"),
                 F.coalesce(F.sum(F.when(at_p, F.col("balance"))), zero()).alias("total_debt"),
                 F.coalesce(F.sum("write_off_principal"), zero()).alias("written_off")))
    sums = r.months.select("p").join(sums, "p", "left").na.fill(0)
    from .functions.numeric import safe_ratio
    return sums.select(F.col("p").alias("yearmonth"),
                       *[F.coalesce(c, zero()).cast("decimal(38,0)").alias(c)
                         for c in ("bad_debt", "total_debt", "written_off")],
                       safe_ratio(F.col("bad_debt") + F.col("written_off"),
                                  F.col("total_debt") + F.col("written_off"), 100.0).alias("npl_ratio"))


def kpi_trend(spark: SparkSession, data_dir: str, months: list[int] | None = None,
              metric_ids: list[int] | None = None) -> DataFrame:
    """Chosen area KPIs by month for the network areas and their total."""
    r = MonthlyReport(_inputs(spark, data_dir), months or YEAR)
    return reports.kpi_trend(r, metric_ids or [1, 2, 21, 28, 29, 30, 31, 32])


def compare_areas(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """Network areas ranked by YTD profit each month, with loss flags."""
    return reports.compare_areas(MonthlyReport(_inputs(spark, data_dir), months or YEAR))


def provision_coverage(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """YTD provision cost against bad debt per network area and month."""
    return reports.provision_coverage(MonthlyReport(_inputs(spark, data_dir), months or YEAR))


def area_monthly_increments(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """Single-month amounts recovered from the YTD profit-and-loss values."""
    return reports.area_monthly_increments(MonthlyReport(_inputs(spark, data_dir), months or YEAR))


def area_metric_yoy(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """Each area metric against the same month a year earlier."""
    months = months or month_range(202401, 202406)
    built = sorted(set(months) | {m - 100 for m in months})
    return reports.area_metric_yoy(MonthlyReport(_inputs(spark, data_dir), built), months)


def tier_profile(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """Mean manager KPIs and scores per month and performance tier."""
    months = months or YEAR
    r, ranking = _ranking(_inputs(spark, data_dir), months)
    return reports.tier_profile(r, ranking.where(F.col("year_month").isin(months)))


def top_bottom_gap(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """KPI gap between the top and bottom ranked managers per month."""
    months = months or YEAR
    r, ranking = _ranking(_inputs(spark, data_dir), months)
    return reports.top_bottom_gap(r, ranking.where(F.col("year_month").isin(months)))


def top_tier_streaks(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """Longest run of consecutive good-tier months per manager."""
    months = months or YEAR
    _, ranking = _ranking(_inputs(spark, data_dir), months)
    return reports.top_tier_streaks(ranking.where(F.col("year_month").isin(months)))


def manager_alerts(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """Managers whose leaderboard tier got worse since the month before."""
    months = months or YEAR
    _, ranking = _ranking(_inputs(spark, data_dir), months)
    return reports.manager_alerts(ranking.where(F.col("year_month").isin(months)))


def profit_change_causes(spark: SparkSession, data_dir: str, p: int = 202405, base: int | None = None) -> DataFrame:
    """Change of each area's allocated metrics since ``base`` (a year earlier), split by cause."""
    base = base or p - 100
    return reports.profit_change_causes(MonthlyReport(_inputs(spark, data_dir), [base, p]), p, base)


def incentive_scheme_study(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """How far each manager's place and tier depend on which of the eight KPIs count."""
    months = months or YEAR
    _, ranking = _ranking(_inputs(spark, data_dir), months)
    return reports.incentive_scheme_study(ranking.where(F.col("year_month").isin(months)))


def area_loss_review(spark: SparkSession, data_dir: str, months: list[int] | None = None) -> DataFrame:
    """Each area's own profit, reported profit, and profit if a single driver spread the head-office pool."""
    return reports.area_loss_review(MonthlyReport(_inputs(spark, data_dir), months or YEAR))


def report_restatements(spark: SparkSession, data_dir: str, months: list[int] | None = None,
                        grace_days: int = 7) -> DataFrame:
    """Area figures as first reportable at each month's close, beside today's."""
    return _restatements(_inputs(spark, data_dir), months or YEAR, grace_days)


# -- portfolio ----------------------------------------------------------------------------------
def bad_debt_movements(spark: SparkSession, data_dir: str, first_month: int = 202212, last_month: int = 202406) -> DataFrame:
    """Each area's monthly change in bad debt by cause."""
    before = month_range(first_month - 100, first_month)[-2]
    loans = current_loans(_inputs(spark, data_dir), months=(before, last_month))
    return portfolio.bad_debt_movements(loans, first_month, last_month)


def pos_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance, bad debt, NPL share and new customers per POS and month."""
    return portfolio.pos_performance(current_loans(_inputs(spark, data_dir)))


def province_npl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance and bad-debt share per typed province and month."""
    return portfolio.province_npl(current_loans(_inputs(spark, data_dir), with_city=True))


def top_pos_by_new_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top POS by new customers within each area and month (ties kept)."""
    return portfolio.top_pos_by_new_customers(current_loans(_inputs(spark, data_dir)), k)


def loan_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank balance percentiles per area and month."""
    return portfolio.loan_balance_quantiles(current_loans(_inputs(spark, data_dir)))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate balance percentiles per area and month."""
    return portfolio.approx_balance_quantiles(current_loans(_inputs(spark, data_dir)))


def approx_distinct_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct applications per raw POS code and month."""
    return portfolio.approx_distinct_applications(_inputs(spark, data_dir).loan_snapshots)


def approx_manager_kpi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each manager KPI across managers per month."""
    kpis = manager_kpis(_inputs(spark, data_dir), with_ids=False).where(F.col("metric_id").isin(36, 38, 39, 40))
    q = F.percentile_approx(F.col("value").cast("double"), [0.25, 0.5, 0.75], 10_000)
    return (kpis.groupBy("year_month", "metric_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("year_month", "metric_id", "n", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def bucket_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt-group transition counts and rates per area and month."""
    return portfolio.bucket_roll_rates(current_loans(_inputs(spark, data_dir)))


def vintage_write_off_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative write-off rate per origination cohort and months on book."""
    return portfolio.vintage_write_off_curves(current_loans(_inputs(spark, data_dir)))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing months inside each application's snapshot history."""
    return portfolio.snapshot_gaps(current_loans(_inputs(spark, data_dir)))


def write_off_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose write-off fields contradict each other or other snapshots."""
    return portfolio.write_off_inconsistencies(current_loans(_inputs(spark, data_dir)))


# -- data quality -------------------------------------------------------------------------------
def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-violation counts in the raw feeds."""
    return quality.validate_inputs(_inputs(spark, data_dir))


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: raw, distinct and kept rows and totals."""
    return quality.reconcile_loads(_inputs(spark, data_dir))


def duplicate_loan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan snapshot keys delivered more than once."""
    return quality.duplicate_loan_snapshots(_inputs(spark, data_dir).loan_snapshots)


def loan_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and final versions of re-delivered loan snapshots."""
    return quality.loan_corrections_audit(_inputs(spark, data_dir).loan_snapshots)


def late_arrivals(spark: SparkSession, data_dir: str, grace_days: int = 7) -> DataFrame:
    """Rows loaded after their month closed, per feed and month."""
    return quality.late_arrivals(_inputs(spark, data_dir), grace_days)


def ledger_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines the report leaves out, with the reason."""
    return quality.ledger_exceptions(_inputs(spark, data_dir))


def ledger_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit, credit and net totals per month and account."""
    return quality.ledger_trial_balance(_inputs(spark, data_dir).ledger_entries)


def ledger_daily_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily kept ledger totals per area and metric, in VND."""
    return _daily(_inputs(spark, data_dir))


def ledger_amount_outliers(spark: SparkSession, data_dir: str, factor: float = 20.0) -> DataFrame:
    """Ledger lines far larger than their account's mean size."""
    return quality.ledger_amount_outliers(_inputs(spark, data_dir).ledger_entries, factor)


def registry_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known managers whose workbook name differs from the registry."""
    return quality.registry_name_changes(_inputs(spark, data_dir))


def approval_rate_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook approval rates that disagree with approved over submitted."""
    return quality.approval_rate_mismatch(manager_kpis(_inputs(spark, data_dir), with_ids=False))


def manager_area_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers whose set of areas changes between reported months."""
    return quality.manager_area_moves(manager_kpis(_inputs(spark, data_dir), with_ids=False))


# -- rebuilding after late data -----------------------------------------------------------------
def late_months(spark: SparkSession, data_dir: str, since: dt.datetime, last_month: int) -> DataFrame:
    """Months whose YTD results change because of rows loaded after ``since``."""
    inputs = _inputs(spark, data_dir)
    from .functions.periods import month_key as _mk, year_start_key
    # a cut-off without a zone is read as UTC, like loaded_at
    since_utc = since if since.tzinfo else since.replace(tzinfo=dt.timezone.utc)
    since_col = F.lit(since_utc)
    loans = (inputs.loan_snapshots.select(*quality.VERSION_KEY).distinct().where(F.col("loaded_at") > since_col)
             .groupBy(F.col("kpi_month").alias("month")).agg(F.count(F.lit(1)).alias("late_loan_rows")))
    from .sources.ledger import distinct_lines
    lines = (distinct_lines(inputs.ledger_entries.select("source_file", "line_no", "transaction_date", "loaded_at"))
             .where(F.col("loaded_at") > since_col)
             .groupBy(_mk(F.col("transaction_date")).alias("month")).agg(F.count(F.lit(1)).alias("late_ledger_lines")))
    touched = loans.select("month").unionByName(lines.select("month")).distinct()
    first = touched.groupBy(F.floor(F.col("month") / 100).alias("year")).agg(F.min("month").alias("first"))
    last = F.least(F.col("year") * 100 + 12, F.lit(last_month))
    rebuilt = (first.where(F.col("first") <= last_month)
               .select(F.explode(F.sequence(F.col("first").cast("long"), last.cast("long"))).alias("month"))
               .where(F.col("month") % 100 <= 12).where(F.col("month") % 100 >= 1))
    return (rebuilt.join(loans, "month", "left").join(lines, "month", "left")
            .select(F.col("month").cast("long").alias("yearmonth"),
                    F.coalesce("late_loan_rows", F.lit(0)).cast("long").alias("late_loan_rows"),
                    F.coalesce("late_ledger_lines", F.lit(0)).cast("long").alias("late_ledger_lines")))


def rebuild_late_months(spark: SparkSession, data_dir: str,
                        since: dt.datetime = dt.datetime(2024, 3, 1), last_month: int = 202406,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Find the months that rows loaded after ``since`` change, rebuild exactly those and log each."""
    from .plans.publish import Warehouse, run_rebuild
    months = late_months(spark, data_dir, since, last_month)
    listed = [r.yearmonth for r in months.select("yearmonth").collect()]
    if listed:
        wh = Warehouse(warehouse_dir) if warehouse_dir else default_warehouse(spark)
        run_rebuild(_inputs(spark, data_dir), listed, wh)
    return months


# -- forward-looking views ----------------------------------------------------------------------
def bucket_roll_forecast(spark: SparkSession, data_dir: str, p: int = 202312, horizon: int = 6) -> DataFrame:
    """Loan counts by debt group projected ahead with observed roll rates."""
    from .operators.forecast import bucket_roll_forecast as _forecast
    return _forecast(current_loans(_inputs(spark, data_dir), months=(p - 100, p)), p, horizon)


def write_off_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each loan open at 202312 is written off within six months."""
    from .operators.forecast import write_off_propensity as _propensity
    return _propensity(current_loans(_inputs(spark, data_dir), deal=by_application))


def manager_clusters(spark: SparkSession, data_dir: str, p: int = 202312, k: int = 3) -> DataFrame:
    """Peer clusters of managers by their YTD averaged KPIs and scores."""
    from .operators.forecast import manager_clusters as _clusters
    r = MonthlyReport(_inputs(spark, data_dir), [p])
    return _clusters(r.averages, r.scores, k).join(r.managers.select("sales_email", "sales_id"),
                                                   "sales_email", "left")


def area_profit_forecast(spark: SparkSession, data_dir: str, last_month: int = 202406,
                         horizon: int = 6) -> DataFrame:
    """Each area's YTD profit forecast for the months after ``last_month``."""
    from .operators.forecast import area_profit_forecast as _forecast
    months = month_range(last_month // 100 * 100 - 99, last_month)
    r = MonthlyReport(_inputs(spark, data_dir), months)
    return _forecast(reports.area_monthly_increments(r), last_month, horizon)
