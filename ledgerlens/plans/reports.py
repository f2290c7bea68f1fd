"""The pivoted statement, the manager leaderboard and the analyses built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.joins import dealt, sized
from ..functions.materialize import materialize
from ..functions.numeric import round_half_away, safe_ratio
from ..functions.periods import month_index, month_start
from ..sources.managers import manager_dim
from ..sources.tables import Inputs
from .monthly import MonthlyReport


# -- statement -------------------------------------------------------------------
def general_report(report: MonthlyReport, layout: DataFrame) -> DataFrame:
    """One row per statement line and built month, with a column per area group."""
    metrics = report.area_metrics()
    wanted = list(config.STATEMENT_COLUMNS.values())
    wide = (metrics.where(F.col("area_id").isin(wanted))
            .groupBy(F.col("yearmonth"), "metric_id")
            .agg(*[F.sum(F.when(F.col("area_id") == area, F.col("value"))).alias(name)
                   for name, area in config.STATEMENT_COLUMNS.items()]))
    lines = layout.select(F.explode(F.array(*[F.lit(m).cast("long") for m in report.month_list])).alias("yearmonth"),
                          "metric_id", "section_name", "metric_name", "metric_unit", "report_order",
                          "section_level", "is_metric")
    joined = lines.join(F.broadcast(wide), ["yearmonth", "metric_id"], "left")
    heading = F.col("is_metric") == F.lit(False)
    values = []
    for name in config.STATEMENT_COLUMNS:
        digits = 0 if name in config.WHOLE_NUMBER_COLUMNS else 2
        shown = round_half_away(F.coalesce(F.col(name), F.lit(0.0)), digits)
        values.append(F.when(heading, F.lit(None).cast(f"decimal(38,{digits})")).otherwise(shown).alias(name))
    return (joined.select("yearmonth", "section_name", "metric_name", "metric_unit", *values,
                          "report_order", "section_level")
            .orderBy("report_order", "yearmonth"))


# -- roster and leaderboard -------------------------------------------------------------
def manager_roster(inputs: Inputs, kpis: DataFrame, managers: DataFrame | None = None) -> DataFrame:
    """One row per (year_month, area_id, sales_email) with KPI rows, labelled.

    ``managers`` is the manager dimension as (sales_email, sales_id, sales_name)
    when already built; otherwise it is built here.
    """
    dim = managers if managers is not None else (
        manager_dim(inputs).select("sales_email", F.col("id").alias("sales_id"), "sales_name"))
    areas = inputs.sales_areas.select(F.col("id").alias("area_id"), "area_name")
    roster = kpis.groupBy("year_month", "area_id", "sales_email").agg(F.count(F.lit(1)).alias("kpi_rows"))
    return (roster.join(sized(areas), "area_id", "left").join(sized(dim), "sales_email", "left")
            .select("year_month", "area_id", "area_name", "sales_email", "sales_id", "sales_name", "kpi_rows"))


def _manager_wide(report: MonthlyReport, metrics: dict[str, int]) -> DataFrame:
    src = report.averages.where(F.col("metric_id").isin(list(metrics.values())))
    return (src.groupBy(F.col("p").alias("year_month"), "sales_email")
            .agg(*[F.max(F.when(F.col("metric_id") == m, F.col("value"))).alias(name)
                   for name, m in metrics.items()]))


def _area_wide(report: MonthlyReport, metrics: dict[str, int]) -> DataFrame:
    src = report.area_metrics().where(F.col("metric_id").isin(list(metrics.values())))
    return (src.groupBy(F.col("yearmonth").alias("year_month"), "area_id")
            .agg(*[F.max(F.when(F.col("metric_id") == m, F.col("value"))).alias(name)
                   for name, m in metrics.items()]))


def scorecard(report: MonthlyReport, roster: DataFrame) -> DataFrame:
    """Roster rows with the manager's KPI averages and the area's ratios and NPL."""
    mgr = {name: m for name, m, owner, _, _ in config.RANKED_KPIS if owner == "manager"}
    mgr.update({"app_in_avg": 44, "app_approved_avg": 45})
    area = {name: m for name, m, owner, _, _ in config.RANKED_KPIS if owner == "area"}
    return (roster.join(_manager_wide(report, mgr), ["year_month", "sales_email"], "left")
            .join(_area_wide(report, area), ["year_month", "area_id"], "left"))


def _kpi_rank(name: str, fn: str, descending: bool) -> Column:
    # NULL counts as the largest value: first when descending, last when ascending.
    order = F.col(name).desc_nulls_first() if descending else F.col(name).asc_nulls_last()
    w = Window.partitionBy("year_month").orderBy(order)
    ranked = F.rank().over(w) if fn == "rank" else F.dense_rank().over(w)
    return ranked.cast("long")


def manager_ranking(report: MonthlyReport, roster: DataFrame) -> DataFrame:
    """Eight KPI ranks, three composite scores, their ranks, tier and top/bottom flag.

    Ranks run per month over all leaderboard rows. The month's rows form one
    window partition; a month holds one row per manager and area, a few
    thousand at most, while everything upstream is already aggregated.
    """
    card = scorecard(report, roster)
    for name, _, _, fn, desc in config.RANKED_KPIS:
        card = card.withColumn(f"rank_{name}", _kpi_rank(name, fn, desc))

    def total(names):
        expr = None
        for n in names:
            expr = F.col(f"rank_{n}") if expr is None else expr + F.col(f"rank_{n}")
        return expr

    card = (card.withColumn("scale_score", total(config.SCALE_KPIS))
            .withColumn("financial_score", total(config.FINANCIAL_KPIS))
            .withColumn("total_score", total(config.SCALE_KPIS + config.FINANCIAL_KPIS)))
    month = Window.partitionBy("year_month")
    card = (card.withColumn("rank_ptkd", F.rank().over(month.orderBy("scale_score")).cast("long"))
            .withColumn("rank_fin", F.rank().over(month.orderBy("financial_score")).cast("long"))
            .withColumn("rank_final", F.rank().over(month.orderBy("total_score")).cast("long"))
            .withColumn("_rank_worst", F.rank().over(month.orderBy(F.col("total_score").desc()))))
    k = config.TIER_SIZE
    card = (card.withColumn("performance_tier",
                            F.when(F.col("rank_final") <= k, "good")
                            .when(F.col("_rank_worst") <= k, "bad").otherwise("mid"))
            .withColumn("top_bot_asm",
                        F.when(F.col("rank_final") == 1, "top").when(F.col("_rank_worst") == 1, "bot")))
    return card.select(
        "year_month", "area_id", "area_name", "sales_id", "sales_email", "total_score", "rank_final",
        "ltn_avg", "rank_ltn_avg", "psdn_avg", "rank_psdn_avg", "approval_rate_avg",
        "rank_approval_rate_avg", "npl_truoc_wo_luy_ke", "rank_npl_truoc_wo_luy_ke", "scale_score",
        "rank_ptkd", "cir", "rank_cir", "margin", "rank_margin", "hs_von", "rank_hs_von",
        "hsbq_nhan_su", "rank_hsbq_nhan_su", "financial_score", "rank_fin", "performance_tier",
        "top_bot_asm")


# -- analyses over the built metrics ------------------------------------------------------
def kpi_trend(report: MonthlyReport, metric_ids: list[int]) -> DataFrame:
    areas = config.NETWORK_AREAS + [config.NETWORK_TOTAL]
    m = report.area_metrics().where(F.col("area_id").isin(areas) & F.col("metric_id").isin(metric_ids))
    ym = F.col("yearmonth")
    return m.select(
        "yearmonth", F.floor(ym / 100).cast("long").alias("year_nbr"),
        (F.floor((ym % 100 - 1) / 3) + 1).cast("long").alias("quarter_nbr"),
        F.date_format(month_start(ym), "MMM").alias("month_short_name"),
        "area_id", "metric_id", "value")


def compare_areas(report: MonthlyReport) -> DataFrame:
    pnl = report.pnl.where(F.col("metric_id") == 1)
    network = pnl.where(F.col("area_id") == config.NETWORK_TOTAL).select("p", F.col("value").alias("all_profit"))
    areas = pnl.where(F.col("area_id").isin(config.NETWORK_AREAS)).select("p", "area_id", F.col("value").alias("profit"))
    w = Window.partitionBy("p").orderBy(F.col("profit").desc())
    return (areas.join(network, "p", "left")
            .select(F.col("p").alias("yearmonth"), "area_id", "profit",
                    F.rank().over(w).cast("long").alias("profit_rank"),
                    (F.col("profit") < 0).alias("is_loss"),
                    safe_ratio(F.col("profit"), F.col("all_profit"), 100.0).alias("share_of_network")))


def provision_coverage(report: MonthlyReport) -> DataFrame:
    cost = (report.pnl.where((F.col("metric_id") == 26) & F.col("area_id").isin(config.NETWORK_AREAS))
            .select("p", "area_id", F.col("value").alias("provision_cost")))
    bad = (report.npl.where(F.col("metric_id") == config.BAD_DEBT)
           .select("p", "area_id", F.col("value").alias("bad")))
    bad_debt = F.coalesce(F.col("bad"), F.lit(0.0))
    return (cost.join(bad, ["p", "area_id"], "left")
            .select(F.col("p").alias("yearmonth"), "area_id", "provision_cost", bad_debt.alias("bad_debt"),
                    safe_ratio(-F.col("provision_cost") * F.lit(1_000_000.0), bad_debt, 100.0).alias("coverage_pct")))


def area_monthly_increments(report: MonthlyReport) -> DataFrame:
    ytd = report.pnl.where(F.col("metric_id") <= 26).select("p", "area_id", "metric_id", "value")
    prev = ytd.select(F.col("p").alias("prev_p"), "area_id", "metric_id", F.col("value").alias("prev_value"))
    is_jan = F.col("p") % 100 == 1
    joined = ytd.withColumn("prev_p", F.when(~is_jan, F.col("p") - 1)).join(
        prev, ["prev_p", "area_id", "metric_id"], "left")
    month_value = F.when(is_jan, F.col("value")).otherwise(F.col("value") - F.coalesce("prev_value", F.lit(0.0)))
    return joined.select("area_id", F.col("metric_id").cast("long"), F.col("p").alias("yearmonth"),
                         F.col("value").alias("ytd_value"), month_value.alias("month_value"))


def area_metric_yoy(report: MonthlyReport, months: list[int]) -> DataFrame:
    metrics = report.area_metrics()
    current = metrics.where(F.col("yearmonth").isin(months))
    prior = metrics.select("area_id", "metric_id", (F.col("yearmonth") + 100).alias("yearmonth"),
                           F.col("value").alias("prior_value"))
    prior_v = F.col("prior_value")
    change = F.when(prior_v.isNull() | (prior_v == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("value") - prior_v) / F.abs(prior_v))
    return (current.join(prior, ["area_id", "metric_id", "yearmonth"], "left")
            .select("area_id", "metric_id", "yearmonth", "value", "prior_value", change.alias("change_pct")))


MANAGER_PROFILE_METRICS = [33, 34, 35, 44, 45, 41, 42, 43, 46, 47]


def tier_profile(report: MonthlyReport, ranking: DataFrame) -> DataFrame:
    values = (report.averages.unionByName(report.scores)
              .select(F.col("p").alias("year_month"), "sales_email", "metric_id", "value"))
    rows = ranking.select("year_month", "performance_tier", "sales_email",
                          F.explode(F.array(*[F.lit(m) for m in MANAGER_PROFILE_METRICS])).alias("metric_id"))
    joined = rows.join(values, ["year_month", "sales_email", "metric_id"], "left")
    return (joined.groupBy("year_month", "performance_tier", F.col("metric_id").cast("long").alias("metric_id"))
            .agg(F.avg("value").alias("mean_value"), F.countDistinct("sales_email").alias("managers")))


def top_bottom_gap(report: MonthlyReport, ranking: DataFrame) -> DataFrame:
    ids = [33, 34, 35, 44, 45]
    values = (report.averages.where(F.col("metric_id").isin(ids))
              .select(F.col("p").alias("year_month"), "sales_email", "metric_id", "value"))
    flagged = ranking.where(F.col("top_bot_asm").isNotNull()).select("year_month", "sales_email", "top_bot_asm")
    months = ranking.select("year_month").distinct()
    grid = months.select("year_month", F.explode(F.array(*[F.lit(m) for m in ids])).alias("metric_id"))
    joined = (flagged.select("year_month", "sales_email", "top_bot_asm",
                             F.explode(F.array(*[F.lit(m) for m in ids])).alias("metric_id"))
              .join(values, ["year_month", "sales_email", "metric_id"], "left"))
    sides = (joined.groupBy("year_month", "metric_id")
             .agg(F.avg(F.when(F.col("top_bot_asm") == "top", F.col("value"))).alias("top_value"),
                  F.avg(F.when(F.col("top_bot_asm") == "bot", F.col("value"))).alias("bot_value")))
    return (grid.join(sides, ["year_month", "metric_id"], "left")
            .select("year_month", F.col("metric_id").cast("long"), "top_value", "bot_value",
                    (F.col("top_value") - F.col("bot_value")).alias("gap")))


def top_tier_streaks(ranking: DataFrame) -> DataFrame:
    """Longest run of consecutive good months per manager (gaps and islands)."""
    monthly = (ranking.groupBy("sales_email", "year_month")
               .agg(F.max((F.col("performance_tier") == "good").cast("int")).alias("good")))
    good = monthly.where(F.col("good") == 1).withColumn("idx", month_index(F.col("year_month")))
    w = Window.partitionBy("sales_email").orderBy("idx")
    islands = (good.withColumn("island", F.col("idx") - F.row_number().over(w))
               .groupBy("sales_email", "island")
               .agg(F.count(F.lit(1)).alias("length"), F.min("year_month").alias("start"),
                    F.max("year_month").alias("end")))
    best = (islands.groupBy("sales_email")
            .agg(F.min(F.struct((-F.col("length")).alias("neg"), "start", "end")).alias("best")))
    counts = monthly.groupBy("sales_email").agg(F.sum("good").cast("long").alias("good_months"))
    return (counts.join(best, "sales_email", "left")
            .select("sales_email", "good_months",
                    F.coalesce(-F.col("best.neg"), F.lit(0)).cast("long").alias("longest_streak"),
                    F.col("best.start").cast("long").alias("streak_start"),
                    F.col("best.end").cast("long").alias("streak_end")))


def manager_alerts(ranking: DataFrame) -> DataFrame:
    """Managers whose tier got worse since the calendar month before; their worst row of a month counts."""
    tiers = F.array(*[F.lit(t) for t in ("good", "mid", "bad")])
    monthly = (ranking.groupBy("sales_email", "year_month")
               .agg(F.max(F.array_position(tiers, F.col("performance_tier"))).alias("tier"), F.max("rank_final").alias("rank_final"))
               .withColumn("idx", month_index(F.col("year_month"))))
    before = monthly.select("sales_email", (F.col("idx") + 1).alias("idx"), F.col("tier").alias("previous"),
                            F.col("rank_final").alias("previous_rank"))
    return (monthly.join(before, ["sales_email", "idx"]).where(F.col("tier") > F.col("previous"))
            .select("year_month", "sales_email", F.element_at(tiers, F.col("previous").cast("int")).alias("previous_tier"),
                    F.element_at(tiers, F.col("tier").cast("int")).alias("performance_tier"), "previous_rank", "rank_final"))


def profit_change_causes(report: MonthlyReport, p: int, base: int) -> DataFrame:
    """Change of each allocated metric from ``base`` to ``p``, split by cause.

    An area's value is its own ledger plus its share of the pool. The pool's change is
    weighed with the old share and the share's change with the new pool, so the three
    causes add up to the whole change.
    """
    drivers = F.create_map(*[F.lit(x) for pair in config.LEAF_DRIVER.items() for x in pair])
    wanted = F.col("area_id").isin(config.NETWORK_AREAS) & F.col("metric_id").isin(list(config.LEAF_DRIVER))
    cells = report.leaves.where(wanted).withColumn("driver", drivers[F.col("metric_id")])
    own = report.direct.select("p", "area_id", "metric_id", F.col("value").alias("own"))
    pool = (report.direct.where(F.col("area_id") == config.POOL_AREA)
            .select("p", "metric_id", F.col("value").alias("pool")))
    parts = (cells.join(own, ["p", "area_id", "metric_id"], "left").join(pool, ["p", "metric_id"], "left")
             .join(report.shares, ["p", "area_id", "driver"], "left").na.fill(0.0, ["own", "pool", "share"]))

    def at(month: int, name: str) -> Column:
        return F.max(F.when(F.col("p") == month, F.col(name))).alias(f"{name}_{'new' if month == p else 'old'}")

    both = parts.groupBy("area_id", "metric_id").agg(*[at(m, n) for n in ("value", "own", "pool", "share") for m in (base, p)])
    return both.select("area_id", F.col("metric_id").cast("long"), F.col("value_old").alias("base_value"),
                       F.col("value_new").alias("value"), (F.col("own_new") - F.col("own_old")).alias("own_change"),
                       (F.col("share_old") * (F.col("pool_new") - F.col("pool_old"))).alias("pool_change"),
                       ((F.col("share_new") - F.col("share_old")) * F.col("pool_new")).alias("share_change"))


def incentive_scheme_study(ranking: DataFrame) -> DataFrame:
    """Places and tiers of every leaderboard row under each choice of the eight KPIs.

    Every row is copied to the 255 choices within its task, as a number and its score only. The places
    of a month and choice are ranked in a window of their own, so the work spreads over months and choices.
    """
    names, key = config.SCALE_KPIS + config.FINANCIAL_KPIS, ["year_month", "area_id", "sales_email"]
    board = materialize(ranking.select(*key, *[f"rank_{name}" for name in names], F.monotonically_increasing_id().alias("row"),
                                       F.count(F.lit(1)).over(Window.partitionBy("year_month")).alias("month_rows")))
    score = sum((F.when(F.col("scheme").bitwiseAND(1 << k) != 0, F.col(f"rank_{name}")).otherwise(0) for k, name in enumerate(names)), F.lit(0))
    rows = (board.withColumn("scheme", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(names) - 1))))
            .select("year_month", "scheme", "row", "month_rows", score.alias("score")))
    by_score = Window.partitionBy("year_month", "scheme").orderBy("score")
    # all rows but those up to this score are above it
    placed = dealt(rows, "year_month", "scheme").withColumns({
        "place": F.rank().over(by_score), "from_below": F.col("month_rows") - F.count(F.lit(1)).over(by_score) + 1})
    good = F.col("place") <= config.TIER_SIZE
    found = placed.groupBy("row").agg(
        F.count_if(good).alias("good_schemes"), F.count_if(~good & (F.col("from_below") <= config.TIER_SIZE)).alias("bad_schemes"),
        F.min("place").cast("long").alias("best_place"), F.max("place").cast("long").alias("worst_place"))
    return (board.select(*key, "row").join(found, "row").groupBy(*key)
            .agg(F.sum("good_schemes").alias("good_schemes"), F.sum("bad_schemes").alias("bad_schemes"),
                 F.min("best_place").alias("best_place"), F.max("worst_place").alias("worst_place")))


def area_loss_review(report: MonthlyReport) -> DataFrame:
    """Profit of each network area by itself, as reported, and with the whole pool spread by each driver alone."""
    direct = report.direct.where(F.col("metric_id").isin(list(config.LEAF_DRIVER)))
    sums = direct.groupBy("p", "area_id").agg(F.sum("value").alias("amount"))
    pool = sums.where(F.col("area_id") == config.POOL_AREA).select("p", F.col("amount").alias("pool"))
    drivers = [f"D{k}" for k in range(1, 9)]
    grid = report.months.select("p", F.explode(F.array(*map(F.lit, config.NETWORK_AREAS))).alias("area_id")).select(
        "p", "area_id", F.explode(F.array(*map(F.lit, drivers))).alias("driver"))
    reported = report.pnl.where("metric_id = 1").select("p", "area_id", F.col("value").alias("reported"))
    own, zero = F.coalesce("amount", F.lit(0.0)), F.lit(0.0)
    return (grid.join(sums, ["p", "area_id"], "left").join(pool, "p", "left").join(reported, ["p", "area_id"], "left")
            .join(report.shares, ["p", "area_id", "driver"], "left")
            .select(F.col("p").alias("yearmonth"), "area_id", "driver", own.alias("own_profit"), F.coalesce("reported", zero).alias("reported_profit"),
                    (own + F.coalesce("share", zero) * F.coalesce("pool", zero)).alias("driver_profit")))
