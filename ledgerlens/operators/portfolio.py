"""Loan-portfolio views over the current loans: outlets, provinces, roll rates,
vintages, percentiles and history checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..functions.numeric import as_money, safe_ratio
from ..functions.periods import add_months_key, key_from_index, month_index
from ..sources.loans import bucket
from .loan_totals import zero
from .quantiles import nearest_rank_percentiles

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _balances(loans: DataFrame, keys: list[str]) -> DataFrame:
    op = as_money(F.col("outstanding_principal"))
    return (loans.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.coalesce(F.sum(op), zero()).alias("balance"),
                 F.coalesce(F.sum(F.when(bucket().isin(3, 4, 5), op)), zero()).alias("bad_balance"),
                 F.coalesce(F.sum("psdn"), F.lit(0)).cast("long").alias("new_customers"))
            .withColumn("bad_share_pct", safe_ratio(F.col("bad_balance"), F.col("balance"), 100.0)))


def pos_performance(loans: DataFrame) -> DataFrame:
    b = _balances(loans.withColumnRenamed("pos_cde", "pos_code"), ["kpi_month", "pos_code", "area_id"])
    return b.select("kpi_month", "pos_code", "area_id", "loans", "balance", "bad_balance",
                    "bad_share_pct", "new_customers")


def province_npl(loans_with_city: DataFrame) -> DataFrame:
    b = _balances(loans_with_city, ["kpi_month", "city_id"])
    return b.select("kpi_month", "city_id", "loans", "balance", "bad_balance", "bad_share_pct")


def top_pos_by_new_customers(loans: DataFrame, k: int = 5) -> DataFrame:
    per_pos = (loans.groupBy("kpi_month", "area_id", F.col("pos_cde").alias("pos_code"))
               .agg(F.coalesce(F.sum("psdn"), F.lit(0)).cast("long").alias("new_customers")))
    w = Window.partitionBy("kpi_month", "area_id").orderBy(F.col("new_customers").desc())
    return (per_pos.withColumn("pos_rank", F.rank().over(w).cast("long"))
            .where(F.col("pos_rank") <= k))


def loan_balance_quantiles(loans: DataFrame) -> DataFrame:
    positive = loans.where(F.col("outstanding_principal") > 0)
    q = nearest_rank_percentiles(positive, ["kpi_month", "area_id"], "outstanding_principal", PERCENTILES)
    return q.select("kpi_month", "area_id", F.col("n").cast("long").alias("loans"),
                    *[F.col(c).cast("long").alias(c) for c in PERCENTILES])


def approx_balance_quantiles(loans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    positive = loans.where(F.col("outstanding_principal") > 0)
    qs = F.percentile_approx("outstanding_principal", list(PERCENTILES.values()), accuracy)
    agg = positive.groupBy("kpi_month", "area_id").agg(F.count(F.lit(1)).alias("loans"), qs.alias("_q"))
    return agg.select("kpi_month", "area_id", "loans",
                      *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(PERCENTILES)])


def approx_distinct_applications(snapshots: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct applications per raw POS code and month from mergeable HLL sketches.

    The sketches are built map-side and merged after the shuffle; with 2^14
    buckets the relative error is below 1%, and small groups (kept as exact
    coupon lists inside the sketch) come out essentially exact.
    """
    sketch = F.hll_sketch_agg("application_id", lg_config_k)
    return (snapshots.groupBy("kpi_month", "pos_cde")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_applications")))


def live_states(loans: DataFrame) -> DataFrame:
    """Current rows not yet written off, with the state one month later; NULL without a snapshot of that month.

    One pass over each application's history.
    """
    history = Window.partitionBy("application_id").orderBy("kpi_month")
    rows = loans.select(
        "application_id", "area_id", "kpi_month", "write_off_month", "outstanding_principal",
        bucket().cast("int").alias("from_bucket"), F.lead("kpi_month").over(history).alias("next_month"),
        F.lead("write_off_month").over(history).alias("next_wo"), F.lead(bucket()).over(history).alias("next_bucket"))
    live = rows.where(F.col("write_off_month").isNull() | (F.col("write_off_month") > F.col("kpi_month")))
    to_state = (F.when(F.col("next_wo") <= F.col("next_month"), F.lit("WO"))
                .otherwise(F.col("next_bucket").cast("string")))
    return live.withColumn("to_state", F.when(F.col("next_month") == add_months_key(F.col("kpi_month"), 1), to_state))


def bucket_roll_rates(loans: DataFrame) -> DataFrame:
    pairs = live_states(loans).where("to_state is not null")
    counts = (pairs.groupBy("kpi_month", "area_id", "from_bucket", "to_state")
              .agg(F.count(F.lit(1)).alias("loans"),
                   F.coalesce(F.sum(as_money(F.col("outstanding_principal"))), zero()).alias("balance")))
    w = Window.partitionBy("kpi_month", "area_id", "from_bucket")
    return counts.withColumn("rate", F.col("loans") / F.sum("loans").over(w))


def vintage_write_off_curves(loans: DataFrame) -> DataFrame:
    """Write-offs of each cohort by months on book, from one aggregate by application.

    An application has few snapshots, so its write-offs fit in one row. All later steps work on
    a table of cohorts and months.
    """
    month = F.col("kpi_month")
    apps = loans.groupBy("application_id").agg(
        F.min(F.when(F.col("psdn") == 1, F.struct("kpi_month", "outstanding_principal"))).alias("start"),
        F.collect_list(F.when(month == F.col("write_off_month"), F.struct("kpi_month", "write_off_balance_principal"))).alias("events"),
        F.max(month).alias("last_month"))
    cohort = F.col("start.kpi_month")
    none = F.lit(None)
    origin = F.struct(none.cast("int").alias("k"), F.lit(1).alias("loan"), F.col("start.outstanding_principal").alias("balance"),
                      none.cast("long").alias("wo"))
    written_off = F.transform("events", lambda e: F.struct(
        F.greatest(F.lit(0), month_index(e["kpi_month"]) - month_index(cohort)).cast("int").alias("k"), F.lit(0).alias("loan"),
        none.cast("long").alias("balance"), e["write_off_balance_principal"].alias("wo")))
    sums = materialize(
        apps.select(cohort.alias("cohort_month"), "last_month", F.inline(F.concat(F.array(origin), written_off)))
        .groupBy("cohort_month", "k").agg(
            F.sum("loan").alias("cohort_loans"), F.coalesce(F.sum(as_money(F.col("balance"))), zero()).alias("cohort_balance"),
            F.sum(as_money(F.col("wo"))).alias("wo"), F.max("last_month").alias("last_month")))

    last_month = sums.agg(F.max("last_month")).first()[0] or 0
    known = sums.where("cohort_month is not null")
    horizon = (month_index(F.lit(last_month)) - month_index(F.col("cohort_month"))).cast("int")
    grid = known.where("k is null").select("cohort_month", "cohort_loans", "cohort_balance",
                                           F.explode(F.sequence(F.lit(0), horizon)).alias("months_on_book"))
    events = known.where("k is not null").select("cohort_month", F.col("k").alias("months_on_book"), "wo")
    running = Window.partitionBy("cohort_month").orderBy("months_on_book").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    curve = (grid.join(events, ["cohort_month", "months_on_book"], "left")
             .withColumn("cum_write_off", F.sum(F.coalesce("wo", zero())).over(running).cast("decimal(38,0)")))
    return curve.select("cohort_month", "months_on_book", "cohort_loans", "cohort_balance", "cum_write_off",
                        safe_ratio(F.col("cum_write_off"), F.col("cohort_balance"), 100.0).alias("cum_write_off_pct"))


def snapshot_gaps(loans: DataFrame) -> DataFrame:
    w = Window.partitionBy("application_id").orderBy("idx")
    months = (loans.select("application_id", month_index(F.col("kpi_month")).alias("idx"))
              .withColumn("next_idx", F.lead("idx").over(w))
              .where(F.col("next_idx") - F.col("idx") > 1))
    gaps = months.select("application_id", "idx", "next_idx",
                         F.explode(F.sequence(F.col("idx") + 1, F.col("next_idx") - 1)).alias("missing"))
    return gaps.select("application_id", key_from_index(F.col("missing")).alias("missing_month"),
                       key_from_index(F.col("idx")).alias("previous_month"),
                       key_from_index(F.col("next_idx")).alias("next_month"))


def write_off_inconsistencies(loans: DataFrame) -> DataFrame:
    app = Window.partitionBy("application_id")
    wom, kpi = F.col("write_off_month"), F.col("kpi_month")
    rows = (loans.select("application_id", "kpi_month", "write_off_month", "outstanding_principal",
                         "write_off_balance_principal")
            .withColumn("_lo", F.min(wom).over(app)).withColumn("_hi", F.max(wom).over(app)))
    wobp = F.col("write_off_balance_principal")
    issues = F.array(
        F.when(wom > kpi, F.lit("future_write_off")),
        F.when((wom <= kpi) & (F.col("outstanding_principal") > 0), F.lit("balance_after_write_off")),
        F.when(wom.isNotNull() & (wobp.isNull() | (wobp <= 0)), F.lit("missing_principal")),
        F.when(wom.isNotNull() & ((F.col("_lo") != wom) | (F.col("_hi") != wom)), F.lit("changed_month")))
    return (rows.select("application_id", "kpi_month", F.explode(issues).alias("issue"),
                        "write_off_month", "outstanding_principal")
            .where(F.col("issue").isNotNull()))


def bad_debt_movements(loans: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Opening and closing bad balance per month and area, and the change by cause.

    Every snapshot is looked at twice, as its own month's and as the one before the next month.
    One aggregate by application brings the two together; only loans that are bad in one of them count.
    """
    bad = bucket().isin(3, 4, 5)
    balance = F.when(bad, F.coalesce(as_money(F.col("outstanding_principal")), zero())).otherwise(zero())
    side = F.struct("area_id", bad.alias("bad"), balance.alias("balance"),
                    F.coalesce(F.col("write_off_month") == F.col("kpi_month"), F.lit(False)).alias("written_off"))
    month = F.col("kpi_month")
    views = F.array(F.struct(month.alias("p"), F.lit(True).alias("now")), F.struct(add_months_key(month, 1).alias("p"), F.lit(False).alias("now")))
    each = (loans.select("application_id", "kpi_month", side.alias("side"), F.inline(views)).where(F.col("p").between(first_month, last_month))
            .groupBy("p", "application_id").agg(F.max(F.when(F.col("now"), F.col("side"))).alias("now"),
                                                F.max(F.when(~F.col("now"), F.col("side"))).alias("before"))
            .where("now.bad or before.bad"))
    cause = (F.when(F.col("now.written_off"), "written_off").when(F.col("now").isNull(), "gone")
             .when(~F.coalesce("before.bad", F.lit(False)), "newly_bad").when(~F.col("now.bad"), "cured").otherwise("balance_change"))
    # Each balance counts for the area of its own month; a side without bad debt adds nothing to any area.
    moves = each.select("p", cause.alias("cause"), F.inline(F.array(
        F.struct(F.col("before.area_id").alias("area_id"), F.col("before.bad").alias("bad"), F.col("before.balance").alias("opening"), zero().alias("closing")),
        F.struct(F.col("now.area_id").alias("area_id"), F.col("now.bad").alias("bad"), zero().alias("opening"), F.col("now.balance").alias("closing")))))
    change = F.col("closing") - F.col("opening")
    causes = ["newly_bad", "cured", "written_off", "gone", "balance_change"]
    total = lambda c: F.sum(c).cast("decimal(38,0)")
    return (moves.where("bad").groupBy(F.col("p").alias("kpi_month"), "area_id")
            .agg(total(F.col("opening")).alias("opening"), *[total(F.when(F.col("cause") == c, change).otherwise(zero())).alias(c) for c in causes],
                 total(F.col("closing")).alias("closing")))
