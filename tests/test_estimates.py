"""Approximate and learned outputs against exact counts and held-out outcomes."""

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators.forecast import propensity_features
from ledgerlens.sources.loans import by_application, current_loans
from ledgerlens.sources.managers import manager_dim
from ledgerlens.sources.tables import Inputs


def test_approx_quantiles_rank_error_within_one_percent(spark, small_dir):
    approx = {(r.kpi_month, r.area_id): r for r in jobs.approx_balance_quantiles(spark, small_dir).collect()}
    loans = current_loans(Inputs(spark, small_dir)).where(F.col("outstanding_principal") > 0)
    groups = {}
    for r in loans.select("kpi_month", "area_id", "outstanding_principal").collect():
        groups.setdefault((r.kpi_month, r.area_id), []).append(r.outstanding_principal)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        n = len(values)
        assert approx[key].loans == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(approx[key], name)
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_approx_distinct_within_five_percent(spark, small_dir):
    approx = jobs.approx_distinct_applications(spark, small_dir)
    exact = (Inputs(spark, small_dir).loan_snapshots.groupBy("kpi_month", "pos_cde")
             .agg(F.count_distinct("application_id").alias("exact")))
    joined = approx.join(exact, (approx.kpi_month == exact.kpi_month) & approx.pos_cde.eqNullSafe(exact.pos_cde))
    rows = joined.collect()
    assert len(rows) == approx.count() == exact.count()
    assert all(abs(r.approx_applications - r.exact) <= 0.05 * r.exact for r in rows)


def test_write_off_propensity_auc_on_later_events(spark, small_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scores = jobs.write_off_propensity(spark, small_dir)
    loans = current_loans(Inputs(spark, small_dir))
    events = (loans.where((F.col("kpi_month") == F.col("write_off_month"))
                          & F.col("write_off_month").between(202401, 202406))
              .select("application_id").distinct().withColumn("label", F.lit(1.0)))
    data = scores.join(events, "application_id", "left").fillna(0.0, ["label"])
    assert data.where("score < 0 or score > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(data)
    assert auc >= 0.75


def test_propensity_features_shuffle_the_loans_once(spark, small_dir):
    features = propensity_features(current_loans(Inputs(spark, small_dir), deal=by_application))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    got = {(r.application_id, r.kpi_month): r for r in features.collect()}
    months = {}
    for r in current_loans(Inputs(spark, small_dir)).collect():
        months.setdefault(r.application_id, set()).update([r.write_off_month] if r.kpi_month == r.write_off_month else [])
    assert any(months.values()) and all(set(r.wo_months) == months[app] for (app, _), r in got.items())


def test_manager_dim_rerun_on_own_output_changes_nothing(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    first = manager_dim(inputs)
    rows = sorted(map(tuple, first.collect()))
    again = sorted(map(tuple, manager_dim(inputs, existing=spark.createDataFrame(rows, first.schema)).collect()))
    assert rows == again
    ids = [r[0] for r in rows]
    assert len(ids) == len(set(ids))
    registry = {r.sales_email: r.id for r in inputs.manager_registry.collect()}
    assert all(dict((r[2], r[0]) for r in rows)[e] == i for e, i in registry.items())


def test_roll_forecast_applies_observed_rates(spark, small_dir):
    p, states = 202312, ["1", "2", "3", "4", "5", "WO"]
    got = {(r.area_id, r.step, r.state): r.expected_loans for r in jobs.bucket_roll_forecast(spark, small_dir, p, 3).collect()}
    moves = {}
    for r in jobs.bucket_roll_rates(spark, small_dir).where("kpi_month between 202212 and 202311").collect():
        of = moves.setdefault((r.area_id, str(r.from_bucket)), {})
        of[r.to_state] = of.get(r.to_state, 0) + r.loans
    loans = current_loans(Inputs(spark, small_dir)).where(f"kpi_month = {p} and (write_off_month is null or write_off_month > {p})")
    now = {}
    for r in loans.selectExpr("area_id", "string(coalesce(max_bucket, 1)) state").collect():
        of = now.setdefault(r.area_id, dict.fromkeys(states, 0.0))
        of[r.state] += 1
    want = {}
    for area, counts in now.items():
        for step in (1, 2, 3):
            after = dict.fromkeys(states, 0.0)
            for state, n in counts.items():
                rates = moves.get((area, state), {state: 1})
                for to, loans_moved in rates.items():
                    after[to] += n * loans_moved / sum(rates.values())
            counts = after
            want |= {(area, step, state): n for state, n in after.items()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want)
