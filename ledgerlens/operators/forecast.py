"""Forward-looking views: roll-rate projection, write-off propensity, manager
peer clusters and area profit forecasts. All run as Spark jobs over the
reduced monthly tables or the current loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..functions.periods import add_months_key, month_index
from ..sources.loans import bucket
from .portfolio import live_states

STATES = ["1", "2", "3", "4", "5", "WO"]


def transition_matrix(moves: DataFrame) -> DataFrame:
    """Per area (from_state, to_state, rate) from counted moves (area_id, state, to_state, n).

    'WO' is absorbing and a group with no observed moves stays where it is.
    """
    counts = moves.where(F.col("to_state").isin(STATES)).select("area_id", F.col("state").alias("from_state"), "to_state", "n")
    rates = counts.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("area_id", "from_state")))
    observed = rates.select("area_id", "from_state").distinct()
    areas = moves.select("area_id").distinct()
    grid = areas.select("area_id", F.explode(F.array(*[F.lit(s) for s in STATES])).alias("from_state"))
    stay = (grid.join(observed, ["area_id", "from_state"], "left_anti")
            .select("area_id", "from_state", F.col("from_state").alias("to_state"), F.lit(1.0).alias("rate")))
    return rates.select("area_id", "from_state", "to_state", "rate").unionByName(stay)


def bucket_roll_forecast(loans: DataFrame, p: int = 202312, horizon: int = 6) -> DataFrame:
    """Expected loans per area, step and state from repeatedly applying roll rates.

    ``loans`` holds the current loans of p and the twelve months before. One pass counts them by area,
    state and next state; the loans at p, whose next state isn't known, are where the forecast starts.
    """
    counted = materialize(
        live_states(loans).where(F.col("from_bucket").between(1, 5))
        .groupBy("area_id", F.col("from_bucket").cast("string").alias("state"), "to_state", (F.col("kpi_month") == p).alias("at_p"))
        .agg(F.count(F.lit(1)).alias("n")))
    T = F.broadcast(materialize(transition_matrix(counted).withColumnRenamed("area_id", "t_area"), 1))
    start = counted.where("at_p").select("area_id", "state", F.col("n").cast("double").alias("v"))
    v = start
    steps = []
    for k in range(1, horizon + 1):
        v = (v.join(T, (F.col("area_id") == F.col("t_area")) & (F.col("state") == F.col("from_state")))
             .groupBy("area_id", F.col("to_state").alias("state"))
             .agg(F.sum(F.col("v") * F.col("rate")).alias("v")))
        steps.append(v.withColumn("step", F.lit(k)))
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    grid = (start.select("area_id").distinct()
            .select("area_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
            .select("area_id", "step", F.explode(F.array(*[F.lit(s) for s in STATES])).alias("state")))
    return (grid.join(out, ["area_id", "step", "state"], "left")
            .select("area_id", F.col("step").cast("int"), "state",
                    F.coalesce("v", F.lit(0.0)).alias("expected_loans")))


def propensity_features(loans: DataFrame) -> DataFrame:
    """Per snapshot: bucket, balance and recent history features of the application, and the months of its write-offs."""
    written_off = F.when(F.col("kpi_month") == F.col("write_off_month"), F.col("write_off_month"))
    app = Window.partitionBy("application_id").orderBy("kpi_month")
    recent = app.rowsBetween(-3, 0)
    b = bucket().cast("double")
    return (loans.select("application_id", "kpi_month", "write_off_month", "outstanding_principal",
                         "max_bucket", "psdn")
            .withColumn("wo_months", F.collect_set(written_off).over(Window.partitionBy("application_id")))
            .withColumn("b", b)
            .withColumn("b_prev", F.coalesce(F.lag(b, 1).over(app), b))
            .withColumn("b_max3", F.max(b).over(recent))
            .withColumn("age", (month_index(F.col("kpi_month"))
                                - F.min(month_index(F.col("kpi_month"))).over(app)).cast("double"))
            .withColumn("log_balance", F.log1p(F.greatest(F.coalesce("outstanding_principal", F.lit(0)), F.lit(0))))
            .withColumn("balance_drop", F.coalesce(
                F.lag("outstanding_principal", 1).over(app) - F.col("outstanding_principal"), F.lit(0)).cast("double")))


def write_off_propensity(loans: DataFrame, train_until: int = 202306, cutoff: int = 202312,
                         horizon: int = 6) -> DataFrame:
    """Probability that a live loan is written off within ``horizon`` months.

    A logistic regression (Spark ML) over bucket indicators and recent
    history, trained on snapshots up to ``train_until`` and applied to the
    loans open at ``cutoff`` using data up to ``cutoff`` only. The features are
    stored first, as training reads them several times.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler

    m, until = F.col("kpi_month"), add_months_key(F.col("kpi_month"), horizon)
    live = F.col("write_off_month").isNull() | (F.col("write_off_month") > m)
    label = F.exists("wo_months", lambda x: (x > m) & (x <= until)).cast("double").alias("label")
    feats = materialize(
        propensity_features(loans.where(m <= cutoff)).where(live & ((m <= train_until) | (m == cutoff)))
        .select("application_id", "kpi_month", "b", "b_prev", "b_max3", "age", "log_balance", "balance_drop", label))
    train = feats.where(m <= train_until)
    enc = OneHotEncoder(inputCols=["b", "b_max3"], outputCols=["b_vec", "b_max3_vec"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=["b_vec", "b_max3_vec", "b_prev", "age", "log_balance", "balance_drop"],
                          outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[enc, vec, LogisticRegression(maxIter=50, regParam=0.001)]).fit(train)
    scored = model.transform(feats.where(m == cutoff))
    from pyspark.ml.functions import vector_to_array
    return scored.select("application_id", vector_to_array("probability")[1].alias("score"))


def manager_clusters(averages: DataFrame, scores: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """K-means peer clusters of managers by their averages and scores.

    A manager's missing KPIs count as the mean over all managers. Clusters are numbered
    from the highest to the lowest mean loan score.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    metrics = {33: "ltn_avg", 34: "psdn_avg", 35: "approval_rate_avg", 44: "app_in_avg", 45: "app_approved_avg",
               41: "ltn_score", 42: "psdn_score", 43: "approval_score", 46: "app_in_score", 47: "app_approved_score"}
    both = averages.unionByName(scores)
    wide = (both.groupBy("p", "sales_email")
            .agg(*[F.max(F.when(F.col("metric_id") == m, F.col("value"))).alias(n) for m, n in metrics.items()]))
    feature_cols = [n for n in metrics.values()]
    means = wide.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in feature_cols]).first().asDict()
    filled = [f"_{c}" for c in feature_cols]
    complete = (wide.withColumns({f"_{c}": F.coalesce(c, F.lit(means[c])) for c in feature_cols})
                .orderBy("p", "sales_email"))
    vec = VectorAssembler(inputCols=filled, outputCol="raw")
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    data = vec.transform(complete)
    data = scaled.fit(data).transform(data)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    found = model.transform(data).drop("raw", "features", *filled)
    numbers = (found.groupBy("cluster").agg(F.avg("ltn_score").alias("_mean"))
               .select("cluster", (F.row_number().over(Window.orderBy(F.desc_nulls_last("_mean"), "cluster")) - 1)
                       .alias("_number")))
    out = found.join(numbers, "cluster").withColumn("cluster", F.col("_number")).drop("_number")
    sizes = out.groupBy("p", "cluster").agg(F.count(F.lit(1)).alias("cluster_size"),
                                            F.avg("ltn_score").alias("cluster_mean_ltn_score"))
    return (out.join(sizes, ["p", "cluster"])
            .select(F.col("p").alias("month_end"), "sales_email", F.col("cluster").cast("int"), "cluster_size",
                    "cluster_mean_ltn_score", *feature_cols))


def area_profit_forecast(increments: DataFrame, last_month: int, horizon: int = 6, lookback: int = 3) -> DataFrame:
    """Forecast each area's YTD profit: recent mean monthly profit added month by month.

    ``increments`` holds (area_id, metric_id, yearmonth, ytd_value, month_value)
    with history through ``last_month``; the YTD resets each January.
    """
    profit = increments.where((F.col("metric_id") == 1) & (F.col("yearmonth") <= last_month))
    recent = Window.partitionBy("area_id").orderBy(F.col("yearmonth").desc())
    base = (profit.withColumn("_r", F.row_number().over(recent))
            .groupBy("area_id")
            .agg(F.avg(F.when(F.col("_r") <= lookback, F.col("month_value"))).alias("mean_month"),
                 F.max(F.when(F.col("_r") == 1, F.col("ytd_value"))).alias("last_ytd")))
    steps = base.select("area_id", "mean_month", "last_ytd",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    last = F.lit(last_month).cast("long")
    target = add_months_key(last, F.col("step"))
    # months of the target's year that lie after the last known month
    same_year = F.floor(target / 100) == F.lit(last_month // 100)
    carried = F.when(same_year, F.col("last_ytd")).otherwise(F.lit(0.0))
    months_added = F.when(same_year, F.col("step")).otherwise(target % 100)
    return steps.select("area_id", target.alias("yearmonth"), F.col("step").cast("int"),
                        (carried + months_added * F.col("mean_month")).alias("forecast_ytd_profit"),
                        F.col("mean_month").alias("mean_month_profit"))
