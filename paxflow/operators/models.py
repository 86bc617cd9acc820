"""Statistical and machine-learning models of route traffic.

* :func:`economic_effects` fits log passengers on log GDP per continent by
  least squares, as aggregates.
* :func:`hierarchical_effects` pools those per-continent slopes with a
  normal-normal hierarchical model whose between-continent variance is
  estimated from the data (empirical Bayes), so continents with little data
  borrow strength from the others.
* :func:`train_demand_model` fits an MLlib random forest to route-month
  passengers from economic, geographic and calendar features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions import month_start
from paxflow.operators.traffic import non_null
from paxflow.session import materialize


def country_years(df: DataFrame, indicator: str = "fg_gdp") -> DataFrame:
    """Passengers and an indicator per (continent, country, year), both > 0."""
    keys = ["fg_continent", "fg_iso_country_alpha3", "year"]
    cy = (non_null(df, keys).groupBy(*keys)
          .agg(F.sum("total").alias("passengers"), F.max(indicator).alias("x_raw")))
    return cy.where((F.col("passengers") > 0) & (F.col("x_raw") > 0)).select(
        *keys, F.ln("passengers").alias("y"), F.ln("x_raw").alias("x"))


def economic_effects(df: DataFrame, indicator: str = "fg_gdp") -> DataFrame:
    """Per continent: OLS of ln(passengers) on ln(indicator) over country-years."""
    cy = country_years(df, indicator)
    fitted = (F.count(F.lit(1)) >= 2) & (F.min("x") < F.max("x"))
    return cy.groupBy("fg_continent").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(fitted, F.regr_slope("y", "x")).alias("slope"),
        F.when(fitted, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(fitted, F.pow(F.corr("x", "y"), 2)).alias("r2"))


def hierarchical_effects(df: DataFrame,
                         indicators: Sequence[str] = ("fg_gdp", "fg_gdp_per_capita",
                                                      "fg_population")) -> DataFrame:
    """Partially pooled log-log elasticities of traffic per continent.

    For each indicator and continent, the OLS slope ``b`` has sampling variance
    ``v = s2 / Sxx``. Slopes are modelled as ``b ~ N(theta, v)`` with
    ``theta ~ N(mu, tau2)``; ``tau2`` is the DerSimonian-Laird moment estimate
    and ``mu`` the precision-weighted mean. The posterior mean shrinks each
    slope toward ``mu`` by ``shrinkage = v / (v + tau2)``. Continents with
    fewer than three country-years carry no own estimate and take ``mu``.
    """
    keys = ["fg_continent", "fg_iso_country_alpha3", "year"]
    yearly = (non_null(df, keys).groupBy(*keys)
              .agg(F.sum("total").alias("passengers"), *(F.max(i).alias(i) for i in indicators))
              .unpivot([*keys, "passengers"], list(indicators), "indicator", "x_raw"))
    per = (yearly.where((F.col("passengers") > 0) & (F.col("x_raw") > 0))
           .select("indicator", "fg_continent", F.ln("passengers").alias("y"), F.ln("x_raw").alias("x"))
           .groupBy("indicator", "fg_continent").agg(
               F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("sxx"),
               F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy")))
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    b = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    s2 = F.greatest(F.col("syy") - b * F.col("sxy"), F.lit(0.0)) / (F.col("n") - 2)
    v = F.when(ok, F.greatest(s2 / F.col("sxx"), F.lit(1e-12)))
    per = per.select("indicator", "fg_continent", "n", b.alias("ols_slope"), v.alias("v"))
    w = 1 / F.col("v")
    k = F.count("v")
    sw, swb, swb2, sw2 = F.sum(w), F.sum(w * F.col("ols_slope")), \
        F.sum(w * F.col("ols_slope") * F.col("ols_slope")), F.sum(w * w)
    q = swb2 - swb * swb / sw
    tau2 = F.when(k >= 2, F.greatest(F.lit(0.0), (q - (k - 1)) / (sw - sw2 / sw))) \
        .otherwise(F.lit(0.0))
    between = per.groupBy("indicator").agg(tau2.alias("tau2"))
    per = per.join(between, "indicator")
    w2 = 1 / (F.col("v") + F.col("tau2"))
    mu = per.groupBy("indicator").agg(
        (F.sum(w2 * F.col("ols_slope")) / F.sum(w2)).alias("global_slope"))
    out = per.join(mu, "indicator")
    shrink = F.when(F.col("v").isNotNull(), F.col("v") / (F.col("v") + F.col("tau2"))) \
        .otherwise(F.lit(1.0))
    out = out.withColumn("shrinkage", shrink)
    pooled = F.coalesce(F.col("shrinkage") * F.col("global_slope")
                        + (1 - F.col("shrinkage")) * F.col("ols_slope"), F.col("global_slope"))
    return out.select(
        "indicator", "fg_continent", "n", "ols_slope", F.sqrt("v").alias("ols_se"),
        pooled.alias("pooled_slope"),
        F.sqrt(F.coalesce((1 - F.col("shrinkage")) * F.col("v"), F.col("tau2"))).alias("pooled_se"),
        "global_slope", "tau2", "shrinkage")


# Features of the demand model, in the order the model sees them.
DEMAND_FEATURES = [
    "month", "year", "fg_continent", "usg_continent", "fg_population", "fg_gdp",
    "fg_gdp_per_capita", "fg_trade_pct_gdp", "fg_tourism_arrivals", "fg_air_departures",
    "usg_gdp", "usg_population", "jet_fuel_price",
]
CATEGORICAL = ["fg_continent", "usg_continent"]
# Stand-in for a missing numeric feature; trees split it off as its own branch.
MISSING = -1.0e15


MONTHS = [f"passengers_{m}" for m in range(1, 13)]


def _by_month(df: DataFrame) -> DataFrame:
    """``df`` with a column per month: the row's passengers (0 if not told) in its own month, else null."""
    return df.withColumns({c: F.when(F.col("month") == m, F.coalesce("total", F.lit(0))) for m, c in enumerate(MONTHS, 1)})


def route_years(clean: DataFrame) -> DataFrame:
    """One row per (usg_apt, fg_apt, year), null codes included, with the passengers of each reported month.

    All that is joined to a fact depends on these three columns, so these rows can be enriched
    in place of the facts, and are far fewer.
    """
    return _by_month(clean).groupBy("usg_apt", "fg_apt", "year").agg(*[F.sum(c).alias(c) for c in MONTHS])


def route_month_features(enriched: DataFrame) -> DataFrame:
    """One row per (usg_apt, fg_apt, data_dte): passengers and the features,
    each the group's largest non-null value.

    ``enriched`` has enriched facts, or enriched :func:`route_years`. The months of a
    year share their features, so these are compared once a year.
    """
    rows = enriched if MONTHS[0] in enriched.columns else _by_month(enriched)
    keys = ["usg_apt", "fg_apt", "year"]
    yearly = non_null(rows, keys).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in MONTHS], *[F.max(f).alias(f) for f in DEMAND_FEATURES if f not in ("month", "year")])
    months = yearly.select("*", F.posexplode(F.array(*MONTHS)).alias("n", "actual")).withColumn("month", F.col("n") + 1)
    return (months.withColumn("data_dte", month_start(F.col("year"), F.col("month")))
            .where("actual is not null and data_dte is not null")
            .select("usg_apt", "fg_apt", "data_dte", "actual", *DEMAND_FEATURES))


@dataclass
class DemandModel:
    model: PipelineModel
    predictions: DataFrame
    rmse: float
    r2: float
    baseline_rmse: float


def _prepared(rows: DataFrame) -> DataFrame:
    numeric = [f for f in DEMAND_FEATURES if f not in CATEGORICAL]
    out = rows.select("usg_apt", "fg_apt", "data_dte", "actual",
                      F.col("actual").cast("double").alias("label"),
                      *[F.coalesce(F.col(f).cast("double"), F.lit(MISSING)).alias(f)
                        for f in numeric],
                      *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL])
    return out


def demand_pipeline(seed: int, num_trees: int = 40, max_depth: int = 10) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    cols = [f"{f}_idx" if f in CATEGORICAL else f for f in DEMAND_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=cols, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="label", weightCol="weight", seed=seed,
                              numTrees=num_trees, maxDepth=max_depth, maxBins=64),
    ])


def distinct_features(rows: DataFrame) -> DataFrame:
    """One row per distinct feature values: the mean label, and the number of ``rows`` as ``weight``.

    Features describe countries and months, not single routes, so there are far fewer of these
    than route-months. A split is judged by how it separates means, so trees find the
    same splits in weighted means as in the rows behind them.
    """
    n = F.count(F.lit(1))
    return rows.groupBy(*DEMAND_FEATURES).agg((F.sum("actual") / n).alias("label"), n.cast("double").alias("weight"))


def train_demand_model(features: DataFrame, seed: int = 42, train_until: int = 2017,
                       test_years: Sequence[int] = (2018, 2019)) -> DemandModel:
    """Fit on route-months up to ``train_until`` and score ``test_years``.

    The forest is fitted to weighted means (see :func:`distinct_features`), and its bootstrap draws these.
    They are hash-partitioned and sorted before fitting, so the forest's
    per-partition sampling sees the same rows in the same order on every run
    and one seed always gives one model.
    """
    data = _prepared(features)
    n = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    means = materialize(distinct_features(data.where(F.col("year") <= train_until)), "demand-means")
    # Weights count from the smallest, so rows that all come k times give the same numbers, and no tie falls otherwise.
    weighted = means.withColumn("weight", F.col("weight") / means.select(F.min("weight")).scalar())
    train = weighted.repartition(n, *DEMAND_FEATURES).sortWithinPartitions(*DEMAND_FEATURES)
    test = data.where(F.col("year").isin(list(test_years)))
    model = demand_pipeline(seed).fit(train)
    scored = materialize(model.transform(test).select(
        "usg_apt", "fg_apt", "data_dte", "actual", "label", F.greatest("prediction", F.lit(0.0)).alias("predicted")), "demand-scores")
    rmse = RegressionEvaluator(labelCol="label", predictionCol="predicted",
                               metricName="rmse").evaluate(scored)
    r2 = RegressionEvaluator(labelCol="label", predictionCol="predicted",
                             metricName="r2").evaluate(scored)
    mean = means.select(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).scalar()
    baseline = scored.select(F.sqrt(F.avg(F.pow(F.col("label") - mean, 2)))).first()[0]
    predictions = scored.select("usg_apt", "fg_apt", "data_dte", "actual", "predicted")
    return DemandModel(model, predictions, rmse, r2, baseline)


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """``(feature, importance)`` pairs of a fitted demand pipeline; they add to 1."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    return list(zip(DEMAND_FEATURES, [float(v) for v in values]))
