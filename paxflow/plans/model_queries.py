"""Named model and network queries.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the
route tables in ``data_dir``. Model training and scoring run when the function is
called; the network results stay lazy.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from paxflow.operators import graph, models
from paxflow.plans.data import FlightData
from paxflow.session import materialize, new_work_dir

log = logging.getLogger(__name__)


def economic_effects_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign continent: log-log least-squares elasticity of a country's
    yearly passengers to its GDP."""
    return models.economic_effects(FlightData(spark, data_dir).enriched)


def hierarchical_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partially pooled elasticities of traffic to GDP, GDP per head and
    population, per continent (empirical-Bayes hierarchical model)."""
    return models.hierarchical_effects(FlightData(spark, data_dir).enriched)


def _fit_demand_model(spark: SparkSession, data_dir: str, cutoff: str, seed: int,
                      model_path: str | None):
    """Fit the demand model of one folder, cutoff and seed.

    The facts are added up by route and year before they are enriched. The feature
    table is written once to the shared folder: the forest makes
    many passes over the training rows and scoring reads the held-out rows
    several times, and each would otherwise rebuild the enriched rows.
    """
    data = FlightData(spark, data_dir)
    before = data.clean.where(F.col("data_dte") < F.to_date(F.lit(cutoff)))
    routes = materialize(models.route_years(before), "route-years")
    features = materialize(models.route_month_features(data.enriched_from(routes)),
                           "demand-features")
    fitted = models.train_demand_model(features, seed=seed)
    path = model_path or new_work_dir(spark, "demand-model")
    fitted.model.write().overwrite().save(path)
    log.info("demand model: held-out RMSE %.3f (training-mean RMSE %.3f), R2 %.4f; saved to %s",
             fitted.rmse, fitted.baseline_rmse, fitted.r2, path)
    print(f"demand model: held-out RMSE {fitted.rmse:.3f} "
          f"(training-mean RMSE {fitted.baseline_rmse:.3f}), R2 {fitted.r2:.4f}; model at {path}")
    return fitted


def demand_model(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01",
                 seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Random-forest predictions of held-out (2018-2019) route-month passengers.

    The panel and all training rows come from months before ``cutoff`` only,
    so no later value leaks into the model. Reports held-out RMSE and R2 and
    saves the fitted pipeline.
    """
    return _fit_demand_model(spark, data_dir, cutoff, seed, model_path).predictions


def feature_importance(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01",
                       seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Features of the demand model ranked by importance (they add to 1)."""
    fitted = _fit_demand_model(spark, data_dir, cutoff, seed, model_path)
    rows = models.feature_importance(fitted.model)
    df = spark.createDataFrame(rows, "feature string, importance double")
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def gateway_pagerank(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Weighted PageRank of every airport in one year's route network."""
    pairs = graph.airport_pairs(FlightData(spark, data_dir).clean, year)
    return graph.pagerank(pairs)


def gateway_components(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Connected groups of airports in one year's route network."""
    pairs = graph.airport_pairs(FlightData(spark, data_dir).clean, year)
    return graph.connected_components(pairs)


def route_communities(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Communities of airports that exchange passengers mostly among themselves."""
    pairs = graph.airport_pairs(FlightData(spark, data_dir).clean, year)
    return graph.label_communities(pairs)
