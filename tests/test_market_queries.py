"""Season groups, which no single SQL statement gives, and plans that read the facts once.

All rows are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paxflow.operators import models
from paxflow.plans import model_queries, quality_queries, traffic_queries
from paxflow.plans.data import FlightData
from paxflow.session import materialize


def assert_settled(rows, k: int) -> None:
    """Every profile is nearest to the mean of its own group, and no group is empty."""
    members = {g: [r["profile"] for r in rows if r["season_group"] == g] for g in range(k)}
    assert all(members.values()) and {r["season_group"] for r in rows} == set(range(k))
    means = {g: [sum(c) / len(c) for c in zip(*p, strict=True)] for g, p in members.items()}
    for r in rows:
        own = math.dist(r["profile"], means[r["season_group"]])
        assert r["distance"] == pytest.approx(own, abs=1e-9)
        assert own <= 1.01 * min(math.dist(r["profile"], m) for m in means.values()) + 1e-9


def test_each_number_is_matched_once(spark, data_root):
    plan = traffic_queries.monthly_volume(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("RLIKE") == 3 and plan.count("route_months.parquet") == 1


@pytest.mark.parametrize("name", ["recovery", "forecast_deviation", "seasonal_profile"])
def test_series_are_built_from_written_sums(spark, data_root, name):
    plan = getattr(traffic_queries, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "route_months.parquet" not in plan and "RLIKE" not in plan


def test_demand_model_beats_the_mean_and_repeats_itself(spark, data_root):
    data = FlightData(spark, f"{data_root}/sf0.001")
    before = data.clean.where("data_dte < '2020-01-01'")
    features = materialize(models.route_month_features(data.enriched_from(before)))
    first, second = (models.train_demand_model(features, seed=7) for _ in range(2))
    assert 0 < first.rmse < first.baseline_rmse and first.rmse == pytest.approx(second.rmse)
    assert first.predictions.where("predicted is null or isnan(predicted)").isEmpty()
    importances = models.feature_importance(first.model)
    assert sum(i for _, i in importances) == pytest.approx(1) and min(i for _, i in importances) >= 0


def test_the_forest_is_fitted_to_one_row_per_distinct_features(spark):
    features = {f: "EU" if f in models.CATEGORICAL else 1.0 for f in models.DEMAND_FEATURES}
    rows = spark.createDataFrame([{"actual": n, **features, "month": m} for n, m in ((1, 1), (4, 1), (7, 2))])
    found = models.distinct_features(rows).select("month", "label", "weight").collect()
    assert sorted(map(tuple, found)) == [(1.0, 2.5, 2.0), (2.0, 7.0, 1.0)]


def test_features_of_route_years_are_those_of_the_facts(spark, data_root):
    data = FlightData(spark, f"{data_root}/odd")
    before = data.clean.where("data_dte < '2020-01-01'")
    facts = data.enriched_from(before)
    keys = ["usg_apt", "fg_apt", "data_dte"]
    want = facts.dropna(subset=keys).groupBy(*keys).agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("actual"), *[F.max(f).alias(f) for f in models.DEMAND_FEATURES])
    want = materialize(want)
    for rows in (facts, data.enriched_from(models.route_years(before))):
        found = materialize(models.route_month_features(rows))
        assert found.columns == want.columns and found.count() == want.count() > 0
        assert found.exceptAll(want).count() == 0


def test_the_demand_model_enriches_a_route_once_a_year(spark, data_root, monkeypatch):
    enrich, repeated = FlightData.enriched_from, []

    def noted(self, rows, *args):
        repeated.append(rows.groupBy("usg_apt", "fg_apt", "year").count().where("count > 1").count())
        return enrich(self, rows, *args)
    monkeypatch.setattr(FlightData, "enriched_from", noted)
    monkeypatch.setattr(models, "train_demand_model", lambda features, seed: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        model_queries.feature_importance(spark, f"{data_root}/sf0.001")
    assert repeated == [0]


def test_importances_stay_when_all_rows_are_repeated(spark, data_root):
    data = FlightData(spark, f"{data_root}/sf0.001")
    features = materialize(models.route_month_features(data.enriched_from(data.clean.where("data_dte < '2020-01-01'"))))
    once, thrice = (dict(models.feature_importance(models.train_demand_model(df, seed=7).model))
                    for df in (features, features.union(features).union(features)))
    assert thrice == pytest.approx(once, abs=1e-6)


def test_approximate_quantiles_are_near_the_exact_ones(spark, data_root):
    found = quality_queries.approx_route_size_quantiles(spark, f"{data_root}/sf0.001")
    exact = (FlightData(spark, f"{data_root}/sf0.001").with_airports(("continent",)).where("total is not null")
             .groupBy("fg_continent", "year").agg(F.percentile("total", 0.5).alias("e50"), F.count("total").alias("rows")))
    rows = found.join(exact, ["fg_continent", "year"]).collect()
    assert len(rows) == found.count() > 50 and all(r["n"] == r["rows"] for r in rows)
    assert all(abs(r["p50"] - r["e50"]) <= 0.2 * r["e50"] + 50 for r in rows if r["n"] > 100)
