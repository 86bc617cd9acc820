"""Named data-quality, route, network and movement queries.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame over the
route tables in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxflow.operators import corrections, forecast, movements, panel, quality, routes
from paxflow.plans import jobs
from paxflow.plans.data import FlightData
from paxflow.session import materialize, new_work_dir


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing validation, each with its sorted reasons, as written to a
    fresh table; passing rows are written beside them."""
    return jobs.route_by_validity(FlightData(spark, data_dir).raw, new_work_dir(spark, "validated"))[1]


def duplicate_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated records in the landed extract, per year."""
    return quality.duplicate_extract_rows(FlightData(spark, data_dir).raw)


def total_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, rows whose scheduled plus charter differs from the total."""
    return quality.total_mismatch_report(FlightData(spark, data_dir).clean)


def current_route_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed version of every route-month report, merged into a fresh
    stored table."""
    return jobs.merge_landed(FlightData(spark, data_dir).clean, new_work_dir(spark, "current"), 0)


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-months reported more than once with different values."""
    return quality.restatement_report(FlightData(spark, data_dir).clean)


def late_arrivals(spark: SparkSession, data_dir: str, max_lag_days: int = 400) -> DataFrame:
    """Per data year, rows that landed long after their month."""
    return quality.late_arrivals(FlightData(spark, data_dir).clean, max_lag_days)


def unmatched_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected airport codes that match no reference airport, with traffic."""
    data = FlightData(spark, data_dir)
    return quality.unmatched_airport_codes(data.clean, data.gateways)


def duplicate_iata_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes carried by several reference airports."""
    data = FlightData(spark, data_dir)
    return quality.duplicate_iata_codes(data.gateways, data.clean)


def carrier_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes used by more than one carrier id."""
    return quality.carrier_code_conflicts(FlightData(spark, data_dir).clean)


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of economies with a published value per indicator series and year."""
    return panel.indicator_coverage(FlightData(spark, data_dir).feed)


def interpolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each panel cell was filled: observed, interpolated, edge-filled, missing."""
    data = FlightData(spark, data_dir)
    return panel.interpolation_audit(data.feed, data.clean, data.airports, data.alpha3)


def fill_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator values filled backward then forward over all feed years."""
    return panel.filled_feed(FlightData(spark, data_dir).feed)


def route_count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct routes, gateways, foreign airports and carriers per year."""
    return routes.route_count_by_year(FlightData(spark, data_dir).clean)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct routes and airports per year."""
    return routes.approx_distinct_routes(FlightData(spark, data_dir).clean)


def route_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes that started or stopped carrying passengers, per year."""
    return routes.route_churn(FlightData(spark, data_dir).clean)


def top_routes(spark: SparkSession, data_dir: str, k: int = 20, years=None) -> DataFrame:
    """The busiest airport pairs over the chosen years."""
    return routes.top_routes(FlightData(spark, data_dir).clean, k, years)


def route_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled monthly passengers for every airport pair."""
    return routes.route_monthly_series(FlightData(spark, data_dir).clean)


def route_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01", z: float = 1.96,
                   span: tuple[int, int] = (2023, 2024)) -> DataFrame:
    """Expected monthly passengers per airport pair from the trend before the
    cutoff, and whether the pair lags behind it."""
    monthly = materialize(forecast.pair_months(FlightData(spark, data_dir).clean), "monthly-passengers")
    return forecast.route_forecast(monthly, cutoff, z, span)


def route_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly weighted edge list of the airport route network."""
    return routes.route_graph_edges(FlightData(spark, data_dir).clean)


def approx_route_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 of route-month totals per continent and year."""
    flights = FlightData(spark, data_dir).with_airports(("continent",))
    return routes.approx_route_size_quantiles(flights)


def fuel_price_traffic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of annual jet fuel prices and passengers."""
    data = FlightData(spark, data_dir)
    return routes.fuel_price_traffic_correlation(data.clean, data.fuel_annual)


def movement_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed departures per airport and day."""
    return movements.movement_daily_counts(FlightData(spark, data_dir).movements)


def movement_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed flights per origin, destination and month."""
    return movements.movement_routes(FlightData(spark, data_dir).movements)


def flight_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of observed airborne time per airport pair."""
    return movements.flight_durations(FlightData(spark, data_dir).movements)


def movements_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed departures per origin country and day."""
    data = FlightData(spark, data_dir)
    return movements.movements_by_country(data.movements, data.gateways)


def departures(spark: SparkSession, data_dir: str, origin: str | None = None,
               day: str = "2024-09-15") -> DataFrame:
    """Up to twenty flights leaving one airport on one day."""
    return movements.departures(FlightData(spark, data_dir).movements, origin, day)


def correction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport code corrections that the rules still lack."""
    data = FlightData(spark, data_dir)
    return corrections.correction_candidates(data.clean, data.gateways)
