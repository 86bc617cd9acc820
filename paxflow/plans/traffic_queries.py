"""Named queries over the cleaned and enriched route facts.

Each function takes ``(spark, data_dir)``, reads the route tables of
``data_dir`` and returns a lazy DataFrame; nothing runs until it is written or
collected. Queries defined on the enriched table attach only the columns they
need (see :meth:`FlightData.with_airports`), which gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.operators import calendar, forecast, traffic
from paxflow.operators.corrections import correction_audit as audit_corrections
from paxflow.operators.corrections import correction_mapping as resolve_corrections
from paxflow.plans.data import FlightData
from paxflow.schemas import ENRICHED_COLUMNS


def correction_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final code each retired airport code becomes, and how many rules fire."""
    return resolve_corrections(FlightData(spark, data_dir).fixes)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and corrected monthly route counts, one row per raw row."""
    return FlightData(spark, data_dir).clean


def airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension with country names and zeroed seaplane elevations."""
    return FlightData(spark, data_dir).airports


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled country-year indicator panel for the countries and years in use."""
    return FlightData(spark, data_dir).panel


def enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full analytic table, built lazily (see :mod:`paxflow.plans.jobs` to write it)."""
    return FlightData(spark, data_dir).enriched.select(*ENRICHED_COLUMNS)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each correction rule rewrote per airport column, with its reason."""
    data = FlightData(spark, data_dir)
    return audit_corrections(data.raw, data.fixes)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of year, both airports, both GDPs and the fuel price."""
    cols = ["year", "usg_apt", "fg_apt", "usg_gdp", "fg_gdp", "jet_fuel_price"]
    return (FlightData(spark, data_dir).enriched.select(*cols)
            .orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(5))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers on all international routes per month."""
    flights = FlightData(spark, data_dir).with_airports(())
    return traffic.passengers_by(flights, ["data_dte"])


def monthly_volume_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per month and foreign continent."""
    flights = FlightData(spark, data_dir).with_airports(("continent",))
    return traffic.passengers_by(flights, ["data_dte", "fg_continent"])


def top_airports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest US gateways and foreign airports over the whole period."""
    return traffic.top_airports(FlightData(spark, data_dir).with_airports(()), k)


def top_airport_trends(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Yearly passengers at each of the k busiest US and foreign airports."""
    return traffic.top_airport_trends(FlightData(spark, data_dir).with_airports(()), k)


def top_carriers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k carriers with the most passengers."""
    return traffic.top_carriers(FlightData(spark, data_dir).with_airports(()), k)


def carrier_share_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Yearly passengers of the top carriers and their share of the year."""
    return traffic.carrier_share_by_year(FlightData(spark, data_dir).with_airports(()), k)


def continent_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, share and rank of each foreign continent."""
    flights = FlightData(spark, data_dir).with_airports(("continent",))
    return traffic.continent_market_size(flights)


def top_airports_by_continent(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Leading US gateways and foreign airports per foreign continent."""
    flights = FlightData(spark, data_dir).with_airports(("continent",))
    return traffic.top_airports_by_continent(flights, k)


def top_carriers_by_continent(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Leading carriers per foreign continent."""
    flights = FlightData(spark, data_dir).with_airports(("continent",))
    return traffic.top_carriers_by_continent(flights, k)


def carrier_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly passengers of US and foreign carriers and each group's share."""
    return traffic.carrier_group_share(FlightData(spark, data_dir).clean)


def charter_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and charter passengers per year and continent; charter share."""
    flights = FlightData(spark, data_dir).with_airports(("continent",))
    return traffic.charter_share(flights)


def country_traffic_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly passengers per foreign country per thousand inhabitants."""
    return traffic.country_traffic_per_capita(FlightData(spark, data_dir).enriched)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier count, top carrier share and Herfindahl index per continent-year."""
    flights = FlightData(spark, data_dir).with_airports(("continent",))
    return traffic.market_concentration(flights)


def passenger_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger-kilometres and average trip length per year and continent."""
    flights = FlightData(spark, data_dir).with_airports(
        ("continent", "latitude_deg", "longitude_deg"))
    return traffic.passenger_km(flights)


def _continent_grid(spark: SparkSession, data_dir: str, key: str = "fg_continent",
                    clean=None) -> DataFrame:
    data = FlightData(spark, data_dir)
    if key == "fg_iso_country_alpha3":
        flights = data.with_countries(("continent",), clean=clean)
    else:
        flights = data.with_airports(("continent",), clean=clean)
    return calendar.month_grid(flights, [key])


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal index of each calendar month per foreign continent."""
    return calendar.seasonal_profile(_continent_grid(spark, data_dir), ["fg_continent"])


def seasonality_shift(spark: SparkSession, data_dir: str, before=(2015, 2019),
                      after=(2022, 2024)) -> DataFrame:
    """Change of each continent's seasonal index between two periods."""
    return calendar.seasonality_shift(_continent_grid(spark, data_dir), ["fg_continent"],
                                      before, after)


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly passengers per continent, change on the year before, and era."""
    return calendar.yearly_growth(_continent_grid(spark, data_dir), ["fg_continent"])


def recovery(spark: SparkSession, data_dir: str, base_year: int = 2019,
             threshold: float = 1.0) -> DataFrame:
    """Per continent: deepest drop against base-year months and first month back."""
    return calendar.recovery(_continent_grid(spark, data_dir), ["fg_continent"],
                             base_year, threshold)


def recovery_by_country(spark: SparkSession, data_dir: str, base_year: int = 2019,
                        threshold: float = 1.0) -> DataFrame:
    """Per foreign country: deepest drop and first month back."""
    grid = _continent_grid(spark, data_dir, "fg_iso_country_alpha3")
    return calendar.recovery(grid, ["fg_iso_country_alpha3"], base_year, threshold)


def recovery_by_us_gateway(spark: SparkSession, data_dir: str, base_year: int = 2019,
                           threshold: float = 1.0) -> DataFrame:
    """Per US gateway: deepest drop and first month back."""
    grid = _continent_grid(spark, data_dir, "usg_apt")
    return calendar.recovery(grid, ["usg_apt"], base_year, threshold)


def carrier_recovery(spark: SparkSession, data_dir: str, base_year: int = 2019,
                     threshold: float = 1.0) -> DataFrame:
    """Per carrier: deepest drop and first month back."""
    grid = _continent_grid(spark, data_dir, "carrier")
    return calendar.recovery(grid, ["carrier"], base_year, threshold)


def baseline_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01",
                      z: float = 1.96) -> DataFrame:
    """Expected monthly passengers per continent from the cutoff on."""
    grid = _continent_grid(spark, data_dir)
    return forecast.baseline_forecast(grid, ["fg_continent"], cutoff, z)


def forecast_deviation(spark: SparkSession, data_dir: str,
                       cutoff: str = "2020-01-01") -> DataFrame:
    """Actual against expected monthly passengers per continent after the cutoff."""
    grid = _continent_grid(spark, data_dir)
    expected = forecast.baseline_forecast(grid, ["fg_continent"], cutoff)
    return forecast.forecast_deviation(grid, expected, ["fg_continent"])


def recovery_vs_trend(spark: SparkSession, data_dir: str, span=(2023, 2024)) -> DataFrame:
    """Actual passengers over a span as a share of the pre-pandemic trend."""
    return forecast.recovery_vs_trend(forecast_deviation(spark, data_dir), ["fg_continent"],
                                      span)
