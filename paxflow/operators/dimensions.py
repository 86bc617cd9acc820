"""Airport and country dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_country_names(countries: DataFrame) -> DataFrame:
    """One name per alpha-2 code (the smallest, if a code repeats)."""
    return countries.groupBy("code").agg(F.min("name").alias("country_name"))


def zero_seaplane_elevation(airports: DataFrame) -> DataFrame:
    """Elevation 0 for every seaplane base, known elevation or not."""
    return airports.withColumn(
        "elevation_ft",
        F.when(F.col("airport_type") == "seaplane_base", F.lit(0.0))
        .otherwise(F.col("elevation_ft")))


def airport_lookup(gateways: DataFrame, countries: DataFrame) -> DataFrame:
    """The airport dimension: one row per airport, with its country's name.

    Every gateway row is kept, including those without an IATA code or sharing
    one. ``country_name`` comes from an exact match of ``iso_country`` on the
    country code (``NA`` is Namibia's code, not a missing value).
    """
    names = unique_country_names(countries)
    joined = gateways.join(names, gateways["iso_country"] == names["code"], "left")
    return zero_seaplane_elevation(joined.select(
        "id", "iata_code", F.col("name").alias("airport_name"),
        F.col("type").alias("airport_type"), "country_name", "latitude_deg",
        "longitude_deg", "elevation_ft", "continent", "iso_country", "iso_region",
        "municipality"))


def alpha3_lookup(country_codes: DataFrame) -> DataFrame:
    """``(alpha2, alpha3)``, one alpha-3 code per alpha-2 code."""
    return country_codes.groupBy("alpha2").agg(F.min("alpha3").alias("alpha3"))
