"""Joining the dimensions onto the route facts.

Every join is a left outer equi-join, so no fact is lost. All right-hand sides
are small (airports, country codes, the indicator panel, annual fuel prices),
so Spark normally broadcasts them and the facts are not shuffled; it chooses the
join from their real sizes. Null keys match nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions import require_not_null
from paxflow.schemas import (
    AIRPORT_ATTRIBUTES, ENRICHED_COLUMNS, FUEL_SERIES, INDICATOR_NAMES, ROLES,
)
from paxflow.sources.readers import read_price_series


def attach_airports(facts: DataFrame, airports: DataFrame,
                    roles: Sequence[str] = ROLES,
                    attributes: Sequence[str] = AIRPORT_ATTRIBUTES,
                    match_null_keys: bool = False) -> DataFrame:
    """Add ``<role>_<attribute>`` columns from the airport on ``<role>_apt``.

    A code carried by k airports yields k rows, as a relational join must.
    ``match_null_keys`` makes a null code match airports without a code.
    """
    out = facts
    for role in roles:
        side = airports.select(F.col("iata_code").alias(f"__{role}_key"),
                          *[F.col(a).alias(f"{role}_{a}") for a in attributes])
        key = side[f"__{role}_key"]
        cond = (out[f"{role}_apt"].eqNullSafe(key) if match_null_keys
                else out[f"{role}_apt"] == key)
        out = out.join(side, cond, "left").drop(f"__{role}_key")
    return out


def attach_alpha3(df: DataFrame, alpha3: DataFrame,
                  roles: Sequence[str] = ROLES) -> DataFrame:
    """Add ``<role>_iso_country_alpha3``; unknown or missing codes give null."""
    out = df
    for role in roles:
        side = alpha3.select(F.col("alpha2").alias(f"__{role}_a2"),
                            F.col("alpha3").alias(f"{role}_iso_country_alpha3"))
        out = (out.join(side, out[f"{role}_iso_country"] == side[f"__{role}_a2"], "left")
               .drop(f"__{role}_a2"))
    return out


def annual_fuel_price(prices: DataFrame, series_id: str = FUEL_SERIES) -> DataFrame:
    """Plain mean of the non-null monthly prices per calendar year.

    Every monthly row counts, restated months and partial years included.
    """
    monthly = read_price_series(prices, series_id)
    return (monthly.groupBy(F.year("date").alias("year"))
            .agg(F.avg("jet_fuel_price").alias("jet_fuel_price")))


def attach_indicators(df: DataFrame, panel: DataFrame, roles: Sequence[str] = ROLES,
                      indicators: Sequence[str] = INDICATOR_NAMES) -> DataFrame:
    """Add ``<role>_<indicator>`` from the panel row of (alpha-3, year) per role."""
    out = df
    for role in roles:
        side = panel.select(F.col("economy").alias(f"__{role}_eco"),
                          F.col("year").alias(f"__{role}_yr"),
                          *[F.col(i).alias(f"{role}_{i}") for i in indicators])
        cond = ((out[f"{role}_iso_country_alpha3"] == side[f"__{role}_eco"])
                & (out["year"] == side[f"__{role}_yr"]))
        out = out.join(side, cond, "left").drop(f"__{role}_eco", f"__{role}_yr")
    return out


def attach_fuel_price(df: DataFrame, annual: DataFrame | None) -> DataFrame:
    """Add the year's ``jet_fuel_price``; without a price table the column is null."""
    if annual is None:
        return df.withColumn("jet_fuel_price", F.lit(None).cast("double"))
    side = annual.select(F.col("year").alias("__fuel_year"), "jet_fuel_price")
    return df.join(side, df["year"] == side["__fuel_year"], "left").drop("__fuel_year")


def enrich(clean: DataFrame, airports: DataFrame, alpha3: DataFrame, panel: DataFrame,
           fuel_annual: DataFrame | None) -> DataFrame:
    """The analytic table: facts plus both airports, alpha-3 codes, both
    countries' indicators and the annual fuel price, in a fixed column order.

    Facts need only both airport codes and the year; columns they lack are left out,
    and columns of their own come last.

    A null year fails the job, since the year keys the indicator and fuel joins.
    """
    facts = clean.withColumn("year", require_not_null(F.col("year"), "null year in route facts"))
    out = attach_airports(facts, airports)
    out = attach_alpha3(out, alpha3)
    out = attach_indicators(out, panel)
    out = attach_fuel_price(out, fuel_annual)
    known = [c for c in ENRICHED_COLUMNS if c in out.columns]
    return out.select(*known, *[c for c in clean.columns if c not in known])
