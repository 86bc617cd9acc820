"""Seats flown on observed flights against the passengers reported for the route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxflow.operators.current import latest_versions
from paxflow.operators.traffic import non_null, safe_ratio

ROUTE_MONTH = ["usg_apt", "fg_apt", "month"]


def international_flights(movements: DataFrame, gateways: DataFrame, home: str = "US") -> DataFrame:
    """Flights between an airport of ``home`` and one abroad, with both codes; either direction."""
    rows = movements.select("icao24", "day", "origin", "destination")
    for end in ("origin", "destination"):
        airports = gateways.where(F.col("iata_code").isNotNull()).select(
            F.col("ident").alias(end), F.col("iata_code").alias(f"{end}_code"), (F.col("iso_country") == home).alias(f"{end}_home"))
        rows = rows.join(airports, end)
    out = F.col("origin_home")
    return rows.where(out != F.col("destination_home")).select(
        "icao24", "day", F.when(out, F.col("origin_code")).otherwise(F.col("destination_code")).alias("usg_apt"),
        F.when(out, F.col("destination_code")).otherwise(F.col("origin_code")).alias("fg_apt"))


def with_seats(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights counted per aircraft, day and route, with the ``seats`` valid that day.

    The entry with the latest ``valid_from`` not after the day holds; of several, the one with the
    most seats. Flights and entries of an aircraft are put in one order, in which each flight
    takes the last entry before it. So the work stays linear, and since flights of a day are
    counted first, a busy aircraft has few rows.
    """
    counted = flights.groupBy("icao24", "day", "usg_apt", "fg_apt").agg(F.count(F.lit(1)).alias("flights"))
    entries = aircraft.groupBy("icao24", F.col("valid_from").alias("day")).agg(F.struct(F.max("seats").alias("seats")).alias("entry"))
    both = entries.unionByName(counted, allowMissingColumns=True)
    so_far = Window.partitionBy("icao24").orderBy("day", F.col("flights").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far))
            .where(F.col("flights").isNotNull()).select(*counted.columns, F.col("entry.seats").alias("seats")))


def observed_seat_load(movements: DataFrame, aircraft: DataFrame, gateways: DataFrame, clean: DataFrame) -> DataFrame:
    """Flights, seats and reported passengers per route and month, and passengers per seat.

    Reports count in their latest landed version, from the first to the last month with any
    observed flight. A route-month appears if it has flights or reports. Flights of aircraft
    whose seats are unknown are counted in ``unknown_seats``.
    """
    seats = F.coalesce(F.sum(F.col("flights") * F.col("seats")), F.lit(0)).cast("bigint")
    flown = (with_seats(international_flights(movements, gateways), aircraft)
             .groupBy("usg_apt", "fg_apt", F.trunc("day", "month").alias("month"))
             .agg(F.sum("flights").alias("flights"),
                  F.sum(F.when(F.col("seats").isNull(), F.col("flights")).otherwise(0)).alias("unknown_seats"), seats.alias("seats")))
    first, last = movements.agg(F.trunc(F.min("day"), "month"), F.max("day")).first()
    months = clean.where(F.col("data_dte").between(F.lit(first), F.lit(last)))
    reported = (non_null(latest_versions(months), ["usg_apt", "fg_apt"])
                .groupBy("usg_apt", "fg_apt", F.col("data_dte").alias("month")).agg(F.sum("total").alias("passengers")))
    zero = F.lit(0).cast("bigint")
    counts = [F.coalesce(c, zero).alias(c) for c in ("flights", "unknown_seats", "seats")]
    return (flown.join(reported, ROUTE_MONTH, "full").select(*ROUTE_MONTH, *counts, "passengers")
            .withColumn("load", safe_ratio(F.col("passengers"), F.col("seats"))))
