"""Observed single flights (transponder movements)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.operators.traffic import non_null


def airborne_minutes(first_seen: str = "first_seen", last_seen: str = "last_seen") -> Column:
    """Minutes between first and last sighting, as DOUBLE."""
    return (F.unix_micros(F.col(last_seen).cast("timestamp"))
            - F.unix_micros(F.col(first_seen).cast("timestamp"))) / 60_000_000.0


def movement_daily_counts(movements: DataFrame) -> DataFrame:
    """Departures per origin and day, distinct known destinations, unknown ones."""
    return (non_null(movements, ["origin", "day"]).groupBy("origin", "day").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct("destination").alias("destinations"),
        F.count_if(F.col("destination").isNull()).alias("unknown_destination")))


def movement_routes(movements: DataFrame) -> DataFrame:
    """Flights per origin, destination and month with mean airborne minutes."""
    rows = non_null(movements, ["origin", "destination", "day"])
    return rows.groupBy("origin", "destination", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(airborne_minutes()).alias("avg_minutes"),
        F.count_distinct("icao24").alias("distinct_aircraft"))


def flight_durations(movements: DataFrame) -> DataFrame:
    """Count, shortest, lower median and longest airborne minutes per pair.

    Flights are first counted per pair and whole minute. The running count shows
    which minute holds the median flight, and only that minute's flights are
    ranked, so the busiest pair never meets in one place.
    """
    pair = ["origin", "destination"]
    rows = non_null(movements, pair).select(*pair, airborne_minutes().alias("m"))
    rows = rows.withColumn("minute", F.floor("m"))
    per_minute = rows.groupBy(*pair, "minute").agg(
        F.count(F.lit(1)).alias("n"), F.min("m").alias("lo"), F.max("m").alias("hi"), F.count("m").alias("known"))
    by_minute = Window.partitionBy(*pair).orderBy(F.asc_nulls_last("minute"))
    whole = Window.partitionBy(*pair)
    counted = (per_minute.withColumn("upto", F.sum("known").over(by_minute))
               .withColumn("rank", F.ceil(F.sum("known").over(whole) / 2) - F.col("upto") + F.col("known")))
    totals = counted.groupBy(*pair).agg(F.sum("n").alias("flights"), F.min("lo").alias("min_minutes"),
                                        F.max("hi").alias("max_minutes"))
    middle = counted.where((F.col("rank") >= 1) & (F.col("rank") <= F.col("known"))).select(*pair, "minute", "rank")
    within = Window.partitionBy(*pair, "minute").orderBy("m")
    median = (rows.join(middle, [*pair, "minute"]).withColumn("place", F.row_number().over(within))
              .where(F.col("place") == F.col("rank")).select(*pair, F.col("m").alias("median_minutes")))
    return totals.join(median, pair, "left").select(
        *pair, "flights", "min_minutes", "median_minutes", "max_minutes")


def movements_by_country(movements: DataFrame, gateways: DataFrame) -> DataFrame:
    """Departures and distinct origin airports per origin country and day."""
    apt = gateways.select("ident", "iso_country")
    rows = movements.join(apt, movements["origin"] == apt["ident"])
    return (non_null(rows, ["iso_country", "day"]).groupBy("iso_country", "day").agg(
        F.count(F.lit(1)).alias("departures"), F.count_distinct("origin").alias("airports")))


def busiest_origin(movements: DataFrame) -> DataFrame:
    """One row: the origin with the most movements (ties: smallest ident)."""
    counts = non_null(movements, ["origin"]).groupBy("origin").count()
    return counts.orderBy(F.desc("count"), F.asc("origin")).limit(1).select("origin")


def departures(movements: DataFrame, origin: str | None = None,
               day: str = "2024-09-15", limit: int = 20) -> DataFrame:
    """Up to ``limit`` flights leaving ``origin`` on ``day``, ordered by callsign
    then destination (nulls first). Without ``origin`` the busiest one is used."""
    rows = movements.where(F.col("day") == F.to_date(F.lit(day)))
    if origin is None:
        rows = rows.join(busiest_origin(movements), "origin", "left_semi")
    else:
        rows = rows.where(F.col("origin") == origin)
    return (rows.select("callsign", "origin", "destination")
            .orderBy(F.asc_nulls_first("callsign"), F.asc_nulls_first("destination"))
            .limit(limit))
