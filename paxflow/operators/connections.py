"""Possible connections between domestic and international flights at an airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxflow.operators.traffic import safe_ratio

MINUTE = 60_000_000                      # microseconds
SLOT = 60 * MINUTE                       # a busy airport's flights are counted hour by hour
OPENS, FEEDER, CLOSES = 0, 1, 2          # order of events at the same moment


def placed_flights(movements: DataFrame, gateways: DataFrame, home: str) -> DataFrame:
    """Flights between two different known airports, and whether each end lies in ``home``."""
    places = gateways.groupBy("ident").agg(F.coalesce(F.max(F.col("iso_country") == home), F.lit(False)).alias("at_home"))
    rows = movements.where("origin != destination").select("origin", "destination", "first_seen", "last_seen")
    for end in ("origin", "destination"):
        rows = rows.join(places.select(F.col("ident").alias(end), F.col("at_home").alias(f"{end}_home")), end)
    return rows


def connection_events(flights: DataFrame, min_minutes: int, max_minutes: int) -> DataFrame:
    """``airport``, ``at`` (microseconds) and ``kind``: the arrival of each feeder, and for each
    international departure the first and the last arrival time from which it can be reached."""
    def micros(name: str):
        return F.unix_micros(F.col(name).cast("timestamp"))

    arrivals = flights.where("origin_home and destination_home").select(
        F.col("destination").alias("airport"), micros("last_seen").alias("at"), F.lit(FEEDER).alias("kind"))
    leaves = micros("first_seen")
    edges = F.array(F.struct((leaves - max_minutes * MINUTE).alias("at"), F.lit(OPENS).alias("kind")),
                    F.struct((leaves - min_minutes * MINUTE).alias("at"), F.lit(CLOSES).alias("kind")))
    departures = flights.where("origin_home and not destination_home").select(
        F.col("origin").alias("airport"), F.inline(edges))
    return arrivals.unionByName(departures)


def hub_connections(movements: DataFrame, gateways: DataFrame, home: str = "US",
                    min_minutes: int = 60, max_minutes: int = 240) -> DataFrame:
    """How many domestic arrivals can connect to international departures, per airport of ``home``.

    A departure connects with the feeders that arrived ``min_minutes`` to ``max_minutes`` before
    it. Their number is the difference of two running counts of feeders, so no pair of flights
    is ever formed. Running counts are taken within an hour of an airport; what came before the
    hour is added from the hourly totals, so even the busiest airport is spread over many tasks.
    """
    if min_minutes > max_minutes:
        raise ValueError("min_minutes must not exceed max_minutes")
    events = connection_events(placed_flights(movements, gateways, home), min_minutes, max_minutes)
    events = events.withColumn("slot", F.floor(F.col("at") / SLOT))
    arrived = F.when(F.col("kind") == FEEDER, F.col("at"))
    earlier = Window.partitionBy("airport").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    hours = (events.groupBy("airport", "slot").agg(F.count(arrived).alias("n"), F.max(arrived).alias("last"))
             .select("airport", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier"),
                     F.max("last").over(earlier).alias("last_earlier")))
    so_far = (Window.partitionBy("airport", "slot").orderBy("at", "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (events.withColumn("n", F.count(arrived).over(so_far)).withColumn("last", F.max(arrived).over(so_far))
               .join(hours, ["airport", "slot"])
               .select("airport", "at", "kind", (F.col("n") + F.col("n_earlier")).alias("n"),
                       F.greatest("last", "last_earlier").alias("last")))
    closes = F.col("kind") == CLOSES
    fed = closes & (F.col("last") >= F.col("at") - (max_minutes - min_minutes) * MINUTE)
    return counted.groupBy("airport").agg(
        F.count_if(F.col("kind") == FEEDER).alias("feeders"), F.count_if(closes).alias("departures"),
        F.sum(F.when(closes, F.col("n")).when(F.col("kind") == OPENS, -F.col("n")).otherwise(0)).alias("connections"),
        F.count_if(fed).alias("fed_departures")).withColumn(
        "fed_share", safe_ratio(F.col("fed_departures"), F.col("departures")))
