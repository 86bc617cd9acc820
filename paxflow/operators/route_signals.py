"""How traffic on one route or at one airport follows what happens around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.functions import passengers_sum
from paxflow.operators.traffic import non_null, passengers_by, safe_ratio
from paxflow.session import materialize

PAIR = ["usg_apt", "fg_apt"]


def with_year_before(yearly: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``year``, ``passengers`` and ``before``, the passengers of the year before, 0 where there are none.

    Each row is emitted for its own year and for the next, so one aggregation replaces a join. Years
    that only follow a reported one are kept.
    """
    years = F.explode(F.array(
        F.struct(F.col("year").alias("year"), F.col("passengers").alias("passengers"), F.lit(0).cast("bigint").alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast("bigint").alias("passengers"), F.col("passengers").alias("before"))))
    return (yearly.select(*keys, years.alias("y")).groupBy(*keys, F.col("y.year").alias("year"))
            .agg(F.sum("y.passengers").alias("passengers"), F.sum("y.before").alias("before")))


def growth(now: Column, before: Column) -> Column:
    return safe_ratio(now, before) - 1


def airport_growth_signals(clean: DataFrame) -> DataFrame:
    """Per airport and year with passengers: growth, that of its neighbours, and its growth a year later.

    Neighbours are the airports with which it shares passengers that year. A neighbour's growth
    leaves out the passengers it shares with the airport, in both years, and weighs as much
    as those shared. Each link is joined once with its neighbour's total, so an airport with many
    neighbours costs no more than its links.
    """
    rows = non_null(clean, ["year", *PAIR])
    links = materialize(
        rows.select("year", "total", F.least(*PAIR).alias("a"), F.greatest(*PAIR).alias("b"))
        .groupBy("a", "b", "year").agg(passengers_sum().alias("passengers")), "yearly-links")
    last = F.lit(links.agg(F.max("year")).first()[0])
    ends = links.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("airport"), "year", "passengers")
    totals = materialize(with_year_before(
        ends.groupBy("airport", "year").agg(F.sum("passengers").alias("passengers")), ["airport"]), "airport-years")
    shared = with_year_before(links.where("a != b"), ["a", "b"]).where("passengers > 0")
    directed = shared.select("a", "b", "year", "passengers", "before").unionByName(
        shared.select(F.col("b").alias("a"), F.col("a").alias("b"), "year", "passengers", "before"))
    neighbour = totals.select(F.col("airport").alias("b"), "year", F.col("passengers").alias("all_now"), F.col("before").alias("all_before"))
    outside = growth(F.col("all_now") - F.col("passengers"), F.col("all_before") - F.col("before"))
    around = directed.join(neighbour, ["b", "year"]).withColumn("outside", outside).groupBy(F.col("a").alias("airport"), "year").agg(
        F.count(F.lit(1)).alias("neighbours"),
        (F.sum(F.col("passengers") * F.col("outside"))
         / F.sum(F.when(F.col("outside").isNotNull(), F.col("passengers")))).alias("neighbour_growth"))
    following = totals.select("airport", (F.col("year") - 1).alias("year"), growth(F.col("passengers"), F.col("before")).alias("next_growth"))
    return (totals.where("passengers > 0").join(around, ["airport", "year"], "left").join(following, ["airport", "year"], "left")
            .select("airport", "year", "passengers", growth(F.col("passengers"), F.col("before")).alias("growth"),
                    F.coalesce("neighbours", F.lit(0).cast("bigint")).alias("neighbours"), "neighbour_growth",
                    F.when(F.col("year") < last, F.col("next_growth")).alias("next_growth")))


def route_takeovers(clean: DataFrame) -> DataFrame:
    """Who gains when a carrier leaves an airport pair.

    A carrier leaves in its last year with passengers on the pair, unless that is the last year of
    all. Every other carrier that has more passengers on the pair the year after gains the difference.
    Summed up per ``left_carrier``, ``successor`` and leaving ``year`` over their common pairs.
    """
    yearly = materialize(passengers_by(clean, [*PAIR, "carrier", "year"]), "carrier-years")
    last = F.lit(yearly.agg(F.max("year")).first()[0])
    left = (yearly.where("passengers > 0").groupBy(*PAIR, "carrier")
            .agg(F.max(F.struct("year", "passengers")).alias("end")).where(F.col("end.year") < last)
            .select(*PAIR, F.col("carrier").alias("left_carrier"), "end.year", F.col("end.passengers").alias("lost")))
    gains = (with_year_before(yearly, [*PAIR, "carrier"]).where("passengers > before")
             .select(*PAIR, F.col("carrier").alias("successor"), (F.col("year") - 1).alias("year"),
                     (F.col("passengers") - F.col("before")).alias("gain")))
    return (left.join(gains, [*PAIR, "year"]).where("left_carrier != successor").groupBy("left_carrier", "successor", "year")
            .agg(F.count(F.lit(1)).alias("routes"), F.sum("gain").alias("gained_passengers"), F.sum("lost").alias("lost_passengers")))


def route_suspensions(series: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` idle months (no passengers) after a month with passengers.

    ``series`` holds every month of each pair. ``resumed`` is the month after a run, null where the
    series ends with it. Passengers of the twelve months before and after show how much came back.
    All of it comes from one sort of each pair's months.
    """
    in_order = Window.partitionBy(*PAIR).orderBy("data_dte")
    busy = F.col("passengers") > 0
    rows = series.select(
        *PAIR, "data_dte", busy.alias("busy"),
        F.count_if(busy).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"),
        F.lead("data_dte").over(in_order).alias("next"),
        F.sum("passengers").over(in_order.rowsBetween(-12, -1)).alias("before"),
        F.sum("passengers").over(in_order.rowsBetween(1, 12)).alias("after"))
    runs = rows.where("not busy and run > 0").groupBy(*PAIR, "run").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.min(F.struct("data_dte", "before")).alias("first"),
        F.max(F.struct("data_dte", "next", "after")).alias("last")).where(F.col("months") >= min_months)
    return runs.select(*PAIR, F.col("first.data_dte").alias("suspended"), F.col("last.next").alias("resumed"), "months",
                       F.col("first.before").alias("passengers_before"), F.col("last.after").alias("passengers_after"))
