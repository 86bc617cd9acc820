"""Passenger aggregations, rankings and shares over route facts.

Shared rules: ``passengers`` is the sum of ``total`` over a group's rows, nulls
ignored, 0 when all are null; rows with a null group key are left out; ties in
a ranking break on the key, ascending, so ranks run 1, 2, 3 without gaps.
Every ranking aggregates first (with map-side partial aggregation, which keeps
hot keys cheap) and ranks only the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.functions import great_circle_km, passengers_sum

ROLE_COLUMNS = {"usg": "usg_apt", "fg": "fg_apt"}


def non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose every key column is non-null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def passengers_by(df: DataFrame, keys: Sequence[str], measure: str = "total") -> DataFrame:
    """``keys`` plus ``passengers`` for every group with non-null keys."""
    return (non_null(df, keys).groupBy(*keys)
            .agg(passengers_sum(measure).alias("passengers")))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, null when ``den`` is null or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ranked(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
           k: int | None = None, name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3 within each partition by ``order``; keep ranks <= k."""
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    return out.where(F.col(name) <= k) if k is not None else out


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with their rank.

    The sort-and-limit runs as a distributed top-k (each task keeps its best k),
    so only k rows per task ever reach the final ranking step.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def by_role(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per fact and role: ``role``, ``airport``, ``total`` and ``extra``."""
    stack = ", ".join(f"'{r}', {c}" for r, c in ROLE_COLUMNS.items())
    return df.selectExpr(f"stack(2, {stack}) as (role, airport)", "total", *extra)


def top_airports(df: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest airports in each role (``usg`` US gateway, ``fg`` foreign)."""
    agg = passengers_by(by_role(df), ["role", "airport"])
    out = ranked(agg, ["role"], [F.desc("passengers"), F.asc("airport")], k)
    return out.select("role", F.col("rank").cast("int"), "airport", "passengers")


def top_airport_trends(df: DataFrame, k: int = 10) -> DataFrame:
    """Yearly passengers at each of the top-k airports per role."""
    yearly = passengers_by(by_role(df, ["year"]), ["role", "airport", "year"])
    top = top_airports(df, k).select("role", "airport")
    return (yearly.join(F.broadcast(top), ["role", "airport"], "left_semi")
            .select("role", "airport", "year", "passengers"))


def top_carriers(df: DataFrame, k: int = 10) -> DataFrame:
    """The k carriers (by code as stored) with the most passengers."""
    agg = passengers_by(df, ["carrier"])
    out = top_k(agg, [F.desc("passengers"), F.asc("carrier")], k)
    return out.select(F.col("rank").cast("int"), "carrier", "passengers")


def carrier_share_by_year(df: DataFrame, k: int = 10) -> DataFrame:
    """Yearly passengers of the top-k carriers and their share of the year."""
    yearly = passengers_by(df, ["year", "carrier"])
    totals = yearly.groupBy("year").agg(F.sum("passengers").alias("year_passengers"))
    top = top_carriers(df, k).select("carrier")
    return (yearly.join(F.broadcast(top), "carrier", "left_semi")
            .join(totals, "year")
            .select("year", "carrier", "passengers", "year_passengers",
                    safe_ratio(F.col("passengers"), F.col("year_passengers")).alias("share")))


def continent_market_size(df: DataFrame, group: str = "fg_continent") -> DataFrame:
    """Passengers, share of all traffic and rank per foreign continent."""
    agg = passengers_by(df, [group])
    total = agg.select(F.sum("passengers")).scalar()
    out = agg.withColumn("share", safe_ratio(F.col("passengers"), total))
    out = out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("passengers"), F.asc(group))).cast("int"))
    return out.select(group, "passengers", "share", "rank")


def top_airports_by_continent(df: DataFrame, k: int = 10) -> DataFrame:
    """Leading US gateways and foreign airports for traffic to each continent."""
    agg = passengers_by(by_role(df, ["fg_continent"]), ["role", "fg_continent", "airport"])
    out = ranked(agg, ["role", "fg_continent"], [F.desc("passengers"), F.asc("airport")], k)
    return out.select("role", "fg_continent", F.col("rank").cast("int"), "airport",
                      "passengers")


def top_carriers_by_continent(df: DataFrame, k: int = 10) -> DataFrame:
    """The k carriers with the most passengers to and from each continent."""
    agg = passengers_by(df, ["fg_continent", "carrier"])
    out = ranked(agg, ["fg_continent"], [F.desc("passengers"), F.asc("carrier")], k)
    return out.select("fg_continent", F.col("rank").cast("int"), "carrier", "passengers")


def carrier_group_share(df: DataFrame) -> DataFrame:
    """Yearly passengers of US (Domestic) and foreign carriers and their shares."""
    agg = passengers_by(df.where(F.col("carriergroup").isin("Domestic", "Foreign")),
                        ["year", "carriergroup"])
    year_total = F.sum("passengers").over(Window.partitionBy("year"))
    return agg.select("year", "carriergroup", "passengers",
                      safe_ratio(F.col("passengers"), year_total).alias("share"))


def charter_share(df: DataFrame) -> DataFrame:
    """Scheduled and charter passengers per year and continent, and the charter share."""
    agg = (non_null(df, ["year", "fg_continent"]).groupBy("year", "fg_continent")
           .agg(passengers_sum("scheduled").alias("scheduled"),
                passengers_sum("charter").alias("charter")))
    return agg.withColumn("charter_share", safe_ratio(
        F.col("charter"), F.col("scheduled") + F.col("charter")))


def country_traffic_per_capita(df: DataFrame) -> DataFrame:
    """Yearly passengers per foreign country and per thousand inhabitants."""
    agg = (non_null(df, ["fg_iso_country_alpha3", "year"])
           .groupBy("fg_iso_country_alpha3", "year")
           .agg(passengers_sum().alias("passengers"),
                F.max("fg_population").alias("population")))
    return agg.withColumn("per_1000", safe_ratio(F.col("passengers") * 1000,
                                                 F.col("population")))


def market_concentration(df: DataFrame) -> DataFrame:
    """Carriers, top-carrier share and Herfindahl index per continent and year."""
    carriers = passengers_by(df, ["fg_continent", "year", "carrier"])
    p = F.col("passengers").cast("double")
    agg = (carriers.groupBy("fg_continent", "year")
           .agg(F.count_if(F.col("passengers") > 0).alias("carriers"),
                F.sum(p).alias("t"), F.max(p).alias("top"), F.sum(p * p).alias("sq")))
    return agg.select("fg_continent", "year", "carriers",
                      safe_ratio(F.col("top"), F.col("t")).alias("top_share"),
                      F.when(F.col("t") != 0, 10000 * F.col("sq") / (F.col("t") * F.col("t")))
                      .alias("hhi"))


def passenger_km(df: DataFrame) -> DataFrame:
    """Passenger-kilometres and average trip length per year and continent."""
    coords = ["usg_latitude_deg", "usg_longitude_deg", "fg_latitude_deg", "fg_longitude_deg"]
    rows = non_null(df, ["year", "fg_continent", *coords])
    dist = great_circle_km(*[F.col(c) for c in coords])
    agg = (rows.groupBy("year", "fg_continent")
           .agg(passengers_sum().alias("passengers"),
                F.sum(F.col("total") * dist).alias("passenger_km")))
    return agg.withColumn("avg_trip_km", safe_ratio(F.col("passenger_km"), F.col("passengers")))


def distance_bands(df: DataFrame, edges: tuple[float, float] = (1500, 4000), base_year: int = 2019) -> DataFrame:
    """Passengers and active airport pairs per year and great-circle distance band.

    A band runs from its lower edge to below its upper one. The facts are summed per pair first, so
    counting pairs needs no distinct count over the facts.
    """
    coords = ["usg_latitude_deg", "usg_longitude_deg", "fg_latitude_deg", "fg_longitude_deg"]
    km = great_circle_km(*[F.col(c) for c in coords])
    band = F.when(km < edges[0], "short").when(km < edges[1], "medium").otherwise("long")
    rows = non_null(df, ["year", "usg_apt", "fg_apt", *coords]).withColumn("band", band)
    pairs = passengers_by(rows, ["year", "band", "usg_apt", "fg_apt"])
    out = pairs.groupBy("year", "band").agg(F.sum("passengers").alias("passengers"),
                                            F.count_if(F.col("passengers") > 0).alias("routes"))
    base = F.max(F.when(F.col("year") == base_year, F.col("passengers"))).over(Window.partitionBy("band"))
    return out.withColumn(f"ratio_to_{base_year}", safe_ratio(F.col("passengers"), base))
