"""Which country indicators go with recovery from the pandemic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.functions import passengers_sum
from paxflow.schemas import INDICATOR_NAMES

COUNTRY = "fg_iso_country_alpha3"


def mean_rank(column: str, group: str) -> Column:
    """The rank of a value within its group; equal values share the mean of their ranks."""
    ties = F.count(F.lit(1)).over(Window.partitionBy(group, column))
    return F.rank().over(Window.partitionBy(group).orderBy(column)) + (ties - 1) / 2


def recovery_drivers(flights: DataFrame, panel: DataFrame, base_year: int = 2019, year: int = 2024) -> DataFrame:
    """Rank correlation across countries between each indicator and recovery.

    ``flights`` are facts with the foreign country's code. Recovery is a country's passengers in
    ``year`` as a share of those in ``base_year``; the indicators are those of ``base_year``. The
    facts are reduced to one row per country before anything is ranked, and each indicator is
    ranked on its own. The correlation is null for fewer than two countries, or where all are equal.
    """
    def in_year(y: int) -> Column:
        return passengers_sum(F.when(F.col("year") == y, F.col("total")))
    countries = (flights.where(F.col("year").isin(base_year, year) & F.col(COUNTRY).isNotNull()).groupBy(COUNTRY)
                 .agg(in_year(base_year).alias("base"), in_year(year).alias("now")).where("base != 0")
                 .select(COUNTRY, (F.col("now") / F.col("base")).alias("recovery")))
    values = panel.where(F.col("year") == base_year).select(F.col("economy").alias(COUNTRY), *INDICATOR_NAMES).unpivot(
        COUNTRY, INDICATOR_NAMES, "indicator", "value").where("value is not null")
    ranks = countries.join(values, COUNTRY).select(
        "indicator", mean_rank("value", "indicator").alias("value"), mean_rank("recovery", "indicator").alias("recovery"))
    varied = (F.min("value") < F.max("value")) & (F.min("recovery") < F.max("recovery"))
    found = ranks.groupBy("indicator").agg(F.count(F.lit(1)).alias("countries"),
                                           F.when(varied, F.corr("value", "recovery")).alias("rank_correlation"))
    every = panel.sparkSession.createDataFrame([(n,) for n in INDICATOR_NAMES], "indicator string")
    return every.join(found, "indicator", "left").select(
        "indicator", F.coalesce("countries", F.lit(0).cast("bigint")).alias("countries"), "rank_correlation")
