"""The annual country indicator panel.

The feed is wide (one ``YR<yyyy>`` column per year). It is unpivoted to one
value per (row, year), gaps are filled per feed row, repeated (economy, series)
rows are averaged, and the result is pivoted to one row per (economy, year)
with one column per indicator. The feed is a small, fixed-size table, so all
of this is cheap; it only touches the facts to learn which countries and years
they use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.functions import parse_decimal
from paxflow.schemas import INDICATORS, INDICATOR_CODES
from paxflow.sources.readers import indicator_year_columns, read_indicators


def unpivot_indicators(feed: DataFrame, row_id: bool = True) -> DataFrame:
    """Wide feed to ``(row_id, economy, series, year, value)``; null cells kept.

    ``row_id`` numbers the feed rows of one (economy, series), so each row can be filled
    on its own. Rows that differ only in where their nulls lie, and exact repeats, stay
    rows of their own.
    """
    years = indicator_year_columns(feed)
    wide = feed.select("economy", "series", *years)
    if row_id:
        number = F.row_number().over(Window.partitionBy("economy", "series").orderBy(*years))
        wide = wide.withColumn("row_id", F.struct("economy", "series", number))
    ids = ["row_id", "economy", "series"] if row_id else ["economy", "series"]
    long = wide.select(*ids, *[F.col(c).cast("string") for c in years]).unpivot(
        ids, years, "label", "text")
    return long.select(*ids, F.substring("label", 3, 4).cast("int").alias("year"),
                       parse_decimal(F.col("text")).alias("value"))


def _known(value: Column, pos: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(pos.alias("pos"), value.alias("v")))


def gap_neighbours(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   value_col: str = "value") -> DataFrame:
    """Add ``pos`` and the nearest known value before (``prev``) and after (``next``).

    Both neighbours come from running frames that end at the current row (the
    "after" one over a descending order), which stay linear in group size.
    """
    asc = Window.partitionBy(*group_cols).orderBy(F.col(order_col).asc())
    desc = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    run_asc = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_desc = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_pos = df.withColumn("pos", F.row_number().over(asc))
    known = _known(F.col(value_col), F.col("pos"))
    return (with_pos.withColumn("prev", F.last(known, ignorenulls=True).over(run_asc))
            .withColumn("next", F.last(known, ignorenulls=True).over(run_desc)))


def interpolate_linear(df: DataFrame, group_cols: Sequence[str], order_col: str,
                       value_col: str = "value", status_col: str | None = None) -> DataFrame:
    """Fill gaps within each group, ordered by ``order_col``.

    Interior gaps are filled linearly *by row position* between the nearest
    known values; leading and trailing gaps take the nearest known value; a
    group with no value stays null. Known values never change. With
    ``status_col`` a column tells how each cell was filled: ``observed``,
    ``interpolated``, ``edge_filled`` or ``missing``.
    """
    n = gap_neighbours(df, group_cols, order_col, value_col)
    p, q, v, pos = F.col("prev"), F.col("next"), F.col(value_col), F.col("pos")
    line = p["v"] + (q["v"] - p["v"]) * (pos - p["pos"]) / (q["pos"] - p["pos"])
    filled = F.coalesce(v, line, p["v"], q["v"])
    out = n
    if status_col:
        out = out.withColumn(
            status_col,
            F.when(v.isNotNull(), "observed")
            .when(p.isNotNull() & q.isNotNull(), "interpolated")
            .when(p.isNotNull() | q.isNotNull(), "edge_filled")
            .otherwise("missing"))
    return out.withColumn(value_col, filled).drop("pos", "prev", "next")


def fill_edges(df: DataFrame, group_cols: Sequence[str], order_col: str,
               value_col: str = "value") -> DataFrame:
    """Fill each null from the next known value, else from the previous one."""
    n = gap_neighbours(df, group_cols, order_col, value_col)
    return (n.withColumn(value_col, F.coalesce(F.col(value_col), F.col("next")["v"],
                                               F.col("prev")["v"]))
            .drop("pos", "prev", "next"))


def countries_in_use(clean: DataFrame, airports: DataFrame, alpha3: DataFrame) -> DataFrame:
    """Distinct alpha-3 codes of the countries at either end of any fact.

    Codes are reduced to distinct values on the map side before they meet the
    small airport and country tables.
    """
    codes = (clean.select(F.explode(F.array("usg_apt", "fg_apt")).alias("code"))
             .where(F.col("code").isNotNull()).distinct())
    apt = airports.select("iata_code", "iso_country").where(F.col("iata_code").isNotNull())
    return (codes.join(apt, codes["code"] == apt["iata_code"])
            .join(alpha3, F.col("iso_country") == alpha3["alpha2"])
            .select(F.col("alpha3").alias("economy")).distinct())


def scoped_indicators(feed: DataFrame, economies: DataFrame, first_year: Column,
                      last_year: Column, series: Sequence[str] = INDICATOR_CODES) -> DataFrame:
    """Long indicator values of the economies and years in scope.

    Scoping comes before gap filling, so values outside the years the facts use
    never contribute to a fill.
    """
    rows = read_indicators(feed, series)
    rows = rows.join(economies, "economy", "left_semi")
    long = unpivot_indicators(rows)
    return long.where(F.col("year").between(first_year, last_year))


def filled_indicators(feed: DataFrame, economies: DataFrame, first_year: Column,
                      last_year: Column, with_status: bool = False) -> DataFrame:
    """Scoped values with each feed row's gaps filled (see :func:`interpolate_linear`)."""
    long = scoped_indicators(feed, economies, first_year, last_year)
    return interpolate_linear(long, ["row_id"], "year",
                              status_col="status" if with_status else None)


def pivot_indicators(long: DataFrame) -> DataFrame:
    """One row per (economy, year), one column per indicator, in catalogue order.

    Repeated (economy, series) rows are averaged per year; a row whose ten
    indicators are all null is dropped. The pivot is written as conditional
    aggregation so that every indicator column exists even if the feed lacks it.
    """
    aggs = [F.avg(F.when(F.col("series") == code, F.col("value"))).alias(name)
            for code, name in INDICATORS]
    wide = long.groupBy("economy", "year").agg(*aggs)
    any_value = F.coalesce(*[F.col(name) for _, name in INDICATORS]).isNotNull()
    return wide.where(any_value)


def indicator_panel(feed: DataFrame, clean: DataFrame, airports: DataFrame,
                    alpha3: DataFrame) -> DataFrame:
    """Gap-filled (economy, year) panel for the countries and years the facts use."""
    economies = countries_in_use(clean, airports, alpha3)
    lo, hi = year_bounds(clean)
    return pivot_indicators(filled_indicators(feed, economies, lo, hi))


def year_bounds(clean: DataFrame) -> tuple[Column, Column]:
    """First and last fact year, from one aggregation, as literal columns."""
    lo, hi = clean.agg(F.min("year"), F.max("year")).first()
    return F.lit(lo), F.lit(hi)


_STATUS_ORDER = ["observed", "interpolated", "edge_filled", "missing"]


def interpolation_audit(feed: DataFrame, clean: DataFrame, airports: DataFrame,
                        alpha3: DataFrame) -> DataFrame:
    """How each in-scope (economy, series, year) cell of the panel was filled.

    With repeated feed rows the best status any row has wins (observed, then
    interpolated, then edge-filled, then missing); ``value`` is the panel value.
    """
    economies = countries_in_use(clean, airports, alpha3)
    lo, hi = year_bounds(clean)
    filled = filled_indicators(feed, economies, lo, hi, with_status=True)
    rank = F.array_position(F.array(*[F.lit(s) for s in _STATUS_ORDER]), F.col("status"))
    out = filled.groupBy("economy", "series", "year").agg(
        F.min(rank).alias("r"), F.avg("value").alias("value"))
    return out.select("economy", "series", "year",
                      F.element_at(F.array(*[F.lit(s) for s in _STATUS_ORDER]),
                                   F.col("r").cast("int")).alias("status"),
                      "value")


def indicator_coverage(feed: DataFrame, series: Sequence[str] = INDICATOR_CODES) -> DataFrame:
    """Per series and feed year: economies with a row, and with a published value."""
    long = unpivot_indicators(read_indicators(feed, series), row_id=False)
    out = long.groupBy("series", "year").agg(
        F.count_distinct("economy").alias("economies"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("economy")))
        .alias("with_value"))
    return out.withColumn("share", F.when(F.col("economies") > 0,
                                          F.col("with_value") / F.col("economies")))


def filled_feed(feed: DataFrame, series: Sequence[str] = INDICATOR_CODES) -> DataFrame:
    """Every (economy, series, year) of the feed, filled backward then forward.

    Exact repeats of a feed row count once; other repeated (economy, series)
    rows are averaged per year. Known values never change and an all-null
    series stays null.
    """
    long = unpivot_indicators(read_indicators(feed, series), row_id=True)
    averaged = long.groupBy("economy", "series", "year").agg(F.avg("value").alias("value"))
    return fill_edges(averaged, ["economy", "series"], "year").select(
        "economy", "series", "year", "value")
