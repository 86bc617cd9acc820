"""Readers. Every reader declares its schema instead of inferring it, so a
dirty value can never change a column's type and a ``year=`` folder is read as
the text it was written from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paxflow.schemas import FUEL_SERIES, INDICATOR_CODES, RAW_ROUTE_MONTHS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_route_months(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw monthly extract with its declared all-text schema."""
    return spark.read.schema(RAW_ROUTE_MONTHS).parquet(path)


def read_flight_extracts(spark: SparkSession, paths: Sequence[str] | str,
                         multi_line: bool = False,
                         schema: T.StructType = RAW_ROUTE_MONTHS) -> DataFrame:
    """Read landed extract batches of JSON records.

    Fields missing from a record become null; fields outside the declared
    schema are ignored. ``multi_line`` reads files that hold one JSON array.
    Batches are appended by column name, duplicates kept.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.schema(schema)
            .option("multiLine", multi_line)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(paths))


def read_dimension_csv(spark: SparkSession, path: str,
                       columns: dict[str, str]) -> DataFrame:
    """Read a CSV reference file by header name.

    Only an empty field is null, so text such as the country code ``NA`` is
    kept. Doubled quotes inside quoted fields are unescaped. ``columns`` maps
    the wanted header names to Spark SQL types; they are cast by name, never by
    position.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("nullValue", "").option("emptyValue", None)
           .option("inferSchema", False).csv(path))
    return raw.select([F.col(f"`{c}`").cast(t).alias(c) for c, t in columns.items()])


def read_price_series(prices: DataFrame, series_id: str = FUEL_SERIES) -> DataFrame:
    """One monthly price series as ``(date, jet_fuel_price)``.

    A table without a ``series_id`` column is taken to hold a single series.
    """
    if "series_id" in prices.columns:
        prices = prices.where(F.col("series_id") == series_id)
    return prices.select(F.col("period").alias("date"),
                         F.col("price").cast("double").alias("jet_fuel_price"))


def read_indicators(feed: DataFrame, series: Sequence[str] = INDICATOR_CODES) -> DataFrame:
    """The rows of the wanted indicator series, label columns dropped.

    A feed that carries both ``series`` and a label column differing only in
    case is renamed by position first, so the code column stays addressable.
    """
    names = feed.columns
    lowered = [c.lower() for c in names]
    if len(set(lowered)) != len(lowered):
        fixed, seen = [], set()
        for c in names:
            key = c.lower()
            fixed.append(c if key not in seen else f"{c}_label")
            seen.add(key)
        feed = feed.toDF(*fixed)
    year_cols = [c for c in feed.columns if c.startswith("YR") and c[2:].isdigit()]
    return (feed.where(F.col("series").isin(list(series)))
            .select("economy", "series", *year_cols))


def indicator_year_columns(feed: DataFrame) -> list[str]:
    """The ``YR<yyyy>`` columns of a wide indicator feed, in year order."""
    cols = [c for c in feed.columns if c.startswith("YR") and c[2:].isdigit()]
    return sorted(cols, key=lambda c: int(c[2:]))
