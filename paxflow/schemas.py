"""Declared schemas, column orders and the indicator catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "array<int>": T.ArrayType(T.IntegerType()),
}


def columns(names_and_types: str) -> T.StructType:
    """A schema from ``name type, name type``; needs no running session."""
    pairs = [c.split() for c in names_and_types.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in pairs])


# Columns of the raw monthly extract, in delivery order. Every field but
# loaded_at is text exactly as delivered.
RAW_TEXT_COLUMNS = [
    "year", "month", "data_dte", "usg_apt_id", "usg_apt", "usg_wac", "fg_apt_id",
    "fg_apt", "fg_wac", "airlineid", "carrier", "carriergroup", "scheduled",
    "charter", "total",
]

RAW_ROUTE_MONTHS = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

# Typed columns of the cleaned facts and their Spark types.
CLEAN_TYPES = [
    ("year", "int"), ("month", "int"), ("data_dte", "date"),
    ("usg_apt_id", "bigint"), ("usg_apt", "string"), ("usg_wac", "bigint"),
    ("fg_apt_id", "bigint"), ("fg_apt", "string"), ("fg_wac", "bigint"),
    ("airlineid", "bigint"), ("carrier", "string"), ("carriergroup", "string"),
    ("scheduled", "bigint"), ("charter", "bigint"), ("total", "bigint"),
    ("loaded_at", "timestamp_ntz"),
]
CLEAN_COLUMNS = [c for c, _ in CLEAN_TYPES]

# Natural key of a route-month report: one carrier between two airports in one month.
ROUTE_MONTH_KEY = ["year", "month", "usg_apt_id", "fg_apt_id", "airlineid"]

# Airport attributes each route end gains, in output order.
AIRPORT_ATTRIBUTES = [
    "airport_name", "airport_type", "country_name", "latitude_deg", "longitude_deg",
    "elevation_ft", "continent", "iso_country", "iso_region", "municipality",
]

# The ten annual country indicators: (series code in the feed, column name).
INDICATORS = [
    ("SP.POP.TOTL", "population"),
    ("NY.GDP.MKTP.CD", "gdp"),
    ("NY.GDP.PCAP.CD", "gdp_per_capita"),
    ("TG.VAL.TOTL.GD.ZS", "trade_pct_gdp"),
    ("ST.INT.ARVL", "tourism_arrivals"),
    ("FP.CPI.TOTL.ZG", "inflation_cp"),
    ("IS.AIR.DPRT", "air_departures"),
    ("PA.NUS.FCRF", "USD_exchange_rate"),
    ("BM.TRF.PWKR.CD.DT", "remittances_paid"),
    ("BX.TRF.PWKR.CD.DT", "remittances_received"),
]
INDICATOR_CODES = [code for code, _ in INDICATORS]
INDICATOR_NAMES = [name for _, name in INDICATORS]

# Monthly jet fuel spot price series joined onto the facts (US Gulf Coast).
FUEL_SERIES = "JETF.GULF.SPOT.M"

ROLES = ("usg", "fg")

ENRICHED_COLUMNS = (
    CLEAN_COLUMNS
    + [f"usg_{a}" for a in AIRPORT_ATTRIBUTES]
    + [f"fg_{a}" for a in AIRPORT_ATTRIBUTES]
    + ["usg_iso_country_alpha3", "fg_iso_country_alpha3"]
    + [f"usg_{n}" for n in INDICATOR_NAMES]
    + [f"fg_{n}" for n in INDICATOR_NAMES]
    + ["jet_fuel_price"]
)
