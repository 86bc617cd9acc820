"""Readers for the landed tables and writers for the produced ones."""

from paxflow.sources.readers import (
    read_dimension_csv, read_flight_extracts, read_indicators, read_price_series,
    read_route_months, read_table,
)

__all__ = [
    "read_dimension_csv", "read_flight_extracts", "read_indicators",
    "read_price_series", "read_route_months", "read_table",
]
