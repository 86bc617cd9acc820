"""Access to the input tables of one data folder and the shared derived tables.

:class:`FlightData` reads the landed tables from a folder of Parquet tables and
builds the cleaned facts, the dimensions, the indicator panel and the enriched
table on demand, each at most once per instance.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paxflow.operators import cleaning, corrections, dimensions, enrich, panel
from paxflow.schemas import ROLES
from paxflow.session import materialize
from paxflow.sources.readers import read_route_months, read_table, table_path


class FlightData:
    """The route tables of ``data_dir`` and everything derived from them.

    Create one for each query: tables are read when the query runs, so rows that
    landed since the last query count.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    # -- landed tables -----------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        """The raw monthly extract with its declared all-text schema."""
        return read_route_months(self.spark, table_path(self.data_dir, "route_months"))

    @cached_property
    def fixes(self) -> DataFrame:
        return self.table("code_fixes")

    @cached_property
    def gateways(self) -> DataFrame:
        return self.table("gateways")

    @cached_property
    def movements(self) -> DataFrame:
        return self.table("movements")

    @cached_property
    def aircraft(self) -> DataFrame:
        return self.table("aircraft")

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("indicator_feed")

    @cached_property
    def fuel_prices(self) -> DataFrame:
        return self.table("fuel_prices")

    # -- dimensions ----------------------------------------------------------
    @cached_property
    def mapping(self) -> DataFrame:
        """Final code per retired code."""
        return corrections.correction_mapping(self.fixes)

    @cached_property
    def airports(self) -> DataFrame:
        return dimensions.airport_lookup(self.gateways, self.table("country_names"))

    @cached_property
    def alpha3(self) -> DataFrame:
        return dimensions.alpha3_lookup(self.table("country_codes"))

    @cached_property
    def fuel_annual(self) -> DataFrame:
        return enrich.annual_fuel_price(self.fuel_prices)

    # -- facts ---------------------------------------------------------------
    def clean_from(self, raw: DataFrame) -> DataFrame:
        return cleaning.clean_flights(raw, self.mapping)

    @cached_property
    def clean(self) -> DataFrame:
        """Typed, corrected facts; one row per raw row. Each query parses only the
        columns it uses."""
        return self.clean_from(self.raw)

    def panel_for(self, clean: DataFrame) -> DataFrame:
        """Indicator panel scoped to ``clean``, written once to the shared folder."""
        built = panel.indicator_panel(self.feed, clean, self.airports, self.alpha3)
        return materialize(built, "indicator-panel")

    @cached_property
    def panel(self) -> DataFrame:
        return self.panel_for(self.clean)

    def enriched_from(self, clean: DataFrame, panel_table: DataFrame | None = None) -> DataFrame:
        p = self.panel_for(clean) if panel_table is None else panel_table
        return enrich.enrich(clean, self.airports, self.alpha3, p, self.fuel_annual)

    @cached_property
    def enriched(self) -> DataFrame:
        """The full analytic table (all 59 columns)."""
        return self.enriched_from(self.clean, self.panel)

    def with_airports(self, attributes: Sequence[str] = ("continent",),
                      clean: DataFrame | None = None) -> DataFrame:
        """Facts with the named airport attributes of both route ends.

        The indicator, alpha-3 and fuel joins of the enriched table are on
        unique keys and never change its rows, while the two airport joins can
        (a code on k airports gives k rows). Joining both airport roles with
        just the needed attributes therefore yields exactly the enriched
        table's rows for those columns, without building the panel.
        """
        base = self.clean if clean is None else clean
        return enrich.attach_airports(base, self.airports, roles=ROLES,
                                      attributes=list(attributes))

    def with_countries(self, attributes: Sequence[str] = ("continent", "iso_country"),
                       clean: DataFrame | None = None) -> DataFrame:
        """Facts with airport attributes and both ends' alpha-3 codes."""
        attrs = list(dict.fromkeys([*attributes, "iso_country"]))
        return enrich.attach_alpha3(self.with_airports(attrs, clean=clean), self.alpha3)

