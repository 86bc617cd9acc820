"""Typing and correcting the raw monthly extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions import decode_carrier_group, month_start
from paxflow.functions.numbers import parse_decimal, whole_value
from paxflow.operators.corrections import apply_corrections

_WHOLE = {
    "year": "int", "month": "int", "usg_apt_id": "bigint", "usg_wac": "bigint",
    "fg_apt_id": "bigint", "fg_wac": "bigint", "airlineid": "bigint",
    "scheduled": "bigint", "charter": "bigint", "total": "bigint",
}


def parsed_numbers(raw: DataFrame, columns=tuple(_WHOLE)) -> DataFrame:
    """Add ``__d_<col>``, the DOUBLE read of each numeric text column.

    The text of each column is matched once per row, however often its value is used.
    Spark would copy the matching into every filter that a query puts on a parsed column,
    but it moves no filter below columns of which one depends on a random number. The year,
    which nearly all queries use, does so in name only: no random number is negative.
    """
    parsed = {c: parse_decimal(c) for c in columns}
    parsed["year"] = F.coalesce(parse_decimal("year"), F.when(F.rand(0) == -1.0, F.lit(0.0)))
    return raw.select("*", *[parsed[c].alias(f"__d_{c}") for c in columns])


def type_route_months(raw: DataFrame) -> DataFrame:
    """Parse numbers, decode the carrier group and set the month date.

    The delivered ``data_dte`` text is ignored: the date is always the first day
    of the parsed (year, month). Codes and ``loaded_at`` pass unchanged.
    """
    parsed = parsed_numbers(raw)
    cols = {c: whole_value(F.col(f"__d_{c}"), t).alias(c) for c, t in _WHOLE.items()}
    typed = parsed.select(
        cols["year"], cols["month"], cols["usg_apt_id"], F.col("usg_apt"), cols["usg_wac"],
        cols["fg_apt_id"], F.col("fg_apt"), cols["fg_wac"], cols["airlineid"], F.col("carrier"),
        decode_carrier_group(F.col("carriergroup")).alias("carriergroup"),
        cols["scheduled"], cols["charter"], cols["total"], F.col("loaded_at"))
    return typed.select(
        "year", "month", month_start(F.col("year"), F.col("month")).alias("data_dte"),
        *[c for c in typed.columns if c not in ("year", "month")])


def clean_flights(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """Raw extract rows to typed, corrected facts; one output row per input row.

    ``mapping`` is :func:`paxflow.operators.corrections.correction_mapping`.
    Everything is row-local (parsing plus two joins with a tiny table), so the
    plan has no shuffle and scales with the number of input files.
    """
    return apply_corrections(type_route_months(raw), mapping)
