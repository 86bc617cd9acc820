"""Code decoding and the passenger measure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_carrier_group(c: Column) -> Column:
    """``'1'`` is a US carrier (Domestic), ``'0'`` a foreign one; else null."""
    return F.when(c == "1", "Domestic").when(c == "0", "Foreign")


def passengers_sum(c: Column | str = "total") -> Column:
    """Sum of a count column, nulls ignored, 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))
