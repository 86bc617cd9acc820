"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: Column, month: Column) -> Column:
    """First day of (year, month); null when either is null or out of range."""
    valid = year.between(1, 9999) & month.between(1, 12)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def require_not_null(c: Column, message: str) -> Column:
    """Pass ``c`` through, failing the job on the first null value."""
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)
