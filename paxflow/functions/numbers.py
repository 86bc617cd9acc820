"""Parsing of numbers delivered as text.

Text is trimmed of blanks and must then read as an optional sign, digits, an
optional fraction and an optional exponent. Anything else (``''``, ``'n/a'``,
``'NaN'``, ``'1,200'``, ``'12d'``) is null rather than an error, so dirty rows
survive and can be counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_LIMITS = {"int": 2.0 ** 31, "bigint": 2.0 ** 63}


def parse_decimal(c: Column | str) -> Column:
    """Decimal text to DOUBLE; unreadable text gives null."""
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_whole(c: Column | str, to: str = "bigint") -> Column:
    """Text holding a whole number to INT or BIGINT.

    ``'12.0'`` is 12 and ``'1e3'`` is 1000, but a fraction such as ``'2.5'`` or a
    value outside the target type is null, never truncated or wrapped.
    """
    return whole_value(parse_decimal(c), to)


def whole_value(value: Column, to: str = "bigint") -> Column:
    """A parsed DOUBLE narrowed to INT or BIGINT when it is a whole number in range.

    Apply it to a column already holding :func:`parse_decimal`'s result, so the
    text is matched once per row however often the number is used.
    """
    limit = _LIMITS[to]
    ok = (value == F.floor(value)) & (value < limit) & (value >= -limit)
    return F.when(ok, value.cast(to))
