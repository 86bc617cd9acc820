"""Column expressions shared by the operators. All run inside the JVM."""

from paxflow.functions.calendar import month_start, require_not_null
from paxflow.functions.codes import decode_carrier_group, passengers_sum
from paxflow.functions.geo import great_circle_km
from paxflow.functions.numbers import parse_decimal, parse_whole

__all__ = [
    "decode_carrier_group", "great_circle_km", "month_start", "parse_decimal",
    "parse_whole", "passengers_sum", "require_not_null",
]
