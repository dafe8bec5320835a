"""Column-level building blocks: time buckets, bound parsing, strict number
parsing and service-id extraction. All are built-in Spark SQL expressions, so
they stay inside whole-stage code generation."""
from hostpulse.functions.numbers import double_or_null, int_or_null, long_or_null
from hostpulse.functions.time import (
    floor_to,
    minute_start,
    parse_bound,
    parse_dmy_hm,
    resolve_range,
)

__all__ = [
    "double_or_null",
    "floor_to",
    "int_or_null",
    "long_or_null",
    "minute_start",
    "parse_bound",
    "parse_dmy_hm",
    "resolve_range",
]
