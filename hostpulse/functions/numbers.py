"""Strict text-to-number parsing for log fields.

Spark's casts trim white space and accept forms such as ``Infinity`` or
``1d``; log fields must instead be plain decimal text, so each cast is guarded
by a pattern and yields NULL for anything else (or out of range)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostpulse.functions._cols import as_col

# Optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def int_or_null(text: Column | str) -> Column:
    t = as_col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def long_or_null(text: Column | str) -> Column:
    t = as_col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def double_or_null(text: Column | str) -> Column:
    t = as_col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
