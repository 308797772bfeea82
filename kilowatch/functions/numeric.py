"""Numeric text and NULL handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text as a float parser accepts it: optional sign, digits with an optional fraction
# and exponent, or inf / infinity / nan in any case, with surrounding white space. Spark's own
# cast is wider (it takes 1d, 0x1p3), so casts are guarded by this pattern.
NUMBER_TEXT = (
    r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity|nan))\s*$"
)


def to_number(text: Column) -> Column:
    """Decimal text to a double; NULL for text that is not a number (ND, -, 12,5, free text)."""
    return F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL; infinities and ordinary values are unchanged."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite(c: Column) -> Column:
    """Neither NULL nor NaN nor infinite."""
    return F.coalesce(F.abs(c) < float("inf"), F.lit(False))  # NaN is above infinity here
