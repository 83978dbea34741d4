"""Number parsing and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the feeds write it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent such as E-05.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def finite_or_null(value: Column) -> Column:
    """The value when it is a finite double, else null (NaN and +-Infinity drop)."""
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def nan_to_null(value: Column) -> Column:
    """Treat NaN as missing.  Spark orders NaN above every number, so without
    this a NaN would win every maximum and pass every lower threshold."""
    return F.when(~F.isnan(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse text written as a decimal number; null for anything else.

    NaN, Infinity, empty text and stray characters give null; a value too
    large for a double (which would parse as Infinity) gives null as well.
    """
    parsed = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return finite_or_null(parsed)


def threshold_label(value: Column, threshold: float, above: str, below: str, inclusive: bool = True) -> Column:
    """``above`` when the value reaches the threshold (``>=``, or ``>`` when
    not ``inclusive``), ``below`` otherwise; null stays null."""
    passes = value >= threshold if inclusive else value > threshold
    return F.when(passes, F.lit(above)).when(value.isNotNull(), F.lit(below))
