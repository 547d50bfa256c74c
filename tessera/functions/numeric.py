"""Exact decimal arithmetic helpers for metric values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.schema import VALUE_TYPE


def to_value(x: Column) -> Column:
    """Round half away from zero to 4 places as ``decimal(20,4)``."""
    return F.round(x, 4).cast(VALUE_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to 4 places.

    Both sides are cast so that Spark keeps 18 fractional digits before the final rounding,
    which avoids rounding twice. A zero or null denominator gives null.
    """
    num = numerator.cast("decimal(24,4)")
    den = F.nullif(denominator, F.lit(0)).cast("decimal(19,0)")
    return to_value(num / den)


def round_half_up_long(x: Column) -> Column:
    """Round half away from zero to an integer, as bigint."""
    return F.round(x, 0).cast("long")


def round_half_even_long(x: Column) -> Column:
    """Round half to even to an integer, as bigint."""
    return F.bround(x, 0).cast("long")
