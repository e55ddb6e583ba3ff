"""The two integer casts of the warehouse, and other numeric helpers.

A plain cast truncates toward zero (2.5 -> 2), as pandas ``astype(int)`` does;
storing a number into an integer column of the database rounds half away
from zero (2.5 -> 3, -2.5 -> -3).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._util import as_col


def truncate_int(c) -> Column:
    """Cast to int, truncating toward zero."""
    return as_col(c).cast("int")


def round_int(c) -> Column:
    """Round half away from zero, then cast to int (2.5 -> 3, -2.5 -> -3)."""
    return F.round(as_col(c), 0).cast("int")


def to_decimal(c, precision: int, scale: int) -> Column:
    """Cast to a decimal, rounding half up at the scale; null when it does not fit."""
    return as_col(c).try_cast(f"decimal({precision},{scale})")


def nan_to_null(c) -> Column:
    """Spark keeps NaN as a value; the feeds treat it as missing."""
    col = as_col(c)
    return F.when(~F.isnan(col), col)


def zero_to_null(c) -> Column:
    """Null for a numeric zero, the value otherwise."""
    return F.nullif(as_col(c), F.lit(0))
