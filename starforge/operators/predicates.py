"""Row filters with the null rules the warehouse relies on.

Four null rules meet here: nulls are equal in DISTINCT and EXCEPT, never
match in joins and IN, pass a pandas ``!=`` filter, and fail a SQL ``<>``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def any_null(cols: Iterable[str]) -> Column:
    """True when any of the columns is null."""
    exprs = [F.col(c).isNull() for c in cols]
    return reduce(lambda a, b: a | b, exprs, F.lit(False))


def filter_not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Remove rows equal to a sentinel value, keeping nulls (pandas ``!=`` semantics)."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(value)))


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keep rows equal to every given value (ANDed SQL equality; null never matches)."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in values.items()], F.lit(True))
    return df.filter(cond)


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows having a null in at least one column."""
    return df.filter(any_null(df.columns))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows having a null in any column."""
    return df.filter(~any_null(df.columns))


def zero_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Null every numeric zero (default: all numeric columns); text such as '0' is kept."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in cols})


def attributes_changed(left: str, right: str, cols: Iterable[str]) -> Column:
    """True when any attribute differs between two aliased sides, null equal to null."""
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    return reduce(lambda a, b: a | b, diffs, F.lit(False))
