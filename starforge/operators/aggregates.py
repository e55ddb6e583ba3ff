"""Grouped aggregates used by the warehouse and its reports.

All are declarative aggregates, so Spark combines them map-side before the
shuffle; a group holding most of the rows is reduced on every task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT`` on some columns; nulls compare equal."""
    return df.select(*cols).distinct()


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """One column's distinct values, null included (no order is kept)."""
    return df.select(col).distinct()


def group_extremes(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Smallest and largest value of each column per group: ``min_<c>``, ``max_<c>``."""
    aggs = [F.min(c).alias(f"min_{c}") for c in cols] + [F.max(c).alias(f"max_{c}") for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def group_mean(df: DataFrame, keys: Sequence[str], col: str, out: str = "mean") -> DataFrame:
    """Exact mean per group; a decimal column keeps a decimal result."""
    return df.groupBy(*keys).agg(F.avg(col).alias(out))


def count_where(df: DataFrame, keys: Sequence[str], cond: Column, out: str = "count") -> DataFrame:
    """Rows per group where ``cond`` holds; a null condition counts as false."""
    return df.groupBy(*keys).agg(F.count_if(F.coalesce(cond, F.lit(False))).alias(out))
