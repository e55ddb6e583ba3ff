"""Exact medians of groups of any size.

Rows are numbered in order of group and value over range partitions, so that a
group holding most of the rows is spread over many tasks. The median is then
looked up at the numbers in the middle of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import assign_keys
from starforge.session import materialize


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, out_col: str = "median") -> DataFrame:
    """One row per group: ``keys``, ``rows`` and the median of its values (the mean of the middle two of an even number).

    Null values are ignored; null keys form groups of their own.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    # A last order by chance deals equal values over several partitions.
    numbered = materialize(assign_keys(rows.withColumn("_spread", F.rand(1)), [*keys, "_value", "_spread"], "_place"))
    groups = numbered.groupBy(*keys).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("rows"))
    middle = F.expr("explode(array(_first + (rows - 1) div 2, _first + rows div 2))").alias("_place")
    values = numbered.select("_place", "_value")
    return groups.select(*keys, "rows", middle).join(values, "_place").groupBy(*keys, "rows").agg(F.avg("_value").alias(out_col))
