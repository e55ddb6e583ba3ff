"""Table profiles: shape, schema, nulls, domains and whitespace, as DataFrames.

Every profile is one pass over the table: per-column measures are computed
in a single aggregation, and value listings unpivot all columns at once
before one grouped count. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starforge.functions.text import has_edge_whitespace, strip_unicode
from starforge.operators.predicates import any_null


def _unpivot_measures(df: DataFrame, measures: dict[str, Column], name: str) -> DataFrame:
    """One aggregation row with a measure per column, turned into (column_name, name) rows."""
    row = df.agg(*[m.alias(c) for c, m in measures.items()])
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias(name)) for c in measures])
    )
    return row.select(stack.alias("_s")).select("_s.column_name", f"_s.{name}")


def profile_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row and column counts: (table_name, rows, columns)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Null count per column: (column_name, nulls)."""
    return _unpivot_measures(df, {c: F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns}, "nulls")


def profile_schema(df: DataFrame) -> DataFrame:
    """Type, 1-based position and non-null count per column (NaN counts as a value)."""
    counts = _unpivot_measures(df, {c: F.count(F.col(f"`{c}`")) for c in df.columns}, "non_null")
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "column_name string, position int, data_type string",
    )
    return meta.join(counts, "column_name").select("column_name", "position", "data_type", "non_null")


def profile_whitespace(df: DataFrame) -> DataFrame:
    """Per column, values starting or ending with Unicode whitespace; non-text columns give 0."""
    measures = {}
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        measures[f.name] = F.count_if(has_edge_whitespace(c)) if isinstance(f.dataType, StringType) else F.lit(0)
    return _unpivot_measures(df, measures, "edge_values")


def inner_space_counts(df: DataFrame) -> DataFrame:
    """Per column, text cells that still contain a space after stripping edge whitespace."""
    measures = {}
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            measures[f.name] = F.count_if(F.coalesce(strip_unicode(c).contains(" "), F.lit(False)))
        else:
            measures[f.name] = F.lit(0)
    return _unpivot_measures(df, measures, "cells")


def _timestamp_text(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus the fraction with trailing zeros removed, if any."""
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    fraction = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
    return F.when(fraction == "", base).otherwise(F.concat(base, F.lit("."), fraction))


def as_text(c: Column, dtype) -> Column:
    """A value as display text: plain integers, doubles with '.0' when whole, trimmed timestamps."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return _timestamp_text(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.cast("string")
    return c.cast("string")


def unpivot_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Every cell as (column_name, value text), one row per input row and column."""
    cols = list(cols or df.columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), as_text(F.col(f"`{c}`"), fields[c]).alias("value")) for c in cols]
    )
    return df.select(F.explode(cells).alias("_c")).select("_c.column_name", "_c.value")


def profile_domains(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct values per column with their row counts: (column_name, value, rows)."""
    return unpivot_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def profile_incomplete_rows(df: DataFrame) -> DataFrame:
    """Distinct values of every column but the first among rows having any null."""
    incomplete = df.filter(any_null(df.columns))
    return unpivot_values(incomplete, df.columns[1:]).distinct()


# HyperLogLog sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct(col: Column, lg_k: int = HLL_LG_K) -> Column:
    """Distinct non-null values estimated by a mergeable HLL sketch (compact, combined map-side).

    The sketch takes integers and text; other types are compared by their text.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def _sketchable(c: Column, dtype) -> Column:
    if isinstance(dtype, (StringType,)) or dtype.typeName() in ("long", "integer"):
        return c
    return as_text(c, dtype)


def approx_profile(df: DataFrame) -> DataFrame:
    """Exact null counts and sketch-based distinct estimates per column, in one aggregation."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        aggs.append(F.struct(F.count_if(col.isNull()).cast("bigint").alias("nulls"),
                             F.coalesce(approx_distinct(_sketchable(col, fields[c])), F.lit(0.0)).alias("distinct_estimate")).alias(c))
    row = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("m")) for c in df.columns]))
    return row.select(stack.alias("_s")).select("_s.column_name", "_s.m.nulls", "_s.m.distinct_estimate")


def per_table(tables: dict[str, DataFrame], fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a per-table profile over several tables and stack the results with a table_name column."""
    parts = [fn(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
