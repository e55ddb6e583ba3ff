"""Schema-generic column operations: drop, rename, derive, cast, fill, map."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from starforge.functions.text import strip_unicode, trim_spaces


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns; naming a column that does not exist is an error."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(exprs))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Plain casts; a fraction cast to an integer truncates toward zero."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def assignment_cast(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast as a database does when storing rows: fractions round half away from zero into integers.

    Columns are matched by name and returned in the schema's order.
    """
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        src = df.schema[field.name].dataType
        if field.dataType.typeName() in ("integer", "long", "short") and src.typeName() in ("decimal", "double", "float"):
            expr = F.round(c, 0).cast(field.dataType)
        elif field.dataType.typeName() == "string" and src.typeName() != "string":
            expr = c.cast("string")
        else:
            expr = c.cast(field.dataType)
        out.append(expr.alias(field.name))
    return df.select(out)


def apply_defaults(df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Add the schema's missing columns with their default (or null); present columns keep their values."""
    defaults = dict(defaults or {})
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name, F.lit(None))
            cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(cols)


def map_columns(df: DataFrame, cols: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply a column function to the named columns."""
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def map_cells(df: DataFrame, fn: Callable[[Column], Column], types: tuple[type[DataType], ...]) -> DataFrame:
    """Apply a column function to every column whose type is one of ``types``; one projection."""
    return df.select(
        [fn(F.col(f.name)).alias(f.name) if isinstance(f.dataType, types) else F.col(f.name) for f in df.schema.fields]
    )


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip edge Unicode whitespace from every string cell; other cells are untouched."""
    return map_cells(df, strip_unicode, (StringType,))


def trim_columns(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Strip U+0020 spaces from the edges of the named (default: all string) columns."""
    if cols is None:
        return map_cells(df, trim_spaces, (StringType,))
    return map_columns(df, cols, trim_spaces)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
