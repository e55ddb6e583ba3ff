"""Key and type checks that replace the database's constraints, plus duplicate handling.

Each check returns a DataFrame of problems (empty when the data is clean);
``require_empty`` turns a check into a gate that stops a publish step.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructType

from starforge.operators.predicates import any_null


class IntegrityError(RuntimeError):
    """A key or reference check found problems."""


def duplicate_groups(df: DataFrame, cols: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Key values held by more than one row (``HAVING COUNT(*) > 1``); nulls group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def delete_duplicated(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The ``cols`` of all rows that occur once; every copy of a repeated row is removed.

    Rows with a null in ``cols`` are never removed, as a tuple ``IN`` is never
    true on null; each of their copies stays. One aggregation tells all this,
    combined before the shuffle, so a row repeated very often is no hot key.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).filter((F.col("_copies") == 1) | any_null(cols))
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*cols)


def check_primary_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Null or repeated key values: (table_name, key_value, problem, copies)."""
    grouped = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("copies"))
    problems = grouped.filter(F.col("_k").isNull() | (F.col("copies") > 1))
    return problems.select(
        F.lit(table_name).alias("table_name"),
        F.col("_k").cast("string").alias("key_value"),
        F.when(F.col("_k").isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("problem"),
        F.col("copies").cast("bigint").alias("copies"),
    )


def check_foreign_key(child: DataFrame, child_table: str, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-null child values with no parent key: (child_table, child_column, value, rows)."""
    values = child.filter(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_v")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = parent.select(F.col(parent_col).alias("_pk"))
    orphans = values.join(keys, F.col("_v") == F.col("_pk"), "left_anti")
    return orphans.select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_col).alias("child_column"),
        F.col("_v").cast("bigint").alias("value"),
        F.col("rows").cast("bigint"),
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def require_empty(problems: DataFrame, what: str) -> None:
    """Raise when a check found anything (reads at most one row)."""
    if problems.take(1):
        raise IntegrityError(f"{what} failed")


def type_violations(df: DataFrame, schema: StructType, key: str, max_text: int) -> DataFrame:
    """Values that a typed table cannot hold: too-long text and decimal overflow.

    Returns (key, column_name, problem, value_length); length counts code points.
    """
    found = []
    for field in schema.fields:
        if field.name not in df.columns or field.name == key:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            bad, problem, length = F.length(c) > max_text, "too_long", F.length(c).cast("int")
        elif isinstance(field.dataType, DecimalType):
            limit = 10 ** (field.dataType.precision - field.dataType.scale)
            bad = F.abs(F.round(c.cast("double"), field.dataType.scale)) >= F.lit(limit)
            problem, length = "overflow", F.lit(None).cast("int")
        else:
            continue
        row = F.struct(F.lit(field.name).alias("column_name"), F.lit(problem).alias("problem"), length.alias("value_length"))
        found.append(F.when(bad, row))
    return df.select(key, F.inline(F.array_compact(F.array(*found))))


def fits_types(schema: StructType, max_text: int, cols: Sequence[str] | None = None):
    """Condition true when every string fits ``max_text`` and every decimal fits its precision."""
    conds = []
    for field in schema.fields:
        if cols is not None and field.name not in cols:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            conds.append(F.coalesce(F.length(c) <= max_text, F.lit(True)))
        elif isinstance(field.dataType, DecimalType):
            limit = 10 ** (field.dataType.precision - field.dataType.scale)
            conds.append(F.coalesce(F.abs(F.round(c, field.dataType.scale)) < F.lit(limit), F.lit(True)))
    return reduce(lambda a, b: a & b, conds, F.lit(True))
