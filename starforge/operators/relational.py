"""Joins, semi joins and set operations of the warehouse build.

Lookup joins are written as plain equi-joins: with adaptive execution on,
Spark measures each lookup at run time and broadcasts it only when it is
actually small, falling back to a sort-merge join (with skewed partitions
split) otherwise. No side is broadcast on faith.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lookup:
    """A keyed lookup: ``table`` maps ``value_col`` to ``key_col``; ``source_col`` is the column it resolves."""

    table: DataFrame
    source_col: str
    value_col: str
    key_col: str


def resolve_keys(df: DataFrame, lookups: Sequence[Lookup], keep_values: bool = False) -> DataFrame:
    """Swap values for surrogate keys; unmatched or null values drop the row (inner joins)."""
    out = df
    for lk in lookups:
        right = lk.table.select(F.col(lk.value_col).alias("_lk_value"), F.col(lk.key_col).alias(lk.key_col))
        out = out.join(right, F.col(lk.source_col) == F.col("_lk_value"), "inner").drop("_lk_value")
        if not keep_values:
            out = out.drop(lk.source_col)
    return out


def denormalize(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Swap surrogate keys back for their values (inner joins on the key)."""
    out = df
    for lk in lookups:
        right = lk.table.select(F.col(lk.key_col).alias("_lk_key"), F.col(lk.value_col).alias(lk.source_col))
        out = out.join(right, F.col(lk.key_col) == F.col("_lk_key"), "inner").drop("_lk_key", lk.key_col)
    return out


def _eq(cols: Iterable[str], left: DataFrame, right: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [left[c] == right[c] for c in cols])


def semi_join_tuple(df: DataFrame, other: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose tuple is ``IN`` the other table's tuples; a null part never matches."""
    return df.join(other.select(*cols), _eq(cols, df, other.select(*cols)), "left_semi")


def semi_join_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Single-column ``IN (subquery)``."""
    right = other.select(F.col(other_col).alias("_in_value"))
    return df.join(right, F.col(col) == F.col("_in_value"), "left_semi")


def semi_join_exists(df: DataFrame, other: DataFrame, on: Column, residual: Column | None = None) -> DataFrame:
    """Correlated ``EXISTS``: equi keys plus an optional theta condition."""
    cond = on if residual is None else on & residual
    return df.join(other, cond, "left_semi")


def delete_using(df: DataFrame, other: DataFrame, on: Column, where: Column | None = None) -> DataFrame:
    """Remove rows that match another table and a predicate (``DELETE ... USING``)."""
    cond = on if where is None else on & where
    return df.join(other, cond, "left_anti")


def scalar_lookup_join(df: DataFrame, target: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join where each key must find at most one target row, as a scalar subquery demands.

    Rows whose key finds no target row drop (a null key never matches); a key
    held by two target rows is an error, checked before joining.
    """
    from starforge.operators.quality import IntegrityError, duplicate_groups

    keyed = target.dropna(subset=list(on))
    if duplicate_groups(keyed, list(on)).take(1):
        raise IntegrityError(f"lookup keys {list(on)} are not unique")
    return df.join(keyed, list(on), "inner")


def fanout_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Many-to-many inner join that keeps multiplicity."""
    return left.join(right, list(on), "inner")


def date_key_join(df: DataFrame, date_dim: DataFrame, col: str, date_col: str = "date", key_col: str = "date_id") -> DataFrame:
    """Match a date to the date dimension's midnight timestamp."""
    right = date_dim.select(F.col(date_col).alias("_dd_date"), F.col(key_col))
    return df.join(right, F.col(col).cast("timestamp_ntz") == F.col("_dd_date"), "inner").drop("_dd_date")


def union_distinct(*dfs: DataFrame, dtype: str | None = None) -> DataFrame:
    """``UNION`` by position: cast to one type, union, remove duplicates (nulls equal)."""
    first = dfs[0]
    names = first.columns
    parts = []
    for d in dfs:
        cols = [F.col(c).cast(dtype) if dtype else F.col(c) for c in d.columns]
        parts.append(d.select([c.alias(n) for c, n in zip(cols, names)]))
    return reduce(lambda a, b: a.union(b), parts).distinct()


def union_tagged(sources: Sequence[tuple[DataFrame, object]], tag_col: str) -> DataFrame:
    """``UNION`` of sources, each tagged with a constant naming it."""
    parts = [d.withColumn(tag_col, F.lit(tag)) for d, tag in sources]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set difference with nulls equal (``EXCEPT``)."""
    return a.subtract(b)


def sorted_distinct(df: DataFrame, col: str) -> DataFrame:
    """Distinct values in code-point order."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_last())


def head_rows(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """First ``n`` rows in an explicit order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


# Largest estimated size of a side that ``join_small`` broadcasts.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


# Per-value widths used to estimate a table's size (Spark's defaults; text counts 20 bytes).
_WIDTHS = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4, "long": 8, "double": 8,
           "timestamp": 8, "timestamp_ntz": 8, "decimal": 16, "string": 20, "binary": 100}


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rows times the schema's per-row width; nested or unknown types count 64 bytes."""
    return rows * sum(_WIDTHS.get(f.dataType.typeName(), 64) for f in df.schema.fields)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    max_bytes: int = BROADCAST_MAX_BYTES,
    salts: int | None = None,
) -> DataFrame:
    """Inner-join a large table to a table expected to be small, without skew on few keys.

    The small side is checkpointed and counted (one number reaches the
    driver). When its estimated size is within ``max_bytes`` it is broadcast,
    so the large side keeps its own partitioning and a key holding most of its
    rows is still spread over all tasks. Beyond that, both sides are salted:
    each large row gets one of ``salts`` buckets and the small side is
    replicated once per bucket, so a hot key is split ``salts`` ways in a
    shuffled join.
    """
    from starforge.session import materialize

    small = materialize(small)
    if estimated_bytes(small, small.count()) <= max_bytes:
        return big.join(F.broadcast(small), list(on), "inner")
    n = salts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(n)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return salted_big.join(salted_small, [*on, "_salt"], "inner").drop("_salt")
