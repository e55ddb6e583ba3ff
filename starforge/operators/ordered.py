"""Ordered scans within a key that stay parallel when one key holds most rows.

A window partitioned by the key sends every row of a key to one task, so a
key holding a third of the data would run in one task. These scans instead
range-partition on (key, order): a hot key spans many partitions, each
partition is scanned in parallel, and the few rows at partition boundaries
are fixed up from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.keys import range_sorted


def _boundaries(ranged: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per partition: its first row (key and values) and the first row of the next non-empty partition."""
    firsts = ranged.groupBy("_pid").agg(
        F.min_by(F.struct(F.col(key).alias("k"), *[F.col(c) for c in cols]), F.col("_pos")).alias("_first")
    )
    # One row per partition, so this unpartitioned window is tiny.
    return firsts.select(
        "_pid",
        F.col("_first.k").alias("_first_key"),
        F.lead("_first").over(Window.orderBy("_pid")).alias("_next_first"),
    )


def next_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    prefix: str = "next_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``next_<c>``: the value of ``c`` on the following row of the same key, null on the last."""
    ranged = range_sorted(df, [key, *order], num_partitions)
    w = Window.partitionBy("_pid", key).orderBy("_pos")
    local = ranged.select(
        "*",
        *[F.lead(c).over(w).alias(f"_l_{c}") for c in cols],
        F.lead(F.lit(1)).over(w).isNull().alias("_tail"),
    )
    bounds = _boundaries(ranged, key, cols)
    joined = local.join(F.broadcast(bounds), "_pid", "left")
    carry = F.col("_tail") & (F.col("_next_first.k") == F.col(key))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(carry, F.col(f"_next_first.{c}")).otherwise(F.col(f"_l_{c}")).alias(f"{prefix}{c}") for c in cols],
    )
    return out


def prefix_max_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the largest ``col`` among earlier rows of the same key (null on the first)."""
    ranged = range_sorted(df, [key, *order], num_partitions)
    w = Window.partitionBy("_pid", key).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", F.max(col).over(w).alias("_local_max"))
    # Per partition: key of its first row, key of its last row, and the max of the last key's rows.
    edges = ranged.groupBy("_pid").agg(
        F.min_by(F.col(key), F.col("_pos")).alias("_first_key"),
        F.max_by(F.col(key), F.col("_pos")).alias("_last_key"),
    )
    tails = (
        ranged.join(F.broadcast(edges.select("_pid", "_last_key")), "_pid")
        .where(F.col(key) == F.col("_last_key"))
        .groupBy("_pid", "_last_key")
        .agg(F.max(col).alias("_tail_max"))
    )
    # A key that starts partition p can only continue from earlier partitions that end with it.
    carry = (
        edges.select("_pid", "_first_key")
        .alias("e")
        .join(
            F.broadcast(tails.alias("t")),
            (F.col("t._last_key") == F.col("e._first_key")) & (F.col("t._pid") < F.col("e._pid")),
        )
        .groupBy(F.col("e._pid").alias("_pid"), F.col("e._first_key").alias("_carry_key"))
        .agg(F.max("t._tail_max").alias("_carry"))
    )
    joined = local.join(F.broadcast(carry), "_pid", "left")
    from_before = F.when(F.col(key) == F.col("_carry_key"), F.col("_carry"))
    best = F.greatest(F.col("_local_max"), from_before)
    return joined.select(*[F.col(c) for c in df.columns], best.alias(out_col))
