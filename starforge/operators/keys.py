"""Dense, repeatable surrogate keys (the ``SERIAL`` columns of the warehouse).

A key is the 1-based rank of a row in a total order of its natural key, so
the same input gets the same keys however it is split. Numbering is fully
distributed: rows are range-partitioned on the order and sorted within each
partition, the result is checkpointed (range bounds are sampled, so the
numbering must not be recomputed from a different sample), then each row's
key is its partition's offset plus its place in the partition. Only one
count per partition reaches the driver side of the plan, never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols]


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_sorted(df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None) -> DataFrame:
    """Materialized copy of ``df`` in global order, with ``_pid`` and ``_pos`` columns.

    ``_pos`` grows with the global order; ``_pid`` is the partition holding the row.
    """
    n = num_partitions or default_partitions(df)
    order = _order(order_by)
    ranged = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    pos = F.monotonically_increasing_id()
    return ranged.withColumn("_pos", pos).withColumn("_pid", F.shiftright(F.col("_pos"), 33))


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key_col: str,
    offset: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering rows ``offset + 1, offset + 2, ...`` in ``order_by`` order.

    Nulls sort after every value. Rows equal on ``order_by`` get consecutive
    keys in an unspecified order, so pass a unique order for repeatable keys.
    """
    ranged = range_sorted(df, order_by, num_partitions)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven, tiny size, so the window and broadcast are safe.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(key_col, (F.col("_base") + local + F.lit(offset + 1)).cast("bigint"))
        .drop("_pid", "_pos", "_base")
    )


def max_key(df: DataFrame, key_col: str) -> int:
    """Highest key in use, 0 for an empty table (one number reaches the driver)."""
    row = df.agg(F.max(key_col)).first()
    return int(row[0]) if row and row[0] is not None else 0
