"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.store import other_columns, stored


def range_number(ids: DataFrame, parts: int) -> Column:
    """A column that numbers ranges of ``id`` holding about equally many rows, in order."""
    points = ", ".join(str(i / parts) for i in range(1, parts))
    bounds = sorted(set(ids.select(F.expr(f"percentile_approx(id, array({points}), {10 * parts})")).first()[0] or []))
    if not bounds:
        return F.lit(0)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    at = F.array(*[F.lit(b) for b in bounds])
    # A binary search for the number of bounds up to the id.
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(at, low + step - 1) <= F.col("id"), low + step).otherwise(low))


def shard_by_bytes(documents: DataFrame, id_column: str, size: Column, shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0) to each row.

    Rows are taken in order of their whole-number id. The sizes of ranges of
    ids are summed first, then the running size inside each range gives every
    row its place in the whole, and a new shard begins wherever the running
    size passes another equal part of the total. Shards thus differ by less
    than the largest row. Null ids come first; rows with equal ids follow a
    hash of their columns. A null size counts 0. An empty table stays empty.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    columns = other_columns(documents, "shard", "slot")
    keyed = documents.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(*columns).alias("tie"), F.struct(*columns).alias("row"),
    )
    # Several ranges a task even out what the approximate bounds leave uneven.
    parts = min(8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 10_000)
    keyed = keyed.withColumn("range", range_number(keyed, parts))
    narrow = stored(keyed.drop("row"), "sizes")

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = narrow.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    ranges = stored(totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    ), "ranges")

    def placed(rows: DataFrame) -> DataFrame:
        inside = Window.partitionBy("range").orderBy("id", "tie")
        so_far = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        # There is one row per range, and at most 10,000 ranges.
        return (
            rows.withColumns({"so_far": so_far, "place": F.row_number().over(inside)})
            .join(F.broadcast(ranges), "range")
            .withColumn("place", F.col("place") + F.col("rows_before") - 1)
            .withColumn("shard", F.expr(f"cast(least({shards - 1}, (bytes_before + so_far - size) * {shards} div greatest(total, 1)) as int)"))
        )

    first = stored(placed(narrow).groupBy("shard").agg(F.min("place").alias("first")), "shard-starts")
    return placed(keyed).join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))
