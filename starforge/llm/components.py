"""Connected components of a graph given as pairs, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.store import stored


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour."""
    both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = pairs.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).union(moved).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``pairs``, whose two columns are linked ids.

    The component is its smallest id. Pairs of a node with itself add nothing.
    Each step keeps at most as many pairs as before; only a count and a
    checksum reach the driver, to see when nothing changes any more.
    """
    a, b = (F.col(f"`{c}`") for c in pairs.columns)
    pairs = stored(pairs.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "pairs")
    state = None
    while True:
        seen = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        pairs = stored(_small_star(_large_star(pairs)), "pairs")
    roots = pairs.select(F.col("low").alias("node")).distinct()
    return pairs.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
