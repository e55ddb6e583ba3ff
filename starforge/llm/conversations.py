"""Chat logs: drop snapshots that a longer log continues, and render the rest as training text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.store import stored


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each conversation and number of turns, a hash of its first so many turns."""
    in_order = Window.partitionBy("conv_id").orderBy("turn", "hash")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new = F.coalesce(F.lag("hash").over(in_order) != F.col("hash"), F.lit(True)) | ~F.lag("turn").over(in_order).eqNullSafe(F.col("turn"))
    rolling = [F.expr(f"bit_xor(xxhash64(length, hash, {seed}))").over(so_far).alias(f"prefix{seed}") for seed in (1, 2)]
    return (
        turns.select("conv_id", "turn", F.xxhash64("role", F.col("role").isNull(), "text", F.col("text").isNull()).alias("hash"))
        .withColumn("new", new).where("new")
        .withColumn("length", F.row_number().over(in_order))
        .select("conv_id", "length", *rolling, F.count("*").over(Window.partitionBy("conv_id")).alias("turns"))
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no longer one begins with: (conv_id, turns, logged).

    A chat that is logged after every reply leaves one log per state. Only the
    last is kept; of equal logs, the one with the smallest id, and ``logged``
    counts them.
    """
    prefixes = stored(_prefixes(turns), "turn-prefixes")
    state = ["length", "prefix1", "prefix2"]
    logs = prefixes.where("length = turns").groupBy(*state).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("logged"))
    continued = prefixes.where("length < turns").select(*state).distinct()
    return logs.join(continued, state, "left_anti").select("conv_id", F.col("length").alias("turns"), "logged")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per maximal conversation: (conv_id, turns, logged, text).

    Turns stand in order of ``turn``, each between ``<|role|>`` and ``<|end|>``;
    ``<|`` inside a turn becomes ``< |``, so no text can pose as a marker. A null
    role reads ``unknown``, a null text is empty. Turns with equal numbers follow
    a hash, repeated rows count once, rows without ``conv_id`` are left out, and
    other columns are ignored.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null")
    plain = lambda c, default: F.replace(F.coalesce(c, F.lit(default)), F.lit("<|"), F.lit("< |"))
    turn = F.concat(F.lit("<|"), plain(F.col("role"), "unknown"), F.lit("|>\n"), plain(F.col("text"), ""), F.lit("<|end|>\n"))
    order = F.xxhash64("role", F.col("role").isNull(), "text", F.col("text").isNull())
    kept = turns.join(maximal_conversations(turns), "conv_id")
    said = F.array_sort(F.collect_set(F.struct("turn", order.alias("order"), turn.alias("said"))))
    return kept.groupBy("conv_id", "turns", "logged").agg(F.concat_ws("", F.transform(said, lambda x: x["said"])).alias("text"))
