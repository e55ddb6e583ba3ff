"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.store import other_columns
from starforge.operators.relational import join_small

# Each source draws with the one of so many seeds that brings it closest to its target.
SEEDS = 16


def _key(source: str) -> Column:
    """The source as a join key that also matches null with null."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit(""))


def _draw(document: Column, seed: Column) -> Column:
    """A number from 0 up to 1 that depends on the document and the seed only."""
    return F.pmod(F.xxhash64(document, seed), F.lit(1 << 52)) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Size and target of each source, from rows (key, size).

    Sources in order of their names, null last, get the weights in turn and
    divide ``share`` times the whole size by weight. No target exceeds ``limit``
    times its source; what that leaves over goes to the others by weight.
    """
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("key") == "", "key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    filled_first = Window.orderBy(F.col("most") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    ahead = lambda c: F.coalesce(F.sum(c).over(filled_first), F.lit(0.0))
    # If the sources ahead of a row stop at their limits, this much a unit of
    # weight is left for the others; the true level is the largest of these.
    level = (F.sum("source_size").over(everything) * share - ahead("most")) / (F.sum("weight").over(everything) - ahead("weight"))
    return (
        totals.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(limit))
        .withColumn("level", level)
        .select("key", "source_size", F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"))
    )


def mixing_plan(
    documents: DataFrame, id_column: str, source_column: str, size: Column,
    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
) -> DataFrame:
    """How often each source's documents are taken: one row (key, source_size, target, rate, seed) per source."""
    sizes = documents.select(F.col(f"`{id_column}`").alias("id"), _key(source_column).alias("key"), size.cast("long").alias("size"))
    targets = source_targets(sizes, weights, share, limit).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    )
    part = F.col("rate") - F.floor("rate")
    drawn = [F.sum(F.when(_draw(F.col("id"), F.lit(s)) < part, F.col("size")).otherwise(0)).alias(f"drawn{s}") for s in range(SEEDS)]
    found = join_small(sizes, targets, ["key"]).groupBy("key", "source_size", "target", "rate").agg(*drawn)
    missed = [
        F.struct(F.abs(F.floor("rate") * F.col("source_size") + F.col(f"drawn{s}") - F.col("target")).alias("missed"), F.lit(s).alias("seed"))
        for s in range(SEEDS)
    ]
    return found.select("key", "source_size", "target", "rate", F.array_min(F.array(*missed))["seed"].alias("seed"))


def with_copies(documents: DataFrame, plan: DataFrame, id_column: str, source_column: str) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to each document.

    Copies are the whole part of the source's rate, and one more with a
    probability equal to the rest, drawn from a hash of the id. A document is
    drawn alike in every run. Null sources form one source; sources without any
    size keep their documents once. Columns of these three names are replaced.
    """
    row = F.struct(*other_columns(documents, "source_size", "target", "copies"))
    keyed = documents.select(row.alias("row"), F.col(f"`{id_column}`").alias("id"), _key(source_column).alias("key"))
    extra = (_draw(F.col("id"), F.col("seed")) < F.col("rate") - F.floor("rate")).cast("int")
    return join_small(keyed, plan, ["key"]).select(
        "row.*", "source_size", "target", (F.floor("rate") + extra).cast("int").alias("copies")
    )


def repeated(documents: DataFrame) -> DataFrame:
    """Each document as often as its ``copies`` say, without that column."""
    times = documents.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return times.drop("copies")
