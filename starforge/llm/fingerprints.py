"""Fingerprints of texts as multisets of paragraphs, which can be updated and compared.

A paragraph is hashed to a wide vector of signed numbers, and the vectors of a
text's paragraphs are summed modulo a power of two. The sum does not depend on
their order, and adding or taking away a paragraph's vector inserts or deletes
it. The squared distance of two sums estimates by how much text they differ.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from starforge.llm.shards import range_number

# Numbers in a vector, each kept modulo 2**32, which the sum of no text of up to 2 GB exceeds.
WIDTH = 128


def paragraphs_sum(text: str) -> np.ndarray:
    """The vector sum of a text's lines.

    Each sentence of a line adds random signs times the root of its length, so
    that distances count changed text, and each line adds signs of its own, so
    that the same sentences in other lines give another sum.
    """
    keys, weights = [], []
    for line in text.split("\n"):
        keys.append(b"line:" + line.encode("utf-8", "surrogatepass"))
        weights.append(1)
        for part in line.split(". "):
            keys.append(part.encode("utf-8", "surrogatepass"))
            weights.append(int(len(part) ** 0.5))
    total = np.zeros(WIDTH, np.int64)
    for start in range(0, len(keys), 4096):
        bits = np.frombuffer(b"".join(blake2b(k, digest_size=WIDTH // 8).digest() for k in keys[start : start + 4096]), np.uint8)
        signs = np.unpackbits(bits).reshape(-1, WIDTH).astype(np.float32) * 2 - 1
        total += (np.array(weights[start : start + 4096], np.float32) @ signs).astype(np.int64)
    return total.astype(np.int32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From the vectors of two texts, about the share of text that they have in common (0 to 1)."""
    a, b = a.astype(float), b.astype(float)
    return float(np.clip(1 - ((a - b) ** 2).sum() / max((a**2).sum() + (b**2).sum(), 1), 0, 1))


def edited_sum(total: np.ndarray, text: str, edited: str) -> np.ndarray:
    """Update the vector of ``text`` to that of ``edited`` by exchanging the lines after their common start."""
    low, high = 0, min(len(text), len(edited))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if text[low:middle] == edited[low:middle] else (low, middle - 1)
    start = text.rfind("\n", 0, low) + 1
    return total - paragraphs_sum(text[start:]) + paragraphs_sum(edited[start:])


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; null counts as empty."""
    return pa.array([paragraphs_sum(x.as_py() or "").tobytes() for x in texts], pa.binary())


@F.arrow_udf(BinaryType())
def updated(fingerprints: pa.Array, texts: pa.Array, edited: pa.Array) -> pa.Array:
    """The fingerprint of each edited text, from that of the text before."""
    rows = zip(fingerprints, texts, edited)
    return pa.array([edited_sum(np.frombuffer(f.as_py(), np.int32), t.as_py() or "", e.as_py() or "").tobytes() for f, t, e in rows], pa.binary())


@F.arrow_udf(DoubleType())
def alike(first: pa.Array, second: pa.Array) -> pa.Array:
    """The likeness of two fingerprints."""
    return pa.array([likeness(np.frombuffer(a.as_py(), np.int32), np.frombuffer(b.as_py(), np.int32)) for a, b in zip(first, second)], pa.float64())


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_`` columns from the document that follows in descending order of ``doc_id``; the first follows the last.

    Documents are dealt by ranges of ids. The first document of a range also
    goes to the range before it in that order, so each range is ordered alone.
    """
    parts = min(4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 10_000)
    ids = documents.select(F.col("doc_id").alias("id"))
    number = range_number(ids, parts)
    tops = ids.groupBy(number.alias("range")).agg(F.max("id").alias("top"))
    up = Window.orderBy("range")
    everything = Window.partitionBy()
    goes_to = tops.select("top", F.coalesce(F.lead("range").over(up), F.min("range").over(everything)).alias("to"))
    rows = documents.withColumn("id", F.col("doc_id")).withColumn("range", number)
    # There is one top per range, and at most 10,000 ranges.
    rows = rows.join(F.broadcast(goes_to), F.col("id").eqNullSafe(F.col("top")), "left")
    places = F.array_compact(F.array(F.struct("range", F.lit(False).alias("visits")), F.when(F.col("to").isNotNull(), F.struct(F.col("to").alias("range"), F.lit(True).alias("visits")))))
    dealt = rows.withColumn("place", F.explode(places)).select(*documents.columns, "place.*")
    order = Window.partitionBy("range").orderBy("visits", F.desc_nulls_last("doc_id"))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select(*documents.columns, "visits", *following).where("not visits").drop("visits")
