"""Dropping rows that a later join cannot need, before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.tokens import slices

# Bits of the filter. Its size is fixed, so it can be broadcast whatever the number of ids.
FILTER_BITS = 1 << 26
# Spark's bitmap functions deal bits to maps of so many bytes, numbered from 1.
_MAP_BYTES = 4096


class Members:
    """A compact set of numbers from 0 to ``FILTER_BITS`` - 1, shared with all tasks."""

    def __init__(self, places: DataFrame) -> None:
        """Take the numbers from the column ``place``."""
        maps = places.select((F.col("place") + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
        ).toPandas()
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for part, own in zip(maps["part"], maps["bits"]):
            bits[(part - 1) * _MAP_BYTES : part * _MAP_BYTES] = np.frombuffer(own, np.uint8)
        self.bits = places.sparkSession.sparkContext.broadcast(bits)

    def has(self, places: np.ndarray) -> np.ndarray:
        return self.bits.value[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1

    def slices(self, batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
        """The rows whose ``place`` is a member, in slices of bounded size that are not empty."""
        for part in slices(batch, text):
            part = part.filter(pa.array(self.has(part.column("place").to_numpy(zero_copy_only=False))))
            if part.num_rows:
                yield part


def place_of(key: str | Column) -> Column:
    """The number that stands for ``key`` in such a set."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)).alias("place")


def likely_among(ids: DataFrame, key: str | Column) -> Column:
    """Whether ``key`` is among the column ``id`` of ``ids``: true for all that are, and for a few others by chance."""
    members = Members(ids.select(place_of("id")))

    @F.arrow_udf("boolean")
    def likely(places: pa.Array) -> pa.Array:
        return pa.array(members.has(places.to_numpy(zero_copy_only=False)))

    return likely(place_of(key))


def likely_needed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` with an ``id`` that is likely among ``ids``; a join on ``id`` must follow."""
    return rows.where("id is not null").where(likely_among(ids, "id"))
