"""Tables stored once and searched quickly by any of several keys.

Every key's values are numbered in order, and rows are stored by these numbers
with their bits interleaved. So each file covers a small part of the range of
every key, not of the first one alone. An index of what each file covers leads
a search to the files that can hold the value asked for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import assign_keys

# Bits of each key's number that the order of rows takes into account.
BITS = 8
LEAST_FILES = 64
ROWS_A_FILE = 2_000_000


class SearchableTable:
    """A table under ``root`` that can be searched by ``keys``: names, each with the columns that it consists of."""

    def __init__(self, spark: SparkSession, root: str, keys: Mapping[str, Sequence[str]]):
        self.spark, self.rows, self.index_path, self.keys = spark, f"{root}/rows", f"{root}/index", keys

    def _value(self, key: str) -> Column:
        return F.struct(*self.keys[key])

    def store(self, df: DataFrame) -> None:
        """Write the rows, ordered so that files cover little of each key, and then the index."""
        numbered = df
        for i, (key, columns) in enumerate(self.keys.items()):
            # Nulls come first, as they do where files are compared with the value asked for.
            order = [part for c in columns for part in (F.col(c).isNotNull(), F.col(c))]
            places = assign_keys(df.select(*columns).distinct(), order, "_place")
            total = places.count()
            part = F.expr(f"cast((_place - 1) * {1 << BITS} div {max(total, 1)} as int)").alias(f"_part{i}")
            own = places.select(*[F.col(c).alias(f"_{c}") for c in columns], part)
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
            numbered = numbered.join(own, same, "left").drop(*[f"_{c}" for c in columns])
        bits = [F.shiftleft(F.getbit(f"_part{i}", F.lit(b)).cast("long"), b * len(self.keys) + i) for b in range(BITS) for i in range(len(self.keys))]
        files = max(LEAST_FILES, df.count() // ROWS_A_FILE)
        ordered = numbered.withColumn("_order", sum(bits[1:], bits[0])).repartitionByRange(files, "_order", *next(iter(self.keys.values())))
        ordered.sortWithinPartitions("_order").select(*df.columns).write.parquet(self.rows)
        covered = [f(self._value(key)).alias(f"{side}_{key}") for key in self.keys for side, f in (("least", F.min), ("greatest", F.max))]
        stored = self.spark.read.schema(df.schema).parquet(self.rows).withColumn("file", F.col("_metadata.file_path"))
        stored.groupBy("file").agg(*covered).write.parquet(self.index_path)

    def greatest(self, key: str) -> tuple:
        """The greatest value of a key, from the index alone; empty for a table without rows."""
        found = self.spark.read.parquet(self.index_path).agg(F.max(f"greatest_{key}")).first()[0]
        return tuple(found) if found else ()

    def files(self, key: str, value: Sequence) -> list[str]:
        """The files that can hold a value of a key."""
        asked = F.struct(*[F.lit(v).alias(c) for c, v in zip(self.keys[key], value)])
        index = self.spark.read.parquet(self.index_path)
        return [r["file"] for r in index.where((F.col(f"least_{key}") <= asked) & (F.col(f"greatest_{key}") >= asked)).select("file").collect()]

    def search(self, key: str, value: Sequence) -> DataFrame:
        """The rows that have the value; only files that can hold it are read."""
        every = self.spark.read.parquet(self.rows)
        files = self.files(key, value) if value else []
        if not files:
            return every.limit(0)
        same = [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(self.keys[key], value)]
        rows = self.spark.read.schema(every.schema).parquet(*files)
        for condition in same:
            rows = rows.where(condition)
        return rows
