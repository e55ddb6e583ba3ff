"""Insert, update and delete statements on the stored features table and its lookups.

Features hold ids of names, so a statement first gives the lookups every name
that they lack. It stores only the rows that it adds or changes, and the keys
of those that it replaces or removes. A reader sees a statement's names and
rows at once or not at all.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import assign_keys, max_key
from starforge.operators.mutation import update_where
from starforge.operators.relational import Lookup, delete_using, denormalize, resolve_keys
from starforge.plans.normalize import ATTRIBUTE_LOOKUPS, FEATURE_MEASURES, FEATURE_TEXT, FEATURES_STORED, LOOKUP_COLUMNS, keyed_lookups, lookup_table
from starforge.schemas import schema
from starforge.sources.published import PublishedTables

KEY = "featureid"
# The lookup that holds the names of each text column.
NAMES = {"manufacturer": "car", "model": "model", "prod_year": "year"} | {column: name for name, (_, _, column) in ATTRIBUTE_LOOKUPS.items()}

_IDS = ", ".join(f"{c} bigint" for c in FEATURES_STORED if c not in FEATURE_MEASURES)
FEATURES = schema(f"{_IDS}, mileage decimal(18,2), cylinders int, airbags int, engine_volume decimal(18,2), written_at timestamp_ntz")
REMOVALS = schema("removed_key bigint, removed_at timestamp_ntz")
LOOKUPS = schema("lookup string, value string, id bigint")


def _lookups(names: DataFrame) -> list[Lookup]:
    return [Lookup(lookup_table(names, name), column, LOOKUP_COLUMNS[name][1], LOOKUP_COLUMNS[name][0]) for column, name in NAMES.items()]


class StoredFeatures:
    """The features table under ``root``; statements are named by their time and take effect once."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = PublishedTables(spark, root)

    def start(self, features: DataFrame, lookups: DataFrame, as_of) -> None:
        """Store the first features, with ids of names, and all lookups as (lookup, value, id)."""
        self.tables.commit("start", append={"features": self._stamped(features, as_of), "lookups": lookups.select(*LOOKUPS.fieldNames())})

    @staticmethod
    def _stamped(features: DataFrame, as_of) -> DataFrame:
        return features.select(*FEATURES_STORED, F.lit(as_of).cast("timestamp_ntz").alias("written_at"))

    def lookups(self) -> DataFrame:
        """Every name ever given an id: (lookup, value, id)."""
        return self.tables.read("lookups", LOOKUPS)

    def rows(self) -> DataFrame:
        """The features as they are now: a key, eight names and four measures."""
        later = F.col("removed_at") > F.col("written_at")
        kept = delete_using(self.tables.read("features", FEATURES), self.tables.read("removals", REMOVALS), F.col(KEY) == F.col("removed_key"), later)
        return denormalize(kept, _lookups(self.lookups())).select(KEY, *FEATURE_TEXT, *FEATURE_MEASURES)

    def _new_names(self, rows: DataFrame) -> DataFrame:
        """Names that the lookups lack, with ids above the highest of their lookup."""
        named = F.array(*[F.struct(F.lit(name).alias("lookup"), F.col(column).alias("value")) for column, name in NAMES.items()])
        missing = rows.select(F.inline(named)).dropna().join(self.lookups(), ["lookup", "value"], "left_anti")
        highest = self.lookups().groupBy("lookup").agg(F.max("id").alias("highest"))
        return keyed_lookups([missing]).join(highest, "lookup", "left").select("lookup", "value", (F.col("id") + F.coalesce("highest", F.lit(0))).alias("id"))

    def _change(self, as_of, removed: DataFrame | None = None, written: DataFrame | None = None) -> None:
        tag, append = f"at-{as_of}", {}
        if removed is not None:
            keys = removed.select(F.col(KEY).alias("removed_key"), F.lit(as_of).cast("timestamp_ntz").alias("removed_at"))
            append["removals"] = self.tables.write("removals", keys, tag)
        if written is not None:
            append["lookups"] = self.tables.write("lookups", self._new_names(written), tag)
            names = self.lookups().unionByName(self.tables.spark.read.schema(LOOKUPS).parquet(append["lookups"]))
            append["features"] = self.tables.write("features", self._stamped(resolve_keys(written, _lookups(names)), as_of), tag)
        self.tables.publish(tag, append)

    def _done(self, as_of) -> bool:
        return self.tables.has(f"at-{as_of}")

    def insert(self, rows: DataFrame, as_of) -> None:
        """Add a feature for each row, under a key that was never used, even if an equal one exists.

        Rows without one of the eight names are left out, as when the table is built.
        """
        if not self._done(as_of):
            used = max_key(self.tables.read("features", FEATURES), KEY)
            typed = rows.dropna(subset=FEATURE_TEXT).select(*FEATURE_TEXT, *[F.col(c).cast(FEATURES[c].dataType).alias(c) for c in FEATURE_MEASURES])
            self._change(as_of, written=assign_keys(typed, FEATURE_TEXT + FEATURE_MEASURES, KEY, offset=used))

    def update(self, where: Column, values: Mapping[str, object], as_of) -> None:
        """Give new values to the features for which the condition is true; they keep their keys. Names can't become null."""
        if any(values.get(column, "") is None for column in FEATURE_TEXT):
            raise ValueError("a feature needs all of its names")
        if not self._done(as_of):
            found = self.rows().where(where)
            self._change(as_of, removed=found, written=update_where(found, F.lit(True), dict(values)))

    def delete(self, where: Column, as_of) -> None:
        """Remove the features for which the condition is true."""
        if not self._done(as_of):
            self._change(as_of, removed=self.rows().where(where))
