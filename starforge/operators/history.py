"""Insert, update and delete statements on a stored type-2 dimension.

A statement stores only what it changes: the versions that it opens, and the
keys of those that it closes with the time of closing. Rows stored earlier are
never rewritten. Each statement is published in one step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import scd2
from starforge.schemas import DIM_CAR, DIM_CAR_COLUMNS, TRACKED_ATTRIBUTES, schema
from starforge.session import materialize
from starforge.sources.published import PublishedTables

CLOSINGS = schema("dim_carid bigint, closed_at timestamp_ntz")


class StoredHistory:
    """A vehicle dimension under ``root``; statements are named by their time and take effect once."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = PublishedTables(spark, root)

    def start(self, versions: DataFrame) -> None:
        """Store the first versions of the dimension."""
        self.tables.commit("start", append={"versions": versions.select(*DIM_CAR_COLUMNS)})

    def versions(self) -> DataFrame:
        """Every version, closed ones included."""
        closed = self.tables.read("closings", CLOSINGS)
        return self.tables.read("versions", DIM_CAR).join(closed, scd2.SURROGATE, "left").withColumns({
            "current_flag": F.col("current_flag") & F.col("closed_at").isNull(),
            "expired_timestamp": F.coalesce("closed_at", "expired_timestamp"),
        }).select(*DIM_CAR_COLUMNS)

    def _change(self, as_of, closed: DataFrame | None = None, opened: DataFrame | None = None) -> None:
        append = {}
        if closed is not None:
            append["closings"] = closed.select(scd2.SURROGATE, F.lit(as_of).cast("timestamp_ntz").alias("closed_at"))
        if opened is not None:
            first = scd2.max_key(self.tables.read("versions", DIM_CAR), scd2.SURROGATE) + 1
            append["versions"] = scd2.open_versions(opened, as_of, first)
        self.tables.commit(f"at-{as_of}", append=append)

    def _matches(self, where: Column) -> DataFrame:
        """The current versions for which the condition is true."""
        return self.versions().where(F.col("current_flag") & where)

    def insert(self, rows: DataFrame, as_of) -> None:
        """Open a version for each row. A row whose key has a current version is left out; one without a key never is."""
        current = self._matches(F.col(scd2.KEY).isNotNull()).select(scd2.KEY)
        self._change(as_of, opened=rows.join(current, scd2.KEY, "left_anti"))

    def update(self, where: Column, values: Mapping[str, object], as_of) -> None:
        """Close each match and open a copy with the new values, even if they are the old ones."""
        found = self._matches(where)
        changed = found.withColumns({c: v if isinstance(v, Column) else F.lit(v) for c, v in values.items()})
        self._change(as_of, closed=found, opened=changed.select(scd2.KEY, *TRACKED_ATTRIBUTES))

    def delete(self, where: Column, as_of) -> None:
        """Close each match."""
        self._change(as_of, closed=self._matches(where))

    def sync(self, source: DataFrame, as_of) -> None:
        """Follow a full copy of the source: close versions that changed or vanished, open those that changed or are new.

        ``source`` has one row per key with all tracked attributes. Nulls are
        equal, and versions without a key are left alone. Only what differs is
        stored, after one join of the source with the current versions.
        """
        if self.tables.has(f"at-{as_of}"):
            return
        typed = [F.col(c).cast(DIM_CAR[c].dataType).alias(c) for c in TRACKED_ATTRIBUTES]
        held = self._matches(F.col(scd2.KEY).isNotNull()).select(scd2.SURROGATE, scd2.KEY, F.struct(*typed).alias("held"))
        wanted = source.select(scd2.KEY, F.struct(*typed).alias("wanted"))
        differing = materialize(held.join(wanted, scd2.KEY, "full_outer").where(~F.col("held").eqNullSafe(F.col("wanted"))))
        self._change(as_of, closed=differing.where("held is not null"), opened=differing.where("wanted is not null").select(scd2.KEY, "wanted.*"))
