"""The warehouse build: raw feeds to staging, normalized tables and the star schema.

A run writes each table once under ``<root>/runs/<run_key>/<table>``, where
the run key is derived from the inputs and the load time. A table is reused
when its folder is already committed, so a run stopped part-way resumes
without redoing finished tables, and gives the same tables and ids as an
uninterrupted run (keys are ranks of natural values). Downstream steps read
the written tables back, which also cuts the lineage between steps.

Nothing is visible to readers until the run publishes: after the key checks
pass, one manifest naming every table is committed to ``<root>/_manifest``;
readers take the latest committed manifest, so they never see a mix of two
runs or a half-written table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import assign_keys
from starforge.operators.quality import (
    IntegrityError,
    check_foreign_key,
    check_primary_key,
    union_all,
)
from starforge.plans import cleaning, normalize, staging, star
from starforge.sources.feeds import feed_path, read_feed
from starforge.sources.tables import TableStore, input_fingerprint

STAGING_TABLES = ["staging_car", "staging_new_car", "staging_old_car"]
NORMALIZED_TABLES = [
    "year", "car", "model", "fuel", "color", "interior", "category", "gear_box",
    "car_price", "new_car_prices", "old_car_prices", "features",
]
STAR_TABLES = ["dim_car", "dim_gear_box", "dim_prodyear", "date_dim", "fact_car"]
WAREHOUSE_TABLES = STAGING_TABLES + NORMALIZED_TABLES + STAR_TABLES

# Primary key of every stored table (fact_car has none).
PRIMARY_KEYS = {
    "staging_car": "car_priceid", "staging_new_car": "new_carid", "staging_old_car": "old_carid",
    "year": "yearid", "car": "carid", "model": "modelid", "fuel": "fuelid", "color": "colorid",
    "interior": "interiorid", "category": "categoryid", "gear_box": "gearboxid",
    "car_price": "carpriceid", "new_car_prices": "new_car_priceid", "old_car_prices": "old_car_priceid",
    "features": "featureid", "dim_car": "dim_carid", "dim_gear_box": "dim_gear_boxid",
    "dim_prodyear": "dim_prodyearid", "date_dim": "date_id",
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("car_price", "modelid", "model", "modelid"),
    ("car_price", "carid", "car", "carid"),
    ("car_price", "yearid", "year", "yearid"),
    ("new_car_prices", "carpriceid", "car_price", "carpriceid"),
    ("old_car_prices", "carpriceid", "car_price", "carpriceid"),
    ("features", "modelid", "model", "modelid"),
    ("features", "categoryid", "category", "categoryid"),
    ("features", "interiorid", "interior", "interiorid"),
    ("features", "colorid", "color", "colorid"),
    ("features", "fuelid", "fuel", "fuelid"),
    ("features", "gearboxid", "gear_box", "gearboxid"),
    ("features", "carid", "car", "carid"),
    ("features", "yearid", "year", "yearid"),
    ("fact_car", "dim_carid", "dim_car", "dim_carid"),
    ("fact_car", "date_id", "date_dim", "date_id"),
    ("fact_car", "dim_prodyearid", "dim_prodyear", "dim_prodyearid"),
    ("fact_car", "dim_gear_boxid", "dim_gear_box", "dim_gear_boxid"),
]


FEEDS = ["car_listings", "new_price_feed", "used_price_feed"]


def run_key(spark: SparkSession, feeds_root: str, as_of: str) -> str:
    """Identity of a run: its load time and the exact feed files it reads."""
    files = input_fingerprint(spark, [feed_path(feeds_root, f) for f in FEEDS])
    return hashlib.sha1(f"{feeds_root}|{as_of}|{files}".encode()).hexdigest()[:12]


class WarehouseRun:
    """One build of the warehouse from the raw feeds in ``feeds_root`` into ``root``."""

    def __init__(
        self, spark: SparkSession, feeds_root: str, root: str, as_of: str = "2024-01-01 00:00:00", feeds: dict[str, DataFrame] | None = None
    ):
        """``feeds`` holds feeds that were read in another way than from their tables in ``feeds_root``."""
        self.spark = spark
        self.feeds_root = feeds_root
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.key = run_key(spark, feeds_root, as_of)
        self.run_root = f"{self.root}/runs/{self.key}"
        self.store = TableStore(spark, self.run_root)
        self._cache: dict[str, DataFrame] = {}
        self._feeds = feeds or {}

    # ------------------------------------------------------------ storage

    def path(self, name: str) -> str:
        v = self.store.latest(name)
        if v is None:
            raise FileNotFoundError(name)
        return v.path

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """The stored table ``name``: read when committed, else built, written and read back.

        An attempt stopped before its commit marker is ignored, never deleted;
        the next attempt writes a new folder.
        """
        if name in self._cache:
            return self._cache[name]
        version = self.store.latest(name) or self.store.write(name, build(), partition_by=partition_by)
        df = self.spark.read.parquet(version.path)
        self._cache[name] = df
        return df

    # -------------------------------------------------------------- feeds

    def raw(self, name: str) -> DataFrame:
        return self._feeds[name] if name in self._feeds else read_feed(self.spark, self.feeds_root, name)

    def _cleaned(self, name: str, store: bool = False) -> cleaning.Cleaned:
        """Cleaned rows and rejects of a feed.

        With ``store``, both are read from one stored parse of the feed, and so
        is what this run cleans of it later. Rows alone are parsed where they
        are used, as storing them costs more than parsing.
        """
        parse = f"parsed_{name}"
        persist = None
        if store or self.store.latest(parse) is not None:
            persist = lambda parsed: self.table(parse, lambda: parsed)
        if name == "new_price_feed":
            return cleaning.clean_new_prices(self.raw(name), keep=("scrape_order",), persist=persist)
        if name == "used_price_feed":
            return cleaning.clean_used_prices(self.raw(name), keep=("scrape_order",), persist=persist)
        return cleaning.clean_features(self.raw(name), persist=persist)

    def clean_features(self) -> DataFrame:
        return self._cleaned("car_listings").rows

    def clean_new(self) -> DataFrame:
        return self._cleaned("new_price_feed").rows

    def clean_used(self) -> DataFrame:
        return self._cleaned("used_price_feed").rows

    # ------------------------------------------------------------ staging

    def staging_car(self) -> DataFrame:
        return self.table("staging_car", lambda: staging.stage_features(self.clean_features()).rows)

    def staging_new_car(self) -> DataFrame:
        return self.table("staging_new_car", lambda: staging.stage_new_prices(self.clean_new()).rows)

    def staging_old_car(self) -> DataFrame:
        return self.table("staging_old_car", lambda: staging.stage_used_prices(self.clean_used()).rows)

    def feed_rejects(self, feed: str) -> DataFrame:
        """Rows of one feed quarantined by cleaning (unparsable) or staging (oversize)."""

        def build():
            cleaned = self._cleaned(feed, store=True)
            if feed == "new_price_feed":
                typed = staging.typed_new_prices(self.clean_new())
            elif feed == "used_price_feed":
                typed = staging.typed_used_prices(self.clean_used())
            else:
                typed = staging.stage_features(self.clean_features())
            return cleaned.rejects.unionByName(typed.rejects)

        return self.table(f"rejects_{feed}", build)

    def rejects(self) -> DataFrame:
        """Rows quarantined by the cleaning and staging steps of all three feeds."""
        feeds = ["car_listings", "new_price_feed", "used_price_feed"]
        return self.table("rejects", lambda: union_all([self.feed_rejects(f) for f in feeds]))

    def duplicate_feature_report(self) -> DataFrame:
        return self.table("duplicate_feature_report", lambda: staging.duplicate_feature_report(self.staging_car()))

    def staged(self) -> normalize.StagedFeeds:
        return normalize.StagedFeeds(self.staging_car(), self.staging_new_car(), self.staging_old_car())

    # ---------------------------------------------------------- normalize

    def _attribute_lookups(self) -> DataFrame:
        return self.table("attribute_lookups", lambda: normalize.attribute_lookups(self.staging_car()))

    def _conformed_lookups(self) -> DataFrame:
        return self.table("conformed_lookups", lambda: normalize.conformed_lookups(self.staged()))

    def all_lookups(self) -> DataFrame:
        """All eight lookups as (lookup, value, id)."""
        return self._attribute_lookups().unionByName(self._conformed_lookups())

    def lookup(self, name: str) -> DataFrame:
        """One lookup; those of attributes read the listings only."""
        together = self._attribute_lookups() if name in normalize.ATTRIBUTE_LOOKUPS else self._conformed_lookups()
        return self.table(name, lambda: normalize.lookup_table(together, name))

    def attributes(self) -> dict[str, DataFrame]:
        return {name: self.lookup(name) for name in normalize.ATTRIBUTE_LOOKUPS}

    def lookups(self) -> normalize.Lookups:
        return normalize.Lookups(self.lookup("year"), self.lookup("car"), self.lookup("model"), self.attributes())

    def car_price_natural(self) -> DataFrame:
        return self.table("car_price_natural", lambda: normalize.car_price(self.staged(), self.lookups()))

    def car_price(self) -> DataFrame:
        return self.table("car_price", lambda: self.car_price_natural().select(*normalize.CAR_PRICE_STORED))

    def new_car_prices_natural(self) -> DataFrame:
        return self.table(
            "new_car_prices_natural", lambda: normalize.new_car_prices(self.staged(), self.car_price_natural())
        )

    def new_car_prices(self) -> DataFrame:
        return self.table("new_car_prices", lambda: self.new_car_prices_natural().select(*normalize.NEW_PRICES_STORED))

    def old_car_prices_natural(self) -> DataFrame:
        return self.table(
            "old_car_prices_natural", lambda: normalize.old_car_prices(self.staged(), self.car_price_natural())
        )

    def old_car_prices(self) -> DataFrame:
        return self.table("old_car_prices", lambda: self.old_car_prices_natural().select(*normalize.OLD_PRICES_STORED))

    def features_natural(self) -> DataFrame:
        return self.table("features_natural", lambda: normalize.features(self.staged(), self.lookups()))

    def features(self) -> DataFrame:
        return self.table("features", lambda: self.features_natural().select(*normalize.FEATURES_STORED))

    # --------------------------------------------------------------- star

    def dim_car(self) -> DataFrame:
        return self.table("dim_car", lambda: star.dim_car(self.features_natural(), self.as_of))

    def listed_versions(self) -> DataFrame:
        """What the current fact needs of the listings, built without any price feed and without ids of lookups."""

        def build() -> DataFrame:
            features = assign_keys(normalize.specifications(self.staging_car()), normalize.FEATURE_TEXT + normalize.FEATURE_MEASURES, "featureid")
            unnamed = F.lit(None).cast("bigint")
            features = features.withColumns({"yearid": unnamed, "gearboxid": unnamed})
            return star.current_versions(star.dim_car(features, self.as_of), features)

        return self.table("listed_versions", build)

    def dim_gear_box(self) -> DataFrame:
        return self.table("dim_gear_box", lambda: star.dim_gear_box(self.lookup("gear_box")))

    def dim_prodyear(self) -> DataFrame:
        return self.table("dim_prodyear", lambda: star.dim_prodyear(self.lookup("year")))

    def date_dim(self) -> DataFrame:
        return self.table("date_dim", lambda: star.date_dim(*normalize.price_dates(self.staging_new_car(), self.staging_old_car())))

    def fact_car(self) -> DataFrame:
        return self.table(
            "fact_car",
            lambda: star.fact_car(
                self.dim_car(), self.lookup("car"), self.car_price(), self.new_car_prices(),
                self.old_car_prices(), self.date_dim(), self.features(), self.dim_prodyear(), self.dim_gear_box(),
            ),
        )

    # ------------------------------------------------------------- checks

    def stored(self, name: str) -> DataFrame:
        getters = {
            "staging_car": self.staging_car, "staging_new_car": self.staging_new_car,
            "staging_old_car": self.staging_old_car, "car_price": self.car_price,
            "new_car_prices": self.new_car_prices, "old_car_prices": self.old_car_prices,
            "features": self.features, "dim_car": self.dim_car, "dim_gear_box": self.dim_gear_box,
            "dim_prodyear": self.dim_prodyear, "date_dim": self.date_dim, "fact_car": self.fact_car,
            "rejects": self.rejects, "duplicate_feature_report": self.duplicate_feature_report,
        }
        if name in getters:
            return getters[name]()
        return self.lookup(name)

    def primary_key_problems(self, tables: list[str]) -> DataFrame:
        return union_all([check_primary_key(self.stored(t), t, PRIMARY_KEYS[t]) for t in tables if t in PRIMARY_KEYS])

    def foreign_key_orphans(self, tables: list[str]) -> DataFrame:
        wanted = set(tables)
        parts = [
            check_foreign_key(self.stored(c), c, col, self.stored(p), pcol)
            for c, col, p, pcol in FOREIGN_KEYS
            if c in wanted and p in wanted
        ]
        if not parts:
            return self.spark.createDataFrame([], "child_table string, child_column string, value bigint, rows bigint")
        return union_all(parts)

    def check(self, tables: list[str]) -> None:
        """Fail when a key is null or repeated (staging_car may repeat feed ids) or a reference is orphaned."""
        pk = self.primary_key_problems([t for t in tables if t != "staging_car"])
        if pk.take(1):
            raise IntegrityError("primary key check failed")
        if self.foreign_key_orphans(tables).take(1):
            raise IntegrityError("foreign key check failed")

    # ------------------------------------------------------------ publish

    def publish(self, tables: list[str], manifest: str = "_manifest") -> DataFrame:
        """Check keys, then commit one manifest naming every table; returns (table_name, rows)."""
        self.check(tables)
        counts = union_all(
            [self.stored(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in tables]
        )
        paths = self.spark.createDataFrame([(t, self.path(t)) for t in tables], "table_name string, path string")
        rows = counts.join(paths, "table_name")
        store = TableStore(self.spark, self.root)
        version = store.latest(manifest)
        if version is None or version.tag != self.key:
            version = store.write(manifest, rows.coalesce(1), tag=self.key, again=True)
        return store.read(manifest, version).select("table_name", F.col("rows").cast("bigint"))


def published_table(spark: SparkSession, root: str, name: str, manifest: str = "_manifest") -> DataFrame:
    """Read one table of the latest published run."""
    m = TableStore(spark, root).read(manifest).filter(F.col("table_name") == name).select("path").first()
    if m is None:
        raise FileNotFoundError(f"{name} is not in the published manifest under {root}")
    return spark.read.parquet(m[0])
