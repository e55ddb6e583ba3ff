"""The job catalog: every job as a function of (spark, feeds_root).

``feeds_root`` is the folder holding the raw feed tables as
``<name>.parquet``. Jobs that store tables write them under ``out_root``
(default: a new folder under the cluster's shared ``spark.checkpoint.dir``)
and return what they stored, read back.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType
from starforge.functions import (
    clean_model_name,
    format_iso_date,
    is_missing,
    parse_amount,
    parse_dmy_date,
    price_change_amount,
    price_change_direction,
    split_title,
)
from starforge.operators import profiling, scd2
from starforge.operators.columns import strip_strings
from starforge.operators.history import StoredHistory
from starforge.operators.keys import assign_keys
from starforge.operators.predicates import filter_not_equal, rows_with_nulls
from starforge.operators.quality import type_violations, union_all
from starforge.operators.relational import head_rows
from starforge.operators.stored_features import StoredFeatures
from starforge.plans import audit, cleaning, forecast, market, normalize, staging, star, valuation
from starforge.plans.warehouse import (
    NORMALIZED_TABLES,
    PRIMARY_KEYS,
    WAREHOUSE_TABLES,
    WarehouseRun,
)
from starforge.schemas import CAR_LISTINGS, DIM_CAR, FEATURE_CHANGES, MAX_TEXT_LENGTH, RAW_FEEDS, TRACKED_ATTRIBUTES
from starforge.session import fresh_work_path, materialize
from starforge.sources.feeds import csv_load, csv_read, csv_write, feed_path, read_feed
from starforge.sources.searchable import SearchableTable
from starforge.sources.tables import TableStore, write_clustered

DEFAULT_AS_OF = "2024-01-01 00:00:00"


def _out(spark: SparkSession, name: str, out_root: str | None) -> str:
    return out_root or fresh_work_path(spark, name)


def _run(spark: SparkSession, root: str, name: str, out_root: str | None, as_of: str = DEFAULT_AS_OF) -> WarehouseRun:
    return WarehouseRun(spark, root, _out(spark, name, out_root), as_of)


def _store_and_read(spark: SparkSession, name: str, df: DataFrame, out_root: str | None, table: str | None = None) -> DataFrame:
    store = TableStore(spark, _out(spark, name, out_root))
    return store.read(table or name, store.write(table or name, df))


# ------------------------------------------------------------------ cleaning


def clean_features_feed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Typed, complete feature rows; rejects are stored and the rows exported as headed CSV."""
    out = _out(spark, "clean_features_feed", out_root)
    c = cleaning.clean_features(read_feed(spark, root, "car_listings"), persist=materialize)
    TableStore(spark, out).write("rejects", c.rejects)
    csv_write(c.rows, f"{out}/csv")
    return c.rows


def clean_new_price_feed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Parsed new-price rows; unparsable rows are stored as rejects and the rest exported as CSV."""
    out = _out(spark, "clean_new_price_feed", out_root)
    c = cleaning.clean_new_prices(read_feed(spark, root, "new_price_feed"), persist=materialize)
    TableStore(spark, out).write("rejects", c.rejects)
    csv_write(c.rows, f"{out}/csv")
    return c.rows


def clean_used_price_feed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Complete, parsed used-price rows; unreadable prices are stored as rejects."""
    out = _out(spark, "clean_used_price_feed", out_root)
    c = cleaning.clean_used_prices(read_feed(spark, root, "used_price_feed"), persist=materialize)
    TableStore(spark, out).write("rejects", c.rejects)
    csv_write(c.rows, f"{out}/csv")
    return c.rows


def parse_vehicle_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct title of both price feeds split by that feed's token threshold."""
    parts = []
    for feed, name, threshold in (
        ("new", "new_price_feed", cleaning.NEW_TITLE_THRESHOLD),
        ("used", "used_price_feed", cleaning.USED_TITLE_THRESHOLD),
    ):
        titles = read_feed(spark, root, name).select("car_model").filter(F.col("car_model").isNotNull()).distinct()
        t = split_title("car_model", threshold)
        model = t["model"]
        clean = clean_model_name(model) if feed == "new" else model
        parts.append(
            titles.select(
                F.lit(feed).alias("feed"), "car_model", t["tokens"].cast("int").alias("tokens"),
                t["manufacturer"].alias("manufacturer"), model.alias("model"),
                F.when(model.isNotNull(), clean).alias("clean_model"), t["prod_year"].alias("prod_year"),
            )
        )
    return parts[0].unionByName(parts[1])


def classify_gearbox(spark: SparkSession, root: str) -> DataFrame:
    """Gearbox class of every distinct new-price title, with the number of rows carrying it."""
    from starforge.functions import classify_gearbox as gearbox

    titles = read_feed(spark, root, "new_price_feed").filter(F.col("car_model").isNotNull())
    counts = titles.groupBy("car_model").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("car_model", gearbox("car_model").alias("gear_box_type"), "rows")


def parse_price_fields(spark: SparkSession, root: str) -> DataFrame:
    """Amounts and price changes of each scrape order as numbers, with a readability flag."""
    rows = read_feed(spark, root, "new_price_feed").dropDuplicates(["scrape_order"])
    old = parse_amount("old_price")
    new = parse_amount("new_price")
    amount = price_change_amount("price_change")
    parsed = rows.select(
        "scrape_order", "old_price", "new_price", "price_change",
        old.alias("old_amount"), new.alias("new_amount"),
        price_change_direction("price_change").alias("_dir"), amount.alias("change_amount"),
    )
    bad_old = ~is_missing("old_price") & F.col("old_amount").isNull()
    bad_new = ~is_missing("new_price") & F.col("new_amount").isNull()
    bad_chg = ~is_missing("price_change") & F.col("change_amount").isNull()
    return parsed.select(
        "scrape_order", "old_amount", "new_amount",
        F.when(F.col("change_amount").isNotNull(), F.col("_dir")).alias("change_direction"),
        "change_amount",
        (~(bad_old | bad_new | bad_chg)).alias("ok"),
    )


def parse_price_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text of the new-price feed parsed as day/month/year, with its ISO text."""
    texts = read_feed(spark, root, "new_price_feed").select("date_range").filter(F.col("date_range").isNotNull()).distinct()
    parsed = texts.withColumn("parsed", parse_dmy_date("date_range"))
    return parsed.withColumn("iso", format_iso_date("parsed"))


def strip_listing_text(spark: SparkSession, root: str) -> DataFrame:
    """The listings with edge Unicode whitespace stripped from every text cell."""
    return strip_strings(read_feed(spark, root, "car_listings"))


def quarantine_unparsable_prices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every unparsable new-price field, one row per scrape order and column, stored as a rejects table."""
    rows = read_feed(spark, root, "new_price_feed").dropDuplicates(["scrape_order"])
    return _store_and_read(spark, "quarantine_unparsable_prices", cleaning.new_price_failures(rows), out_root, "rejects")


def sentinel_price_filter(spark: SparkSession, root: str) -> DataFrame:
    """New-price rows without the shifted-row text '18/11/2020' as new price; nulls are kept."""
    return filter_not_equal(read_feed(spark, root, "new_price_feed"), "new_price", "18/11/2020")


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first rows of the new-price feed by scrape time, then scrape order."""
    return head_rows(read_feed(spark, root, "new_price_feed"), ["scraped_at", "scrape_order"], n)


def sorted_manufacturers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct manufacturer texts of the listings, numbered in code-point order."""
    makers = read_feed(spark, root, "car_listings").select("manufacturer").filter(F.col("manufacturer").isNotNull()).distinct()
    return assign_keys(makers, ["manufacturer"], "position").select("manufacturer", F.col("position").cast("int"))


def incomplete_used_rows(spark: SparkSession, root: str) -> DataFrame:
    """Used-price rows with a null in any column, unchanged."""
    return rows_with_nulls(read_feed(spark, root, "used_price_feed"))


def distinct_clean_new_prices(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned new-price rows, one per distinct scrape order, with scrape order and time kept."""
    rows = read_feed(spark, root, "new_price_feed").dropDuplicates(["scrape_order"])
    return cleaning.clean_new_prices(rows, keep=("scrape_order", "scraped_at"), persist=materialize).rows


# ------------------------------------------------------------------- profiles


def _raw_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every feed with the columns that its files have, declared or not."""
    return {name: spark.read.parquet(feed_path(root, name)) for name in RAW_FEEDS}


def profile_feed_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every raw feed."""
    parts = [profiling.profile_shape(df, name) for name, df in _raw_feeds(spark, root).items()]
    return union_all(parts)


def profile_feed_schema(spark: SparkSession, root: str) -> DataFrame:
    """Type, position and non-null count of every column of every raw feed."""
    return profiling.per_table(_raw_feeds(spark, root), profiling.profile_schema)


def profile_feed_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column of every raw feed."""
    return profiling.per_table(_raw_feeds(spark, root), profiling.profile_nulls)


def profile_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Values with edge whitespace, per column of every raw feed."""
    return profiling.per_table(_raw_feeds(spark, root), profiling.profile_whitespace)


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact nulls and approximate distinct counts of every column of every raw feed."""
    return profiling.per_table(_raw_feeds(spark, root), profiling.approx_profile)


def profile_column_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values (as text) of every listings column, with their row counts."""
    return profiling.profile_domains(read_feed(spark, root, "car_listings"))


def profile_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each column (but the first) among used-price rows with a null."""
    return profiling.profile_incomplete_rows(read_feed(spark, root, "used_price_feed"))


def inner_space_report(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the cleaned features, text cells still holding a space."""
    return profiling.inner_space_counts(cleaning.clean_features(read_feed(spark, root, "car_listings"), persist=materialize).rows)


# -------------------------------------------------------------------- staging


def stage_features(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The staging_car table (feed ids kept, nothing deleted), stored with its rejects and duplicate report."""
    run = _run(spark, root, "stage_features", out_root)
    run.feed_rejects("car_listings")
    run.duplicate_feature_report()
    return run.staging_car()


def stage_new_prices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The staging_new_car table with keys and every copy of duplicated rows removed, stored with rejects."""
    run = _run(spark, root, "stage_new_prices", out_root)
    run.feed_rejects("new_price_feed")
    return run.staging_new_car()


def stage_used_prices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The staging_old_car table with keys and every copy of duplicated rows removed, stored with rejects."""
    run = _run(spark, root, "stage_used_prices", out_root)
    run.feed_rejects("used_price_feed")
    return run.staging_old_car()


def stage_feeds(spark: SparkSession, root: str, out_root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean and stage all three feeds; report the row count of each table written."""
    run = _run(spark, root, "stage_feeds", out_root, as_of)
    tables = ["staging_car", "staging_new_car", "staging_old_car", "rejects", "duplicate_feature_report"]
    return run.publish(tables, manifest="_staging_manifest")


def duplicate_feature_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged feature rows repeated on the feature duplicate key."""
    clean = cleaning.clean_features(read_feed(spark, root, "car_listings"), persist=materialize).rows
    return staging.duplicate_feature_report(staging.stage_features(clean).rows)


def duplicate_price_groups(spark: SparkSession, root: str) -> DataFrame:
    """Typed new-price rows occurring more than once, before the staging delete."""
    clean = cleaning.clean_new_prices(read_feed(spark, root, "new_price_feed"), persist=materialize).rows
    return staging.duplicate_new_price_groups(clean)


# Staging column types the cleaned feature values must fit.
FEATURE_STAGING_TYPES = StructType(
    [StructField(c, StringType()) for c in
     ["manufacturer", "model", "prod_year", "category", "leather_interior", "fuel_type", "gear_box_type", "color"]]
    + [StructField("engine_volume", DecimalType(10, 2))]
)


def typed_load_rejects(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Cleaned feature values the staging types cannot hold, one row per id and column, stored."""
    clean = cleaning.clean_features(read_feed(spark, root, "car_listings"), persist=materialize).rows.dropDuplicates(["id"])
    problems = type_violations(clean, FEATURE_STAGING_TYPES, "id", MAX_TEXT_LENGTH)
    return _store_and_read(spark, "typed_load_rejects", problems, out_root, "rejects")


def assign_surrogate_keys(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Dense keys for the distinct vehicles of both staged price feeds, by natural order."""
    run = _run(spark, root, "assign_surrogate_keys", out_root)
    new = run.staging_new_car().select(F.lower("manufacturer").alias("manufacturer"), "model", "prod_year")
    used = run.staging_old_car().select(
        F.lower("manufacturer").alias("manufacturer"), "model", F.col("prodyear").alias("prod_year")
    )
    vehicles = new.union(used).distinct()
    return assign_keys(vehicles, ["manufacturer", "model", "prod_year"], "vehicle_key")


# ------------------------------------------------------------------ normalize


def build_year_lookup(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The conformed production-year lookup of all three staged feeds, stored: (yearid, prod_year)."""
    return _run(spark, root, "build_year_lookup", out_root).lookup("year")


def build_manufacturer_lookup(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The conformed, lower-cased manufacturer lookup of all three staged feeds, stored: (carid, manufacturer)."""
    return _run(spark, root, "build_manufacturer_lookup", out_root).lookup("car")


def build_model_lookup(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The conformed model-name lookup (case kept) of all three staged feeds, stored: (modelid, model_name)."""
    return _run(spark, root, "build_model_lookup", out_root).lookup("model")


def build_attribute_lookups(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The fuel, color, interior, category and gear box lookups, stored, stacked as (lookup, id, value)."""
    run = _run(spark, root, "build_attribute_lookups", out_root)
    return normalize.attribute_lookup_rows(run.attributes())


def build_car_price(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Priced vehicles (stored with lookup ids), shown with their natural columns."""
    run = _run(spark, root, "build_car_price", out_root)
    run.car_price()
    return run.car_price_natural().select("carpriceid", "manufacturer", "model", "prod_year", "condition")


def build_new_car_prices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Distinct dated new prices attached to every priced-vehicle row of their vehicle, stored with ids."""
    run = _run(spark, root, "build_new_car_prices", out_root)
    run.new_car_prices()
    return run.new_car_prices_natural().drop("carpriceid")


def build_old_car_prices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Distinct monthly used price ranges attached to every priced-vehicle row of their vehicle, stored with ids."""
    run = _run(spark, root, "build_old_car_prices", out_root)
    run.old_car_prices()
    return run.old_car_prices_natural().drop("carpriceid")


def build_features(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Distinct vehicle specifications with their measures, stored with eight lookup ids; shown with texts."""
    run = _run(spark, root, "build_features", out_root)
    run.features()
    cols = ["featureid", *normalize.FEATURE_TEXT, *normalize.FEATURE_MEASURES]
    return run.features_natural().select(*cols)


def normalize_feeds(spark: SparkSession, root: str, out_root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stage, then build and publish the twelve normalized tables after key checks; row counts."""
    run = _run(spark, root, "normalize_feeds", out_root, as_of)
    return run.publish(NORMALIZED_TABLES, manifest="_normalized_manifest")


# ----------------------------------------------------------------------- star


def build_dim_car(spark: SparkSession, root: str, out_root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The vehicle dimension: one current version per feature, stamped with the load time, stored."""
    return _run(spark, root, "build_dim_car", out_root, as_of).dim_car()


def build_dim_gear_box(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The gear box dimension, a copy of the gear box lookup reusing its ids, stored."""
    return _run(spark, root, "build_dim_gear_box", out_root).dim_gear_box()


def build_dim_prodyear(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The production-year dimension, a copy of the year lookup reusing its ids, stored."""
    return _run(spark, root, "build_dim_prodyear", out_root).dim_prodyear()


def build_date_dim(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The date dimension over the dates that carry prices, with padded English names, stored."""
    return _run(spark, root, "build_date_dim", out_root).date_dim()


def build_warehouse(spark: SparkSession, root: str, out_root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw feeds to all twenty tables in one run, published as one version; row counts.

    Unparsable and oversize rows are quarantined in the run's rejects table.
    """
    run = _run(spark, root, "build_warehouse", out_root, as_of)
    run.rejects()
    return run.publish(WAREHOUSE_TABLES)


def check_primary_keys(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Null or repeated primary keys of every keyed warehouse table."""
    run = _run(spark, root, "check_primary_keys", out_root)
    return run.primary_key_problems(list(PRIMARY_KEYS))


def check_foreign_keys(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Orphan foreign-key values across the warehouse tables."""
    return _run(spark, root, "check_foreign_keys", out_root).foreign_key_orphans(WAREHOUSE_TABLES)


# Columns of the current fact that describe it without the dimension tables.
CURRENT_FACT = [
    "manufacturer", "model", "prod_year", "gear_box_type", "price_date", "max_airbags", "avg_enginevolume",
    "leather_interior_count", "popular_color", "popular_fuel_type", "high_pricechange", "low_pricechange",
    "highest_price", "lowest_price",
]


def _store_current_fact(run: WarehouseRun) -> DataFrame:
    fact = star.fact_car_current(
        run.dim_car(), run.features_natural(), run.new_car_prices_natural(), run.old_car_prices_natural(), run.date_dim()
    ).withColumn("price_year", F.year("price_date"))
    path = f"{run.root}/fact_car_current-{run.key}-{uuid.uuid4().hex[:8]}"
    write_clustered(fact, path, ["price_year"], ["price_date", "manufacturer", "model"])
    return run.spark.read.schema(fact.schema).parquet(path).select(*CURRENT_FACT)


def fact_car_current(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The fact of current vehicle versions and their own prices, stored by price year and sorted by date."""
    return _store_current_fact(_run(spark, root, "fact_car_current", out_root))


# The fact can be searched by each of these alone.
FACT_KEYS = {
    "price_date": ["price_date"], "vehicle": ["manufacturer", "model", "prod_year"], "prod_year": ["prod_year"], "gear_box_type": ["gear_box_type"],
}


def look_up_fact_by_key(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the current fact for searches by vehicle, date, year or gear box, and find the last of each."""
    out = _out(spark, "look_up_fact_by_key", out_root)
    fact = SearchableTable(spark, f"{out}/searchable-{uuid.uuid4().hex[:8]}", FACT_KEYS)
    fact.store(fact_car_current(spark, root, out))
    return union_all([fact.search(key, fact.greatest(key)).select(F.lit(key).alias("lookup"), *CURRENT_FACT) for key in FACT_KEYS])


def csv_feed_roundtrip(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The listings written as headed CSV and read back with their declared schema."""
    path = f"{_out(spark, 'csv_feed_roundtrip', out_root)}/car_listings_csv"
    csv_write(read_feed(spark, root, "car_listings"), path)
    return csv_read(spark, path, CAR_LISTINGS)


# -------------------------------------------------------------------- reports


def prices_by_valid_version(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """New prices of each vehicle and date beside the vehicle versions that were valid on that date."""
    run = _run(spark, root, "prices_by_valid_version", out_root)
    return valuation.prices_by_valid_version(scd2.apply_changes(_changes(spark, root)), run.staging_new_car())


def used_value_by_age(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The median share of the first new price that used prices still reach, per manufacturer and age."""
    run = _run(spark, root, "used_value_by_age", out_root)
    return valuation.used_value_by_age(run.staging_new_car(), run.staging_old_car())


def used_price_forecast(spark: SparkSession, root: str, out_root: str | None = None, since: str = "2023-01-01") -> DataFrame:
    """Average used prices from ``since`` on, forecast for each vehicle and month from earlier months alone."""
    out = _out(spark, "used_price_forecast", out_root)
    prices = forecast.monthly_prices(WarehouseRun(spark, root, out).staging_old_car())
    store = TableStore(spark, out)
    model = store.read("price_forecast_model", store.write("price_forecast_model", forecast.train_forecast(prices, since)))
    wanted = prices.where(F.col("month") >= F.lit(since).cast("date"))
    return store.read("price_forecast", store.write("price_forecast", forecast.forecast(model, wanted, since)))


def compare_listing_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's price beside the typical price of the most similar listings."""
    listings = read_feed(spark, root, "car_listings")
    return market.compare_listing_prices(cleaning.clean_features(listings).rows, listings)


def index_new_prices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """A monthly new-price index per manufacturer that follows the same vehicles."""
    return market.index_new_prices(_run(spark, root, "index_new_prices", out_root).staging_new_car())


def link_titles_to_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """The listed vehicle that each title of the price feeds names."""
    features = cleaning.clean_features(read_feed(spark, root, "car_listings")).rows
    return market.link_titles_to_vehicles(features, read_feed(spark, root, "new_price_feed"), read_feed(spark, root, "used_price_feed"))


def report_fact_by_period(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The stored fact with its date dimension, summed up by manufacturer, model, year and month."""
    run = _run(spark, root, "report_fact_by_period", out_root)
    return market.report_fact_by_period(_store_current_fact(run), run.date_dim())


def audit_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """What became of the rows of each raw feed, as counts and shares."""
    feeds = [read_feed(spark, root, name) for name in ("car_listings", "new_price_feed", "used_price_feed")]
    return audit.feed_outcomes(*feeds, persist=materialize)

# -------------------------------------------------------------------- history


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "feature_snapshots")


def snapshot_times(snapshots: DataFrame) -> list:
    """The export times present, oldest first (one value per monthly export)."""
    return [r[0] for r in snapshots.select("snapshot_ts").distinct().orderBy("snapshot_ts").collect()]


def _first_two_syncs(spark: SparkSession, root: str, out_root: str | None, name: str) -> scd2.SyncResult:
    """Sync the first export into an empty dimension (stored), then sync the second into it."""
    snaps = _snapshots(spark, root)
    times = snapshot_times(snaps)
    store = TableStore(spark, _out(spark, name, out_root))
    first = scd2.sync_snapshot(scd2.empty_dimension(spark), scd2.snapshot_source(snaps, times[0]), times[0], key_mark=0)
    d1 = store.read("dim_car", store.write("dim_car", first.dimension, tag=f"snapshot-{times[0]:%Y%m%d}"))
    return scd2.sync_snapshot(d1, scd2.snapshot_source(snaps, times[1]), times[1])


def scd2_sync_snapshot(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every version after syncing the second export into the dimension built from the first, stored."""
    out = _out(spark, "scd2_sync_snapshot", out_root)
    result = _first_two_syncs(spark, root, out, "scd2_sync_snapshot")
    store = TableStore(spark, out)
    return store.read("dim_car", store.write("dim_car", result.dimension, tag="second-sync"))


def scd2_sync_new_keys(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Versions the second sync opens for features with no current version."""
    return _first_two_syncs(spark, root, out_root, "scd2_sync_new_keys").opened_new


def scd2_expire_changed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Current versions the second sync closes because their attributes changed."""
    return _first_two_syncs(spark, root, out_root, "scd2_expire_changed").closed_changed


def scd2_insert_changed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """New versions the second sync opens for features whose attributes changed."""
    return _first_two_syncs(spark, root, out_root, "scd2_insert_changed").opened_changed


def scd2_expire_missing(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Current versions the second sync closes because their feature left the export."""
    return _first_two_syncs(spark, root, out_root, "scd2_expire_missing").closed_missing


def replay_snapshots(spark: SparkSession, snapshots: DataFrame, root: str) -> StoredHistory:
    """Sync every export in time order into the dimension stored under ``root``, one published version each.

    A sync stores only what the export changed. A replay that was stopped
    resumes after the last published export.
    """
    history = StoredHistory(spark, root)
    for ts in snapshot_times(snapshots):
        history.sync(scd2.snapshot_source(snapshots, ts), ts)
    return history


def scd2_replay_snapshots(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Full history of the vehicle dimension from every monthly export, oldest first."""
    return replay_snapshots(spark, _snapshots(spark, root), _out(spark, "scd2_replay_snapshots", out_root)).versions()


def scd2_purge_expired(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The replayed history minus closed versions of features still in the latest export, stored."""
    out = _out(spark, "scd2_purge_expired", out_root)
    snaps = _snapshots(spark, root)
    history = replay_snapshots(spark, snaps, f"{out}/history").versions()
    latest = scd2.snapshot_source(snaps, snapshot_times(snaps)[-1])
    return _store_and_read(spark, "scd2_purge_expired", scd2.purge_expired(history, latest), out, "dim_car")


def dim_car_as_of(spark: SparkSession, root: str, t: str = "2024-05-15 00:00:00", out_root: str | None = None) -> DataFrame:
    """The replayed vehicle dimension as it stood at instant ``t``."""
    return scd2.as_of_view(scd2_replay_snapshots(spark, root, out_root), t)


def log_snapshot_changes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every value that changed from one monthly export to the next, stored as an audit trail."""
    snaps = _snapshots(spark, root)
    return _store_and_read(spark, "log_snapshot_changes", scd2.snapshot_changes(snaps, snapshot_times(snaps)), out_root, "snapshot_changes")


def edit_stored_dim_car(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Insert, update and delete on the stored vehicle dimension, a day apart, after all exports were synced."""
    out = _out(spark, "edit_stored_dim_car", out_root)
    snaps = _snapshots(spark, root)
    history = replay_snapshots(spark, snaps, out)
    last = snapshot_times(snaps)[-1]
    added = [(None, "TOYOTA", "INNOVA", 18, 4, "YES", "SILVER", "PETROL")]
    columns = StructType([f for f in DIM_CAR.fields if f.name in (scd2.KEY, *TRACKED_ATTRIBUTES)])
    history.insert(spark.createDataFrame(added, columns), last + timedelta(days=1))
    history.update(F.col("fuel_type") == "Diesel", {"engine_volume": 20, "color": "Black"}, last + timedelta(days=2))
    history.delete(F.col("airbags") == 2, last + timedelta(days=3))
    return history.versions()


def edit_features_and_sync(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Insert, update and delete on the stored features, a day apart; the vehicle dimension's history follows each."""
    run = _run(spark, root, "edit_features_and_sync", out_root)
    features, history = StoredFeatures(spark, f"{run.root}/features"), StoredHistory(spark, f"{run.root}/history")
    start = datetime.fromisoformat(run.as_of)
    features.start(run.features(), run.all_lookups(), start)
    history.start(run.dim_car())
    added = [("velmora", "Tessa", "2022", "Sedan", "No", "Black", "Petrol", "Automatic", 13000, 4, 12, 3)]
    statements = [
        lambda at: features.insert(spark.createDataFrame(added, normalize.FEATURE_TEXT + normalize.FEATURE_MEASURES), at),
        lambda at: features.update(F.col("fuel_type") == "LPG", {"engine_volume": 20}, at),
        lambda at: features.delete(F.col("category") == "Limousine", at),
    ]
    for day, statement in enumerate(statements, 1):
        at = start + timedelta(days=day)
        statement(at)
        history.sync(star.dim_car(features.rows(), at), at)
    return history.versions()


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "feature_changes")


def scd2_apply_changes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every version from applying the change feed as upserts and deletes, stored."""
    return _store_and_read(spark, "scd2_apply_changes", scd2.apply_changes(_changes(spark, root)), out_root, "dim_car")


def scd2_apply_statements(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every version from applying the feed with statement rules; rejected inserts are stored too."""
    out = _out(spark, "scd2_apply_statements", out_root)
    versions, rejected = scd2.apply_statements(_changes(spark, root))
    store = TableStore(spark, out)
    store.write("rejected_inserts", rejected)
    return store.read("dim_car", store.write("dim_car", versions))


def scd2_late_change_rejects(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Changes that arrive after a newer change of the same feature, stored as rejects."""
    return _store_and_read(spark, "scd2_late_change_rejects", scd2.late_changes(_changes(spark, root)), out_root, "rejects")


def check_history_rules(spark: SparkSession, root: str) -> DataFrame:
    """Broken type-2 rules in the history built from the change feed (empty when correct)."""
    return scd2.history_violations(scd2.apply_changes(_changes(spark, root)))


# ------------------------------------------------------------------ streaming


def stream_clean_new_prices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The new-price feed ingested as a stream: cleaned rows once per scrape order, rejects stored."""
    from starforge.streaming import jobs

    return jobs.clean_new_price_stream(spark, root, _out(spark, "stream_clean_new_prices", out_root))


def stream_clean_used_prices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The used-price feed ingested as a stream: cleaned rows once per scrape order, rejects stored."""
    from starforge.streaming import jobs

    return jobs.clean_used_price_stream(spark, root, _out(spark, "stream_clean_used_prices", out_root))


def stream_daily_new_price_stats(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per-manufacturer daily new-price statistics kept current from the streamed feed."""
    from starforge.streaming import jobs

    return jobs.daily_new_price_stats_stream(spark, root, _out(spark, "stream_daily_new_price_stats", out_root))


def stream_used_against_new_price(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Each streamed used price beside the newest new price of its vehicle known at that time."""
    from starforge.streaming import jobs

    return jobs.used_against_new_stream(spark, root, _out(spark, "stream_used_against_new_price", out_root))


def windowed_scrape_counts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Hourly counts of scraped new-price rows from a watermarked stream."""
    from starforge.streaming import jobs

    return jobs.windowed_scrape_counts_stream(spark, root, _out(spark, "windowed_scrape_counts", out_root))


def stream_upsert_current_features(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Current feature state merged from the streamed change feed."""
    from starforge.streaming import jobs

    return jobs.upsert_current_features_stream(spark, root, _out(spark, "stream_upsert_current_features", out_root))


def scd2_change_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The type-2 vehicle dimension kept current from the streamed change feed; late changes rejected."""
    from starforge.streaming import jobs

    return jobs.change_stream_to_dimension(spark, root, _out(spark, "scd2_change_stream", out_root))


def incremental_model_keys(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The model-name lookup grown month by month of scrape time, keys continuing above the highest issued."""
    from starforge.plans.lookups import grow_model_keys

    rows = distinct_clean_new_prices(spark, root)
    store = TableStore(spark, _out(spark, "incremental_model_keys", out_root))
    return grow_model_keys(rows, store)


def listing_price_model(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Listing prices learned from cleaned specifications; a prediction for every cleaned listing."""
    from starforge.plans.pricing import train_and_predict

    listings = read_feed(spark, root, "car_listings")
    clean = cleaning.clean_features(listings, persist=materialize).rows
    return train_and_predict(clean, listings.select("id", "price"), _out(spark, "listing_price_model", out_root))


def rejects_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Quarantined rows per feed and failing column, from one cleaning and staging run."""
    run = _run(spark, root, "rejects_summary", out_root)
    return (
        cleaning.explode_rejects(run.rejects())
        .groupBy("feed", "column_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("record_id").alias("records"))
    )
