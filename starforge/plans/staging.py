"""Staging: typed tables with surrogate keys, trimmed text and duplicates handled.

Text loses edge spaces (U+0020 only, as SQL ``TRIM``). Rows a staging type
cannot hold (text over 255 characters, decimals that overflow) go to rejects
rather than failing the whole load. Price rows repeated on every column but
the key are deleted, all copies; feature rows keep their feed ids and are
only reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import trim_spaces
from starforge.operators.keys import assign_keys
from starforge.operators.quality import delete_duplicated, duplicate_groups, fits_types
from starforge.schemas import MAX_TEXT_LENGTH, STAGING_CAR, STAGING_NEW_CAR, STAGING_OLD_CAR

NEW_DUPLICATE_KEY = [
    "old_price", "new_price", "date_range", "manufacturer", "model",
    "prod_year", "gear_box_type", "price_variation", "price_change",
]
USED_DUPLICATE_KEY = [
    "month_year", "average_price", "minimum_price", "maximum_price", "manufacturer", "model", "prodyear",
]
# Cylinders and gear box are left out of the feature duplicate report's key.
FEATURE_DUPLICATE_KEY = [
    "car_priceid", "manufacturer", "model", "prodyear", "category", "leather_interior",
    "fuel_type", "engine_volume", "mileage", "color", "airbags",
]

# Order that numbers staged price rows; manufacturer, model and year come first.
NEW_KEY_ORDER = ["manufacturer", "model", "prod_year", "date_range", "old_price", "new_price",
                 "price_change", "price_variation", "gear_box_type"]
USED_KEY_ORDER = ["manufacturer", "model", "prodyear", "month_year", "average_price",
                  "minimum_price", "maximum_price"]


@dataclass
class Staged:
    rows: DataFrame
    rejects: DataFrame


def _type_rejects(bad: DataFrame, schema, feed: str, id_col: str | None) -> DataFrame:
    """Rows with values that do not fit the staging types, with the columns and values that do not."""
    fields = [f for f in schema.fields if f.name in bad.columns]
    misfits = [(f.name, ~fits_types(schema, MAX_TEXT_LENGTH, [f.name])) for f in fields]
    record = F.col(id_col).cast("string") if id_col else F.lit(None).cast("string")
    return bad.select(
        F.lit(feed).alias("feed"),
        record.alias("record_id"),
        F.array_compact(F.array(*[F.when(bad_one, F.lit(c)) for c, bad_one in misfits])).alias("failed_columns"),
        F.array_compact(F.array(*[F.when(bad_one, F.col(c).cast("string")) for c, bad_one in misfits])).alias("raw_values"),
    )


def _split_by_type(df: DataFrame, schema, feed: str, id_col: str | None) -> Staged:
    ok = fits_types(schema, MAX_TEXT_LENGTH, [c for c in df.columns])
    return Staged(df.filter(ok), _type_rejects(df.filter(~ok), schema, feed, id_col))


def _carried_id(clean: DataFrame) -> str | None:
    return "scrape_order" if "scrape_order" in clean.columns else None


def _carried(clean: DataFrame) -> list[str]:
    """Columns that say where a price row comes from; they stay beside the typed ones."""
    return [c for c in ("scrape_order", "batch_year") if c in clean.columns]


def typed_new_prices(clean: DataFrame) -> Staged:
    """Typed, trimmed new-price rows before the duplicate delete, with type rejects."""
    typed = clean.select(
        F.col("old_price").cast("decimal(18,2)").alias("old_price"),
        F.col("new_price").cast("decimal(18,2)").alias("new_price"),
        F.col("date_range").cast("timestamp_ntz").alias("date_range"),
        trim_spaces("manufacturer").alias("manufacturer"),
        trim_spaces("model").alias("model"),
        F.col("prod_year").cast("string").alias("prod_year"),
        trim_spaces("gear_box_type").alias("gear_box_type"),
        trim_spaces("price_variation").alias("price_variation"),
        F.col("price_change").cast("decimal(10,2)").alias("price_change"),
        *_carried(clean),
    )
    return _split_by_type(typed, STAGING_NEW_CAR, "new_price_feed", _carried_id(clean))


def stage_new_prices(clean: DataFrame) -> Staged:
    """The staging_new_car table: keyed, with every copy of duplicated rows removed."""
    typed = typed_new_prices(clean)
    rows = delete_duplicated(typed.rows.select(*NEW_DUPLICATE_KEY), NEW_DUPLICATE_KEY)
    keyed = assign_keys(rows, NEW_KEY_ORDER, "new_carid")
    return Staged(keyed.select(*STAGING_NEW_CAR.fieldNames()), typed.rejects)


def typed_used_prices(clean: DataFrame) -> Staged:
    """Typed, trimmed used-price rows before the duplicate delete, with type rejects."""
    typed = clean.select(
        trim_spaces("month_year").alias("month_year"),
        F.col("average_price").cast("decimal(10,2)").alias("average_price"),
        F.col("minimum_price").cast("decimal(10,2)").alias("minimum_price"),
        F.col("maximum_price").cast("decimal(10,2)").alias("maximum_price"),
        trim_spaces("manufacturer").alias("manufacturer"),
        trim_spaces("model").alias("model"),
        trim_spaces("prod_year").alias("prodyear"),
        *_carried(clean),
    )
    return _split_by_type(typed, STAGING_OLD_CAR, "used_price_feed", _carried_id(clean))


def stage_used_prices(clean: DataFrame) -> Staged:
    """The staging_old_car table: keyed, with every copy of duplicated rows removed."""
    split = typed_used_prices(clean)
    rows = delete_duplicated(split.rows.select(*USED_DUPLICATE_KEY), USED_DUPLICATE_KEY)
    keyed = assign_keys(rows, USED_KEY_ORDER, "old_carid")
    return Staged(keyed.select(*STAGING_OLD_CAR.fieldNames()), split.rejects)


def stage_features(clean: DataFrame) -> Staged:
    """The staging_car table: feed ids kept, every row kept, text trimmed, types enforced."""
    typed = clean.select(
        F.col("id").alias("car_priceid"),
        trim_spaces("manufacturer").alias("manufacturer"),
        trim_spaces("model").alias("model"),
        trim_spaces("prod_year").alias("prodyear"),
        trim_spaces("category").alias("category"),
        trim_spaces("leather_interior").alias("leather_interior"),
        trim_spaces("fuel_type").alias("fuel_type"),
        F.col("engine_volume").try_cast("decimal(10,2)").alias("engine_volume"),
        F.col("engine_volume").alias("_ev_raw"),
        F.col("mileage").cast("int").alias("mileage"),
        F.col("cylinders").cast("int").alias("cylinders"),
        trim_spaces("gear_box_type").alias("gear_box_type"),
        trim_spaces("color").alias("color"),
        F.col("airbags").cast("int").alias("airbags"),
    )
    fits = fits_types(STAGING_CAR, MAX_TEXT_LENGTH) & ~(F.col("_ev_raw").isNotNull() & F.col("engine_volume").isNull())
    rejects = _type_rejects(typed.filter(~fits).withColumn("engine_volume", F.col("_ev_raw")), STAGING_CAR, "car_listings", "car_priceid")
    return Staged(typed.filter(fits).select(*STAGING_CAR.fieldNames()), rejects)


def duplicate_feature_report(staging_car: DataFrame) -> DataFrame:
    """Groups of staged feature rows repeated on the feature duplicate key, with their size."""
    return duplicate_groups(staging_car, FEATURE_DUPLICATE_KEY, "copies")


def duplicate_new_price_groups(clean: DataFrame) -> DataFrame:
    """Groups of typed new-price rows occurring more than once, before the delete."""
    return duplicate_groups(typed_new_prices(clean).rows.select(*NEW_DUPLICATE_KEY), NEW_DUPLICATE_KEY, "copies")
