"""Declared schemas of the raw feeds, staging tables and warehouse tables."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "long": LongType(),
    "integer": IntegerType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema(spec: str) -> StructType:
    """A nullable StructType from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = part.split()
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[type_name]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)

NEW_PRICE_FEED = schema(
    "scrape_order string, car_model string, old_price string, price_change string, "
    "new_price string, date_range string, scraped_at timestamp_ntz"
)
USED_PRICE_FEED = schema(
    "scrape_order string, car_model string, month_year string, average_price string, "
    "minimum_price string, maximum_price string, scraped_at timestamp_ntz"
)
CAR_LISTINGS = schema(
    "id bigint, price bigint, levy string, manufacturer string, model string, prod_year int, "
    "category string, leather_interior string, fuel_type string, engine_volume string, "
    "mileage string, cylinders double, gear_box_type string, drive_wheels string, doors string, "
    "wheel string, color string, airbags int"
)
FEATURE_CHANGES = schema(
    "seq bigint, ts timestamp_ntz, op string, featureid bigint, manufacturer string, "
    "model string, engine_volume int, airbags int, interior string, color string, fuel_type string"
)
FEATURE_SNAPSHOTS = schema(
    "snapshot_ts timestamp_ntz, featureid bigint, manufacturer string, model string, "
    "engine_volume decimal(10,2), airbags int, interior string, color string, fuel_type string"
)

RAW_FEEDS = {
    "new_price_feed": NEW_PRICE_FEED,
    "used_price_feed": USED_PRICE_FEED,
    "car_listings": CAR_LISTINGS,
    "feature_changes": FEATURE_CHANGES,
    "feature_snapshots": FEATURE_SNAPSHOTS,
}

CLEAN_FEATURES = schema(
    "id bigint, manufacturer string, model string, prod_year string, category string, "
    "leather_interior string, fuel_type string, engine_volume double, mileage int, "
    "cylinders int, gear_box_type string, color string, airbags int"
)
CLEAN_NEW_PRICES = schema(
    "old_price decimal(18,2), new_price decimal(18,2), date_range date, manufacturer string, "
    "model string, prod_year int, gear_box_type string, price_variation string, "
    "price_change decimal(10,2)"
)
CLEAN_USED_PRICES = schema(
    "month_year string, average_price decimal(10,2), minimum_price decimal(10,2), "
    "maximum_price decimal(10,2), manufacturer string, model string, prod_year string"
)

STAGING_NEW_CAR = schema(
    "new_carid bigint, old_price decimal(18,2), new_price decimal(18,2), date_range timestamp_ntz, "
    "manufacturer string, model string, prod_year string, gear_box_type string, "
    "price_variation string, price_change decimal(10,2)"
)
STAGING_OLD_CAR = schema(
    "old_carid bigint, month_year string, average_price decimal(10,2), minimum_price decimal(10,2), "
    "maximum_price decimal(10,2), manufacturer string, model string, prodyear string"
)
STAGING_CAR = schema(
    "car_priceid bigint, manufacturer string, model string, prodyear string, category string, "
    "leather_interior string, fuel_type string, engine_volume decimal(10,2), mileage int, "
    "cylinders int, gear_box_type string, color string, airbags int"
)

# Longest text a staging column holds (VARCHAR(255)).
MAX_TEXT_LENGTH = 255

DIM_CAR = schema(
    "dim_carid bigint, featureid bigint, manufacturer string, model string, engine_volume int, "
    "airbags int, interior string, color string, fuel_type string, current_flag boolean, "
    "effective_timestamp timestamp_ntz, expired_timestamp timestamp_ntz"
)
DIM_CAR_COLUMNS = DIM_CAR.fieldNames()
# Attributes whose change opens a new version of a vehicle.
TRACKED_ATTRIBUTES = ["manufacturer", "model", "engine_volume", "airbags", "interior", "color", "fuel_type"]

FACT_CAR = schema(
    "dim_carid bigint, date_id bigint, dim_prodyearid bigint, dim_gear_boxid bigint, "
    "max_airbags int, avg_enginevolume int, leather_interior_count bigint, popular_color int, "
    "popularfuel_type int, high_pricechange int, low_pricechange int, highest_price int, "
    "lowest_price int"
)
