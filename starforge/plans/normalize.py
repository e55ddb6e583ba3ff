"""Normalization: lookups, priced vehicles, price tables and features.

Lookups are keyed distinct values (null included, never joined). A priced
vehicle is one (manufacturer, model, year, condition); each dated new price
and monthly used price attaches to every priced-vehicle row of its vehicle,
whatever the condition, so a vehicle in both feeds gets each price under
both of its rows. Keys are dense ranks of the natural values, so a rerun
gives the same ids.

Every step reduces rows before it joins: price rows are made distinct on
their natural values first, so a vehicle holding a large share of the feed
is collapsed before any join on the vehicle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import parse_year_month, round_int
from starforge.operators.keys import assign_keys
from starforge.operators.relational import Lookup, resolve_keys


@dataclass
class StagedFeeds:
    """The three staging tables."""

    car: DataFrame  # staging_car
    new: DataFrame  # staging_new_car
    used: DataFrame  # staging_old_car


VEHICLE = ["manufacturer", "model", "prod_year"]


# Single-feed attribute lookups: table name -> (key column, value column, staging column).
ATTRIBUTE_LOOKUPS = {
    "fuel": ("fuelid", "fuel_type", "fuel_type"),
    "color": ("colorid", "color", "color"),
    "interior": ("interiorid", "leather_interior", "leather_interior"),
    "category": ("categoryid", "category_name", "category"),
    "gear_box": ("gearboxid", "gear_box_type", "gear_box_type"),
}


def keyed_lookups(values: list[DataFrame]) -> DataFrame:
    """Several lookups from one pass and one key assignment: (lookup, value, id).

    Ids are dense ranks of the value within its lookup, null last.
    """
    distinct = reduce(lambda a, b: a.union(b), values).distinct()
    keyed = assign_keys(distinct, ["lookup", "value"], "_rank")
    # One row per lookup: the rank just before its first value.
    starts = keyed.groupBy("lookup").agg((F.min("_rank") - 1).alias("_base"))
    return keyed.join(F.broadcast(starts), "lookup").select("lookup", "value", (F.col("_rank") - F.col("_base")).alias("id"))


def _tagged(rows: DataFrame, lookup: str, value) -> DataFrame:
    return rows.select(F.lit(lookup).alias("lookup"), value.cast("string").alias("value"))


def attribute_lookups(car: DataFrame) -> DataFrame:
    """The five lookups that need the staged features only."""
    return keyed_lookups([_tagged(car, name, F.col(source)) for name, (_, _, source) in ATTRIBUTE_LOOKUPS.items()])


def conformed_lookups(s: StagedFeeds) -> DataFrame:
    """Production years, lower-cased manufacturers and model names (case kept) of all three feeds."""
    years = [_tagged(s.car, "year", F.col("prodyear")), _tagged(s.new, "year", F.col("prod_year")), _tagged(s.used, "year", F.col("prodyear"))]
    feeds = [s.car, s.new, s.used]
    makers = [_tagged(feed, "car", F.lower("manufacturer")) for feed in feeds]
    return keyed_lookups(years + makers + [_tagged(feed, "model", F.col("model")) for feed in feeds])


# Column names of each lookup table: name -> (key column, value column).
LOOKUP_COLUMNS = {
    "year": ("yearid", "prod_year"),
    "car": ("carid", "manufacturer"),
    "model": ("modelid", "model_name"),
    **{name: (key, value) for name, (key, value, _) in ATTRIBUTE_LOOKUPS.items()},
}


def lookup_table(lookups: DataFrame, name: str) -> DataFrame:
    """One lookup, with its own key and value column names, from a table of several."""
    key, value = LOOKUP_COLUMNS[name]
    return lookups.filter(F.col("lookup") == name).select(F.col("id").alias(key), F.col("value").alias(value))


@dataclass
class Lookups:
    year: DataFrame
    car: DataFrame
    model: DataFrame
    attributes: dict[str, DataFrame]


def _vehicle_lookups(lk: Lookups) -> list[Lookup]:
    return [
        Lookup(lk.model, "model", "model_name", "modelid"),
        Lookup(lk.car, "manufacturer", "manufacturer", "carid"),
        Lookup(lk.year, "prod_year", "prod_year", "yearid"),
    ]


def _new_vehicles(s: StagedFeeds) -> DataFrame:
    return s.new.select(F.lower("manufacturer").alias("manufacturer"), "model", "prod_year")


def _used_vehicles(s: StagedFeeds) -> DataFrame:
    return s.used.select(F.lower("manufacturer").alias("manufacturer"), "model", F.col("prodyear").alias("prod_year"))


def car_price(s: StagedFeeds, lk: Lookups) -> DataFrame:
    """Priced vehicles with natural columns and lookup ids.

    Columns: carpriceid, manufacturer, model, prod_year, condition ('1' new,
    '0' used), modelid, carid, yearid. Rows with a null vehicle part drop.
    """
    tagged = _new_vehicles(s).withColumn("condition", F.lit("1")).unionByName(
        _used_vehicles(s).withColumn("condition", F.lit("0"))
    )
    vehicles = tagged.dropna(subset=VEHICLE).distinct()
    resolved = resolve_keys(vehicles, _vehicle_lookups(lk), keep_values=True)
    return assign_keys(resolved, [*VEHICLE, "condition"], "carpriceid").select(
        "carpriceid", *VEHICLE, "condition", "modelid", "carid", "yearid"
    )


CAR_PRICE_STORED = ["carpriceid", "modelid", "carid", "yearid", "condition"]


def new_car_prices(s: StagedFeeds, cp: DataFrame) -> DataFrame:
    """Distinct dated new prices attached to every priced-vehicle row of their vehicle.

    Distinctness is taken on the staged values; the date and the rounding to
    integers come after, so two rows may become equal.
    """
    prices = s.new.select(
        F.lower("manufacturer").alias("manufacturer"), "model", "prod_year",
        "date_range", "new_price", "price_change", "price_variation",
    ).distinct()
    attached = prices.join(cp.select("carpriceid", *VEHICLE, "condition"), VEHICLE, "inner")
    keyed = assign_keys(
        attached, ["carpriceid", "date_range", "new_price", "price_change", "price_variation"], "new_car_priceid"
    )
    return keyed.select(
        "new_car_priceid", "carpriceid", *VEHICLE, "condition",
        F.to_date("date_range").alias("date_range"),
        round_int("new_price").alias("new_price"),
        round_int("price_change").alias("price_change"),
        "price_variation",
    )


NEW_PRICES_STORED = ["new_car_priceid", "carpriceid", "date_range", "new_price", "price_change", "price_variation"]


def old_car_prices(s: StagedFeeds, cp: DataFrame) -> DataFrame:
    """Distinct monthly used price ranges attached to every priced-vehicle row of their vehicle."""
    prices = s.used.select(
        F.lower("manufacturer").alias("manufacturer"), "model", F.col("prodyear").alias("prod_year"),
        "month_year", "maximum_price", "minimum_price", "average_price",
    ).distinct()
    attached = prices.join(cp.select("carpriceid", *VEHICLE, "condition"), VEHICLE, "inner")
    keyed = assign_keys(
        attached, ["carpriceid", "month_year", "maximum_price", "minimum_price", "average_price"], "old_car_priceid"
    )
    return keyed.select(
        "old_car_priceid", "carpriceid", *VEHICLE, "condition",
        parse_year_month("month_year").alias("month_year"),
        round_int("maximum_price").alias("max_price"),
        round_int("minimum_price").alias("min_price"),
        round_int("average_price").alias("avg_price"),
    )


def price_dates(new: DataFrame, used: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dates that the two price tables hold, straight from the staged rows: every complete vehicle is priced."""
    return (
        new.dropna(subset=VEHICLE).select(F.to_date("date_range").alias("date_range")),
        used.dropna(subset=["manufacturer", "model", "prodyear"]).select(parse_year_month("month_year").alias("month_year")),
    )


OLD_PRICES_STORED = ["old_car_priceid", "carpriceid", "month_year", "max_price", "min_price", "avg_price"]

FEATURE_TEXT = ["manufacturer", "model", "prod_year", "category", "leather_interior", "color", "fuel_type", "gear_box_type"]
FEATURE_MEASURES = ["mileage", "cylinders", "airbags", "engine_volume"]


def specifications(car: DataFrame) -> DataFrame:
    """The distinct complete vehicle specifications of the staged listings, as texts and measures."""
    return car.select(
        F.lower("manufacturer").alias("manufacturer"), "model", F.col("prodyear").alias("prod_year"),
        "category", "leather_interior", "color", "fuel_type", "gear_box_type",
        F.col("mileage").cast("decimal(18,2)").alias("mileage"),
        F.col("cylinders").cast("int").alias("cylinders"),
        F.col("airbags").cast("int").alias("airbags"),
        F.col("engine_volume").cast("decimal(18,2)").alias("engine_volume"),
    ).dropna(subset=FEATURE_TEXT).distinct()


def features(s: StagedFeeds, lk: Lookups) -> DataFrame:
    """Distinct vehicle specifications with their eight lookup ids and four measures.

    The feed id is not part of a specification, so the same specification
    listed under several ids is one feature.
    """
    a = lk.attributes
    resolved = resolve_keys(
        specifications(s.car),
        _vehicle_lookups(lk)
        + [
            Lookup(a["category"], "category", "category_name", "categoryid"),
            Lookup(a["interior"], "leather_interior", "leather_interior", "interiorid"),
            Lookup(a["color"], "color", "color", "colorid"),
            Lookup(a["fuel"], "fuel_type", "fuel_type", "fuelid"),
            Lookup(a["gear_box"], "gear_box_type", "gear_box_type", "gearboxid"),
        ],
        keep_values=True,
    )
    return assign_keys(resolved, FEATURE_TEXT + FEATURE_MEASURES, "featureid")


FEATURES_STORED = [
    "featureid", "modelid", "categoryid", "interiorid", "colorid", "fuelid", "gearboxid", "carid", "yearid",
    "mileage", "cylinders", "airbags", "engine_volume",
]


def attribute_lookup_rows(attributes: dict[str, DataFrame]) -> DataFrame:
    """The five attribute lookups stacked as (lookup, id, value)."""
    parts = []
    for name, (key, value, _) in ATTRIBUTE_LOOKUPS.items():
        t = attributes[name]
        parts.append(t.select(F.lit(name).alias("lookup"), F.col(key).alias("id"), F.col(value).alias("value")))
    return reduce(lambda x, y: x.unionByName(y), parts)
