"""Star schema: vehicle, gear box, production-year and date dimensions, and the fact.

The fact uses a manufacturer-wide join: each vehicle version is paired
with every (new price, used price) pair of every priced vehicle of its
manufacturer, and with every feature row of that manufacturer for the year
and gear box. Joined literally, that is a
many-to-many explosion (billions of rows at modest scale). Here it is
computed by eager aggregation: each input is aggregated to the grain it
contributes before any join, so every join is between small aggregates and
the output grain, and the counts that the literal join would produce are
recovered as products of group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import day_name_padded, month_name_padded, round_int
from starforge.operators.keys import assign_keys
from starforge.operators.relational import join_small
from starforge.schemas import DIM_CAR_COLUMNS, FACT_CAR


def dim_car(features_natural: DataFrame, as_of) -> DataFrame:
    """One current, denormalized version per feature, stamped with the load time.

    The first versions reuse the dense feature key as their surrogate key;
    later versions are numbered above the highest key in use.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    return features_natural.select(
        F.col("featureid").alias("dim_carid"),
        "featureid",
        "manufacturer",
        "model",
        round_int("engine_volume").alias("engine_volume"),
        F.col("airbags").cast("int").alias("airbags"),
        F.col("leather_interior").alias("interior"),
        "color",
        "fuel_type",
        F.lit(True).alias("current_flag"),
        ts.alias("effective_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("expired_timestamp"),
    ).select(*DIM_CAR_COLUMNS)


def dim_gear_box(gear_box_lookup: DataFrame) -> DataFrame:
    """The gear box lookup copied as a dimension, reusing its ids."""
    return gear_box_lookup.select(F.col("gearboxid").alias("dim_gear_boxid"), "gear_box_type")


def dim_prodyear(year_lookup: DataFrame) -> DataFrame:
    """The production-year lookup copied as a dimension, reusing its ids."""
    return year_lookup.select(F.col("yearid").alias("dim_prodyearid"), F.col("prod_year").alias("prodyear"))


def date_dim(new_prices: DataFrame, old_prices: DataFrame) -> DataFrame:
    """Observed price dates (no gaps filled) with padded English names; a null date gets one row."""
    dates = (
        new_prices.select(F.col("date_range").alias("d"))
        .union(old_prices.select(F.col("month_year").alias("d")))
        .distinct()
    )
    keyed = assign_keys(dates, ["d"], "date_id")
    return keyed.select(
        "date_id",
        F.col("d").cast("timestamp_ntz").alias("date"),
        day_name_padded("d").alias("day"),
        month_name_padded("d").alias("month"),
        F.year("d").alias("year"),
    )


def fact_car(
    dim_car_rows: DataFrame,
    car_lookup: DataFrame,
    car_price_stored: DataFrame,
    new_prices_stored: DataFrame,
    old_prices_stored: DataFrame,
    date_dim_rows: DataFrame,
    features_stored: DataFrame,
    dim_prodyear_rows: DataFrame,
    dim_gear_box_rows: DataFrame,
) -> DataFrame:
    """The vehicle fact at grain (dim_carid, date_id, dim_prodyearid, dim_gear_boxid).

    Steps, each an aggregation before a join:

    1. new prices per (carpriceid, date): count n, largest and smallest change;
    2. used prices per carpriceid: count u, highest maximum, lowest minimum;
    3. per (carid, date): pairs = sum(n * u) over priced vehicles having both,
       and the extremes over those vehicles;
    4. features per (carid, yearid, gearboxid): count f;
    5. vehicle versions join (3) and (4) through their manufacturer; each
       joined row is one fact row, and the literal join's row count for it is
       pairs * f, so the leather count is pairs * f when the interior is 'Yes'.
    """
    n_agg = new_prices_stored.groupBy("carpriceid", "date_range").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("price_change").alias("hi_change"),
        F.min("price_change").alias("lo_change"),
    )
    u_agg = old_prices_stored.groupBy("carpriceid").agg(
        F.count(F.lit(1)).alias("u"),
        F.max("max_price").alias("hi_price"),
        F.min("min_price").alias("lo_price"),
    )
    per_maker_date = (
        car_price_stored.select("carpriceid", "carid")
        .join(n_agg, "carpriceid")
        .join(u_agg, "carpriceid")
        .groupBy("carid", "date_range")
        .agg(
            F.sum(F.col("n") * F.col("u")).alias("pairs"),
            F.max("hi_change").alias("high_pricechange"),
            F.min("lo_change").alias("low_pricechange"),
            F.max("hi_price").alias("highest_price"),
            F.min("lo_price").alias("lowest_price"),
        )
    )
    dated = per_maker_date.join(
        date_dim_rows.select(F.col("date").alias("_d"), "date_id"),
        F.col("date_range").cast("timestamp_ntz") == F.col("_d"),
    ).drop("_d", "date_range")
    f_agg = features_stored.groupBy("carid", "yearid", "gearboxid").agg(F.count(F.lit(1)).alias("f"))
    f_dims = (
        f_agg.join(dim_prodyear_rows, F.col("yearid") == F.col("dim_prodyearid"))
        .join(dim_gear_box_rows, F.col("gearboxid") == F.col("dim_gear_boxid"))
        .select("carid", "dim_prodyearid", "dim_gear_boxid", "f")
    )
    # Each version expands into (dates x year/gearbox groups) fact rows, so spread
    # the versions evenly before the expansion; never shuffle them on carid, as
    # few manufacturers hold all versions.
    spread = int(dim_car_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    versions = (
        dim_car_rows.select("dim_carid", "manufacturer", "airbags", "engine_volume", "interior")
        .join(car_lookup.select("carid", "manufacturer"), "manufacturer")
        .repartition(spread, "dim_carid")
    )
    joined = join_small(join_small(versions, dated, ["carid"]), f_dims, ["carid"])
    rows = F.col("pairs") * F.col("f")
    fact = joined.select(
        "dim_carid",
        "date_id",
        "dim_prodyearid",
        "dim_gear_boxid",
        F.col("airbags").cast("int").alias("max_airbags"),
        round_int("engine_volume").alias("avg_enginevolume"),
        F.when(F.col("interior") == "Yes", rows).otherwise(F.lit(0)).cast("bigint").alias("leather_interior_count"),
        F.lit(None).cast("int").alias("popular_color"),
        F.lit(None).cast("int").alias("popularfuel_type"),
        F.col("high_pricechange").cast("int").alias("high_pricechange"),
        F.col("low_pricechange").cast("int").alias("low_pricechange"),
        F.col("highest_price").cast("int").alias("highest_price"),
        F.col("lowest_price").cast("int").alias("lowest_price"),
    )
    return fact.select(*FACT_CAR.fieldNames())


VEHICLE = ["manufacturer", "model", "prod_year"]


def current_versions(dim_car_rows: DataFrame, features: DataFrame) -> DataFrame:
    """What the current versions of each vehicle and gear box have in common."""
    kinds = features.select("featureid", "prod_year", "gear_box_type", "yearid", "gearboxid")
    return (
        dim_car_rows.filter("current_flag").withColumn("manufacturer", F.lower("manufacturer"))
        .join(kinds, "featureid")
        .groupBy(*VEHICLE, "gear_box_type")
        .agg(
            F.min("yearid").alias("dim_prodyearid"),
            F.min("gearboxid").alias("dim_gear_boxid"),
            F.max("airbags").cast("int").alias("max_airbags"),
            round_int(F.avg("engine_volume")).alias("avg_enginevolume"),
            F.count_if(F.col("interior") == "Yes").alias("leather_interior_count"),
            F.mode("color", True).alias("popular_color"),
            F.mode("fuel_type", True).alias("popular_fuel_type"),
        )
    )


def current_fact(versions: DataFrame, new_prices: DataFrame, old_prices: DataFrame) -> DataFrame:
    """One row per vehicle, gear box and date of the vehicle's own new prices, for vehicles with used prices.

    Each input is aggregated to its vehicle first, so there are never more rows
    than combinations of vehicle, gear box and price date in the feeds.
    """
    own = lambda df: df.withColumn("manufacturer", F.lower("manufacturer"))
    changes = own(new_prices.filter("date_range is not null")).groupBy(*VEHICLE, F.col("date_range").alias("price_date")).agg(
        F.max("price_change").alias("high_pricechange"), F.min("price_change").alias("low_pricechange")
    )
    used = own(old_prices).groupBy(*VEHICLE).agg(F.max("max_price").alias("highest_price"), F.min("min_price").alias("lowest_price"))
    return versions.join(used, VEHICLE).join(changes, VEHICLE)


def fact_car_current(
    dim_car_rows: DataFrame, features: DataFrame, new_prices: DataFrame, old_prices: DataFrame, date_dim_rows: DataFrame
) -> DataFrame:
    """The fact of current vehicle versions and their own prices, with the ids of its dates."""
    dates = date_dim_rows.select("date_id", F.col("date").cast("date").alias("price_date"))
    return current_fact(current_versions(dim_car_rows, features), new_prices, old_prices).join(dates, "price_date")
