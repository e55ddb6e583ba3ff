"""Reports that set prices against the vehicles they belong to, over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import parse_year_month
from starforge.operators.medians import grouped_median


def _first_midnight(time: str) -> Column:
    """The first date whose midnight is not before ``time``."""
    day = F.to_date(time)
    return F.when(day.cast("timestamp_ntz") == F.col(time), day).otherwise(F.date_add(day, 1))


def prices_by_valid_version(versions: DataFrame, prices: DataFrame) -> DataFrame:
    """For each vehicle and price date, the price range and the versions valid at that day's midnight.

    Versions and dates are never paired. Per vehicle and airbag count, the days
    on which versions begin and end become changes of running totals, which the
    price dates read. So work grows with the number of days, whatever the
    number of versions that are valid on each.
    """
    key = ["manufacturer", "model"]
    named = versions.where("manufacturer is not null and model is not null").withColumn("manufacturer", F.lower("manufacturer"))
    spans = named.select(*key, "airbags", "interior", "engine_volume", _first_midnight("effective_timestamp").alias("start"), _first_midnight("expired_timestamp").alias("end"))
    measures = {
        "versions": F.lit(1), "leather": F.coalesce((F.col("interior") == "Yes").cast("int"), F.lit(0)),
        "volume": F.coalesce("engine_volume", F.lit(0)), "volumes": F.col("engine_volume").isNotNull().cast("int"),
    }
    turn = F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("sign"))))
    turns = spans.where("end is null or start < end").select(*key, "airbags", *[c.alias(n) for n, c in measures.items()], turn.alias("turn")).where("turn.day is not null")
    changes = turns.groupBy(*key, "airbags", F.col("turn.day").alias("day")).agg(*[F.sum(F.col(n) * F.col("turn.sign")).alias(n) for n in measures])

    dated = prices.where("date_range is not null and new_price is not null and manufacturer is not null and model is not null")
    days = dated.groupBy(F.lower("manufacturer").alias("manufacturer"), "model", F.to_date("date_range").alias("day")).agg(
        F.max("new_price").alias("highest_price"), F.min("new_price").alias("lowest_price")
    )
    asked = changes.select(*key, "airbags").distinct().join(days, key)
    both = changes.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # One row per day at most, on each side.
    so_far = Window.partitionBy(*key, "airbags").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = both.withColumns({n: F.coalesce(F.sum(n).over(so_far), F.lit(0)) for n in measures}).where("asked and versions > 0")
    return totals.groupBy(*key, F.col("day").alias("price_date")).agg(
        F.sum("versions").alias("versions"),
        F.sum("leather").alias("leather_interior_count"),
        F.max("airbags").cast("int").alias("max_airbags"),
        F.try_divide(F.sum("volume").cast("double"), F.sum("volumes")).alias("avg_enginevolume"),
        F.max("highest_price").alias("highest_price"),
        F.min("lowest_price").alias("lowest_price"),
    )


def used_value_by_age(new: DataFrame, used: DataFrame) -> DataFrame:
    """Per manufacturer and age in years, the median share of a vehicle's first new price that used prices still reach.

    The first price is the mean new price on the vehicle's earliest price date.
    Used rows without a readable month, production year or price have no share.
    """
    vehicle = ["manufacturer", "model", "prod_year"]
    maker = F.lower("manufacturer").alias("manufacturer")
    per_day = new.where("date_range is not null and new_price > 0").groupBy(maker, "model", "prod_year", "date_range").agg(F.avg("new_price").cast("double").alias("price"))
    first = per_day.groupBy(*vehicle).agg(F.min_by("price", "date_range").alias("first_price"))
    age = (F.year(parse_year_month("month_year")) - F.col("prod_year").try_cast("int")).alias("age")
    priced = used.select(maker, "model", F.col("prodyear").alias("prod_year"), "month_year", "average_price").join(first, vehicle)
    shares = priced.select(*vehicle, age, (F.col("average_price").cast("double") / F.col("first_price")).alias("share")).where("age is not null and share is not null")
    vehicles = shares.groupBy("manufacturer", "age", "model", "prod_year").agg(F.lit(1).alias("one")).groupBy("manufacturer", "age").agg(F.count("one").alias("vehicles"))
    medians = grouped_median(shares, ["manufacturer", "age"], "share", "median_share")
    return medians.join(vehicles, ["manufacturer", "age"]).select("manufacturer", "age", "vehicles", "rows", "median_share")
