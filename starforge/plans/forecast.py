"""A forecast of used prices from past months.

A price is its vehicle's usual price, moved on by the trend of its manufacturer.
Both are learned from training months alone. Vehicles that these months lack take
the usual price of their model, of their manufacturer's year, of their
manufacturer or of all vehicles, whichever is known first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import parse_year_month

# From the closest group to the widest: the columns whose rows share a usual price.
LEVELS = {
    "vehicle": ["manufacturer", "model", "prod_year"],
    "model": ["manufacturer", "model"],
    "year": ["manufacturer", "prod_year"],
    "manufacturer": ["manufacturer"],
    "all": [],
}
_GROUP = ["manufacturer", "model", "prod_year"]
# A trend from few rows is drawn towards none, as if so many rows without a trend had been seen too.
CAUTION = 50.0


def monthly_prices(used: DataFrame) -> DataFrame:
    """The staged used prices with a readable month: vehicle, month and average price."""
    rows = used.select(F.lower("manufacturer").alias("manufacturer"), "model", F.col("prodyear").alias("prod_year"),
                       parse_year_month("month_year").alias("month"), F.col("average_price").cast("double").alias("price"))
    return rows.where("month is not null")


def train_forecast(prices: DataFrame, until: str) -> DataFrame:
    """The model as a table: per group, the mean logarithm of its prices and their mean month; per manufacturer, the monthly trend.

    Only months before ``until`` count, and only prices above zero.
    """
    known = prices.where((F.col("month") < F.lit(until).cast("date")) & (F.col("price") > 0))
    known = known.withColumns({"log_price": F.log("price"), "at": F.months_between("month", F.lit(until).cast("date"))})
    sums = [F.count(F.lit(1)).alias("n"), F.sum("log_price").alias("p"), F.sum("at").alias("t"),
            F.sum(F.col("at") * F.col("at")).alias("tt"), F.sum(F.col("at") * F.col("log_price")).alias("tp")]
    # Wider groups are summed up from vehicles, so prices are read once.
    vehicles = known.groupBy(*_GROUP).agg(*sums)
    parts = []
    for level, keys in LEVELS.items():
        group = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in _GROUP]
        # How prices move within vehicles, not how the mix of vehicles does.
        moved, spread = F.sum(F.col("tp") - F.col("t") * F.col("p") / F.col("n")), F.sum(F.col("tt") - F.col("t") * F.col("t") / F.col("n"))
        rows = F.sum("n")
        parts.append(vehicles.groupBy(*group).agg(
            F.lit(level).alias("level"), (F.sum("p") / rows).alias("log_price"), (F.sum("t") / rows).alias("at"),
            (F.coalesce(F.try_divide(moved, spread), F.lit(0.0)) * rows / (rows + CAUTION)).alias("trend"),
        ))
    model = parts[0]
    for part in parts[1:]:
        model = model.unionByName(part)
    return model


def forecast(model: DataFrame, wanted: DataFrame, until: str) -> DataFrame:
    """A price above zero for each vehicle and month of ``wanted``; null names form groups like all others."""
    rows = wanted.select(*_GROUP, "month").distinct()
    for level, keys in LEVELS.items():
        known = model.where(F.col("level") == level).select(
            *[F.col(c).alias(f"_{c}") for c in keys], F.struct("log_price", "at", "trend").alias(f"by_{level}")
        )
        same = F.lit(True)
        for c in keys:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        # The widest level has one row.
        rows = rows.join(known if keys else F.broadcast(known), same, "left").drop(*[f"_{c}" for c in keys])
    rows = rows.withColumn("usual", F.coalesce(*[f"by_{level}" for level in LEVELS]))
    trend = F.coalesce("by_manufacturer.trend", "by_all.trend")
    ahead = F.months_between("month", F.lit(until).cast("date")) - F.col("usual.at")
    # Without any training price there is nothing to go by.
    price = F.coalesce(F.exp(F.col("usual.log_price") + trend * ahead), F.lit(1.0))
    return rows.select(*_GROUP, "month", price.alias("predicted_price"))
