"""Reports on the vehicle market: comparable listings, price indexes, titles by vehicle and the fact by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import collapse_whitespace
from starforge.session import materialize

COMPARABLES = 5


def compare_listing_prices(features: DataFrame, listings: DataFrame) -> DataFrame:
    """Each listing's price beside the median price of the five most similar listings of its model.

    Similar means a close production year, then a close mileage, then a small
    id. Listings are never paired within a model. Those of one year and mileage
    keep their first few ids, and each mileage collects the few beside it, so a
    popular model costs no more per listing than a rare one. Only listings of
    years with too few others look into the model's other years.
    """
    group = ["maker", "model"]
    priced = listings.select("id", "price").where("price is not null").dropDuplicates(["id"])
    rows = materialize(
        features.dropDuplicates(["id"]).join(priced, "id")
        .select("id", F.lower("manufacturer").alias("maker"), "model", F.col("prod_year").cast("int").alias("year"), "mileage", F.col("price").cast("long").alias("price"))
    )
    cell = [*group, "year", "mileage"]
    # One more than needed, as a listing does not count for itself.
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy(*cell).orderBy("id"))).where(F.col("place") <= COMPARABLES + 1)
    cells = first.groupBy(*cell).agg(F.collect_list(F.struct("year", "mileage", "id", "price")).alias("own"))
    year = Window.partitionBy(*group, "year")
    beside = year.orderBy("mileage").rowsBetween(-COMPARABLES, COMPARABLES)
    cells = materialize(cells.select(*cell, F.flatten(F.collect_list("own").over(beside)).alias("around")))

    years = rows.groupBy(*group, "year").agg(F.count(F.lit(1)).alias("listings"))
    alone = rows.join(years.where(F.col("listings") <= COMPARABLES), [*group, "year"]).select(*group, F.col("year").alias("own_year"), "mileage", "id")
    asked = alone.join(years.select(*group, "year"), group).where("year != own_year").select(*cell, "id")
    both = cells.unionByName(asked, allowMissingColumns=True)
    nearest = F.coalesce(*[F.last("around", True).over(year.orderBy(order, "id").rowsBetween(Window.unboundedPreceding, 0)) for order in (F.asc("mileage"), F.desc("mileage"))])
    far = both.select("id", nearest.alias("around")).where("id is not null").groupBy("id").agg(F.flatten(F.collect_list("around")).alias("far"))

    difference = lambda x: F.struct(F.abs(x.year - F.col("year")), F.abs(x.mileage - F.col("mileage")), x.id, x.price.alias("price"))
    known = rows.join(cells, cell).join(far, "id", "left").withColumn("known", F.when(F.col("far").isNull(), F.col("around")).otherwise(F.concat("around", "far")))
    closest = F.slice(F.array_sort(F.transform(F.filter("known", lambda x: x.id != F.col("id")), difference)), 1, COMPARABLES)
    prices = known.select("id", "price", F.array_sort(F.transform(closest, lambda x: x.price)).alias("prices")).withColumn("comparables", F.size("prices"))
    middle = [F.get("prices", F.expr(place)).cast("double") for place in ("(comparables - 1) div 2", "comparables div 2")]
    typical = prices.withColumn("typical_price", (middle[0] + middle[1]) / 2)
    return typical.select("id", "price", "comparables", "typical_price", F.try_divide(F.col("price").cast("double"), "typical_price").alias("price_ratio"))


def index_new_prices(new: DataFrame) -> DataFrame:
    """A monthly price index per manufacturer, 100 in its first month, that follows the same vehicles.

    Each month moves the index by the geometric mean of the price changes of
    all vehicles priced in that month and the one before; without such
    vehicles it stays. ``matched`` counts them.
    """
    vehicle = ["manufacturer", "model", "prod_year"]
    rows = new.where("new_price > 0 and date_range is not null").dropna(subset=vehicle)
    month = F.trunc(F.col("date_range").cast("date"), "month").alias("month")
    prices = rows.groupBy(F.lower("manufacturer").alias("manufacturer"), "model", "prod_year", month).agg(F.avg(F.col("new_price").cast("double")).alias("price"))
    earlier = Window.partitionBy(*vehicle).orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    changes = prices.withColumn("change", F.when(follows, F.ln(F.col("price") / F.lag("price").over(earlier))))
    monthly = changes.groupBy("manufacturer", "month").agg(F.count("change").alias("matched"), F.avg("change").alias("change"))
    span = monthly.groupBy("manufacturer").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("manufacturer").orderBy("month")
    return span.join(monthly, ["manufacturer", "month"], "left").select(
        "manufacturer", "month", F.coalesce("matched", F.lit(0)).alias("matched"),
        (100 * F.exp(F.coalesce(F.sum("change").over(so_far), F.lit(0.0)))).alias("price_index"),
    )


def link_titles_to_vehicles(features: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Every distinct title of the price feeds with the listed vehicle whose name it begins with, and its raw rows.

    Case and spacing do not matter. The longest name counts, and where one name
    can be split in several ways, the longest manufacturer. The year is the
    last word after the name, if it has four digits.
    """
    plain = lambda column: collapse_whitespace(F.lower(column))
    names = features.select(plain("manufacturer").alias("manufacturer"), plain("model").alias("model")).where("manufacturer != '' and model != ''")
    names = names.groupBy(F.concat_ws(" ", "manufacturer", "model").alias("name")).agg(F.max_by(F.struct("manufacturer", "model"), F.length("manufacturer")).alias("vehicle"))
    names = materialize(names.withColumn("words", F.size(F.split("name", " "))))
    # Names have few different lengths, so a title is tried at these alone.
    lengths = [r.words for r in names.select("words").distinct().collect()]

    raw = feeds[0].select("car_model")
    for feed in feeds[1:]:
        raw = raw.union(feed.select("car_model"))
    # Raw texts are counted first, so that each is cleaned once.
    counted = raw.groupBy("car_model").agg(F.count(F.lit(1)).alias("rows"))
    titles = counted.groupBy(plain("car_model").alias("title")).agg(F.sum("rows").alias("rows")).where("title not in ('', 'n/a')")
    titles = materialize(titles.withColumn("parts", F.split("title", " ")))
    tried = titles.select("title", "parts", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("words")).where("words <= size(parts)")
    named = tried.select("title", F.array_join(F.slice("parts", F.lit(1), F.col("words")), " ").alias("name")).join(names, "name")
    best = named.groupBy("title").agg(F.max_by("vehicle", "words").alias("vehicle"), F.max("words").alias("words"))
    last = F.element_at("parts", -1)
    year = F.when((F.size("parts") > F.coalesce("words", F.lit(0))) & last.rlike(r"^[0-9]{4}\z"), last)
    return titles.join(best, "title", "left").select("title", "vehicle.manufacturer", "vehicle.model", year.alias("prod_year"), "rows")


def report_fact_by_period(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Vehicles, price dates and price ranges of the fact by manufacturer and model, year and month, with all subtotals.

    Columns below a row's level are null. Vehicles and dates are first reduced
    to one row for each subtotal they count in, which spreads the grand total
    over all tasks.
    """
    period = dates.where("date is not null").select(F.col("date").cast("date").alias("day"), "year", F.month("date").alias("month"))
    measures = {"highest_price": F.max, "lowest_price": F.min, "high_pricechange": F.max}
    extremes = [how(name).alias(name) for name, how in measures.items()]
    rows = fact.withColumn("day", F.col("price_date").cast("date")).groupBy("manufacturer", "model", "prod_year", "day").agg(*extremes).join(period, "day")
    levels = ["manufacturer", "model", "year", "month"]
    kept = [(maker, model, year, month) for maker, model in ((0, 0), (1, 0), (1, 1)) for year, month in ((0, 0), (1, 0), (1, 1))]
    level = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), *[(F.col(c) if on else F.lit(None)).alias(c) for c, on in zip(levels, ons)]) for i, ons in enumerate(kept)]))
    vehicle = F.struct(F.col("manufacturer").alias("a"), F.col("model").alias("b"), F.col("prod_year").alias("c"), F.lit(None).cast("date").alias("day"))
    date = F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"), F.lit(None).cast("string").alias("c"), F.col("day"))
    counted = rows.select(*measures, level.alias("at"), F.array(vehicle, date).alias("things")).select(*measures, "at.*", F.explode("things").alias("thing"))
    once = counted.groupBy("level", *levels, "thing").agg(*extremes)
    return once.groupBy("level", *levels).agg(
        F.count_if(F.col("thing.day").isNull()).alias("vehicles"), F.count_if(F.col("thing.day").isNotNull()).alias("price_dates"), *extremes
    ).drop("level")
