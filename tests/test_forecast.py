"""The used-price forecast: better than a flat guess, and blind to later prices."""

from statistics import median

from pyspark.sql import functions as F

from starforge.plans import forecast
from starforge.plans.warehouse import WarehouseRun

SINCE = "2023-01-01"


def test_forecast_beats_the_median_price_without_looking_ahead(spark, sf001, scratch):
    prices = forecast.monthly_prices(WarehouseRun(spark, sf001, scratch).staging_old_car()).checkpoint()
    later = F.col("month") >= F.lit(SINCE).cast("date")
    model = forecast.train_forecast(prices, SINCE).checkpoint()
    key = lambda r: (r.manufacturer, r.model, r.prod_year, r.month)
    found = {key(r): r.predicted_price for r in forecast.forecast(model, prices.where(later), SINCE).collect()}
    actual = [r for r in prices.where(later).collect()]
    assert found.keys() == {key(r) for r in actual} and min(found.values()) > 0
    usual = median(r.price for r in prices.where(~later).collect())
    error = lambda guess: median(abs(guess(r) - r.price) / r.price for r in actual if r.price)
    assert error(lambda r: found[key(r)]) <= 0.6 * error(lambda r: usual)

    changed = prices.withColumn("price", F.when(later, F.col("price") * 100).otherwise(F.col("price")))
    assert sorted(forecast.train_forecast(changed, SINCE).collect(), key=repr) == sorted(model.collect(), key=repr)


def test_unknown_vehicles_and_empty_training(spark):
    kinds = "manufacturer string, model string, prod_year string, month date, price double"
    wanted = spark.createDataFrame([("acme", "X", "2020", 0), ("acme", "New", "2020", 0), (None, None, None, 0)], "manufacturer string, model string, prod_year string, n int")
    wanted = wanted.select("manufacturer", "model", "prod_year", F.lit("2023-02-01").cast("date").alias("month"))
    past = spark.createDataFrame([("acme", "X", "2020", None, 100.0), ("acme", "Y", "2019", None, 400.0)], kinds).withColumn("month", F.lit("2022-12-01").cast("date"))
    got = {r.model: round(r.predicted_price) for r in forecast.forecast(forecast.train_forecast(past, SINCE), wanted, SINCE).collect()}
    assert got == {"X": 100, "New": 100, None: 200}
    none = forecast.forecast(forecast.train_forecast(past.limit(0), SINCE), wanted, SINCE).collect()
    assert [r.predicted_price for r in none] == [1.0] * 3
