"""The listing price model beats the median-price baseline on held-out listings."""

from pyspark.sql import functions as F

from starforge import queries as Q
from starforge.sources.feeds import read_feed


def test_holdout_error_beats_median_baseline(spark, sf001):
    predictions = Q.listing_price_model(spark, sf001)
    prices = read_feed(spark, sf001, "car_listings").select("id", "price").dropDuplicates(["id"])
    assert predictions.count() == predictions.select("id").distinct().count()
    assert predictions.filter(F.col("predicted_price") <= 0).count() == 0
    train_median = prices.filter((F.col("id") % 10 != 0) & F.col("price").isNotNull()).agg(
        F.percentile("price", 0.5)
    ).first()[0]
    held = predictions.join(prices, "id").filter((F.col("id") % 10 == 0) & (F.col("price") >= 500))
    err = F.abs(F.col("predicted_price") - F.col("price")) / F.col("price")
    base = F.abs(F.lit(train_median) - F.col("price")) / F.col("price")
    m = held.agg(F.percentile(err, 0.5).alias("model"), F.percentile(base, 0.5).alias("baseline")).first()
    assert m.model <= 0.7 * m.baseline
