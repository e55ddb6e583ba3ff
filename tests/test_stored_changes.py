"""Changes to stored tables: statements on the dimension, batches of prices, and what readers see between them."""

import datetime as dt

from _compare import rows_of
from pyspark.sql import functions as F
from starforge.functions import round_int
from starforge.operators.history import StoredHistory
from starforge.plans import star
from starforge.plans.warehouse import WarehouseRun
from starforge.schemas import DIM_CAR

T = [dt.datetime(2024, 1, d) for d in range(1, 7)]


def version(key, feature, volume, fuel, start=T[0], end=None, airbags=2):
    return (key, feature, "acme", "X", volume, airbags, "Yes", "Red", fuel, end is None, start, end)


def test_statements_store_only_what_they_change(spark, scratch):
    stored = [version(1, 10, 1, "Diesel"), version(2, 20, 2, "Petrol"), version(3, 30, 3, None), version(4, 40, 4, "Diesel", end=T[0], start=T[0])]
    history = StoredHistory(spark, scratch)
    history.start(spark.createDataFrame(stored, DIM_CAR))
    rows = spark.createDataFrame([stored[0], version(None, None, 9, "Petrol"), version(None, 50, 5, "Diesel", airbags=4)], DIM_CAR)
    history.insert(rows, T[1])
    reader = StoredHistory(spark, scratch)
    after_insert = rows_of(reader.versions())
    # The row whose key has a current version is left out, the one without a key is not.
    assert len(after_insert) == 6
    history.update(F.col("fuel_type") == "Diesel", {"engine_volume": 20}, T[2])
    history.update(F.col("fuel_type") == "Diesel", {"engine_volume": 77}, T[2])  # The same statement again.
    history.delete(F.col("airbags") == 2, T[3])
    got = {(r.featureid, r.engine_volume, r.fuel_type, r.current_flag, r.effective_timestamp, r.expired_timestamp) for r in history.versions().collect()}
    assert got == {
        (10, 1, "Diesel", False, T[0], T[2]), (10, 20, "Diesel", False, T[2], T[3]), (20, 2, "Petrol", False, T[0], T[3]),
        (30, 3, None, False, T[0], T[3]), (40, 4, "Diesel", False, T[0], T[0]), (None, 9, "Petrol", False, T[1], T[3]),
        (50, 5, "Diesel", False, T[1], T[2]), (50, 20, "Diesel", True, T[2], None),
    }
    assert history.versions().select("dim_carid").distinct().count() == 8
    folders = history.tables.folders()
    sizes = [spark.read.parquet(p).count() for p in folders["versions"]]
    assert sizes == [4, 2, 2] and [spark.read.parquet(p).count() for p in folders["closings"]] == [2, 4]


def rebuilt(spark, root, out, new, used, versions):
    """The four tables over all price rows received so far, built at once."""
    run = WarehouseRun(spark, root, out, feeds={"new_price_feed": new, "used_price_feed": used})
    return {
        "car_price": run.car_price_natural(),
        "new_car_prices": run.new_car_prices_natural(),
        "old_car_prices": run.old_car_prices_natural(),
        "fact_car_current": star.current_fact(versions, run.new_car_prices_natural(), run.old_car_prices_natural()),
    }
