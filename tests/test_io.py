"""CSV round trip and the versioned table store."""

from pyspark.sql import functions as F

from starforge.schemas import CAR_LISTINGS
from starforge.sources.feeds import csv_read, csv_write
from starforge.sources.tables import TableStore


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    # Made-up listing rows with edge whitespace, quotes, commas, line breaks and nulls.
    odd = [
        (1, 100, " -", "  ACME\t", 'Road "Star", 2', 2020, None, "Yes", "Diesel", "2.0 Turbo", "28,500 km", 6.0,
         "Automatic", "Front", "4", "Left", "red\n", 2),
        (2, None, "", "Acme", "", None, "Sedan", "No", None, "0", "0 km", None, None, None, None, None, " ", 0),
    ]
    df = spark.createDataFrame(odd, CAR_LISTINGS)
    path = f"{scratch}/csv"
    csv_write(df, path)
    back = csv_read(spark, path, CAR_LISTINGS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_store_versions_and_tags(spark, scratch):
    store = TableStore(spark, scratch)
    v1 = store.write("t", spark.range(3), tag="a")
    again = store.write("t", spark.range(5), tag="a")
    assert again.path == v1.path
    store.write("t", spark.range(7), tag="b")
    assert store.read("t").count() == 7
    assert store.read_appended("t", spark.range(1).schema).count() == 10
    assert store.latest("t").number == 2
    assert store.read("t").agg(F.max("id")).first()[0] == 6


def test_warehouse_run_resumes_and_notices_new_inputs(spark, sf0001, scratch):
    import os
    import shutil

    from starforge.plans.warehouse import WarehouseRun

    feeds = f"{scratch}/feeds"
    shutil.copytree(sf0001, feeds)
    first = WarehouseRun(spark, feeds, f"{scratch}/wh")
    keys = sorted(tuple(r) for r in first.lookup("year").collect())
    again = WarehouseRun(spark, feeds, f"{scratch}/wh")
    assert again.key == first.key and again.store.latest("year").path == first.store.latest("year").path
    assert sorted(tuple(r) for r in again.lookup("year").collect()) == keys
    # A feed file replaced in place (new modification time) is a new input: a new run.
    os.utime(f"{feeds}/car_listings.parquet", (1_700_000_000, 1_700_000_000))
    assert WarehouseRun(spark, feeds, f"{scratch}/wh").key != first.key
