"""CSV loading with quarantine, and the account of every feed row."""

from _compare import rows_of
from pyspark.sql import functions as F

from starforge import queries as Q
from starforge.plans.warehouse import WarehouseRun
from starforge.schemas import schema
from starforge.sources.feeds import csv_load, csv_write


def test_rows_that_do_not_fit_are_quarantined(spark, tmp_path):
    # Made-up file: another column order than declared, line breaks and quotes in values, and broken rows.
    (tmp_path / "feed.csv").write_text('name,id,price\n" a ""quoted"", \nvalue ",1,2.50\nNA,2,\nx,three,4\ny,4\nz,5,6,7\nn/a ,6,nan\n')
    rows, rejects = csv_load(spark, str(tmp_path), schema("id int, price decimal(10,2), name string"), "feed")
    assert rows_of(rows) == rows_of(spark.createDataFrame([(1, "2.50", ' a "quoted", \nvalue '), (2, None, None), (6, None, "n/a ")], "id int, price string, name string")
                                    .withColumn("price", F.col("price").cast("decimal(10,2)")))
    found = {tuple(map(tuple, r[2:])) for r in rejects.collect()}
    assert found == {(("id",), ("three",)), (("_corrupt",), ("y,4",)), (("_corrupt",), ("z,5,6,7",))}


def test_null_markers_in_values_survive(spark, scratch):
    table = spark.createDataFrame([("1", "\\N"), ("2", None), ("3", "\\\\N"), ("4", " NA ")], "id string, text string")
    csv_write(table, f"{scratch}/csv")
    rows, rejects = csv_load(spark, f"{scratch}/csv", table.schema, "feed")
    assert rows_of(rows) == rows_of(table) and rejects.count() == 0


def test_every_feed_row_has_one_outcome(spark, sf0001, scratch):
    got = {(r.feed, r.outcome): r.rows for r in Q.audit_feed_rows(spark, sf0001).collect()}
    run = WarehouseRun(spark, sf0001, scratch)
    staged = {"car_listings": run.staging_car(), "new_price_feed": run.staging_new_car(), "used_price_feed": run.staging_old_car()}
    for feed, table in staged.items():
        assert sum(n for (name, _), n in got.items() if name == feed) == run.raw(feed).count()
        assert got[feed, "loaded"] + got.get((feed, "unmatched"), 0) == table.count()
        if feed != "car_listings":
            assert got.get((feed, "rejected"), 0) == run.feed_rejects(feed).count()
    assert got["new_price_feed", "duplicate"] > 0 and got["used_price_feed", "incomplete"] > 0
