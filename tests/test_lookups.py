"""The month-by-month model lookup: resumable, and the same keys however the months arrive."""

from _compare import rows_of
from pyspark.sql import functions as F

from starforge.plans import cleaning
from starforge.plans.lookups import grow_model_keys
from starforge.sources.feeds import read_feed
from starforge.sources.tables import TableStore


def test_growing_in_two_runs_equals_one_run(spark, sf0001, scratch):
    raw = read_feed(spark, sf0001, "new_price_feed").dropDuplicates(["scrape_order"])
    rows = cleaning.clean_new_prices(raw, keep=("scrape_order", "scraped_at")).rows
    once = grow_model_keys(rows, TableStore(spark, f"{scratch}/once"))
    store = TableStore(spark, f"{scratch}/twice")
    grow_model_keys(rows.filter(F.col("scraped_at") < F.lit("2019-07-01").cast("timestamp_ntz")), store)
    twice = grow_model_keys(rows, store)
    assert rows_of(once) == rows_of(twice)
    keys = sorted(r.modelid for r in once.collect())
    assert keys == list(range(1, len(keys) + 1))
    # Within a month, keys follow code-point order of the names.
    by_month = {}
    for r in once.collect():
        by_month.setdefault(r.first_month, []).append((r.modelid, r.model_name.encode()))
    for items in by_month.values():
        assert [n for _, n in sorted(items)] == sorted(n for _, n in items)
