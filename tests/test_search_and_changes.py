"""Searches by any key read few files and find all rows; the change log equals a plain comparison of exports."""

import datetime as dt
import random

from _compare import rows_of
from pyspark.sql import functions as F

from starforge.operators.scd2 import snapshot_changes
from starforge.schemas import TRACKED_ATTRIBUTES
from starforge.sources.feeds import read_feed
from starforge.sources.searchable import LEAST_FILES, SearchableTable


def test_each_key_finds_all_its_rows_in_few_files(spark, scratch):
    rnd = random.Random(6)
    # One vehicle holds a third of all rows.
    rows = [(rnd.choice(["acme", "bolt", None, "crux"]) if i % 3 else "hot", rnd.randint(1, 40) if i % 3 else 7, rnd.randint(1, 300), rnd.choice("abcd")) for i in range(20000)]
    df = spark.createDataFrame(rows, "maker string, model int, day int, gear string")
    keys = {"vehicle": ["maker", "model"], "day": ["day"], "gear": ["gear"]}
    table = SearchableTable(spark, scratch, keys)
    table.store(df)
    assert table.greatest("vehicle") == ("hot", 7) and table.greatest("day") == (300,)
    for key, value in (("vehicle", ("hot", 7)), ("vehicle", ("acme", 3)), ("vehicle", (None, 5)), ("day", (300,)), ("day", (17,)), ("gear", ("d",)), ("gear", ("z",))):
        where = F.lit(True)
        for column, v in zip(keys[key], value):
            where = where & F.col(column).eqNullSafe(F.lit(v))
        found = df.where(where)
        assert rows_of(table.search(key, value)) == rows_of(found)
        # A value that many rows have lies in many files, but in few more than it fills.
        assert len(table.files(key, value)) / LEAST_FILES <= found.count() / len(rows) + 0.4
    assert len(table.files("day", (17,))) <= LEAST_FILES * 0.3


def test_empty_table_is_searched(spark, scratch):
    table = SearchableTable(spark, scratch, {"day": ["day"]})
    table.store(spark.createDataFrame([], "day int"))
    assert table.greatest("day") == () and table.search("day", ()).count() == 0


def test_change_log_equals_comparing_exports(spark, sf0001):
    snapshots = read_feed(spark, sf0001, "feature_snapshots")
    exports = {}
    for r in snapshots.collect():
        exports.setdefault(r.snapshot_ts, {})[r.featureid] = {c: None if r[c] is None else str(r[c]) for c in TRACKED_ATTRIBUTES}
    times, want = sorted(exports), set()
    for before, after in zip(times, times[1:]):
        old, new = exports[before], exports[after]
        want |= {(after, k, "added", None, None) for k in new.keys() - old.keys()} | {(after, k, "removed", None, None) for k in old.keys() - new.keys()}
        want |= {(after, k, c, old[k][c], new[k][c]) for k in old.keys() & new.keys() for c in TRACKED_ATTRIBUTES if old[k][c] != new[k][c]}
    got = [tuple(r) for r in snapshot_changes(snapshots, times).collect()]
    assert len(got) == len(want) and set(got) == want
    assert snapshot_changes(snapshots, [dt.datetime(2024, 1, 1)]).count() == 0
