"""Type-2 history rules on a small made-up dimension (times t1..t8 are arbitrary)."""

from pyspark.sql import functions as F

from starforge.operators import scd2
from starforge.schemas import DIM_CAR_COLUMNS


def _rows(df):
    return sorted(
        (r.dim_carid, r.featureid, r.color, r.current_flag, r.effective_timestamp, r.expired_timestamp)
        for r in df.collect()
    )


def _src(spark, rows):
    return spark.createDataFrame(
        [(k, "acme", "bolt", 2, 4, "Yes", c, "Petrol") for k, c in rows],
        "featureid bigint, manufacturer string, model string, engine_volume int, airbags int, "
        "interior string, color string, fuel_type string",
    )


def test_history_scenario(spark):
    import datetime as dt

    t = {i: dt.datetime(2024, 1, i) for i in range(1, 9)}
    dim = scd2.empty_dimension(spark)
    # 1. insert features 10 (red) and 20 (blue)
    dim = scd2.insert_versions(dim, _src(spark, [(10, "red"), (20, "blue")]), t[1])
    assert _rows(dim) == [(1, 10, "red", True, t[1], None), (2, 20, "blue", True, t[1], None)]
    # A second insert of a current key is rejected.
    assert _rows(scd2.insert_versions(dim, _src(spark, [(10, "pink")]), t[1])) == _rows(dim)
    # 2. update feature 10 to black
    dim = scd2.update_versions(dim, F.col("featureid") == 10, {"color": "black"}, t[2])
    assert (1, 10, "red", False, t[1], t[2]) in _rows(dim)
    assert (3, 10, "black", True, t[2], None) in _rows(dim)
    # 3. soft delete feature 20
    dim = scd2.soft_delete(dim, F.col("featureid") == 20, t[3])
    assert (2, 20, "blue", False, t[1], t[3]) in _rows(dim)
    # 4. sync: 10 black, 30 green
    dim = scd2.sync_snapshot(dim, _src(spark, [(10, "black"), (30, "green")]), t[4]).dimension
    assert (4, 30, "green", True, t[4], None) in _rows(dim)
    assert len(_rows(dim)) == 4
    # 5. sync: 10 black, 30 null
    dim = scd2.sync_snapshot(dim, _src(spark, [(10, "black"), (30, None)]), t[5]).dimension
    assert (4, 30, "green", False, t[4], t[5]) in _rows(dim)
    assert (5, 30, None, True, t[5], None) in _rows(dim)
    # 6. sync: only 30 null -> 10 closes
    dim = scd2.sync_snapshot(dim, _src(spark, [(30, None)]), t[6]).dimension
    assert (3, 10, "black", False, t[2], t[6]) in _rows(dim)
    before = _rows(dim)
    # 7. the same source again changes nothing
    dim = scd2.sync_snapshot(dim, _src(spark, [(30, None)]), t[7]).dimension
    assert _rows(dim) == before
    # 8. purge closed versions of keys still in the source
    purged = scd2.purge_expired(dim, _src(spark, [(30, None)]))
    assert sorted(r[0] for r in _rows(purged)) == [1, 2, 3, 5]
    assert scd2.history_violations(dim).count() == 0


def _changes(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [(seq, dt.datetime(2024, 1, 1, h), op, k, "m", "x", 1, 2, "No", c, "Petrol") for seq, h, op, k, c in rows],
        "seq bigint, ts timestamp_ntz, op string, featureid bigint, manufacturer string, model string, "
        "engine_volume int, airbags int, interior string, color string, fuel_type string",
    )


def test_change_feed_rules(spark):
    feed = _changes(
        spark,
        [
            (1, 1, "update", 7, "red"),  # update on a new key opens (upsert) / is ignored (statements)
            (2, 2, "insert", 7, "blue"),  # insert on a current key: closes+opens / rejected
            (3, 3, "delete", 7, None),
            (4, 4, "delete", 7, None),  # nothing to close
            (5, 5, "insert", 7, "green"),
            (5, 5, "insert", 7, "green"),  # delivered twice
            (6, 1, "update", 8, "late"),
            (7, 0, "update", 8, "older"),  # late: earlier than seq 6
        ],
    )
    versions = _rows(scd2.apply_changes(feed))
    assert [(v[0], v[3]) for v in versions if v[1] == 7] == [(1, False), (2, False), (5, True)]
    statements, rejected = scd2.apply_statements(feed)
    assert [v[0] for v in _rows(statements) if v[1] == 7] == [2, 5]
    assert [r.seq for r in rejected.collect()] == []
    assert [r.seq for r in scd2.late_changes(feed).collect()] == [7]
    state = {r.featureid: r.color for r in scd2.current_state(scd2.distinct_changes(feed)).collect()}
    assert state == {7: "green", 8: "late"}
    assert scd2.history_violations(scd2.apply_changes(feed)).count() == 0


def test_history_violations_detects_overlaps(spark):
    import datetime as dt

    def d(day):
        return dt.datetime(2024, 1, day)

    rows = [(1, 1, "a", "b", 1, 1, "No", "c", "f", False, d(1), d(5)),
            (2, 1, "a", "b", 1, 1, "No", "c", "f", True, d(3), None),
            (3, 1, "a", "b", 1, 1, "No", "c", "f", True, d(6), None)]
    df = spark.createDataFrame(rows, scd2.DIM_CAR)
    got = {(r.rule, r.violations) for r in scd2.history_violations(df).collect()}
    assert got == {("two_current", 2), ("overlap", 3)}
    assert DIM_CAR_COLUMNS[0] == "dim_carid"
