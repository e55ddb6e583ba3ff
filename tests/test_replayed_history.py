"""The vehicle history of all exports, and statements on it, against a plain Python replay."""

import datetime as dt

from _compare import rows_of

from starforge import queries as Q
from starforge.operators import scd2
from starforge.sources.feeds import read_feed

OUTPUT = ["featureid", "manufacturer", "model", "engine_volume", "airbags", "interior", "color", "fuel_type", "effective_timestamp", "expired_timestamp"]


def replayed(spark, root):
    """Every version as [key, attributes, opened, closed]."""
    snaps = read_feed(spark, root, "feature_snapshots")
    versions, current = [], {}
    for at in Q.snapshot_times(snaps):
        source = {r[0]: tuple(r[1:8]) for r in scd2.snapshot_source(snaps, at).select(OUTPUT[:8]).collect()}
        for key in list(current):
            if source.get(key) != current[key][1]:
                current.pop(key)[3] = at
        for key in source.keys() - current.keys():
            current[key] = [key, source[key], at, None]
            versions.append(current[key])
    return versions, at, set(source)


def compare(got, versions):
    assert rows_of(got.select(OUTPUT)) == sorted(((v[0], *v[1], v[2], v[3]) for v in versions), key=repr)
    keys = got.select("dim_carid", "current_flag", "expired_timestamp").collect()
    assert len({r.dim_carid for r in keys}) == len(keys) and all(r.current_flag == (r.expired_timestamp is None) for r in keys)


def test_replay_and_purge(spark, sf0001, scratch):
    versions, _, source = replayed(spark, sf0001)
    assert {v[3] is None for v in versions} == {True, False}
    compare(Q.scd2_purge_expired(spark, sf0001, scratch), [v for v in versions if v[3] is None or v[0] not in source])


def test_statements_after_the_replay(spark, sf0001, scratch):
    versions, last, _ = replayed(spark, sf0001)
    day = [last + dt.timedelta(days=n) for n in range(4)]
    versions.append([None, ("TOYOTA", "INNOVA", 18, 4, "YES", "SILVER", "PETROL"), day[1], None])
    for v in [v for v in versions if v[3] is None and v[1][6] == "Diesel"]:
        v[3] = day[2]
        versions.append([v[0], (*v[1][:2], 20, *v[1][3:5], "Black", "Diesel"), day[2], None])
    for v in versions:
        if v[3] is None and v[1][3] == 2:
            v[3] = day[3]
    assert {v[3] for v in versions} >= {day[2], day[3]}
    compare(Q.edit_stored_dim_car(spark, sf0001, scratch), versions)
