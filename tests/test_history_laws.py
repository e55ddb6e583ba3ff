"""Laws of the snapshot-replayed vehicle history, on the small feed tables."""

from _compare import rows_of
from pyspark.sql import functions as F

from starforge import queries as Q
from starforge.operators import scd2
from starforge.sources.feeds import read_feed

TRACKED = ["featureid", "manufacturer", "model", "engine_volume", "airbags", "interior", "color", "fuel_type"]


def test_replay_laws(spark, sf0001, scratch):
    snaps = read_feed(spark, sf0001, "feature_snapshots")
    history = Q.replay_snapshots(spark, snaps, scratch).versions()
    assert scd2.history_violations(history).count() == 0
    times = Q.snapshot_times(snaps)
    # Syncing the last export again changes nothing.
    again = scd2.sync_snapshot(history, scd2.snapshot_source(snaps, times[-1]), times[-1]).dimension
    assert rows_of(again) == rows_of(history)
    # At each export time the history shows exactly that export.
    for ts in times:
        view = scd2.as_of_view(history, ts).select(*TRACKED)
        assert rows_of(view) == rows_of(scd2.snapshot_source(snaps, ts).select(*TRACKED))
    # A replay resumed from the stored versions gives the same history.
    resumed = Q.replay_snapshots(spark, snaps, scratch).versions()
    assert rows_of(resumed) == rows_of(history)


def test_sync_parts_partition_the_changes(spark, sf0001):
    parts = {
        name: getattr(Q, name)(spark, sf0001)
        for name in ["scd2_sync_new_keys", "scd2_expire_changed", "scd2_insert_changed", "scd2_expire_missing"]
    }
    full = Q.scd2_sync_snapshot(spark, sf0001)
    second = full.agg(F.max("effective_timestamp")).first()[0]
    opened = full.filter(F.col("effective_timestamp") == second)
    closed = full.filter(F.col("expired_timestamp") == second)
    assert rows_of(opened) == rows_of(parts["scd2_sync_new_keys"].unionByName(parts["scd2_insert_changed"]))
    assert rows_of(closed) == rows_of(parts["scd2_expire_changed"].unionByName(parts["scd2_expire_missing"]))
    changed = {r.featureid for r in parts["scd2_expire_changed"].collect()}
    assert changed == {r.featureid for r in parts["scd2_insert_changed"].collect()}
