"""Statements on the stored features table, and the vehicle history that follows them."""

import datetime as dt

from pyspark.sql import functions as F

from starforge import queries as Q
from starforge.operators.history import StoredHistory
from starforge.operators.stored_features import KEY, StoredFeatures
from starforge.plans import normalize, star
from starforge.plans.warehouse import WarehouseRun

T = [dt.datetime(2024, 1, d) for d in range(1, 8)]
COLUMNS = normalize.FEATURE_TEXT + normalize.FEATURE_MEASURES


def spec(model, fuel="Petrol", category="Sedan", volume=2, color="Red"):
    return ("acme", model, "2020", category, "Yes", color, fuel, "Manual", 10, 4, 2, volume)


def test_statements_keep_keys_and_grow_lookups(spark, scratch):
    stored = StoredFeatures(spark, scratch)
    empty = spark.createDataFrame([], "lookup string, value string, id bigint")
    none = spark.createDataFrame([], ", ".join(f"{c} bigint" for c in normalize.FEATURES_STORED))
    stored.start(none.withColumns({c: F.col(c).cast(t) for c, t in {"mileage": "decimal(18,2)", "cylinders": "int", "airbags": "int", "engine_volume": "decimal(18,2)"}.items()}), empty, T[0])
    assert stored.rows().count() == 0
    stored.insert(spark.createDataFrame([spec("A"), spec("A"), spec("B", fuel="LPG"), spec(None)], COLUMNS), T[1])
    assert {(r.featureid, r.model) for r in stored.rows().collect()} == {(1, "A"), (2, "A"), (3, "B")}
    before = {(r.lookup, r.value): r.id for r in stored.lookups().collect()}
    stored.update(F.col("fuel_type") == "LPG", {"color": "Teal", "engine_volume": 20}, T[2])
    stored.update(F.col("fuel_type") == "LPG", {"color": "Never"}, T[2])  # The same statement again.
    after = {(r.lookup, r.value): r.id for r in stored.lookups().collect()}
    assert after == before | {("color", "Teal"): 2}
    stored.delete(F.col("featureid") == 3, T[3])
    stored.insert(spark.createDataFrame([spec("C", color="Teal")], COLUMNS), T[4])
    got = {(r.featureid, r.model, r.color, int(r.engine_volume)) for r in stored.rows().collect()}
    # The key of a removed feature is not given again.
    assert got == {(1, "A", "Red", 2), (2, "A", "Red", 2), (4, "C", "Teal", 2)}


def test_sync_stores_only_differences(spark, scratch):
    row = "featureid bigint, manufacturer string, model string, engine_volume int, airbags int, interior string, color string, fuel_type string"
    source = lambda rows: spark.createDataFrame([(k, "acme", "X", v, 2, None, c, "Petrol") for k, v, c in rows], row)
    history = StoredHistory(spark, scratch)
    history.sync(source([(1, 1, None), (2, 2, "Red"), (3, 3, "Red")]), T[1])
    history.sync(source([(1, 1, None), (2, 2, None), (4, 4, "Red")]), T[2])
    history.sync(source([]), T[2])  # Synced at that time already.
    got = {(r.featureid, r.color, r.current_flag, r.effective_timestamp, r.expired_timestamp) for r in history.versions().collect()}
    assert got == {
        (1, None, True, T[1], None), (2, "Red", False, T[1], T[2]), (2, None, True, T[2], None),
        (3, "Red", False, T[1], T[2]), (4, "Red", True, T[2], None),
    }


def test_history_follows_edited_features(spark, sf0001, scratch):
    got = Q.edit_features_and_sync(spark, sf0001, scratch).collect()
    run = WarehouseRun(spark, sf0001, scratch)
    first = {r.featureid: r for r in star.dim_car(run.features_natural(), T[0]).collect()}
    category = {r.featureid: r.category for r in run.features_natural().collect()}
    shown = lambda r, volume=None: (r.featureid, r.manufacturer, r.model, volume or r.engine_volume, r.airbags, r.interior, r.color, r.fuel_type)
    expected = {(max(first) + 1, "velmora", "Tessa", 3, 12, "No", "Black", "Petrol", True, T[1], None)}
    for key, r in first.items():
        gone = T[3] if category[key] == "Limousine" else None
        if r.fuel_type == "LPG" and r.engine_volume != 20:
            expected |= {(*shown(r), False, T[0], T[2]), (*shown(r, 20), gone is None, T[2], gone)}
        else:
            expected.add((*shown(r), gone is None, T[0], gone))
    assert {(*shown(r), r.current_flag, r.effective_timestamp, r.expired_timestamp) for r in got} == expected
    assert len({r.dim_carid for r in got}) == len(got) == len(expected)
    assert {r.fuel_type for r in got if r.expired_timestamp == T[2]} == {"LPG"} and any(r.expired_timestamp == T[3] for r in got)
    assert StoredFeatures(spark, f"{scratch}/features").rows().where(F.col(KEY).isNull()).count() == 0
