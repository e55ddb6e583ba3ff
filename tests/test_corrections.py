"""Stored versions, published runs, late names, CSV nulls and casts keep every row and value."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql.types import LongType, StringType, StructField, StructType

from starforge import queries as Q
from starforge.operators.columns import assignment_cast
from starforge.plans.lookups import grow_model_keys
from starforge.plans.warehouse import WarehouseRun, published_table
from starforge.sources.feeds import csv_read, csv_write
from starforge.sources.tables import TableStore


def test_versions_past_a_million_are_read(spark, scratch):
    store = TableStore(spark, scratch)
    spark.range(1).write.parquet(f"{scratch}/t/v999999-v~a")
    assert store.write("t", spark.range(2)).number == 1_000_000
    assert store.read("t").count() == 2
    assert store.write("t", spark.range(3)).number == 1_000_001


def test_late_model_name_gets_the_next_key(spark, scratch):
    row = lambda model, month: (model, dt.datetime(2020, month, 5))
    frame = lambda *rows: spark.createDataFrame(list(rows), "model string, scraped_at timestamp_ntz")
    store = TableStore(spark, scratch)
    first = {r.model_name: r.modelid for r in grow_model_keys(frame(row("A", 1), row("B", 2)), store).collect()}
    later = {r.model_name: r.modelid for r in grow_model_keys(frame(row("C", 1), row("D", 3), row("A", 3)), store).collect()}
    assert first == {"A": 1, "B": 2}
    assert later == {"A": 1, "B": 2, "C": 3, "D": 4}


def test_publishing_an_earlier_run_again_makes_it_current(spark, sf0001, data_dir, scratch):
    counts = []
    for folder in (sf0001, f"{data_dir}/sf0.01", sf0001):
        run = WarehouseRun(spark, folder, scratch)
        counts.append({r.table_name: r.rows for r in run.publish(["year", "fuel", "model"]).collect()})
        assert published_table(spark, scratch, "model").count() == counts[-1]["model"]
    assert counts[0] == counts[2] != counts[1]


def test_csv_keeps_text_that_reads_like_a_null(spark, scratch):
    schema = StructType([StructField("a", StringType())])
    values = [None, "", "\\N", "\\\\N", "N", "a\\N"]
    csv_write(spark.createDataFrame([(v,) for v in values], schema).coalesce(1), f"{scratch}/csv")
    back = [r.a for r in csv_read(spark, f"{scratch}/csv", schema).collect()]
    assert Counter(back) == Counter(values)


def test_large_numbers_fit_long_columns(spark):
    schema = StructType([StructField("n", LongType())])
    rows = assignment_cast(spark.createDataFrame([(3e9,), (2.5,), (-2.5,)], "n double"), schema)
    assert [r.n for r in rows.collect()] == [3_000_000_000, 3, -3]


def test_current_fact_matches_plain_python(spark, sf0001, scratch):
    run = WarehouseRun(spark, sf0001, scratch)
    kinds = {r.featureid: r for r in run.features_natural().collect()}
    versions, used, new = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in run.dim_car().collect():
        k = kinds[r.featureid]
        versions[r.manufacturer.lower(), r.model, k.prod_year, k.gear_box_type].append(r)
    for r in run.old_car_prices_natural().collect():
        used[r.manufacturer.lower(), r.model, r.prod_year].append(r)
    for r in run.new_car_prices_natural().collect():
        if r.date_range:
            new[r.manufacturer.lower(), r.model, r.prod_year].append((r.date_range, r.price_change))
    top = lambda xs: min(Counter(xs).items(), key=lambda kv: (-kv[1], kv[0].encode()))[0] if xs else None
    some = lambda f, xs: f([x for x in xs if x is not None], default=None)
    want = set()
    for (*vehicle, gear), vs in versions.items():
        for date in {d for d, _ in new[tuple(vehicle)]} if used[tuple(vehicle)] else ():
            changes = [c for d, c in new[tuple(vehicle)] if d == date]
            volumes = [v.engine_volume for v in vs if v.engine_volume is not None]
            want.add((
                *vehicle, gear, date, some(max, [v.airbags for v in vs]),
                int(sum(volumes) / len(volumes) + 0.5) if volumes else None, sum(v.interior == "Yes" for v in vs),
                top([v.color for v in vs if v.color is not None]), top([v.fuel_type for v in vs if v.fuel_type is not None]),
                some(max, changes), some(min, changes),
                some(max, [u.max_price for u in used[tuple(vehicle)]]), some(min, [u.min_price for u in used[tuple(vehicle)]]),
            ))
    got = [tuple(r) for r in Q.fact_car_current(spark, sf0001, f"{scratch}/fact").collect()]
    assert want and len(got) == len(want) and set(got) == want
