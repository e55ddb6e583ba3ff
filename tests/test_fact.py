"""The eager-aggregation fact equals the literal manufacturer-wide join (brute force)."""

import datetime as dt
import itertools
import random

from starforge.plans import star


def _tables(spark, seed=11):
    rnd = random.Random(seed)
    cars = [(1, "acme"), (2, "bolt"), (3, "crux")]
    car_price = [(cp, rnd.choice([1, 2, 3]), str(cp % 2)) for cp in range(1, 9)]
    dates = [dt.date(2020, 1, d) for d in range(1, 5)]
    new_prices = [(i, rnd.randint(1, 8), rnd.choice(dates + [None]), rnd.choice([10, 30, -5, None])) for i in range(1, 30)]
    old_prices = [(i, rnd.randint(1, 8), rnd.randint(50, 100), rnd.randint(10, 60)) for i in range(1, 20)]
    features = [(f, rnd.choice([1, 2, 3]), rnd.choice([1, 2]), rnd.choice([1, 2])) for f in range(1, 12)]
    dim_car = [(d, d, rnd.choice(["acme", "bolt", "crux", "none"]), rnd.randint(0, 12), rnd.randint(1, 4),
                rnd.choice(["Yes", "No", None])) for d in range(1, 9)]
    return cars, car_price, dates, new_prices, old_prices, features, dim_car


def test_fact_equals_flat_join(spark):
    cars, car_price, dates, new_prices, old_prices, features, dim_car = _tables(spark)
    date_dim = [(i + 1, dt.datetime.combine(d, dt.time())) for i, d in enumerate(dates)]
    df = spark.createDataFrame
    fact = star.fact_car(
        df([(d, None, m, None, ev, ab, it, None, None, True, None, None) for d, _, m, ab, ev, it in dim_car],
           "dim_carid bigint, featureid bigint, manufacturer string, model string, engine_volume int, airbags int, "
           "interior string, color string, fuel_type string, current_flag boolean, effective_timestamp timestamp_ntz, "
           "expired_timestamp timestamp_ntz"),
        df(cars, "carid bigint, manufacturer string"),
        df(car_price, "carpriceid bigint, carid bigint, condition string").select("carpriceid", "carid", "condition"),
        df(new_prices, "new_car_priceid bigint, carpriceid bigint, date_range date, price_change int"),
        df(old_prices, "old_car_priceid bigint, carpriceid bigint, max_price int, min_price int"),
        df(date_dim, "date_id bigint, date timestamp_ntz"),
        df(features, "featureid bigint, carid bigint, yearid bigint, gearboxid bigint"),
        df([(1, "2019"), (2, "2020")], "dim_prodyearid bigint, prodyear string"),
        df([(1, "Automatic"), (2, "Manual")], "dim_gear_boxid bigint, gear_box_type string"),
    )
    got = sorted(tuple(r) for r in fact.collect())

    maker = {m: c for c, m in cars}
    date_id = {d: i for i, d in date_dim}
    groups = {}
    for (d, _, m, ab, ev, it), (cp, carid, _), (_, ncp, nd, chg), (_, ocp, mx, mn), (_, fc, y, g) in itertools.product(
        dim_car, car_price, new_prices, old_prices, features
    ):
        if maker.get(m) != carid or ncp != cp or ocp != cp or fc != carid or nd is None:
            continue
        key = (d, date_id[dt.datetime.combine(nd, dt.time())], y, g)
        groups.setdefault(key, []).append((ab, ev, it, chg, mx, mn))
    want = []
    for (d, di, y, g), rows in groups.items():
        chgs = [r[3] for r in rows if r[3] is not None]
        want.append((d, di, y, g, max(r[0] for r in rows), rows[0][1], sum(1 for r in rows if r[2] == "Yes"),
                     None, None, max(chgs) if chgs else None, min(chgs) if chgs else None,
                     max(r[4] for r in rows), min(r[5] for r in rows)))
    assert got == sorted(want)
    assert len(got) > 0
