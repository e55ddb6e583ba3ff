"""Prices beside valid versions, used values by age and exact medians, against plain Python."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import mean, median

import pytest

from starforge.operators.medians import grouped_median
from starforge.plans import valuation
from starforge.schemas import DIM_CAR, STAGING_NEW_CAR, STAGING_OLD_CAR

DAY = dt.datetime(2023, 3, 1)


def versions_and_prices(rnd):
    """Made-up history and prices; one model holds most versions, and many begin or end at midnight."""
    versions, prices = [], []
    for i in range(900):
        start = DAY + dt.timedelta(hours=12 * rnd.randint(0, 60))
        end = rnd.choice([None, start, start + dt.timedelta(hours=12 * rnd.randint(0, 30))])
        maker, model = rnd.choice([("Acme", "Hot")] * 8 + [("acme", "hot"), ("ACME", "Other"), (None, "Hot"), ("Acme", None)])
        versions.append((i, i, maker, model, rnd.choice([None, 1, 2, 3]), rnd.choice([None, 2, 4, 12]), rnd.choice(["Yes", "No", None]),
                         "Red", "Petrol", end is None, start, end))
    for i in range(900):
        maker, model = rnd.choice([("ACME", "Hot"), ("acme", "Other"), ("acme", "Unknown"), (None, "Hot")])
        date = rnd.choice([None, DAY + dt.timedelta(days=rnd.randint(-3, 50))])
        prices.append((i, None, rnd.choice([None, 100, 250]), date, maker, model, "2020", None, None, None))
    return versions, prices


def test_versions_are_counted_on_the_dates_when_they_were_valid(spark):
    versions, prices = versions_and_prices(random.Random(8))
    prices = [(*p[:2], None if p[2] is None else Decimal(p[2]), *p[3:]) for p in prices]
    want = {}
    days = defaultdict(list)
    for p in prices:
        if None not in (p[2], p[3], p[4], p[5]):
            days[p[4].lower(), p[5], p[3]].append(p[2])
    for (maker, model, day), values in days.items():
        valid = [v for v in versions if v[2] and v[2].lower() == maker and v[3] == model and v[10] <= day and (v[11] is None or v[11] > day)]
        if valid:
            bags, volumes = [v[5] for v in valid if v[5] is not None], [v[4] for v in valid if v[4] is not None]
            want[maker, model, day.date()] = (len(valid), sum(v[6] == "Yes" for v in valid), max(bags, default=None),
                                              mean(volumes) if volumes else None, max(values), min(values))
    got = valuation.prices_by_valid_version(spark.createDataFrame(versions, DIM_CAR), spark.createDataFrame(prices, STAGING_NEW_CAR))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert found.keys() == want.keys() and len(want) > 50
    for key, row in want.items():
        assert found[key][:3] == row[:3] and found[key][4:] == row[4:]
        assert found[key][3] == (None if row[3] is None else pytest.approx(float(row[3])))


def test_median_of_a_group_that_holds_most_rows(spark):
    rnd = random.Random(3)
    rows = [("hot", 1, rnd.choice([1.0, 2.0, rnd.random()])) for _ in range(5000)] + [("a", 1, 5.0), ("a", 2, 1.0), ("a", 2, 4.0), (None, 1, 7.0), ("b", 1, None)]
    groups = defaultdict(list)
    for name, n, value in rows:
        if value is not None:
            groups[name, n].append(value)
    got = grouped_median(spark.createDataFrame(rows, "name string, n int, value double"), ["name", "n"], "value").collect()
    assert {(r.name, r.n): (r.rows, r.median) for r in got} == {k: (len(v), median(v)) for k, v in groups.items()}


def test_used_value_by_age(spark):
    day = lambda d: dt.datetime(2020, 1, d)
    new = [(1, 0, 100, day(2), "Acme", "X", "2019"), (2, 0, 300, day(2), "ACME", "X", "2019"), (3, 0, 900, day(3), "acme", "X", "2019"),
           (4, 0, 0, day(1), "acme", "X", "2019"), (5, 0, 100, None, "acme", "Y", "2019"), (6, 0, 100, day(1), "bolt", "X", "2021")]
    used = [("2021-5", 100), ("2021-12", 50), ("2021-01", 150), ("2021-1", 10), ("2018-01", 200), ("unknown", 999)]
    new = spark.createDataFrame([r[:1] + r[3:] + (r[2],) for r in new], "new_carid long, date_range timestamp_ntz, manufacturer string, model string, prod_year string, new_price int")
    rows = [(m, p, "acme", "X", "2019") for m, p in used] + [("2020-01", 80, "Bolt", "X", "2021"), ("2020-01", 1, "acme", "Y", "2019")]
    used = spark.createDataFrame(rows, "month_year string, average_price int, manufacturer string, model string, prodyear string")
    got = {tuple(r) for r in valuation.used_value_by_age(new, used).collect()}
    assert got == {("acme", 2, 1, 4, 0.375), ("acme", -1, 1, 1, 1.0), ("bolt", -1, 1, 1, 0.8)}
    empty = valuation.used_value_by_age(spark.createDataFrame([], STAGING_NEW_CAR), spark.createDataFrame([], STAGING_OLD_CAR))
    assert empty.count() == 0
