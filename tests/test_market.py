"""Comparable listings, price indexes, titles by vehicle and the fact by period, against plain Python."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from starforge.plans import market


def test_comparable_listings(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(1, 900):
        # One model holds most rows, many of them with the same year and mileage; others have few rows a year.
        model = rnd.choice(["Hot"] * 8 + ["Rare", "Few"])
        year = rnd.choice([2019, 2020] if model == "Hot" and rnd.random() < 0.99 else range(1995, 2023))
        rows.append((i, rnd.choice(["ACME", "Acme"]), model, str(year), rnd.choice([100, 100, 200, rnd.randint(1, 400)]), rnd.choice([0, 5, rnd.randint(1, 900), None])))
    rows.append((1000, "Solo", "One", "2020", 7, 50))
    features = spark.createDataFrame([r[:5] for r in rows + rows[:20]], "id long, manufacturer string, model string, prod_year string, mileage int")
    listings = spark.createDataFrame([(r[0], r[5]) for r in rows + rows[:9]], "id long, price long")
    want = {}
    priced = [r for r in rows if r[5] is not None]
    for r in priced:
        others = [o for o in priced if o[0] != r[0] and (o[1].lower(), o[2]) == (r[1].lower(), r[2])]
        others = sorted(others, key=lambda o: (abs(int(o[3]) - int(r[3])), abs(o[4] - r[4]), o[0]))[:5]
        typical = median(o[5] for o in others) if others else None
        want[r[0]] = (r[5], len(others), typical, r[5] / typical if typical else None)
    got = market.compare_listing_prices(features, listings).collect()
    assert len(got) == len(want) and {r.id: tuple(r)[1:] for r in got} == want
    assert market.compare_listing_prices(features.limit(0), listings).count() == 0


def test_price_index_follows_the_same_vehicles(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["Acme", "ACME", "Bolt", None]), rnd.choice("XYZ"), rnd.choice(["2019", None, "2020"]),
             rnd.choice([None, dt.datetime(2020 + rnd.randint(0, 1), rnd.choice([1, 2, 3, 7, 12]), rnd.randint(1, 28))]), rnd.choice([None, 0, rnd.randint(1, 99)])) for _ in range(200)]
    prices = defaultdict(lambda: defaultdict(list))
    for maker, model, year, date, price in rows:
        if None not in (maker, year, date) and price:
            prices[maker.lower()][date.year * 12 + date.month - 1, model, year].append(price)
    want = {}
    for maker, own in prices.items():
        months = [m for m, *_ in own]
        level = 100.0
        for month in range(min(months), max(months) + 1):
            changes = [math.log(mean(p) / mean(own[month - 1, *v])) for (m, *v), p in list(own.items()) if m == month and (month - 1, *v) in own]
            level *= math.exp(mean(changes)) if changes else 1
            want[maker, dt.date(month // 12, month % 12 + 1, 1)] = (len(changes), pytest.approx(level))
    got = market.index_new_prices(spark.createDataFrame(rows, "manufacturer string, model string, prod_year string, date_range timestamp_ntz, new_price int"))
    assert {(r.manufacturer, r.month): (r.matched, r.price_index) for r in got.collect()} == want


def test_titles_name_the_longest_vehicle(spark):
    features = [("ALPHA", "Road"), ("Alpha Beta", "Star"), ("alpha", "Beta  Star"), ("Alpha", "Beta"), ("Acme", "X 2020"), ("", "X"), ("Solo", " ")]
    new = [" Alpha Road\tA/T 2020", "alpha road a/t 2020", "Alpha Beta Star 2021", "Alpha Beta Stars 2021", "Acme X 2020", "Acme X 2020 2021", None, " ", "N/A"]
    used = ["ALPHA ROAD A/T 2020", "Nothing 1999", "Alpha Roads 20201", "2020", "Solo 2020"]
    features = spark.createDataFrame(features, "manufacturer string, model string")
    feeds = [spark.createDataFrame([(t,) for t in titles], "car_model string") for titles in (new, used)]
    assert {tuple(r) for r in market.link_titles_to_vehicles(features, *feeds).collect()} == {
        ("alpha road a/t 2020", "alpha", "road", "2020", 3), ("alpha beta star 2021", "alpha beta", "star", "2021", 1),
        ("alpha beta stars 2021", "alpha", "beta", "2021", 1), ("acme x 2020", "acme", "x 2020", None, 1), ("acme x 2020 2021", "acme", "x 2020", "2021", 1),
        ("nothing 1999", None, None, "1999", 1), ("alpha roads 20201", None, None, None, 1), ("2020", None, None, "2020", 1), ("solo 2020", None, None, "2020", 1),
    }
    assert {r.manufacturer for r in market.link_titles_to_vehicles(features.limit(0), *feeds).collect()} == {None}


def test_fact_by_period_has_all_subtotals(spark):
    rnd = random.Random(6)
    days = [dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 9), dt.datetime(2020, 3, 1), dt.datetime(2021, 1, 1)]
    number = lambda: rnd.choice([None, rnd.randint(1, 99)])
    rows = [(rnd.choice("ab"), rnd.choice("XY"), rnd.choice(["2019", "2020"]), rnd.choice(days), number(), number(), number()) for _ in range(40)]
    groups = defaultdict(list)
    for r in rows:
        for names in ((None, None), (r[0], None), r[:2]):
            for period in ((None, None), (r[3].year, None), (r[3].year, r[3].month)):
                groups[*names, *period].append(r)
    best = lambda how, values: how([v for v in values if v is not None], default=None)
    want = Counter((*k, len({r[:3] for r in g}), len({r[3] for r in g}), best(max, [r[4] for r in g]), best(min, [r[5] for r in g]), best(max, [r[6] for r in g])) for k, g in groups.items())
    fact = spark.createDataFrame(rows, "manufacturer string, model string, prod_year string, price_date timestamp_ntz, highest_price int, lowest_price int, high_pricechange int")
    dates = spark.createDataFrame([(d, d.year) for d in days] + [(None, None)], "date timestamp_ntz, year int")
    assert Counter(tuple(r) for r in market.report_fact_by_period(fact, dates).collect()) == want
    assert market.report_fact_by_period(fact.limit(0), dates).count() == 0
