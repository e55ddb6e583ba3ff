"""Stored warehouse tables and reports, computed again in plain Python from the rows they are made of."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from _compare import norm, rows_of

from starforge import queries as Q
from starforge.plans import normalize
from starforge.plans.staging import NEW_DUPLICATE_KEY, USED_DUPLICATE_KEY
from starforge.plans.warehouse import WarehouseRun


def rounded(x):
    return None if x is None else int(Decimal(x).quantize(Decimal(1), ROUND_HALF_UP))


def lower(text):
    return text and text.lower()


def in_order(rows):
    """Nulls come after every value."""
    return sorted(rows, key=lambda r: [(x is None, x or "") for x in r])


def same(df, expected):
    assert expected and rows_of(df) == sorted((tuple(norm(x) for x in r) for r in expected), key=repr)


@pytest.fixture(scope="module")
def out():
    """All jobs of this module share one stored run."""
    return tempfile.mkdtemp(prefix="starforge-values-")


@pytest.fixture(scope="module")
def staged(spark, sf0001, out):
    run = WarehouseRun(spark, sf0001, out)
    return run.staging_car().collect(), run.staging_new_car().collect(), run.staging_old_car().collect()


@pytest.fixture(scope="module")
def new_rows(staged):
    return [((lower(r.manufacturer), r.model, r.prod_year), r) for r in staged[1]]


@pytest.fixture(scope="module")
def used_rows(staged):
    return [((lower(r.manufacturer), r.model, r.prodyear), r) for r in staged[2]]


def test_staging_removes_every_copy_of_a_repeated_row(spark, sf0001, out, staged):
    run = WarehouseRun(spark, sf0001, out)
    trim = lambda x: x.strip(" ") if isinstance(x, str) else x
    for clean, rows, key, names in (
        (run.clean_new(), staged[1], NEW_DUPLICATE_KEY, {}), (run.clean_used(), staged[2], USED_DUPLICATE_KEY, {"prodyear": "prod_year"})
    ):
        value = lambda r, c: str(r[names.get(c, c)]) if c == "prod_year" and r[c] is not None else trim(r[names.get(c, c)])
        day = lambda x: x.isoformat()[:10] if hasattr(x, "isoformat") else x
        counts = Counter(tuple(day(value(r, c)) for c in key) for r in clean.collect())
        # A row with a null equals no other row, so all of its copies stay.
        expected = {r: n for r, n in counts.items() if n == 1 or None in r}
        assert len(expected) < len(counts) and Counter(tuple(day(r[c]) for c in key) for r in rows) == expected
        assert sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))


def test_lookups_and_keys_rank_natural_values(spark, sf0001, out, staged, new_rows, used_rows):
    car = [((lower(r.manufacturer), r.model, r.prodyear), r) for r in staged[0]]
    for place, job in enumerate([Q.build_manufacturer_lookup, Q.build_model_lookup, Q.build_year_lookup]):
        values = {(vehicle[place],) for vehicle, _ in car + new_rows + used_rows}
        same(job(spark, sf0001, out), [(i, *v) for i, v in enumerate(in_order(values), 1)])
    expected = []
    for name, (_, _, column) in normalize.ATTRIBUTE_LOOKUPS.items():
        expected += [(name, i, *v) for i, v in enumerate(in_order({(r[column],) for r in staged[0]}), 1)]
    same(Q.build_attribute_lookups(spark, sf0001, out), expected)
    same(Q.build_dim_gear_box(spark, sf0001, out), [r[1:] for r in expected if r[0] == "gear_box"])
    vehicles = in_order({v for v, _ in new_rows + used_rows})
    same(Q.assign_surrogate_keys(spark, sf0001, out).select("vehicle_key", "manufacturer", "model", "prod_year"), [(i, *v) for i, v in enumerate(vehicles, 1)])


def test_price_tables_hold_each_price_under_every_condition(spark, sf0001, out, new_rows, used_rows):
    conditions = defaultdict(set)
    for mark, rows in (("1", new_rows), ("0", used_rows)):
        for vehicle, _ in rows:
            if None not in vehicle:
                conditions[vehicle].add(mark)
    same(Q.build_car_price(spark, sf0001, out).drop("carpriceid"), [(*v, c) for v, marks in conditions.items() for c in marks])
    new = {(v, r.date_range, r.new_price, r.price_change, r.price_variation) for v, r in new_rows}
    same(
        Q.build_new_car_prices(spark, sf0001, out).drop("new_car_priceid"),
        [(*v, c, at and at.date(), rounded(price), rounded(change), kind) for v, at, price, change, kind in new for c in conditions.get(v, ())],
    )
    used = {(v, r.month_year, r.maximum_price, r.minimum_price, r.average_price) for v, r in used_rows}
    got = Q.build_old_car_prices(spark, sf0001, out)
    assert got.select("old_car_priceid").distinct().count() == got.count()
    same(got.drop("old_car_priceid", "month_year"), [(*v, c, *map(rounded, prices)) for v, _, *prices in used for c in conditions.get(v, ())])


def test_date_dimension_holds_the_dates_with_prices(spark, sf0001, out, new_rows, used_rows):
    days = {r.date_range and r.date_range.date() for v, r in new_rows if None not in v}
    for v, r in used_rows:
        if None not in v:
            days.add(r.month_year and dt.date(*map(int, r.month_year.split("-")), 1))
    ranked = in_order({(d,) for d in days if d}) + [(None,)] * (None in days)
    expected = [(i, d and dt.datetime(d.year, d.month, d.day), d and f"{d:%A}".ljust(9), d and f"{d:%B}".ljust(9), d and d.year) for i, (d,) in enumerate(ranked, 1)]
    same(Q.build_date_dim(spark, sf0001, out), expected)


def test_features_and_vehicle_dimension(spark, sf0001, out, staged):
    texts = ["category", "leather_interior", "color", "fuel_type", "gear_box_type"]
    specs = {
        (lower(r.manufacturer), r.model, r.prodyear, *[r[c] for c in texts], r.mileage, r.cylinders, r.airbags, r.engine_volume) for r in staged[0]
    }
    specs = {s for s in specs if None not in s[:8]}
    same(Q.build_features(spark, sf0001, out).drop("featureid"), specs)
    shown = [(m, model, rounded(volume), bags, leather, color, fuel, True) for m, model, _, _, leather, color, fuel, _, _, _, bags, volume in specs]
    columns = ["manufacturer", "model", "engine_volume", "airbags", "interior", "color", "fuel_type", "current_flag"]
    same(Q.build_dim_car(spark, sf0001, out).select(columns), shown)
