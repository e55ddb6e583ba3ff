"""Cleaning rules re-stated in plain Python over collected rows, compared with the Spark jobs."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from _compare import rows_of, same_rows

from starforge import queries as Q
from starforge.sources.feeds import read_feed

NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
GEARS = [("A/T", "Automatic"), ("Automatic", "Automatic"), ("Automtic", "Automatic"), ("AT", "Automatic"),
         ("Manual\u200f", "Manual"), ("manual\u200f", "Manual"), ("Manual", "Manual"), ("M/T", "Manual")]
NOISE = re.compile("|".join(re.escape(p) for p in [" A/T", " M/T", "Automatic", "Automtic", "MT\u200f",
                                                     "Manual\u200f", "manual\u200f", "Manual", "/"]))


def missing(v):
    return v is None or v == "N/A"


def amount(v, places="0.01"):
    if missing(v):
        return None, False
    toks = v.replace(",", "").split()
    if toks and NUMBER.fullmatch(toks[0]):
        return Decimal(toks[0]).quantize(Decimal(places), ROUND_HALF_UP), False
    return None, True


def change(v):
    if missing(v):
        return None, None, False
    toks = v.replace(",", "").split()
    if len(toks) >= 2 and NUMBER.fullmatch(toks[1]):
        return v.split()[0], abs(Decimal(toks[1]).quantize(Decimal("0.01"), ROUND_HALF_UP)), False
    return None, None, True


def dmy(v):
    if v is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", v):
        return None
    d, m, y = (int(x) for x in v.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def clean_new(row):
    bad = []
    old, b = amount(row.old_price)
    bad += ["old_price"] if b else []
    new, b = amount(row.new_price)
    bad += ["new_price"] if b else []
    direction, chg, b = change(row.price_change)
    bad += ["price_change"] if b else []
    date = dmy(row.date_range)
    if not missing(row.date_range) and date is None:
        bad.append("date_range")
    make = model = year = gear = None
    if not missing(row.car_model):
        t = row.car_model.split()
        if len(t) < 2 or not re.fullmatch(r"[+-]?[0-9]+", t[-1]) or not -2**31 <= int(t[-1]) < 2**31:
            bad.append("car_model")
        else:
            make, year = t[0], int(t[-1])
            model = NOISE.sub("", " ".join(t[1:3]) if len(t) > 4 else t[1]).strip()
            gear = next((label for k, label in GEARS if k in row.car_model), "Unknown")
    return bad, (old, new, date, make, model, year, gear, direction, chg)


def test_clean_new_prices_and_quarantine(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = read_feed(spark, root, "new_price_feed").collect()
    good, failures = [], set()
    for r in raw:
        bad, out = clean_new(r)
        if bad:
            failures |= {(r.scrape_order, c, getattr(r, c)) for c in bad}
        else:
            good.append(out)
    assert same_rows(rows_of(Q.clean_new_price_feed(spark, root)), good)
    assert set(map(tuple, Q.quarantine_unparsable_prices(spark, root).collect())) == failures
