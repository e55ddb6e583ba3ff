"""Profiles of the odd tables against plain-Python counts (str.isspace is the whitespace rule)."""

from pyspark.sql.types import StringType

from starforge import queries as Q
from starforge.plans import cleaning
from starforge.schemas import RAW_FEEDS
from starforge.sources.feeds import read_feed


def _edge(v):
    return isinstance(v, str) and v != "" and (v[0].isspace() or v[-1].isspace())


def test_whitespace_and_null_profiles(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r.table_name, r.column_name): r.edge_values for r in Q.profile_whitespace(spark, root).collect()}
    for table, schema in RAW_FEEDS.items():
        rows = read_feed(spark, root, table).collect()
        for f in schema.fields:
            want = sum(_edge(r[f.name]) for r in rows) if isinstance(f.dataType, StringType) else 0
            assert got[(table, f.name)] == want, (table, f.name)


def test_inner_space_report(spark, data_dir):
    root = f"{data_dir}/odd"
    clean = cleaning.clean_features(read_feed(spark, root, "car_listings")).rows
    rows = clean.collect()
    got = {r.column_name: r.cells for r in Q.inner_space_report(spark, root).collect()}
    for f in clean.schema.fields:
        text = isinstance(f.dataType, StringType)
        want = sum(1 for r in rows if text and r[f.name] is not None and " " in r[f.name].strip()) if text else 0
        assert got[f.name] == want, f.name


def test_strip_leaves_no_edge_whitespace(spark, data_dir):
    out = Q.strip_listing_text(spark, f"{data_dir}/odd").collect()
    raw = read_feed(spark, f"{data_dir}/odd", "car_listings").collect()
    assert len(out) == len(raw)
    assert not any(_edge(v) for r in out for v in r)
    assert sorted((r.id, r.model) for r in out) == sorted(
        (r.id, r.model.strip() if r.model is not None else None) for r in raw
    )


def _text(v):
    """A value as the profiles render it: plain integers, repr of floats, trimmed timestamps."""
    import datetime as dt

    if v is None or isinstance(v, str):
        return v
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, dt.datetime):
        base = v.strftime("%Y-%m-%d %H:%M:%S")
        frac = f"{v.microsecond:06d}".rstrip("0")
        return f"{base}.{frac}" if frac else base
    return str(v)


def test_column_domains_and_incomplete_rows(spark, data_dir):
    from collections import Counter

    root = f"{data_dir}/odd"
    listings = read_feed(spark, root, "car_listings")
    want = Counter((c, _text(r[c])) for r in listings.collect() for c in listings.columns)
    got = {(r.column_name, r.value): r.rows for r in Q.profile_column_domains(spark, root).collect()}
    assert got == dict(want)

    used = read_feed(spark, root, "used_price_feed")
    incomplete = [r for r in used.collect() if any(v is None for v in r)]
    want_inc = {(c, _text(r[c])) for r in incomplete for c in used.columns[1:]}
    got_inc = {(r.column_name, r.value) for r in Q.profile_incomplete_rows(spark, root).collect()}
    assert got_inc == want_inc


def test_csv_scan_reads_missing_tokens_as_null(spark, scratch):
    from starforge.sources.feeds import csv_scan

    path = f"{scratch}/in.csv"
    with open(path, "w", encoding="utf-8") as f:
        # A made-up feed file: quoted commas, doubled quotes and missing-value tokens.
        f.write('id,name,price\n1,"Road ""Star"", 2",N/A\n2,NA,"1,000 CUR"\n3,null,\n')
    rows = sorted(tuple(r) for r in csv_scan(spark, path).collect())
    assert rows == [("1", 'Road "Star", 2', None), ("2", None, "1,000 CUR"), ("3", None, None)]
