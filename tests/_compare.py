"""Order-insensitive comparison of Spark results with plain Python or DuckDB rows."""

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def same_rows(a, b):
    return sorted((tuple(norm(x) for x in r) for r in a), key=repr) == sorted(
        (tuple(norm(x) for x in r) for r in b), key=repr
    )


def duckdb_rows(sf_dir, sql):
    import duckdb

    con = duckdb.connect()
    for name in ["new_price_feed", "used_price_feed", "car_listings", "feature_changes", "feature_snapshots"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()
