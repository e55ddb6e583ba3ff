"""Sketch-based jobs checked against exact answers computed by brute force."""

from pyspark.sql import functions as F

from starforge import queries as Q
from starforge.functions import parse_dmy_date
from starforge.sources.feeds import read_feed


def test_column_profile_nulls_exact_and_distincts_close(spark, sf001):
    for r in Q.approx_column_profile(spark, sf001).collect():
        df = read_feed(spark, sf001, r.table_name).select(r.column_name)
        assert r.nulls == df.filter(F.col(r.column_name).isNull()).count()
        exact = df.dropna().distinct().count()
        assert abs(r.distinct_estimate - exact) <= 0.05 * max(exact, 1)
