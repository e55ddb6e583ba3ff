"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import pytest
from _compare import duckdb_rows, rows_of, same_rows

from starforge import queries as Q
from starforge.sql import reference_sql


@pytest.mark.parametrize(
    "name",
    ["sentinel_price_filter", "incomplete_used_rows", "classify_gearbox", "scd2_apply_changes",
     "parse_price_dates", "profile_feed_nulls", "scd2_late_change_rejects"],
)
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    odd = f"{data_dir}/odd"
    got = rows_of(getattr(Q, name)(spark, odd))
    want = duckdb_rows(odd, reference_sql(name))
    assert same_rows(got, want)
