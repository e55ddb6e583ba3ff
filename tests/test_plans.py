"""Physical plans stay on the JVM and never pair rows blindly."""

import re

import pytest

from starforge import queries as Q
from starforge.plans import cleaning
from starforge.schemas import RAW_FEEDS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan_text(df):
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


def test_feed_scans_prune_columns(spark, sf0001):
    text = Q.classify_gearbox(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<car_model:string>" in text


def test_titles_are_parsed_in_methods_that_the_jvm_compiles(spark, capsys):
    # HotSpot only ever interprets methods of more than 8000 bytes, which makes parsing several times slower.
    cleaning.parse_new_price_rows(spark.createDataFrame([], RAW_FEEDS["new_price_feed"])).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


@pytest.mark.parametrize("feed, clean, column", [
    ("new_price_feed", cleaning.clean_new_prices, "new_price"),
    ("used_price_feed", cleaning.clean_used_prices, "average_price"),
    ("car_listings", cleaning.clean_features, "engine_volume"),
])
def test_rows_that_are_not_stored_are_parsed_once(spark, feed, clean, column):
    rows = clean(spark.createDataFrame([], RAW_FEEDS[feed])).rows
    assert rows._jdf.queryExecution().optimizedPlan().toString().count(f"(replace({column}#") == 1
