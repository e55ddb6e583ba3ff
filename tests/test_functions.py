"""Column functions on hand-made edge cases (values are made up for the tests)."""

from decimal import Decimal

import datetime as dt
from pyspark.sql import functions as F

from starforge import functions as SF
from starforge.functions.text import split_title_tokens
from starforge.operators.quality import delete_duplicated


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"s {dtype}").select(expr.alias("x")).first()["x"]


def test_title_split_thresholds(spark):
    t = "Acme Road Star 2020"
    new = SF.split_title("s", 4)
    used = SF.split_title("s", 3)
    assert _one(spark, new["model"], t) == "Road"
    assert _one(spark, used["model"], t) == "Road Star"
    assert _one(spark, new["manufacturer"], t) == "Acme"
    assert _one(spark, new["prod_year"], t) == "2020"
    # Two tokens: the year is also the model.
    assert _one(spark, used["model"], "Acme 2020") == "2020"
    # Edge and inner whitespace of any kind separates tokens.
    assert _one(spark, SF.tokens("s"), "\tAcme   Bolt\n2020 ") == ["Acme", "Bolt", "2020"]
    assert _one(spark, SF.tokens("s"), "   ") == []
    assert _one(spark, split_title_tokens(SF.tokens("s"), 4)["model"], "Solo") is None


def test_gearbox_rules(spark):
    assert _one(spark, SF.classify_gearbox("s"), "FIAT Tipo M/T 2021") == "Automatic"
    assert _one(spark, SF.classify_gearbox("s"), "Acme Bolt manual 2021") == "Unknown"
    assert _one(spark, SF.classify_gearbox("s"), "Acme Bolt manual\u200f 2021") == "Manual"
    assert _one(spark, SF.classify_gearbox("s"), "Acme Bolt A/T Base 2020") == "Automatic"
    assert _one(spark, SF.classify_gearbox("s"), None) is None


def test_model_cleanup(spark):
    assert _one(spark, SF.clean_model_name("s"), "Bolt A/T") == "Bolt"
    assert _one(spark, SF.clean_model_name("s"), "Bolt Manual") == "Bolt"
    assert _one(spark, SF.clean_model_name("s"), "Bolt AT") == "Bolt AT"
    assert _one(spark, SF.clean_model_name("s"), "Bolt Manual\u200f") == "Bolt"


def test_amounts(spark):
    assert _one(spark, SF.parse_amount("s"), "1,250,000 CUR") == Decimal("1250000.00")
    assert _one(spark, SF.parse_amount("s"), "+5,000") == Decimal("5000.00")
    assert _one(spark, SF.parse_amount("s"), None) is None
    assert _one(spark, SF.parse_amount("s"), "N/A") is None
    for bad in ["-", "call", "1.2.3 CUR", "18/11/2020", ""]:
        assert _one(spark, SF.parse_amount("s"), bad) is None
    assert _one(spark, SF.price_change_amount("s"), "down -3,000 CUR") == Decimal("3000.00")
    assert _one(spark, SF.price_change_direction("s"), "down -3,000 CUR") == "down"
    assert _one(spark, SF.price_change_amount("s"), "up 8,000 CUR") == Decimal("8000.00")
    assert _one(spark, SF.parse_first_int("s"), "28,500 km") == 28500
    assert _one(spark, SF.parse_number("s"), "2.0 ") == 2.0


def test_dates(spark):
    assert _one(spark, SF.parse_dmy_date("s"), "7/4/2022") == dt.date(2022, 4, 7)
    assert _one(spark, SF.parse_dmy_date("s"), "07/04/2022") == dt.date(2022, 4, 7)
    for bad in ["31/2/2020", "7/4/22", " 7/4/2022", "7/4/2022x"]:
        assert _one(spark, SF.parse_dmy_date("s"), bad) is None
    assert _one(spark, SF.parse_year_month("s"), "2016-7") == dt.date(2016, 7, 1)
    d = F.lit("2022-05-02").cast("date")
    assert _one(spark, SF.day_name_padded(d), "x") == "Monday   "
    assert _one(spark, SF.month_name_padded(d), "x") == "May      "


def test_two_kinds_of_trim(spark):
    assert _one(spark, SF.strip_unicode("s"), "\ta ") == "a"
    assert _one(spark, SF.trim_spaces("s"), "\ta ") == "\ta"
    assert _one(spark, SF.strip_unicode("s"), "\x1ca\u200f") == "a\u200f"
    assert _one(spark, SF.has_edge_whitespace("s"), "a ") is True
    assert _one(spark, SF.has_edge_whitespace("s"), None) is False


def test_every_kind_of_whitespace_separates_and_is_stripped(spark):
    spaces = [chr(i) for i in range(1, 0x10000) if not 0xD800 <= i < 0xE000 and chr(i).isspace()]
    others = ["\u200b", "\u200f", "\u180e", "\ufeff"]
    rows = spark.createDataFrame([(c, f"{c}a{c}{c}b{c}") for c in spaces + others], "c string, s string")
    found = rows.select("c", SF.strip_unicode("s").alias("stripped"), SF.tokens("s").alias("tokens")).collect()
    assert len(found) == len(spaces) + len(others)
    for c, stripped, tokens in found:
        assert (stripped, tokens) == (f"{c}a{c}{c}b{c}".strip(), f"{c}a{c}{c}b{c}".split())


def test_integer_casts(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(SF.truncate_int("x")).collect()] == [2, -2]
    assert [r[0] for r in df.select(SF.round_int("x")).collect()] == [3, -3]


def test_duplicate_delete_keeps_null_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", None), ("c", 1)], "k string, v int")
    out = sorted(delete_duplicated(df, ["k", "v"]).collect(), key=lambda r: r.k)
    assert [(r.k, r.v) for r in out] == [("b", None), ("b", None), ("c", 1)]
