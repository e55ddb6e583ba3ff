"""Cleaning of the three raw vehicle feeds into typed rows, with rejects.

Each cleaner is one narrow projection over its feed (no shuffle): titles are
split into manufacturer, model and year, texts are parsed into numbers and
dates, and rows that cannot be parsed go to a rejects DataFrame instead of
stopping the load. Rejects have one row per quarantined record: (feed,
record_id, failed_columns, raw_values).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    classify_gearbox,
    clean_model_name,
    is_missing,
    nan_to_null,
    parse_amount,
    parse_dmy_date,
    parse_first_int,
    parse_int_token,
    parse_number,
    price_change_amount,
    price_change_direction,
    remove_literal,
    tokens,
    truncate_int,
)
from starforge.functions.text import split_title_tokens
from starforge.functions.text import strip_unicode
from starforge.operators.columns import drop_columns, map_columns, string_columns
from starforge.operators.predicates import any_null
from starforge.schemas import CAR_LISTINGS

REJECT_COLUMNS = ["feed", "record_id", "failed_columns", "raw_values"]

# Title token counts above which the model takes two words, per feed.
NEW_TITLE_THRESHOLD = 4
USED_TITLE_THRESHOLD = 3

# Listing columns the warehouse does not use; dropped before any null or zero test.
UNUSED_LISTING_COLUMNS = ["price", "levy", "drive_wheels", "doors", "wheel"]


# Stores a DataFrame once and returns it read back (a checkpoint or a written table).
Persist = Callable[[DataFrame], DataFrame]


def _persisted(df: DataFrame, persist: Persist | None) -> DataFrame:
    return persist(df) if persist is not None else df


@dataclass
class Cleaned:
    rows: DataFrame
    rejects: DataFrame


def _rejects(df: DataFrame, feed: str, id_col: str, failures: dict[str, Column]) -> DataFrame:
    """One reject row per quarantined record: its id and the failing columns with their raw text."""
    cells = F.array(
        *[
            F.when(bad, F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("raw_value")))
            for name, bad in failures.items()
        ]
    )
    failed = F.filter(cells, lambda x: x.isNotNull())
    return df.select(
        F.lit(feed).alias("feed"),
        F.col(id_col).cast("string").alias("record_id"),
        failed.getField("column_name").alias("failed_columns"),
        failed.getField("raw_value").alias("raw_values"),
    )


def explode_rejects(rejects: DataFrame) -> DataFrame:
    """One row per quarantined record and failing column: (feed, record_id, column_name, raw_value)."""
    pairs = F.explode(F.arrays_zip(F.col("failed_columns").alias("c"), F.col("raw_values").alias("v")))
    return rejects.select("feed", "record_id", pairs.alias("_p")).select(
        "feed", "record_id", F.col("_p.c").alias("column_name"), F.col("_p.v").alias("raw_value")
    )


def _strip_except(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Strip edge whitespace from every string column except the carried-through ones."""
    cols = [c for c in string_columns(df) if c not in keep]
    return map_columns(df, cols, strip_unicode)


def _any(conds) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def _where(parsed: DataFrame, condition: Column, columns: list[Column | str], keep: tuple[str, ...], stored: bool) -> DataFrame:
    """The ``columns``, stripped, of parsed rows that meet a condition on their parsed values.

    Spark moves a filter below the step that parses, which then parses every
    row twice. Rows unpacked from an array of one or none are parsed once, and
    need not be stored for it. Rows that are stored anyway are just filtered.
    """
    rows = _strip_except(parsed.select(*columns, condition.alias("_fits")), keep)
    names = [c for c in rows.columns if c != "_fits"]
    if stored:
        return rows.filter("_fits").select(*names)
    return rows.select(F.inline(F.when(F.col("_fits"), F.array(F.struct(*names)))))


# ---------------------------------------------------------------- new prices


def parse_new_price_rows(raw: DataFrame) -> DataFrame:
    """Parsed fields of the new-price feed beside flags for non-missing fields that failed to parse.

    Each step names what the next one uses several times, so that it is
    computed once per row and the generated code stays in small methods.
    """
    title = split_title_tokens(F.col("_tok"), NEW_TITLE_THRESHOLD)
    has_title = ~is_missing("car_model")
    titled = raw.withColumn("_tok", tokens("car_model")).select(
        "*",
        F.when(has_title, title["manufacturer"]).alias("_make"),
        F.when(has_title, title["model"]).alias("_raw_model"),
        F.when(has_title, parse_int_token(title["prod_year"])).alias("_year"),
        F.when(has_title, title["tokens"]).alias("_ntok"),
    ).drop("_tok")
    parsed = titled.select(
        *raw.columns,
        parse_amount("old_price").alias("_old"),
        parse_amount("new_price").alias("_new"),
        price_change_direction("price_change").alias("_dir"),
        price_change_amount("price_change").alias("_chg"),
        parse_dmy_date("date_range").alias("_date"),
        "_make",
        clean_model_name("_raw_model").alias("_model"),
        "_year",
        F.when(has_title, classify_gearbox("car_model")).alias("_gear"),
        "_ntok",
    )
    return parsed.select(
        "*",
        (~is_missing("old_price") & F.col("_old").isNull()).alias("_bad_old_price"),
        (~is_missing("new_price") & F.col("_new").isNull()).alias("_bad_new_price"),
        (~is_missing("price_change") & F.col("_chg").isNull()).alias("_bad_price_change"),
        (~is_missing("date_range") & F.col("_date").isNull()).alias("_bad_date_range"),
        (has_title & ((F.col("_ntok") < 2) | F.col("_year").isNull())).alias("_bad_car_model"),
    )


NEW_PRICE_FIELDS = ["old_price", "new_price", "price_change", "date_range", "car_model"]


def _new_clean_columns() -> list[Column]:
    return [
        F.col("_old").alias("old_price"),
        F.col("_new").alias("new_price"),
        F.col("_date").alias("date_range"),
        F.col("_make").alias("manufacturer"),
        F.col("_model").alias("model"),
        F.col("_year").alias("prod_year"),
        F.col("_gear").alias("gear_box_type"),
        F.col("_dir").alias("price_variation"),
        F.col("_chg").alias("price_change"),
    ]


def clean_new_prices(raw: DataFrame, keep: tuple[str, ...] = (), persist: Persist | None = None) -> Cleaned:
    """Split titles, classify gearboxes, clean model names, parse prices, changes and dates.

    ``keep`` names raw columns carried beside the cleaned ones (e.g. scrape_order).
    ``persist``, when given, stores the parsed rows once (with their failure
    flags) so that the cleaned rows and the rejects are both read from it
    instead of parsing twice.
    """
    parsed = _persisted(parse_new_price_rows(raw), persist)
    bad = _any([F.col(f"_bad_{c}") for c in NEW_PRICE_FIELDS])
    good = _where(parsed, ~bad, [*[F.col(k) for k in keep], *_new_clean_columns()], keep, persist is not None)
    rejects = _rejects(
        parsed.filter(bad), "new_price_feed", "scrape_order", {c: F.col(f"_bad_{c}") for c in NEW_PRICE_FIELDS}
    )
    return Cleaned(good, rejects)


def new_price_failures(raw: DataFrame) -> DataFrame:
    """Every unparsable field of the new-price feed: (scrape_order, column_name, raw_value)."""
    parsed = parse_new_price_rows(raw)
    bad = _any([F.col(f"_bad_{c}") for c in NEW_PRICE_FIELDS])
    rejects = _rejects(parsed.filter(bad), "new_price_feed", "scrape_order", {c: F.col(f"_bad_{c}") for c in NEW_PRICE_FIELDS})
    return explode_rejects(rejects).select(F.col("record_id").alias("scrape_order"), "column_name", "raw_value")


# --------------------------------------------------------------- used prices

USED_PRICE_FIELDS = ["average_price", "minimum_price", "maximum_price"]


def incomplete_row(raw: DataFrame) -> Column:
    """Whether a row has a null (or a text that stands for one) in any column."""
    text = set(string_columns(raw))
    return _any([is_missing(c) if c in text else F.col(c).isNull() for c in raw.columns])


def clean_used_prices(raw: DataFrame, keep: tuple[str, ...] = (), persist: Persist | None = None) -> Cleaned:
    """Drop incomplete rows, split titles by the used-feed rule and parse the three prices."""
    complete = raw.filter(~incomplete_row(raw))
    title = split_title_tokens(F.col("_tok"), USED_TITLE_THRESHOLD)
    parsed = complete.withColumn("_tok", tokens("car_model")).select(
        "*",
        *[parse_amount(c, "decimal(10,2)").alias(f"_{c}") for c in USED_PRICE_FIELDS],
        title["manufacturer"].alias("_make"),
        title["model"].alias("_model"),
        title["prod_year"].alias("_year"),
        title["tokens"].alias("_ntok"),
    )
    flags = {c: F.col(f"_{c}").isNull() for c in USED_PRICE_FIELDS}
    flags["car_model"] = F.col("_ntok") < 2
    parsed = _persisted(parsed.withColumns({f"_bad_{c}": v for c, v in flags.items()}).drop("_tok"), persist)
    failures = {c: F.col(f"_bad_{c}") for c in flags}
    bad = _any(failures.values())
    columns = [
        *[F.col(k) for k in keep],
        F.col("month_year"),
        *[F.col(f"_{c}").alias(c) for c in USED_PRICE_FIELDS],
        F.col("_make").alias("manufacturer"),
        F.col("_model").alias("model"),
        F.col("_year").alias("prod_year"),
    ]
    good = _where(parsed, ~bad, columns, keep, persist is not None)
    rejects = _rejects(parsed.filter(bad), "used_price_feed", "scrape_order", failures)
    return Cleaned(good, rejects)


# ------------------------------------------------------------------ features

FEATURE_ZERO_COLUMNS = ["id", "prod_year", "mileage", "cylinders", "airbags"]


def incomplete_listing() -> Column:
    """Whether cleaning drops a listing for a null in a kept column or a zero where none may be."""
    kept = [c for c in CAR_LISTINGS.fieldNames() if c not in UNUSED_LISTING_COLUMNS]
    number = {"mileage": parse_first_int("mileage"), "cylinders": nan_to_null("cylinders")}
    zero = [F.coalesce(number.get(c, F.col(c)) == 0, F.lit(False)) for c in FEATURE_ZERO_COLUMNS]
    return _any([*zero, *[F.col(c).isNull() for c in kept], nan_to_null("cylinders").isNull()])


def clean_features(raw: DataFrame, persist: Persist | None = None) -> Cleaned:
    """Typed, complete feature rows from the listings feed.

    Unused columns go first, so their nulls never remove rows. Engine volume
    loses the word 'Turbo' and is read as a number (a zero volume stays);
    mileage is read from its first token. Rows with a zero id, year, mileage,
    cylinder count or airbag count, or with any null, are removed; rows with an
    unreadable volume or mileage go to rejects.
    """
    kept = drop_columns(raw, UNUSED_LISTING_COLUMNS)
    parsed = kept.select(
        "*",
        parse_number(remove_literal("engine_volume", "Turbo")).alias("_ev"),
        parse_first_int("mileage").alias("_mil"),
        nan_to_null("cylinders").alias("_cyl"),
    )
    flags = {
        "engine_volume": F.col("engine_volume").isNotNull() & F.col("_ev").isNull(),
        "mileage": F.col("mileage").isNotNull() & F.col("_mil").isNull(),
    }
    parsed = _persisted(parsed.withColumns({f"_bad_{c}": v for c, v in flags.items()}), persist)
    failures = {c: F.col(f"_bad_{c}") for c in flags}
    bad = _any(failures.values())
    columns = [
        F.col("id"),
        "manufacturer",
        "model",
        F.col("prod_year"),
        "category",
        "leather_interior",
        "fuel_type",
        F.col("_ev").alias("engine_volume"),
        F.col("_mil").alias("mileage"),
        F.col("_cyl").alias("cylinders"),
        "gear_box_type",
        "color",
        "airbags",
    ]
    typed = _where(parsed, ~bad, columns, (), persist is not None)
    nonzero = ~_any([F.coalesce(F.col(c) == 0, F.lit(False)) for c in FEATURE_ZERO_COLUMNS])
    complete = typed.filter(nonzero & ~any_null(typed.columns))
    out = complete.withColumns(
        {"prod_year": F.col("prod_year").cast("string"), "cylinders": truncate_int("cylinders")}
    )
    rejects = _rejects(parsed.filter(bad), "car_listings", "id", failures)
    return Cleaned(out, rejects)
