"""Accounting for every raw feed row: loaded into the warehouse, or lost at which step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.predicates import any_null
from starforge.operators.quality import union_all
from starforge.plans import cleaning, staging


def _outcomes(feed: str, incomplete: DataFrame, rejected: Sequence[DataFrame], typed: DataFrame, key: Sequence[str], vehicle: Sequence[str], unique: bool) -> DataFrame:
    """Rows per outcome of one feed; ``typed`` holds the rows that fit the staging types.

    Typed rows are counted per distinct row, which tells duplicates from rows that occur once.
    """
    lost = [incomplete.select(F.lit("incomplete").alias("outcome")), *[r.select(F.lit("rejected").alias("outcome")) for r in rejected]]
    groups = typed.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    repeated = F.lit(unique) & (F.col("copies") > 1) & ~any_null(key)
    outcome = F.when(repeated, "duplicate").when(any_null(vehicle), "unmatched").otherwise("loaded")
    counted = [df.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")) for df in lost]
    together = union_all([*counted, groups.groupBy(outcome.alias("outcome")).agg(F.sum("copies").alias("rows"))])
    return together.groupBy(F.lit(feed).alias("feed"), "outcome").agg(F.sum("rows").alias("rows"))


def feed_outcomes(listings: DataFrame, new: DataFrame, used: DataFrame, persist: cleaning.Persist | None = None) -> DataFrame:
    """Per raw feed and outcome, how many of its rows had it and their share: (feed, outcome, rows, share).

    The first that applies: 'incomplete' (dropped for a null or zero), 'rejected'
    (unreadable, or too long for staging), 'duplicate' (removed with all its
    copies), 'unmatched' (no manufacturer, model or year), else 'loaded'.
    """
    cars = listings.where(~cleaning.incomplete_listing())
    clean = cleaning.clean_features(cars, persist=persist)
    typed = staging.stage_features(clean.rows)
    parts = [_outcomes("car_listings", listings.where(cleaning.incomplete_listing()), [clean.rejects, typed.rejects], typed.rows,
                       staging.FEATURE_DUPLICATE_KEY, ["manufacturer", "model", "prodyear"], unique=False)]
    clean = cleaning.clean_new_prices(new, persist=persist)
    typed = staging.typed_new_prices(clean.rows)
    parts.append(_outcomes("new_price_feed", new.limit(0), [clean.rejects, typed.rejects], typed.rows,
                           staging.NEW_DUPLICATE_KEY, ["manufacturer", "model", "prod_year"], unique=True))
    missing = cleaning.incomplete_row(used)
    clean = cleaning.clean_used_prices(used, persist=persist)
    typed = staging.typed_used_prices(clean.rows)
    parts.append(_outcomes("used_price_feed", used.where(missing), [clean.rejects, typed.rejects], typed.rows,
                           staging.USED_DUPLICATE_KEY, ["manufacturer", "model", "prodyear"], unique=True))
    counts = union_all(parts)
    totals = counts.groupBy("feed").agg(F.sum("rows").alias("all_rows"))
    return counts.join(totals, "feed").select("feed", "outcome", "rows", (F.col("rows") / F.col("all_rows")).alias("share"))
