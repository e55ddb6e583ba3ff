"""Lookups that grow as new batches land, keeping every key ever issued.

Batches are calendar months of scrape time. A month's model names not seen
in any earlier month get keys continuing above the highest key issued, in
code-point order within the month, so keys never change once issued. A name
that arrives late, for a month already stored, gets the next free key.

Each month's new keys are committed as their own version of the stored
lookup, tagged with the month and its first key. A run that stops part-way resumes after the
last committed month: the keys of later months are computed the same way
again, continuing above what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import assign_keys, max_key
from starforge.schemas import schema
from starforge.session import materialize
from starforge.sources.tables import TableStore

LOOKUP_SCHEMA = schema("model_name string, modelid bigint, first_month date")


def _batch_tag(month, first_key: int) -> str:
    return f"month-{month:%Y%m}-from-{first_key}"


def grow_model_keys(rows: DataFrame, store: TableStore, name: str = "model_keys") -> DataFrame:
    """Append one version of new model keys per month after the stored ones; return the whole lookup.

    The months to add are numbered in one pass: ranking new models by
    (first month, name) above the highest stored key gives exactly the keys
    that adding the months one at a time would give.
    """
    stored = store.read_appended(name, LOOKUP_SCHEMA)
    mark = max_key(stored, "modelid")
    monthly = rows.filter(F.col("model").isNotNull()).select(
        F.col("model").alias("model_name"), F.trunc(F.col("scraped_at"), "month").cast("date").alias("month")
    )
    first_seen = monthly.groupBy("model_name").agg(F.min("month").alias("first_month"))
    new = first_seen.join(stored.select("model_name"), "model_name", "left_anti")
    keyed = materialize(assign_keys(new, ["first_month", "model_name"], "modelid", offset=mark))
    # One value per calendar month with new names: bounded by the time span, not the data size.
    months = keyed.groupBy("first_month").agg(F.min("modelid")).orderBy("first_month").collect()
    for month, first_key in months:
        batch = keyed.filter(F.col("first_month") == F.lit(month)).select("model_name", "modelid", "first_month")
        store.write(name, batch, tag=_batch_tag(month, first_key))
    return store.read_appended(name, LOOKUP_SCHEMA)
