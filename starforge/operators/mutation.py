"""In-place edits expressed as new snapshots (Parquet tables are never updated in place)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, values: dict[str, object]) -> DataFrame:
    """Overwrite columns on rows where ``cond`` is true; every new value reads the pre-update row."""
    hit = F.coalesce(cond, F.lit(False))
    out = []
    for c in df.columns:
        if c in values:
            v = values[c]
            new = v if isinstance(v, Column) else F.lit(v)
            out.append(F.when(hit, new.cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a null condition keeps the row, as SQL ``DELETE`` does."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def insert_values(df: DataFrame, rows: list[tuple]) -> DataFrame:
    """Append literal rows with the table's schema."""
    return df.unionByName(df.sparkSession.createDataFrame(rows, df.schema))
