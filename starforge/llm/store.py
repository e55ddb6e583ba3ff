"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import fresh_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    Later jobs read the table instead of computing it again, also after an
    executor is lost, and the optimizer knows its size.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def other_columns(df: DataFrame, *added: str) -> list:
    """The columns of ``df`` except those whose names the caller is about to add."""
    taken = {name.lower() for name in added}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
