"""Streaming sources over the raw feeds.

A feed arrives as Parquet files in a folder; the file source picks up new
files as they land and records what it has read in the query checkpoint,
so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import RAW_FEEDS
from starforge.sources.tables import _fs


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{name[:-1]}[{name[-1]}]"
    return path


def read_feed_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None, path: str | None = None
) -> DataFrame:
    """Stream a raw feed with its declared schema from ``<root>/<name>.parquet`` (file or folder)."""
    reader = spark.readStream.schema(RAW_FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path or f"{root.rstrip('/')}/{name}.parquet"))
