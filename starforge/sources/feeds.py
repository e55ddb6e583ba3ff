"""Readers for the raw feeds and headed CSV text.

Feeds are read with their declared schemas, never inferred, so a changed
upstream type fails the read instead of silently changing results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.schemas import RAW_FEEDS
from starforge.session import materialize

# Text written for a null cell, so that an empty string and a null stay apart.
CSV_NULL = "\\N"

# Splits of a scan beyond which spreading its rows further is not worth a shuffle.
ENOUGH_SPLITS = 64


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed table from ``root`` with its declared schema."""
    return balance_partitions(spark.read.schema(RAW_FEEDS[name]).parquet(feed_path(root, name)))


def balance_partitions(df: DataFrame) -> DataFrame:
    """Spread a small scan over more cores; a small file with one row group would otherwise parse on one.

    A table with ``ENOUGH_SPLITS`` or more is returned unchanged however many
    cores the cluster has, so what is shuffled here stays small.
    """
    wanted = min(df.sparkSession.sparkContext.defaultParallelism, ENOUGH_SPLITS)
    return df if df.rdd.getNumPartitions() >= wanted else df.repartition(wanted)


def _csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": CSV_NULL,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def _text_cells(df: DataFrame, pattern: str, change: Callable[[Column], Column]) -> DataFrame:
    """Change the text cells that match ``pattern``."""
    return df.select([
        F.when(F.col(f"`{f.name}`").rlike(pattern), change(F.col(f"`{f.name}`"))).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def csv_write(df: DataFrame, path: str) -> None:
    """Write a folder of headed CSV text, keeping edge whitespace, quotes and nulls.

    Every value is quoted, so commas, quotes and line breaks inside values
    survive; an empty string is written as ``""`` and a null as ``\\N``. Text that
    reads like a null gets one more backslash, which ``csv_read`` removes.
    """
    (
        _text_cells(df, r"^\\+N$", lambda c: F.concat(F.lit("\\"), c)).write.mode("errorifexists")
        .options(**_csv_options())
        .option("quoteAll", "true")
        .option("emptyValue", '""')
        .csv(path)
    )


def csv_read(spark: SparkSession, path: str, schema: StructType, failfast: bool = True) -> DataFrame:
    """Read headed CSV text with a declared schema; a malformed row fails the read."""
    rows = (
        spark.read.schema(schema)
        .options(**_csv_options())
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST" if failfast else "PERMISSIVE")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return _text_cells(rows, r"^\\{2,}N$", lambda c: F.substr(c, F.lit(2)))


# Texts that stand for a missing value in scraped CSV files.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
    "n/a", "nan", "null",
)


def csv_scan(spark: SparkSession, path: str, na_values: tuple[str, ...] = MISSING_TEXTS) -> DataFrame:
    """Read headed CSV as text columns, with the listed texts as nulls."""
    return _checked_text(spark, path, na_values).drop("_corrupt")


def _checked_text(spark: SparkSession, path: str, na_values: tuple[str, ...] = MISSING_TEXTS) -> DataFrame:
    """The text columns of headed CSV and a last column that tells corrupt rows.

    Rows that do not have one value for each header have their whole text in
    ``_corrupt``, which is null for all others.
    """
    reader = spark.read.options(**_csv_options()).option("emptyValue", "").option("multiLine", "true")
    names = reader.csv(path).columns
    fields = StructType([StructField(n, StringType()) for n in [*names, "_corrupt"]])
    # All columns are parsed even where few are needed, as only then are corrupt rows told from others.
    rows = reader.schema(fields).options(columnNameOfCorruptRecord="_corrupt", mode="PERMISSIVE", columnPruning="false").csv(path)
    escaped = lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substr(c, F.lit(2))).otherwise(c)
    return rows.select(*[escaped(F.when(~F.col(f"`{c}`").isin(*na_values), F.col(f"`{c}`"))).alias(c) for c in names], "_corrupt")


def csv_load(spark: SparkSession, path: str, schema: StructType, name: str) -> tuple[DataFrame, DataFrame]:
    """Load headed CSV into declared columns, found by their names; returns the rows and those that do not fit.

    Rejects are (feed, record_id, failed_columns, raw_values): a corrupt row with
    its text, or a row with values that its columns' types cannot hold.
    """
    text = materialize(_checked_text(spark, path))
    fits = {f.name: F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull() for f in schema.fields}
    failed = F.array_compact(F.array(
        F.when(F.col("_corrupt").isNotNull(), F.struct(F.lit("_corrupt").alias("column"), F.col("_corrupt").alias("value"))),
        *[F.when(~ok & F.col("_corrupt").isNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for c, ok in fits.items()],
    ))
    checked = text.withColumn("_failed", failed)
    rows = checked.where(F.size("_failed") == 0).select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    rejects = checked.where(F.size("_failed") > 0).select(
        F.lit(name).alias("feed"), F.col(schema.fields[0].name).alias("record_id"),
        F.col("_failed.column").alias("failed_columns"), F.col("_failed.value").alias("raw_values"),
    )
    return rows, rejects
