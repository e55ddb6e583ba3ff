"""Streaming jobs over the scrape and change feeds.

Each job is a Structured Streaming query whose micro-batches are handled in
``foreachBatch``. Every batch commits its output to a ``TableStore`` version
tagged with the batch id before the stream commits its offsets, so a batch
that is replayed after a failure finds its tag already committed and writes
nothing twice. The query checkpoint records which input files were read,
so a restarted query resumes where it stopped.

Per-key state (last change, highest time seen) is kept in stored tables
that are replaced per batch; state is bounded by the number of keys, not
by the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starforge.operators import scd2
from starforge.operators.ordered import prefix_max_in_key
from starforge.plans import cleaning
from starforge.schemas import (
    CLEAN_NEW_PRICES,
    CLEAN_USED_PRICES,
    DIM_CAR,
    DIM_CAR_COLUMNS,
    FEATURE_CHANGES,
    schema,
)
from starforge.session import materialize
from starforge.sources.published import PublishedTables
from starforge.sources.tables import TableStore
from starforge.streaming.sources import read_feed_stream


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Run ``handle`` on every micro-batch of what is available now, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _tag(batch_id: int) -> str:
    return f"batch-{batch_id:09d}"


# ------------------------------------------------------------ scrape feeds

NEW_STREAM_KEEP = ("scrape_order", "scraped_at")
SCRAPE_KEY = schema("scrape_order string, scraped_at timestamp_ntz")


def clean_new_price_stream(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None,
                           source_path: str | None = None) -> DataFrame:
    """Cleaned new-price rows, once per scrape order; unparsable rows go to ``rejects``.

    Redelivered scrape orders are dropped by the stream's deduplication state
    (kept in the checkpoint, so it survives restarts).
    """
    store = TableStore(spark, out)
    stream = read_feed_stream(spark, root, "new_price_feed", max_files_per_trigger, source_path).dropDuplicates(["scrape_order"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_new_prices(batch, keep=NEW_STREAM_KEEP, persist=materialize)
        store.write("rejects", cleaned.rejects, tag=_tag(batch_id))
        store.write("rows", cleaned.rows, tag=_tag(batch_id))

    run_batches(stream, handle, f"{out}/_checkpoint")
    return store.read_appended("rows", StructType(SCRAPE_KEY.fields + CLEAN_NEW_PRICES.fields))


def clean_used_price_stream(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None,
                            source_path: str | None = None) -> DataFrame:
    """Cleaned used-price rows, once per scrape order; unreadable prices go to ``rejects``."""
    store = TableStore(spark, out)
    stream = read_feed_stream(spark, root, "used_price_feed", max_files_per_trigger, source_path).dropDuplicates(["scrape_order"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_used_prices(batch, keep=NEW_STREAM_KEEP, persist=materialize)
        store.write("rejects", cleaned.rejects, tag=_tag(batch_id))
        store.write("rows", cleaned.rows, tag=_tag(batch_id))

    run_batches(stream, handle, f"{out}/_checkpoint")
    return store.read_appended("rows", StructType(SCRAPE_KEY.fields + CLEAN_USED_PRICES.fields))


DAILY_KEY = ["manufacturer", "date_range"]
DAILY_SCHEMA = schema(
    "manufacturer string, date_range date, rows bigint, min_new_price decimal(18,2), "
    "max_new_price decimal(18,2), max_change decimal(10,2), min_change decimal(10,2)"
)


def _daily_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAILY_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("new_price").alias("min_new_price"),
        F.max("new_price").alias("max_new_price"),
        F.max("price_change").alias("max_change"),
        F.min("price_change").alias("min_change"),
    )


def merge_daily_stats(stored: DataFrame, update: DataFrame) -> DataFrame:
    """Combine stored per-day statistics with a batch's partial statistics (keys compare null-safely)."""
    s, u = stored.alias("s"), update.alias("u")
    cond = F.col("s.manufacturer").eqNullSafe(F.col("u.manufacturer")) & F.col("s.date_range").eqNullSafe(F.col("u.date_range"))
    j = s.join(u, cond, "full_outer")
    matched = F.col("u.rows").isNotNull()
    keep = F.col("s.rows").isNotNull()
    return j.select(
        F.when(matched, F.col("u.manufacturer")).otherwise(F.col("s.manufacturer")).alias("manufacturer"),
        F.when(matched, F.col("u.date_range")).otherwise(F.col("s.date_range")).alias("date_range"),
        (F.coalesce(F.col("s.rows"), F.lit(0)) + F.coalesce(F.col("u.rows"), F.lit(0))).alias("rows"),
        F.least(F.when(keep, F.col("s.min_new_price")), F.col("u.min_new_price")).alias("min_new_price"),
        F.greatest(F.when(keep, F.col("s.max_new_price")), F.col("u.max_new_price")).alias("max_new_price"),
        F.greatest(F.when(keep, F.col("s.max_change")), F.col("u.max_change")).alias("max_change"),
        F.least(F.when(keep, F.col("s.min_change")), F.col("u.min_change")).alias("min_change"),
    )


def daily_new_price_stats_stream(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None,
                                 source_path: str | None = None) -> DataFrame:
    """Per manufacturer and day statistics, upserted per batch; late rows update their day."""
    store = TableStore(spark, out)
    stream = read_feed_stream(spark, root, "new_price_feed", max_files_per_trigger, source_path).dropDuplicates(["scrape_order"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.find("daily_stats", _tag(batch_id)) is not None:
            return
        rows = cleaning.clean_new_prices(batch, persist=materialize).rows
        last = store.latest("daily_stats")
        stored = store.read("daily_stats", last) if last else spark.createDataFrame([], DAILY_SCHEMA)
        merged = merge_daily_stats(stored, _daily_partials(rows))
        store.write("daily_stats", merged, tag=_tag(batch_id))

    run_batches(stream, handle, f"{out}/_checkpoint")
    last = store.latest("daily_stats")
    return store.read("daily_stats", last) if last else spark.createDataFrame([], DAILY_SCHEMA)


def windowed_scrape_counts_stream(spark: SparkSession, root: str, out: str, lateness: str = "2 hours",
                                  window: str = "1 hour", max_files_per_trigger: int | None = None,
                                  source_path: str | None = None) -> DataFrame:
    """Rows per hour of ``scraped_at``; rows arriving behind the watermark by more than ``lateness`` are dropped.

    The windowed count is a stateful streaming aggregation in update mode;
    each batch's updated windows replace their stored counts.
    """
    store = TableStore(spark, out)
    stream = read_feed_stream(spark, root, "new_price_feed", max_files_per_trigger, source_path)
    # Watermarks need a zoned timestamp: read the wall-clock time as UTC, and convert back after.
    event_time = F.from_utc_timestamp(F.col("scraped_at").cast("timestamp"), F.current_timezone())
    counts = (
        stream.withColumn("_event_time", event_time)
        .withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.to_utc_timestamp(F.col("w.start"), F.current_timezone()).cast("timestamp_ntz").alias("window_start"),
            F.to_utc_timestamp(F.col("w.end"), F.current_timezone()).cast("timestamp_ntz").alias("window_end"),
            "rows",
        )
    )
    count_schema = schema("window_start timestamp_ntz, window_end timestamp_ntz, rows bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.find("counts", _tag(batch_id)) is not None:
            return
        last = store.latest("counts")
        stored = store.read("counts", last) if last else spark.createDataFrame([], count_schema)
        merged = stored.join(batch.select("window_start"), "window_start", "left_anti").unionByName(batch)
        store.write("counts", merged, tag=_tag(batch_id))

    run_batches(counts, handle, f"{out}/_checkpoint", output_mode="update")
    last = store.latest("counts")
    return store.read("counts", last) if last else spark.createDataFrame([], count_schema)


# ------------------------------------------------------- used against new

VEHICLE = StructField("vehicle", schema("manufacturer string, model string, prod_year string"))
PRICED = StructType([VEHICLE, *schema("scraped_at timestamp_ntz, scrape_order string, price decimal(18,2), used boolean").fields])
PARTNER = StructField("partner", schema("scraped_at timestamp_ntz, scrape_order string, price decimal(18,2)"))
COMPARED = StructType([VEHICLE, *schema("scraped_at timestamp_ntz, scrape_order string, average_price decimal(10,2)").fields, PARTNER])


def _priced(rows: DataFrame, price: str, used: bool) -> DataFrame:
    vehicle = F.struct(F.lower("manufacturer").alias("manufacturer"), "model", F.col("prod_year").cast("string").alias("prod_year"))
    complete = rows.dropna(subset=["manufacturer", "model", "prod_year"])
    return complete.select(vehicle.alias("vehicle"), "scraped_at", "scrape_order", F.col(price).cast("decimal(18,2)").alias("price"), F.lit(used).alias("used"))


def compare_new_arrivals(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """Used rows with their newest earlier new price, where either of the two has just arrived.

    A new price that arrives late thus gives a row for every stored used row
    that it is the right partner of. Rows of a vehicle are scanned in order of
    time, in parallel even if one vehicle has most of them.
    """
    touched = known.join(arrived.select("vehicle").distinct(), "vehicle", "left_semi")
    rows = touched.withColumn("fresh", F.lit(False)).unionByName(arrived.withColumn("fresh", F.lit(True)))
    offer = F.when(~F.col("used"), F.struct("scraped_at", "scrape_order", "price", "fresh"))
    # At equal times new prices come first, so that used rows see them.
    found = prefix_max_in_key(rows.withColumn("offer", offer), "vehicle", ["scraped_at", "used", "scrape_order"], "offer", "partner")
    return found.where("used and partner is not null and (fresh or partner.fresh)").select(
        "vehicle", "scraped_at", "scrape_order", F.col("price").cast("decimal(10,2)").alias("average_price"),
        F.struct("partner.scraped_at", "partner.scrape_order", "partner.price").alias("partner"),
    )


def used_against_new_stream(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None,
                            new_path: str | None = None, used_path: str | None = None) -> DataFrame:
    """Each used price beside the newest new price of its vehicle that was scraped by then.

    One stream reads both feeds. A batch stores its priced rows and the
    comparisons that they add or correct, all published in one step. The right
    partner is the latest of all that were ever found, so rows may arrive in
    any order, late or twice. Unreadable rows are left out; the cleaning
    streams keep them as rejects.
    """
    tables = PublishedTables(spark, out)
    feeds = {"new_price_feed": new_path, "used_price_feed": used_path}
    new, used = [
        read_feed_stream(spark, root, name, max_files_per_trigger, path).select(F.lit(name).alias("feed"), F.struct("*").alias(name)) for name, path in feeds.items()
    ]

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(batch_id)
        if tables.has(tag):
            return
        raw = {name: batch.where(F.col("feed") == name).select(f"{name}.*") for name in feeds}
        new_rows = cleaning.clean_new_prices(raw["new_price_feed"], keep=NEW_STREAM_KEEP, persist=materialize).rows
        used_rows = cleaning.clean_used_prices(raw["used_price_feed"], keep=NEW_STREAM_KEEP, persist=materialize).rows
        arrived = _priced(new_rows.where("new_price > 0"), "new_price", False).unionByName(_priced(used_rows, "average_price", True))
        stored = tables.write("priced", arrived, tag)
        compared = compare_new_arrivals(tables.read("priced", PRICED), spark.read.schema(PRICED).parquet(stored))
        tables.publish(tag, {"priced": stored, "compared": tables.write("compared", compared, tag)})

    run_batches(new.unionByName(used, allowMissingColumns=True), handle, f"{out}/_checkpoint")
    return used_against_new(spark, out)


def used_against_new(spark: SparkSession, out: str) -> DataFrame:
    """The comparisons as the last published batch left them, one per used row."""
    compared = PublishedTables(spark, out).read("compared", COMPARED)
    latest = compared.groupBy("scrape_order").agg(F.max_by(F.struct("vehicle", "scraped_at", "average_price", "partner"), "partner").alias("row"))
    return latest.select(
        "scrape_order", "row.scraped_at", "row.vehicle.*", "row.average_price",
        F.col("row.partner.price").alias("new_price"), F.col("row.partner.scraped_at").alias("new_scraped_at"),
        (F.col("row.average_price").cast("double") / F.col("row.partner.price").cast("double")).alias("price_ratio"),
    )


# ------------------------------------------------------------ change feed

STATE_SCHEMA = schema("featureid bigint, last_ts timestamp_ntz, last_seq bigint, max_ts timestamp_ntz")


def _latest_or_empty(store: TableStore, name: str, schema: StructType) -> DataFrame:
    last = store.latest(name)
    return store.read(name, last) if last else store.spark.createDataFrame([], schema)


def upsert_current_features_stream(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None,
                                   source_path: str | None = None) -> DataFrame:
    """Current state per feature from the streamed change feed; the greatest (ts, seq) wins.

    Deletes are kept as tombstones in the stored state, so a late change
    older than a delete never brings the key back.
    """
    store = TableStore(spark, out)
    stream = read_feed_stream(spark, root, "feature_changes", max_files_per_trigger, source_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.find("state", _tag(batch_id)) is not None:
            return
        stored = _latest_or_empty(store, "state", FEATURE_CHANGES)
        both = stored.unionByName(batch.select(*FEATURE_CHANGES.fieldNames()))
        last = both.groupBy("featureid").agg(F.max_by(F.struct(*FEATURE_CHANGES.fieldNames()), F.struct("ts", "seq")).alias("c"))
        store.write("state", last.select("c.*"), tag=_tag(batch_id))

    run_batches(stream, handle, f"{out}/_checkpoint")
    state = _latest_or_empty(store, "state", FEATURE_CHANGES)
    return state.filter(F.col("op") != "delete").select(
        "featureid", *scd2.CHANGE_VALUES, F.col("ts").alias("updated_at")
    )


def change_stream_to_dimension(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None,
                               source_path: str | None = None) -> DataFrame:
    """Keep the type-2 vehicle dimension current from the streamed change feed.

    The feed arrives in sequence order. Per batch: drop sequence numbers the
    key has already seen (redeliveries); reject changes older than a
    lower-sequenced change of the same key (using the stored highest time per
    key and an ordered scan within the batch); close each touched key's
    current version at its first applied change; open a version for every
    applied insert or update, closed by the key's next applied change.

    Closed versions never change, so they are appended once, while only the
    current versions (one per live key) are rewritten per batch. All tables of
    a batch are published in one step. So readers never see half a batch, and a
    batch that stopped before that starts again from the same tables.
    """
    tables = PublishedTables(spark, out)
    stream = read_feed_stream(spark, root, "feature_changes", max_files_per_trigger, source_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(batch_id)
        if tables.has(tag):
            return
        state, current = tables.read("state", STATE_SCHEMA), tables.read("current", DIM_CAR)
        events = batch.dropDuplicates(["seq"]).join(
            state.select("featureid", "last_seq", "max_ts"), "featureid", "left"
        )
        fresh = events.filter(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
        scanned = prefix_max_in_key(fresh, "featureid", ["seq"], "ts", "_batch_prior")
        prior = F.greatest(F.col("max_ts"), F.col("_batch_prior"))
        flagged = scanned.withColumn("_late", F.coalesce(F.col("ts") < prior, F.lit(False)))
        cols = FEATURE_CHANGES.fieldNames()
        rejects = flagged.filter("_late").select(*cols)

        applied = flagged.filter(~F.col("_late")).select(*cols)
        firsts = applied.groupBy("featureid").agg(F.min("ts").alias("_first_ts"))
        touched = current.join(firsts, "featureid")
        closed_now = touched.withColumns(
            {"current_flag": F.lit(False), "expired_timestamp": F.col("_first_ts")}
        ).select(*DIM_CAR_COLUMNS)
        opened = scd2.apply_changes(applied)
        closed = closed_now.unionByName(opened.filter(~F.col("current_flag")))

        seen = batch.groupBy("featureid").agg(F.max("seq").alias("b_seq"), F.max("ts").alias("b_ts"))
        last_applied = applied.groupBy("featureid").agg(F.max_by("ts", F.struct("ts", "seq")).alias("a_ts"))
        new_state = (
            state.join(seen, "featureid", "full_outer").join(last_applied, "featureid", "left")
            .select(
                "featureid",
                F.coalesce("a_ts", "last_ts").alias("last_ts"),
                F.greatest("last_seq", "b_seq").alias("last_seq"),
                F.greatest("max_ts", "b_ts").alias("max_ts"),
            )
        )
        kept = current.join(firsts.select("featureid"), "featureid", "left_anti").select(*DIM_CAR_COLUMNS)
        open_now = kept.unionByName(opened.filter(F.col("current_flag")))
        tables.commit(tag, append={"closed": closed, "rejects": rejects}, replace={"current": open_now, "state": new_state})

    run_batches(stream, handle, f"{out}/_checkpoint")
    return published_versions(spark, out)


def published_versions(spark: SparkSession, out: str) -> DataFrame:
    """Every version of the streamed dimension as the last published batch left it."""
    tables = PublishedTables(spark, out)
    return tables.read("closed", DIM_CAR).unionByName(tables.read("current", DIM_CAR))


def late_change_rejects(spark: SparkSession, out: str) -> DataFrame:
    """All changes the change stream rejected as late."""
    return PublishedTables(spark, out).read("rejects", FEATURE_CHANGES)
