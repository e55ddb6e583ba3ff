"""Streams equal their batch definitions for any batching, across a restart and redelivery."""

import os
import shutil

from _compare import norm, rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators import scd2
from starforge.plans import cleaning
from starforge.sources.feeds import read_feed
from starforge.sources.tables import TableStore
from starforge.streaming import jobs


def _split(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order (oldest first), one file each."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        tmp = f"{folder}/_part{i}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(tmp)
        f = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
        paths.append((f"{tmp}/{f}", i))
    return paths


def _land(paths, feed_dir):
    os.makedirs(feed_dir, exist_ok=True)
    for p, i in paths:
        shutil.copy(p, f"{feed_dir}/part-{i:03d}.parquet")


def test_change_stream_equals_batch_without_late_rows(spark, sf0001, scratch):
    changes = read_feed(spark, sf0001, "feature_changes")
    paths = _split(changes, "seq", 4, f"{scratch}/split")
    feed = f"{scratch}/feed"
    out = f"{scratch}/out"
    _land(paths[:2], feed)
    jobs.change_stream_to_dimension(spark, None, out, max_files_per_trigger=1, source_path=feed)
    _land(paths[2:], feed)
    # Redeliver an already-read file under a new name: its sequence numbers are skipped.
    shutil.copy(paths[0][0], f"{feed}/part-900.parquet")
    got = jobs.change_stream_to_dimension(spark, None, out, max_files_per_trigger=1, source_path=feed)
    late = scd2.late_changes(changes)
    expected = scd2.apply_changes(changes.join(late.select("seq"), "seq", "left_anti"))
    assert rows_of(got) == rows_of(expected)
    assert rows_of(jobs.late_change_rejects(spark, out)) == rows_of(late)


def test_clean_stream_once_per_scrape_order(spark, sf0001, scratch):
    raw = read_feed(spark, sf0001, "new_price_feed")
    paths = _split(raw, "scraped_at", 3, f"{scratch}/split")
    feed = f"{scratch}/feed"
    _land(paths + [(paths[1][0], 901)], feed)
    got = jobs.clean_new_price_stream(spark, None, f"{scratch}/out", max_files_per_trigger=1, source_path=feed)
    expected = cleaning.clean_new_prices(raw.dropDuplicates(["scrape_order"]), keep=("scrape_order", "scraped_at")).rows
    assert rows_of(got) == rows_of(expected)


def test_daily_stats_and_upserts_equal_batch(spark, sf0001, scratch):
    raw = read_feed(spark, sf0001, "new_price_feed")
    feed = f"{scratch}/feed"
    _land(_split(raw, "scraped_at", 3, f"{scratch}/split"), feed)
    got = jobs.daily_new_price_stats_stream(spark, None, f"{scratch}/out", max_files_per_trigger=1, source_path=feed)
    rows = cleaning.clean_new_prices(raw.dropDuplicates(["scrape_order"])).rows
    assert rows_of(got) == rows_of(jobs._daily_partials(rows))

    changes = read_feed(spark, sf0001, "feature_changes")
    cfeed = f"{scratch}/cfeed"
    _land(_split(changes, "seq", 3, f"{scratch}/csplit"), cfeed)
    state = jobs.upsert_current_features_stream(spark, None, f"{scratch}/cout", max_files_per_trigger=1, source_path=cfeed)
    assert rows_of(state) == rows_of(scd2.current_state(scd2.distinct_changes(changes)))


def test_change_stream_batch_replayed_after_partial_commit(spark, sf0001, scratch):
    changes = read_feed(spark, sf0001, "feature_changes")
    paths = _split(changes, "seq", 2, f"{scratch}/split")
    feed = f"{scratch}/feed"
    out = f"{scratch}/out"
    _land(paths[:1], feed)
    first = rows_of(jobs.change_stream_to_dimension(spark, None, out, max_files_per_trigger=1, source_path=feed))
    _land(paths[1:], feed)
    expected = rows_of(jobs.change_stream_to_dimension(spark, None, out, max_files_per_trigger=1, source_path=feed))
    # A copy of the output in which the last batch wrote its tables but did not publish them,
    # and without the stream checkpoint, so that every batch is replayed.
    last_name = TableStore(spark, out).latest("_published").path.rsplit("/", 1)[1]
    replay_out = f"{scratch}/replay"
    shutil.copytree(out, replay_out, ignore=lambda _, names: [n for n in names if n in ("_checkpoint", last_name)])
    assert rows_of(jobs.published_versions(spark, replay_out)) == first != expected
    again = jobs.change_stream_to_dimension(spark, None, replay_out, max_files_per_trigger=1, source_path=feed)
    assert rows_of(again) == expected


def test_used_against_new_in_any_order(spark, sf0001, scratch):
    new, used = read_feed(spark, sf0001, "new_price_feed"), read_feed(spark, sf0001, "used_price_feed")
    new_parts, used_parts = _split(new, "scraped_at", 3, f"{scratch}/new-split"), _split(used, "scraped_at", 3, f"{scratch}/used-split")
    run = lambda: jobs.used_against_new_stream(spark, None, f"{scratch}/out", 1, f"{scratch}/new", f"{scratch}/used")
    # The latest new prices and most used rows come first; the rest arrives after a stop, with one file twice.
    _land(new_parts[2:], f"{scratch}/new")
    _land(used_parts[:2], f"{scratch}/used")
    early = {r.scrape_order: r.new_scraped_at for r in run().collect()}
    _land([*new_parts[:2], (new_parts[2][0], 900)], f"{scratch}/new")
    _land([*used_parts[2:], (used_parts[0][0], 900)], f"{scratch}/used")
    got = run()

    vehicle = lambda r: (r.manufacturer and r.manufacturer.lower(), r.model, None if r.prod_year is None else str(r.prod_year))
    offers = {}
    keep = ("scrape_order", "scraped_at")
    for r in cleaning.clean_new_prices(new, keep=keep).rows.where("new_price > 0").collect():
        offers.setdefault(vehicle(r), []).append((r.scraped_at, r.scrape_order, r.new_price))
    expected = {}
    for r in cleaning.clean_used_prices(used, keep=keep).rows.collect():
        known = [o for o in offers.get(vehicle(r), []) if o[0] <= r.scraped_at]
        if known and None not in vehicle(r):
            at, _, price = max(known)
            expected[r.scrape_order] = (r.scrape_order, r.scraped_at, *vehicle(r), r.average_price, price, at, float(r.average_price) / float(price))
    assert expected and rows_of(got) == sorted((norm(r) for r in expected.values()), key=repr)
    assert len(early) < len(expected)


def test_late_new_price_corrects_stored_comparison(spark, scratch):
    time = lambda day: f"timestamp_ntz'2024-01-{day:02d}'"
    row = lambda day, order, price, used: f"select struct('acme' as manufacturer, 'X' as model, '2020' as prod_year) vehicle, {time(day)} scraped_at, '{order}' scrape_order, cast({price} as decimal(18,2)) price, {used} used"
    rows = lambda *parts: spark.sql(" union all ".join(row(*p) for p in parts))
    known = rows((1, "n1", 100, "false"), (5, "u1", 50, "true"), (2, "u2", 60, "true"))
    got = jobs.compare_new_arrivals(known, rows((5, "n2", 90, "false"), (5, "n3", 80, "false"), (9, "n4", 70, "false"))).collect()
    assert [(r.scrape_order, r.partner.scrape_order) for r in got] == [("u1", "n3")]
