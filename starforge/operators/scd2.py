"""Type-2 slowly changing dimension operators for the vehicle dimension.

A version is closed by setting ``current_flag`` false and ``expired_timestamp``
to the event time; it is opened with a new surrogate key, ``current_flag``
true, ``effective_timestamp`` the event time and no expiry. Closed versions
never change. Validity is ``[effective, expired)``.

Snapshot sync reconciles current versions with a full source snapshot in one
full outer join on the business key. Change feeds are applied with ordered
scans within each key that stay parallel for hot keys (see ``ordered``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import round_int
from starforge.operators.keys import assign_keys, max_key
from starforge.operators.ordered import next_in_key, prefix_max_in_key
from starforge.operators.predicates import attributes_changed
from starforge.schemas import DIM_CAR, DIM_CAR_COLUMNS, TRACKED_ATTRIBUTES
from starforge.session import materialize

KEY = "featureid"
SURROGATE = "dim_carid"


def empty_dimension(spark) -> DataFrame:
    return spark.createDataFrame([], DIM_CAR)


def _ts(as_of):
    return F.lit(as_of).cast("timestamp_ntz")


def open_versions(rows: DataFrame, as_of, first_key: int, tracked: Sequence[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """New current versions for ``rows`` (key plus tracked attributes), keyed from ``first_key``."""
    keyed = assign_keys(rows.select(KEY, *tracked), [KEY], SURROGATE, offset=first_key - 1)
    return keyed.select(
        SURROGATE, KEY, *tracked,
        F.lit(True).alias("current_flag"),
        _ts(as_of).alias("effective_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("expired_timestamp"),
    ).select(*DIM_CAR_COLUMNS)


def close_versions(rows: DataFrame, as_of) -> DataFrame:
    return rows.withColumns({"current_flag": F.lit(False), "expired_timestamp": _ts(as_of)}).select(*DIM_CAR_COLUMNS)


def snapshot_source(snapshots: DataFrame, snapshot_ts) -> DataFrame:
    """One snapshot's rows as a sync source: identical repeats once, engine volume rounded."""
    return (
        snapshots.filter(F.col("snapshot_ts") == _ts(snapshot_ts))
        .select(
            KEY, "manufacturer", "model", round_int("engine_volume").alias("engine_volume"),
            F.col("airbags").cast("int").alias("airbags"), "interior", "color", "fuel_type",
        )
        .distinct()
    )


@dataclass
class SyncResult:
    dimension: DataFrame  # every version after the sync
    opened_new: DataFrame  # versions opened for keys with no current version
    closed_changed: DataFrame  # current versions closed because attributes changed
    opened_changed: DataFrame  # their replacement versions
    closed_missing: DataFrame  # current versions closed because the key left the source


def sync_snapshot(
    dim: DataFrame,
    source: DataFrame,
    as_of,
    tracked: Sequence[str] = TRACKED_ATTRIBUTES,
    key_mark: int | None = None,
) -> SyncResult:
    """Reconcile ``dim`` with a full source snapshot at time ``as_of``.

    Changed keys are closed and reopened, new keys opened, vanished keys
    closed, equal keys left alone (null equals null). Versions with no
    business key are left alone. New surrogate keys continue above
    ``key_mark`` (default: the highest key in ``dim``).
    """
    mark = max_key(dim, SURROGATE) if key_mark is None else key_mark
    current = dim.filter(F.col("current_flag") & F.col(KEY).isNotNull())
    d = current.alias("d")
    s = source.alias("s")
    joined = d.join(s, F.col(f"d.{KEY}") == F.col(f"s.{KEY}"), "full_outer")
    in_dim = F.col(f"d.{SURROGATE}").isNotNull()
    in_src = F.col(f"s.{KEY}").isNotNull()
    changed = attributes_changed("d", "s", tracked)
    state = (
        F.when(in_dim & in_src & changed, "changed")
        .when(in_dim & in_src, "same")
        .when(in_dim, "missing")
        .otherwise("new")
    )
    # Only what differs is stored, so the join runs once however many results are read.
    differing = materialize(joined.select(
        state.alias("_state"),
        F.struct(*[F.col(f"d.{c}").alias(c) for c in DIM_CAR_COLUMNS]).alias("_d"),
        F.struct(F.col(f"s.{KEY}").alias(KEY), *[F.col(f"s.{c}").alias(c) for c in tracked]).alias("_s"),
    ).filter(F.col("_state") != "same"))

    def dim_side(state):
        return differing.filter(F.col("_state") == state).select("_d.*")

    closed_changed = close_versions(dim_side("changed"), as_of)
    closed_missing = close_versions(dim_side("missing"), as_of)
    opened = open_versions(differing.filter(F.col("_state") != "missing").select("_s.*"), as_of, mark + 1, tracked)
    # Keys that had no current version, from the join classification (no second join).
    new_keys = differing.filter(F.col("_state") == "new").select(F.col(f"_s.{KEY}").alias("_nk"))
    opened_new = opened.join(new_keys, F.col(KEY) == F.col("_nk"), "left_semi")
    opened_changed = opened.join(new_keys, F.col(KEY) == F.col("_nk"), "left_anti")
    closed = differing.select(F.col(f"_d.{SURROGATE}").alias(SURROGATE)).dropna()
    dimension = (
        dim.join(closed, SURROGATE, "left_anti").select(*DIM_CAR_COLUMNS)
        .unionByName(closed_changed)
        .unionByName(closed_missing)
        .unionByName(opened)
    )
    return SyncResult(dimension, opened_new, closed_changed, opened_changed, closed_missing)


def snapshot_changes(snapshots: DataFrame, times: Sequence) -> DataFrame:
    """What changed from each export to the next: (snapshot_ts, featureid, change, old_value, new_value).

    ``times`` are the exports' times in order. Every row takes part in two
    comparisons, as the later side of its own and the earlier side of the next,
    so all exports are compared in one grouping. ``change`` is 'added',
    'removed' or the name of an attribute that differs; null equals only null.
    """
    following = F.create_map(*[F.lit(t).cast("timestamp_ntz") for pair in zip(times, times[1:]) for t in pair]) if len(times) > 1 else None
    if following is None:
        return snapshots.sparkSession.createDataFrame([], "snapshot_ts timestamp_ntz, featureid bigint, change string, old_value string, new_value string")
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in TRACKED_ATTRIBUTES])
    sides = F.array(F.struct(F.col("snapshot_ts").alias("at"), F.lit(True).alias("later")), F.struct(following[F.col("snapshot_ts")].alias("at"), F.lit(False).alias("later")))
    rows = snapshots.select(KEY, values.alias("values"), F.explode(sides).alias("side")).where(F.col("side.at") > F.lit(times[0]).cast("timestamp_ntz"))
    both = rows.groupBy(F.col("side.at").alias("snapshot_ts"), KEY).agg(
        F.max(F.when(~F.col("side.later"), F.col("values"))).alias("old"), F.max(F.when(F.col("side.later"), F.col("values"))).alias("new")
    )
    entry = lambda name, old, new: F.struct(F.lit(name).alias("change"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))
    none = F.lit(None)
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), entry(c, F.col(f"old.{c}"), F.col(f"new.{c}"))) for c in TRACKED_ATTRIBUTES]
    changes = F.when(F.col("old").isNull(), F.array(entry("added", none, none))).when(
        F.col("new").isNull(), F.array(entry("removed", none, none))
    ).otherwise(F.array_compact(F.array(*differing)))
    return both.select("snapshot_ts", KEY, F.inline(changes))


def purge_expired(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Remove closed versions whose key is still in the source (erases their history)."""
    keys = source.select(F.col(KEY).alias("_k")).distinct()
    closed_in_source = (~F.col("current_flag")) & (F.col(KEY) == F.col("_k"))
    return dim.join(keys, closed_in_source, "left_anti")


def as_of_view(dim: DataFrame, t) -> DataFrame:
    """The versions valid at instant ``t``: effective at or before, not yet expired."""
    ts = _ts(t)
    valid = (F.col("effective_timestamp") <= ts) & (F.col("expired_timestamp").isNull() | (F.col("expired_timestamp") > ts))
    return dim.filter(valid)


# ------------------------------------------------------------- change feeds

CHANGE_VALUES = ["manufacturer", "model", "engine_volume", "airbags", "interior", "color", "fuel_type"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Change rows with a repeated sequence number counted once."""
    return changes.dropDuplicates(["seq"])


def _versions_from_events(events: DataFrame) -> DataFrame:
    """Versions opened by ``events`` (column ``_opens``) and closed by the next event of the key.

    The surrogate key of a version is the sequence number of the change that
    opened it: distinct, positive and stable across reruns.
    """
    nxt = next_in_key(events, KEY, ["ts", "seq"], ["ts"])
    opened = nxt.filter(F.col("_opens"))
    return opened.select(
        F.col("seq").alias(SURROGATE),
        KEY,
        *CHANGE_VALUES,
        F.col("next_ts").isNull().alias("current_flag"),
        F.col("ts").alias("effective_timestamp"),
        F.col("next_ts").alias("expired_timestamp"),
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Apply an insert/update/delete feed as upserts to an empty dimension, keeping all versions.

    Per key in (ts, seq) order: an insert or update closes any current
    version and opens one; a delete closes the current version. So every
    insert or update opens a version that the key's next change closes.
    """
    events = distinct_changes(changes).withColumn("_opens", F.col("op").isin("insert", "update"))
    return _versions_from_events(events).select(*DIM_CAR_COLUMNS)


def statement_effects(changes: DataFrame) -> DataFrame:
    """Classify each change by the statement rules: which changes take effect and which inserts are rejected.

    Whether a key has a current version before a change depends only on the
    last earlier insert or delete of the key (updates never change it): an
    insert leaves one, a delete leaves none. Adds ``_has_current`` and
    ``_effect`` ('open', 'replace', 'close', 'rejected' or 'ignored').
    """
    events = distinct_changes(changes)
    marker = F.when(F.col("op") != "update", F.struct(F.col("ts"), F.col("seq"), (F.col("op") == "insert").alias("ins")))
    with_marker = events.withColumn("_marker", marker)
    prior = prefix_max_in_key(with_marker, KEY, ["ts", "seq"], "_marker", "_prior")
    has_current = F.coalesce(F.col("_prior.ins"), F.lit(False))
    effect = (
        F.when((F.col("op") == "insert") & ~has_current, "open")
        .when(F.col("op") == "insert", "rejected")
        .when((F.col("op") == "update") & has_current, "replace")
        .when(F.col("op") == "delete", F.when(has_current, "close").otherwise("ignored"))
        .otherwise("ignored")
    )
    return prior.withColumn("_has_current", has_current).withColumn("_effect", effect).drop("_marker", "_prior")


def apply_statements(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the feed with statement rules; returns (every version, rejected inserts).

    Insert on a key with a current version is rejected; update without one
    and delete without one do nothing. Only effective changes close versions.
    """
    effects = statement_effects(changes)
    effective = effects.filter(F.col("_effect").isin("open", "replace", "close")).withColumn(
        "_opens", F.col("_effect").isin("open", "replace")
    )
    cols = [c for c in changes.columns]
    versions = _versions_from_events(effective.select(*cols, "_opens")).select(*DIM_CAR_COLUMNS)
    rejected = effects.filter(F.col("_effect") == "rejected").select(*cols)
    return versions, rejected


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes whose ts is earlier than that of an earlier-sequenced change of the same key."""
    events = distinct_changes(changes)
    prior = prefix_max_in_key(events, KEY, ["seq"], "ts", "_prior_ts")
    return prior.filter(F.col("ts") < F.col("_prior_ts")).select(*changes.columns)


def last_changes(changes: DataFrame) -> DataFrame:
    """Each key's last change by (ts, seq), a delete included.

    A grouped ``max_by`` is combined map-side, so a hot key is reduced before the shuffle.
    """
    last = changes.groupBy(KEY).agg(F.max_by(F.struct(*changes.columns), F.struct("ts", "seq")).alias("_c"))
    return last.select("_c.*")


def current_state(changes: DataFrame) -> DataFrame:
    """Upsert view of the feed: each key's last change by (ts, seq); deleted keys are absent."""
    return last_changes(changes).filter(F.col("op") != "delete").select(KEY, *CHANGE_VALUES, F.col("ts").alias("updated_at"))


def history_violations(dim: DataFrame) -> DataFrame:
    """Broken history rules per key: (featureid, rule, violations); empty for a correct history.

    'two_current': more than one current version; 'overlap': versions whose
    validity intervals overlap (each counted once); 'flag': current with an
    expiry, closed without one, or expiring before it starts.
    """
    never = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    base = dim.select(
        KEY, SURROGATE, "current_flag", "effective_timestamp", "expired_timestamp",
        F.coalesce("expired_timestamp", never).alias("_end"),
    )
    two_current = (
        base.filter(F.col("current_flag")).groupBy(KEY).agg(F.count(F.lit(1)).alias("violations"))
        .filter(F.col("violations") > 1).select(KEY, F.lit("two_current").alias("rule"), "violations")
    )
    bad_flag = (F.col("current_flag") & F.col("expired_timestamp").isNotNull()) | (
        ~F.col("current_flag") & F.col("expired_timestamp").isNull()
    ) | (F.col("expired_timestamp") < F.col("effective_timestamp"))
    flags = (
        base.filter(F.coalesce(bad_flag, F.lit(False))).groupBy(KEY).agg(F.count(F.lit(1)).alias("violations"))
        .select(KEY, F.lit("flag").alias("rule"), "violations")
    )
    spans = base.filter(F.col("_end") > F.col("effective_timestamp"))
    with_prev = prefix_max_in_key(spans, KEY, ["effective_timestamp", "_end", SURROGATE], "_end", "_prev_end")
    with_next = next_in_key(with_prev, KEY, ["effective_timestamp", "_end", SURROGATE], ["effective_timestamp"])
    overlapping = (F.col("_prev_end") > F.col("effective_timestamp")) | (
        F.col("next_effective_timestamp") < F.col("_end")
    )
    overlap = (
        with_next.filter(F.coalesce(overlapping, F.lit(False))).groupBy(KEY).agg(F.count(F.lit(1)).alias("violations"))
        .select(KEY, F.lit("overlap").alias("rule"), "violations")
    )
    return two_current.unionByName(flags).unionByName(overlap).withColumn("violations", F.col("violations").cast("bigint"))


# ------------------------------------------------------- statement-level edits


def insert_versions(dim: DataFrame, rows: DataFrame, as_of, tracked: Sequence[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Add open versions for ``rows``; a row whose key already has a current version is rejected.

    Any flag or timestamps supplied with the rows are ignored. Rows without a
    business key are allowed and always inserted.
    """
    current_keys = dim.filter(F.col("current_flag")).select(F.col(KEY).alias("_ck"))
    accepted = rows.join(current_keys, F.col(KEY) == F.col("_ck"), "left_anti")
    opened = open_versions(accepted, as_of, max_key(dim, SURROGATE) + 1, tracked)
    return dim.select(*DIM_CAR_COLUMNS).unionByName(opened)


def update_versions(dim: DataFrame, cond, values: dict, as_of, tracked: Sequence[str] = TRACKED_ATTRIBUTES) -> DataFrame:
    """Close the current versions matching ``cond`` and open new ones carrying ``values``.

    The closed version keeps its old values; the new one differs only in the
    updated columns, even when nothing actually changes.
    """
    hit = F.col("current_flag") & F.coalesce(cond, F.lit(False))
    targets = dim.filter(hit)
    untouched = dim.filter(~hit)
    updated = targets.withColumns({c: v if isinstance(v, Column) else F.lit(v) for c, v in values.items()})
    opened = open_versions(updated.select(KEY, *tracked), as_of, max_key(dim, SURROGATE) + 1, tracked)
    return untouched.select(*DIM_CAR_COLUMNS).unionByName(close_versions(targets, as_of)).unionByName(opened)


def soft_delete(dim: DataFrame, cond, as_of) -> DataFrame:
    """Close the current versions matching ``cond`` instead of removing them."""
    hit = F.col("current_flag") & F.coalesce(cond, F.lit(False))
    return dim.select(
        *[
            F.when(hit, F.lit(False)).otherwise(F.col("current_flag")).alias(c) if c == "current_flag"
            else F.when(hit, _ts(as_of)).otherwise(F.col(c)).alias(c) if c == "expired_timestamp"
            else F.col(c)
            for c in DIM_CAR_COLUMNS
        ]
    )
