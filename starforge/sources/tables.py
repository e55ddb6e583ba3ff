"""A versioned Parquet table store for snapshots that must never be seen half-written.

Parquet folders cannot be updated in place, so every change to a table is
written as a new version folder ``<root>/<table>/v<number>-<tag>``. A version
counts only once Spark's commit protocol has written its ``_SUCCESS`` marker,
so readers take the highest committed version and never see a partial write.
Folders of stopped attempts are left alone and simply never read.

Versions may carry a tag (a batch id, a snapshot time); writing a tag that is
already committed returns the committed version instead of writing again, which
makes replays of a step idempotent.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^v(\d{6,})-(.+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times).

    Listing metadata only: no file is read. A changed, added or removed input
    file changes the digest.
    """
    import hashlib

    h = hashlib.sha1()
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


@dataclass(frozen=True)
class Version:
    number: int
    tag: str
    path: str


class TableStore:
    """Numbered, append-only versions of named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[Version]:
        """Committed versions of a table, oldest first."""
        out = []
        base = self.table_path(name)
        for d in list_dirs(self.spark, base):
            m = _VERSION_DIR.match(d)
            if m and is_committed(self.spark, f"{base}/{d}"):
                tag = m.group(2).rsplit("~", 1)[0]
                out.append(Version(int(m.group(1)), tag, f"{base}/{d}"))
        out.sort(key=lambda v: v.number)
        return out

    def latest(self, name: str) -> Version | None:
        vs = self.versions(name)
        return vs[-1] if vs else None

    def find(self, name: str, tag: str) -> Version | None:
        for v in self.versions(name):
            if v.tag == tag:
                return v
        return None

    def write(
        self,
        name: str,
        df: DataFrame,
        tag: str = "",
        partition_by: list[str] | None = None,
        again: bool = False,
    ) -> Version:
        """Commit ``df`` as the next version of ``name``; a committed ``tag`` is only rewritten with ``again``."""
        safe_tag = re.sub(r"[^A-Za-z0-9_.=-]", "_", tag) if tag else "v"
        if tag and not again:
            done = self.find(name, safe_tag)
            if done is not None:
                return done
        last = self.latest(name)
        number = (last.number + 1) if last else 1
        path = f"{self.table_path(name)}/v{number:06d}-{safe_tag}~{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return Version(number, safe_tag, path)

    def tagged(self, name: str) -> list[Version]:
        """One committed version per tag (the latest), oldest first."""
        by_tag: dict[str, Version] = {}
        for v in self.versions(name):
            by_tag[v.tag] = v
        return sorted(by_tag.values(), key=lambda v: v.number)

    def read_appended(self, name: str, schema) -> DataFrame:
        """Rows of every tagged version of an append-only table (one per batch), as one DataFrame."""
        paths = [v.path for v in self.tagged(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        v = version or self.latest(name)
        if v is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(v.path)


def write_clustered(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str]) -> None:
    """Write ``df`` partitioned into folders by ``partition_by``, each file sorted by ``sort_by``.

    Rows are range-partitioned on (partition_by, sort_by), so a busy partition
    value is split over several tasks while every file stays sorted; a read
    filtered on a partition column opens only the matching folders.
    """
    keys = [*partition_by, *sort_by]
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def insert_select(store: TableStore, name: str, df: DataFrame, schema, defaults=None, tag: str = "") -> Version:
    """Append ``df`` to a stored table with a declared schema: a new version holding old and new rows.

    Columns are matched by name; missing ones get their default (or null),
    and values are cast as a database casts on insert (fractions round into
    integer columns).
    """
    from pyspark.sql.types import StructType

    from starforge.operators.columns import apply_defaults, assignment_cast

    present = StructType([f for f in schema.fields if f.name in df.columns])
    rows = apply_defaults(assignment_cast(df, present), schema, defaults)
    current = store.latest(name)
    if current is not None:
        rows = store.read(name, current).select(*schema.fieldNames()).unionByName(rows)
    return store.write(name, rows, tag=tag)
