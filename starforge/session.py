"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate tables live under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, also used for work tables.

    Read from ``spark.checkpoint.dir``; a local session without it gets a
    private folder (a cluster session without it is an error).
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="starforge-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for tables this library writes."""
    return "/".join([shared_root(spark), "starforge", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and read it back, cutting its lineage.

    Used where a result feeds more than one job and must not be recomputed
    differently (sampled range bounds, numbered rows).
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def at_once(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that do not need each other at the same time; returns their results in order.

    Small jobs leave most of a cluster idle while they are planned and started.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


# Settings this library is tuned for. Cleaning builds long regex projections;
# on HotSpot, generated methods over 8000 bytes are never JIT-compiled, so a
# lower limit makes Spark split such stages instead of interpreting them.
# Streams remember every scrape order they have seen, which RocksDB keeps on
# disk instead of in an executor's memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings in ``RECOMMENDED_CONF`` to a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
