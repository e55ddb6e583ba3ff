"""Ordered scans and surrogate keys against brute force, with a hot key spanning partitions."""

import random

from pyspark.sql import functions as F

from starforge.operators.keys import assign_keys
from starforge.operators.ordered import next_in_key, prefix_max_in_key


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Key 0 holds about a third of the rows; some keys are null.
        k = 0 if rnd.random() < 0.35 else (None if rnd.random() < 0.02 else rnd.randint(1, 60))
        rows.append((k, rnd.randint(0, 500), i, rnd.randint(0, 10_000)))
    return rows


def test_next_and_prefix_max_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, t long, s long, v long")
    got_next = {r.s: r.next_v for r in next_in_key(df, "k", ["t", "s"], ["v"], num_partitions=16).collect()}
    got_max = {r.s: r.pm for r in prefix_max_in_key(df, "k", ["t", "s"], "v", "pm", num_partitions=16).collect()}
    by_key = {}
    for k, t, s, v in rows:
        by_key.setdefault(k, []).append((t, s, v))
    for k, items in by_key.items():
        items.sort()
        best = None
        for i, (t, s, v) in enumerate(items):
            want_next = items[i + 1][2] if i + 1 < len(items) else None
            assert got_next[s] == want_next
            assert got_max[s] == best
            best = v if best is None else max(best, v)


def test_keys_are_dense_ranks_independent_of_partitioning(spark):
    rnd = random.Random(5)
    values = [(rnd.choice(["a", "B", "é", None, "zz", "a b"]), rnd.randint(0, 40)) for _ in range(800)]
    df = spark.createDataFrame(values, "name string, n int").distinct()
    one = assign_keys(df.repartition(1), ["name", "n"], "key", num_partitions=3)
    many = assign_keys(df.repartition(13), ["name", "n"], "key", num_partitions=11)
    a = sorted((r.name or "￿", r.n, r.key) for r in one.collect())
    b = sorted((r.name or "￿", r.n, r.key) for r in many.collect())
    assert a == b
    expected = sorted(set(values), key=lambda x: (x[0] is None, (x[0] or "").encode("utf-8"), x[1]))
    keyed = {(r.name, r.n): r.key for r in one.collect()}
    assert [keyed[v] for v in expected] == list(range(1, len(expected) + 1))


def test_keys_continue_from_offset(spark):
    df = spark.range(10).select(F.col("id").alias("x"))
    keys = sorted(r.k for r in assign_keys(df, ["x"], "k", offset=100).collect())
    assert keys == list(range(101, 111))


def test_join_small_salted_path_equals_broadcast(spark):
    from starforge.operators.relational import join_small

    big = spark.createDataFrame([(i % 3 if i % 5 else 0, i) for i in range(500)], "k long, v long")
    small = spark.createDataFrame([(k, k * 10 + j) for k in range(3) for j in range(4)], "k long, w long")
    broadcast = sorted(tuple(r) for r in join_small(big, small, ["k"]).collect())
    salted = sorted(tuple(r) for r in join_small(big, small, ["k"], max_bytes=0, salts=7).collect())
    plain = sorted(tuple(r) for r in big.join(small, "k").collect())
    assert broadcast == salted == plain
