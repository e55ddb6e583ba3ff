"""Mixes meet their targets and shards are contiguous, gapless and of equal size."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from starforge.llm.mixing import mixing_plan, repeated, with_copies
from starforge.llm.shards import shard_by_bytes


def plain_targets(sizes, weights, share, limit):
    names = sorted([s for s in sizes if s is not None], key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while True:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > limit * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = limit * sizes[s]
            left -= target[s]
        open_ -= full


def test_mix_meets_targets(spark, documents):
    random.seed(5)
    rows = [(i, "w " * random.randint(1, 9), random.choice(["a", "b", "é", "Z", None, "a", "a"])) for i in range(3000)]
    table = documents(rows)
    words = F.size(F.split("text", " ")) - 1
    plan = mixing_plan(table, "doc_id", "source", words)
    mixed = with_copies(table, plan, "doc_id", "source").withColumn("n", words)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed.collect():
        assert 0 <= r.copies <= 2 and r.row == "z"
        sizes[r.source] += r.n
        taken[r.source] += r.n * r.copies
        target[r.source] = r.target
    want = plain_targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert all(abs(target[s] - want[s]) < 1e-6 * want[s] and abs(taken[s] - want[s]) <= 0.01 * want[s] + 9 for s in want)
    assert repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert with_copies(table.limit(0), mixing_plan(table.limit(0), "doc_id", "source", words), "doc_id", "source").count() == 0


def test_shards_are_contiguous_and_balanced(spark, documents):
    random.seed(6)
    rows = [(i * i, None if i % 50 == 0 else "é" * random.randint(0, 40), "a") for i in range(2000)] + [(16, "twice", "a")] * 3 + [(None, "no id", "a")]
    out = shard_by_bytes(documents(rows), "doc_id", F.octet_length("text"), shards=5).collect()
    assert len(out) == len(rows)
    shards = defaultdict(list)
    for r in out:
        shards[r.shard].append((r.slot, r.doc_id if r.doc_id is not None else -1, len((r.text or "").encode())))
    totals = [sum(x[2] for x in shards[s]) for s in range(5)]
    assert max(totals) - min(totals) <= 2 * 80
    last = -1
    for s in range(5):
        shards[s].sort()
        assert [x[0] for x in shards[s]] == list(range(len(shards[s])))
        ids = [x[1] for x in shards[s]]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]
    assert shard_by_bytes(documents(rows).limit(0), "doc_id", F.octet_length("text")).count() == 0
