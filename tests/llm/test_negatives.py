"""Hard negatives against a plain search over all pairs."""

import random

from pyspark.sql import functions as F

from starforge.llm import negatives
from starforge.llm.negatives import hard_negatives

KINDS = "id long, label int, vector array<long>, score int, anchors string, row string"


def plain(rows, is_anchor):
    """Every result row, found by sorting all rows for each anchor."""
    found = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if len(v) == len(vector) and i != anchor]
        scored.sort()
        for positive, p, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [(s, i) for s, i, other in scored if other != label and 80 * -positive <= 100 * -s <= 100 * -positive]
            found |= {(anchor, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(fitting[:5], 1)}
    return found


def test_equals_a_search_over_all_pairs(spark, monkeypatch):
    # Small blocks, so that windows are filled from several of them.
    monkeypatch.setattr(negatives, "BLOCK_BYTES", 4096)
    rng = random.Random(5)
    rows = [(i, i % 3, [rng.randint(-9, 30) for _ in range(6)]) for i in range(400)]
    # A third of all rows is one vector under two labels: ties everywhere.
    rows += [(i, i % 2, [20] * 6) for i in range(400, 600)]
    rows += [(i, 1, [7, i % 5]) for i in range(600, 610)] + [(610, 0, []), (620, 1, [])]
    extra = [(None, 1, [1] * 6), (700, None, [90] * 6), (710, 1, None), (720, 1, [1, None, 1, 1, 1, 1])]
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows + rows[:50] + extra], KINDS)
    got = [tuple(r) for r in hard_negatives(table, F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], KINDS)
    assert hard_negatives(empty, F.col("id") > 0).count() == 0
    one = spark.createDataFrame([(1, 1, [2], 1, "x", "y")], KINDS)
    assert hard_negatives(one, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(one, F.lit(True)).count() == 0
