"""Benchmark copies: the alignment against plain Smith-Waterman, exact ids and common wording."""

import random

import numpy as np

from starforge.llm import decontaminate
from starforge.llm.decontaminate import align, contaminated_documents, without_benchmark

ITEM_ID = 9007199254740993  # Doubles cannot hold it.


def smith_waterman(a, b):
    best, rows = 0, [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (2 if x == y else -1), rows[i - 1][j] - 1, rows[i][j - 1] - 1)
            best = max(best, rows[i][j])
    return best / (2 * len(a))


def test_alignment_equals_smith_waterman():
    rng = np.random.default_rng(4)
    for _ in range(60):
        a, b = (rng.integers(0, 5, rng.integers(1, 25)) for _ in range(2))
        assert align(a, b) == smith_waterman(a, b)


def test_ids_stay_exact_and_common_runs_lead_nowhere(spark, documents, monkeypatch):
    monkeypatch.setattr(decontaminate, "COMMON_TEXTS", 10)
    random.seed(2)
    word = lambda: "".join(random.choice("abcdefghij") for _ in range(6))
    common = "please choose the best answer below"
    items = [common + " " + " ".join(word() for _ in range(20)) for _ in range(3)]
    benchmark = [(ITEM_ID, items[0]), (None, items[1]), (ITEM_ID, items[0]), (5, common), (6, items[2]), (7, None)]
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    rows = [(i, f"{common} {word()} {word()} {word()} {word()}") for i in range(100, 150)]
    rows += [(1, items[0]), (1, items[0]), (2, "x " + items[1]), (None, items[2]), (3, None), (4, "")]
    docs = documents([(*r, "s") for r in rows])
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(docs, table).collect()}
    # The item that is nothing but common wording keeps all its runs, so it is found wherever it occurs.
    assert found == {(1, ITEM_ID), (2, None), (None, 6)} | {(i, 5) for i in [1, 2, None, *range(100, 150)]}
    assert sorted(r.doc_id for r in without_benchmark(docs, table).collect()) == [3, 4]
