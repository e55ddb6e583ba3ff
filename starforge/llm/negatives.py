"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors and rows are cut into blocks of bounded size, and every block of anchors
meets every block of rows in one task, which scores them as a matrix product.
Two passes keep the shuffles small: the first finds each anchor's positives,
the second sends on only scores that can be among the first of a positive's
window. These are packed into keys (anchor, descending score, id) and sorted
within partitions, so that one pass over an anchor's scores opens a window at
every positive and gives out negatives, without holding the anchor's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.store import stored

# A block's vectors take about so many bytes, and so many scores are held at a time.
BLOCK_BYTES = 8 << 20
SCORES_AT_ONCE = 1 << 21
_CELL = ["width", "anchors", "rows"]


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's number and its inner products with all rows, as exact whole numbers."""
    if not anchors.num_rows or not rows.num_rows:
        return
    a, b = _matrix(anchors), _matrix(rows)
    if a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53:
        a, b = a.astype(float), b.astype(float)
    step = max(1, SCORES_AT_ONCE // len(b))
    for start in range(0, len(a), step):
        for i, scores in enumerate(a[start : start + step] @ b.T, start):
            yield i, scores.astype(np.int64)


def first_places(scores: np.ndarray, ids: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of ``places``, by descending score and then by id."""
    if len(places) > count:
        own = scores[places]
        places = places[own >= np.partition(own, -count)[-count]]
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def _found(anchor: list, ids: list, scores: list) -> pa.Table:
    join = lambda parts: pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64), pa.int64())
    return pa.table({"anchor_id": join(anchor), "id": join(ids), "score": join(scores)})


def _positives_in(count: int):
    """A function that finds each anchor's first rows of its own label in one block of rows."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels = (rows.column(c).to_numpy() for c in ["id", "label"])
        own_id, own_label = (anchors.column(c).to_numpy() for c in ["id", "label"])
        found: tuple[list, list, list] = ([], [], [])
        for i, scores in _scores(anchors, rows):
            places = first_places(scores, ids, np.flatnonzero((labels == own_label[i]) & (ids != own_id[i])), count)
            for part, values in zip(found, (np.full(len(places), own_id[i]), ids[places], scores[places])):
                part.append(values)
        return _found(*found)

    return find


def _negatives_in(count: int, percent: int):
    """A function that finds the rows of other labels which one block of rows can add to an anchor's windows."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels = (rows.column(c).to_numpy() for c in ["id", "label"])
        own_id, own_label = (anchors.column(c).to_numpy() for c in ["id", "label"])
        windows = anchors.column("positives").to_pylist()
        found: tuple[list, list, list] = ([], [], [])
        for i, scores in _scores(anchors, rows):
            highest, lowest = max(windows[i]), min(windows[i])
            near = np.flatnonzero((labels != own_label[i]) & (scores <= highest) & (100 * scores >= percent * lowest))
            places = [
                first_places(scores, ids, near[(scores[near] <= top) & (100 * scores[near] >= percent * top)], count)
                for top in set(windows[i])
            ]
            places = np.unique(np.concatenate(places))
            for part, values in zip(found, (np.full(len(places), own_id[i]), ids[places], scores[places])):
                part.append(values)
        return _found(*found)

    return find


def _windows(count: int, percent: int):
    """A function that reads keys in order and gives each positive the negatives that follow in its window."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, open_ = None, []
        for batch in batches:
            out = []
            for of, score, negative, row in zip(*(batch.column(c).to_pylist() for c in ["anchor_id", "score", "negative", "id"])):
                if of != anchor:
                    anchor, open_ = of, []
                if not negative:
                    open_.append([row, score, 0])
                    continue
                # A window closes when it is full or the scores have fallen below it.
                open_ = [w for w in open_ if w[2] < count and 100 * score >= percent * w[1]]
                for window in open_:
                    if score <= window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], row, window[1], score))
            columns = list(zip(*out)) if out else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return read


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    id_column: str = "id",
    label_column: str = "label",
    vector_column: str = "vector",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as high.

    ``anchors`` says which rows are anchors. Vectors hold whole numbers, and a
    score is the exact inner product with the anchor (100 times a score must
    fit in 64 bits). An anchor's positives are the other rows of its label with
    the highest scores; a positive's negatives score at least ``percent`` of
    its score and at most as much. Ties go to the smaller id. Returns
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows with a null id, label, vector or component take no part. Of rows with
    one id, the smallest by label and vector counts, so repeated rows change
    nothing. Vectors of different lengths are not compared. Other columns are
    ignored, and an anchor without positives or negatives gives no rows.
    """
    named = {"id": id_column, "label": label_column, "vector": vector_column}
    kinds = {"id": "long", "label": "long", "vector": "array<long>"}
    picked = rows.select(*[F.col(f"`{c}`").cast(kinds[n]).alias(n) for n, c in named.items()], F.coalesce(anchors, F.lit(False)).alias("anchor"))
    complete = picked.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    single = complete.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    single = stored(single.withColumn("width", F.size("vector")), "vectors")

    blocks = lambda which: F.ceil(F.coalesce(F.sum(F.when(which, F.col("width") + 1)), F.lit(0)) * 8 / BLOCK_BYTES)
    row_blocks, anchor_blocks = (max(1, n) for n in single.agg(blocks(F.lit(True)), blocks(F.col("anchor"))).first())
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    others = single.select("width", "id", "label", "vector", everywhere(anchor_blocks).alias("anchors"), block(row_blocks).alias("rows"))

    def scored(of: DataFrame, find) -> DataFrame:
        held = of.withColumns({"anchors": block(anchor_blocks), "rows": everywhere(row_blocks)})
        return held.groupBy(*_CELL).cogroup(others.groupBy(*_CELL)).applyInArrow(find, "anchor_id long, id long, score long")

    # New columns, as both sides of a cell come from one table.
    own = single.where("anchor").select(*[F.col(c).alias(c) for c in ["width", "id", "label", "vector"]])
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = scored(own, _positives_in(positives)).withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    found = stored(found.drop("place"), "positives")
    tops = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives"))
    below = scored(own.join(tops, "id"), _negatives_in(negatives, percent))

    keys = found.withColumn("negative", F.lit(False)).union(below.withColumn("negative", F.lit(True)))
    # Positives come before negatives with the same score, which belong to their windows.
    ordered = keys.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(
        _windows(negatives, percent),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
