"""Finding copies of test items in training text, edited ones included.

Runs of words that are rare in the corpus are the seeds: a join on them leads
from passages to the test items that they may copy. Each passage is then aligned
with its item word by word, which scores edited copies too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.needed import FILTER_BITS, Members, likely_among
from starforge.llm.store import stored
from starforge.llm.tokens import shingles, slices, words

# Runs of so many words lead from a passage to a test item.
SEED_WORDS = 4
# A run is common if more texts than this have it, and this many times more than have the rarest run of the item.
COMMON_TEXTS = 1000
COMMON_TIMES = 5
# Points for an equal word, another word and a skipped word in an alignment.
EQUAL, OTHER, SKIPPED = 2, -1, -1


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment of two word sequences, as a share of the item's full score."""
    skips = SKIPPED * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        step = np.maximum(row + SKIPPED, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, EQUAL, OTHER))
        # Skipping words of the passage: the best score further left, less one skip a word.
        row = np.maximum.accumulate(step - skips) + skips
        best = max(best, row.max())
    return best / (EQUAL * len(item))


def _runs(texts: DataFrame, known: Members | None = None) -> DataFrame:
    """Every run of words of each text as (key, run, place), or only runs that are likely ``known``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, at = shingles(*words(part.column("text"), marks=True), SEED_WORDS)
                found = runs.view(np.int64)
                where = np.flatnonzero(known.has(found & (FILTER_BITS - 1))) if known else np.arange(len(found))
                text = np.searchsorted(at, where, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(text)), pa.array(found[where]), pa.array(where - at[text])], ["key", "run", "place"]
                )

    return texts.select("key", "text").mapInArrow(find, "key binary, run long, place long")


def best_score(item: np.ndarray, text: np.ndarray, starts: np.ndarray, least: float) -> float:
    """The best alignment near any of the places where seeds suggest that the item begins, or 0 if none can reach ``least``."""
    size, best = len(item), 0.0
    for near in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
        passage = text[max(0, near[0] - size // 2) : max(0, near[-1] + size + size // 2 + 1)]
        # No alignment scores more than the share of the item's words that the passage has.
        if np.isin(item, passage).mean() >= least:
            best = max(best, align(item, passage))
        if best == 1:
            break
    return best


def _aligned(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs of a text and one of its ``items`` whose best alignment scores ``least`` or more."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, at = words(part.column("text"), marks=True)
                rows = []
                for i, items in enumerate(part.column("items").to_pylist()):
                    of_items, items_at = words(pa.array([x["text"] for x in items]), marks=True)
                    for k, item in enumerate(items):
                        own = of_items[items_at[k] : items_at[k + 1]]
                        rows.append((i, item["item"], best_score(own, hashes[at[i] : at[i + 1]], np.unique(item["starts"]), least)))
                rows = [r for r in rows if r[2] >= least]
                text, item, scores = zip(*rows) if rows else ([], [], [])
                columns = [part.column("key").take(pa.array(text, pa.int64())), pa.array(item, pa.binary()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "item", "score"])

    return pairs.mapInArrow(score, "key binary, item binary, score double")


def _keyed(rows: DataFrame, *more: str) -> DataFrame:
    """The rows with a text, and a ``key`` that equal texts have in common."""
    return rows.where("text is not null").select(F.unhex(F.md5("text")).alias("key"), "text", *more)


def benchmark_texts(documents: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The distinct texts of ``documents`` that hold copies of test items, as (key, item_id, score).

    ``key`` is the binary MD5 digest of the text. Every run of four words of an
    item is a seed, so an edited copy is found by any run that the edits left
    whole. Only runs that are common in the corpus are left out, if the item
    has rarer ones. A passage counts if its best word alignment with the item
    reaches ``least`` of the item's full score. Case and ASCII punctuation do
    not matter. Null and empty texts match nothing; an item of fewer than four
    words must occur as a whole text. Ids keep their type, null included;
    repeated items count once, and of items with one id the best score counts.
    """
    items = stored(_keyed(benchmark, "item_id").distinct(), "test-items")
    item_runs = stored(_runs(items).distinct().withColumnsRenamed({"key": "item", "place": "item_place"}), "item-runs")
    texts = _keyed(documents)
    known = Members(item_runs.select(F.expr(f"run & {FILTER_BITS - 1}").alias("place")))
    # Copies of one text give the same rows, which are joined before they are shuffled.
    found = stored(_runs(texts, known).distinct(), "seeds-found")

    counts = found.groupBy("run").agg(F.count_distinct("key").alias("texts"))
    held = item_runs.join(counts, "run")
    rarest = held.groupBy("item").agg(F.min("texts").alias("rarest"))
    seeds = held.join(rarest, "item").where((F.col("texts") <= COMMON_TEXTS) | (F.col("texts") <= COMMON_TIMES * F.col("rarest")))
    starts = found.join(seeds, "run").groupBy("key", "item").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("starts"))
    wording = items.select(F.col("key").alias("item"), "text").distinct()
    pairs = starts.join(wording, "item").groupBy("key").agg(F.collect_list(F.struct("item", "text", "starts")).alias("items"))
    pairs = stored(pairs, "texts-and-items")
    likely = texts.where(likely_among(pairs.select(F.col("key").alias("id")), "key"))
    matches = _aligned(likely.groupBy("key").agg(F.first("text").alias("text")).join(pairs, "key"), least)
    ids = items.select(F.col("key").alias("item"), "item_id")
    return stored(matches.join(ids, "item").groupBy("key", "item_id").agg(F.max("score").alias("score")), "benchmark-texts")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """One row (doc_id, item_id, score) for each document and test item of which it holds a copy."""
    matches = benchmark_texts(documents, benchmark, least)
    rows = _keyed(documents, "doc_id").drop("text")
    return rows.where(likely_among(matches.select(F.col("key").alias("id")), "key")).join(matches, "key").select("doc_id", "item_id", "score")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that hold no copy of a test item; those without a text stay."""
    matches = benchmark_texts(documents, benchmark, least).select(F.col("key").alias("id")).distinct()
    key = F.unhex(F.md5("text"))
    suspect = F.col("text").isNotNull() & likely_among(matches, key)
    return documents.where(~suspect).union(documents.where(suspect).join(matches, key == matches["id"], "left_anti"))
