"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

A linear model over runs of letters, fitted with the non-negative risk
estimator for positive and unlabelled data: the loss of calling unlabelled text
clean is corrected by the share of toxic text hidden in it, and the corrected
part may not become negative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.store import stored
from starforge.llm.tokens import Known, letter_runs, slices

# Runs of so many letters tell texts apart; stems count, whatever their endings.
LETTERS = 5
# The model is fitted on about so many toxic and unlabelled texts, and on so many runs.
SAMPLE_TOXIC = 1500
SAMPLE_UNLABELLED = 4500
FEATURES = 1024


def fit_risk(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) that minimise the non-negative risk with the logistic loss."""
    one = lambda x: np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    toxic, unlabelled = one(toxic), one(unlabelled)
    weights = np.zeros(toxic.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    for step in range(1, steps + 1):
        p, u = chance(toxic), chance(unlabelled)
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-7)).mean()
        of_clean = unlabelled.T @ u / len(u) - prior * (toxic.T @ p) / len(p)
        gradient = prior * (toxic.T @ (p - 1)) / len(p) + of_clean if clean_risk >= 0 else -of_clean
        gradient[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


@dataclass
class ToxicityModel:
    """Weights of runs of letters; ``score`` reads whole texts."""

    known: Known
    weights: np.ndarray

    def present(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text, the numbers of the known runs that occur in it."""
        runs, at = letter_runs(texts, LETTERS)
        where, number = self.known.find(runs)
        ends = np.searchsorted(where, at)
        return [np.unique(number[ends[i] : ends[i + 1]]) for i in range(len(texts))]

    def chances(self, batch: pa.RecordBatch) -> np.ndarray:
        sums = [self.weights[x].sum() + self.weights[-1] for part in slices(batch, "text") for x in self.present(part.column("text"))]
        return 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))

    def score(self, text: Column) -> Column:
        """The chance from 0 to 1 that a text is toxic; null texts count as empty."""

        @F.arrow_udf("double")
        def chance(texts: pa.Array) -> pa.Array:
            return pa.array(self.chances(pa.RecordBatch.from_arrays([texts], ["text"])))

        return chance(text)


def _telling_runs(sample: DataFrame, toxic: int, unlabelled: int) -> np.ndarray:
    """The runs of letters whose share of texts differs most between toxic and unlabelled ones."""
    runs = sample.select("toxic", F.explode("runs").alias("run")).groupBy("run").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
    ).where("a >= 3")
    share = (F.col("a") + F.col("b")) / (toxic + unlabelled)
    apart = (F.col("a") / toxic - F.col("b") / unlabelled) / F.sqrt(share * (1 - share) + 1e-6)
    found = runs.select("run", apart.alias("apart")).orderBy(F.desc("apart"), "run").limit(FEATURES).toPandas()
    return found["run"].to_numpy(np.int64).view(np.uint64)


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Only the texts of documents labelled toxic and of documents without a label
    are read, about ``SAMPLE_TOXIC`` and ``SAMPLE_UNLABELLED`` of them, chosen
    by a hash of the id. The labels also give the share of toxic text. Without
    a toxic label, or without unlabelled text, every text scores the same.
    Repeated rows weigh double, null labels count as none.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = documents.select("doc_id").join(labels, "doc_id", "left").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic").isNull()).alias("unlabelled"), F.avg("toxic").alias("prior")
    ).first()
    prior = min(max(known["prior"] or 0.0, 0.001), 0.999)
    none = ToxicityModel(Known(np.empty(0)), np.array([np.log(prior / (1 - prior))]))
    if not known["toxic"] or not known["unlabelled"]:
        return none

    def runs_of(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                runs, at = letter_runs(part.column("text"), LETTERS)
                own = [np.unique(runs[at[i] : at[i + 1]]).view(np.int64) for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(own, pa.list_(pa.int64()))], ["toxic", "runs"])

    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    wanted = F.when(F.col("toxic") == 1, SAMPLE_TOXIC / known["toxic"]).when(F.col("toxic").isNull(), SAMPLE_UNLABELLED / known["unlabelled"])
    picked = documents.select("doc_id").join(labels, "doc_id", "left").where(drawn < wanted)
    picked = picked.select("doc_id", F.coalesce("toxic", F.lit(0)).cast("int").alias("toxic")).distinct()
    # There are about 6,000 picked ids, however large the corpus is.
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text").mapInArrow(runs_of, "toxic int, runs array<long>"), "toxicity-sample")
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return none
    known_runs = Known(_telling_runs(sample, counts[1], counts[0]))

    def rows_of(batches):
        for batch in batches:
            found = [np.unique(known_runs.find(np.array(x, np.int64).view(np.uint64))[1]) for x in batch.column("runs").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))], ["toxic", "numbers"])

    rows = sample.mapInArrow(rows_of, "toxic int, numbers array<long>").toPandas()
    values = np.zeros((len(rows), len(known_runs.hashes)), np.float32)
    for value, numbers in zip(values, rows["numbers"]):
        value[np.asarray(numbers, np.int64)] = 1
    toxic = rows["toxic"].to_numpy() == 1
    return ToxicityModel(known_runs, fit_risk(values[toxic], values[~toxic], prior))
