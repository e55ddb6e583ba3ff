"""Turn a raw document table into training shards.

Toxic documents go, one document of each group of near duplicates stays,
documents with benchmark items go, sources are mixed by weight, and the result
is cut into shards. Every stage is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontaminate import without_benchmark
from starforge.llm.mixing import mixing_plan, repeated, with_copies
from starforge.llm.queries import TOXIC_SCORE, WORD
from starforge.llm.shards import shard_by_bytes
from starforge.llm.similar_sets import without_similar
from starforge.llm.store import stored
from starforge.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels in ``folder``, takes for toxic."""
    model = train_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return documents.where(model.score(F.col("text")) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by 80 percent of their five-word shingles, and one of repeated rows."""
    return without_similar(documents, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a copy of an item of the benchmark in ``folder``."""
    return without_benchmark(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_by_weight(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin each source's documents so that sources have their target shares of all words."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    plan = mixing_plan(documents, "doc_id", "source", words)
    return repeated(with_copies(documents, plan, "doc_id", "source")).select(*documents.columns)


def cut_into_shards(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard, of eight with nearly equal bytes, and its place there."""
    return shard_by_bytes(documents, "doc_id", F.octet_length("text") + 1, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_by_weight),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored and read again."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
