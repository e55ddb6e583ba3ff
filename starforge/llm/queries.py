"""Corpus jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.conversations import render_conversations
from starforge.llm.decontaminate import contaminated_documents
from starforge.llm.fingerprints import alike, fingerprint, updated, with_next
from starforge.llm.infill import infilled, restored
from starforge.llm.mixing import mixing_plan, with_copies
from starforge.llm.negatives import hard_negatives
from starforge.llm.shards import shard_by_bytes
from starforge.llm.similar_sets import similar_documents
from starforge.llm.store import stored
from starforge.llm.token_counts import count_tokens
from starforge.llm.toxicity import train_toxicity
from starforge.llm.url_filter import judge_urls
from starforge.llm.warc import read_archives, write_archives

# Curated verdicts by domain and path; the longest fitting rule counts.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Runs of anything but space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

# Documents with this score or more are taken for toxic.
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed WARC archives and read every record back, checked."""
    records = read_archives(write_archives(_table(spark, folder, "pages")), with_content=False)
    return records.select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "problem",
    )


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of eight shards of nearly equal size."""
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_by_bytes(sizes, "doc_id", F.col("size"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation that no longer log continues as one training text."""
    return render_conversations(_table(spark, folder, "conversations"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that saw the labels of two thirds of the ids."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(documents.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )


def find_benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold copies of benchmark items, edited ones included."""
    return contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(_table(spark, folder, "documents").select("doc_id", "source", words.alias("size")), "word-counts")
    mixed = with_copies(sizes, mixing_plan(sizes, "doc_id", "source", F.col("size")), "doc_id", "source")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and again after its last third gives way to the start of the next document."""
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(documents.withColumn("mark", fingerprint("text")), ["text", "mark"])
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    kept = F.left("text", F.col("n_chars").cast("int") - third)
    rows = rows.withColumn("edited", F.concat(kept, F.left("next_text", third)))
    rows = rows.withColumn("edited_mark", updated("mark", "text", "edited"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.lower(F.hex("mark")).alias("fingerprint"), F.lower(F.hex("edited_mark")).alias("edited_fingerprint"),
        alike("mark", "edited_mark").alias("near_edited"), alike("mark", "next_mark").alias("near_next"),
    )


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 90 percent of their three-word shingles, with their component."""
    return similar_documents(_table(spark, folder, "documents"), shingle_words=3, percent=90)


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the closest vectors of other labels next to each of its five best positives."""
    vectors = _table(spark, folder, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    # Every seventh label is moved on by one, so that anchors have neighbours of other labels.
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = vectors.where(finite).select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)


def count_document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The number of tokens of every document, and whether it is more than a context of 512 holds."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(_table(spark, folder, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > 512)


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Transform all documents for fill-in-the-middle training, store them and restore every text from its output."""
    outputs = stored(infilled(_table(spark, folder, "documents")), "infilled")
    return outputs.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
