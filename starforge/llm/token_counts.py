"""Token counts of texts, kept in a cache by content and tokenizer.

A count depends on the text and the tokenizer alone. So digests of both key a
stored table of counts: equal texts are encoded once, texts that an earlier run
has seen not at all, and a new version of the tokenizer starts afresh.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.needed import likely_among
from starforge.llm.store import stored
from starforge.llm.tokens import slices
from starforge.session import fresh_work_path
from starforge.sources.tables import path_exists

# Contents that make up more than one in so many rows are joined by broadcast. There are fewer than this.
FREQUENT = 1000


def _counter(name: str, content: bytes):
    """A function from texts to token counts, for a tokenizer file of the given name and content."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    # Spark runs one task on each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _encoded(rows: DataFrame, name: str, tokenizer: bytes) -> DataFrame:
    """The token count of each row's ``text``, by its ``content`` digest."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in batches:
            for part in slices(batch, "text"):
                count = count or _counter(name, shared.value)
                tokens = pa.array(count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("content"), tokens], ["content", "n_tokens"])

    return rows.select("content", "text").mapInArrow(encode, "content binary, n_tokens long")


def count_tokens(
    documents: DataFrame, tokenizer: str, cache: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How many tokens each text has, without begin, end or other added tokens.

    ``tokenizer`` is a file of the libraries tokenizers (``.json``) or
    sentencepiece (``.model``), read where the job is started. ``cache`` is a
    folder that all executors share; texts whose digest it lacks for this
    tokenizer are encoded and appended to it. Without it, a new one is begun.

    Returns one row per document: its id, ``n_bytes`` (of the UTF-8 text) and
    ``n_tokens``. A null text counts as empty. Repeated rows and rows without
    an id each keep their own row. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_bytes = Path(tokenizer).read_bytes()
    version = sha256(tokenizer_bytes).hexdigest()
    cache = cache or fresh_work_path(spark, "token-counts")

    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    row = F.xxhash64("content", "id")
    contents = stored(texts.select("id", "content", row.alias("row"), F.octet_length("text").cast("long").alias("n_bytes")), "contents")
    distinct = contents.groupBy("content").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    known = spark.createDataFrame([], "content binary, n_tokens long")
    if path_exists(spark, cache):
        held = spark.read.schema("content binary, n_tokens long, tokenizer string").parquet(cache)
        # Runs at the same time may both have added a count.
        known = held.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    distinct = stored(distinct.join(known, "content", "left"), "distinct-contents")

    missing = distinct.where("n_tokens is null").drop("n_tokens")
    # One row of each missing content is encoded where it lies, and perhaps a few others by chance.
    once = texts.where(likely_among(missing.select(F.col("row").alias("id")), row))
    encoded = _encoded(once, Path(tokenizer).name, tokenizer_bytes).dropDuplicates(["content"])
    fresh = stored(missing.join(encoded, "content"), "fresh-counts")
    fresh.select("content", "n_tokens", F.lit(version).alias("tokenizer")).write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = distinct.where("n_tokens is not null").unionByName(fresh).select("content", "copies", "n_tokens")
    total = contents.count()
    frequent = F.col("copies") * FREQUENT > total
    often = counts.where(frequent).select("content", F.col("n_tokens").alias("often"))
    rows = contents.join(F.broadcast(often), "content", "left")
    rest = rows.where("often is null").join(counts.where(~frequent), "content").select("id", "n_bytes", "n_tokens")
    return rows.where("often is not null").select("id", "n_bytes", F.col("often").alias("n_tokens")).union(rest).withColumnRenamed("id", id_column)
