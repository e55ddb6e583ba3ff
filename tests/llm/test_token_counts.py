"""Token counts against the tokenizer itself, and what the cache saves."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizer(documents, tokenizer):
    texts = [None, "", "one", "some words more", "a<|endoftext|>b", " \n\t ", "größe 漢字 🙂", "word " * 20000]
    # Half of all rows hold one text, so that it is joined by broadcast.
    rows = [(i, texts[i % len(texts)], "s") for i in range(48)] + [(i, "hot text", "s") for i in range(100, 150)] + [(None, "x", "s"), (1, "", "s")]
    encode = Tokenizer.from_file(tokenizer).encode
    expected = sorted((i or -1, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in count_tokens(documents(rows), tokenizer).collect()) == expected
    assert count_tokens(documents([]), tokenizer).collect() == []


def test_cache_holds_each_text_once_for_each_tokenizer(spark, documents, tokenizer, scratch):
    cache = f"{scratch}/counts"
    first, second = documents([(1, "a b", "s"), (2, "a b", "s"), (3, "c", "s")]), documents([(4, "c", "s"), (5, "new words", "s")])
    count_tokens(first, tokenizer, cache).collect()
    assert spark.read.parquet(cache).count() == 2
    # A stored count is believed: change them all to see that the second run encodes the new text alone.
    changed = f"{scratch}/changed"
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(99).cast("long")).write.partitionBy("tokenizer").parquet(changed)
    assert {r.doc_id: r.n_tokens for r in count_tokens(second, tokenizer, changed).collect()} == {4: 99, 5: 2}
    assert spark.read.parquet(changed).count() == 3
    pieces = os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model")
    assert all(r.n_tokens < 99 for r in count_tokens(second, pieces, changed).collect())
    assert spark.read.parquet(changed).select("tokenizer").distinct().count() == 2
