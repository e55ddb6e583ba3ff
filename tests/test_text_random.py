"""Tokenizing and stripping agree with Python's str.split() and str.strip() on random text."""

import random

from starforge import functions as SF

# Made-up strings mixing letters, punctuation, every kind of whitespace and the RLM mark.
ALPHABET = ["a", "B", "7", "/", ",", "-", " ", "\t", "\n", "\r", "\x0b", "\x0c", "\xa0", "\u2003", "\u3000",
            "\u2009", "\x1c", "\x1f", "\x85", "\u200b", "\u200f", "\u180e", "\u2028", "\xe9"]


def test_tokens_and_strip_match_python(spark):
    rnd = random.Random(1234)
    texts = ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", SF.tokens("s").alias("t"), SF.strip_unicode("s").alias("st"),
                    SF.has_edge_whitespace("s").alias("e")).collect()
    for r in got:
        assert r.t == r.s.split(), repr(r.s)
        assert r.st == r.s.strip(), repr(r.s)
        assert r.e == (r.s != "" and (r.s[0].isspace() or r.s[-1].isspace())), repr(r.s)
