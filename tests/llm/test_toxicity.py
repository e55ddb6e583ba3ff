"""The classifier recognises marker words in texts whose labels it never saw."""

import random

from pyspark.sql import functions as F
from starforge.llm.toxicity import train_toxicity


def test_held_out_texts_are_told_apart(spark, documents):
    random.seed(4)
    syllables = ["ta", "re", "mi", "no", "ku", "sa", "lo"]
    prose = lambda n: ["".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(n)]
    toxic = {i: random.random() < 0.2 for i in range(1500)}
    # "grwk" and "xplod" stand in for insults.
    rows = [(i, " ".join(random.sample(prose(80) + [random.choice(["grwking", "xploder"]) for _ in range(3 * bad)], 80 + 3 * bad)), "a") for i, bad in toxic.items()]
    table = documents(rows + [(2000, None, "a"), (2001, "", "a")])
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in toxic.items() if i % 3 == 0] + [(5000, None)], "doc_id long, toxic int")
    model = train_toxicity(table, labels)
    scores = {r[0]: r[1] for r in table.select("doc_id", model.score(F.col("text"))).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and max(scores[2000], scores[2001]) < 0.7
    unseen = [i for i in toxic if i % 3]
    assert sum((scores[i] >= 0.7) == toxic[i] for i in unseen) >= 0.97 * len(unseen)
    none = train_toxicity(table.limit(0), labels)
    assert table.select(none.score(F.col("text")).alias("s")).distinct().count() == 1
