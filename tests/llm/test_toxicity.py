import random

import numpy as np
from pyspark.sql import functions as F

from citetree.llm.toxicity import toxicity


def test_held_out_accuracy(spark, data_root):
    """On texts in which some words mark toxic ones."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang = 'en'")
    got = {r.doc_id: r for r in toxicity(docs, labels.where("doc_id % 3 != 0")).collect()}
    insult = F.lower("text").rlike("idiot|moron|stupid|pathetic|worthless|scum|loser|clown|trash|disgusting")
    truth = {r.doc_id: r for r in docs.select("doc_id", insult.alias("toxic")).join(labels.select("doc_id", "junk"), "doc_id").where("doc_id % 3 = 0").collect()}
    bad = [got[i].toxic >= 0.5 for i, r in truth.items() if r.toxic]
    good = [got[i].toxic < 0.5 for i, r in truth.items() if not r.toxic]
    print("found", np.mean(bad), "of", len(bad), "left alone", np.mean(good))
    assert np.mean(bad) > 0.9 and np.mean(good) > 0.98
    assert np.mean([(got[i].junk >= 0.5) == (r.junk == 1) for i, r in truth.items()]) > 0.9


def test_odd_rows(spark):
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choices("one two three four five".split(), k=20)) + (" grobian" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (900, None), (901, ""), (None, "grobianish one"), (902, "one " * 200_000)], "doc_id long, text string").withColumn("toxic", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0), None if i == 3 else int(i % 4 == 0)) for i, _ in texts], "doc_id long, a int, b int")
    got = toxicity(docs, labels, ("a", "b")).collect()
    assert len(got) == 404 and all((r.b >= 0.5) == (r.doc_id is None or r.doc_id % 4 == 0) for r in got if r.doc_id is None or r.doc_id < 900)
    assert all(0 <= r.a <= 1 for r in got)
    assert {r.a for r in toxicity(docs, labels.where("false"), ("a",)).collect()} == {0.5}
    assert toxicity(docs.where("false"), labels, ("a",)).count() == 0
