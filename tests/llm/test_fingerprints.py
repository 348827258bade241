import random

import numpy as np
from pyspark.sql import functions as F

from citetree.llm.fingerprints import fingerprint, likeness
from tests.llm.helpers import lower, words


def shingle_set(text, n=5):
    w = words(lower(text))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").withColumns({"x": fingerprint(F.col("a")), "y": fingerprint(F.col("b"))})
    return rows.withColumn("s", likeness(F.col("x"), F.col("y"))).collect()


def test_estimates_the_jaccard_similarity(spark):
    rng = random.Random(4)
    pairs = []
    for n in (8, 60, 400, 3000):
        for share in (0, 0.01, 0.05, 0.2):
            for _ in range(10):
                a = [f"w{rng.randrange(10**6)}" for _ in range(n)]
                pairs.append((" ".join(a), " ".join(f"v{rng.random()}" if rng.random() < share else x for x in a)))
    errors = []
    for r in compared(spark, pairs):
        a, b = shingle_set(r.a), shingle_set(r.b)
        errors.append(r.s - len(a & b) / len(a | b))
    assert np.abs(errors).max() < 0.2 and np.sqrt(np.mean(np.square(errors))) < 0.04 and abs(np.mean(errors)) < 0.01


def test_odd_rows(spark):
    got = compared(spark, [(None, ""), ("", "a"), ("One two", "one \n TWO"), ("a", "b"), ("x y z", "x y z"), ("q " * 300_000, "q " * 9), (" ", " \t")])
    assert [r.s for r in got[:3]] == [1.0, 0.0, 1.0] and got[3].s < 0.2 and [r.s for r in got[4:]] == [1.0, 1.0, 1.0]
    assert {len(r.x) for r in got} == {0, 512}
