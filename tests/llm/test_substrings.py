import hashlib
import os
import random

import pytest

from citetree.llm.substrings import remove_repeated_passages, repeated_passages
from tests.llm.helpers import words


def brute_force(rows, length=20):
    """Kept words per document, by comparing every window with all earlier ones."""
    seen, kept = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        w = words(text)
        drop = set()
        for i in range(len(w) - length + 1):
            if seen.setdefault(tuple(w[i : i + length]), (doc_id, i)) != (doc_id, i):
                drop.update(range(i, i + length))
        kept[doc_id] = (len(w), len(drop), [x for i, x in enumerate(w) if i not in drop])
    return kept


def check(docs, rows, length=20):
    got = {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in remove_repeated_passages(docs, length).collect()}
    assert got == brute_force(rows, length)


def test_random_texts_match_brute_force(spark):
    rng = random.Random(3)
    passages = [" ".join(rng.choice("abcdefg") * rng.randint(1, 2) for _ in range(rng.randint(5, 60))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "\t \r"]).join(rng.choices(passages, k=rng.randint(0, 5)))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    check(docs, rows)
    check(docs, rows, length=4)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(5, None, "x"), (7, "", "y"), (None, long, None), (9, long, "é"), (9, long, "é"), (10, "z" * 700_000 + " \x0b" + long, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = remove_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    found = sorted(((r.doc_id or 0, r.text, r.n_words, r.n_removed) for r in got.collect()), key=lambda r: r[0])
    assert found == [(0, long, 30, 0), (5, None, 0, 0), (7, "", 0, 0), (9, long, 30, 0), (9, long, 30, 0), (10, "z" * 700_000 + " \x0b", 31, 30)]
    assert remove_repeated_passages(docs.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    want = {k: (n, d, hashlib.sha256(" ".join(w).encode()).hexdigest()) for k, (n, d, w) in brute_force(rows).items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark, path).collect()} == want


def test_a_filter_on_the_cut_texts_does_not_cut_twice(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    plan = remove_repeated_passages(docs).where("n_words > n_removed")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
