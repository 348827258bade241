import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from citetree.llm import ranked_search
from citetree.llm.ranked_search import ImpactLists, ranked_documents, search_documents
from tests.llm.helpers import lower

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(docs, items, k=10):
    """Score every document for every item."""
    counts = [(doc_id, Counter(TERM.findall(lower(text)))) for doc_id, text in docs if doc_id is not None]
    counts = [(d, c, c.total()) for d, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item_id, text in items:
        terms = [(t, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))) for t in set(TERM.findall(lower(text)))]
        scored = []
        for doc_id, c, n in counts:
            m = 100 - 90 + 90 * n * n_docs // n_terms
            scored.append((-sum(w * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in terms if t in c), doc_id))
        out += [(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:k]) if s < 0]
    return sorted(out, key=str)


def found(rows):
    return sorted(map(tuple, rows.collect()), key=str)


def test_lists_are_not_read_to_the_end():
    """Best positions stop early, and nothing that belongs to the best is missed."""
    rng = np.random.default_rng(5)
    impacts = rng.integers(1, 10**6, (5000, 4)) * (rng.random((5000, 4)) < 0.7)
    impacts[:40] += 10**6
    weights = np.array([5, 3, 2, 1])
    documents, scores = ImpactLists(impacts).search(np.arange(4), weights, 10, 1)
    assert sorted(scores)[-10:] == sorted(impacts @ weights)[-10:]
    assert len(documents) < 500


def test_odd_rows(spark, monkeypatch):
    """Ties, repeated ids, empty and very long texts, and more queries than one pass takes."""
    rng = random.Random(2)
    words = ["the", "The", "of", "é", "日本", "x1", "a-b", "_", "rare", "..."]
    docs = [(i % 300, " ".join(rng.choice(words) for _ in range(rng.randint(0, 12)))) for i in range(330)]
    docs += [(901, None), (902, ""), (903, "-- ."), (904, "the " * 300_000), (None, "rare"), (905, "only")]
    items = [(1, "The rare"), (2, "x1 é of of"), (2, "b"), (3, None), (4, "?"), (5, "absent"), (6, "absent only"), (7, "日本")]
    monkeypatch.setattr(ranked_search, "_QUERY_BYTES", 8)
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, doc_id int")
    assert found(search_documents(rows, asked)) == brute_force(docs, items)
    assert found(search_documents(rows.where("false"), asked)) == found(search_documents(rows, asked.where("false"))) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{path}/{t}.parquet").select(*c).collect()] for t, c in (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text"))))
    assert found(ranked_documents(spark, path)) == brute_force(docs, items)
