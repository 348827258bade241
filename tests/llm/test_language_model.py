import lzma
import math
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citetree.llm.language_model import document_scores, score_texts
from tests.llm.helpers import lower, words


def base_scores(texts, trains):
    counts = Counter()
    for doc_id, text in texts.items():
        if trains(doc_id):
            counts.update([*words(lower(text)), None])
    n, v = sum(counts.values()), len(counts)
    out = {}
    for doc_id, text in texts.items():
        tokens = [*words(lower(text)), None]
        out[doc_id] = (len(tokens), sum(counts[t] > 0 for t in tokens), n, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, data_root, name):
    path = os.path.join(data_root, name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = document_scores(spark, path).collect()
    want = base_scores(texts, lambda d: zlib.crc32(str(d).encode()) % 7 != 2)
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert r.base_score == pytest.approx(want[r.doc_id][3], rel=1e-9)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
    # As a compressor of unseen texts, the model beats a general one.
    new = [r for r in rows if r.held_out]
    packed = lzma.compress("\n".join(" ".join(words(lower(texts[r.doc_id]))) for r in new).encode(), preset=9)
    assert -sum(r.score for r in new) / math.log10(2) < 8 * len(packed)


def test_odd_rows(spark):
    texts = {1: "A b", 2: None, 3: "", 4: "a " * 300_000, 5: "é\x00"}
    docs = spark.createDataFrame([(k, v, 1.0) for k, v in texts.items()], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 4).collect()}
    want = base_scores(texts, lambda d: d < 4)
    assert {k: (r.n_tokens, r.n_known, r.train_tokens) for k, r in got.items()} == {k: v[:3] for k, v in want.items()}
    assert all(r.base_score == pytest.approx(want[k][3]) and math.isfinite(r.score) and r.score < 0 for k, r in got.items())
    assert all(math.isfinite(r.score) for r in score_texts(docs, F.lit(False)).collect())
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_long_words_cost_by_length(spark):
    """Made-up words without spaces, as in some scripts and encodings."""
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh", k=n)) for n in (1000, 500, 5000)]
    docs = spark.createDataFrame([(0, "a few words and a few more"), *enumerate(texts, 1)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 2).collect()}
    assert all(math.isfinite(s) for s in got.values())
    assert 8 < got[3] / got[2] < 12


def test_word_order_and_copies_count(spark):
    """Made-up sentences: the model knows which words follow each other, and texts that occur twice."""
    rng = random.Random(8)
    names = [f"w{i}" for i in range(300)]
    follow = {w: rng.sample(names, 3) for w in names}

    def text():
        out = [rng.choice(names)]
        while len(out) < 60:
            out.append(rng.choice(follow[out[-1]]))
        return out

    texts = {i: text() for i in range(1500)}
    for i in range(100):
        texts[2000 + i] = rng.sample(texts[i + 1400], 60)
        texts[3000 + i] = [rng.choice(names) for _ in range(60)]
        texts[4000 + i] = texts[3000 + i] if i < 50 else [rng.choice(names) for _ in range(60)]
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, (F.col("doc_id") < 1400) | (F.col("doc_id") >= 3000)).collect()}
    assert all(got[2000 + i].score < got[1400 + i].score - 20 for i in range(100))
    twice, once = ([got[k].score for k in range(a, a + 50)] for a in (4000, 4050))
    assert min(twice) > max(once)
    assert got[1400].bits_per_byte == pytest.approx(-got[1400].score / math.log10(2) / (len(" ".join(texts[1400])) + 2))
