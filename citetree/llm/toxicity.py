"""Find toxic documents with a chain of classifiers.

Each category has a logistic regression on hashed words and beginnings of words,
so that it also knows the forms of a word that it has not seen. The categories
are predicted one after another, and each model also gets the probabilities of
the earlier ones. In training these are out-of-fold: predicted by models that
have not seen the document, so that later models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citetree.llm.linear import fit_logistic, sigmoid
from citetree.llm.words import hash_ranges, mix, slices, split_texts

CATEGORIES = ("junk", "toxic")
SAMPLE = 8000
_WIDTH = 1 << 18
_BEGINNINGS = (4, 5)  # bytes
_FOLDS = 3
_UPDATES = 400


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, one row for each kind, and the text of each word."""
    words = split_texts(texts, lower=True)
    kinds = [words.hash, *[mix(hash_ranges(words.data, words.start, np.minimum(words.start + n, words.end)), seed=n) for n in _BEGINNINGS]]
    return (np.array(kinds) % np.uint64(_WIDTH)).astype(np.int32), np.repeat(np.arange(len(texts)), words.counts())


@dataclass
class Chain:
    """Weights of each category's model: hashed features, earlier categories, bias."""

    weights: list[np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One column per category. A feature counts once in each text."""
        features, owner = _features(texts)
        out = np.zeros((len(texts), 0))
        for w in self.weights:
            margin = np.full(len(texts), w[-1])
            row, column = np.nonzero(w[features])
            place = np.unique(owner[column].astype(np.int64) * _WIDTH + features[row, column])
            margin += np.bincount(place // _WIDTH, weights=w[place % _WIDTH], minlength=len(texts))
            out = np.column_stack([out, sigmoid(margin + (out - 0.5) @ w[_WIDTH:-1])])
        return out


def fit_chain(rows: list[np.ndarray], labels: np.ndarray) -> Chain:
    """Fit on feature numbers of each text and a column of 0 and 1 for each category, in chain order."""
    fold, earlier, chain = np.arange(len(rows)) % _FOLDS, np.zeros((len(rows), 0)), []
    for k in range(labels.shape[1]):
        chain.append(fit_logistic(rows, earlier - 0.5, labels[:, k], _WIDTH, updates=_UPDATES))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(rows))
            for f in range(_FOLDS):
                inside, outside = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                w = fit_logistic([rows[i] for i in inside], earlier[inside] - 0.5, labels[inside, k], _WIDTH, updates=_UPDATES)
                unseen[outside] = [sigmoid(w[rows[i]].sum() + (earlier[i] - 0.5) @ w[_WIDTH:-1] + w[-1]) for i in outside]
            earlier = np.column_stack([earlier, unseen])
    return Chain(chain)


def toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, sample: int = SAMPLE) -> DataFrame:
    """Probability of each category for every document (doc_id, text), as columns named after them.

    ``labels`` (doc_id and a column of 0 or 1 for each category) marks some
    documents; rows with a null are ignored. The chain is fitted on at most
    ``sample`` of them, drawn by a hash of the id, and applied to all documents.
    Null and empty texts are scored as texts without words. Without any labels,
    every probability is 0.5.
    """
    marks = labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            features, owner = _features(b.column("text"))
            place = np.unique((owner.astype(np.int64) * _WIDTH + features).ravel())
            ends = np.searchsorted(place, np.arange(b.num_rows + 1, dtype=np.int64) * _WIDTH)
            rows = [(place[i:j] % _WIDTH).astype(np.int32).tobytes() for i, j in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([pa.array(rows, type=pa.binary()), *[b.column(c) for c in categories]], names=["features", *categories])

    schema = ", ".join(["features binary", *[f"`{c}` double" for c in categories]])
    drawn = docs.select("doc_id", "text").join(marks, "doc_id").select("text", *categories).mapInArrow(numbered, schema).collect()
    rows = [np.frombuffer(r[0], dtype=np.int32) for r in drawn]
    chain = fit_chain(rows, np.array([r[1:] for r in drawn]).reshape(len(drawn), len(categories)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            p = chain.probabilities(b.column("text"))
            yield pa.record_batch([b.column("doc_id"), *[pa.array(x) for x in p.T]], names=["doc_id", *categories])

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {dict(docs.dtypes)['doc_id']}, " + schema.partition(", ")[2])


def toxic_documents(spark, folder: str) -> DataFrame:
    """Probabilities and verdict for every document of ``folder``.

    Its labels know two marks: junk (low quality) and toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    scored = toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scored.select("doc_id", F.col("junk").alias("junk_score"), F.col("toxic").alias("toxic_score"), (F.col("toxic") >= 0.5).cast("int").alias("toxic"))
