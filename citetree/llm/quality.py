"""Tell well-formed documents from junk by regularised quadratic discriminant analysis.

Each document becomes ten statistics of its words and characters, transformed so
that they spread evenly. Good and bad documents each get a mean and a covariance,
shrunk towards a multiple of the identity. A score compares the two log densities
at the document; both use the covariance's Cholesky factor, which is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citetree.llm.words import split_bytes, text_bytes

# Kinds of bytes: 0 other, 1 lower-case letter (and all beyond ASCII), 2 capital, 3 digit, 4 sentence mark, 5 symbol, 6 line end
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[33, *range(35, 39), *range(42, 44), 47, *range(60, 65), *range(91, 97), *range(123, 127)]] = 5
_KIND[[34, 39, 40, 41, 44, 45, 46, 58, 59]] = 4
_KIND[10] = 6
_STATISTICS = 10


def _log_odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text."""
    words = split_bytes(data, offsets)
    n, size = words.counts().astype(float), np.diff(offsets).astype(float)
    n_texts, filled = len(n), np.diff(offsets) > 0

    def per_text(x: np.ndarray, at: np.ndarray, has: np.ndarray) -> np.ndarray:
        out = np.zeros(n_texts)
        if has.any():
            out[has] = np.add.reduceat(x, at[:-1][has], dtype=np.int64)
        return out

    kind = _KIND[data]
    lower, capital, digit, mark, symbol, lines = (per_text(kind == k, offsets, filled) for k in range(1, 7))
    has = n > 0
    owner = np.repeat(np.arange(n_texts), words.counts())
    order = np.lexsort((words.hash, owner))
    known = words.hash[order]
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (known[1:] == known[:-1]) & (owner[1:] == owner[:-1])
    length = words.end - words.start
    bare = per_text((kind[words.start] > 3) & (kind[words.end - 1] > 3), words.first, has) if len(owner) else np.zeros(n_texts)
    symbols_at_end = per_text(kind[words.end - 1] == 5, words.first, has) if len(owner) else bare
    return np.column_stack([
        np.log1p(n),
        per_text(length, words.first, has) / np.maximum(n, 1),
        _log_odds(capital, capital + lower),
        _log_odds(digit, size),
        _log_odds(mark, size),
        _log_odds(symbol, size),
        _log_odds(lines, n),
        _log_odds(per_text(again, words.first, has), n),
        _log_odds(bare, n),
        _log_odds(symbols_at_end, n),
    ])


def _statistics_column(texts: pa.Array) -> pa.Array:
    out, (data, offsets) = [], text_bytes(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (4 << 20), side="right")) - 1)
        out.append(_statistics(data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at]))
        at = stop
    flat = np.concatenate(out).ravel() if out else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, _STATISTICS, dtype=np.int32)), pa.array(flat))


def document_statistics(text: Column) -> Column:
    """The statistics of a whole text as ``array<double>``; null counts as empty."""
    return F.arrow_udf(_statistics_column, "array<double>")(text)


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and constant of the log density."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiten, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = 0.05) -> Discriminant | None:
    """Fit on all rows (statistics, label 0 or 1), which Spark sums up by class.

    Returns None unless both classes have rows."""
    pairs = [(i, j) for i in range(_STATISTICS) for j in range(i + 1)]
    x = [F.col("statistics")[i] for i in range(_STATISTICS)]
    sums = labelled.groupBy("label").agg(F.count("*"), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    by_class = {int(r[0]): r for r in sums}
    if by_class.keys() != {0, 1}:
        return None
    n = np.array([by_class[k][1] for k in (0, 1)], dtype=float)
    means, covariances = [], []
    for k in (0, 1):
        mean = np.array(by_class[k][2 : 2 + _STATISTICS]) / n[k]
        products = np.zeros((_STATISTICS, _STATISTICS))
        for (i, j), s in zip(pairs, by_class[k][2 + _STATISTICS :]):
            products[i, j] = products[j, i] = s / n[k]
        means.append(mean)
        covariances.append(products - np.outer(mean, mean))
    spread = np.sqrt(sum(np.diag(c) * m for c, m in zip(covariances, n)) / n.sum() + 1e-9)
    whiten, constants = [], []
    for k in (0, 1):
        scaled = covariances[k] / np.outer(spread, spread)
        target = np.eye(_STATISTICS) * max(np.trace(scaled) / _STATISTICS, 1e-3)
        weight = shrinkage + (1 - shrinkage) * _STATISTICS / (_STATISTICS + n[k])  # few rows lean on the target
        factor = np.linalg.cholesky((1 - weight) * scaled + weight * target)
        whiten.append(np.linalg.inv(factor) / spread)
        constants.append(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiten), np.array(constants))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``score``, the probability that a document is good.

    ``labels`` (doc_id, quality) marks some documents 1 (good) or 0; other values
    are ignored. Only the text enters the score. Null and empty texts are scored
    as texts without words. Without labels of both classes, everything scores
    0.5. A column ``score`` of ``docs`` is replaced.
    """
    measured = docs.select("doc_id", document_statistics(F.col("text")).alias("statistics"))
    marks = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    model = fit(measured.join(marks, "doc_id"))
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.scores(statistics.flatten().to_numpy(zero_copy_only=False).reshape(-1, _STATISTICS)))

    return docs.withColumn("score", F.arrow_udf(score, "double")(document_statistics(docs["text"])))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out ``part`` of ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document of ``folder``, learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id"), 3, 1))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = quality_scores(docs, labels)
    return scored.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
