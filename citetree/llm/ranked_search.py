"""Find the documents that rank highest for each of a set of query texts.

Two passes over the documents. The first counts them, their terms, and the
documents that hold each term of the queries. The second searches: a task takes
some documents at a time and sorts, for each term, those that hold it by the
term's impact on their score. The Best Position Algorithm then answers each query:

* It reads the query's lists from the top, a few positions at a time.
* A document met in one list is scored at once by direct access to all the others.
* Its places in those lists count as seen, too. So each list has a first unseen
  position, often far below the last one read. No unseen document can score more
  than the impacts at these positions add up to.
* The search ends when that sum is below the k-th best score the task has found.

Each task returns its k best documents of each query, and Spark merges them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citetree.llm.scratch import buckets
from citetree.llm.words import Words, gathered, split_bytes, text_bytes

_BATCH_BYTES = 4 << 20
_CELLS = 4 << 20  # documents searched at a time, times terms of all queries
_QUERY_BYTES = 256 << 10  # text of the queries answered in one pass
_FIRST_READ = 4

_BETWEEN = np.ones(256, dtype=bool)  # bytes that separate terms: ASCII other than letters and digits
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _terms(texts: pa.Array) -> Words:
    return split_bytes(*text_bytes(texts), lower=True, space=_BETWEEN)


def _frequencies(words: Words, terms: np.ndarray, low: int, high: int) -> np.ndarray:
    """How often each text from ``low`` to ``high`` holds each of ``terms``."""
    a, b = words.first[low], words.first[high]
    at = np.minimum(np.searchsorted(terms, words.hash[a:b]), len(terms) - 1)
    owner = np.repeat(np.arange(high - low), words.counts()[low:high])
    found = terms[at] == words.hash[a:b]
    return np.bincount(owner[found] * len(terms) + at[found], minlength=(high - low) * len(terms)).reshape(high - low, len(terms))


def _blocks(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, numbers of terms and frequencies of some documents at a time."""
    rows = max(1, _CELLS // len(terms))
    for batch in gathered(batches, "text", _BATCH_BYTES):
        words = _terms(batch.column("text"))
        ids, sizes = batch.column("doc_id").to_numpy(), words.counts()
        for low in range(0, len(ids), rows):
            high = min(low + rows, len(ids))
            yield ids[low:high], sizes[low:high], _frequencies(words, terms, low, high)


def _count(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term; then all documents with terms, and all terms."""
    total = np.zeros(len(terms) + 2, dtype=np.int64)
    for _, sizes, frequencies in _blocks(batches, terms):
        total += [*(frequencies > 0).sum(axis=0), (sizes > 0).sum(), sizes.sum()]
    yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "n"])


class ImpactLists:
    """For each term, the documents that hold it, by falling impact."""

    def __init__(self, impacts: np.ndarray):
        self.impacts = impacts  # of each term (column) on each document (row)
        self.lists = {}

    def _list(self, term: int) -> np.ndarray:
        if term not in self.lists:
            column = self.impacts[:, term]
            holders = np.flatnonzero(column)
            self.lists[term] = holders[np.argsort(-column[holders], kind="stable")]
        return self.lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``k`` best and reach ``enough``, by best positions."""
        lists = [self._list(t) for t in terms.tolist()]
        seen = np.zeros(len(self.impacts), dtype=bool)
        unseen = [0] * len(lists)  # first position of each list that isn't seen
        documents, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        depth, step = 0, _FIRST_READ
        while True:
            bound = sum(w * int(self.impacts[x[p], t]) for w, x, p, t in zip(weights.tolist(), lists, unseen, terms.tolist()) if p < len(x))
            if bound < enough or not bound:
                return documents, scores
            met = np.unique(np.concatenate([x[depth : depth + step] for x in lists]))
            met = met[~seen[met]]
            seen[met] = True
            documents = np.append(documents, met)
            scores = np.append(scores, self.impacts[np.ix_(met, terms)] @ weights)
            if len(scores) >= k:
                enough = max(enough, int(np.partition(scores, -k)[-k]))
            depth, step = depth + step, 2 * step
            for i, x in enumerate(lists):
                rest = seen[x[unseen[i] :]]
                unseen[i] += len(rest) if rest.all() else int(rest.argmin())


def _best(documents: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((documents, -scores))[:k]
    return documents[order], scores[order]


def _search(batches: Iterator[pa.RecordBatch], terms: np.ndarray, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of a task's documents for each query."""
    nothing = np.zeros(0, dtype=np.int64)
    best = [(nothing, nothing)] * len(queries)
    for ids, sizes, frequencies in _blocks(batches, terms):
        length = 100 - 90 + 90 * sizes * n_docs // max(1, n_terms)
        lists = ImpactLists(1_000_000_000 * frequencies // (1000 * frequencies + 8 * length[:, None]))
        for i, query in enumerate(queries):
            found, reached = best[i]
            documents, scores = lists.search(query, weights[query], k, int(reached[-1]) if len(reached) == k else 1)
            best[i] = _best(np.append(found, ids[documents]), np.append(reached, scores), k)
    number = np.repeat(np.arange(len(best)), [len(d) for d, _ in best])
    documents, scores = (np.concatenate([nothing, *x]) for x in zip(*best))
    good = scores > 0
    yield pa.record_batch([pa.array(number[good]), pa.array(documents[good]), pa.array(scores[good])], names=["query", "doc_id", "score"])


def _query_blocks(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and term hashes of some queries at a time."""
    ids, hashes, size = [], [], 0
    for r in items.select("item_id", "text").toLocalIterator():
        words = _terms(pa.array([r.text], type=pa.string()))
        if len(words.hash):
            ids.append(r.item_id)
            hashes.append(np.unique(words.hash))
            size += len(r.text)
        if size >= _QUERY_BYTES:
            yield ids, hashes
            ids, hashes, size = [], [], 0
    if ids:
        yield ids, hashes


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores for each item (item_id, text).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    rank by ``doc_id``. Terms are runs of letters, digits and characters beyond
    ASCII, with A-Z in lower case; they are told apart by a 64-bit hash. A
    document's score sums, over the item's terms, the term's weight (higher for
    rarer ones) times its saturating frequency in the document, lower in long
    documents. Only scores above 0 count.

    Null texts and texts without terms are never found, and such items find
    nothing. Documents without ``doc_id`` are left out. Rows that share an id are
    documents, or items, of their own. The items are the query set: their terms go
    to every task, in as many passes as their texts need.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for ids, hashes in _query_blocks(items):
        terms = np.unique(np.concatenate(hashes))
        queries = [np.searchsorted(terms, h) for h in hashes]
        counted = docs.mapInArrow(lambda b, t=terms: _count(b, t), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
        counts = {r.place: r.n for r in counted.collect()}  # one row per query term
        n_docs, n_terms = (counts.get(len(terms) + i, 0) for i in (0, 1))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(terms))])
        found = docs.mapInArrow(lambda b, a=(terms, queries, weights, n_docs, n_terms, k): _search(b, *a), "query long, doc_id long, score long")
        order = [F.desc("score"), "doc_id"]
        for group in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(buckets(spark)))], ["query"]):  # so no task gets all of a query's rows
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {kind}")
        result = result.union(found.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return result


def ranked_documents(spark, folder: str) -> DataFrame:
    """The ten best documents of ``folder`` for each benchmark item."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
