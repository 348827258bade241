"""Remove passages that an earlier document, or an earlier place, already has.

Every window of 20 consecutive words is compared with every other one, exactly.
A window's minimiser is the smallest hash among its three-word sequences.
Consecutive windows mostly share it, so they travel as one packed piece of text
to the bucket that the minimiser names; equal windows always meet there. In a
bucket, sorting the windows by their words brings equal ones together, and all
but the first lose their words.

Windows that repeat within one batch of documents are settled before anything
is shuffled. So a passage that a third of all documents share reaches its
bucket once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citetree.llm.scratch import buckets
from citetree.llm.words import Words, gathered, mix, split_bytes, split_texts

WINDOW = 20
_MINIMISER = 3
_BATCH_BYTES = 3 << 20
_PIECES = "bucket int, doc_id binary, start binary, size binary, text binary"
_SPANS = "doc_id long, first int, last int"
_CUT = "text string, n_words long, n_removed long"


def _repeats(first: np.ndarray, second: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which windows have the content of one that starts earlier.

    Windows are given in order of document and position, by two independent
    hashes of their words. Equal document and position are the same window."""
    order = np.argsort(first, kind="stable")
    a, b = first[order], second[order]
    same = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    if (same != (a[1:] == a[:-1])).any():  # one hash agrees for different words
        order = np.lexsort((np.arange(len(first)), second, first))
        a, b = first[order], second[order]
        same = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    leader = np.arange(len(order))
    leader[1:][same] = 0
    leader = order[np.maximum.accumulate(leader)]
    found = np.zeros(len(order), dtype=bool)
    found[order] = (doc[leader] != doc[order]) | (at[leader] != at[order])
    return found


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window, and two hashes of its words."""
    where = np.flatnonzero(words.within(length))
    return where, words.sequences(length)[where], words.sequences(length, seed=1)[where]


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs in which consecutive rows have equal keys."""
    n = len(keys[0])
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for k in keys:
        change[1:] |= k[1:] != k[:-1]
    begin = np.flatnonzero(change)
    return begin, np.append(begin[1:], n)


def _ranges(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(doc), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], names=["doc_id", "first", "last"])


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of x[i : i + width] (of what is left, at the end)."""
    span, out = 1, x.copy()
    while span * 2 <= width:
        out[:-span] = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    if rest:
        out[:-rest] = np.minimum(out[:-rest], out[rest:])
    return out


def _pack_batch(batch: pa.RecordBatch, length: int, n_buckets: int) -> pa.RecordBatch | None:
    """Super-k-mers of some documents, one row per bucket. Rows without text carry
    the places of windows that the documents themselves repeat."""
    batch = batch.sort_by("doc_id")
    words = split_texts(batch.column("text"))
    where, first, second = _windows(words, length)
    if not len(where):
        return None
    owner = np.searchsorted(words.first, where, side="right") - 1
    doc = batch.column("doc_id").to_numpy()[owner]
    at = where - words.first[owner]
    known = _repeats(first, second, doc, at)
    k = min(_MINIMISER, length)
    key = _sliding_minimum(words.sequences(k, seed=2), length - k + 1)[where]
    bucket = (mix(key, seed=3) % np.uint64(n_buckets)).astype(np.int32)

    rows: dict[str, list] = {name: [] for name in ("bucket", "doc_id", "start", "size", "text")}
    if known.any():
        begin, end = _runs(doc[known], at[known] - np.arange(known.sum()))
        rows["doc_id"].append(doc[known][begin].astype(np.int64).tobytes())
        rows["start"].append(at[known][begin].astype(np.int32).tobytes())
        rows["size"].append((end - begin).astype(np.int32).tobytes())
        rows["bucket"].append(int(bucket[0]))
        rows["text"].append(None)
    new = np.flatnonzero(~known)
    begin, end = _runs(owner[new], where[new] - np.arange(len(new)), bucket[new])
    low, high = words.start[where[new[begin]]], words.end[where[new[end - 1]] + length - 1]
    to = bucket[new[begin]]
    order = np.argsort(to, kind="stable")
    text = memoryview(words.data)
    for a, b in zip(*_runs(to[order])):
        mine = order[a:b]
        rows["bucket"].append(int(to[mine[0]]))
        rows["doc_id"].append(doc[new[begin[mine]]].astype(np.int64).tobytes())
        rows["start"].append(at[new[begin[mine]]].astype(np.int32).tobytes())
        rows["size"].append((high[mine] - low[mine]).astype(np.int32).tobytes())
        piece = b"".join([text[i:j] for i, j in zip(low[mine].tolist(), high[mine].tolist())])
        rows["text"].append(pa.compress(piece, codec="zstd", asbytes=True))
    kinds = {"bucket": pa.int32()}
    return pa.record_batch([pa.array(v, type=kinds.get(k, pa.binary())) for k, v in rows.items()], names=list(rows))


def _pack(batches: Iterator[pa.RecordBatch], length: int, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed super-k-mers of each batch of documents. Only they outlive a batch."""
    for batch in gathered(batches, "text", _BATCH_BYTES):
        packed = _pack_batch(batch, length, n_buckets)
        if packed is not None:
            yield packed


def _settle(rows: pa.Table, length: int) -> pa.Table:
    """Word ranges to remove, from all pieces of one bucket."""

    def joined(table: pa.Table) -> tuple[np.ndarray, ...]:
        kinds = {"doc_id": np.int64, "start": np.int32, "size": np.int32}
        return tuple(np.frombuffer(b"".join(table.column(k).to_pylist()), dtype=kind).astype(np.int64) for k, kind in kinds.items())

    out = []
    known = rows.filter(pc.is_null(rows.column("text")))
    if known.num_rows:
        doc, at, n = joined(known)
        out.append(_ranges(doc, at, at + n + length - 1))
    pieces = rows.filter(pc.is_valid(rows.column("text")))
    if pieces.num_rows:
        doc, at, size = joined(pieces)
        sizes = [int(np.frombuffer(x, dtype=np.int32).sum()) for x in pieces.column("size").to_pylist()]
        text = b"".join(pa.decompress(x, n, codec="zstd", asbytes=True) for x, n in zip(pieces.column("text").to_pylist(), sizes))
        words = split_bytes(np.frombuffer(text, dtype=np.uint8), np.append(0, np.cumsum(size)))
        where, first, second = _windows(words, length)
        owner = np.searchsorted(words.first, where, side="right") - 1
        doc, at = doc[owner], at[owner] + where - words.first[owner]
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        found = _repeats(first[order], second[order], doc, at)
        doc, at = doc[found], at[found]
        begin, end = _runs(doc, at - np.arange(len(at)))
        out.append(_ranges(doc[begin], at[begin], at[end - 1] + length))
    return pa.Table.from_batches(out)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the words in its spans, [first, last) by word number."""
    words = split_texts(texts)
    kept, removed = texts.to_pylist() if spans.null_count < len(spans) else None, np.zeros(len(texts), dtype=np.int64)
    data = memoryview(words.data)
    for i in np.flatnonzero(spans.is_valid()):
        low, high = words.first[i], words.first[i + 1]
        depth = np.zeros(high - low + 1, dtype=np.int32)
        ranges = spans[int(i)].values
        np.add.at(depth, ranges.field("first").to_numpy(), 1)
        np.add.at(depth, ranges.field("last").to_numpy(), -1)
        keep = np.cumsum(depth)[:-1] == 0
        removed[i] = len(keep) - keep.sum()
        begin, end = _runs(keep)
        next_word = np.append(words.start[low + 1 : high], words.end[high - 1])  # a kept word keeps the space after it
        kept[i] = b"".join([data[words.start[low + a] : next_word[b - 1]] for a, b in zip(begin, end) if keep[a]]).decode()
    texts = texts if kept is None else pa.array(kept, type=pa.string())
    return pa.StructArray.from_arrays([texts, pa.array(words.counts()), pa.array(removed)], names=["text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text, ...) without passages that start earlier elsewhere.

    A word goes if a window of ``length`` words covers it whose words also start
    at an earlier place: in a document with a smaller ``doc_id``, or earlier in
    the same one. Windows are judged on the input. Columns ``n_words`` and
    ``n_removed`` are added, replacing columns of that name; all others stay.

    Null and empty texts, and texts under ``length`` words, stay as they are. A
    row without ``doc_id`` stays whole and is compared with nothing. Rows that
    share a ``doc_id`` count as the same document: they don't empty each other.
    """
    n = buckets(docs.sparkSession)
    pieces = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    spans = (
        pieces.mapInArrow(partial(_pack, length=length, n_buckets=n), _PIECES)
        .groupBy("bucket")
        .applyInArrow(lambda rows: _settle(rows, length), _SPANS)
        .groupBy(F.col("doc_id").alias("_cut_id"))
        .agg(F.collect_list(F.struct("first", "last")).alias("_cut_spans"))
    )
    joined = docs.join(spans.hint("shuffle_hash"), docs["doc_id"] == spans["_cut_id"], "left")
    added = {"text": "_cut.text", "n_words": "_cut.n_words", "n_removed": "_cut.n_removed"}
    names = [*docs.columns, *(x for x in added if x not in docs.columns)]
    cut = F.arrow_udf(_cut, f"struct<{_CUT}>").asNondeterministic()  # or a filter on the result would cut all texts once more
    return joined.withColumn("_cut", cut(docs["text"], "_cut_spans")).select(*[F.col(added[x]).alias(x) if x in added else docs[x] for x in names])


def repeated_passages(spark, folder: str) -> DataFrame:
    """Per document of ``folder``: words, words removed, and a digest of the words kept."""
    docs = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
