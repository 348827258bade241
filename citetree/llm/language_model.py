"""Score texts by a language model that learns from the corpus itself.

A word's probability has two parts. The first is that of its code among the
frequent words, given the words before it (``word_coding``). What followed a
context anywhere in the corpus is counted where that context's words meet: all
words that follow the same word travel, packed, to one bucket. If a word or pair
of words is so frequent that its followers would outgrow a bucket, they are
spread over several in proportion.

The second part concerns rare words only: their frequency among rare words, mixed
with their spelling (``bit_mixing``), which also gives new words a probability.
Each distinct word is spelled once and meets its documents in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citetree.llm.bit_mixing import CONTEXTS, SLOTS, BitMixer, count_bits
from citetree.llm.quality import held_out
from citetree.llm.scratch import buckets, checkpointed
from citetree.llm.word_coding import Codes, build_codes, log10_in_context
from citetree.llm.words import gathered, mix, split_texts

_BATCH_BYTES = 3 << 20
_END = -1  # hash of the end of a text, which counts as a word without letters
_FREQUENT = 1 << 16
_BLOCKS = 64
_PACKED = "bucket int, batch long, size int, data binary"
_SUMS = "batch long, size int, data binary"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each batch of documents, with their number in training documents."""
    for batch in gathered(batches, "text", _BATCH_BYTES):
        words = split_texts(batch.column("text"), lower=True)
        trains = batch.column("trains").to_numpy(zero_copy_only=False)
        hashes, first, group = np.unique(words.hash, return_index=True, return_inverse=True)
        n = np.bincount(group, weights=np.repeat(trains, words.counts()), minlength=len(hashes)).astype(np.int64)
        data = memoryview(words.data)
        text = [bytes(data[a:b]) for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
        yield pa.record_batch([pa.array(np.append(hashes.view(np.int64), _END)), pa.array([*text, b""], type=pa.binary()), pa.array(np.append(n, trains.sum()).astype(np.int64))], names=["hash", "word", "n"])


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's share of the spelling tables, cut into blocks."""
    table = np.zeros(CONTEXTS * SLOTS * 2)
    for batch in batches:
        count_bits(batch.column("word").to_pylist(), table)
    if table.any():
        blocks = [pa.compress(b.tobytes(), codec="zstd", asbytes=True) for b in np.split(table, _BLOCKS)]
        yield pa.record_batch([pa.array(np.arange(_BLOCKS, dtype=np.int32)), pa.array(blocks)], names=["block", "counts"])


def _block(counts: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts, CONTEXTS * SLOTS * 2 // _BLOCKS * 8, codec="zstd", asbytes=True))


def _added(rows: pa.Table) -> pa.Table:
    total = sum(_block(x.as_py()) for x in rows.column("counts"))
    return pa.table({"block": rows.column("block")[:1], "counts": pa.array([pa.compress(total.tobytes(), codec="zstd", asbytes=True)])})


def _speller(words: DataFrame) -> BitMixer:
    """The spelling model, from each distinct training word once."""
    trained = words.where("n > 0").select("word")
    groups = math.isqrt(buckets(words.sparkSession)) + 1
    pieces = trained.mapInArrow(_tables, "block int, counts binary")
    halfway = pieces.groupBy("block", (F.spark_partition_id() % groups).alias("part")).applyInArrow(_added, "block int, counts binary")
    table = np.zeros((_BLOCKS, CONTEXTS * SLOTS * 2 // _BLOCKS))
    for block, counts in halfway.groupBy("block").applyInArrow(_added, "block int, counts binary").collect():
        table[block] = _block(bytes(counts))
    model = BitMixer(table.ravel())

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = BitMixer(model.table), 0
        for b in batches:
            own.learn(b.column("word").to_pylist())
            n += b.num_rows
        if n:
            values = own.learned()
            yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values), pa.array(np.full(len(values), n))], names=["at", "value", "n"])

    means = trained.mapInArrow(learned, "at long, value double, n long").groupBy("at").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"))
    values = [r["mean"] for r in means.orderBy("at").collect()]
    if values:
        model.restore(np.array(values))
    return model


def _columns(*values: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte by byte."""
    return pa.compress(b"".join(v.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for v in values), codec="zstd", asbytes=True)


def _uncolumned(data: bytes, n: int, size: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(data, n * size * 4, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(raw.reshape(n, 4, size).transpose(0, 2, 1)).view("<u4")[:, :, 0]


def _pack(batches: Iterator[pa.RecordBatch], codes: Codes, total: int, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Words with the three before them, one row per batch of documents and bucket.
    A row of negative size carries the keys of the batch's documents.

    Words go by their rank in frequency, which packs well; the last word also by a
    hash, and rare ones before it by a number that few of them share."""
    for b in gathered(batches, "text", _BATCH_BYTES):
        w, n_docs, keys = split_texts(b.column("text"), lower=True), b.num_rows, b.column("key").to_numpy()
        trains = b.column("trains").to_numpy(zero_copy_only=False)
        size = w.counts() + 1
        owner = np.repeat(np.arange(n_docs), size)
        end = np.cumsum(size) - 1
        hashes = np.full(len(owner), _END, dtype=np.int64).view(np.uint64)
        inner = np.ones(len(owner), dtype=bool)
        inner[end] = False
        hashes[inner] = w.hash
        at = np.arange(len(owner)) - np.repeat(end + 1 - size, size)
        word = codes.find(hashes.view(np.int64))
        count = np.append(codes.count, 0)[word]

        def before(x: np.ndarray, by: int, start) -> np.ndarray:
            out = np.full_like(x, start)
            out[by:] = x[:-by]
            return np.where(at >= by, out, start).astype(x.dtype)

        last = [before(hashes, k, np.uint64(2**64 - 1)) for k in (1, 2, 3)]
        often = [before(count, k, total) for k in (1, 2)]
        rank = codes.rank[word]
        number = np.where(word < len(codes.hash), rank, len(codes.hash) + (hashes & np.uint64(0xFFFF)).astype(np.int64))
        number = [before(number, k, 0) for k in (2, 3)]
        # Followers of a frequent word are dealt by the word before it, those of a frequent pair by document.
        by_word = mix(last[1], seed=14) % (1 + often[0] * n_buckets // max(total, 1)).astype(np.uint64)
        by_text = mix(keys.view(np.uint64), seed=15)[owner] % (1 + np.minimum(*often) * n_buckets // max(total, 1)).astype(np.uint64)
        bucket = mix(last[0] + mix(by_word + (by_text << np.uint64(32))), seed=16) % np.uint64(n_buckets)
        key = bucket << np.uint64(32) | mix(last[0], seed=11) >> np.uint64(32)
        order = np.argsort(key, kind="stable")
        values = [np.diff(key[order], prepend=np.uint64(0)), *(x[order] for x in (*number, rank, owner * 2 + trains[owner]))]
        cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(cuts))
        name = int(mix(keys.view(np.uint64) + mix(np.arange(n_docs, dtype=np.uint64))).sum().view(np.int64))
        values[0][cuts[used]] = key[order[cuts[used]]]
        rows = [(name % n_buckets, -n_docs, pa.compress(keys.tobytes(), codec="zstd", asbytes=True))]
        rows += [(i, int(cuts[i + 1] - cuts[i]), _columns(*(v[cuts[i] : cuts[i + 1]] for v in values))) for i in used.tolist()]
        to, sizes, data = zip(*rows)
        yield pa.record_batch([pa.array(to, pa.int32()), pa.array([name] * len(to), pa.int64()), pa.array(sizes, pa.int32()), pa.array(data, pa.binary())], names=["bucket", "batch", "size", "data"])


def _in_context(rows: pa.Table, codes: Codes) -> pa.Table:
    """Sums over the words of one bucket, by batch and document. Keys of documents pass through."""
    keys = rows.filter(pc.less(rows.column("size"), 0)).select(["batch", "size", "data"])
    rows = rows.filter(pc.greater(rows.column("size"), 0)).sort_by([("batch", "ascending"), ("size", "ascending")])
    if not rows.num_rows:
        return keys
    sizes = rows.column("size").to_pylist()
    pieces = [_uncolumned(d.as_py(), 5, n) for d, n in zip(rows.column("data"), sizes)]
    last = np.concatenate([np.cumsum(p[0], dtype=np.uint32) for p in pieces])
    x = np.concatenate([p[1:] for p in pieces], axis=1)
    contexts = [mix(last.astype(np.uint64), seed=12)]
    for k in (0, 1):
        contexts.append(mix(contexts[k] + x[k], seed=13))
    scores = log10_in_context(codes, codes.by_rank[x[2]], contexts, (x[3] & 1).astype(bool))
    out, at = [], 0
    for n in sizes:
        doc, group = np.unique(x[3, at : at + n] >> 1, return_inverse=True)
        out.append((len(doc), _columns(doc, np.bincount(group, weights=scores[at : at + n]).astype(np.float32).view(np.uint32))))
        at += n
    found = pa.table({"batch": rows.column("batch"), "size": pa.array([n for n, _ in out], pa.int32()), "data": pa.array([d for _, d in out], pa.binary())})
    return pa.concat_tables([keys, found])


def _by_document(rows: pa.Table) -> pa.Table:
    """Sums of one batch over all buckets, by the key of the document."""
    known = rows.filter(pc.less(rows.column("size"), 0))
    n = -known.column("size")[0].as_py()
    keys = np.frombuffer(pa.decompress(known.column("data")[0].as_py(), n * 8, codec="zstd", asbytes=True), dtype=np.int64)
    total = np.zeros(n)
    for row in rows.filter(pc.greater(rows.column("size"), 0)).to_pylist():
        doc, sums = _uncolumned(row["data"], 2, row["size"])
        total[doc] += sums.view(np.float32)
    return pa.table({"key": keys, "score": total})


def _context_scores(texts: DataFrame, codes: Codes, total: int) -> DataFrame:
    """log10 probability of each text's word codes (key, score), of ``texts`` (key, text, trains)."""
    n = buckets(texts.sparkSession)
    packed = texts.mapInArrow(lambda b: _pack(b, codes, total, n), _PACKED)
    sums = packed.groupBy("bucket").applyInArrow(lambda rows: _in_context(rows, codes), _SUMS)
    return sums.groupBy("batch").applyInArrow(_by_document, "key long, score double")


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Scores of every document (doc_id, text), learned from those that ``trains`` marks.

    A text counts as its words, with A-Z in lower case, and one end; null and
    empty texts as an end alone. ``score`` is the model's log10 probability of
    these, ``bits_per_byte`` the same as a code length over the bytes of the words
    and the end, one more for each word's space. In training documents, each word
    is predicted from all other places of its context, not from itself.
    ``base_score`` is that of plain word frequencies with one added to each count.
    ``n_tokens`` counts words and end, ``n_known`` those that training documents
    have, ``train_tokens`` all in training documents. Rows that share a
    ``doc_id``, or have none, are scored together.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id").alias("key"), "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    counted = texts.select("text", "trains").mapInArrow(_counted, "hash long, word binary, n long")
    words = checkpointed(counted.groupBy("hash").agg(F.first("word").alias("word"), F.sum("n").alias("n")))
    total, distinct, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(x) for x in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))).first()
    frequent = words.where("n > 1").orderBy(F.desc("n"), "hash").limit(_FREQUENT).select("hash", "n").toPandas()
    rare_tokens, rare_words = total - int(frequent["n"].sum()), distinct - len(frequent)
    codes = build_codes(frequent["hash"].to_numpy(dtype=np.int64), frequent["n"].to_numpy(dtype=np.int64), rare_tokens)
    model = _speller(words)
    unseen = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)  # what each count gives up for new words

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = b.column("n").to_numpy().astype(float)
            score = model.log10(b.column("word").to_pylist())
            if rare_tokens:
                with np.errstate(divide="ignore"):
                    counts = np.log(np.maximum(n - unseen, 0) / rare_tokens)
                score = np.logaddexp(counts, score * np.log(10) + np.log(unseen * rare_words / rare_tokens)) / np.log(10)
            yield pa.record_batch([b.column("hash"), b.column("n"), pa.array(np.log10((n + 1) / (total + distinct + 1))), pa.array(score)], names=["hash", "n", "base", "score"])

    others = words.join(F.broadcast(words.sparkSession.createDataFrame(frequent[["hash"]], "hash long")), "hash", "left_anti").select("hash", "word", "n")
    scores = others.mapInArrow(scored, "hash long, n long, base double, score double")
    base = np.log10((np.append(codes.count, 0) + 1) / (total + distinct + 1))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document, the sums over frequent words, and its other words."""
        for b in gathered(batches, "text", _BATCH_BYTES):
            w = split_texts(b.column("text"), lower=True)
            n_docs = b.num_rows
            hashes = np.append(w.hash.view(np.int64), np.full(n_docs, _END))
            owner = np.append(np.repeat(np.arange(n_docs), w.counts()), np.arange(n_docs))
            at = codes.find(hashes)
            found = at < len(codes.hash)
            rest, mine = hashes[~found], owner[~found]
            letters = np.bincount(owner, weights=np.append(w.end - w.start, np.zeros(n_docs)) + 1, minlength=n_docs)
            sums = [np.bincount(owner[found], minlength=n_docs), np.bincount(owner[found], minlength=n_docs), np.bincount(owner[found], weights=base[at[found]], minlength=n_docs), letters]
            ids, keys = b.column("doc_id"), b.column("key").to_numpy()
            spread = mix(np.arange(n_docs, dtype=np.uint64) + w.hash[:1].sum()).view(np.int64)
            columns = [pa.concat_arrays([ids, pa.nulls(len(rest), ids.type)]), pa.array(np.append(keys, keys[mine])), pa.array(np.append(spread, rest)), pa.array(np.append(np.ones(n_docs, dtype=bool), np.zeros(len(rest), dtype=bool)))]
            columns += [pa.array(np.append(s, np.full(len(rest), float(i == 0)))) for i, s in enumerate(sums)]
            yield pa.record_batch(columns, names=["doc_id", "key", "hash", "own", "n_tokens", "n_known", "base_score", "n_bytes"])

    kind = dict(docs.dtypes)["doc_id"]
    parts = texts.select("doc_id", "key", "text").mapInArrow(summed, f"doc_id {kind}, key long, hash long, own boolean, n_tokens double, n_known double, base_score double, n_bytes double")
    rare = scores.select(F.col("hash").alias("_hash"), F.col("n").alias("_n"), F.col("base").alias("_base"), F.col("score").alias("_score"))
    joined = parts.join(rare, (F.col("hash") == F.col("_hash")) & ~F.col("own"), "left").select(
        "doc_id",
        "key",
        "n_tokens",
        F.when(F.col("own"), F.col("n_known")).otherwise((F.col("_n") > 0).cast("double")).alias("n_known"),
        F.when(F.col("own"), F.col("base_score")).otherwise(F.col("_base")).alias("base_score"),
        F.col("_score").alias("score"),
        "n_bytes",
    )
    context = _context_scores(texts.select("key", "text", "trains"), codes, total)
    sums = (
        joined.unionByName(context, allowMissingColumns=True)
        .groupBy("key")
        .agg(F.max("doc_id").alias("doc_id"), *(F.sum(x).cast("long").alias(x) for x in ("n_tokens", "n_known")), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"), F.sum("n_bytes").alias("n_bytes"))
    )
    bits = -F.col("score") / math.log10(2) / F.col("n_bytes")
    return sums.select("doc_id", "n_tokens", "n_known", "base_score", "score", bits.alias("bits_per_byte"), F.lit(total).cast("long").alias("train_tokens"))


def document_scores(spark, folder: str) -> DataFrame:
    """Language-model scores of every document of ``folder``; one in seven is held out from learning."""
    apart = held_out(F.col("doc_id"), 7, 2)
    scores = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~apart)
    return scores.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
