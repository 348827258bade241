"""Pack tokenised documents into training sequences with little padding.

Each task packs its own documents, so nothing is shuffled. Documents longer than
a sequence fill whole sequences first. What is left of each, cut into equal parts
if it is long, goes into groups of 64 sequences. Inside a group, Karmarkar-Karp
differencing balances the sequences: it starts with one partition per part and
keeps merging the two most uneven ones, the fullest sequence of one with the
emptiest of the other. If a sequence ends up too full, the number of sequences
rises until all fit.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citetree.llm.words import slices, text_bytes

SEQUENCE = 2048
END_ID = 1
_GROUP = 64  # sequences balanced together
_KNOWN_WORDS = 300_000
_ENDINGS = b".,;:!?"
_MARK = "\x01"  # hardly ever in a text; words with it are tokenised alone
_PIECE = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("padded_length", pa.int64())]
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, padded_length long"


class WordTokens:
    """Token ids of texts for a tokenizer that never joins words across white space.

    Most words of a corpus repeat, so each is tokenised once and remembered. Words
    that didn't occur for long are forgotten."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self.tokenizer = Tokenizer.from_file(path)
        self.ignores_case = self._of("Ab") == self._of("aB")
        self.mark = self._of(_MARK)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _of(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[bytes]) -> None:
        """Tokenise words in one go, with a mark between them that has one token."""
        plain = [w for w in words if _MARK.encode() not in w] if len(self.mark) == 1 else []
        if plain:
            ids = np.array(self._of(f" {_MARK} ".join([w.decode() for w in plain] + [""])), dtype="<u4")
            ends = np.flatnonzero(ids == self.mark[0])
            data = ids.tobytes()
            self.known.update((w, data[4 * a + 4 : 4 * b]) for w, a, b in zip(plain, [-1, *ends.tolist()], ends.tolist(), strict=False))
        self.known.update((w, np.array(self._of(w.decode()), dtype="<u4").tobytes()) for w in words if w not in self.known)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit token ids of each UTF-8 text."""
        split = [(t.lower() if self.ignores_case else t).split() for t in texts]
        if len(self.known) > _KNOWN_WORDS:
            self.known, self.older = {}, self.known
        new = set().union(*split) - self.known.keys()
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        # Punctuation after a letter or digit has tokens of its own, so "word," is "word" and ",".
        cores = {w: c for w in new - again if (c := w.rstrip(_ENDINGS)) != w and c[-1:].isalnum()}
        parts = {*cores.values(), *(w[len(c) :] for w, c in cores.items())}
        self._learn(list((new - again - cores.keys()) | (parts - self.known.keys())))
        self.known.update((w, self.known[c] + self.known[w[len(c) :]]) for w, c in cores.items())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def balance(lengths: list[int], n: int) -> list[list[int]]:
    """Deal items to ``n`` groups with nearly equal sums by multiway differencing."""
    empty = [(0, ())] * (n - 1)
    heap = [(-x, i, [(x, (i,)), *empty]) for i, x in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, _, b = heap[0]
        merged = sorted(((x + y, u + v) for (x, u), (y, v) in zip(a, reversed(b))), reverse=True)
        heapq.heapreplace(heap, (merged[-1][0] - merged[0][0], i, merged))
    return [list(items) for _, items in heap[0][2]] if heap else []


def fill(parts: list[tuple[int, int, int]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of parts (document, start, end), none longer than ``capacity``."""
    lengths = [end - start for _, start, end in parts]
    n = -(-sum(lengths) // capacity)
    while True:
        groups = balance(lengths, n)
        if max((sum(lengths[i] for i in g) for g in groups), default=0) <= capacity:
            return [[parts[i] for i in g] for g in groups]
        n += 1


def _packed(batches: Iterator[pa.RecordBatch], path: str, capacity: int, share: int) -> Iterator[pa.RecordBatch]:
    tokens = WordTokens(path)
    context = TaskContext.get()
    sequence = (context.partitionId() if context else 0) << 36
    end_id = np.array([END_ID], dtype="<u4").tobytes()
    docs: list[tuple[int, bytes]] = []
    left: list[tuple[int, int, int]] = []
    waiting = 0

    def rows(sequences: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
        nonlocal sequence
        out = []
        for s in sequences:
            offset, used = 0, sum(e - b for _, b, e in s)
            padded = used if used & (used - 1) == 0 else capacity
            for d, start, end in s:
                doc_id, ids = docs[d]
                out.append((doc_id, start, end - start, ids[4 * start : 4 * end], len(ids) // 4, sequence, offset, padded))
                offset += end - start
            sequence += 1
        return pa.record_batch([pa.array([r[i] for r in out], type=kind) for i, (_, kind) in enumerate(_PIECE)], names=[name for name, _ in _PIECE])

    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        view, ends = data.tobytes(), offsets.tolist()
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode([view[a:b] for a, b in zip(ends, ends[1:])])):
            n = len(ids) // 4 + 1
            whole, rest = n // capacity * capacity, n % capacity
            if waiting + rest > _GROUP * capacity:
                yield rows(fill(left, capacity))
                docs, left, waiting = [], [], 0
            docs.append((doc_id, ids + end_id))
            if whole:
                yield rows([[(len(docs) - 1, at, at + capacity)] for at in range(0, whole, capacity)])
            cuts = -(-rest * share // capacity)
            left += [(len(docs) - 1, whole + rest * i // cuts, whole + rest * (i + 1) // cuts) for i in range(cuts)]
            waiting += rest
    if left:
        yield rows(fill(left, capacity))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE, share: int = 3) -> DataFrame:
    """Pieces of all documents (doc_id, text), placed in sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a word-level BPE file that every executor can
    read. A document's tokens are those of its text and a closing id 1; a null or
    empty text has only that. Each token lies in one piece: ``start`` counts its
    document's tokens before it, ``offset`` the sequence's. ``ids`` holds the
    piece's token ids as little-endian unsigned 32-bit numbers. A sequence is
    padded to ``padded_length``: ``capacity``, or its own length if that is a
    power of two. What remains of a document after whole sequences is cut into
    equal parts of at most 1/``share`` of a sequence; with 1 it stays whole, at
    more padding. Rows that share a ``doc_id``, or have none, are packed each.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _packed(b, tokenizer, capacity, share), PIECES)


def packed_sequences(spark, folder: str) -> DataFrame:
    """Every piece of the packed documents of ``folder``, with a checksum of its token ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padded_length")
