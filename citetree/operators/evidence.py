"""How strongly words speak for descriptors, counted and summed for one block of descriptors at a time.

Nearly every frequent word has some evidence for nearly every descriptor. A table
of those pairs, joined with the words of each text, would be far larger than the
texts. Here a task keeps the counts of all words with its own block of descriptors
as a matrix. It reads the block's indexed documents first and then every document
to be scored, of which it returns the descriptors that can be among the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PACKED = "block int, kind int, words binary, places binary, lengths binary, ids binary"
COUNTS, INDEXED, WANTED = range(3)  # kinds of rows, in the order a block needs them
FREQUENT = 256  # documents from which a word has a row of the matrix; other words keep a list
_TEXTS = 256  # documents scored at a time


def joined_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start[i] to start[i] + length[i] - 1 for each i, one range after the other."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(start - before, length)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and lengths of a list array without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def _narrow(values: np.ndarray) -> bytes:
    """32-bit numbers by their first, second, third and fourth bytes, which compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _wide(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _row(block: int, kind: int, words: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> dict:
    words, places = np.unique(words, return_inverse=True)
    return {"block": block, "kind": kind, "words": words.tobytes(), "places": _narrow(places), "lengths": _narrow(lengths), "ids": ids.astype(np.int64).tobytes()}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [("block", pa.int32()), ("kind", pa.int32()), *((c, pa.binary()) for c in ("words", "places", "lengths", "ids"))]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))


def packed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, n), packed."""
    for batch in batches:
        words, n = (batch.column(c).to_numpy() for c in ("word", "n"))
        order = np.argsort(words)
        yield _batch([_row(0, COUNTS, words[order], np.zeros(0), n[order])])


def packed_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents to be scored (pmid, words), packed."""
    for batch in batches:
        yield _batch([_row(0, WANTED, *_lists(batch.column("words")), batch.column("pmid").to_numpy())])


def packed_indexed(n_blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Indexed documents (words, ids of descriptors), packed for each block that has one of the descriptors."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, lengths = _lists(batch.column("words"))
            ids, n = _lists(batch.column("ids"))
            first, owner = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(n)), n)
            rows = []
            for block in np.unique(ids % n_blocks):
                mine = np.flatnonzero(ids % n_blocks == block)
                texts = owner[mine]
                rows.append(_row(block, INDEXED, words[joined_ranges(first[texts], lengths[texts])], lengths[texts], ids[mine] // n_blocks))
            if rows:
                yield _batch(rows)

    return packed


class _Block:
    """Evidence of all words for the descriptors of one block."""

    def __init__(self, width: int, n_documents: int, n_descriptors: int, smoothing: float):
        self.width, self.n_documents, self.n_descriptors, self.smoothing = width, n_documents, n_descriptors, smoothing
        self.words, self.n = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.indexed = np.zeros(width, dtype=np.int64)
        self.rare: list[np.ndarray] = []
        self.matrix: np.ndarray | None = None
        self.learned = False

    def count_words(self, words: np.ndarray, n: np.ndarray) -> None:
        self.words, self.n = np.append(self.words, words), np.append(self.n, n)

    def _start(self) -> None:
        """Put the frequent words first, each part in order."""
        order = np.lexsort((self.words, self.n < FREQUENT))
        self.words, self.n = self.words[order], self.n[order]
        self.n_frequent = int((self.n >= FREQUENT).sum())
        self.sorted = np.argsort(self.words)
        self.matrix = np.zeros((self.n_frequent, self.width))

    def _find(self, words: np.ndarray) -> np.ndarray:
        """Number of each word, -1 if it can't matter."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = self.sorted[np.minimum(np.searchsorted(self.words, words, sorter=self.sorted), len(self.words) - 1)]
        return np.where(self.words[at] == words, at, -1)

    def learn(self, words: np.ndarray, places: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        if self.matrix is None:
            self._start()
        self.indexed += np.bincount(ids, minlength=self.width)
        word = self._find(words)[places]
        cell = (word * self.width + np.repeat(ids, lengths))[word >= 0]
        frequent = cell < self.matrix.size
        cells, n = np.unique(cell[frequent], return_counts=True)
        self.matrix.ravel()[cells] += n
        self.rare.append(cell[~frequent])

    def _weights(self, n: np.ndarray, n_word: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Weight of words that ``n`` of a descriptor's documents have."""
        chance = n_word * share
        lift = np.log((n + self.smoothing * share) / ((n_word + self.smoothing) * share))
        surprise = n * np.log(np.maximum(n, 1) / chance) - n + chance
        return np.where((n > 0) & (lift > 0), lift / (1 + self.n_descriptors * np.exp(-surprise)), 0)

    def _finish(self) -> None:
        if self.matrix is None:
            self._start()
        share = np.where(self.indexed > 0, self.indexed, 0.5) / self.n_documents
        self.prior = np.log(share)
        for at in range(0, self.n_frequent, 512):
            part = slice(at, min(at + 512, self.n_frequent))
            self.matrix[part] = self._weights(self.matrix[part], self.n[part, None], share)
        cells, n = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *self.rare]), return_counts=True)
        word, self.rare_ids = np.divmod(cells, self.width)
        self.rare_weights = self._weights(n, self.n[word], share[self.rare_ids])
        self.rare_first = np.searchsorted(word, np.arange(len(self.words) + 1))
        self.rare, self.learned = [], True

    def best(self, words: np.ndarray, places: np.ndarray, lengths: np.ndarray, least: float, k: int) -> tuple[np.ndarray, ...]:
        """(document, descriptor, score) of the ``k`` best of each document that reach ``least``."""
        if not self.learned:
            self._finish()
        word, first = self._find(words)[places], np.append(0, np.cumsum(lengths))
        found = []
        for at in range(0, len(lengths), _TEXTS):
            stop = min(at + _TEXTS, len(lengths))
            sums = np.zeros((stop - at, self.width))
            for i in range(at, stop):
                own = word[first[i] : first[i + 1]]
                self.matrix[own[(own >= 0) & (own < self.n_frequent)]].sum(axis=0, out=sums[i - at])
            own, text = word[first[at] : first[stop]], np.repeat(np.arange(stop - at), lengths[at:stop])
            text, own = text[own >= self.n_frequent], own[own >= self.n_frequent]
            n = self.rare_first[own + 1] - self.rare_first[own]
            cells = joined_ranges(self.rare_first[own], n)
            np.add.at(sums, (np.repeat(text, n), self.rare_ids[cells]), self.rare_weights[cells])
            text, descriptor = np.nonzero(sums >= least - 1e-9 - self.prior)
            score = self.prior[descriptor] + sums[text, descriptor]
            order = np.lexsort((descriptor, -score, text))
            text, descriptor, score = text[order], descriptor[order], score[order]
            top = np.arange(len(text)) - np.searchsorted(text, text) < k
            found.append((text[top] + at, descriptor[top], score[top]))
        return tuple(np.concatenate(x) for x in zip(*found))


def best_descriptors(
    n_blocks: int, n_known: int, n_documents: int, n_descriptors: int, smoothing: float, least: float, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From packed rows in order of block and kind, rows (pmid, id, score) of descriptors that can be among the ``k`` best."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block = None, None
        for batch in batches:
            for number, kind, *packed in zip(*(batch.column(c) for c in range(6))):
                if number.as_py() != current:
                    current = number.as_py()
                    block = _Block(-(-(n_known - current) // n_blocks), n_documents, n_descriptors, smoothing)
                words, places, lengths, ids = (x.as_py() for x in packed)
                words, ids = np.frombuffer(words, dtype=np.int64), np.frombuffer(ids, dtype=np.int64)
                if kind.as_py() == COUNTS:
                    block.count_words(words, ids)
                elif kind.as_py() == INDEXED:
                    block.learn(words, _wide(places), _wide(lengths), ids)
                elif len(ids):
                    text, descriptor, score = block.best(words, _wide(places), _wide(lengths), least, k)
                    yield pa.record_batch([pa.array(ids[text]), pa.array((descriptor * n_blocks + current).astype(np.int32)), pa.array(score)], names=["pmid", "id", "score"])

    return scored
