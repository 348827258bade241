"""Words of whole texts as numpy arrays, for operators that run on Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13.
All of these are ASCII, so the bytes of a UTF-8 text split exactly like its
characters. Every word gets a 64-bit hash of its bytes; sequences of words get
hashes combined from those. Nothing here loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BLOCK = 1 << 19  # bytes hashed at a time, so that 8-byte temporaries stay small
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (a bijection for each seed)."""
    x = x ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts: byte range and hash of each, and where each text's words begin."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # of text i: words first[i] to first[i + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def sequences(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``length`` words from each word on, also across texts (see ``within``)."""
        return sequence_hashes(mix(self.hash, seed), length)

    def within(self, length: int) -> np.ndarray:
        """Whether the ``length`` words from each word on lie in one text."""
        stop = np.repeat(self.first[1:], self.counts())
        return np.arange(len(self.hash)) + length <= stop


def sequence_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of h[i : i + length] for each i, by doubling; zeros follow the end."""
    multiplier, total, at = 0xC2B2AE3D27D4EB4F, np.zeros_like(h), 0
    power, span = h, 1

    def shifted(x: np.ndarray, by: int) -> np.ndarray:
        out = np.zeros_like(x)
        out[: max(0, len(x) - by)] = x[by:]
        return out

    while True:
        if length & span:
            total = total + shifted(power, at) * np.uint64(pow(multiplier, at, 2**64))
            at += span
        if at == length:
            return mix(total)
        power = power + shifted(power, span) * np.uint64(pow(multiplier, span, 2**64))
        span *= 2


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range; the ranges are in order and don't overlap."""
    out = np.zeros(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        stop = max(at + 1, int(np.searchsorted(end, low + _BLOCK, side="right")))
        a, b = start[at:stop] - low, end[at:stop] - low
        if b[-1] > _BLOCK:  # one word longer than a block: combine its pieces
            pieces = np.arange(0, b[-1], _BLOCK)
            parts = hash_ranges(data[low:], pieces, np.minimum(pieces + _BLOCK, b[-1]))
            out[at] = np.bitwise_xor.reduce(mix(parts + np.arange(len(parts), dtype=np.uint64) * np.uint64(_BASE)))
        else:
            sums = np.zeros(b[-1] + 1, dtype=np.uint64)
            np.cumsum(_BYTE[data[low : low + b[-1]]] * _UP[: b[-1]], out=sums[1:])
            out[at:stop] = mix((sums[b] - sums[a]) * _DOWN[a])
        at = stop
    return out


def split_bytes(data: np.ndarray, offsets: np.ndarray, lower: bool = False, space: np.ndarray = _SPACE) -> Words:
    """Words of the texts data[offsets[i] : offsets[i + 1]]; ``space`` marks the bytes between words."""
    if lower:
        data = _LOWER[data]
    letter = ~space[data]
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end ends its last word
    begins[inner] |= letter[inner]
    ends[inner - 1] |= letter[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, hash_ranges(data, start, end), np.searchsorted(start, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string array; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, dtype=np.uint8)
    return data, offsets - offsets[0]


def split_texts(texts: pa.Array, lower: bool = False) -> Words:
    return split_bytes(*text_bytes(texts), lower=lower)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the column's texts hold about ``limit`` bytes (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def gathered(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Join and cut record batches to about ``limit`` bytes of text each."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in slices(batches, column, limit):
        held.append(batch)
        size += len(text_bytes(batch.column(column))[0])
        if size >= limit:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)
