"""Probability of words, bit by bit, by logistic mixing of hashed contexts.

Each bit of a word's bytes is predicted from counts in four contexts: the last
one, two and three bytes, and the whole word so far. The counts lie in tables of
fixed size that a hash addresses. The predictions are combined as weighted log
odds; how often the word's beginning has been seen selects the weights. A table
then refines the result by what it turned out to mean before. Weights and table
learn online, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from citetree.llm.linear import sigmoid
from citetree.llm.words import hash_ranges, mix

CONTEXTS = 4
SLOTS = 1 << 18
_SHIFT = np.uint64(64 - SLOTS.bit_length() + 1)
_GATES = 12
_STEPS = 33
_PIECE = 1 << 14  # longer words are handled in pieces
_TOGETHER = 1 << 17  # bytes handled at a time


def _pieces(words: list[bytes], together: int = _TOGETHER) -> Iterator[tuple[list[bytes], list[int]]]:
    """Words in lists of about ``together`` bytes, long ones in pieces, and the number of each piece's word."""
    held, owner, size = [], [], 0
    for i, word in enumerate(words):
        for at in range(0, len(word) or 1, _PIECE):
            held.append(word[at : at + _PIECE])
            owner.append(i)
            size += len(held[-1]) + 1
            if size >= together:
                yield held, owner
                held, owner, size = [], [], 0
    if held:
        yield held, owner


def _contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words, each with a closing space; their word; and their contexts."""
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    size = np.array([len(w) + 1 for w in words])
    owner = np.repeat(np.arange(len(words)), size)
    start = np.repeat(np.cumsum(size) - size, size)
    at = np.arange(len(data))
    context, rows = np.zeros(len(data), dtype=np.uint64), []
    for back in (1, 2, 3):
        before = np.zeros(len(data), dtype=np.uint64)
        before[back:] = data[:-back]
        context = context * np.uint64(257) + np.where(at - back >= start, before + np.uint64(1), np.uint64(0))
        rows.append(mix(context, seed=back))
    step = hash_ranges(data, at, at + 1) * (2 * (at - start).astype(np.uint64) + np.uint64(1))
    sums = np.append(np.uint64(0), np.cumsum(step))
    rows.append(mix(sums[at] - sums[start], seed=9))
    return data, owner, np.array(rows)


def _bits(data: np.ndarray, contexts: np.ndarray):
    """For each bit from the highest: its place in the tables for 0, and the bit."""
    for k in range(8):
        known = (np.uint64(1 << k) | (data >> np.uint8(8 - k)).astype(np.uint64)) if k else np.ones(len(data), dtype=np.uint64)
        slot = (((contexts ^ known) * np.uint64(0x9E3779B97F4A7C15)) >> _SHIFT).astype(np.int64)
        yield slot * 2 + np.arange(CONTEXTS)[:, None] * 2 * SLOTS, (data >> np.uint8(7 - k)).astype(np.int64) & 1


def count_bits(words: list[bytes], table: np.ndarray) -> None:
    """Add the bits of words to a table of CONTEXTS * SLOTS * 2 counts."""
    for part, _ in _pieces(words):
        data, _, contexts = _contexts(part)
        for place, bit in _bits(data, contexts):
            np.add.at(table, (place + bit).ravel(), 1.0)


@dataclass
class BitMixer:
    table: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.full((_GATES, CONTEXTS), 0.3))
    refined: np.ndarray = field(default_factory=lambda: np.tile(sigmoid((np.arange(_STEPS) - 16) / 2.0), (_GATES, 1)))

    def _inputs(self, place: np.ndarray, bit: np.ndarray, without: float) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of a 1 in each context, and the gate. ``without`` leaves out the word's own count."""
        zero, one = self.table[place], self.table[place + 1]
        if without:
            zero, one = np.maximum(zero - without * (1 - bit), 0), np.maximum(one - without * bit, 0)
        return np.log(((one + 0.02) / (zero + 0.02)).astype(np.float32)), np.minimum(np.log2((zero[-1] + one[-1] + 1).astype(np.float32)), _GATES - 1).astype(np.int64)

    def _mixed(self, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = np.clip(sum(w[gate] * x for w, x in zip(self.weights.T.copy(), odds)), -12, 12)
        step = np.clip(np.rint(mixed * 2 + 16), 0, _STEPS - 1).astype(np.int64)
        first = 1 / (1 + np.exp(-mixed))
        return first, step, np.clip((first + self.refined.ravel()[gate * _STEPS + step]) / 2, 1e-6, 1 - 1e-6)

    def learn(self, words: list[bytes], rate: float = 0.02) -> None:
        """Adapt weights and refinement, some words at a time, as if each were new."""
        for part, _ in _pieces(words, together=1 << 15):
            data, _, contexts = _contexts(part)
            for place, bit in _bits(data, contexts):
                odds, gate = self._inputs(place, bit, 1.0)
                first, step, _ = self._mixed(odds, gate)
                n, error = np.maximum(np.bincount(gate, minlength=_GATES), 1), bit - first
                change = [np.bincount(gate, weights=error * x, minlength=_GATES) for x in odds]
                self.weights = self.weights + rate * (np.minimum(n, 32) / n)[:, None] * np.transpose(change)
                cell = gate * _STEPS + step
                n, ones = (np.bincount(cell, weights=w, minlength=self.refined.size).reshape(self.refined.shape) for w in (None, bit))
                self.refined = self.refined + (ones - n * self.refined) / (n + 200)

    def learned(self) -> np.ndarray:
        """Weights and refinement as one row of numbers."""
        return np.append(self.weights, self.refined)

    def restore(self, learned: np.ndarray) -> None:
        """Take over what ``learned`` gave, or an average of several."""
        self.weights = learned[: self.weights.size].reshape(self.weights.shape)
        self.refined = learned[self.weights.size :].reshape(self.refined.shape)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """log10 of each word's probability, its closing space included."""
        out = np.zeros(len(words))
        for part, word in _pieces(words):
            data, owner, contexts = _contexts(part)
            total = np.zeros(len(data))
            for place, bit in _bits(data, contexts):
                _, _, p = self._mixed(*self._inputs(place, bit, 0.0))
                total += np.log10(np.abs(1 - bit - p))
            np.add.at(out, word, np.bincount(owner, weights=total, minlength=len(part)))
        return out
