"""Probability of words in context, bit by bit, by logistic mixing of hashed contexts.

Frequent words have binary codes, the shorter the more frequent they are; all
other words share the code of ``rare``. Each bit of a word's code is predicted
from what followed in the whole corpus after the last one, two and three words,
and from how frequent the words are by themselves. The predictions are combined
as weighted log odds. How often each context has been seen selects the weights.
A table then refines the result by what it turned out to mean before. Weights and
table learn online, from every word of the training texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from citetree.llm.linear import sigmoid

CONTEXTS = 3
_LEVELS = 5
_GATES = _LEVELS**CONTEXTS
_STEPS = 33
_TOGETHER = 1 << 14  # words handled at a time, or all that share their last word
_PRIOR = 0.1
_LEVEL = np.minimum(np.frexp(np.arange(1 << (_LEVELS - 1)))[1], _LEVELS - 1)  # by how often a context has been seen
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Codes:
    """Codes of the frequent words, in order of their hashes; the last code is that of all rare words."""

    hash: np.ndarray
    count: np.ndarray
    code: np.ndarray
    length: np.ndarray
    odds: np.ndarray  # by depth and code: log odds of a 1 regardless of context
    by_rank: np.ndarray  # numbers of the codes, the most frequent word's first
    rank: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word's code."""
        if not len(self.hash):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)
        return np.where(self.hash[at] == hashes, at, len(self.hash))


def build_codes(hashes: np.ndarray, counts: np.ndarray, rare: int) -> Codes:
    """Prefix-free codes with as many bits as each word's frequency is worth, rounded up.

    ``rare`` is the number of training tokens that have no code of their own."""
    order = np.argsort(hashes)
    hashes, counts = hashes[order], np.append(counts[order], rare + 1).astype(np.int64)
    total, below = int(counts.sum()), 0
    code, length = np.zeros(len(counts), dtype=np.int64), np.zeros(len(counts), dtype=np.int64)
    for i in np.argsort(-counts, kind="stable").tolist():
        n = int(counts[i])
        length[i] = (-(-total // n) - 1).bit_length()
        code[i] = (below << int(length[i])) // total
        below += n
    odds = np.zeros((int(length.max()), len(counts)), dtype=np.float32)
    for depth in range(len(odds)):
        live = np.flatnonzero(length > depth)
        _, node = np.unique(code[live] >> (length[live] - depth), return_inverse=True)
        bit = code[live] >> (length[live] - depth - 1) & 1
        zero, one = (np.bincount(node, weights=counts[live] * (bit == b)) for b in (0, 1))
        odds[depth, live] = np.log((one + _PRIOR) / (zero + _PRIOR))[node]
    by_rank = np.append(np.argsort(-counts[:-1], kind="stable"), len(hashes))
    return Codes(hashes, counts[:-1], code, length, odds, by_rank, np.argsort(by_rank))


def log10_in_context(codes: Codes, word: np.ndarray, contexts: list[np.ndarray], trains: np.ndarray) -> np.ndarray:
    """log10 of the probability of each word's code.

    ``word`` numbers the codes, ``contexts`` has an array of hashes per context,
    the shortest first, which the others extend. Words that ``trains`` marks are
    what the model learns from; each of them is scored as if it had not occurred
    itself. Words with the same last word are handled together, some thousands at
    a time, so that their counts stay in the processor's cache."""
    chance = np.ones(len(word))
    weights = np.full((CONTEXTS + 1, _GATES), 0.35, dtype=np.float32)
    refined = np.tile(sigmoid((np.arange(_STEPS) - 16) / 2.0), _LEVELS).astype(np.float32)
    order = np.argsort(contexts[0], kind="stable")
    last = contexts[0][order]
    at = 0
    while at < len(order):
        end = int(np.searchsorted(last, last[min(at + _TOGETHER, len(last)) - 1], side="right"))
        part = order[at:end]
        chance[part] = _chances(codes, word[part], [c[part] for c in contexts], trains[part], weights, refined)
        at = end
    return np.log10(chance)


def _chances(codes: Codes, word: np.ndarray, contexts: list[np.ndarray], trains: np.ndarray, weights: np.ndarray, refined: np.ndarray) -> np.ndarray:
    """Probability of each word's code, with all words that share a context. Adapts weights and refinement."""
    chance, live, code, length = np.ones(len(word)), np.arange(len(word)), codes.code[word], codes.length[word]
    for depth in range(len(codes.odds)):
        kept = length > depth
        if not kept.all():
            kept = np.flatnonzero(kept)
            live, word, trains, code, length, contexts = live[kept], word[kept], trains[kept], code[kept], length[kept], [c[kept] for c in contexts]
        if not len(live):
            break
        left = length - depth
        node = (code >> left).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        bit = code >> (left - 1) & 1
        shift = np.uint64(63 - max(10, len(live).bit_length()))
        odds, gate = [codes.odds[depth][word]], np.zeros(len(live), dtype=np.int64)
        learns = trains.astype(np.float64)
        own_one = learns * bit
        own_zero = learns - own_one
        for context in contexts:
            slot = ((context ^ node) * _ODD >> shift).view(np.int64) * 2
            seen = np.bincount(slot + bit, weights=learns, minlength=2 << (64 - int(shift)))
            zero, one = seen[slot] - own_zero, seen[slot + 1] - own_one
            odds.append(np.log(((one + _PRIOR) / (zero + _PRIOR)).astype(np.float32)))
            level = _LEVEL[np.minimum(zero + one, len(_LEVEL) - 1).astype(np.int64)]
            gate = gate * _LEVELS + level
        mixed = np.clip(sum(w[gate] * x for w, x in zip(weights, odds)), -14, 14)
        first = 1 / (1 + np.exp(-mixed))
        cell = level * _STEPS + np.clip(np.rint(mixed * 2 + 16), 0, _STEPS - 1).astype(np.int64)
        p = np.where(np.abs(mixed) < 8, (first + refined[cell]) / 2, first)
        chance[live] *= np.abs(1 - bit - p)
        error = own_one - learns * first
        n = np.bincount(gate, weights=learns, minlength=_GATES)
        rate = 0.02 * np.minimum(n, 50) / np.maximum(n, 1)
        for w, x in zip(weights, odds):
            w += rate * np.bincount(gate, weights=error * x, minlength=_GATES)
        n = np.bincount(cell, weights=learns, minlength=len(refined))
        refined += (np.bincount(cell, weights=own_one, minlength=len(refined)) - n * refined) / (n + 200)
    return chance
