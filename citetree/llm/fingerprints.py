"""Short fingerprints whose agreement estimates how alike two documents are.

One-permutation MinHash: every five-word shingle is hashed once. The hash names
one of 512 bins and a value, and each bin keeps its smallest value. An empty bin
borrows from a bin that a hash of its own number and the attempt names (optimal
densification), so that all bins agree with the same probability. Of each value
four bits are kept, as one hexadecimal digit. Different values agree in those by
chance once in 16 times, which the estimate corrects.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from citetree.llm.words import mix, split_bytes, text_bytes

SHINGLE = 5
BINS = 512
_TRIES = 24
_DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)
_EMPTY = np.uint64(2**64 - 1)
# Row i orders the bins from which an empty bin i may borrow; _DONORS[t] holds everyone's bin number t.
_RANK = mix(np.arange(BINS * BINS, dtype=np.uint64), seed=11).reshape(BINS, BINS)
_DONORS = _RANK.argsort(axis=1).T


def shingles(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every shingle of lower-cased words; a shorter text is one shingle."""
    words = split_bytes(data, offsets, lower=True)
    counts = words.counts()
    owner = np.repeat(np.arange(len(counts)), counts)
    keep = words.within(length)
    hashes, owners = words.sequences(length)[keep], owner[keep]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes = np.append(hashes, words.sequences(n, seed=n)[words.first[short]])
            owners = np.append(owners, short)
    return hashes, owners


def _densified(table: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row that has any value."""
    filled = table != _EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    out = table.copy()
    for donors in _DONORS[:_TRIES]:
        if not len(row):
            return out
        found = filled[row, donors[column]]
        out[row[found], column[found]] = table[row[found], donors[column[found]]]
        row, column = row[~found], column[~found]
    for r in np.unique(row):  # short texts fill few bins: look at those instead
        full, empty = np.flatnonzero(filled[r]), column[row == r]
        out[r, empty] = table[r, full[_RANK[np.ix_(empty, full)].argmin(axis=1)]]
    return out


def _fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    out: list[str] = []
    at = 0
    while at < len(texts):
        stop = max(at + 1, min(at + 2000, int(np.searchsorted(offsets, offsets[at] + (3 << 20), side="right")) - 1))
        hashes, owner = shingles(data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        table = np.full((stop - at) * BINS, _EMPTY)
        np.minimum.at(table, owner * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
        table = table.reshape(-1, BINS)
        digits = _DIGITS[(mix(_densified(table)) & np.uint64(15)).astype(np.int64)]
        has = (table != _EMPTY).any(axis=1)
        out += [row.tobytes().decode() if ok else "" for row, ok in zip(digits, has)]
        at = stop
    return pa.array(out, type=pa.string())


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text: 512 hexadecimal digits, or an empty string for a text without words.

    Equal texts have equal fingerprints. Null counts as an empty text."""
    return F.arrow_udf(_fingerprints, "string")(text)


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    def table(x: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        has = pc.equal(pc.binary_length(x), BINS).fill_null(False).to_numpy(zero_copy_only=False)
        rows = np.zeros((len(x), BINS), dtype=np.uint8)
        rows[has] = text_bytes(x.filter(pa.array(has)))[0].reshape(-1, BINS)
        return has, rows

    (has_a, rows_a), (has_b, rows_b) = table(a), table(b)
    agree = (rows_a == rows_b).mean(axis=1)
    estimate = np.clip((agree - 1 / 16) / (1 - 1 / 16), 0, 1)
    return pa.array(np.where(has_a & has_b, estimate, (has_a == has_b).astype(float)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two documents have in common, from 0 to 1.

    Two texts without words are alike; one without words is unlike all others."""
    return F.arrow_udf(_likeness, "double")(a, b)
