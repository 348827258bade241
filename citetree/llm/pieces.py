"""Turn whole texts into the token ids of a SentencePiece BPE model, and back.

A text is cut into words wherever no piece of the vocabulary can span the cut.
Most words repeat, so each is encoded once and remembered. All new words of a
batch are encoded together: their characters lie in one flat array of symbols,
and each round merges, in every word, the pair with the best rank, at all places
from the left on. Merged symbols are then closed up, until no pair is left.

The library merges one pair at a time, always the best and leftmost of its text.
A round gives the same result, unless a merged symbol could at once take part in
a pair of better or equal rank. Of such symbols, a round merges only the first
in each word. Very long words, in which rounds would each do little, are merged
pair by pair from a queue.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citetree.llm.words import text_bytes

_SPACE = "▁"  # stands for a space inside pieces
_NO_PAIR = np.iinfo(np.int64).max
_LONG = 400  # symbols of a word from which a queue is used
_KNOWN_WORDS = 300_000
_ROUND_CHARS = 1 << 20
_BATCH_BYTES = 4 << 20

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class Pieces:
    """Vocabulary and merges of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        probe = "  ① a  "
        self.bytes = np.array([i for i in ids if model.is_byte(i)], dtype=np.int64)
        if len(self.bytes) != 256 or model.decode(model.encode(probe)) != probe:
            raise ValueError(f"{path} has no byte pieces, or changes texts before it splits them")
        hidden = {i for i in ids if model.is_control(i)}
        unknown = {i for i in ids if model.is_unknown(i)}
        symbol = {names[i]: i for i in ids if i not in hidden | unknown and not model.is_byte(i)}
        rank = dict(zip(symbol, np.unique([-model.get_score(i) for i in symbol.values()], return_inverse=True)[1].tolist()))
        chars = {c for name in symbol for c in name}
        for c in sorted(chars - set(symbol)):  # may be merged, but is no piece itself
            symbol[c] = len(names) + len(symbol)

        self.size = max(symbol.values()) + 1
        self.char = np.full(0x110000, -1, dtype=np.int64)
        for c in chars:
            self.char[ord(c)] = symbol[c]
        self.first_only = np.zeros(self.size, dtype=bool)
        pairs = {}
        for name, r in rank.items():
            for at in range(1, len(name)):
                a, b = name[:at], name[at:]
                if a in symbol and b in symbol:
                    pairs[symbol[a] * self.size + symbol[b]] = (r, symbol[name])
                for part in (a, b):
                    if rank.get(part, -1) >= r:
                        self.first_only[symbol[part]] = True
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks, self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64).T.copy()

        self.neighbours = np.array(sorted({self.char[ord(a)] * self.size + self.char[ord(b)] for name in symbol for a, b in zip(name, name[1:])}), dtype=np.int64)
        alone = "".join(c for c in "\n\t\r" if c not in chars)
        inner = any(_SPACE in name.lstrip(_SPACE) for name in symbol)
        self.words = re.compile("(?s).+" if inner else f" *[^ {alone}]+| +|[{alone or ' '}]")
        byte = {int(i): bytes([b]) for b, i in enumerate(self.bytes)}
        special = {**dict.fromkeys(hidden, b""), **dict.fromkeys(unknown, " ⁇ ".encode())}
        self.surface = [byte.get(i, special.get(i, name.replace(_SPACE, " ").encode())) for i, name in enumerate(names)]
        self.starts = [name.startswith(_SPACE) for name in names]
        self.hidden = hidden
        self.known: dict[str, bytes] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols, and what it merges to."""
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        at[at == len(self.keys)] = 0
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], _NO_PAIR), self.merged[at]

    def _merge_rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of each word, and which word each belongs to."""
        place, word = np.arange(len(symbols)), np.repeat(np.arange(len(sizes)), sizes)
        owner, result = word, symbols.copy()
        alive = np.ones(len(symbols), dtype=bool)
        rank, target = np.full(len(symbols), _NO_PAIR), np.zeros(len(symbols), dtype=np.int64)  # of a symbol and the next one
        fresh = np.flatnonzero(word[:-1] == word[1:])
        while True:
            rank[fresh], target[fresh] = self._look_up(symbols[fresh], symbols[fresh + 1])
            begin = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else word
            if not len(begin):
                return result[alive], owner[alive]
            lengths = np.diff(np.append(begin, len(word)))
            best = np.minimum.reduceat(rank, begin)
            going = np.repeat(best < _NO_PAIR, lengths)
            found = np.flatnonzero(going & (rank == np.repeat(best, lengths)))
            # Where places overlap, every other one merges, from the left.
            run = np.append(True, np.diff(found) > 1)
            run[1:] |= word[found[1:]] != word[found[:-1]]
            turn = np.arange(len(found)) - np.maximum.accumulate(np.where(run, np.arange(len(found)), 0)) if len(found) else found
            leader = np.append(True, word[found[1:]] != word[found[:-1]])[: len(found)]
            careful = np.zeros(len(sizes), dtype=bool)
            careful[word[found[self.first_only[target[found]]]]] = True
            found = found[np.where(careful[word[found]], leader, turn % 2 == 0)]

            symbols[found] = target[found]
            result[place[found]] = target[found]
            alive[place[found + 1]] = False
            going[found + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[found] = True
            place, word, symbols, rank, target, changed = (x[going] for x in (place, word, symbols, rank, target, changed))
            changed[:-1] |= changed[1:]
            fresh = np.flatnonzero(changed)
            last = np.append(word[1:] != word[:-1], True)[: len(word)]
            rank[last] = _NO_PAIR
            fresh = fresh[~last[fresh]]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Symbols left of one word, merged pair by pair."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < n and symbols[at] >= 0 and symbols[after[at]] >= 0:
                key = symbols[at] * self.size + symbols[after[at]]
                if key in self.pairs:
                    heapq.heappush(queue, (self.pairs[key][0], at, key))

        for at in range(n):
            offer(at)
        gone = bytearray(n)
        while queue:
            _, at, key = heapq.heappop(queue)
            if gone[at] or after[at] >= n or symbols[at] * self.size + symbols[after[at]] != key:
                continue
            symbols[at] = self.pairs[key][1]
            gone[after[at]] = 1
            after[at] = after[after[at]]
            if after[at] < n:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [s for s, g in zip(symbols, gone) if not g]

    def _ids(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as 32-bit numbers."""
        sizes = np.array([len(w) for w in words])
        points = np.frombuffer("".join(words).replace(" ", _SPACE).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        symbols = self.char[points]
        symbols = np.where(symbols < 0, -1 - points, symbols)  # no piece has this character
        # Between characters that no piece has side by side, even a word can be cut.
        key = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.neighbours, key), len(self.neighbours) - 1)
        joined = (self.neighbours[at] == key) & (symbols[:-1] >= 0) & (symbols[1:] >= 0) & (word[1:] == word[:-1])
        begin = np.append(0, np.flatnonzero(~joined) + 1)
        parts = np.diff(np.append(begin, len(symbols)))
        long = parts > _LONG
        short = np.repeat(~long, parts)
        left, owner = self._merge_rounds(symbols[short], parts[~long])
        part = np.flatnonzero(~long)[owner]
        if long.any():
            merged = [self._merge_long(symbols[begin[i] : begin[i] + parts[i]].tolist()) for i in np.flatnonzero(long)]
            left = np.concatenate([left, *map(np.array, merged)])
            part = np.concatenate([part, np.repeat(np.flatnonzero(long), [len(m) for m in merged])])
            order = np.argsort(part, kind="stable")
            left, part = left[order], part[order]
        counts = np.bincount(word[begin[part]], minlength=len(words))
        if ((left < 0) | (left >= len(self.surface))).any():
            left, counts = self._spelled(left, counts)
        data, ends = left.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _spelled(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no pieces by the pieces of their bytes."""
        char = {int(s): chr(int(np.flatnonzero(self.char == s)[0])) if s >= 0 else chr(-1 - int(s)) for s in np.unique(symbols[(symbols < 0) | (symbols >= len(self.surface))])}
        spelled = [self.bytes[list(char[s].encode())].tolist() if s in char else [s] for s in symbols.tolist()]
        word = np.repeat(np.arange(len(counts)), counts)
        return np.array([i for ids in spelled for i in ids]), np.bincount(word, [len(ids) for ids in spelled], len(counts)).astype(np.int64)

    def _learn(self, words: set[str]) -> None:
        held: list[str] = []
        size = 0
        for w in words:
            held.append(w)
            size += len(w)
            if size >= _ROUND_CHARS:
                self.known.update(zip(held, self._ids(held)))
                held, size = [], 0
        if held:
            self.known.update(zip(held, self._ids(held)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as 32-bit numbers."""
        split = [self.words.findall(" " + t.replace(_SPACE, " ")) if t else [] for t in texts]
        needed = set().union(*split)
        if len(self.known) + len(needed) > _KNOWN_WORDS:
            self.known = {w: self.known[w] for w in needed if w in self.known}
        self._learn(needed - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """Text of token ids. Control pieces are silent; broken bytes become replacement characters."""
        runs = groupby(ids, self.hidden.__contains__)  # bytes don't join across control pieces
        text = "".join([b"".join(map(self.surface.__getitem__, run)).decode("utf-8", "each_byte") for _, run in runs])
        first = next((i for i in ids if i not in self.hidden), None)
        return text[first is not None and self.starts[first] :]


@lru_cache(maxsize=2)
def _loaded(path: str) -> Pieces:
    """A worker's model, whose known words serve all of its tasks."""
    return Pieces(path)


def encode(text: Column, model: str) -> Column:
    """Token ids (array<int>) of a whole text, without begin or end ids.

    ``model`` is the path of a SentencePiece BPE model that every executor can
    read. It must have byte pieces and take texts as they are. An empty or null
    text has no tokens."""

    def ids(texts: pa.Array) -> pa.Array:
        pieces = _loaded(model)
        texts = texts.fill_null("")
        _, offsets = text_bytes(texts)
        data, counts, at = [], [np.zeros(1, dtype=np.int64)], 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _BATCH_BYTES, side="right")) - 1)
            found = pieces.encode(texts.slice(at, stop - at).to_pylist())
            data += found
            counts.append(np.array([len(x) // 4 for x in found]))
            at = stop
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), type=pa.int32()), pa.array(np.frombuffer(b"".join(data), dtype=np.int32)))

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, model: str) -> Column:
    """Text of token ids (array<int>); null for null."""

    def texts(lists: pa.Array) -> pa.Array:
        pieces = _loaded(model)
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        found = [pieces.decode(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
        return pa.array(found, type=pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(texts, "string")(ids)


def encoded_documents(spark, folder: str) -> DataFrame:
    """Number and digests of every document's tokens and of the text they give back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", encode(F.col("text"), model).alias("ids"))
    digest = F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2(decode(F.col("ids"), model), 256).alias("decoded_sha256"))
