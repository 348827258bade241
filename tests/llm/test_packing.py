import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from citetree.llm.packing import balance, fill, pack_documents, packed_sequences


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_balance_is_nearly_equal():
    rng = random.Random(1)
    items = [rng.randint(1, 500) for _ in range(400)]
    groups = balance(items, 12)
    assert sorted(i for g in groups for i in g) == list(range(400))
    sums = [sum(items[i] for i in g) for g in groups]
    assert max(sums) - min(sums) <= 2
    assert balance([], 3) == []


def test_count_rises_when_capacity_is_exceeded():
    pieces = [(i, 0, 6) for i in range(5)]
    assert len(fill(pieces, 10)) == 5
    assert len(fill(pieces, 12)) == 3


def check(pieces, texts, path, capacity=2048):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            part = ids[4 * at : 4 * (at + p.length)]
            assert (p.start, p.doc_tokens) == (at, len(ids) // 4) and p.length > 0
            assert zlib.crc32(part) == p.ids_crc32 if "ids_crc32" in p else part == p.ids
            at += p.length
        assert at == len(ids) // 4
    padding = 0
    for s in by_sequence.values():
        at = 0
        for p in sorted(s, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= s[0].padded_length <= capacity
        padding += s[0].padded_length - at
    return padding


def test_tables(spark, small, tokenizer):
    """Little padding, and no sequence that holds only a few tokens."""
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    pieces = packed_sequences(spark, small).collect()
    assert check(pieces, texts, tokenizer) < 0.03 * sum(p.length for p in pieces)
    lengths = defaultdict(int)
    for p in pieces:
        lengths[p.sequence_id] += p.length
    assert min(lengths.values()) > 1000


def test_odd_rows(spark, tokenizer):
    texts = {1: None, 2: "", 3: "don't STOP me <|endoftext|>x é ́a \x85b\x1cc", 4: "lorem ipsum " * 4000, 5: "\x0b \t", 6: "x" * 5000}
    docs = spark.createDataFrame([(k, v, "n") for k, v in texts.items()], "doc_id long, text string, length string")
    check(pack_documents(docs, tokenizer).collect(), texts, tokenizer)
    whole = pack_documents(docs, tokenizer, capacity=64, share=1).collect()
    check(whole, texts, tokenizer, capacity=64)
    assert pack_documents(docs.where("false"), tokenizer).count() == 0
