import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citetree.llm.pieces import Pieces, decode, encode, encoded_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def pieces():
    return Pieces(MODEL)


def made_up_texts(library):
    """Random texts: common and rare characters, joined pieces, long runs of one character."""
    rng = random.Random(3)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    yield from ["", " ", "a", "  a  ", "\n\n a\t\t", "▁▁a", "aaaa" * 300, " " * 2000 + "x", "=" * 3000, "日本語 テキスト", "𐍈x\0", "<s> </s> <0x41> <unk>", "é é", "你好世界" * 300]
    for _ in range(4000):
        yield "".join(rng.choice("abteheinr   *=-_.\n\té日▁the0") for _ in range(rng.randint(1, 60)))
        yield "".join(rng.choice(names) for _ in range(rng.randint(1, 30)))
        yield "".join(c * rng.randint(0, 70) for c in "* -")
    for _ in range(50):
        yield "".join(rng.choice("abcdeinrst") for _ in range(3000))


def test_tokens_equal_the_library(pieces, library):
    texts = list(made_up_texts(library))
    for text, ids in zip(texts, pieces.encode(texts)):
        ids = [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)]
        assert ids == library.encode(text), text[:100]
        assert pieces.decode(ids) == library.decode(ids), text[:100]


def test_any_ids_decode_like_the_library(pieces, library):
    """Also bytes that are no characters, and control pieces between them."""
    rng = random.Random(4)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(260)]) for _ in range(rng.randint(0, 8))]
        assert pieces.decode(ids) == library.decode(ids), ids


def test_columns(spark, library):
    rows = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "é"), (5, "word " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = encode(F.col("text"), MODEL)
    got = docs.select("doc_id", "text", ids.alias("ids"), decode(ids, MODEL).alias("back")).collect()
    assert [(r.doc_id, r.text) for r in got] == rows
    assert all(r.ids == library.encode(r.text or "") and r.back == (r.text or "") for r in got)
    assert docs.where("false").select(decode(ids, MODEL)).count() == 0
    assert docs.limit(1).select(decode(F.lit(None).cast("array<int>"), MODEL)).first()[0] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_equal_the_library(spark, data_root, library, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for r in spark.read.parquet(f"{path}/documents.parquet").collect():
        ids = library.encode(r.text or "")
        want.append((r.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, encoded_documents(spark, path).collect()), key=str) == sorted(want, key=str)
