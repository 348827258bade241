import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from citetree.llm.fill_middle import fill_in_middle, rearranged_documents, restore


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    """(n, form, prefix, middle, output) by plain Python."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    key = digest(f"1:{'' if doc_id is None else doc_id}")
    h = [int(key[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts(spark):
    """Also characters beyond 16 bits, line ends of all kinds, dollar signs, and half marks at the cuts."""
    texts = [None, "", " ", "a", "ab<P", "P>x<", "<M>", "x<S>y", "$1 \\2 $", "a\r\nb c\u0085d", "𐍈𝒳 é𐍈", "<" * 9, "ab " * 30, "word " * 200_000, "x" * 500_000]
    rows = [(i * 100 + j, t, "extra") for i, t in enumerate(texts) for j in range(2 if len(t or "") > 1000 else 25)]
    rows += [rows[60], (None, "no key", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = fill_in_middle(docs).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text), (r.doc_id, (r.text or "")[:50])
        assert r.restored == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    want = []
    for r in spark.read.parquet(f"{path}/documents.parquet").collect():
        *numbers, output = expected(r.doc_id, r.text)
        want.append((r.doc_id, *numbers, digest(output), digest(r.text or "")))
    assert sorted(map(tuple, rearranged_documents(spark, path).collect()), key=str) == sorted(want, key=str)
