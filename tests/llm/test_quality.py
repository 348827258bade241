import numpy as np

from citetree.llm.quality import document_quality, quality_scores


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == len({r.doc_id for r in rows}) == spark.read.parquet(f"{folder}/documents.parquet").count()
    test = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    good = [p for y, p in test if y == 1]
    bad = [p for y, p in test if y == 0]
    print("kept", np.mean(good), "found", 1 - np.mean(bad))
    assert np.mean(good) > 0.99 and np.mean(bad) < 0.05
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    good = [(i, f"Plain words in a row, number {i}. They end well.\n" * (i % 3 + 1)) for i in range(40)]
    bad = [(100 + i, f"BUY!! NOW!! {i} $$$ ### " * (i % 4 + 1)) for i in range(40)]
    odd = [(200, None), (201, ""), (None, "Some words here."), (202, "word " * 200_000), (202, " \n ")]
    docs = spark.createDataFrame([(*r, 9) for r in good + bad + odd], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad] + [(0, None), (None, 1), (3, 7)], "doc_id long, quality int")
    got = quality_scores(docs, labels)
    assert got.columns == ["doc_id", "text", "score"]
    rows = got.collect()
    assert len(rows) == 85 and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.5) == (r.doc_id < 100) for r in rows if r.doc_id is not None and r.doc_id < 200)
    assert {r.score for r in quality_scores(docs, labels.where("quality = 1")).collect()} == {0.5}
    assert quality_scores(docs.where("false"), labels).count() == 0
