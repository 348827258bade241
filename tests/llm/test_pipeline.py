from collections import Counter

import corpus_pipeline
from tests.llm.helpers import words


def test_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.checkpointed(stage(spark, docs, small))
        assert after.schema.names == docs.schema.names, name
        sizes.append((docs.count(), after.count()))
        if name == "quality":
            kept = {r.doc_id for r in after.select("doc_id").collect()}
            good = [i in kept for i, q in labels.items() if q == 1]
            assert sum(good) >= 0.98 * len(good) and not any(i in kept for i, q in labels.items() if q == 0)
        docs = after
    assert sizes[0][1] < sizes[0][0] and sizes[1][1] < sizes[1][0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert pieces.selectExpr("sum(length)").first()[0] > sum(len(words(r.text)) for r in docs.collect())


def test_source_mix_with_null_and_repeated_ids(spark):
    """Made-up rows; a source has 100 rows without id, 100 of one id and 100 of their own."""
    rows = [(None if i < 100 else 7 if i < 200 else i, "ab"[i % 2], f"w{i} " * (i % 9 + 1), i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars int")
    mixed = corpus_pipeline.mix_in_proportion(spark, docs, "").collect()
    assert set(map(tuple, mixed)) <= set(rows) and max(Counter(mixed).values()) <= 3
    size = sum(len(words(r[2])) for r in rows)
    for source, share in (("a", 5 / 7), ("b", 2 / 7)):
        assert abs(sum(len(words(r.text)) for r in mixed if r.source == source) - share * size) <= 9


def test_rows_without_id_pass_every_stage(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    good = spark.read.parquet(f"{small}/labels.parquet").where("quality = 1").select("doc_id")
    docs = docs.join(good, "doc_id").limit(20).selectExpr(*["cast(null as long) doc_id" if c == "doc_id" else "'one' source" if c == "source" else c for c in docs.columns])
    docs = corpus_pipeline.checkpointed(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.checkpointed(stage(spark, docs, small))
        assert after.count() >= (0.9 * docs.count() if name == "quality" else docs.count()), name
        docs = after
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small).count() >= docs.count()
